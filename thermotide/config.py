"""Settings shared by the jobs, and where they keep their working files."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Address prefix of the thermometer vendor, compared case-sensitively.
VENDOR_PREFIX = "A4:C1:38"
# Service-data key under which the thermometers advertise their frame.
SERVICE_KEY = "0000181a-0000-1000-8000-00805f9b34fb"
# Sliding-window lengths in minutes; every window slides by one minute.
WINDOW_MINUTES = (15, 30, 60)
# Archive folders hold five-minute event-time buckets.
ARCHIVE_BUCKET_SECONDS = 300
# Default watermark delay of the streaming job.
WATERMARK_DELAY = "2 minutes"
# Shortest frame the decoder can read (highest byte index used is 12).
MIN_FRAME_BYTES = 13

TEMPERATURE_MODES = ("byte_sum", "int16")
ERROR_POLICIES = ("fail", "quarantine")


@dataclass(frozen=True)
class JobOptions:
    """Parameters of the sensor job."""

    temperature_mode: str = "byte_sum"
    on_error: str = "fail"
    watermark_delay: str = WATERMARK_DELAY

    def __post_init__(self) -> None:
        if self.temperature_mode not in TEMPERATURE_MODES:
            raise ValueError(f"temperature_mode must be one of {TEMPERATURE_MODES}")
        if self.on_error not in ERROR_POLICIES:
            raise ValueError(f"on_error must be one of {ERROR_POLICIES}")


def prepare_session(spark: SparkSession) -> SparkSession:
    """All times in this library are UTC; formatting follows the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (to a folder every executor can reach).  Only
    a local-mode session without one gets a fresh private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and checkpoints")
    root = tempfile.mkdtemp(prefix="thermotide-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared root."""
    return f"{shared_root(spark)}/thermotide-runs/{job}-{uuid.uuid4().hex[:12]}"
