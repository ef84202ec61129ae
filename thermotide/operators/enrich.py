"""Attaching a small dimension to a large fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a lookup side only when its estimated size is below this.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a plan, without running it."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def lookup_join(
    facts: DataFrame, dim: DataFrame, key: str, how: str = "left",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Equi-join facts to a dimension with a unique key.

    The dimension is broadcast only when its estimated size is known to be
    under ``max_broadcast_bytes``; otherwise the join shuffles both sides and
    adaptive execution splits skewed keys of the fact side.
    """
    size = estimated_bytes(dim)
    if size is not None and size <= max_broadcast_bytes:
        dim = F.broadcast(dim)
    return facts.join(dim, on=key, how=how)
