"""The room lookup: broadcast only under the size bound, and the unknown-device report."""

from __future__ import annotations

import datetime as dt

from thermotide.operators.enrich import lookup_join
from thermotide.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_broadcasts_only_under_the_bound(spark, table_dir):
    facts = spark.range(1000).selectExpr("cast(id % 7 as string) as devicename", "id")
    folder = table_dir("locations", [(str(i), f"room {i}") for i in range(7)])
    dim = spark.read.parquet(f"{folder}/locations.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = lookup_join(facts, dim, "devicename")
        assert "BroadcastHashJoin" in _plan(small)
        big = lookup_join(facts, dim, "devicename", max_broadcast_bytes=0)
        assert "BroadcastHashJoin" not in _plan(big)
        assert sorted(big.collect()) == sorted(small.collect())
        # Rows without a size estimate are never broadcast.
        unknown = spark.createDataFrame([(str(i), "x") for i in range(7)], "devicename string, location string")
        assert "BroadcastHashJoin" not in _plan(lookup_join(facts, unknown, "devicename"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_unknown_devices_report(spark, table_dir):
    # Made-up readings: two addresses under one unknown name, a case-different name, a known one.
    frame = bytes([0xA4, 0xC1, 0x38, 0, 0, 1, 0, 200, 50, 90, 0x0B, 0xB8, 7])
    rows = []
    spec = [("ghost", "A4:C1:38:00:00:01", 0), ("ghost", "A4:C1:38:00:00:02", 5), ("ghost", None, 9),
            ("Known", "A4:C1:38:00:00:03", 2), ("known", "A4:C1:38:00:00:04", 3)]
    for i, (name, addr, minute) in enumerate(spec):
        d = {"epoch": 1710590400000.0 + minute * 60_000, "devicename": name, "advertisement": frame}
        if addr:
            d["device"] = addr
        rows.append((f"u{i}", bytearray(str(d).encode()), {}, dt.datetime(2024, 3, 17)))
    table_dir("locations", [("known", "Hall")])
    folder = table_dir("messages", rows)
    got = {r.devicename: r for r in batch.unknown_devices(spark, folder).collect()}
    assert set(got) == {"ghost", "Known"}
    assert (got["ghost"].readings, got["ghost"].addresses) == (3, 2)
    assert got["ghost"].first_seen == dt.datetime(2024, 3, 16, 12, 0)
    assert got["ghost"].last_seen == dt.datetime(2024, 3, 16, 12, 9)
