"""Batch queries against their plain SQL statements, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from thermotide.plans import batch
from thermotide.plans.sql import names, statement

TABLES = ("messages", "detections", "locations", "device_docs", "scan_runs")


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _duck(folder: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(statement(name))
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_query_matches_sql(spark, data_root, folder, name):
    path = f"{data_root.rstrip('/')}/{folder}"
    cols, want = _duck(path, name)
    query = getattr(batch, name)(spark, path)
    if name == "locations_load" and len({r[0] for r in want}) < len(want):
        with pytest.raises(Exception):
            query.collect()
        return
    got = query.select(*cols).collect()
    assert _bag(got) == _bag(want)
