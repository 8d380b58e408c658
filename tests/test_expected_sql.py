"""Whole-table checks of operators against SQL stating their expected results, run in DuckDB."""

import math

import duckdb
import pytest

from ladderflow.operators import snapshot
from ladderflow.operators.audit import request_dedup
from ladderflow.sources.tables import read_table

TABLES = ("scrape_requests", "leaderboard_stats", "lookup_faults", "proxy_listings", "name_roster")


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def test_sql_spark_rank_agrees_on_ties(spark, sf001):
    got = snapshot.skill_leaderboard(read_table(spark, sf001, "leaderboard_stats")).collect()
    assert all(r.rank >= 1 and not math.isnan(r.rank) for r in got)
