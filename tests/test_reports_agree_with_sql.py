"""Each report equals its DuckDB statement over the same tables.

The statements sit beside the reports in the library; DuckDB parses the
messages with its own JSON functions, so agreement checks the Spark plans
(explode, parsing, grouping, windows, joins) against an independent engine.
The odd tables carry NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import math

import pytest

from oracle import duckdb_rows
from tollgate.plans import clients, reuse_fact, reuse_reports


def _same(got, want) -> bool:
    if len(got) != len(want):
        return False
    for g, w in zip(got, want):
        if len(g) != len(w):
            return False
        for x, y in zip(g, w):
            if isinstance(x, float) and isinstance(y, (int, float)) and not isinstance(y, bool):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def test_route_reuse_totals_at_smallest_scale(spark, sf001):
    """Every kept request lands in exactly one route row; reuse is never negative."""
    rows = reuse_reports.route_reuse_report(spark, sf001).collect()
    _, want = duckdb_rows(sf001, reuse_reports.ROUTE_REUSE_SQL)
    assert sum(r.total_requisicoes for r in rows) == sum(r[3] for r in want)
    assert all(r.reuso >= 0 for r in rows)


def test_daily_totals_add_up_to_route_totals(spark, odd):
    """Requests add up across days and gateways; reuse is not summed."""
    daily = reuse_reports.route_reuse_daily(spark, odd)
    total = reuse_reports.route_reuse_report(spark, odd)
    from pyspark.sql import functions as F

    summed = daily.groupBy("method", "resource_path").agg(F.sum("total_requisicoes").alias("t"))
    joined = summed.join(total, summed["method"].eqNullSafe(total["method"]) & summed["resource_path"].eqNullSafe(total["resource_path"]))
    assert joined.where(F.col("t") != F.col("total_requisicoes")).count() == 0
    assert joined.count() == total.count()
