"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

from oracle import duckdb_rows
from tollgate.plans import reuse_reports, traffic
from tollgate.plans.duckdb_sql import REQUESTS_CTE, client_sql, int_sql, leaf_sql


def _within(est: int, exact: int) -> bool:
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_route_reuse_approx_error(spark, odd):
    exact = {(r.method, r.resource_path): r for r in reuse_reports.route_reuse_report(spark, odd).collect()}
    approx = reuse_reports.route_reuse_approx(spark, odd).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.method, r.resource_path)]
        assert r.total_requisicoes == e.total_requisicoes
        assert _within(r.clients_est, e.reuso + 1)
        assert r.reuso_est == max(r.clients_est - 1, 0)


def test_daily_clients_approx_error(spark, odd):
    sql = REQUESTS_CTE + f"""
    SELECT ano_mes_dia, {leaf_sql('apigw.apigw_id')} AS apigw_id, COUNT(*) AS requests, COUNT(DISTINCT {client_sql()}) AS clients
    FROM req GROUP BY 1, 2"""
    _, rows = duckdb_rows(odd, sql)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    approx = reuse_reports.daily_clients_approx(spark, odd).collect()
    assert len(approx) == len(exact)
    for r in approx:
        requests, clients = exact[(r.ano_mes_dia, r.apigw_id)]
        assert r.requests == requests
        assert _within(r.clients_est, clients)


def test_latency_percentiles_approx_rank_error(spark, odd):
    sql = REQUESTS_CTE + f"""
    SELECT ano_mes_dia, {leaf_sql('apigw.apigw_id')} AS apigw_id, list({int_sql(leaf_sql('transaction.response.latency'))}) AS v
    FROM req GROUP BY 1, 2"""
    _, rows = duckdb_rows(odd, sql)
    values = {(r[0], r[1]): sorted(x for x in r[2] if x is not None) for r in rows}
    approx = traffic.latency_percentiles_approx(spark, odd).collect()
    assert len(approx) == len(values)
    for r in approx:
        vals = values[(r.ano_mes_dia, r.apigw_id)]
        n = len(vals)
        assert r.n == n
        for p, v in ((50, r.p50), (95, r.p95), (99, r.p99)):
            if n == 0:
                assert v is None
                continue
            target = math.ceil(p / 100 * n)
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert v in vals
            assert below <= target + 0.01 * n
            assert at_or_below >= target - 0.01 * n
