"""Route reuse reports over the delivered envelopes.

Every report counts each delivered copy of a request (redeliveries are not
removed) and keeps only application clients, as the reuse metric defines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import reuse as R
from tollgate.operators.events import request_leaves
from tollgate.plans.duckdb_sql import REQUESTS_CTE, client_sql, leaf_sql
from tollgate.session import read_table


def client_requests(envelopes: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Requests of application clients with the route leaves."""
    cols = ["method", "resource_path", "client_id"] + list(extra or [])
    req = request_leaves(envelopes, cols)
    return R.filter_clients(req.select("ano_mes_dia", *cols))


def route_reuse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients beyond the first, and requests, per (method, route)."""
    env = read_table(spark, tables_dir, "log_envelopes")
    return R.route_reuse(client_requests(env)).select("method", "resource_path", "reuso", "total_requisicoes")


ROUTE_REUSE_SQL = REQUESTS_CTE + f"""
SELECT {leaf_sql('apigw.http_method')} AS method, {leaf_sql('apigw.resource_path')} AS resource_path,
       COUNT(DISTINCT {client_sql()}) - 1 AS reuso, COUNT(*) AS total_requisicoes
FROM req WHERE {client_sql()} IS NOT NULL
GROUP BY 1, 2
"""


def least_reused_routes(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Routes ranked from least to most reused, positions 1..n (all by default)."""
    return R.rank_by_reuse(route_reuse_report(spark, tables_dir), n=n)


LEAST_REUSED_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY reuso, method NULLS FIRST, resource_path NULLS FIRST) AS INTEGER) AS position,
       method, resource_path, reuso, total_requisicoes
FROM ({ROUTE_REUSE_SQL})
"""


def route_reuse_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reuse per landing day, gateway, method and route: the fact's grain."""
    env = read_table(spark, tables_dir, "log_envelopes")
    req = client_requests(env, ["apigw_id"])
    return R.route_reuse(req, ["ano_mes_dia", "apigw_id", "method", "resource_path"])


ROUTE_REUSE_DAILY_SQL = REQUESTS_CTE + f"""
SELECT ano_mes_dia, {leaf_sql('apigw.apigw_id')} AS apigw_id,
       {leaf_sql('apigw.http_method')} AS method, {leaf_sql('apigw.resource_path')} AS resource_path,
       COUNT(DISTINCT {client_sql()}) - 1 AS reuso, COUNT(*) AS total_requisicoes
FROM req WHERE {client_sql()} IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def route_reuse_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route reuse with a HyperLogLog++ client count: bounded memory per route."""
    env = read_table(spark, tables_dir, "log_envelopes")
    return R.route_reuse_approx(client_requests(env)).select(
        "method", "resource_path", "clients_est", "reuso_est", "total_requisicoes"
    )


def daily_clients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests (exact) and estimated distinct application clients per day and gateway."""
    env = read_table(spark, tables_dir, "log_envelopes")
    req = request_leaves(env, ["apigw_id", "client_id"])
    client = F.when(F.length("client_id") >= 10, F.col("client_id"))
    return req.groupBy("ano_mes_dia", "apigw_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct(client, 0.01).alias("clients_est"),
    )


def route_reuse_by_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route reuse with the gateway kept apart: the same route on two gateways is two rows."""
    env = read_table(spark, tables_dir, "log_envelopes")
    return R.route_reuse(client_requests(env, ["apigw_id"]), ["apigw_id", "method", "resource_path"])


ROUTE_REUSE_BY_GATEWAY_SQL = REQUESTS_CTE + f"""
SELECT {leaf_sql('apigw.apigw_id')} AS apigw_id, {leaf_sql('apigw.http_method')} AS method,
       {leaf_sql('apigw.resource_path')} AS resource_path,
       COUNT(DISTINCT {client_sql()}) - 1 AS reuso, COUNT(*) AS total_requisicoes
FROM req WHERE {client_sql()} IS NOT NULL
GROUP BY 1, 2, 3
"""
