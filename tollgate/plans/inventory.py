"""Route and key inventories, error triage and error bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.operators.events import request_leaves
from tollgate.operators.stats import assign_sessions, count_if, null_safe_join
from tollgate.plans.duckdb_sql import REQUESTS_CTE, client_sql, int_sql, leaf_sql, time_sql
from tollgate.session import read_table


def _requests(spark: SparkSession, tables_dir: str, leaves: list[str]) -> DataFrame:
    env = read_table(spark, tables_dir, "log_envelopes")
    return request_leaves(env, leaves)


def _client(c: str = "client_id"):
    return F.when(F.length(c) >= S.MIN_CLIENT_ID_LENGTH, F.col(c))


_GW = leaf_sql("apigw.apigw_id")
_METHOD = leaf_sql("apigw.http_method")
_PATH = leaf_sql("apigw.resource_path")
_TIME = time_sql(leaf_sql("transaction.request.request_time"))


def route_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every called (gateway, method, route): traffic, first/last request time, stages and resource ids."""
    req = _requests(spark, tables_dir, ["apigw_id", "method", "resource_path", "stage", "resource_id", "request_time"])
    t = S.parse_request_time("request_time")
    return req.groupBy("apigw_id", "method", "resource_path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min(t).alias("first_seen"),
        F.max(t).alias("last_seen"),
        F.sort_array(F.collect_set("stage")).alias("stages"),
        F.count_distinct("resource_id").alias("resource_ids"),
    )


ROUTE_INVENTORY_SQL = REQUESTS_CTE + f"""
SELECT {_GW} AS apigw_id, {_METHOD} AS method, {_PATH} AS resource_path, COUNT(*) AS requests,
       MIN({_TIME}) AS first_seen, MAX({_TIME}) AS last_seen,
       coalesce(list_sort(list_distinct(list({leaf_sql('apigw.stage')}) FILTER (WHERE {leaf_sql('apigw.stage')} IS NOT NULL))), []) AS stages,
       COUNT(DISTINCT {leaf_sql('apigw.resource_id')}) AS resource_ids
FROM req GROUP BY 1, 2, 3
"""


def routes_without_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes called in 'prod' but never in 'hom' or 'dev' on the same gateway.

    One aggregation per route does it all: prod traffic, prod clients and
    whether any staging call exists.  A route with a NULL part never matches
    a staging call (as in an equality join), so its staging flag only counts
    calls whose route parts are all present.
    """
    req = _requests(spark, tables_dir, ["apigw_id", "method", "resource_path", "stage", "client_id"])
    keys = ["apigw_id", "method", "resource_path"]
    prod = F.col("stage") == "prod"
    complete = F.col("apigw_id").isNotNull() & F.col("method").isNotNull() & F.col("resource_path").isNotNull()
    staging = F.col("stage").isin("hom", "dev") & complete
    out = req.groupBy(*keys).agg(
        count_if(prod).alias("prod_requests"),
        F.count_distinct(F.when(prod, _client())).alias("prod_clients"),
        F.max(F.coalesce(staging, F.lit(False))).alias("_staged"),
    )
    return out.where((F.col("prod_requests") > 0) & ~F.col("_staged")).drop("_staged")


ROUTES_WITHOUT_STAGING_SQL = REQUESTS_CTE + f"""
, r AS (SELECT {_GW} AS apigw_id, {_METHOD} AS method, {_PATH} AS resource_path, {leaf_sql('apigw.stage')} AS stage,
               {client_sql()} AS client FROM req),
p AS (SELECT apigw_id, method, resource_path, COUNT(*) AS prod_requests, COUNT(DISTINCT client) AS prod_clients
      FROM r WHERE stage = 'prod' GROUP BY 1, 2, 3)
SELECT * FROM p WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.stage IN ('hom', 'dev') AND r.apigw_id = p.apigw_id AND r.method = p.method
    AND r.resource_path = p.resource_path)
"""


def signing_key_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, clients and first/last landing day per (token issuer, signing key)."""
    req = _requests(spark, tables_dir, ["issuer", "kid", "client_id"])
    return req.groupBy("issuer", "kid").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(_client()).alias("clients"),
        F.min("ano_mes_dia").alias("first_day"),
        F.max("ano_mes_dia").alias("last_day"),
    )


SIGNING_KEY_USAGE_SQL = REQUESTS_CTE + f"""
SELECT {leaf_sql('authorizer.identity.type')} AS issuer, {leaf_sql('authorizer.identity.kid')} AS kid, COUNT(*) AS requests,
       COUNT(DISTINCT {client_sql()}) AS clients, MIN(ano_mes_dia) AS first_day, MAX(ano_mes_dia) AS last_day
FROM req GROUP BY 1, 2
"""


def top_error_messages(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent response error texts per gateway, with their share of its errors."""
    req = _requests(spark, tables_dir, ["apigw_id", "error"]).where(~S.is_missing_text("error"))
    counts = req.groupBy("apigw_id", "error").agg(F.count(F.lit(1)).alias("requests"))
    totals = counts.groupBy("apigw_id").agg(F.sum("requests").alias("_total"))
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("apigw_id").orderBy(F.col("requests").desc(), F.col("error").asc())).cast("int"),
    ).where(F.col("rank") <= k)
    out = null_safe_join(ranked, totals, ["apigw_id"])
    return out.select("apigw_id", "rank", "error", "requests", (F.col("requests") / F.col("_total")).alias("share"))


TOP_ERROR_MESSAGES_SQL = REQUESTS_CTE + f"""
, c AS (SELECT {_GW} AS apigw_id, {leaf_sql('transaction.response.error')} AS error, COUNT(*) AS requests FROM req
        WHERE {leaf_sql('transaction.response.error')} NOT IN ('', '-', '(none)') GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY apigw_id ORDER BY requests DESC, error) AS INTEGER) AS rank,
             requests / SUM(requests) OVER (PARTITION BY apigw_id) AS share FROM c)
SELECT apigw_id, rank, error, requests, share FROM r WHERE rank <= 5
"""


def error_burst_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 5) -> DataFrame:
    """Bursts of 5xx responses per gateway, split by more than gap_minutes of quiet."""
    req = _requests(spark, tables_dir, ["apigw_id", "method", "resource_path", "status", "request_time"])
    code = S.lenient_int("status")
    errs = req.where(code.between(500, 599)).select(
        "apigw_id", "method", "resource_path", S.parse_request_time("request_time").alias("t")
    ).where(F.col("t").isNotNull())
    # request times are whole seconds: an outage becomes one row per second and route before any sort
    errs = errs.groupBy("apigw_id", "t", "method", "resource_path").agg(F.count(F.lit(1)).alias("_errors"))
    sess = assign_sessions(errs, ["apigw_id"], "t", gap_minutes * 60, out="burst_start")
    return sess.groupBy("apigw_id", "burst_start").agg(
        F.max("t").alias("burst_end"),
        F.sum("_errors").alias("errors"),
        F.count_distinct(F.struct("method", "resource_path")).alias("routes"),
    )


ERROR_BURST_SESSIONS_SQL = REQUESTS_CTE + f"""
, r AS (SELECT {_GW} AS apigw_id, {_METHOD} AS method, {_PATH} AS resource_path, {_TIME} AS t,
               {int_sql(leaf_sql('transaction.response.status'))} AS code FROM req),
v AS (SELECT * FROM r WHERE code BETWEEN 500 AND 599 AND t IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY apigw_id ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY apigw_id ORDER BY t) > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS nw FROM v),
s AS (SELECT *, SUM(nw) OVER (PARTITION BY apigw_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT apigw_id, MIN(t) AS burst_start, MAX(t) AS burst_end, COUNT(*) AS errors,
       COUNT(DISTINCT {{'m': method, 'p': resource_path}}) AS routes
FROM s GROUP BY apigw_id, sid
"""


def clients_on_old_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old API versions still called although the same route has a newer one, with the clients that stayed behind."""
    req = _requests(spark, tables_dir, ["method", "resource_path", "client_id"])
    versioned = r"^/v([0-9]{1,9})(/[\s\S]*)$"
    req = req.where((F.length("client_id") >= S.MIN_CLIENT_ID_LENGTH) & F.col("resource_path").rlike(versioned)).select(
        "method",
        F.regexp_extract("resource_path", versioned, 2).alias("path"),
        F.regexp_extract("resource_path", versioned, 1).cast("int").alias("version"),
        "client_id",
        "ano_mes_dia",
    )
    calls = req.groupBy("method", "path", "version", "client_id").agg(
        F.count(F.lit(1)).alias("_calls"), F.max("ano_mes_dia").alias("_last_day")
    )
    newest_of_client = F.max("version").over(Window.partitionBy("method", "path", "client_id"))
    versions = calls.withColumn("_newest", newest_of_client).groupBy("method", "path", "version").agg(
        F.count(F.lit(1)).alias("clients"),
        count_if(F.col("_newest") == F.col("version")).alias("stuck_clients"),
        F.sum("_calls").alias("requests"),
        F.max("_last_day").alias("last_day"),
    )
    newest = F.max("version").over(Window.partitionBy("method", "path"))
    return versions.withColumn("_newest", newest).where(F.col("version") < F.col("_newest")).drop("_newest")


CLIENTS_ON_OLD_VERSIONS_SQL = REQUESTS_CTE + f"""
, r AS (SELECT {_METHOD} AS method, {_PATH} AS route, {client_sql()} AS client, ano_mes_dia FROM req),
v AS (SELECT method, substr(route, strpos(substr(route, 2), '/') + 1) AS path,
             CAST(substr(route, 3, strpos(substr(route, 2), '/') - 2) AS INTEGER) AS version, client, ano_mes_dia
      FROM r WHERE client IS NOT NULL AND regexp_matches(route, '^/v[0-9]{{1,9}}/'))
SELECT method, path, version, COUNT(DISTINCT client) AS clients,
       COUNT(DISTINCT client) FILTER (WHERE NOT EXISTS (SELECT 1 FROM v n WHERE n.method IS NOT DISTINCT FROM v.method
             AND n.path = v.path AND n.client = v.client AND n.version > v.version)) AS stuck_clients,
       COUNT(*) AS requests, MAX(ano_mes_dia) AS last_day
FROM v WHERE EXISTS (SELECT 1 FROM v n WHERE n.method IS NOT DISTINCT FROM v.method AND n.path = v.path AND n.version > v.version)
GROUP BY 1, 2, 3
"""


def operation_name(path: str) -> Column:
    """A route without its version segment, trailing slash and parameter names."""
    name = F.regexp_replace(F.regexp_replace(path, r"^/v[0-9]+(?=/|\z)", ""), r"/\z", "")
    return F.regexp_replace(name, r"(?<=/|^)\{[^/]*\}(?=/|\z)", "{}")


def duplicate_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations that several repositories offer separately, candidates for one shared API."""
    req = _requests(spark, tables_dir, ["method", "resource_path", "repository_name", "client_id"])
    for c in ("method", "resource_path", "repository_name"):
        req = req.where(~S.is_missing_text(c))
    calls = req.groupBy(
        "method", operation_name("resource_path").alias("operation"), "repository_name", "resource_path", _client().alias("_client")
    ).agg(F.count(F.lit(1)).alias("_calls"))
    out = calls.groupBy("method", "operation").agg(
        F.count_distinct("repository_name").alias("repositories"),
        F.count_distinct("resource_path").alias("routes"),
        F.count_distinct("_client").alias("clients"),
        F.sum("_calls").alias("requests"),
    )
    return out.where(F.col("repositories") > 1)


DUPLICATE_OPERATIONS_SQL = REQUESTS_CTE + f"""
, r AS (SELECT {_METHOD} AS method, {_PATH} AS route, {leaf_sql('repository_name')} AS repository, {client_sql()} AS client FROM req),
o AS (SELECT *, regexp_replace(regexp_replace(route, '^/v[0-9]+(/|$)', '\\1'), '/$', '') AS plain FROM r
      WHERE coalesce(method, '') NOT IN ('', '-', '(none)') AND coalesce(route, '') NOT IN ('', '-', '(none)')
        AND coalesce(repository, '') NOT IN ('', '-', '(none)'))
SELECT method, list_aggregate(list_transform(string_split(plain, '/'),
           lambda x: CASE WHEN x LIKE '{{%}}' THEN '{{}}' ELSE x END), 'string_agg', '/') AS operation,
       COUNT(DISTINCT repository) AS repositories, COUNT(DISTINCT route) AS routes, COUNT(DISTINCT client) AS clients, COUNT(*) AS requests
FROM o GROUP BY 1, 2 HAVING COUNT(DISTINCT repository) > 1
"""
