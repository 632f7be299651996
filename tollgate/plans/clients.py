"""Client adoption and behaviour reports.

A client is the authorizer's client id when it names an application (10 or
more characters), compared as exact text: an upper-case copy is another
client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.operators.events import request_leaves
from tollgate.operators.graph import connected_components
from tollgate.operators.stats import assign_sessions, count_if
from tollgate.plans.duckdb_sql import REQUESTS_CTE, client_sql, int_sql, leaf_sql, time_sql
from tollgate.session import read_table, scratch_dir


def _client_requests(spark: SparkSession, tables_dir: str, leaves: list[str]) -> DataFrame:
    env = read_table(spark, tables_dir, "log_envelopes")
    req = request_leaves(env, ["client_id"] + [x for x in leaves if x != "client_id"])
    return req.where(F.length("client_id") >= S.MIN_CLIENT_ID_LENGTH)


_CLIENT = client_sql()


def new_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and first-seen application clients, and their requests, per landing day."""
    req = _client_requests(spark, tables_dir, [])
    per_day = req.groupBy("ano_mes_dia", "client_id").agg(F.count(F.lit(1)).alias("requests"))
    first = per_day.groupBy("client_id").agg(F.min("ano_mes_dia").alias("_first"))
    joined = per_day.join(first, "client_id")
    return joined.groupBy("ano_mes_dia").agg(
        F.count(F.lit(1)).alias("active_clients"),
        count_if(F.col("ano_mes_dia") == F.col("_first")).alias("new_clients"),
        F.sum("requests").alias("requests"),
    )


NEW_CLIENTS_PER_DAY_SQL = REQUESTS_CTE + f"""
, d AS (SELECT ano_mes_dia, {_CLIENT} AS client_id, COUNT(*) AS requests FROM req WHERE {_CLIENT} IS NOT NULL GROUP BY 1, 2),
f AS (SELECT client_id, MIN(ano_mes_dia) AS first_day FROM d GROUP BY 1)
SELECT ano_mes_dia, COUNT(*) AS active_clients, COUNT(*) FILTER (WHERE ano_mes_dia = first_day) AS new_clients,
       CAST(SUM(requests) AS BIGINT) AS requests
FROM d JOIN f USING (client_id) GROUP BY 1
"""


def client_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts (ISO weeks, Monday start) of first-seen clients and their return rate."""
    req = _client_requests(spark, tables_dir, [])
    week = F.date_trunc("week", S.day_key_to_date("ano_mes_dia")).cast("date")
    active = req.select("client_id", week.alias("week")).distinct()
    cohort = active.groupBy("client_id").agg(F.min("week").alias("cohort_week"))
    joined = active.join(cohort, "client_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    counts = joined.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "cohort_week")
    return out.select(
        "cohort_week", "week_offset", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("rate")
    )


CLIENT_RETENTION_WEEKLY_SQL = REQUESTS_CTE + f"""
, a AS (SELECT DISTINCT {_CLIENT} AS client_id,
               CAST(date_trunc('week', strptime(CAST(ano_mes_dia AS VARCHAR), '%Y%m%d')) AS DATE) AS week
        FROM req WHERE {_CLIENT} IS NOT NULL),
c AS (SELECT client_id, MIN(week) AS cohort_week FROM a GROUP BY 1),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY 1),
k AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, COUNT(*) AS active
      FROM a JOIN c USING (client_id) GROUP BY 1, 2)
SELECT k.cohort_week, week_offset, cohort_size, active, active / cohort_size AS rate FROM k JOIN s USING (cohort_week)
"""


def client_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per client: calls separated by more than gap_minutes of idle time start a new one."""
    req = _client_requests(spark, tables_dir, ["apigw_id", "method", "resource_path", "request_time"])
    req = req.select(
        "client_id", "apigw_id", "method", "resource_path", S.parse_request_time("request_time").alias("t")
    ).where(F.col("t").isNotNull())
    # request times are whole seconds: calls of one second to one route become one row before any sort
    calls = req.groupBy("client_id", "t", "apigw_id", "method", "resource_path").agg(F.count(F.lit(1)).alias("_calls"))
    sess = assign_sessions(calls, ["client_id"], "t", gap_minutes * 60)
    return sess.groupBy("client_id", "session_start").agg(
        F.max("t").alias("session_end"),
        F.sum("_calls").alias("requests"),
        F.count_distinct(F.struct("method", "resource_path")).alias("routes"),
        F.count_distinct("apigw_id").alias("gateways"),
    )


CLIENT_SESSIONS_SQL = REQUESTS_CTE + f"""
, r AS (SELECT {_CLIENT} AS client_id, {leaf_sql('apigw.apigw_id')} AS apigw_id, {leaf_sql('apigw.http_method')} AS method,
               {leaf_sql('apigw.resource_path')} AS resource_path, {time_sql(leaf_sql('transaction.request.request_time'))} AS t FROM req),
v AS (SELECT * FROM r WHERE client_id IS NOT NULL AND t IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY client_id ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY client_id ORDER BY t) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw FROM v),
s AS (SELECT *, SUM(nw) OVER (PARTITION BY client_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT client_id, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS requests,
       COUNT(DISTINCT {{'m': method, 'p': resource_path}}) AS routes, COUNT(DISTINCT apigw_id) AS gateways
FROM s GROUP BY client_id, sid
"""


def authorizer_denials_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (client, gateway) with a 401/403 from the authorizer: requests, denials, rate, latest denial text."""
    req = _client_requests(spark, tables_dir, ["apigw_id", "auth_status", "auth_error"])
    code = S.lenient_int("auth_status")
    denied = F.coalesce(code.isin(401, 403), F.lit(False))
    req = req.select("client_id", "apigw_id", "event_ts", "event_id", "auth_error", denied.alias("denied"))
    out = req.groupBy("client_id", "apigw_id").agg(
        F.count(F.lit(1)).alias("requests"),
        count_if(F.col("denied")).alias("denied"),
        F.max_by(
            F.when(F.col("denied"), F.col("auth_error")),
            F.when(F.col("denied"), F.struct("event_ts", "event_id")),
        ).alias("last_error"),
    ).where(F.col("denied") > 0)
    return out.select(
        "client_id", "apigw_id", "requests", "denied", (F.col("denied") / F.col("requests")).alias("denial_rate"), "last_error"
    )


AUTHORIZER_DENIALS_BY_CLIENT_SQL = REQUESTS_CTE + f"""
, r AS (SELECT {_CLIENT} AS client_id, {leaf_sql('apigw.apigw_id')} AS apigw_id, event_ts, event_id,
               {leaf_sql('authorizer.response.error')} AS err,
               coalesce({int_sql(leaf_sql('authorizer.response.status'))} IN (401, 403), false) AS denied FROM req)
SELECT client_id, apigw_id, COUNT(*) AS requests, COUNT(*) FILTER (WHERE denied) AS denied,
       COUNT(*) FILTER (WHERE denied) / COUNT(*) AS denial_rate,
       arg_max_null(err, {{'ts': event_ts, 'id': event_id}}) FILTER (WHERE denied) AS last_error
FROM r WHERE client_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE denied) > 0
"""


def client_ip_fanout(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Clients seen from at least k distinct source addresses."""
    req = _client_requests(spark, tables_dir, ["source_ip", "apigw_id"])
    out = req.groupBy("client_id").agg(
        F.count_distinct("source_ip").alias("ips"),
        F.count_distinct("apigw_id").alias("gateways"),
        F.count(F.lit(1)).alias("requests"),
        F.min("ano_mes_dia").alias("first_day"),
        F.max("ano_mes_dia").alias("last_day"),
    )
    return out.where(F.col("ips") >= k)


CLIENT_IP_FANOUT_SQL = REQUESTS_CTE + f"""
SELECT {_CLIENT} AS client_id, COUNT(DISTINCT {leaf_sql('transaction.request.source_ip')}) AS ips,
       COUNT(DISTINCT {leaf_sql('apigw.apigw_id')}) AS gateways, COUNT(*) AS requests,
       MIN(ano_mes_dia) AS first_day, MAX(ano_mes_dia) AS last_day
FROM req WHERE {_CLIENT} IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT {leaf_sql('transaction.request.source_ip')}) >= 5
"""


def client_app_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients linked through shared application ids, grouped into connected components.

    Edges are the distinct (client, app) pairs; components come from
    iterative min-label propagation on Spark (see operators.graph), so no
    component is ever gathered in one task.
    """
    req = _client_requests(spark, tables_dir, ["app_id"])
    edges = req.where(~S.is_missing_text("app_id")).select(
        F.col("client_id").alias("src"), F.col("app_id").alias("dst")
    ).distinct()
    labels = connected_components(edges, scratch_dir(spark, "components"))
    clients = labels.where(F.col("side") == "src").select(F.col("node").alias("client_id"), "component")
    apps = labels.where(F.col("side") == "dst")
    counts_c = clients.groupBy("component").agg(F.count(F.lit(1)).alias("clients"))
    counts_a = apps.groupBy("component").agg(F.count(F.lit(1)).alias("apps"))
    return clients.join(counts_c, "component").join(counts_a, "component").select(
        "client_id", "component", "clients", "apps"
    )
