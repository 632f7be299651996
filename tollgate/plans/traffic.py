"""Traffic, health and latency reports over the delivered requests.

Every report reads the envelope table, explodes each envelope's events once
and parses each message once (`request_leaves`); redelivered copies count as
requests.  Leaves are text exactly as logged, NULL when missing, JSON null or
when the message is not JSON.  Integers are read leniently: spaces trimmed,
digits only, else NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.operators.events import is_json_object, request_leaves
from tollgate.operators.reuse import rank_rows
from tollgate.operators.stats import count_if, null_safe_join, percentiles_from_histogram
from tollgate.plans.duckdb_sql import REQUESTS_CTE, client_sql, int_sql, leaf_sql, time_sql
from tollgate.session import read_table


def _requests(spark: SparkSession, tables_dir: str, leaves: list[str]) -> DataFrame:
    env = read_table(spark, tables_dir, "log_envelopes")
    return request_leaves(env, leaves)


_GW = leaf_sql("apigw.apigw_id")
_METHOD = leaf_sql("apigw.http_method")
_PATH = leaf_sql("apigw.resource_path")
_STATUS = leaf_sql("transaction.response.status")
_LATENCY = leaf_sql("transaction.response.latency")
_TIME = time_sql(leaf_sql("transaction.request.request_time"))


def requests_by_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (day, gateway, status text) and their share of the day's gateway traffic."""
    req = _requests(spark, tables_dir, ["apigw_id", "status"])
    counts = req.groupBy("ano_mes_dia", "apigw_id", "status").agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("ano_mes_dia", "apigw_id"))
    return counts.withColumn("share", F.col("requests") / total)


REQUESTS_BY_STATUS_DAILY_SQL = REQUESTS_CTE + f"""
SELECT ano_mes_dia, {_GW} AS apigw_id, {_STATUS} AS status, COUNT(*) AS requests,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY ano_mes_dia, {_GW}) AS share
FROM req GROUP BY 1, 2, 3
"""


def error_rate_by_gateway_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly 4xx and 5xx rates per gateway by request time (UTC hours)."""
    req = _requests(spark, tables_dir, ["apigw_id", "status", "request_time"])
    t = S.parse_request_time("request_time")
    code = S.lenient_int("status")
    req = req.select("apigw_id", F.date_trunc("hour", t).alias("hour"), code.alias("code")).where(F.col("hour").isNotNull())
    out = req.groupBy("apigw_id", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        count_if(F.col("code").between(400, 499)).alias("errors_4xx"),
        count_if(F.col("code").between(500, 599)).alias("errors_5xx"),
    )
    return out.withColumn("error_rate", (F.col("errors_4xx") + F.col("errors_5xx")) / F.col("requests"))


ERROR_RATE_BY_GATEWAY_HOUR_SQL = REQUESTS_CTE + f"""
, r AS (SELECT {_GW} AS apigw_id, date_trunc('hour', {_TIME}) AS hour, {int_sql(_STATUS)} AS code FROM req)
SELECT apigw_id, hour, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE code BETWEEN 400 AND 499) AS errors_4xx,
       COUNT(*) FILTER (WHERE code BETWEEN 500 AND 599) AS errors_5xx,
       (COUNT(*) FILTER (WHERE code BETWEEN 400 AND 499) + COUNT(*) FILTER (WHERE code BETWEEN 500 AND 599)) / COUNT(*) AS error_rate
FROM r WHERE hour IS NOT NULL GROUP BY 1, 2
"""


def top_routes_by_requests(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k busiest (gateway, method, route) triples, positions 1..k."""
    req = _requests(spark, tables_dir, ["apigw_id", "method", "resource_path"])
    counts = req.groupBy("apigw_id", "method", "resource_path").agg(F.count(F.lit(1)).alias("requests"))
    order = [F.col("requests").desc()] + [F.col(c).asc_nulls_first() for c in ("apigw_id", "method", "resource_path")]
    return rank_rows(counts, order, k).select("position", "apigw_id", "method", "resource_path", "requests")


TOP_ROUTES_BY_REQUESTS_SQL = REQUESTS_CTE + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, {_GW} NULLS FIRST, {_METHOD} NULLS FIRST, {_PATH} NULLS FIRST) AS INTEGER) AS position,
         {_GW} AS apigw_id, {_METHOD} AS method, {_PATH} AS resource_path, COUNT(*) AS requests
  FROM req GROUP BY 2, 3, 4) WHERE position <= 20
"""


def top_clients_per_route(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each (method, route), the k application clients with most requests.

    Counts are aggregated per (route, client) first; the ranking window then
    sees one row per client, and Spark inserts a per-task top-k
    (WindowGroupLimit) before the shuffle.
    """
    req = _requests(spark, tables_dir, ["method", "resource_path", "client_id"])
    req = req.where(F.length("client_id") >= S.MIN_CLIENT_ID_LENGTH)
    counts = req.groupBy("method", "resource_path", "client_id").agg(F.count(F.lit(1)).alias("requests"))
    route = ["method", "resource_path"]
    totals = counts.groupBy(*route).agg(F.sum("requests").alias("_total"))
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*route).orderBy(F.col("requests").desc(), F.col("client_id").asc())).cast("int"),
    ).where(F.col("rank") <= k)
    out = null_safe_join(ranked, totals, route)
    return out.select(*route, "rank", "client_id", "requests", (F.col("requests") / F.col("_total")).alias("share"))


TOP_CLIENTS_PER_ROUTE_SQL = REQUESTS_CTE + f"""
, c AS (SELECT {_METHOD} AS method, {_PATH} AS resource_path, {client_sql()} AS client_id, COUNT(*) AS requests
        FROM req WHERE {client_sql()} IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY method, resource_path ORDER BY requests DESC, client_id) AS INTEGER) AS rank,
             requests / SUM(requests) OVER (PARTITION BY method, resource_path) AS share FROM c)
SELECT method, resource_path, rank, client_id, requests, share FROM r WHERE rank <= 3
"""


def requests_cube_stage_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct application clients for every grouping set of (stage, method)."""
    req = _requests(spark, tables_dir, ["stage", "method", "client_id"])
    client = F.when(F.length("client_id") >= S.MIN_CLIENT_ID_LENGTH, F.col("client_id"))
    out = req.cube("stage", "method").agg(
        (F.grouping("stage") == 1).alias("all_stages"),
        (F.grouping("method") == 1).alias("all_methods"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(client).alias("clients"),
    )
    return out.select("stage", "method", "all_stages", "all_methods", "requests", "clients")


REQUESTS_CUBE_STAGE_METHOD_SQL = REQUESTS_CTE + f"""
SELECT {leaf_sql('apigw.stage')} AS stage, {_METHOD} AS method,
       GROUPING({leaf_sql('apigw.stage')}) = 1 AS all_stages, GROUPING({_METHOD}) = 1 AS all_methods,
       COUNT(*) AS requests, COUNT(DISTINCT {client_sql()}) AS clients
FROM req GROUP BY CUBE ({leaf_sql('apigw.stage')}, {_METHOD})
"""


def status_pivot_by_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per gateway pivoted into status classes; the five columns add up."""
    req = _requests(spark, tables_dir, ["apigw_id", "status"])
    code = S.lenient_int("status")
    req = req.select("apigw_id", code.alias("code"))
    classes = [("s2xx", 200), ("s3xx", 300), ("s4xx", 400), ("s5xx", 500)]
    known = F.col("code").between(200, 599)
    return req.groupBy("apigw_id").agg(
        *[count_if(F.col("code").between(lo, lo + 99)).alias(name) for name, lo in classes],
        count_if(~F.coalesce(known, F.lit(False))).alias("other"),
    )


STATUS_PIVOT_BY_GATEWAY_SQL = REQUESTS_CTE + f"""
, r AS (SELECT {_GW} AS apigw_id, {int_sql(_STATUS)} AS code FROM req)
SELECT apigw_id,
  COUNT(*) FILTER (WHERE code BETWEEN 200 AND 299) AS s2xx,
  COUNT(*) FILTER (WHERE code BETWEEN 300 AND 399) AS s3xx,
  COUNT(*) FILTER (WHERE code BETWEEN 400 AND 499) AS s4xx,
  COUNT(*) FILTER (WHERE code BETWEEN 500 AND 599) AS s5xx,
  COUNT(*) FILTER (WHERE code IS NULL OR code NOT BETWEEN 200 AND 599) AS other
FROM r GROUP BY 1
"""


def tls_protocol_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (gateway, TLS version, HTTP protocol) and share of the gateway's traffic."""
    req = _requests(spark, tables_dir, ["apigw_id", "tls_version", "protocol"])
    counts = req.groupBy("apigw_id", "tls_version", "protocol").agg(F.count(F.lit(1)).alias("requests"))
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(Window.partitionBy("apigw_id")))


TLS_PROTOCOL_MIX_SQL = REQUESTS_CTE + f"""
SELECT {_GW} AS apigw_id, {leaf_sql('transaction.request.tls_version')} AS tls_version,
       {leaf_sql('transaction.request.protocol')} AS protocol, COUNT(*) AS requests,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY {_GW}) AS share
FROM req GROUP BY 1, 2, 3
"""


def user_agent_family_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct application clients per user-agent family."""
    req = _requests(spark, tables_dir, ["user_agent", "client_id"])
    client = F.when(F.length("client_id") >= S.MIN_CLIENT_ID_LENGTH, F.col("client_id"))
    return req.groupBy(S.user_agent_family("user_agent").alias("family")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct(client).alias("clients")
    )


USER_AGENT_FAMILY_MIX_SQL = REQUESTS_CTE + f"""
SELECT regexp_extract({leaf_sql('transaction.request.user_agent')}, '^[^/ (]*', 0) AS family,
       COUNT(*) AS requests, COUNT(DISTINCT {client_sql()}) AS clients
FROM req GROUP BY 1
"""


def payload_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per gateway in power-of-two payload buckets."""
    req = _requests(spark, tables_dir, ["apigw_id", "payload_length"])
    size = S.lenient_int("payload_length")
    req = req.select("apigw_id", size.alias("size"))
    return req.groupBy("apigw_id", S.pow2_bucket("size").alias("bucket")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("size").cast("long")).alias("bytes")
    )


PAYLOAD_SIZE_HISTOGRAM_SQL = REQUESTS_CTE + f"""
, r AS (SELECT {_GW} AS apigw_id, {int_sql(leaf_sql('transaction.response.payload_length'))} AS size FROM req)
SELECT apigw_id, CASE WHEN size = 0 THEN 0 WHEN size > 0 THEN CAST(1 AS BIGINT) << (length(bin(size)) - 1) END AS bucket,
       COUNT(*) AS requests, CAST(SUM(size) AS BIGINT) AS bytes
FROM r GROUP BY 1, 2
"""


def gateway_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day and gateway: requests, clients, errors, exact p95 latency, unparsable messages.

    One pass over the parsed requests: a single grouping-sets aggregation
    yields both (day, gateway, client) rows, which give the additive counts
    and the distinct clients, and (day, gateway, latency) rows, the
    histogram the exact p95 is read from.  Messages are parsed once.
    """
    req = _requests(spark, tables_dir, ["apigw_id", "client_id", "status", "latency"])
    req = req.select(
        "ano_mes_dia",
        "apigw_id",
        F.when(F.length("client_id") >= S.MIN_CLIENT_ID_LENGTH, F.col("client_id")).alias("client"),
        S.lenient_int("status").alias("code"),
        S.lenient_int("latency").alias("ms"),
        is_json_object("message").alias("is_object"),
    )
    keys = ["ano_mes_dia", "apigw_id"]
    sets = req.groupingSets([keys + ["client"], keys + ["ms"]], *keys, "client", "ms").agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("_n"),
        count_if(F.col("code").between(400, 599)).alias("_errors"),
        count_if(~F.col("is_object")).alias("_unparsable"),
    )
    by_client = sets.where(F.col("_set") == 1)
    base = by_client.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("requests"),
        F.count("client").alias("clients"),
        F.sum("_errors").cast("long").alias("errors"),
        F.sum("_unparsable").cast("long").alias("unparsable"),
    )
    hist = sets.where((F.col("_set") == 2) & F.col("ms").isNotNull()).select(*keys, "ms", F.col("_n").alias("_c"))
    p95 = percentiles_from_histogram(hist, keys, "ms", [95]).select(*keys, F.col("p95").cast("int").alias("p95_ms"))
    out = null_safe_join(base, p95, keys, "left")
    return out.select(*keys, "requests", "clients", "errors", "p95_ms", "unparsable")


GATEWAY_DAILY_SUMMARY_SQL = REQUESTS_CTE + f"""
, r AS (SELECT ano_mes_dia, {_GW} AS apigw_id, {client_sql()} AS client, {int_sql(_STATUS)} AS code,
               {int_sql(_LATENCY)} AS ms, j IS NULL AS bad FROM req),
base AS (SELECT ano_mes_dia, apigw_id, COUNT(*) AS requests, COUNT(DISTINCT client) AS clients,
                COUNT(*) FILTER (WHERE code BETWEEN 400 AND 599) AS errors, COUNT(*) FILTER (WHERE bad) AS unparsable
         FROM r GROUP BY 1, 2),
h AS (SELECT ano_mes_dia, apigw_id, ms, COUNT(*) AS c FROM r WHERE ms IS NOT NULL GROUP BY 1, 2, 3),
hc AS (SELECT *, SUM(c) OVER (PARTITION BY ano_mes_dia, apigw_id ORDER BY ms) AS cum,
              SUM(c) OVER (PARTITION BY ano_mes_dia, apigw_id) AS n FROM h),
p AS (SELECT ano_mes_dia, apigw_id, CAST(MIN(CASE WHEN cum >= (n * 95 + 99) // 100 THEN ms END) AS INTEGER) AS p95_ms FROM hc GROUP BY 1, 2)
SELECT b.ano_mes_dia, b.apigw_id, requests, clients, errors, p95_ms, unparsable
FROM base b LEFT JOIN p ON b.ano_mes_dia IS NOT DISTINCT FROM p.ano_mes_dia AND b.apigw_id IS NOT DISTINCT FROM p.apigw_id
"""


def latency_percentiles_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank p50/p95/p99 and mean gateway latency per (method, route).

    A single histogram per (route, latency), NULL latencies included as
    their own bucket, carries everything: n and the mean are sums over it,
    the percentiles a running count, and routes whose requests have no
    usable latency still get their row.
    """
    req = _requests(spark, tables_dir, ["method", "resource_path", "latency"])
    req = req.select("method", "resource_path", S.lenient_int("latency").alias("ms"))
    keys = ["method", "resource_path"]
    hist = req.groupBy(*keys, "ms").agg(F.count(F.lit(1)).alias("_c"))
    base = hist.groupBy(*keys).agg(
        F.sum(F.when(F.col("ms").isNotNull(), F.col("_c")).otherwise(0)).cast("long").alias("n"),
        (F.sum(F.col("ms").cast("long") * F.col("_c")) / F.sum(F.when(F.col("ms").isNotNull(), F.col("_c")))).alias("mean_ms"),
    )
    pct = percentiles_from_histogram(hist.where(F.col("ms").isNotNull()), keys, "ms", [50, 95, 99]).drop("n")
    out = null_safe_join(base, pct, keys, "left")
    return out.select(
        *keys, "n", *[F.col(f"p{p}").cast("int").alias(f"p{p}") for p in (50, 95, 99)], "mean_ms"
    )


LATENCY_PERCENTILES_BY_ROUTE_SQL = REQUESTS_CTE + f"""
, r AS (SELECT {_METHOD} AS method, {_PATH} AS resource_path, {int_sql(_LATENCY)} AS ms FROM req),
base AS (SELECT method, resource_path, COUNT(ms) AS n, AVG(ms) AS mean_ms FROM r GROUP BY 1, 2),
h AS (SELECT method, resource_path, ms, COUNT(*) AS c FROM r WHERE ms IS NOT NULL GROUP BY 1, 2, 3),
hc AS (SELECT *, SUM(c) OVER (PARTITION BY method, resource_path ORDER BY ms) AS cum,
              SUM(c) OVER (PARTITION BY method, resource_path) AS tot FROM h),
p AS (SELECT method, resource_path,
        CAST(MIN(CASE WHEN cum >= (tot * 50 + 99) // 100 THEN ms END) AS INTEGER) AS p50,
        CAST(MIN(CASE WHEN cum >= (tot * 95 + 99) // 100 THEN ms END) AS INTEGER) AS p95,
        CAST(MIN(CASE WHEN cum >= (tot * 99 + 99) // 100 THEN ms END) AS INTEGER) AS p99 FROM hc GROUP BY 1, 2)
SELECT b.method, b.resource_path, n, p50, p95, p99, mean_ms
FROM base b LEFT JOIN p ON b.method IS NOT DISTINCT FROM p.method AND b.resource_path IS NOT DISTINCT FROM p.resource_path
"""


def latency_percentiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 gateway latency per landing day and gateway.

    percentile_approx keeps a fixed-size sketch per group (rank error about
    1/accuracy of n), so months of logs cost bounded memory per group.
    """
    req = _requests(spark, tables_dir, ["apigw_id", "latency"])
    req = req.select("ano_mes_dia", "apigw_id", S.lenient_int("latency").alias("ms"))
    pct = F.percentile_approx("ms", [0.5, 0.95, 0.99], accuracy)
    out = req.groupBy("ano_mes_dia", "apigw_id").agg(F.count("ms").alias("n"), pct.alias("_p"))
    return out.select(
        "ano_mes_dia", "apigw_id", "n",
        *[F.col("_p")[i].cast("int").alias(name) for i, name in enumerate(["p50", "p95", "p99"])],
    )


def integration_overhead_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average gateway, backend and added latency per gateway route, over requests with both."""
    req = _requests(spark, tables_dir, ["apigw_id", "method", "resource_path", "latency", "integration_latency"])
    gw = S.lenient_int("latency")
    be = S.lenient_int("integration_latency")
    req = req.select("apigw_id", "method", "resource_path", gw.alias("gw"), be.alias("be"))
    pair = F.col("gw").isNotNull() & F.col("be").isNotNull()
    return req.groupBy("apigw_id", "method", "resource_path").agg(
        F.count(F.lit(1)).alias("requests"),
        count_if(pair).alias("pairs"),
        F.avg(F.when(pair, F.col("gw"))).alias("avg_gateway_ms"),
        F.avg(F.when(pair, F.col("be"))).alias("avg_integration_ms"),
        F.avg(F.when(pair, F.col("gw") - F.col("be"))).alias("avg_overhead_ms"),
    )


INTEGRATION_OVERHEAD_BY_ROUTE_SQL = REQUESTS_CTE + f"""
, r AS (SELECT {_GW} AS apigw_id, {_METHOD} AS method, {_PATH} AS resource_path,
               {int_sql(_LATENCY)} AS gw, {int_sql(leaf_sql('integration.response.latency'))} AS be FROM req)
SELECT apigw_id, method, resource_path, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE gw IS NOT NULL AND be IS NOT NULL) AS pairs,
       AVG(CASE WHEN gw IS NOT NULL AND be IS NOT NULL THEN gw END) AS avg_gateway_ms,
       AVG(CASE WHEN gw IS NOT NULL AND be IS NOT NULL THEN be END) AS avg_integration_ms,
       AVG(CASE WHEN gw IS NOT NULL AND be IS NOT NULL THEN gw - be END) AS avg_overhead_ms
FROM r GROUP BY 1, 2, 3
"""


def slowest_requests_top(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k slowest requests (each delivered copy counts), positions 1..k."""
    req = _requests(spark, tables_dir, ["request_id", "apigw_id", "method", "resource_path", "status", "latency"])
    req = req.select(
        S.lenient_int("latency").alias("latency_ms"), "request_id", "event_id", "apigw_id", "method", "resource_path", "status"
    ).where(F.col("latency_ms").isNotNull())
    order = [F.col("latency_ms").desc(), F.col("request_id").asc_nulls_last(), F.col("event_id").asc_nulls_last()]
    return rank_rows(req, order, k).select(
        "position", "latency_ms", "request_id", "event_id", "apigw_id", "method", "resource_path", "status"
    )


SLOWEST_REQUESTS_TOP_SQL = REQUESTS_CTE + f"""
, r AS (SELECT {int_sql(_LATENCY)} AS latency_ms, {leaf_sql('transaction.request.request_id')} AS request_id, event_id,
               {_GW} AS apigw_id, {_METHOD} AS method, {_PATH} AS resource_path, {_STATUS} AS status FROM req)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY latency_ms DESC, request_id ASC NULLS LAST, event_id ASC NULLS LAST) AS INTEGER) AS position, *
  FROM r WHERE latency_ms IS NOT NULL) WHERE position <= 100
"""


def latency_payload_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of gateway latency on payload size per (method, route)."""
    req = _requests(spark, tables_dir, ["method", "resource_path", "latency", "payload_length"])
    req = req.select(
        "method", "resource_path",
        S.lenient_int("payload_length").cast("double").alias("x"),
        S.lenient_int("latency").cast("double").alias("y"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    g = req.groupBy("method", "resource_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    fit = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    return g.select(
        "method", "resource_path", "n",
        slope.alias("slope"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


LATENCY_PAYLOAD_REGRESSION_SQL = REQUESTS_CTE + f"""
, r AS (SELECT {_METHOD} AS method, {_PATH} AS resource_path,
               CAST({int_sql(leaf_sql('transaction.response.payload_length'))} AS DOUBLE) AS x,
               CAST({int_sql(_LATENCY)} AS DOUBLE) AS y FROM req),
g AS (SELECT method, resource_path, COUNT(*) AS n, covar_pop(y, x) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy,
             AVG(x) AS mx, AVG(y) AS my FROM r WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2)
SELECT method, resource_path, n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM g
"""


def traffic_anomaly_hourly(spark: SparkSession, tables_dir: str, days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Gateway-hours whose requests depart from the same hour of the previous days.

    The baseline of hour h is the mean and population deviation of the counts
    at h - 1 day ... h - `days` days, with 0 for hours without requests.  Each
    hourly count is sent forward to the `days` hours it is a baseline for and
    summed there, so the dense (gateway, hour) grid is never built.  Sums of
    counts and squares are integers, so mean and deviation are exact.
    """
    req = _requests(spark, tables_dir, ["apigw_id", "request_time"])
    hour = F.date_trunc("hour", S.parse_request_time("request_time"))
    hours = req.select("apigw_id", hour.alias("hour")).where(F.col("hour").isNotNull())
    all_counts = hours.groupBy("apigw_id", "hour").agg(F.count(F.lit(1)).alias("requests"))
    # the span's first hour comes from the same aggregate, so its exchange is reused
    first_hour = all_counts.agg(F.min("hour")).scalar()
    counts = all_counts.where(F.col("apigw_id").isNotNull())
    shifted = counts.select(
        "apigw_id",
        F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_k"),
        "hour",
        "requests",
    ).select(
        "apigw_id",
        (F.col("hour") + F.make_dt_interval(days=F.col("_k"))).alias("hour"),
        F.col("requests").alias("_c"),
    )
    base = shifted.groupBy("apigw_id", "hour").agg(
        F.sum("_c").alias("_s1"), F.sum(F.col("_c") * F.col("_c")).alias("_s2")
    )
    cur = counts.where(F.col("hour") >= first_hour + F.expr(f"INTERVAL {days} DAYS"))
    out = cur.join(base, ["apigw_id", "hour"], "left").fillna(0, ["_s1", "_s2"])
    mean = F.col("_s1") / days
    var_num = F.col("_s2") * days - F.col("_s1") * F.col("_s1")
    sd = F.sqrt(var_num.cast("double")) / days
    z = F.when(var_num > 0, (F.col("requests") - mean) / sd)
    return out.select(
        "apigw_id", "hour", "requests",
        mean.alias("baseline_mean"), sd.alias("baseline_sd"), z.alias("z"),
        F.coalesce(F.abs(z) >= threshold, F.lit(False)).alias("anomaly"),
    )


TRAFFIC_ANOMALY_HOURLY_SQL = REQUESTS_CTE + f"""
, h AS (SELECT {_GW} AS apigw_id, date_trunc('hour', {_TIME}) AS hour FROM req),
hv AS (SELECT * FROM h WHERE hour IS NOT NULL),
c AS (SELECT apigw_id, hour, COUNT(*) AS requests FROM hv WHERE apigw_id IS NOT NULL GROUP BY 1, 2),
base AS (
  SELECT c.apigw_id, c.hour, c.requests,
         (SELECT COALESCE(SUM(p.requests), 0) FROM c p WHERE p.apigw_id = c.apigw_id
            AND p.hour IN (c.hour - INTERVAL 1 DAY, c.hour - INTERVAL 2 DAY, c.hour - INTERVAL 3 DAY, c.hour - INTERVAL 4 DAY,
                           c.hour - INTERVAL 5 DAY, c.hour - INTERVAL 6 DAY, c.hour - INTERVAL 7 DAY)) AS s1,
         (SELECT COALESCE(SUM(p.requests * p.requests), 0) FROM c p WHERE p.apigw_id = c.apigw_id
            AND p.hour IN (c.hour - INTERVAL 1 DAY, c.hour - INTERVAL 2 DAY, c.hour - INTERVAL 3 DAY, c.hour - INTERVAL 4 DAY,
                           c.hour - INTERVAL 5 DAY, c.hour - INTERVAL 6 DAY, c.hour - INTERVAL 7 DAY)) AS s2
  FROM c WHERE c.hour >= (SELECT MIN(hour) FROM hv) + INTERVAL 7 DAY)
SELECT apigw_id, hour, requests, s1 / 7 AS baseline_mean, sqrt(CAST(s2 * 7 - s1 * s1 AS DOUBLE)) / 7 AS baseline_sd,
       CASE WHEN s2 * 7 - s1 * s1 > 0 THEN (requests - s1 / 7) / (sqrt(CAST(s2 * 7 - s1 * s1 AS DOUBLE)) / 7) END AS z,
       COALESCE(abs(CASE WHEN s2 * 7 - s1 * s1 > 0 THEN (requests - s1 / 7) / (sqrt(CAST(s2 * 7 - s1 * s1 AS DOUBLE)) / 7) END) >= 3, false) AS anomaly
FROM base
"""
