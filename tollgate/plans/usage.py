"""How clients use routes: together, in sequence, at the same time, and across catalogue changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.operators.events import request_leaves
from tollgate.operators.joins import sized_broadcast
from tollgate.operators.reuse import filter_clients
from tollgate.operators.stats import count_if
from tollgate.plans.dimensions import REPOSITORY_HISTORY_SCD_SQL, repository_history_scd
from tollgate.plans.duckdb_sql import REQUESTS_CTE, client_sql, int_sql, leaf_sql, time_sql
from tollgate.schemas import REPOSITORY_ATTRIBUTES
from tollgate.session import read_table

_METHOD, _PATH, _TIME = leaf_sql("apigw.http_method"), leaf_sql("apigw.resource_path"), leaf_sql("transaction.request.request_time")


def routes_used_together(spark: SparkSession, tables_dir: str, min_clients: int = 2) -> DataFrame:
    """Pairs of routes that at least `min_clients` application clients both use, with their lift.

    A route is a method and a resource path, whatever the gateway.  Routes with
    too few clients are dropped before any pair is formed, so a client's pairs
    are bounded by the routes in common use.
    """
    requests = filter_clients(request_leaves(read_table(spark, tables_dir, "log_envelopes"), ["method", "resource_path", "client_id"]))
    route = F.struct(F.col("resource_path").alias("path"), "method")
    used = requests.where(F.col("method").isNotNull() & F.col("resource_path").isNotNull()).select("client_id", route.alias("route")).distinct()
    clients = used.agg(F.count_distinct("client_id").alias("clients"))
    common = used.groupBy("route").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_clients)
    sets = used.join(common, "route").groupBy("client_id").agg(F.sort_array(F.collect_list(F.struct("route", "n"))).alias("routes"))
    first = sets.select("routes", F.posexplode("routes").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("routes", F.col("at") + 2, F.size("routes"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("clients_both")).where(F.col("clients_both") >= min_clients)
    return counts.crossJoin(F.broadcast(clients)).select(  # one row
        F.col("a.route.method").alias("method_a"),
        F.col("a.route.path").alias("resource_path_a"),
        F.col("b.route.method").alias("method_b"),
        F.col("b.route.path").alias("resource_path_b"),
        F.col("a.n").alias("clients_a"),
        F.col("b.n").alias("clients_b"),
        "clients_both",
        (F.col("clients_both") * F.col("clients") / (F.col("a.n") * F.col("b.n"))).alias("lift"),
    )


ROUTES_USED_TOGETHER_SQL = REQUESTS_CTE + f"""
, u AS (SELECT DISTINCT {client_sql()} AS c, {_METHOD} AS m, {_PATH} AS p FROM req
        WHERE {client_sql()} IS NOT NULL AND {_METHOD} IS NOT NULL AND {_PATH} IS NOT NULL),
n AS (SELECT m, p, COUNT(*) AS n FROM u GROUP BY 1, 2)
SELECT a.m AS method_a, a.p AS resource_path_a, b.m AS method_b, b.p AS resource_path_b, any_value(na.n) AS clients_a, any_value(nb.n) AS clients_b,
       COUNT(*) AS clients_both, COUNT(*) * (SELECT COUNT(DISTINCT c) FROM u) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM u a JOIN u b ON a.c = b.c AND (a.p < b.p OR a.p = b.p AND a.m < b.m)
     JOIN n na ON na.m = a.m AND na.p = a.p JOIN n nb ON nb.m = b.m AND nb.p = b.p
GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 2
"""


def _distinct_deliveries(requests: DataFrame) -> DataFrame:
    """Requests without redeliveries: equal id, timestamp and message count once."""
    return requests.dropDuplicates(["event_id", "event_ts", "message"])


# Calls of one client are dealt to tasks in blocks of this many.
BLOCK = 4096


def call_sequences(spark: SparkSession, tables_dir: str, longest: int = 3, gap_minutes: int = 30) -> DataFrame:
    """Sequences of 2 to `longest` consecutive calls that clients make within a session, with occurrences and clients.

    Every call gets its position in the client's history from its place within
    an hour and the calls of the hours before.  Blocks of positions then go to
    different tasks, so one very busy client doesn't hold up the job.
    """
    leaves = ["method", "resource_path", "client_id", "request_time"]
    calls = filter_clients(_distinct_deliveries(request_leaves(read_table(spark, tables_dir, "log_envelopes"), leaves)))
    calls = calls.select("client_id", F.concat_ws(" ", "method", "resource_path").alias("step"), S.parse_request_time("request_time").alias("t"), "event_ts", "event_id", "message", "method", "resource_path")
    calls = calls.where(F.col("t").isNotNull() & F.col("method").isNotNull() & F.col("resource_path").isNotNull()).withColumn("hour", F.date_trunc("hour", "t"))
    in_hour = Window.partitionBy("client_id", "hour").orderBy("t", "event_ts", "event_id", "message")
    calls = calls.select("client_id", "hour", "step", "t", F.row_number().over(in_hour).alias("place"), F.lag("t").over(in_hour).alias("previous"))
    by_hour = Window.partitionBy("client_id").orderBy("hour")
    hours = calls.groupBy("client_id", "hour").agg(F.count(F.lit(1)).alias("n"), F.max("t").alias("last"))
    hours = hours.select(
        "client_id", "hour", F.coalesce(F.sum("n").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"), F.lag("last").over(by_hour).alias("last_before")
    )
    gap = F.unix_seconds("t") - F.unix_seconds(F.coalesce("previous", "last_before"))
    placed = calls.join(hours, ["client_id", "hour"]).select(
        "client_id", "step", (F.col("before") + F.col("place")).alias("at"), F.coalesce(gap > 60 * gap_minutes, F.lit(True)).alias("starts")
    )
    # the first calls of a block also end sequences of the block before
    own = F.floor(F.col("at") / BLOCK)
    blocks = F.when(F.col("at") % BLOCK < longest - 1, F.array(own, own - 1)).otherwise(F.array(own))
    order = Window.partitionBy("client_id", "block").orderBy("at")
    ahead = placed.withColumn("block", F.explode(blocks)).select(
        "client_id", "block", "at", F.array(*(F.lead("step", k).over(order) if k else F.col("step") for k in range(longest))).alias("steps"), F.array(*(F.lead("starts", k).over(order) for k in range(1, longest))).alias("breaks")
    )
    lengths = F.filter(F.sequence(F.lit(2), F.lit(longest)), lambda n: F.forall(F.slice("breaks", 1, n - 1), lambda b: ~F.coalesce(b, F.lit(True))))
    found = ahead.where(F.floor(F.col("at") / BLOCK) == F.col("block")).select("client_id", "steps", F.explode(lengths).alias("n"))
    return found.groupBy(F.slice("steps", F.lit(1), F.col("n")).alias("steps")).agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("client_id").alias("clients"))


CALL_SEQUENCES_SQL = REQUESTS_CTE + f"""
, d AS (SELECT DISTINCT event_id, event_ts, message, j FROM req),
c AS (SELECT {client_sql()} AS c, {_METHOD} || ' ' || {_PATH} AS step, {time_sql(_TIME)} AS t, event_ts, event_id, message FROM d),
o AS (SELECT *, row_number() OVER w AS i, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS new FROM c WHERE c IS NOT NULL AND t IS NOT NULL AND step IS NOT NULL
      WINDOW w AS (PARTITION BY c ORDER BY t, event_ts NULLS FIRST, event_id NULLS FIRST, message NULLS FIRST)),
s AS (SELECT *, SUM(CASE WHEN new THEN 1 ELSE 0 END) OVER (PARTITION BY c ORDER BY i) AS session FROM o),
n AS (SELECT c, [a.step, b.step] AS steps FROM s a JOIN s b USING (c, session) WHERE b.i = a.i + 1
      UNION ALL SELECT c, [a.step, b.step, d.step] FROM s a JOIN s b USING (c, session) JOIN s d USING (c, session) WHERE b.i = a.i + 1 AND d.i = a.i + 2)
SELECT steps, COUNT(*) AS occurrences, COUNT(DISTINCT c) AS clients FROM n GROUP BY 1
"""


def peak_concurrency_by_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most requests in flight at the same moment, per gateway and UTC date, and the first such moment.

    Starts and ends are summed per moment, then per hour; an hour begins with the
    sum of the hours before it, so a busy gateway's day is spread over 24 tasks.
    A request that runs past midnight counts on every date it touches.
    """
    requests = _distinct_deliveries(request_leaves(read_table(spark, tables_dir, "log_envelopes"), ["apigw_id", "request_time", "latency"]))
    start = F.unix_millis(S.parse_request_time("request_time"))
    spans = requests.select("apigw_id", start.alias("start"), (start + S.lenient_int("latency")).alias("end")).where(F.col("apigw_id").isNotNull() & (F.col("end") > F.col("start")))
    day = F.lit(86_400_000)
    days = spans.select("apigw_id", "start", "end", F.explode(F.sequence(F.floor(F.col("start") / day), F.floor((F.col("end") - 1) / day))).alias("day"))
    starts = F.struct(F.greatest("start", F.col("day") * day).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("requests"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("requests"))
    moments = days.select("apigw_id", "day", F.explode(F.array(starts, ends)).alias("m")).where(F.col("m.at") < (F.col("day") + 1) * day)
    moments = moments.groupBy("apigw_id", "day", "m.at").agg(F.sum("m.change").alias("change"), F.sum("m.requests").alias("requests")).withColumn("hour", F.floor(F.col("at") / 3_600_000))
    in_hour = Window.partitionBy("apigw_id", "day", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = moments.withColumn("level", F.sum("change").over(in_hour)).groupBy("apigw_id", "day", "hour").agg(
        F.sum("change").alias("change"), F.sum("requests").alias("requests"), F.max(F.struct("level", (-F.col("at")).alias("before"))).alias("top")
    )
    earlier = Window.partitionBy("apigw_id", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    top = F.struct((F.col("top.level") + F.coalesce(F.sum("change").over(earlier), F.lit(0))).alias("level"), F.col("top.before").alias("before"))
    peaks = hours.withColumn("top", top).groupBy("apigw_id", "day").agg(F.sum("requests").alias("requests"), F.max("top").alias("top"))
    return peaks.select(
        "apigw_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "requests", F.col("top.level").alias("peak"), F.timestamp_millis(-F.col("top.before")).alias("peak_at")
    )


PEAK_CONCURRENCY_BY_GATEWAY_SQL = REQUESTS_CTE + f"""
, d AS (SELECT DISTINCT event_id, event_ts, message, j FROM req),
r AS (SELECT {leaf_sql('apigw.apigw_id')} AS g, {time_sql(_TIME)} AS s, {int_sql(leaf_sql('transaction.response.latency'))} AS ms FROM d),
f AS (SELECT g, s, s + to_milliseconds(ms) AS e FROM r WHERE g IS NOT NULL AND s IS NOT NULL AND ms > 0),
p AS (SELECT g, CAST(x AS DATE) AS day, greatest(s, x) AS s, e FROM (SELECT *, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MILLISECOND, INTERVAL 1 DAY)) AS x FROM f)),
m AS (SELECT g, day, s AS t, 1 AS c FROM p UNION ALL SELECT g, day, e, -1 FROM p WHERE CAST(e AS DATE) = day),
l AS (SELECT g, day, t, SUM(SUM(c)) OVER (PARTITION BY g, day ORDER BY t) AS level FROM m GROUP BY 1, 2, 3),
b AS (SELECT g, day, MAX(level) AS peak FROM l GROUP BY 1, 2)
SELECT b.g AS apigw_id, b.day, (SELECT COUNT(*) FROM p WHERE p.g = b.g AND p.day = b.day) AS requests, CAST(peak AS BIGINT) AS peak,
       (SELECT MIN(t) FROM l WHERE l.g = b.g AND l.day = b.day AND level = peak) AS peak_at
FROM b
"""


def traffic_by_repository_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, clients and errors while each version of a repository's catalogue entry was in force.

    Requests are summed per repository, date and client first; only those sums
    meet the versions, by name and then by date.
    """
    by_start = Window.partitionBy("nom_rpst_api_gtwy").orderBy("valid_from")
    changed = [F.when((F.lag("valid_from").over(by_start).isNotNull()) & ~F.col(c).eqNullSafe(F.lag(c).over(by_start)), F.lit(c)) for c in REPOSITORY_ATTRIBUTES]
    versions = repository_history_scd(spark, tables_dir).select("nom_rpst_api_gtwy", "valid_from", F.lead("valid_from").over(by_start).alias("until"), F.array_compact(F.array(*changed)).alias("changed"))
    versions = sized_broadcast(versions.checkpoint())

    requests = request_leaves(read_table(spark, tables_dir, "log_envelopes"), ["repository_name", "request_time", "client_id", "status"])
    day = F.date_format(S.parse_request_time("request_time"), "yyyyMMdd").cast("int")
    is_error = F.coalesce(S.lenient_int("status").between(400, 599), F.lit(False))
    client = F.when(F.length("client_id") >= S.MIN_CLIENT_ID_LENGTH, F.col("client_id"))
    sums = requests.groupBy("repository_name", day.alias("day"), client.alias("client")).agg(F.count(F.lit(1)).alias("n"), count_if(is_error).alias("failed"))
    in_force = (F.col("repository_name") == F.col("nom_rpst_api_gtwy")) & (F.col("day") >= F.col("valid_from")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    traffic = sums.join(versions, in_force).groupBy("nom_rpst_api_gtwy", "valid_from").agg(
        F.sum("n").alias("requests"), F.count_distinct("client").alias("clients"), F.sum("failed").alias("errors")
    )
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    out = versions.join(traffic, ["nom_rpst_api_gtwy", "valid_from"], "left").select("nom_rpst_api_gtwy", "valid_from", "changed", none("requests"), none("clients"), none("errors"))
    return out.withColumn("error_rate", F.when(F.col("requests") > 0, F.col("errors") / F.col("requests")))


_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in REPOSITORY_ATTRIBUTES)
TRAFFIC_BY_REPOSITORY_VERSION_SQL = REQUESTS_CTE + f"""
, h AS ({REPOSITORY_HISTORY_SCD_SQL}),
v AS (SELECT nom_rpst_api_gtwy AS r, valid_from, lead(valid_from) OVER w AS until,
             CASE WHEN lag(valid_from) OVER w IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed
      FROM h WINDOW w AS (PARTITION BY nom_rpst_api_gtwy ORDER BY valid_from)),
q AS (SELECT {leaf_sql('repository_name')} AS name, CAST(strftime({time_sql(_TIME)}, '%Y%m%d') AS INTEGER) AS day,
             {client_sql()} AS client, {int_sql(leaf_sql('transaction.response.status'))} AS status FROM req)
SELECT r AS nom_rpst_api_gtwy, valid_from, any_value(changed) AS changed, COUNT(name) AS requests, COUNT(DISTINCT client) AS clients,
       COUNT(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors, CASE WHEN COUNT(name) > 0 THEN COUNT(*) FILTER (WHERE status BETWEEN 400 AND 599) / COUNT(name) END AS error_rate
FROM v LEFT JOIN q ON name = r AND day >= valid_from AND (until IS NULL OR day < until)
GROUP BY 1, 2
"""
