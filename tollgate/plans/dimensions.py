"""Dimension snapshot checks, history, merges and traffic joined to the catalogues.

Traffic is always aggregated to (day, key) before it meets a snapshot, so
the joins move one row per key and day, and snapshots are joined on both the
key and the day they describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.operators.events import request_leaves
from tollgate.operators.joins import sized_broadcast
from tollgate.operators.stats import count_if, null_safe_join
from tollgate.plans.duckdb_sql import REQUESTS_CTE, client_sql, leaf_sql
from tollgate.schemas import DAY_COLUMN, REPOSITORY_ATTRIBUTES
from tollgate.session import read_table, scratch_dir
from tollgate.sources.dimensions import KEYS, check_snapshot


def _client():
    return F.when(F.length("client_id") >= S.MIN_CLIENT_ID_LENGTH, F.col("client_id"))


def dimension_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot table and day: rows, NULL/empty keys, repeated keys, ok."""
    parts = []
    for name, key in KEYS.items():
        snap = read_table(spark, tables_dir, name).select(F.lit(name).alias("table_name"), DAY_COLUMN, F.col(key).alias("key"))
        parts.append(snap)
    snaps = parts[0].unionByName(parts[1]).unionByName(parts[2])
    per_key = snaps.groupBy("table_name", DAY_COLUMN, "key").agg(F.count(F.lit(1)).alias("_c"))
    empty = F.col("key").isNull() | (F.col("key") == "")
    out = per_key.groupBy("table_name", DAY_COLUMN).agg(
        F.sum("_c").cast("long").alias("rows"),
        F.sum(F.when(empty, F.col("_c")).otherwise(0)).cast("long").alias("null_keys"),
        count_if(~empty & (F.col("_c") > 1)).alias("repeated_keys"),
    )
    return out.withColumn("ok", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


DIMENSION_KEY_CHECK_SQL = """
WITH s AS (
  SELECT 'repositories' AS table_name, ano_mes_dia, nom_rpst_api_gtwy AS key FROM repositories
  UNION ALL SELECT 'gateways', ano_mes_dia, "codApiGtwy" FROM gateways
  UNION ALL SELECT 'owners', ano_mes_dia, sig FROM owners),
k AS (SELECT table_name, ano_mes_dia, key, COUNT(*) AS c FROM s GROUP BY ALL)
SELECT table_name, ano_mes_dia, CAST(SUM(c) AS BIGINT) AS rows,
       CAST(coalesce(SUM(c) FILTER (WHERE key IS NULL OR key = ''), 0) AS BIGINT) AS null_keys,
       COUNT(*) FILTER (WHERE key IS NOT NULL AND key <> '' AND c > 1) AS repeated_keys,
       coalesce(SUM(c) FILTER (WHERE key IS NULL OR key = ''), 0) = 0 AND COUNT(*) FILTER (WHERE key IS NOT NULL AND key <> '' AND c > 1) = 0 AS ok
FROM k GROUP BY 1, 2
"""


def _attrs_equal_prev(w: Window) -> F.Column:
    same = None
    for c in REPOSITORY_ATTRIBUTES:
        e = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = e if same is None else same & e
    return same


def repository_history_scd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each repository's attributes (type-2 history).

    A window per repository over its daily rows: the rows per key are the
    snapshot days, bounded by the calendar, not by traffic.
    """
    repos = read_table(spark, tables_dir, "repositories")
    w = Window.partitionBy("nom_rpst_api_gtwy").orderBy(DAY_COLUMN)
    flagged = repos.withColumn("_new", F.when(F.lag(DAY_COLUMN).over(w).isNull(), 1).when(_attrs_equal_prev(w), 0).otherwise(1))
    flagged = flagged.withColumn("_v", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = flagged.groupBy("nom_rpst_api_gtwy", "_v").agg(
        F.min(DAY_COLUMN).alias("valid_from"),
        F.max(DAY_COLUMN).alias("valid_to"),
        *[F.first(c).alias(c) for c in REPOSITORY_ATTRIBUTES],
    )
    last = F.max("_v").over(Window.partitionBy("nom_rpst_api_gtwy"))
    return versions.withColumn("is_current", F.col("_v") == last).select(
        "nom_rpst_api_gtwy", "valid_from", "valid_to", *REPOSITORY_ATTRIBUTES, "is_current"
    )


_ATTR_CHANGE_TEST = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in REPOSITORY_ATTRIBUTES)
_ATTR_LIST = ", ".join(REPOSITORY_ATTRIBUTES)
REPOSITORY_HISTORY_SCD_SQL = f"""
WITH f AS (SELECT *, CASE WHEN lag(ano_mes_dia) OVER w IS NULL OR {_ATTR_CHANGE_TEST} THEN 1 ELSE 0 END AS nw
           FROM repositories WINDOW w AS (PARTITION BY nom_rpst_api_gtwy ORDER BY ano_mes_dia)),
v AS (SELECT *, SUM(nw) OVER (PARTITION BY nom_rpst_api_gtwy ORDER BY ano_mes_dia ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver FROM f),
g AS (SELECT nom_rpst_api_gtwy, ver, MIN(ano_mes_dia) AS valid_from, MAX(ano_mes_dia) AS valid_to,
             {", ".join(f"first({c}) AS {c}" for c in REPOSITORY_ATTRIBUTES)} FROM v GROUP BY 1, 2)
SELECT nom_rpst_api_gtwy, valid_from, valid_to, {_ATTR_LIST},
       ver = MAX(ver) OVER (PARTITION BY nom_rpst_api_gtwy) AS is_current FROM g
"""


def merge_snapshot(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge one day's snapshot into the current repository table.

    New keys are inserted, present keys take the snapshot's attributes (a
    change of any attribute, NULL equal to NULL, adds a version), absent keys
    keep their row.  Merging the same snapshot again changes nothing.
    """
    day = snapshot.select(
        "nom_rpst_api_gtwy", *[F.col(c).alias(f"_s_{c}") for c in REPOSITORY_ATTRIBUTES], F.col(DAY_COLUMN).alias("_s_day")
    )
    j = current.join(day, "nom_rpst_api_gtwy", "full")
    has_snap = F.col("_s_day").isNotNull()
    has_cur = F.col("first_seen").isNotNull()
    changed = None
    for c in REPOSITORY_ATTRIBUTES:
        e = ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        changed = e if changed is None else changed | e
    # A snapshot older than the table's last day is stale: it does not overwrite.
    newer = has_snap & (~has_cur | (F.col("_s_day") >= F.col("last_seen")))
    return j.select(
        "nom_rpst_api_gtwy",
        *[F.when(newer, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in REPOSITORY_ATTRIBUTES],
        F.least("first_seen", "_s_day").alias("first_seen"),
        F.greatest("last_seen", "_s_day").alias("last_seen"),
        (
            F.coalesce("versions", F.lit(0))
            + F.when(~has_cur & has_snap, 1).when(newer & changed & (F.col("_s_day") != F.col("last_seen")), 1).otherwise(0)
        ).cast("int").alias("versions"),
    )


def upsert_repository_days(spark: SparkSession, snapshots: DataFrame, days: list[int], table_dir: str) -> str:
    """Merge each day's snapshot, in day order, into a persistent table.

    Each merge writes a new version folder under table_dir (the previous one
    is what it reads), so an interrupted run leaves the last complete
    version.  Returns the folder of the final version.
    """
    schema = (
        "nom_rpst_api_gtwy string, "
        + ", ".join(f"{c} string" for c in REPOSITORY_ATTRIBUTES)
        + ", first_seen int, last_seen int, versions int"
    )
    current = spark.createDataFrame([], schema)
    path = None
    check_snapshot(snapshots.where(F.col(DAY_COLUMN).isin(list(days))), "nom_rpst_api_gtwy", "repositories")
    for i, day in enumerate(sorted(days)):
        snap = snapshots.where(F.col(DAY_COLUMN) == day)
        merged = merge_snapshot(current, snap)
        path = f"{table_dir}/v{i:05d}-{day}"
        merged.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    return path


def upsert_repository_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current repository table after merging every daily snapshot in order."""
    repos = read_table(spark, tables_dir, "repositories")
    days = [r[0] for r in repos.select(DAY_COLUMN).distinct().orderBy(DAY_COLUMN).collect()]
    path = upsert_repository_days(spark, repos, days, scratch_dir(spark, "repository_dimension"))
    return spark.read.parquet(path).select(
        "nom_rpst_api_gtwy", *REPOSITORY_ATTRIBUTES, "first_seen", "last_seen", "versions"
    )


UPSERT_REPOSITORY_DIMENSION_SQL = f"""
WITH f AS (SELECT *, CASE WHEN lag(ano_mes_dia) OVER w IS NULL OR {_ATTR_CHANGE_TEST} THEN 1 ELSE 0 END AS nw,
                  row_number() OVER (PARTITION BY nom_rpst_api_gtwy ORDER BY ano_mes_dia DESC) AS rn
           FROM repositories WINDOW w AS (PARTITION BY nom_rpst_api_gtwy ORDER BY ano_mes_dia))
SELECT nom_rpst_api_gtwy,
       {", ".join(f"arg_max_null({c}, ano_mes_dia) AS {c}" for c in REPOSITORY_ATTRIBUTES)},
       MIN(ano_mes_dia) AS first_seen, MAX(ano_mes_dia) AS last_seen, CAST(SUM(nw) AS INTEGER) AS versions
FROM f GROUP BY 1
"""


def gateway_catalog_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's gateway traffic with the catalogue row valid then (latest snapshot at or before the day).

    An as-of join without pairing every traffic day with every snapshot:
    traffic and snapshot rows of a gateway are put in one day order and each
    traffic row takes the last snapshot seen so far.  A gateway's rows are its
    days, bounded by the calendar.
    """
    req = request_leaves(read_table(spark, tables_dir, "log_envelopes"), ["apigw_id"])
    traffic = req.groupBy(DAY_COLUMN, "apigw_id").agg(F.count(F.lit(1)).alias("requests"))
    gws = read_table(spark, tables_dir, "gateways").where(F.col("codApiGtwy").isNotNull())
    snaps = gws.select(
        F.col("codApiGtwy").alias("apigw_id"),
        F.col(DAY_COLUMN),
        F.lit(None).cast("long").alias("requests"),
        F.struct(F.col(DAY_COLUMN).alias("snapshot_day"), "nom_rpst_api_gtwy", "sigla").alias("_snap"),
        F.lit(0).alias("_order"),
    )
    # NULL ids share a window partition with no snapshot rows, so they find none
    known = traffic.select(
        "apigw_id", DAY_COLUMN, "requests", F.lit(None).cast(snaps.schema["_snap"].dataType).alias("_snap"), F.lit(1).alias("_order")
    )
    w = Window.partitionBy("apigw_id").orderBy(DAY_COLUMN, "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asof = snaps.unionByName(known).withColumn("_valid", F.last("_snap", ignorenulls=True).over(w))
    out = asof.where(F.col("_order") == 1).select(
        DAY_COLUMN, "apigw_id", "requests",
        F.col("_valid.snapshot_day").alias("snapshot_day"),
        F.col("_valid.nom_rpst_api_gtwy").alias("nom_rpst_api_gtwy"),
        F.col("_valid.sigla").alias("sigla"),
    )
    return out.select(
        DAY_COLUMN, "apigw_id", "requests", "snapshot_day",
        F.coalesce(F.col("snapshot_day") == F.col(DAY_COLUMN), F.lit(False)).alias("exact_day"),
        "nom_rpst_api_gtwy", "sigla",
    )


GATEWAY_CATALOG_ASOF_SQL = REQUESTS_CTE + f"""
, t AS (SELECT ano_mes_dia, {leaf_sql('apigw.apigw_id')} AS apigw_id, COUNT(*) AS requests FROM req GROUP BY 1, 2),
m AS (SELECT t.ano_mes_dia, t.apigw_id, MAX(g.ano_mes_dia) AS snapshot_day FROM t
      LEFT JOIN gateways g ON g."codApiGtwy" = t.apigw_id AND g.ano_mes_dia <= t.ano_mes_dia GROUP BY 1, 2)
SELECT t.ano_mes_dia, t.apigw_id, t.requests, m.snapshot_day, coalesce(m.snapshot_day = t.ano_mes_dia, false) AS exact_day,
       g.nom_rpst_api_gtwy, g.sigla
FROM t JOIN m ON t.ano_mes_dia = m.ano_mes_dia AND t.apigw_id IS NOT DISTINCT FROM m.apigw_id
LEFT JOIN gateways g ON g."codApiGtwy" = t.apigw_id AND g.ano_mes_dia = m.snapshot_day
"""


def unmatched_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per (day, repository name) that has no repository row that day."""
    req = request_leaves(read_table(spark, tables_dir, "log_envelopes"), ["repository_name", "client_id"])
    traffic = req.groupBy(DAY_COLUMN, "repository_name").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct(_client()).alias("clients")
    )
    repos = read_table(spark, tables_dir, "repositories").select(
        DAY_COLUMN, F.col("nom_rpst_api_gtwy").alias("repository_name")
    ).where(F.col("repository_name") != "").distinct()
    return traffic.join(repos, [DAY_COLUMN, "repository_name"], "left_anti")


UNMATCHED_REPOSITORIES_SQL = REQUESTS_CTE + f"""
, t AS (SELECT ano_mes_dia, {leaf_sql('repository_name')} AS repository_name, COUNT(*) AS requests,
               COUNT(DISTINCT {client_sql()}) AS clients FROM req GROUP BY 1, 2)
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM repositories r WHERE r.ano_mes_dia = t.ano_mes_dia AND r.nom_rpst_api_gtwy = t.repository_name)
"""


def unmatched_gateways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per (day, gateway id) with no gateway row that day, and whether it is listed another day."""
    req = request_leaves(read_table(spark, tables_dir, "log_envelopes"), ["apigw_id"])
    traffic = req.groupBy(DAY_COLUMN, "apigw_id").agg(F.count(F.lit(1)).alias("requests"))
    gws = read_table(spark, tables_dir, "gateways").select(DAY_COLUMN, F.col("codApiGtwy").alias("apigw_id"))
    unmatched = traffic.join(gws.distinct(), [DAY_COLUMN, "apigw_id"], "left_anti")
    listed = gws.select("apigw_id").distinct().withColumn("listed_other_day", F.lit(True))
    out = unmatched.join(listed, "apigw_id", "left")
    return out.select(
        DAY_COLUMN, "apigw_id", "requests", F.coalesce("listed_other_day", F.lit(False)).alias("listed_other_day")
    )


UNMATCHED_GATEWAYS_SQL = REQUESTS_CTE + f"""
, t AS (SELECT ano_mes_dia, {leaf_sql('apigw.apigw_id')} AS apigw_id, COUNT(*) AS requests FROM req GROUP BY 1, 2)
SELECT ano_mes_dia, apigw_id, requests,
       EXISTS (SELECT 1 FROM gateways g WHERE g."codApiGtwy" = t.apigw_id AND g.ano_mes_dia <> t.ano_mes_dia) AS listed_other_day
FROM t WHERE NOT EXISTS (SELECT 1 FROM gateways g WHERE g.ano_mes_dia = t.ano_mes_dia AND g."codApiGtwy" = t.apigw_id)
"""


def owner_traffic_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests rolled up by directorate > community > system code."""
    req = request_leaves(read_table(spark, tables_dir, "log_envelopes"), ["repository_name"])
    per_repo = req.groupBy(DAY_COLUMN, "repository_name").agg(F.count(F.lit(1)).alias("_n"))
    repos = read_table(spark, tables_dir, "repositories").select(
        F.col(DAY_COLUMN).alias("_rday"), "nom_rpst_api_gtwy", "sigla"
    )
    owners = read_table(spark, tables_dir, "owners").select(
        F.col(DAY_COLUMN).alias("_oday"), "sig", "nom_cmne", "nom_dret_cmne"
    )
    j = per_repo.join(
        sized_broadcast(repos),
        (per_repo["repository_name"] == repos["nom_rpst_api_gtwy"]) & (per_repo[DAY_COLUMN] == repos["_rday"]),
    )
    j = j.join(sized_broadcast(owners), (j["sigla"] == owners["sig"]) & (j[DAY_COLUMN] == owners["_oday"]))
    out = j.rollup("nom_dret_cmne", "nom_cmne", "sig").agg(
        F.grouping_id().alias("_gid"), F.sum("_n").cast("long").alias("requests")
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return out.select(level.cast("int").alias("level"), "nom_dret_cmne", "nom_cmne", "sig", "requests")


OWNER_TRAFFIC_ROLLUP_SQL = REQUESTS_CTE + f"""
, j AS (SELECT o.nom_dret_cmne, o.nom_cmne, o.sig FROM req
        JOIN repositories r ON r.nom_rpst_api_gtwy = {leaf_sql('repository_name')} AND r.ano_mes_dia = req.ano_mes_dia
        JOIN owners o ON o.sig = r.sigla AND o.ano_mes_dia = req.ano_mes_dia)
SELECT CAST(3 - GROUPING(nom_dret_cmne) - GROUPING(nom_cmne) - GROUPING(sig) AS INTEGER) AS level,
       nom_dret_cmne, nom_cmne, sig, COUNT(*) AS requests
FROM j GROUP BY ROLLUP (nom_dret_cmne, nom_cmne, sig)
"""


def system_reuse_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reuse per owning system code over the whole span, across all its repositories' routes.

    Requests are counted per (day, repository, client, route) before any join.
    A single grouping-sets aggregation over those counts gives the per-system
    clients, routes and active days in one pass; the owners of those days are
    joined afterwards, at (system, day) grain.
    """
    keys = ["repository_name", "client_id", "method", "resource_path"]
    req = request_leaves(read_table(spark, tables_dir, "log_envelopes"), keys)
    calls = req.where(F.length("client_id") >= S.MIN_CLIENT_ID_LENGTH).groupBy(DAY_COLUMN, *keys).agg(F.count(F.lit(1)).alias("_calls"))
    repos = read_table(spark, tables_dir, "repositories").select(
        F.col(DAY_COLUMN).alias("_rday"), "nom_rpst_api_gtwy", "sigla"
    )
    owned_calls = calls.join(
        sized_broadcast(repos),
        (calls["repository_name"] == repos["nom_rpst_api_gtwy"]) & (calls[DAY_COLUMN] == repos["_rday"]),
    ).withColumn("_route", F.struct("method", "resource_path"))
    sets = owned_calls.groupingSets(
        [["sigla", "client_id"], ["sigla", "_route"], ["sigla", DAY_COLUMN]], "sigla", "client_id", "_route", DAY_COLUMN
    ).agg(F.grouping_id().alias("_set"), F.sum("_calls").alias("_n"))
    # grouping_id bits: client_id 4, _route 2, day 1 (set when the column is aggregated away)
    per = sets.groupBy("sigla").agg(
        F.sum(F.when(F.col("_set") == 3, 1).otherwise(0)).cast("long").alias("clients"),
        F.sum(F.when(F.col("_set") == 3, F.col("_n")).otherwise(0)).cast("long").alias("requests"),
        F.sum(F.when(F.col("_set") == 5, 1).otherwise(0)).cast("long").alias("routes"),
    )
    days = sets.where(F.col("_set") == 6).select("sigla", DAY_COLUMN)
    owners = read_table(spark, tables_dir, "owners").select(F.col(DAY_COLUMN).alias("_oday"), "sig", "nom_cmne")
    owned = days.join(owners, (days["sigla"] == owners["sig"]) & (days[DAY_COLUMN] == owners["_oday"]))
    owner = owned.groupBy("sigla").agg(F.first("sig").alias("sig"), F.max_by("nom_cmne", DAY_COLUMN).alias("nom_cmne"))
    out = null_safe_join(per, owner, ["sigla"], "left")
    return out.select(
        "sigla", "sig", "nom_cmne", "clients", (F.col("clients") - 1).alias("reuso"), "requests", "routes"
    )


SYSTEM_REUSE_SPAN_SQL = REQUESTS_CTE + f"""
, k AS (SELECT req.ano_mes_dia, r.sigla, {client_sql()} AS client, {leaf_sql('apigw.http_method')} AS method,
               {leaf_sql('apigw.resource_path')} AS resource_path FROM req
        JOIN repositories r ON r.nom_rpst_api_gtwy = {leaf_sql('repository_name')} AND r.ano_mes_dia = req.ano_mes_dia
        WHERE {client_sql()} IS NOT NULL),
p AS (SELECT sigla, COUNT(DISTINCT client) AS clients, COUNT(*) AS requests,
             COUNT(DISTINCT {{'m': method, 'p': resource_path}}) AS routes FROM k GROUP BY 1),
o AS (SELECT d.sigla, arg_max_null(o.nom_cmne, o.ano_mes_dia) AS nom_cmne, MIN(o.sig) AS sig
      FROM (SELECT DISTINCT sigla, ano_mes_dia FROM k) d JOIN owners o ON o.sig = d.sigla AND o.ano_mes_dia = d.ano_mes_dia GROUP BY 1)
SELECT p.sigla, o.sig, o.nom_cmne, clients, clients - 1 AS reuso, requests, routes
FROM p LEFT JOIN o ON p.sigla IS NOT DISTINCT FROM o.sigla
"""
