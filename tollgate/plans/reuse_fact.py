"""The daily reuse fact: route reuse enriched with catalogue and ownership data.

Mode `git` groups by (repository name, method, route) and joins the
repository catalogue; mode `api` groups by (gateway id, method, route) and
joins the gateway catalogue.  Both then join the owners of the system code.
Joins are inner, so traffic without a catalogue or owner row leaves the fact.

The plan aggregates first and joins after: the joins see one row per
(day, key, route), never per request, and each day's snapshot is a small,
size-checked broadcast.  Repeated snapshot keys would multiply fact rows,
so they fail the run before anything is written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.operators import reuse as R
from tollgate.operators.events import request_leaves, with_folder_day
from tollgate.operators.joins import broadcast_if_rows, check_mode
from tollgate.plans.duckdb_sql import REQUESTS_CTE, client_sql, folder_day_sql, leaf_sql
from tollgate.schemas import DAY_COLUMN, FACT_COLUMNS
from tollgate.session import read_table, scratch_dir
from tollgate.sinks import write_parquet_table
from tollgate.sources.dimensions import check_snapshot

FACT_KEY = "ano_mes_dia_tran"
_MODE_KEY = {"git": ("repository_name", "nom_rpst_api_gtwy"), "api": ("apigw_id", "codApiGtwy")}


def default_fact_day(run_date: _dt.date | None = None) -> int:
    """The day before the run date, by calendar."""
    return S.relative_day_key(run_date or _dt.date.today(), -1)


def fact_requests_from_envelopes(envelopes: DataFrame, first_day: int, last_day: int, mode: str = "git") -> DataFrame:
    """(ano_mes_dia, key, method, resource_path, client_id) of the envelopes of folder days first..last."""
    log_key, _ = _MODE_KEY[check_mode(mode)]
    env = with_folder_day(envelopes).where(F.col(DAY_COLUMN).between(first_day, last_day))
    req = request_leaves(env.drop(DAY_COLUMN), [log_key, "method", "resource_path", "client_id"])
    return req.select(DAY_COLUMN, F.col(log_key).alias("_key"), "method", "resource_path", "client_id")


# flat table columns feeding the fact: day, repository or gateway, method, route, client
_FLAT_KEY = {"git": "nom_rpst_api_gtwy", "api": "cod_api_gtwy"}


def fact_requests_from_flat(flat: DataFrame, first_day: int, last_day: int, mode: str = "git") -> DataFrame:
    """The same requests from the flat table: the day filter prunes its partitions and
    only four columns are read, so a daily run touches one day of columnar data."""
    check_mode(mode)
    return flat.where(F.col(DAY_COLUMN).between(first_day, last_day)).select(
        DAY_COLUMN,
        F.col(_FLAT_KEY[mode]).alias("_key"),
        F.col("nom_meto_api").alias("method"),
        F.col("nom_rcur_api").alias("resource_path"),
        F.col("cod_idef_clie_gerd").alias("client_id"),
    )


def reuse_fact_from_requests(
    requests: DataFrame, catalogue: DataFrame, owners: DataFrame, first_day: int, last_day: int, mode: str = "git"
) -> DataFrame:
    """Fact rows from (ano_mes_dia, _key, method, resource_path, client_id) requests,
    each day joined to its own snapshots."""
    check_mode(mode)
    _, dim_key = _MODE_KEY[mode]
    reuse = R.route_reuse(R.filter_clients(requests), [DAY_COLUMN, "_key", "method", "resource_path"])

    cat = catalogue.where(F.col(DAY_COLUMN).between(first_day, last_day))
    own = owners.where(F.col(DAY_COLUMN).between(first_day, last_day))
    # one small job per snapshot: keys validated and rows counted for the broadcast decision
    cat_rows = check_snapshot(cat, dim_key, f"{mode} catalogue")
    own_rows = check_snapshot(own, "sig", "owners")

    cat = cat.withColumnRenamed(DAY_COLUMN, "_cat_day")
    joined = reuse.join(
        broadcast_if_rows(cat, cat_rows),
        (reuse["_key"] == cat[dim_key]) & (reuse[DAY_COLUMN] == cat["_cat_day"]),
        "inner",
    )
    own = own.withColumnRenamed(DAY_COLUMN, "_own_day")
    joined = joined.join(
        broadcast_if_rows(own, own_rows), (joined["sigla"] == own["sig"]) & (joined[DAY_COLUMN] == own["_own_day"]), "inner"
    ).withColumn(FACT_KEY, F.col(DAY_COLUMN))
    return joined.select(*[F.col(src).alias(dst) for dst, src in FACT_COLUMNS])


def reuse_fact(
    envelopes: DataFrame, catalogue: DataFrame, owners: DataFrame, first_day: int, last_day: int, mode: str = "git"
) -> DataFrame:
    """Fact rows for folder days first_day..last_day from the delivered envelopes."""
    requests = fact_requests_from_envelopes(envelopes, first_day, last_day, mode)
    return reuse_fact_from_requests(requests, catalogue, owners, first_day, last_day, mode)


def reuse_fact_from_flat(
    flat: DataFrame, catalogue: DataFrame, owners: DataFrame, first_day: int, last_day: int, mode: str = "git"
) -> DataFrame:
    """Fact rows for days first_day..last_day from the flat log table (the daily production path)."""
    requests = fact_requests_from_flat(flat, first_day, last_day, mode)
    return reuse_fact_from_requests(requests, catalogue, owners, first_day, last_day, mode)


def build_reuse_fact(
    spark: SparkSession,
    envelopes: DataFrame,
    catalogue: DataFrame,
    owners: DataFrame,
    day: int,
    mode: str,
    table: str,
    path: str,
) -> DataFrame:
    """Write one day's fact to a Parquet table partitioned by ano_mes_dia_tran.

    A rerun replaces that day only.  Returns the day read back from the table.
    """
    fact = reuse_fact(envelopes, catalogue, owners, day, day, mode)
    return write_parquet_table(spark, fact, table, path, FACT_KEY, [day])


def build_reuse_fact_from_flat(
    spark: SparkSession,
    flat: DataFrame,
    catalogue: DataFrame,
    owners: DataFrame,
    day: int,
    mode: str,
    table: str,
    path: str,
) -> DataFrame:
    """As build_reuse_fact, reading the day's partition of the flat log table."""
    fact = reuse_fact_from_flat(flat, catalogue, owners, day, day, mode)
    return write_parquet_table(spark, fact, table, path, FACT_KEY, [day])


def backfill_reuse_fact(
    spark: SparkSession,
    envelopes: DataFrame,
    catalogue: DataFrame,
    owners: DataFrame,
    first_day: int,
    last_day: int,
    mode: str,
    table: str,
    path: str,
) -> DataFrame:
    """One job for a range of days; equal to running each day alone, since every
    group and join carries the day.

    Replaces the range's days, as the landing folders name them (a 31 June is a
    day like any other), and empties days that the table has and the logs lack.
    """
    fact = reuse_fact(envelopes, catalogue, owners, first_day, last_day, mode).hint("rebalance", FACT_KEY)
    days = with_folder_day(envelopes.select("source_file")).select(DAY_COLUMN).distinct()
    if spark.catalog.tableExists(table):
        days = days.union(spark.table(table).select(FACT_KEY).distinct())
    in_range = [r[0] for r in days.where(F.col(DAY_COLUMN).between(first_day, last_day)).distinct().collect()]
    return write_parquet_table(spark, fact, table, path, FACT_KEY, in_range)


def _latest_log_day(envelopes: DataFrame) -> int:
    return with_folder_day(envelopes).agg(F.max(DAY_COLUMN)).collect()[0][0]


def _span(envelopes: DataFrame) -> tuple[int, int]:
    row = with_folder_day(envelopes).agg(F.min(DAY_COLUMN), F.max(DAY_COLUMN)).collect()[0]
    return row[0], row[1]


def _run(spark: SparkSession, tables_dir: str, mode: str, label: str, span: bool) -> DataFrame:
    env = read_table(spark, tables_dir, "log_envelopes")
    catalogue = read_table(spark, tables_dir, "repositories" if mode == "git" else "gateways")
    owners = read_table(spark, tables_dir, "owners")
    out_dir = scratch_dir(spark, label)
    table = out_dir.rsplit("/", 1)[-1].replace("-", "_")
    if span:
        first, last = _span(env)
        return backfill_reuse_fact(spark, env, catalogue, owners, first, last, mode, table, out_dir)
    day = _latest_log_day(env)
    return build_reuse_fact(spark, env, catalogue, owners, day, mode, table, out_dir)


def build_reuse_fact_git(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode git fact for the latest landing day, written and read back from its table."""
    return _run(spark, tables_dir, "git", "reuse_fact_git", span=False)


def build_reuse_fact_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode api fact for the latest landing day, written and read back from its table."""
    return _run(spark, tables_dir, "api", "reuse_fact_api", span=False)


def backfill_reuse_fact_git(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode git fact for every landing day of the logs, in one job."""
    return _run(spark, tables_dir, "git", "reuse_fact_backfill", span=True)


def _fact_sql(mode: str, day_filter: str) -> str:
    key_leaf = "repository_name" if mode == "git" else "apigw.apigw_id"
    dim, dim_key = ("repositories", "nom_rpst_api_gtwy") if mode == "git" else ("gateways", '"codApiGtwy"')
    repo = "c.nom_rpst_api_gtwy"
    return REQUESTS_CTE + f"""
, k AS (SELECT ano_mes_dia, {leaf_sql(key_leaf)} AS key, {leaf_sql('apigw.http_method')} AS method,
               {leaf_sql('apigw.resource_path')} AS resource_path, {client_sql()} AS client FROM req
        WHERE {client_sql()} IS NOT NULL AND {day_filter}),
g AS (SELECT ano_mes_dia, key, method, resource_path, COUNT(DISTINCT client) - 1 AS reuso, COUNT(*) AS total FROM k GROUP BY 1, 2, 3, 4)
SELECT g.resource_path AS nom_rota_api, c.nom_ambi_hosg, g.method AS nom_meto_chma, {repo} AS nom_rpst_apli,
       c.int_aute_api, c.ind_pssu_docu_api, g.total AS num_requ_pont_fina_api_gtwy, o.grupo_suporte AS nom_agru_squd_rspl_api,
       c.nom_espf_api, c.nom_vip_dese, c.nom_vip_homo, c.nom_vip_prdu, o.sig, o.nom_cmne, o.nom_grup_supo, o.nom_dret_cmne,
       g.reuso AS num_calc_rtlo_api, g.ano_mes_dia AS ano_mes_dia_tran
FROM g JOIN {dim} c ON c.{dim_key} = g.key AND c.ano_mes_dia = g.ano_mes_dia
       JOIN owners o ON o.sig = c.sigla AND o.ano_mes_dia = g.ano_mes_dia
"""


_LATEST_DAY = f"ano_mes_dia = (SELECT MAX({folder_day_sql('source_file')}) FROM log_envelopes)"
BUILD_REUSE_FACT_GIT_SQL = _fact_sql("git", _LATEST_DAY)
BUILD_REUSE_FACT_API_SQL = _fact_sql("api", _LATEST_DAY)
BACKFILL_REUSE_FACT_GIT_SQL = _fact_sql("git", "true")
