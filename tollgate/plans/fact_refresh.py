"""Keeping the git-mode reuse fact complete: the nightly refresh and its reconciliation.

The refresh keeps a durable record of the landing files that the fact already
holds.  A run takes the days that files not in the record belong to, rebuilds
those days from all of their files and adds the files to the record last, so a
run that stopped midway is simply done again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.operators.events import is_json_object, request_leaves, with_folder_day
from tollgate.operators.joins import sized_broadcast
from tollgate.plans.duckdb_sql import REQUESTS_CTE, client_sql, folder_day_sql, leaf_sql
from tollgate.plans.reuse_fact import BACKFILL_REUSE_FACT_GIT_SQL, FACT_KEY, default_fact_day, reuse_fact
from tollgate.schemas import DAY_COLUMN
from tollgate.session import read_table, scratch_dir
from tollgate.sinks import write_parquet_table


def _used_files(spark: SparkSession, record: str) -> DataFrame:
    try:
        return spark.read.schema("path string").parquet(record)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string")


def refresh_reuse_fact(
    spark: SparkSession,
    envelopes: DataFrame,
    files: DataFrame,
    repositories: DataFrame,
    owners: DataFrame,
    run_date: dt.date,
    table: str,
    path: str,
    record: str,
) -> DataFrame:
    """The run that starts at 00:00 UTC of run_date: builds the day before and every earlier day with new files.

    files is (path, landed_at); record is the folder that holds the used files'
    paths.  Only files landed before the run count.  Returns the whole fact table.
    """
    yesterday = default_fact_day(run_date)
    started = F.to_timestamp(F.lit(run_date))
    seen = files.where(F.col("landed_at") < started).select("path", S.folder_day("path").alias(DAY_COLUMN))
    seen = seen.where(F.col(DAY_COLUMN) <= yesterday)
    new = seen.join(_used_files(spark, record), "path", "left_anti").checkpoint()
    days = sorted({yesterday} | {r[0] for r in new.select(DAY_COLUMN).distinct().collect()})

    of_days = F.col(DAY_COLUMN).isin(days)
    wanted = seen.where(of_days).select(F.col("path").alias("source_file"))
    env = with_folder_day(envelopes).where(of_days).drop(DAY_COLUMN).join(sized_broadcast(wanted), "source_file", "left_semi")
    fact = reuse_fact(env, repositories.where(of_days), owners.where(of_days), days[0], days[-1], "git")
    write_parquet_table(spark, fact, table, path, FACT_KEY, days)
    new.select("path").write.mode("append").parquet(record)
    return spark.table(table)


def refresh_reuse_fact_nightly(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """The fact table after the runs for the date a week before run_date and for run_date itself."""
    out = scratch_dir(spark, "reuse-fact-nightly")
    table = out.rsplit("/", 1)[-1].replace("-", "_")
    names = ["log_envelopes", "landing_files", "repositories", "owners"]
    tables = [read_table(spark, tables_dir, n) for n in names]
    for date in (run_date - dt.timedelta(days=7), run_date):
        fact = refresh_reuse_fact(spark, *tables, date, table, f"{out}/fact", f"{out}/used_files")
    return fact


# The run for 1 April 2024 counts files that landed before it, of the days before it.
_SEEN = "landing_files WHERE landed_at < TIMESTAMP '2024-04-01'"
REFRESH_REUSE_FACT_NIGHTLY_SQL = BACKFILL_REUSE_FACT_GIT_SQL.replace(
    "FROM log_envelopes", f"FROM log_envelopes WHERE source_file IN (SELECT path FROM {_SEEN}) AND {folder_day_sql('source_file')} < 20240401"
)


def reconcile_reuse_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: its requests, how many each step of the git-mode fact drops, and how many the fact holds.

    Requests are counted per (day, repository) before the snapshots are joined.
    """
    req = request_leaves(read_table(spark, tables_dir, "log_envelopes"), ["client_id", "repository_name"])
    step = (
        F.when(~is_json_object(), "unparsable")
        .when(F.coalesce(F.length("client_id") < S.MIN_CLIENT_ID_LENGTH, F.lit(True)), "no_application")
    )
    counts = req.groupBy(DAY_COLUMN, "repository_name", step.alias("step")).agg(F.count(F.lit(1)).alias("_n"))

    owners = read_table(spark, tables_dir, "owners").select(DAY_COLUMN, F.col("sig").alias("sigla")).distinct()
    repos = read_table(spark, tables_dir, "repositories").select(DAY_COLUMN, F.col("nom_rpst_api_gtwy").alias("repository_name"), "sigla")
    listed = repos.join(sized_broadcast(owners.withColumn("_owned", F.lit(True))), [DAY_COLUMN, "sigla"], "left")
    listed = listed.groupBy(DAY_COLUMN, "repository_name").agg(F.coalesce(F.max("_owned"), F.lit(False)).alias("_owned"))
    found = counts.join(sized_broadcast(listed), [DAY_COLUMN, "repository_name"], "left")
    step = F.coalesce("step", F.when(F.col("_owned"), "in_fact").when(~F.col("_owned"), "no_owner").otherwise("no_repository"))
    steps = ["unparsable", "no_application", "no_repository", "no_owner", "in_fact"]
    return found.withColumn("step", step).groupBy(DAY_COLUMN).agg(
        F.sum("_n").alias("requests"), *[F.sum(F.when(F.col("step") == s, F.col("_n")).otherwise(0)).alias(s) for s in steps]
    )


RECONCILE_REUSE_FACT_SQL = REQUESTS_CTE + f"""
, s AS (SELECT ano_mes_dia, CASE
          WHEN j IS NULL THEN 'unparsable'
          WHEN {client_sql()} IS NULL THEN 'no_application'
          WHEN NOT EXISTS (SELECT 1 FROM repositories r WHERE r.ano_mes_dia = req.ano_mes_dia
                           AND r.nom_rpst_api_gtwy = {leaf_sql('repository_name')}) THEN 'no_repository'
          WHEN NOT EXISTS (SELECT 1 FROM repositories r JOIN owners o ON o.sig = r.sigla AND o.ano_mes_dia = r.ano_mes_dia
                           WHERE r.ano_mes_dia = req.ano_mes_dia AND r.nom_rpst_api_gtwy = {leaf_sql('repository_name')}) THEN 'no_owner'
          ELSE 'in_fact' END AS step FROM req)
SELECT ano_mes_dia, COUNT(*) AS requests, {', '.join(f"COUNT(*) FILTER (WHERE step = '{s}') AS {s}" for s in
       ('unparsable', 'no_application', 'no_repository', 'no_owner', 'in_fact'))}
FROM s GROUP BY 1
"""
