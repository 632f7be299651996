"""Ingest jobs: raw landing files into the nested JSON table and the flat Parquet table.

Each job scans only the folders of the requested days (both folder
layouts), splits and parses every envelope, explodes its events (an empty
or NULL list gives none), parses each message once and reshapes it.  The
day key is the landing folder's day, not the request time.  Writes replace
only the days being ingested, so a rerun is idempotent and other days are
untouched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.operators.events import explode_events, parse_messages, strip_envelope, with_folder_day
from tollgate.operators.joins import broadcast_if_rows
from tollgate.operators.reshape import to_flat, to_nested
from tollgate.plans.erasure import without_erased
from tollgate.plans.replacement import finish_replacements
from tollgate.schemas import DAY_COLUMN
from tollgate.sinks import MANY_FILES, write_json_table, write_parquet_table, write_partitioned_json
from tollgate.sources.raw import day_prefixes, raw_file_names, scan_raw_logs

# Landing files that one task reads before their envelopes are dealt again.
FILES_READ_PER_TASK = 2000


def one_file_per_day_and_task(envelopes: DataFrame, names: DataFrame) -> DataFrame:
    """The envelopes, dealt so that no partition has those of two files (source_file, listed in `names`) of one day.

    The first partition has the first file of every day, the second one the second,
    and so on.  A task that writes by day then gives each file one of its own.
    """
    own = Window.partitionBy(DAY_COLUMN).orderBy("source_file")
    numbers = with_folder_day(names).select("source_file", (F.row_number().over(own) - 1).alias("_number")).checkpoint()
    files, most = numbers.agg(F.count(F.lit(1)), F.max("_number")).first()
    if not files:
        return envelopes
    read = envelopes.coalesce(max(envelopes.sparkSession.sparkContext.defaultParallelism, files // FILES_READ_PER_TASK))
    dealt = read.join(broadcast_if_rows(numbers, files), "source_file")
    return dealt.repartitionById(most + 1, F.col("_number")).drop("_number")


def parsed_events(
    spark: SparkSession, landing_root: str, days: Iterable[int] | None, base: str | None = None, apart: bool = False
) -> DataFrame:
    """Parsed requests of the raw files of the given folder days (all days when None).

    With `apart`, no partition has requests of two files of one day.
    """
    prefixes = day_prefixes(days) if days is not None else None
    env = with_folder_day(scan_raw_logs(spark, landing_root, prefixes, base))
    if days is not None:
        env = env.where(env[DAY_COLUMN].isin([int(d) for d in days]))
    if apart:
        env = one_file_per_day_and_task(env, raw_file_names(spark, landing_root, prefixes, base))
    return parse_messages(strip_envelope(explode_events(env), (DAY_COLUMN,)))


def flat_rows(spark: SparkSession, landing_root: str, days: Iterable[int] | None, base: str | None = None) -> DataFrame:
    return to_flat(parsed_events(spark, landing_root, days, base))


def ingest_flat(
    spark: SparkSession,
    landing_root: str,
    table: str,
    table_path: str,
    days: Iterable[int],
    base: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Raw logs of the given days into the flat, typed Parquet table (partitioned by day).

    Rows are redistributed by day in advisory-size pieces before the write
    (a `rebalance`: adaptive execution splits a large day and packs small
    ones), so each day lands as a few right-sized files for one shuffle of
    the ingested rows.  With rebalance=False each landing file with requests
    gives a Parquet file of its own: many small files, for compaction to merge
    later.  Requests of erased clients are left out.
    Returns those days read back through the catalog.
    """
    days = [int(d) for d in days]
    finish_replacements(spark, table, table_path)
    rows = without_erased(to_flat(parsed_events(spark, landing_root, days, base, apart=not rebalance)), table_path)
    if rebalance:
        rows = rows.hint("rebalance", DAY_COLUMN)
    return write_parquet_table(spark, rows, table, table_path, DAY_COLUMN, days, **({} if rebalance else MANY_FILES))


def ingest_nested(
    spark: SparkSession,
    landing_root: str,
    table: str,
    table_path: str,
    days: Iterable[int],
    layout: str = "canonical",
    base: str | None = None,
) -> DataFrame:
    """Raw logs of the given days into a nested JSON table, registered in the catalog.

    Returns those days read back through the catalog.
    """
    days = [int(d) for d in days]
    nested = to_nested(parsed_events(spark, landing_root, days, base), layout=layout).hint("rebalance", DAY_COLUMN)
    return write_json_table(spark, nested, table, table_path, DAY_COLUMN, days)


def backfill_nested_days(
    spark: SparkSession,
    landing_root: str,
    out_path: str,
    days: Iterable[int] | None = None,
    layout: str = "canonical",
    base: str | None = None,
) -> None:
    """Nested JSON files for a range of days (all when None) in one scan and one
    write, partitioned by the folder day; no catalog entry."""
    nested = to_nested(parsed_events(spark, landing_root, days, base), layout=layout).hint("rebalance", DAY_COLUMN)
    write_partitioned_json(nested, out_path, DAY_COLUMN)

