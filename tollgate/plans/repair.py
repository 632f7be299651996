"""Finds and rebuilds days of the flat log table that don't match their landing files.

A day's rows are compared as a whole: their number and the sum of a hash of each
row.  That finds missing, repeated and exchanged rows whatever their order, with
one small row per day to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.plans.erasure import without_erased
from tollgate.plans.ingest import flat_rows, ingest_flat
from tollgate.plans.replacement import finish_replacements
from tollgate.schemas import DAY_COLUMN, FLAT_ORDER
from tollgate.sources.raw import landing_folders, raw_files


def day_sums(rows: DataFrame) -> DataFrame:
    """(day, rows, sum): number of rows and sum of row hashes per day."""
    # the hash function skips NULLs, so which columns are NULL is hashed as well
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in FLAT_ORDER))
    each = F.xxhash64(nulls, *FLAT_ORDER).cast("decimal(20,0)")
    return rows.groupBy(DAY_COLUMN).agg(F.count(F.lit(1)).alias("rows"), F.sum(each).alias("sum"))


def repair_flat_table(spark: SparkSession, landing_root: str, table: str, table_path: str, base: str | None = None) -> DataFrame:
    """Rebuilds damaged days; one row per folder day with landing files.

    Returns ano_mes_dia, expected_rows, found_rows, repaired and rows_after.
    Sound days keep their files, and rows of erased clients aren't missed.
    """
    finish_replacements(spark, table, table_path)
    files = raw_files(spark, landing_folders(spark, landing_root)).select(S.folder_day("path").alias(DAY_COLUMN)).where(F.col(DAY_COLUMN).isNotNull()).distinct()
    expected = day_sums(without_erased(flat_rows(spark, landing_root, None, base), table_path)).toDF(DAY_COLUMN, "expected_rows", "expected_sum")
    found = day_sums(spark.read.parquet(table_path)).toDF(DAY_COLUMN, "found_rows", "found_sum")
    days = files.join(expected, DAY_COLUMN, "left").join(found, DAY_COLUMN, "left")
    same = F.col("expected_sum").eqNullSafe(F.col("found_sum")) & F.col("expected_rows").eqNullSafe(F.col("found_rows"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    days = days.select(DAY_COLUMN, count("expected_rows"), count("found_rows"), (~same).alias("repaired")).checkpoint()
    damaged = [r[0] for r in days.where("repaired").select(DAY_COLUMN).collect()]
    if damaged:
        ingest_flat(spark, landing_root, table, table_path, damaged, base)
    after = spark.read.parquet(table_path).groupBy(DAY_COLUMN).agg(F.count(F.lit(1)).alias("rows_after"))
    return days.join(after, DAY_COLUMN, "left").select(DAY_COLUMN, "expected_rows", "found_rows", "repaired", count("rows_after"))
