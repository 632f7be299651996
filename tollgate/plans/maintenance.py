"""Table maintenance: compaction of small Parquet files and file manifests.

`compact_partitions` rewrites chosen day partitions in place.  The rows of
those days are redistributed with a `rebalance` on the day, so adaptive
execution cuts each day into advisory-size pieces: a small day becomes one
file, a large day a few, and no task receives a whole large day.  A copy of the
rows, already in those few files, stays beside the table until the days have been
replaced, so a run that dies at any moment loses nothing (see `replacement`).
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.plans.replacement import finish_replacements, replace_days, sized_files


def _norm(path: str) -> str:
    p = path
    if p.startswith("file:"):
        p = "/" + p[len("file:"):].lstrip("/")
    return os.path.normpath(p).rstrip("/")


def paths_overlap(a: str, b: str) -> bool:
    """True when a is, contains, or lies inside b."""
    x, y = _norm(a), _norm(b)
    return x == y or x.startswith(y + "/") or y.startswith(x + "/")


def compact_to(spark: SparkSession, table_path: str, day: int, dest: str, n_files: int = 1, key: str = "ano_mes_dia") -> DataFrame:
    """Rewrite one day partition as exactly n_files Parquet files in dest.

    dest must not be, contain or lie inside the source table; that is
    checked before anything is read or written.  The partition is read from
    its own folder, so the files hold the table's other columns only.
    """
    if n_files < 1:
        raise ValueError("n_files must be at least 1")
    if paths_overlap(dest, table_path):
        raise ValueError(f"destination {dest} overlaps the source table {table_path}")
    src = f"{table_path.rstrip('/')}/{key}={int(day)}"
    rows = spark.read.parquet(src)
    rows.repartition(n_files).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def compact_partitions(
    spark: SparkSession, table: str, table_path: str, days: Iterable[int], key: str = "ano_mes_dia"
) -> DataFrame:
    """Merge the small files of the chosen day partitions, in place.

    Returns the whole table read after compaction.
    """
    finish_replacements(spark, table or None, table_path, key)
    days = sorted({int(d) for d in days})
    merged = sized_files(spark.read.parquet(table_path).where(F.col(key).isin(days)), key)
    replace_days(spark, merged, table or None, table_path, days, arrange=lambda copy: copy, key=key)
    return spark.read.parquet(table_path)


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Data files below path (hidden and marker files skipped): path, name, day, size."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        "path",
        S.file_basename("path").alias("file_name"),
        F.regexp_extract("path", r"ano_mes_dia=(\d+)", 1).cast("int").alias("ano_mes_dia"),
        "length",
        "modificationTime",
    )


def compact_and_compare(spark: SparkSession, table: str, table_path: str) -> DataFrame:
    """Compact every day that has several files; rows, files and bytes per day, before and after."""
    # read now: compaction replaces these files
    before = files_per_day(spark, table_path).checkpoint()
    days = [r[0] for r in before.where(F.col("files") > 1).select("ano_mes_dia").collect()]
    rows = compact_partitions(spark, table, table_path, days).groupBy("ano_mes_dia").agg(F.count(F.lit(1)).alias("rows"))
    after = files_per_day(spark, table_path).toDF("ano_mes_dia", "files_after", "bytes_after")
    return (
        rows.join(before.toDF("ano_mes_dia", "files_before", "bytes_before"), "ano_mes_dia")
        .join(after, "ano_mes_dia")
        .select("ano_mes_dia", "rows", "files_before", "bytes_before", "files_after", "bytes_after")
    )


def files_per_day(spark: SparkSession, path: str) -> DataFrame:
    """Number of data files and bytes per day partition."""
    return file_manifest(spark, path).groupBy("ano_mes_dia").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )
