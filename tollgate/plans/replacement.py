"""Replaces whole days of a day-partitioned Parquet table without risk to their rows.

Spark's overwrite removes a day's old files before it moves the new ones in, so a
job that dies in between would lose the day.  The new rows are therefore written
first as a copy in a hidden folder of the table, which is removed once the days
have been replaced.  If a copy is still there at the next ingest, compaction or
other replacement, that run was cut short, and its days are written again from
the copy before anything else happens.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tollgate.schemas import DAY_COLUMN
from tollgate.session import file_system, path_exists
from tollgate.sinks import register_partitions, write_parquet_table, write_partitioned

COPIES = "_replacing"


def sized_files(rows: DataFrame, key: str = DAY_COLUMN) -> DataFrame:
    """Deals rows so that each day becomes few files of the advisory size."""
    return rows.hint("rebalance", key)


def _write(spark: SparkSession, rows: DataFrame, table: str | None, table_path: str, days: list[int], key: str, **options) -> None:
    if table:
        write_parquet_table(spark, rows, table, table_path, key, days, **options)
    else:
        write_partitioned(rows, table_path, key, compression="snappy", **options)


def replace_days(
    spark: SparkSession,
    rows: DataFrame,
    table: str | None,
    table_path: str,
    days: Iterable[int],
    arrange: Callable[[DataFrame], DataFrame] = sized_files,
    key: str = DAY_COLUMN,
    **options,
) -> None:
    """Replaces the table's `days` by `rows`, which may read the table itself.

    `arrange` deals the rows to files, and `options` go to the Parquet writer.  A
    day without rows becomes empty if the table is in the catalog; `table` may be
    None for plain folders.
    """
    days = sorted({int(d) for d in days})
    if not days:
        return
    copy = f"{table_path.rstrip('/')}/{COPIES}/{uuid.uuid4().hex}"
    rows.write.partitionBy(key).parquet(copy)
    _write(spark, arrange(spark.read.schema(rows.schema).parquet(copy)), table, table_path, days, key, **options)
    where, files = file_system(spark, copy)
    files.delete(where, True)


def copies(spark: SparkSession, table_path: str) -> list[str]:
    """Folders with copies that runs left behind when they were cut short."""
    folder = f"{table_path.rstrip('/')}/{COPIES}"
    if not path_exists(spark, folder):
        return []
    where, files = file_system(spark, folder)
    return sorted(str(status.getPath()) for status in files.listStatus(where))


def finish_replacements(spark: SparkSession, table: str | None, table_path: str, key: str = DAY_COLUMN) -> list[int]:
    """Writes the days of runs that were cut short again from their copies; returns those days.

    Unfinished copies are ignored: their days still have all old files.  Used
    copies stay, marked `_RESTORED`, and can be removed by hand.
    """
    restored: list[int] = []
    for copy in copies(spark, table_path):
        where, files = file_system(spark, copy)
        if path_exists(spark, f"{copy}/_SUCCESS") and not path_exists(spark, f"{copy}/_RESTORED"):
            rows = spark.read.parquet(copy) if any(key in str(s.getPath()) for s in files.listStatus(where)) else None
            days = [r[0] for r in rows.select(key).distinct().collect()] if rows is not None else []
            if days:
                _write(spark, sized_files(rows, key), None, table_path, days, key)
                if table and spark.catalog.tableExists(table):
                    register_partitions(spark, table, key, days)
                    spark.catalog.refreshTable(table)
                restored += days
            files.create(file_system(spark, f"{copy}/_RESTORED")[0]).close()
    return sorted(set(restored))
