"""Erases clients' requests from the flat log table, for good.

The ids to erase go into a list inside the table's folder, hidden from readers.
Every ingest leaves out the rows of listed clients, so reading the same landing
files again brings nothing back.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.plans.replacement import copies, finish_replacements, replace_days
from tollgate.schemas import DAY_COLUMN
from tollgate.session import path_exists

CLIENT = "cod_idef_clie_gerd"
LIST = "_privacy/erased_clients"


def _same_case(client: str | Column) -> Column:
    """A client id with A-Z in lower case; other letters and spaces count as they are."""
    return F.translate(client, ascii_uppercase, ascii_lowercase)


def erased_clients(spark: SparkSession, table_path: str) -> DataFrame | None:
    """(erased): all ids erased from a table so far; None if there never were any."""
    path = f"{table_path.rstrip('/')}/{LIST}"
    return spark.read.schema("erased string").parquet(path).distinct() if path_exists(spark, path) else None


def without_erased(rows: DataFrame, table_path: str) -> DataFrame:
    """Rows for the table at `table_path`, less those of erased clients."""
    erased = erased_clients(rows.sparkSession, table_path)
    return rows if erased is None else rows.join(erased, _same_case(CLIENT) == F.col("erased"), "left_anti")


def erase_clients(spark: SparkSession, table: str, table_path: str, ids: Iterable[str] | DataFrame) -> list[int]:
    """Erases all rows of the given client ids (a list, or a DataFrame with one column); returns the days that had some.

    Only those days are rewritten.  The ids are listed before any row goes, so a
    run that was cut short is completed by running it again, with or without ids.
    Warns of hidden copies from other runs that were cut short, since they may
    hold rows of these clients.
    """
    finish_replacements(spark, table, table_path)
    asked = ids.toDF("erased") if isinstance(ids, DataFrame) else spark.createDataFrame([(i,) for i in ids], "erased string")
    asked = asked.where(F.col("erased").isNotNull()).select(_same_case("erased").alias("erased")).distinct()
    known = erased_clients(spark, table_path)
    new = asked if known is None else asked.join(known, "erased", "left_anti")
    if not new.isEmpty():
        new.write.mode("append").parquet(f"{table_path.rstrip('/')}/{LIST}")
    listed = erased_clients(spark, table_path)
    if listed is None:
        return []
    rows = spark.read.parquet(table_path)
    days = [r[0] for r in rows.join(listed, _same_case(CLIENT) == F.col("erased"), "left_semi").select(DAY_COLUMN).distinct().collect()]
    replace_days(spark, without_erased(rows.where(F.col(DAY_COLUMN).isin(days)), table_path), table, table_path, days)
    if left := copies(spark, table_path):
        warnings.warn(f"remove these copies by hand, they may hold erased rows: {', '.join(left)}", stacklevel=2)
    return sorted(days)
