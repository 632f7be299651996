"""The flat log table read straight from its files, whoever wrote them.

Writers have stored its columns with other types (every field as text, or
integers as BIGINT) and in other orders.  A folder's files share one writer, so
each folder is read with its files' own schema, and columns are matched by name
and turned into the declared types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions import scalars as S
from tollgate.schemas import DAY_COLUMN, FLAT_SCHEMA
from tollgate.session import file_system


def day_folders(spark: SparkSession, path: str, key: str = DAY_COLUMN) -> dict[int, str]:
    """The day partitions of a table folder."""
    where, files = file_system(spark, path)
    names = [str(f.getPath()) for f in files.listStatus(where) if f.isDirectory()]
    return {int(n.rsplit("=", 1)[1]): n for n in names if n.rsplit("/", 1)[1].startswith(f"{key}=")}


def conformed(column: str, stored: T.DataType, wanted: T.DataType) -> Column:
    """A column in its declared type; texts follow the rules for message fields."""
    if stored == wanted:
        return F.col(column)
    if isinstance(stored, T.StringType) and isinstance(wanted, T.IntegerType):
        return S.lenient_int(column)
    if isinstance(stored, T.StringType) and isinstance(wanted, T.TimestampType):
        return S.parse_request_time(column)
    return F.col(column).try_cast(wanted)


def scan_parquet_typed(spark: SparkSession, path: str, schema: T.StructType = FLAT_SCHEMA, key: str = DAY_COLUMN, days=None) -> DataFrame:
    """A day-partitioned Parquet folder under a declared schema, without a catalog; no file is rewritten.

    Columns that a folder lacks are NULL there, and others are left out.  Values
    that don't fit the declared type are NULL.  `days` limits the folders read.
    """
    by_types: dict[str, tuple[T.StructType, list[str]]] = {}
    for day, folder in sorted(day_folders(spark, path, key).items()):
        if days is None or day in days:
            own = spark.read.parquet(folder).schema
            kinds = str(sorted((f.name.lower(), f.dataType.simpleString()) for f in own))
            by_types.setdefault(kinds, (own, []))[1].append(folder)
    out = spark.createDataFrame([], schema)
    for own, folders in by_types.values():
        rows = spark.read.schema(own).option("basePath", path).parquet(*folders)
        stored = {f.name.lower(): f.dataType for f in own} | {key.lower(): rows.schema[key].dataType}
        columns = [
            (conformed(f.name, stored[f.name.lower()], f.dataType) if f.name.lower() in stored else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema
        ]
        out = out.unionAll(rows.select(*columns))
    return out
