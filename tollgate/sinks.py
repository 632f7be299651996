"""Writers for the log tables and the reuse fact, with catalog registration.

Partitioned writes always replace only the partitions present in the new
result (dynamic partition overwrite), so a rerun of one day leaves every
other day untouched.  Tables are declared over their location with an
explicit schema, and the written partitions are registered by value, which
avoids listing the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# For writes of many small files: tasks move their own files when they end, instead of all being moved one by one after
# the last has ended.  Where a write replaces partitions, a partition's files are still put in place together.
MANY_FILES = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def write_partitioned(df: DataFrame, path: str, key: str, fmt: str = "parquet", mode: str = "overwrite", **options) -> None:
    """Write df partitioned by key; overwrite replaces only the partitions df has."""
    w = df.write.mode(mode).format(fmt).partitionBy(key).option("partitionOverwriteMode", "dynamic")
    for k, v in options.items():
        w = w.option(k, v)
    w.save(path)


def write_partitioned_json(df: DataFrame, path: str, key: str = "ano_mes_dia", mode: str = "overwrite") -> None:
    """JSON (gzip) partitioned by day, with no catalog entry."""
    write_partitioned(df, path, key, fmt="json", mode=mode, compression="gzip")


def declare_table(spark: SparkSession, name: str, schema: T.StructType, path: str, key: str, fmt: str) -> None:
    """CREATE TABLE IF NOT EXISTS over a location; refuses a name bound elsewhere.

    Columns that an existing table lacks are added to it; rows of older files
    have NULL there, and those files stay as they are.
    """
    if spark.catalog.tableExists(name):
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        if location and location[0]["data_type"].rstrip("/").replace("file:", "") != path.rstrip("/").replace("file:", ""):
            raise ValueError(f"table {name} already points at {location[0]['data_type']}, not {path}")
        known = {c.lower() for c in spark.table(name).columns}
        new = T.StructType([f for f in schema.fields if f.name.lower() not in known])
        if new.fields:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl(new)})")
        return
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(schema)}) USING {fmt} PARTITIONED BY ({key}) LOCATION '{path}'"
    )


def register_partitions(spark: SparkSession, name: str, key: str, values: Iterable) -> None:
    """Make written partitions known to the catalog (no file listing)."""
    specs = " ".join(f"PARTITION ({key}={int(v)})" for v in values)
    if specs:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")


def _empty_partition(spark: SparkSession, name: str, key: str, day: int) -> None:
    """Replaces one day's rows by none, so that a rerun without rows leaves no old ones behind."""
    columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(name).schema if f.name != key)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({key}={day}) SELECT {columns} WHERE false")


def write_table(
    spark: SparkSession, df: DataFrame, name: str, path: str, key: str, days: Iterable, fmt: str = "parquet", **options
) -> DataFrame:
    """Write df's partitions of `days` to path, declare the table, register the days.

    Returns the written days read back through the catalog.
    """
    days = sorted({int(d) for d in days})
    rows = Observation()
    counts = [F.count(F.when(F.col(key) == d, 1)).alias(str(d)) for d in days]
    write_partitioned(df.observe(rows, *counts) if days else df, path, key, fmt=fmt, **options)
    declare_table(spark, name, df.schema, path, key, fmt)
    register_partitions(spark, name, key, days)
    written = rows.get if days else {}
    for day in (d for d in days if not written.get(str(d))):
        _empty_partition(spark, name, key, day)
    spark.catalog.refreshTable(name)
    return spark.table(name).where(F.col(key).isin(days))


def write_parquet_table(spark: SparkSession, df: DataFrame, name: str, path: str, key: str, days: Iterable, **options) -> DataFrame:
    """Partitioned Parquet (Snappy) with catalog update: the fact and the flat table."""
    return write_table(spark, df, name, path, key, days, fmt="parquet", compression="snappy", **options)


def write_json_table(spark: SparkSession, df: DataFrame, name: str, path: str, key: str, days: Iterable) -> DataFrame:
    """Partitioned JSON (gzip) with catalog update: the nested log table."""
    return write_table(spark, df, name, path, key, days, fmt="json", compression="gzip")


def create_external_table(spark: SparkSession, name: str, schema: T.StructType, path: str, key: str, fmt: str = "json") -> DataFrame:
    """Declare a partitioned table over files already written and register
    every partition found there.  Declaring again changes nothing."""
    declare_table(spark, name, schema, path, key, fmt)
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
