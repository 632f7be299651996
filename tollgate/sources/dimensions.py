"""Readers for the daily dimension snapshots.

Snapshots arrive as CSV (repositories, owners), gzip JSON (gateways) or
Parquet.  Every reader declares its schema (no inference pass over the data)
and accepts a snapshot-day predicate, which prunes partitions when the
snapshots are stored partitioned by day and is pushed to the scan otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.schemas import DAY_COLUMN, GATEWAY_SCHEMA, OWNER_SCHEMA, REPOSITORY_SCHEMA

SCHEMAS = {"repositories": REPOSITORY_SCHEMA, "gateways": GATEWAY_SCHEMA, "owners": OWNER_SCHEMA}
JSON_EXPORTS = {"gateways"}
KEYS = {"repositories": "nom_rpst_api_gtwy", "gateways": "codApiGtwy", "owners": "sig"}


# CSV exports keep NULL apart from empty text, and quotes, padding and line breaks as they are.
CSV_OPTIONS = {
    "header": True, "quoteAll": True, "escape": '"', "nullValue": "\\N", "emptyValue": "", "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*(change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in df.schema))


def _escape_null_mark(text: Column) -> Column:
    """A text that reads like the mark for NULL gets one more backslash in front."""
    return F.regexp_replace(text, r"^(\\+N)\z", r"\\$1")


def _unescape_null_mark(text: Column) -> Column:
    return F.regexp_replace(text, r"^\\(\\+N)\z", "$1")


def scan_dimension(spark: SparkSession, path: str, name: str, fmt: str | None = None, days=None) -> DataFrame:
    """A snapshot table from its exports: repositories, gateways or owners.

    Exports are CSV (as `write_snapshots` makes them), JSON lines or Parquet; by
    default JSON for gateways and CSV for the others.  In day-partitioned
    folders the day comes from the folder's name, and only files of the chosen
    `days` are opened.
    """
    schema, fmt = SCHEMAS[name], fmt or ("json" if name in JSON_EXPORTS else "csv")
    reader = spark.read.schema(schema)
    rows = _texts(reader.options(**CSV_OPTIONS).csv(path), _unescape_null_mark) if fmt == "csv" else reader.format(fmt).load(path)
    rows = rows.select(*schema.names)
    return rows.where(F.col(DAY_COLUMN).isin([int(d) for d in days])) if days is not None else rows


def load_snapshots(spark: SparkSession, exports: dict[str, str], days=None) -> DataFrame:
    """Rows of several snapshot tables, one after another; see `scan_dimension`.

    exports maps repositories, gateways or owners to its folder.  Columns that a
    table lacks are NULL.
    """
    out = None
    for name, path in exports.items():
        rows = scan_dimension(spark, path, name, days=days).withColumn("table_name", F.lit(name))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    keys = ["table_name", DAY_COLUMN, "codApiGtwy", "nom_rpst_api_gtwy", "sig"]
    return out.select(*[c for c in keys if c in out.columns], *[c for c in out.columns if c not in keys])


def write_snapshots(snapshot: DataFrame, name: str, path: str) -> None:
    """A snapshot table as daily exports: gateways as gzip JSON lines, the others as CSV."""
    rows = snapshot.select(*SCHEMAS[name].names)
    if name in JSON_EXPORTS:
        rows.write.partitionBy(DAY_COLUMN).json(path, compression="gzip")
    else:
        _texts(rows, _escape_null_mark).write.partitionBy(DAY_COLUMN).options(**CSV_OPTIONS).csv(path)


def check_snapshot(snapshot: DataFrame, key: str, label: str, day: str = DAY_COLUMN) -> int:
    """Validate a snapshot and return its row count, in one small job.

    Raises before any write when a snapshot day has a NULL or empty key or
    repeats a key.  The row count lets the caller decide on a broadcast.
    """
    per_key = snapshot.groupBy(day, key).agg(F.count(F.lit(1)).alias("copies"))
    bad = F.col(key).isNull() | (F.col(key) == "") | (F.col("copies") > 1)
    row = per_key.agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(bad, 1).otherwise(0)).alias("bad"),
        F.min(F.when(bad, F.struct(F.col(day), F.col(key), F.col("copies")))).alias("example"),
    ).collect()[0]
    if row["bad"]:
        ex = row["example"]
        raise ValueError(
            f"{label}: snapshot not ok, missing or repeated keys ({row['bad']} keys, e.g. {ex[0]}/{ex[1]!r} x{ex[2]})"
        )
    return int(row["rows"] or 0)
