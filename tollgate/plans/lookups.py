"""Arranges the flat log table so that looking up one value reads little of it.

Clients and routes are laid along a space-filling curve: each takes every other
bit of a row's place, so the rows of one client lie in few files, and those of
one route too.  Request ids are all different; each file gets a Bloom filter of
its own.  Parquet readers then skip the files that can't hold the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.plans.replacement import finish_replacements, replace_days
from tollgate.schemas import DAY_COLUMN

CLIENT, ROUTE, REQUEST = "cod_idef_clie_gerd", "nom_rcur_api", "cod_requ_api"
FILES = 8

# Bits of the curve taken from each column; places with equal bits are ranked by client and route.
CURVE_BITS = 6


def curve_place(one: str, other: str, bits: int = CURVE_BITS) -> Column:
    """The place of a pair of values on the curve: bits of their hashes in turn, 2 to the power of 2 * bits places."""
    out = F.lit(0).cast("long")
    for bit in range(bits):
        for k, column in enumerate((one, other)):
            own = F.shiftrightunsigned(F.xxhash64(column), 63 - bit).bitwiseAND(F.lit(1).cast("long"))
            out = out + F.shiftleft(own, 2 * (bits - bit) - 1 - k)
    return out


def arranged(rows: DataFrame, files: int = FILES, key: str = DAY_COLUMN) -> DataFrame:
    """Deals the rows of each day to `files` tasks of equal size along the curve (fewer if the day has fewer rows).

    A row's rank in its day is its rank at its place on the curve after the rows
    of the places before, so no task sorts a whole day.
    """
    placed = rows.withColumn("_place", curve_place(CLIENT, ROUTE))
    here = Window.partitionBy(key, "_place").orderBy(CLIENT, ROUTE, REQUEST)
    placed = placed.withColumn("_rank", F.row_number().over(here))
    places = placed.groupBy(key, "_place").agg(F.count(F.lit(1)).alias("_n"))
    day = Window.partitionBy(key)
    before = F.coalesce(F.sum("_n").over(day.orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = places.select(key, "_place", before.alias("_before"), F.sum("_n").over(day).alias("_all"))
    days = [r[0] for r in places.select(key).distinct().orderBy(key).collect()]
    number = F.floor((F.col("_before") + F.col("_rank") - 1) * F.least("_all", F.lit(files)) / F.col("_all"))
    task = (F.array_position(F.array(*map(F.lit, days)), F.col(key)) - 1) * files + number if days else F.lit(0)
    dealt = placed.join(places, [key, "_place"]).withColumn("_task", task.cast("int"))
    return dealt.repartitionById(max(1, len(days) * files), F.col("_task")).sortWithinPartitions(key, "_place", CLIENT, ROUTE).select(*rows.columns)


def arrange_for_lookups(spark: SparkSession, table: str | None, table_path: str, files: int = FILES) -> None:
    """Rewrites each day of the flat table into `files` files, with the same rows."""
    finish_replacements(spark, table, table_path)
    rows = spark.read.parquet(table_path)
    per_day = rows.groupBy(DAY_COLUMN).agg(F.count(F.lit(1)).alias("n")).collect()
    if per_day:
        largest = max(r["n"] for r in per_day) // files + 1
        bloom = {f"parquet.bloom.filter.enabled#{REQUEST}": "true", f"parquet.bloom.filter.expected.ndv#{REQUEST}": str(largest)}
        replace_days(spark, rows, table, table_path, [r[DAY_COLUMN] for r in per_day], lambda df: arranged(df, files), **bloom)


def lookup_cost(spark: SparkSession, table_path: str, column: str, value: str) -> tuple[int, int]:
    """(rows with exactly that text, rows that the scan took from the files to find them)."""
    found = spark.read.parquet(table_path).where(F.col(column) == value).select(column)
    execution = found._jdf.queryExecution()
    rows = execution.toRdd().count()
    scans = execution.executedPlan().collectLeaves()
    return rows, sum(scans.apply(i).metrics().apply("numOutputRows").value() for i in range(scans.size()))


def lookup_costs(spark: SparkSession, table_path: str, lookups: list[tuple[str, str]]) -> DataFrame:
    """column_name, value, rows, rows_read and table_rows of each lookup."""
    total = spark.read.parquet(table_path).count()
    costs = [(column, value, *lookup_cost(spark, table_path, column, value), total) for column, value in lookups]
    return spark.createDataFrame(costs, "column_name string, value string, rows bigint, rows_read bigint, table_rows bigint")
