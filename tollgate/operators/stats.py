"""Reusable aggregation building blocks that stay exact and skew-safe.

- `nearest_rank_percentiles`: exact percentiles without collecting a group's
  values: a histogram per (group, value) is built with a map-side combine,
  then a running count over the histogram picks the rank.  A group holds one
  histogram row per distinct value, however many requests it has.
- `null_safe_join`: equi-join on keys where NULL is a group value.
- `assign_sessions`: gap-based sessions per key, split by time bucket first
  so that one hot key is spread over many tasks, then stitched across
  buckets on the much smaller table of bucket-local sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys with NULL equal to NULL; the result keeps left's key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int], prefix: str = "p"
) -> DataFrame:
    """Per key: n (non-NULL values) and, for each P, the smallest value with at
    least P% of the n values at or below it.  Groups without values are absent."""
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    return percentiles_from_histogram(hist, keys, value, percents, prefix)


def percentiles_from_histogram(
    hist: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int], prefix: str = "p", count: str = "_c"
) -> DataFrame:
    """nearest_rank_percentiles from a (keys, value, count) histogram of non-NULL values."""
    hist = hist.withColumnRenamed(count, "_c") if count != "_c" else hist
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    hist = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
    aggs = [F.first("_n").alias("n")]
    for p in percents:
        # ceil(p * n / 100) in integer arithmetic
        target = F.floor((F.col("_n") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(f"{prefix}{p}"))
    return hist.groupBy(*keys).agg(*aggs)


def assign_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    bucket_seconds: int = 3600,
    out: str = "session_start",
) -> DataFrame:
    """Add the start time of each row's session: a session ends when the next
    row of the same key comes more than gap_seconds after the previous one.

    Rows are first ordered within (key, time bucket), so no task sees more
    than one bucket of a hot key.  Bucket-local sessions (one row each) are
    then stitched in key order, which touches far fewer rows than the input.
    """
    keys = list(keys)
    t = F.col(time_col)
    micros = F.unix_micros(t)
    gap_micros = gap_seconds * 1_000_000
    b = F.floor(F.unix_seconds(t) / bucket_seconds)
    local_w = Window.partitionBy(*keys, "_b").orderBy(time_col)
    rows = df.withColumn("_b", b).withColumn("_prev", F.lag(micros).over(local_w))
    rows = rows.withColumn("_new", F.when(F.col("_prev").isNull() | (micros - F.col("_prev") > gap_micros), 1).otherwise(0))
    rows = rows.withColumn(
        "_lid", F.sum("_new").over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_prev", "_new")

    local = rows.groupBy(*keys, "_b", "_lid").agg(F.min(time_col).alias("_ls"), F.max(time_col).alias("_le"))
    key_w = Window.partitionBy(*keys).orderBy("_ls", "_b", "_lid")
    prev_end = F.lag(F.unix_micros("_le")).over(key_w)
    local = local.withColumn(
        "_start_here",
        F.when(prev_end.isNull() | ((F.unix_micros("_ls") - prev_end) > gap_micros), F.col("_ls")),
    )
    local = local.withColumn(
        out, F.max("_start_here").over(key_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).select(*keys, "_b", "_lid", out)
    return null_safe_join(rows, local, keys + ["_b", "_lid"]).drop("_b", "_lid")


def count_if(cond: Column) -> Column:
    """Number of rows where cond is true (never NULL)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
