"""Stable assignment of records to weighted shards by rendezvous hashing.

Every (key, shard) pair has its own pseudo-random draw, and a key goes to the
shard with the best draw for it.  Adding a shard therefore moves only the
records that the new shard wins, and removing one moves only its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.session import scratch_dir


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) of a record key; shares follow the weights.

    The draw of shard i is -ln(u) / weight for a uniform u taken from the hash
    of (key, i); the smallest draw wins and ties go to the lower shard.  NULL
    keys all share one shard.  Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    base = F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    draws = [
        F.struct(
            (-F.log((F.shiftrightunsigned(F.xxhash64(base, F.lit(i)), 11) + F.lit(0.5)) / F.lit(2.0**53)) / F.lit(float(w))).alias("draw"),
            F.lit(i).alias("shard"),
        )
        for i, w in enumerate(weights)
    ]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(rows: DataFrame, shard: str = "shard", label: str = "slots") -> DataFrame:
    """Numbers the rows of each shard from 0 without gaps, in a `slot` column.

    Rows are counted per task and shard while they are written to the shared
    folder; the running sum of those few counts gives each task its first slot,
    so no shard is ever gathered in one task.  The order within a shard is that
    of the tasks.
    """
    spark = rows.sparkSession
    fields = [*rows.schema.fields, T.StructField("_task", T.IntegerType()), T.StructField("_at", T.LongType())]

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        task = TaskContext.get().partitionId()
        for batch in batches:
            shards = batch.column(shard).to_numpy(zero_copy_only=False)
            at = np.empty(len(shards), dtype=np.int64)
            for value in np.unique(shards):
                own = np.flatnonzero(shards == value)
                at[own] = seen.get(value, 0) + np.arange(len(own))
                seen[value] = seen.get(value, 0) + len(own)
            columns = [*batch.columns, pa.array(np.full(len(at), task, dtype=np.int32)), pa.array(at)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    path = scratch_dir(spark, label)
    rows.mapInArrow(numbered, T.StructType(fields)).write.mode("overwrite").parquet(path)
    stored = spark.read.schema(T.StructType(fields)).parquet(path)
    before = Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored.groupBy(shard, "_task").agg(F.count("*").alias("_n")).select(shard, "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return stored.join(firsts, [shard, "_task"]).withColumn("slot", F.col("_first") + F.col("_at")).select(*rows.columns, "slot")


def write_shards(rows: DataFrame, path: str, shard: str = "shard") -> None:
    """Writes each shard to its own folder (`shard=0`, `shard=1`, ...), split into files by size."""
    rows.hint("rebalance", F.col(shard)).write.mode("errorifexists").partitionBy(shard).parquet(path)
