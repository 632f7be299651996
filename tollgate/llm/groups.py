"""Groups of linked ids.

Each task joins its own share of the links with a union-find.  Links that fit
one task are done then.  More links take rounds: every id points to the smallest
id that a task found for it, ids that were given several are linked to the least
of them, and whoever points to an id that has itself a smaller one moves on to
that.  A round leaves fewer, shorter paths, and the last one changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.session import scratch_dir

# Links that one task joins in its memory (some 50 MB).
LINKS_PER_TASK = 1 << 18

# Rows with one key are spread over this many tasks when they look something up.
SALTS = 16


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Writes rows to a new folder in the shared storage and reads them from there."""
    path = scratch_dir(rows.sparkSession, label)
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def look_up(rows: DataFrame, key: str, table: DataFrame, how: str = "left") -> DataFrame:
    """Joins `table` to `rows` by `key`, which is unique in the table but may be the same in very many rows."""
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("_salt")
    others = F.xxhash64(*(c for c in rows.columns if c != key))
    return rows.withColumn("_salt", F.pmod(others, F.lit(SALTS))).join(table.select("*", salts), [key, "_salt"], how).drop("_salt")


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, component) of every id in `links` (a, b), once each; component is the smallest id reachable.

    Repeated links and links from an id to itself are allowed; ids aren't NULL.
    """
    kind = links.schema["a"].dataType
    fields = T.StructType([T.StructField("id", kind), T.StructField("component", kind)])

    def joined(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def top(x):
            while above[x] != x:
                above[x] = x = above[above[x]]
            return x

        arrow = pa.int64()
        for batch in rows:
            arrow = batch.column(0).type
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                one, other = top(above.setdefault(a, a)), top(above.setdefault(b, b))
                if one < other:
                    above[other] = one
                elif other < one:
                    above[one] = other
        ids = list(above)
        for start in range(0, len(ids), 10_000):
            some = ids[start : start + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(some, arrow), pa.array([top(i) for i in some], arrow)], names=fields.names)

    links = stored(links.select("a", "b"), "links")
    while True:
        tasks = -(-links.count() // LINKS_PER_TASK)
        if tasks <= 1:
            return stored(links.coalesce(1).mapInArrow(joined, fields), "groups")
        found = links.repartition(tasks).mapInArrow(joined, fields).groupBy("id").agg(F.collect_set("component").alias("tops"))
        # at most one top per task; all of them and the id itself belong to the least one
        edges = found.select(F.explode(F.array_union("tops", F.array("id"))).alias("id"), F.array_min("tops").alias("component")).distinct()
        edges = stored(edges, "group-edges")
        smaller = edges.where("component < id").groupBy("id").agg(F.min("component").alias("next"), F.count("*").alias("tops"))
        moved = look_up(edges, "component", smaller.select(F.col("id").alias("component"), "next"))
        if moved.where("next is not null").isEmpty() and smaller.where("tops > 1").isEmpty():
            return edges
        links = stored(moved.select(F.col("id").alias("a"), F.coalesce("next", "component").alias("b")).unionAll(smaller.select("id", "next")).distinct(), "links")
