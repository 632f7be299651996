"""Connected components of a bipartite graph, on Spark.

Nodes on the two sides (for example clients and application ids) live in
separate namespaces.  Each left node's label starts as its own id; one round
sends labels left -> right -> left taking the minimum, then shortcuts every
label to its label's label (pointer jumping), which roughly halves the
remaining distance each round.  At the fixed point every node carries the
smallest left id of its component.

Each round is a pair of joins and grouped minima over the edge list, so no
component is ever gathered in one task.  Labels are checkpointed every round
to cut the lineage; the loop stops when a round changes no label, which the
driver learns from a single count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Nodes with one label are spread over this many tasks.
SALTS = 16


def connected_components(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """edges(src, dst) -> (side, node, component); component = smallest src id in it."""
    spark = edges.sparkSession
    if work_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir)
    edges = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    edges = edges.checkpoint()
    labels = edges.select("src").distinct().withColumn("label", F.col("src"))
    changed = 1
    while changed:
        dst_labels = edges.join(labels, "src").groupBy("dst").agg(F.min("label").alias("label"))
        hop = edges.join(dst_labels, "dst").groupBy("src").agg(F.min("label").alias("label"))
        # pointer jumping: a label is itself a src node; take its label too.  Most nodes of a large
        # component share a label, so the few labels that moved are looked up by (label, salt).
        moved = hop.where("label != src").select(F.col("src").alias("label"), F.col("label").alias("_l2"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
        salted = hop.withColumn("_salt", F.pmod(F.hash("src"), F.lit(SALTS)))
        jumped = salted.join(moved, ["label", "_salt"], "left").select("src", F.least("label", F.coalesce("_l2", "label")).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "src").where(F.col("label") != F.col("_old")).count()
        labels = jumped
    dst_labels = edges.join(labels, "src").groupBy("dst").agg(F.min("label").alias("component"))
    left = labels.select(F.lit("src").alias("side"), F.col("src").alias("node"), F.col("label").alias("component"))
    right = dst_labels.select(F.lit("dst").alias("side"), F.col("dst").alias("node"), "component")
    return left.unionByName(right)
