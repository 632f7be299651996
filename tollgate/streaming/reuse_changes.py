"""Streams the reuse figures of routes that changed, day by day as files land.

Each micro-batch adds two small tables to the stream's folder: the clients that
it saw on a route for the first time, and per landing date and route the requests
and new clients.  Running totals over the second one give the figures, so neither
logs nor figures of untouched routes are read or sent again.  Both tables are
written per micro-batch and replaced if it runs again, so a restart neither loses
nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.operators.events import with_leaves
from tollgate.operators.reuse import ROUTE_KEYS, filter_clients
from tollgate.operators.stats import null_safe_join
from tollgate.streaming.aggregates import read_if_present, run_stream


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    rows = read_if_present(spark, path)
    return rows.where(F.col("batch") < batch_id) if rows is not None else None


def run_reuse_changes(requests: DataFrame, out_path: str, checkpoint: str) -> None:
    """Runs until every landed file is processed, then stops.

    `requests` is a stream of parsed requests with landed_at, in that order.
    """
    base = out_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        calls = filter_clients(with_leaves(batch, [*ROUTE_KEYS, "client_id"])).select(F.to_date("landed_at").alias("landed_date"), *ROUTE_KEYS, "client_id")
        clients = calls.groupBy(*ROUTE_KEYS, "client_id", "landed_date").agg(F.count(F.lit(1)).alias("n")).persist()
        try:
            first = clients.groupBy(*ROUTE_KEYS, "client_id").agg(F.min("landed_date").alias("landed_date"))
            known = _earlier(spark, f"{base}/clients", batch_id)
            if known is not None:
                first = null_safe_join(first, known.select(*ROUTE_KEYS, "client_id"), [*ROUTE_KEYS, "client_id"], "left_anti")
            first.write.mode("overwrite").parquet(f"{base}/clients/batch={batch_id}")
            new = spark.read.schema(first.schema).parquet(f"{base}/clients/batch={batch_id}")
            sums = clients.select("landed_date", *ROUTE_KEYS, "n", F.lit(0).alias("new")).unionAll(new.select("landed_date", *ROUTE_KEYS, F.lit(0), F.lit(1)))
            sums = sums.groupBy("landed_date", *ROUTE_KEYS).agg(F.sum("n").alias("requests"), F.sum("new").alias("new_clients"))
            sums.write.mode("overwrite").parquet(f"{base}/days/batch={batch_id}")
            days = spark.read.parquet(f"{base}/days").where(F.col("batch") <= batch_id)
            touched = days.where(F.col("batch") == batch_id).select("landed_date", *ROUTE_KEYS)
            changed = null_safe_join(running_figures(days), touched, ["landed_date", *ROUTE_KEYS], "left_semi")
            changed.write.mode("overwrite").parquet(f"{base}/changes/batch={batch_id}")
        finally:
            clients.unpersist()

    run_stream(requests, write, checkpoint)


def running_figures(days: DataFrame) -> DataFrame:
    """Figures of every landing date and route with requests, over all files landed until then."""
    until = Window.partitionBy(*ROUTE_KEYS).orderBy("landed_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = days.groupBy("landed_date", *ROUTE_KEYS).agg(F.sum("requests").alias("requests"), F.sum("new_clients").alias("new_clients"))
    return daily.select("landed_date", *ROUTE_KEYS, (F.sum("new_clients").over(until) - 1).alias("reuso"), "new_clients", F.sum("requests").over(until).alias("total_requisicoes"))


def latest_changes(spark: SparkSession, out_path: str) -> DataFrame:
    """The last row sent for each landing date and route; a date's files may have come in several micro-batches."""
    sent = spark.read.parquet(f"{out_path.rstrip('/')}/changes")
    figures = ["reuso", "new_clients", "total_requisicoes"]
    last = sent.groupBy("landed_date", *ROUTE_KEYS).agg(F.max_by(F.struct(*figures), "batch").alias("last"))
    return last.select("landed_date", *ROUTE_KEYS, *(f"last.{c}" for c in figures))
