"""Route reuse for any span of days, answered from stored daily summaries.

A distinct count can't be added up over days, but sketches of the clients can be
merged.  Each day and route keeps one sketch and its number of requests, so a
span of months reads a few kilobytes per day and route, and no logs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.reuse import ROUTE_KEYS
from tollgate.plans.reuse_reports import client_requests
from tollgate.schemas import DAY_COLUMN
from tollgate.session import read_table, scratch_dir
from tollgate.sinks import write_partitioned

# Base-two logarithm of the clients that a sketch tells apart exactly; above, its standard error is 1.1 %.
SKETCH_SIZE = 13

SPANS = [(20240301, 20240331), (20240304, 20240310), (20240308, 20240321)]


def daily_summaries(envelopes: DataFrame) -> DataFrame:
    """ano_mes_dia, method, resource_path, a sketch of the application clients, and requests."""
    per_client = client_requests(envelopes).groupBy(DAY_COLUMN, *ROUTE_KEYS, "client_id").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy(DAY_COLUMN, *ROUTE_KEYS).agg(F.theta_sketch_agg("client_id", SKETCH_SIZE).alias("clients"), F.sum("n").alias("requests"))


def store_summaries(envelopes: DataFrame, path: str) -> None:
    """Writes the summaries of all days in `envelopes`; those of other days stay as they are.

    After a late file, pass all envelopes of its day again.
    """
    write_partitioned(daily_summaries(envelopes).hint("rebalance", DAY_COLUMN), path, DAY_COLUMN)


def reuse_over_spans(summaries: DataFrame, spans: Iterable[tuple[int, int]]) -> DataFrame:
    """Estimated clients and reuse, and exact requests, per span (first and last day, both included) and route."""
    spans = [(int(first), int(last)) for first, last in spans]
    asked = F.array(*(F.struct(F.lit(first).alias("first_day"), F.lit(last).alias("last_day")) for first, last in spans))
    within = F.filter(asked, lambda s: F.col(DAY_COLUMN).between(s["first_day"], s["last_day"]))
    days = summaries.where(F.col(DAY_COLUMN).between(min(f for f, _ in spans), max(t for _, t in spans)))
    parts = days.select(F.explode(F.array_distinct(within)).alias("span"), *ROUTE_KEYS, "clients", "requests")
    clients = F.theta_sketch_estimate(F.theta_union_agg("clients", SKETCH_SIZE))
    merged = parts.groupBy("span", *ROUTE_KEYS).agg(clients.alias("clients_est"), F.sum("requests").alias("total_requisicoes"))
    return merged.select("span.first_day", "span.last_day", *ROUTE_KEYS, "clients_est", F.greatest(F.col("clients_est") - 1, F.lit(0)).alias("reuso_est"), "total_requisicoes")


def route_reuse_any_span(spark: SparkSession, tables_dir: str, spans: Iterable[tuple[int, int]] = SPANS) -> DataFrame:
    """Stores the summaries of all days, then answers the spans from them alone."""
    path = scratch_dir(spark, "reuse-summaries")
    store_summaries(read_table(spark, tables_dir, "log_envelopes"), path)
    return reuse_over_spans(spark.read.parquet(path), spans)
