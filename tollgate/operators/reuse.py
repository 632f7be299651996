"""Route reuse: how many distinct application clients beyond the first call a route.

Reuse is a distinct count, so it never adds up across days, gateways or
routes; every grain is computed from the requests themselves.  Spark plans a
single distinct count as two partial aggregations: the first shuffle is on
(keys, client), after a map-side combine, which spreads a hot route over many
tasks and collapses a hot client to one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions import scalars as S

ROUTE_KEYS = ("method", "resource_path")


def filter_clients(df: DataFrame, client: str = "client_id", min_length: int = S.MIN_CLIENT_ID_LENGTH) -> DataFrame:
    """Keep requests of application clients: ids of at least min_length
    characters.  NULL, '-' and 9-digit person ids drop out."""
    return df.where(F.length(F.col(client)) >= min_length)


def route_reuse(df: DataFrame, keys: Sequence[str] = ROUTE_KEYS, client: str = "client_id") -> DataFrame:
    """reuso = distinct clients minus 1 and total_requisicoes = rows, per key.

    Expects rows already restricted to application clients, so every group
    has at least one client and reuse is never negative.
    """
    return df.groupBy(*keys).agg(
        (F.count_distinct(client) - 1).alias("reuso"),
        F.count(F.lit(1)).alias("total_requisicoes"),
    )


def route_reuse_approx(
    df: DataFrame, keys: Sequence[str] = ROUTE_KEYS, client: str = "client_id", rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of the distinct clients: fixed memory per group."""
    est = F.approx_count_distinct(client, rsd)
    return df.groupBy(*keys).agg(
        est.alias("clients_est"),
        F.greatest(est - 1, F.lit(0)).cast("long").alias("reuso_est"),
        F.count(F.lit(1)).alias("total_requisicoes"),
    )


def order_by_reuse(df: DataFrame, keys: Sequence[str] = ROUTE_KEYS) -> DataFrame:
    """Least reused first; ties broken by the keys (NULL first)."""
    return df.orderBy(F.col("reuso").asc(), *[F.col(k).asc_nulls_first() for k in keys])


def rank_by_reuse(df: DataFrame, keys: Sequence[str] = ROUTE_KEYS, n: int | None = None) -> DataFrame:
    """1-based position in order_by_reuse order, optionally only the first n."""
    return rank_rows(df, [F.col("reuso").asc()] + [F.col(k).asc_nulls_first() for k in keys], n).select(
        "position", *keys, "reuso", "total_requisicoes"
    )


def rank_rows(df: DataFrame, order: list, n: int | None = None) -> DataFrame:
    """Number the rows of an aggregate in a total order, keeping the first n.

    With n, Spark plans a top-n (TakeOrderedAndProject: a bounded heap per
    task) before numbering, so only n rows meet in one task.  Without n the
    rows are sorted across the cluster (range partitioning) and numbered
    within each sorted partition; a partition's offset is the row count of
    the partitions before it, from a table with one row per partition.  No
    task ever holds more than its own sorted range.
    """
    from pyspark.sql import Window

    if n is not None:
        top = df.orderBy(*order).limit(n)
        return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    # Read straight after the sort, monotonically_increasing_id is the
    # partition index shifted left by 33 bits plus the row's index within its
    # sorted partition, so numbering within a partition needs no shuffle.
    ordered = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")
    )
    in_part = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = (F.col("_offset") + in_part + 1).cast("int").alias("position")
    return ordered.join(F.broadcast(offsets), "_part").select(*df.columns, position)
