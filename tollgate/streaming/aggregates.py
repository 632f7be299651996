"""Streaming aggregates over landed requests, restartable from their checkpoints.

Windowed counts follow a per-file lateness rule: a request is dropped when
its time is more than seven days before the latest request time of every
file landed before its own.  Spark's watermark cannot state that (it drops
whole windows, and moves only between micro-batches), so each micro-batch
works it out itself from plain DataFrame operations:

- the latest request time of each of its files, and for each file the
  latest over the files landed before it in the batch (landing hour by
  landing hour, so no single task sorts a large batch);
- the latest request time of all earlier micro-batches, one timestamp that
  each batch records beside its counts;
- a join of the requests to their file's threshold (a broadcast when the
  batch's file count is small, as it is under maxFilesPerTrigger), then
  request and 5xx counts per gateway and window.

Each micro-batch writes its partial counts and its timestamp to its own
`batch=<id>` folders with overwrite, so a replayed batch rewrites the same
rows (exactly-once).  No window is held in memory between micro-batches; after
each run their counts are merged and removed, and those of closed windows become
final.  Files are taken in landing
(modification-time) order across micro-batches, so "landed before" means
"in an earlier micro-batch or earlier in this one".

Route reuse is a distinct count, which streaming aggregation does not
offer.  Each micro-batch instead writes its (day, method, route, client)
request counts, already aggregated, to its own batch folder; reuse per day
is computed from those partial counts, so a late file for an old day simply
adds that day's contributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.operators.events import with_leaves
from tollgate.operators.joins import sized_broadcast
from tollgate.operators.stats import count_if
from tollgate.session import file_system, path_exists

ALLOWED_LATENESS = "7 days"

# The message leaves that each kind of result reads.
TIMED_LEAVES = ["apigw_id", "status", "request_time"]
REUSE_LEAVES = ["method", "resource_path", "client_id"]


def run_stream(frame: DataFrame, write, checkpoint: str) -> None:
    query = frame.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


def timed_requests(requests: DataFrame) -> DataFrame:
    """(source_file, landed_at, apigw_id, t, is_5xx) for requests whose time parses."""
    req = with_leaves(requests, TIMED_LEAVES)
    code = S.lenient_int("status")
    return req.select(
        "source_file",
        "landed_at",
        "apigw_id",
        S.parse_request_time("request_time").alias("t"),
        F.coalesce(code.between(500, 599), F.lit(False)).alias("is_5xx"),
    ).where(F.col("t").isNotNull())


def _micros(earlier: int | None):
    return F.timestamp_micros(F.lit(earlier).cast("long"))


def latest_before_each_file(timed: DataFrame, earlier: int | None = None) -> DataFrame:
    """(source_file, latest_before): the latest request time over the files
    landed before each file (by landed_at, then path), and `earlier` (epoch
    microseconds, the latest time of earlier micro-batches).

    The running maximum is taken within each landing hour and then across
    hours, so only the per-hour maxima meet in one window.
    """
    files = timed.groupBy("source_file", "landed_at").agg(F.max("t").alias("file_max"))
    files = files.withColumn("hour", F.date_trunc("hour", "landed_at"))
    in_hour = Window.partitionBy("hour").orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("before_in_hour", F.max("file_max").over(in_hour))
    hours = files.groupBy("hour").agg(F.max("file_max").alias("hour_max"))
    earlier_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.max("hour_max").over(earlier_hours).alias("before_hours"))
    latest = F.greatest("before_in_hour", "before_hours", _micros(earlier))
    return files.join(hours, "hour").select("source_file", latest.alias("latest_before"))


def drop_late(timed: DataFrame, earlier: int | None = None) -> DataFrame:
    """Requests no more than the allowed lateness before their file's threshold."""
    limits = sized_broadcast(latest_before_each_file(timed, earlier))
    kept = timed.join(limits, "source_file")
    on_time = F.col("latest_before").isNull() | (F.col("t") >= F.col("latest_before") - F.expr(f"INTERVAL {ALLOWED_LATENESS}"))
    return kept.where(on_time).drop("latest_before")


def window_counts(timed: DataFrame, length: str, slide: str | None = None) -> DataFrame:
    """Requests and 5xx per gateway and event-time window (UTC-aligned)."""
    win = F.window("t", length, slide) if slide else F.window("t", length)
    return timed.groupBy("apigw_id", win.start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), count_if(F.col("is_5xx")).alias("errors_5xx")
    )


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _latest_of_earlier_batches(spark: SparkSession, latest_path: str, batch_id: int) -> int | None:
    """Latest request time of all earlier micro-batches, as epoch microseconds.

    Each batch records the running latest, so the previous batch's record is
    enough; the whole folder is read only when that record is missing.
    """
    previous = read_if_present(spark, f"{latest_path}/batch={batch_id - 1}") if batch_id > 0 else None
    if previous is None:
        everything = read_if_present(spark, latest_path)
        if everything is None:
            return None
        previous = everything.where(F.col("batch") < batch_id)
    return previous.agg(F.unix_micros(F.max("latest"))).first()[0]


def run_windowed_counts(requests: DataFrame, out_path: str, checkpoint: str, length: str, slide: str | None = None) -> None:
    """Run the windowed counts until every landed file is processed (availableNow).

    Partial counts go to out_path/counts, the per-batch latest request time to
    out_path/latest; windowed_totals reads the result.
    """
    counts_path = f"{out_path.rstrip('/')}/counts"
    latest_path = f"{out_path.rstrip('/')}/latest"
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        written.append(batch_id)
        timed = timed_requests(batch).persist()
        try:
            earlier = _latest_of_earlier_batches(spark, latest_path, batch_id)
            window_counts(drop_late(timed, earlier), length, slide).write.mode("overwrite").parquet(
                f"{counts_path}/batch={batch_id}"
            )
            latest = timed.agg(F.greatest(F.max("t"), _micros(earlier)).alias("latest"))
            latest.write.mode("overwrite").parquet(f"{latest_path}/batch={batch_id}")
        finally:
            timed.unpersist()

    run_stream(requests, write, checkpoint)
    spark = requests.sparkSession
    fold_counts(spark, out_path, length)
    for batch_id in written:  # merged now, and never read again
        where, files = file_system(spark, f"{counts_path}/batch={batch_id}")
        files.delete(where, True)


WINDOW_COLUMNS = ["apigw_id", "window_start", "requests", "errors_5xx"]
_COUNT_SCHEMA = "apigw_id string, window_start timestamp, requests bigint, errors_5xx bigint, batch int"
_FOLD_SCHEMA = "apigw_id string, window_start timestamp, requests bigint, errors_5xx bigint, fold int, closed int"


def _sum_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy("apigw_id", "window_start").agg(
        F.sum("requests").cast("long").alias("requests"), F.sum("errors_5xx").cast("long").alias("errors_5xx")
    )


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows below a folder; none if it isn't there, as when its last file has been removed."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _closed_and_open(spark: SparkSession, out_path: str) -> tuple[DataFrame, DataFrame, int]:
    """(final counts of closed windows, partial counts of the others, last micro-batch that was folded)."""
    base = out_path.rstrip("/")
    folds = _read_or_empty(spark, f"{base}/folds", _FOLD_SCHEMA)
    last = folds.agg(F.coalesce(F.max("fold"), F.lit(-1))).first()[0]
    counts = _read_or_empty(spark, f"{base}/counts", _COUNT_SCHEMA).where(F.col("batch") > last)
    still_open = folds.where((F.col("fold") == last) & (F.col("closed") == 0))
    return folds.where("closed = 1").select(WINDOW_COLUMNS), still_open.select(WINDOW_COLUMNS).unionByName(counts.select(WINDOW_COLUMNS)), last


def fold_counts(spark: SparkSession, out_path: str, length: str) -> None:
    """Merge the partial counts of finished micro-batches, so that later runs and reads skip them.

    A window is closed once it ends before the allowed lateness of the latest
    request time: no later request can count in it, and its total is written for
    good.  Totals of the other windows are merged again by the next fold.  A fold
    is one write to its own folder, so one that is cut short leaves no trace.
    """
    latest = read_if_present(spark, f"{out_path.rstrip('/')}/latest")
    if latest is None:
        return
    batch, limit = latest.agg(F.max("batch"), F.unix_micros(F.max("latest") - F.expr(f"INTERVAL {ALLOWED_LATENESS}"))).first()
    _, parts, last = _closed_and_open(spark, out_path)
    if batch <= last:
        return
    ended = F.col("window_start") + F.expr(f"INTERVAL {length}") <= _micros(limit)
    totals = _sum_windows(parts).withColumn("closed", F.coalesce(ended, F.lit(False)).cast("int"))
    totals.write.mode("overwrite").partitionBy("closed").parquet(f"{out_path.rstrip('/')}/folds/fold={batch}")


def windowed_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Current value of every window: final for closed ones, else the sum of its partial counts."""
    closed, parts, _ = _closed_and_open(spark, out_path)
    return closed.unionByName(_sum_windows(parts))


def reuse_contributions(requests: DataFrame) -> DataFrame:
    """Per micro-batch: requests per (day, method, route, application client)."""
    req = with_leaves(requests, REUSE_LEAVES)
    req = req.where(F.length("client_id") >= S.MIN_CLIENT_ID_LENGTH)
    return req.groupBy("ano_mes_dia", "method", "resource_path", "client_id").agg(F.count(F.lit(1)).alias("n"))


def run_reuse_contributions(requests: DataFrame, out_path: str, checkpoint: str) -> None:
    """Stream partial reuse counts; each batch aggregates only its own rows (no state)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        reuse_contributions(batch).write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={batch_id}")

    run_stream(requests, write, checkpoint)


def reuse_from_contributions(spark: SparkSession, out_path: str) -> DataFrame:
    """Route reuse per (day, method, route) from the partial counts of all batches."""
    parts = spark.read.parquet(out_path)
    return parts.groupBy("ano_mes_dia", "method", "resource_path").agg(
        (F.count_distinct("client_id") - 1).alias("reuso"), F.sum("n").cast("long").alias("total_requisicoes")
    )
