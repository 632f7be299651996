"""Incremental ingest of newly landed files into the flat log table.

The stream only lists file paths (content is not read there).  Each
micro-batch finds the folder days its files belong to and re-ingests those
days from all of their files with a dynamic partition overwrite.  That is
exactly-once without any extra bookkeeping: replaying a batch after a crash
rewrites the same days with the same rows, a late file for an old day
rewrites that day once, and a run with no new files has no batch at all.
The cost is rereading a touched day's raw files, which are small and
already partitioned by day.
"""

from __future__ import annotations

import warnings

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.plans.ingest import ingest_flat
from tollgate.streaming.sources import landing_file_stream


def ingest_incremental(
    spark: SparkSession,
    landing_root: str,
    table: str,
    table_path: str,
    checkpoint: str,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
) -> list[list[int]]:
    """Run until every landed file is processed (availableNow), then stop.

    Returns the days rewritten by each micro-batch.
    """
    touched: list[list[int]] = []

    def run_batch(batch, batch_id: int) -> None:
        found = {r["d"]: r["example"] for r in batch.groupBy(S.folder_day("path").alias("d")).agg(F.min("path").alias("example")).collect()}
        if None in found:
            warnings.warn(f"files outside a day's folder aren't ingested, such as {found.pop(None)}", stacklevel=2)
        days = sorted(found)
        if days:
            ingest_flat(spark, landing_root, table, table_path, days, base)
            touched.append(days)

    paths = landing_file_stream(spark, landing_root, max_files_per_trigger).select("path")
    query = (
        paths.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))
    return touched
