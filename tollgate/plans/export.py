"""Export request rows back to the raw landing format, for replay and backfills.

Rows become message JSON (X1), messages are packed into envelopes of at
most `max_events` events of one day (X2), and envelopes into files of at
most `per_file` envelopes written back to back in hourly folders (X3).

Packing needs no global order: each task numbers its own rows
(`monotonically_increasing_id` keeps the partition in its high bits and the
row's position in its low bits), and an envelope is a block of
`max_events` consecutive positions of one day within one task.  Envelope and
file groups are therefore bounded (7 events, 30 envelopes), so
`collect_list` never gathers more than a file's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.operators.reshape import encode_messages
from tollgate.schemas import DAY_COLUMN
from tollgate.sinks import MANY_FILES

_LOW_BITS = (1 << 33) - 1


def pack_envelopes(messages: DataFrame, max_events: int = 7, per_file: int = 30) -> DataFrame:
    """(day, file_key, envelope_seq, envelope JSON) with 1..max_events events per envelope."""
    mid = F.monotonically_increasing_id()
    rows = messages.select(
        DAY_COLUMN,
        "message",
        F.col("nom_url_api_gtwy").alias("_endpoint"),
        F.col("cod_api_gtwy").alias("_gw"),
        F.col("nom_esta_impl").alias("_stage"),
        F.col("num_cont_clod_pubi").alias("_account"),
        F.col("dat_hor_tran_requ_gtwy").alias("_t"),
        mid.alias("_id"),
    )
    local = F.col("_id").bitwiseAND(F.lit(_LOW_BITS))
    task = F.shiftright(F.col("_id"), 33)
    rows = rows.withColumn("_task", task).withColumn("_env", F.floor(local / max_events)).withColumn(
        "_file", F.floor(local / (max_events * per_file))
    )
    event = F.struct(
        F.format_string("%024d", F.col("_id")).alias("id"),
        F.coalesce(F.unix_millis("_t"), F.lit(0)).alias("timestamp"),
        F.col("message"),
    )
    envelopes = rows.groupBy(DAY_COLUMN, "_task", "_file", "_env").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_id"), event.alias("ev")))).alias("_evs"),
        F.first("_gw", ignorenulls=True).alias("_gw"),
        F.first("_stage", ignorenulls=True).alias("_stage"),
        F.first("_account", ignorenulls=True).alias("_account"),
    )
    gw = F.coalesce("_gw", F.lit("unknown"))
    envelope = F.struct(
        F.lit("DATA_MESSAGE").alias("messageType"),
        F.coalesce("_account", F.lit("000000000000")).alias("owner"),
        F.concat(F.lit("/aws/apigateway/access-logs/"), gw, F.lit("/"), F.coalesce("_stage", F.lit("unknown"))).alias("logGroup"),
        F.md5(F.concat_ws("/", F.col(DAY_COLUMN).cast("string"), "_task", "_file")).alias("logStream"),
        F.array(F.concat(F.lit("sf-apigw-access-"), gw)).alias("subscriptionFilter"),
        F.transform("_evs", lambda x: x["ev"]).alias("logEvents"),
    )
    return envelopes.select(DAY_COLUMN, "_task", "_file", "_env", F.to_json(envelope).alias("envelope"))


def write_landing(envelopes: DataFrame, root: str, compression: str = "gzip") -> None:
    """Concatenate each file's envelopes and write one text file per file key,
    in year=/month=/day=/hour= folders of its day.

    Files appear as tasks end; `_SUCCESS` says that all are there.
    """
    files = envelopes.groupBy(DAY_COLUMN, "_task", "_file").agg(
        F.sort_array(F.collect_list(F.struct("_env", "envelope"))).alias("_e")
    )
    day = F.col(DAY_COLUMN).cast("string")
    out = files.select(
        F.substring(day, 1, 4).alias("year"),
        F.substring(day, 5, 2).alias("month"),
        F.substring(day, 7, 2).alias("day"),
        F.lpad(F.pmod(F.hash("_task", "_file"), F.lit(24)).cast("string"), 2, "0").alias("hour"),
        F.concat_ws("", F.transform("_e", lambda x: x["envelope"])).alias("value"),
    )
    (
        out.write.mode("overwrite")
        .option("maxRecordsPerFile", 1)
        .option("compression", compression)
        .options(**MANY_FILES)
        .partitionBy("year", "month", "day", "hour")
        .text(root)
    )


def export_raw_landing(flat: DataFrame, root: str, max_events: int = 7, per_file: int = 30, compression: str = "gzip") -> None:
    """Flat request rows to raw landing files under root."""
    write_landing(pack_envelopes(encode_messages(flat), max_events, per_file), root, compression)


def export_layout_check(spark, root: str) -> DataFrame:
    """Per exported file: envelopes and the smallest and largest events per envelope."""
    from tollgate.sources.raw import landing_folders, parse_envelope_text, raw_files, split_concatenated_envelopes

    env = parse_envelope_text(split_concatenated_envelopes(raw_files(spark, landing_folders(spark, root)), root))
    return env.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.min(F.size("logEvents")).alias("min_events"),
        F.max(F.size("logEvents")).alias("max_events"),
        F.count_distinct(S.folder_day("source_file")).alias("days"),
    )
