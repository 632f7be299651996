"""A log table that keeps every field of each message.

The flat table has a fixed set of columns.  Here a message is stored whole, as a
semi-structured value, so a field that nobody planned for can still be read on
old days.  Texts that aren't JSON are kept as they came.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.events import explode_events, spread_small_input, with_folder_day
from tollgate.plans.duckdb_sql import REQUESTS_CTE
from tollgate.schemas import DAY_COLUMN
from tollgate.session import read_table, scratch_dir
from tollgate.sinks import write_partitioned

FIELDS = ["waf.rule_id", "waf.action"]


def whole_messages(envelopes: DataFrame) -> DataFrame:
    """One row per log event with its place, event id and time, and the message: `value` if it is JSON, else `text`."""
    events = explode_events(spread_small_input(with_folder_day(envelopes.select("source_file", "envelope_index", "logEvents"))))
    events = events.select("source_file", "envelope_index", "event_index", "event_id", "event_ts", DAY_COLUMN, "message", F.try_parse_json("message").alias("value"))
    return events.withColumn("text", F.when(F.col("value").isNull(), F.col("message"))).drop("message")


def store_messages(envelopes: DataFrame, path: str) -> None:
    """Writes the messages of all days in `envelopes` to a Parquet table by day; other days stay as they are."""
    write_partitioned(whole_messages(envelopes).hint("rebalance", DAY_COLUMN), path, DAY_COLUMN)


def _at(path: str) -> str:
    """A dotted path in the notation for semi-structured values."""
    if "'" in path and '"' in path:
        raise ValueError(f"the names in {path} have both kinds of quotes")
    mark = '"' if "'" in path else "'"
    return "$" + "".join(f"[{mark}{name}{mark}]" for name in path.split("."))


def text_at(value: str, path: str) -> Column:
    """The text at a dotted path of a message; NULL where there is none or something else."""
    found = F.try_variant_get(value, _at(path), "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(value, _at(path), "string"))


def read_fields(messages: DataFrame, fields: Iterable[str]) -> DataFrame:
    """One row per stored message and dotted path with a text there."""
    found = F.array(*(F.struct(F.lit(f).alias("field"), text_at("value", f).alias("value")) for f in fields))
    rows = messages.select("source_file", "envelope_index", "event_index", DAY_COLUMN, F.explode(found).alias("f"))
    return rows.where(F.col("f.value").isNotNull()).select("source_file", "envelope_index", "event_index", DAY_COLUMN, "f.field", "f.value")


def keep_whole_messages(spark: SparkSession, tables_dir: str, fields: Iterable[str] = FIELDS) -> DataFrame:
    """Stores all messages, then reads fields that the flat table doesn't have from the stored ones."""
    path = scratch_dir(spark, "whole-messages")
    store_messages(read_table(spark, tables_dir, "log_envelopes"), path)
    return read_fields(spark.read.parquet(path), fields)


KEEP_WHOLE_MESSAGES_SQL = REQUESTS_CTE + """
, f AS (SELECT *, unnest(['waf.rule_id', 'waf.action']) AS field FROM req WHERE j IS NOT NULL)
SELECT source_file, envelope_index, CAST(event_index AS INTEGER) AS event_index, ano_mes_dia, field, json_extract_string(j, '$.' || field) AS value
FROM f WHERE json_type(j, '$.' || field) = 'VARCHAR'
"""
