"""Data-quality checks on the delivered messages, and the quarantine split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.operators.events import (
    explode_events,
    is_json_object,
    leaf,
    request_leaves,
    request_view,
    spread_small_input,
    strip_envelope,
    with_folder_day,
    with_leaves,
)
from tollgate.operators.reshape import to_flat
from tollgate.operators.stats import count_if
from tollgate.plans.duckdb_sql import REQUESTS_CTE, leaf_sql, time_sql
from tollgate.schemas import DAY_COLUMN, EXPECTED_MESSAGE_KEYS, LEAVES
from tollgate.session import read_table, scratch_dir
from tollgate.sinks import write_parquet_table


def placeholder_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message leaf: events where it is NULL, '-', '(none)', '' or a real value.

    One pass computes all 38 x 4 counts as a single wide aggregate, which is
    then turned into one row per leaf; the events are never multiplied by 38.
    """
    req = request_view(read_table(spark, tables_dir, "log_envelopes"))
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, path in enumerate(LEAVES):
        x = leaf(path)
        aggs += [
            count_if(x.isNull()).alias(f"n{i}"),
            count_if(x == "-").alias(f"d{i}"),
            count_if(x == "(none)").alias(f"o{i}"),
            count_if(x == "").alias(f"e{i}"),
        ]
    wide = req.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(path).alias("leaf"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"d{i}").alias("dashes"),
                F.col(f"o{i}").alias("nones"),
                F.col(f"e{i}").alias("empties"),
                (F.col("_total") - F.col(f"n{i}") - F.col(f"d{i}") - F.col(f"o{i}") - F.col(f"e{i}")).alias("filled"),
            )
            for i, path in enumerate(LEAVES)
        ]
    )
    return wide.select(F.inline(rows))


PLACEHOLDER_PROFILE_SQL = REQUESTS_CTE + " UNION ALL ".join(
    f"""SELECT '{p}' AS leaf, COUNT(*) FILTER (WHERE {leaf_sql(p)} IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE {leaf_sql(p)} = '-') AS dashes, COUNT(*) FILTER (WHERE {leaf_sql(p)} = '(none)') AS nones,
       COUNT(*) FILTER (WHERE {leaf_sql(p)} = '') AS empties,
       COUNT(*) FILTER (WHERE {leaf_sql(p)} IS NOT NULL AND {leaf_sql(p)} NOT IN ('-', '(none)', '')) AS filled FROM req
"""
    for p in LEAVES
)


def schema_drift_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level message keys: how many JSON-object messages have, null or lack each one.

    Each JSON-object message yields one row per top-level key plus one row
    with no key; JSON keys are never NULL, so that group counts the messages
    and the whole report is one pass.
    """
    events = strip_envelope(explode_events(spread_small_input(read_table(spark, tables_dir, "log_envelopes"))))
    # out of a one-element generator, like every parsed message, so that the filter doesn't parse it again
    top = events.select(F.explode(F.array(F.from_json("message", "map<string,string>"))).alias("m")).where(F.col("m").isNotNull())
    entries = F.concat(
        F.transform(F.map_entries("m"), lambda e: F.struct(e["key"].alias("key_name"), e["value"].isNull().alias("is_null"))),
        F.array(F.struct(F.lit(None).cast("string").alias("key_name"), F.lit(False).alias("is_null"))),
    )
    counts = top.select(F.inline(entries)).groupBy("key_name").agg(
        F.count(F.lit(1)).alias("present"), count_if(F.col("is_null")).alias("null_value")
    )
    expected = spark.createDataFrame([(k,) for k in EXPECTED_MESSAGE_KEYS], "key_name string").withColumn(
        "expected", F.lit(True)
    )
    # one row per distinct key (plus the message count): a small table
    total = F.max(F.when(F.col("key_name").isNull() & F.col("expected").isNull(), F.col("present"))).over(Window.partitionBy())
    out = counts.join(expected, "key_name", "full").withColumn("_total", F.coalesce(total, F.lit(0)))
    out = out.where(F.col("key_name").isNotNull())
    return out.select(
        "key_name",
        F.coalesce("expected", F.lit(False)).alias("expected"),
        F.coalesce("present", F.lit(0)).cast("long").alias("present"),
        F.coalesce("null_value", F.lit(0)).cast("long").alias("null_value"),
        (F.col("_total") - F.coalesce("present", F.lit(0))).cast("long").alias("missing"),
    )


_EXPECTED_KEY_ROWS = ", ".join(f"('{k}')" for k in EXPECTED_MESSAGE_KEYS)
SCHEMA_DRIFT_KEYS_SQL = REQUESTS_CTE + f"""
, o AS (SELECT j FROM req WHERE j IS NOT NULL),
k AS (SELECT unnest(json_keys(j)) AS key_name, j FROM o),
s AS (SELECT key_name, COUNT(*) AS present, COUNT(*) FILTER (WHERE json_type(j, '$."' || key_name || '"') = 'NULL') AS null_value FROM k GROUP BY 1),
e AS (SELECT * FROM (VALUES {_EXPECTED_KEY_ROWS}) v(key_name))
SELECT coalesce(s.key_name, e.key_name) AS key_name, e.key_name IS NOT NULL AS expected,
       coalesce(present, 0) AS present, coalesce(null_value, 0) AS null_value,
       (SELECT COUNT(*) FROM o) - coalesce(present, 0) AS missing
FROM s FULL JOIN e ON s.key_name = e.key_name
"""


def account_owner_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log groups whose envelopes come from an account other than the requests' account."""
    req = request_leaves(read_table(spark, tables_dir, "log_envelopes"), ["account"])
    bad = req.where(F.col("account").isNotNull() & (F.col("account") != F.col("owner")))
    return bad.groupBy("logGroup", "owner", "account").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("source_file", "envelope_index").alias("envelopes"),
        F.min("source_file").alias("first_file"),
    )


ACCOUNT_OWNER_MISMATCH_SQL = REQUESTS_CTE + f"""
SELECT logGroup, owner, {leaf_sql('aws_account_id')} AS account, COUNT(*) AS events,
       COUNT(DISTINCT (source_file, envelope_index)) AS envelopes, MIN(source_file) AS first_file
FROM req WHERE {leaf_sql('aws_account_id')} IS NOT NULL AND {leaf_sql('aws_account_id')} <> owner GROUP BY 1, 2, 3
"""


def rejection_reason() -> Column:
    """not_json, missing_route, bad_time, or NULL for a clean event; needs message and the REASON_LEAVES columns."""
    no_route = (F.coalesce("method", F.lit("")) == "") | (F.coalesce("resource_path", F.lit("")) == "")
    return (
        F.when(~is_json_object("message"), F.lit("not_json"))
        .when(no_route, F.lit("missing_route"))
        .when(S.parse_request_time("request_time").isNull(), F.lit("bad_time"))
    )


REASON_LEAVES = ["method", "resource_path", "request_time"]


def quarantined_events(envelopes: DataFrame) -> DataFrame:
    """Events that the log table can't use, with the reason."""
    return request_leaves(envelopes, REASON_LEAVES).withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull()).select(
        "source_file", "envelope_index", F.col("event_index").cast("int").alias("event_index"), "event_id", "reason", "message", DAY_COLUMN
    )


def ingest_with_quarantine(spark: SparkSession, envelopes: DataFrame, log_table: str, quarantine_table: str, folder: str) -> DataFrame:
    """Clean events into the flat log table, the others into the quarantine table, each in its own subfolder.

    A rerun replaces the envelopes' days in both tables.

    Each write reads the envelopes itself, which is cheaper than a stored copy of
    every event; the quarantine parses three leaves only.  Returns the quarantined events.
    """
    days = [r[0] for r in with_folder_day(envelopes).select(DAY_COLUMN).distinct().dropna().collect()]
    requests = with_leaves(request_view(envelopes), REASON_LEAVES)
    clean = to_flat(requests.where(rejection_reason().isNull()))
    write_parquet_table(spark, clean.hint("rebalance", DAY_COLUMN), log_table, f"{folder}/log", DAY_COLUMN, days)
    return write_parquet_table(spark, quarantined_events(envelopes), quarantine_table, f"{folder}/quarantine", DAY_COLUMN, days)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined events (one row each) with the reason the ingest rejects them."""
    out = scratch_dir(spark, "quarantine")
    table = out.rsplit("/", 1)[-1].replace("-", "_")
    env = read_table(spark, tables_dir, "log_envelopes")
    return ingest_with_quarantine(spark, env, f"{table}_log", f"{table}_events", out).drop(DAY_COLUMN)


QUARANTINE_BAD_MESSAGES_SQL = REQUESTS_CTE + f"""
, r AS (SELECT source_file, envelope_index, CAST(event_index AS INTEGER) AS event_index, event_id,
          CASE WHEN j IS NULL THEN 'not_json'
               WHEN coalesce({leaf_sql('apigw.http_method')}, '') = '' OR coalesce({leaf_sql('apigw.resource_path')}, '') = '' THEN 'missing_route'
               WHEN {time_sql(leaf_sql('transaction.request.request_time'))} IS NULL THEN 'bad_time' END AS reason, message FROM req)
SELECT * FROM r WHERE reason IS NOT NULL
"""
