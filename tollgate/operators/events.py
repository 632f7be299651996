"""Envelope -> event -> request reshaping.

`request_view` and `request_leaves` are the entry points the analytics share:
one row per log event with the envelope's metadata, the landing day of its file
and the message parsed once with `from_json`; `request_leaves` parses only the
leaves that the report names.  The folder day is computed per envelope, before
the explode, so it costs one regex per envelope rather than per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.schemas import LEAVES, struct_from_paths

MSG = "msg"

# Most input splits that are dealt over the cores again before parsing: with
# splits of 128 MB, at most 1 GB moves, whatever the size of the cluster.
SMALL_INPUT_SPLITS = 8

# Short names for the leaves most queries group or filter on.
COMMON_LEAVES = {
    "repository_name": "repository_name",
    "account": "aws_account_id",
    "apigw_id": "apigw.apigw_id",
    "stage": "apigw.stage",
    "method": "apigw.http_method",
    "resource_path": "apigw.resource_path",
    "resource_id": "apigw.resource_id",
    "request_id": "transaction.request.request_id",
    "request_time": "transaction.request.request_time",
    "source_ip": "transaction.request.source_ip",
    "user_agent": "transaction.request.user_agent",
    "tls_version": "transaction.request.tls_version",
    "protocol": "transaction.request.protocol",
    "status": "transaction.response.status",
    "error": "transaction.response.error",
    "latency": "transaction.response.latency",
    "payload_length": "transaction.response.payload_length",
    "correlation_id": "tracing.correlation_id",
    "trace_id": "tracing.x-ray-trace",
    "integration_latency": "integration.response.latency",
    "client_id": "authorizer.identity.client_id",
    "issuer": "authorizer.identity.type",
    "app_id": "authorizer.identity.app_id",
    "kid": "authorizer.identity.kid",
    "auth_status": "authorizer.response.status",
    "auth_error": "authorizer.response.error",
}


def leaf(path: str, msg: str | Column = MSG) -> Column:
    """A message leaf by dotted path; hyphenated keys are fine."""
    c = F.col(msg) if isinstance(msg, str) else msg
    for part in path.split("."):
        c = c.getField(part)
    return c


def with_folder_day(envelopes: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Stamp each envelope with the yyyyMMdd day of its landing folder."""
    return envelopes.withColumn("ano_mes_dia", S.folder_day(path_col))


def explode_events(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per logEvents element; an empty or NULL array gives none.

    Returns the kept envelope columns plus event_index (0-based position),
    event_id, event_ts and message.
    """
    keep = [c for c in (keep if keep is not None else envelopes.columns) if c != "logEvents"]
    exploded = envelopes.select(*keep, F.posexplode("logEvents").alias("event_index", "_ev"))
    return exploded.select(
        *keep,
        "event_index",
        F.col("_ev.id").alias("event_id"),
        F.col("_ev.timestamp").alias("event_ts"),
        F.col("_ev.message").alias("message"),
    )


def parse_messages(events: DataFrame, column: str = "message", into: str = MSG, paths: list[str] = LEAVES) -> DataFrame:
    """Parse the leaves `paths` of the message text once; other keys are skipped,
    bad JSON and missing keys give NULL leaves and keep the row.

    The parsed struct comes out of a one-element generator.  Catalyst pushes
    filters through projections by copying the projected expression, so a
    filter on a leaf (say, the client id) would parse every message a second
    time; it cannot push a filter below a generator, so here each message is
    parsed exactly once.  A message cut short inside a key that isn't parsed
    would still yield the leaves before the cut, so its object is checked first;
    that check only walks over the text.
    """
    parsed = F.when(is_json_object(column), F.from_json(F.col(column), struct_from_paths(paths), {"mode": "PERMISSIVE"}))
    return events.select("*", F.explode(F.array(parsed)).alias(into))


def is_json_object(column: str = "message") -> Column:
    """True when the text is a JSON object (not truncated, plain or empty)."""
    return F.json_object_keys(F.col(column)).isNotNull()


def spread_small_input(envelopes: DataFrame) -> DataFrame:
    """Spread a batch input of a few splits over the cores.

    Parsing JSON is the costly step and runs where the rows are.  A small
    table stored as one row group would be parsed by a single task, so it is
    dealt round-robin over the cores first.  An input of more than
    SMALL_INPUT_SPLITS splits is never shuffled.
    """
    if envelopes.isStreaming:
        return envelopes
    cores = envelopes.sparkSession.sparkContext.defaultParallelism
    if envelopes.rdd.getNumPartitions() < min(cores, SMALL_INPUT_SPLITS):
        return envelopes.repartition(cores)
    return envelopes


def request_view(envelopes: DataFrame) -> DataFrame:
    """One row per request with envelope metadata, folder day and parsed message."""
    env = spread_small_input(with_folder_day(envelopes))
    return parse_messages(explode_events(env))


def with_leaves(requests: DataFrame, names: list[str]) -> DataFrame:
    """Add short-named leaf columns (see COMMON_LEAVES) to a request view."""
    return requests.select("*", *[leaf(COMMON_LEAVES[n]).alias(n) for n in names])


def strip_envelope(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep only the message (and the columns of keep): the event id and timestamp go too."""
    return events.select(*keep, "message")


def message_leaves(events: DataFrame, names: list[str]) -> DataFrame:
    """Events with the named leaves (see COMMON_LEAVES) of their message, the only ones parsed."""
    parsed = parse_messages(events, paths=[COMMON_LEAVES[n] for n in names])
    return with_leaves(parsed, names).drop(MSG)


def request_leaves(envelopes: DataFrame, names: list[str]) -> DataFrame:
    """request_view with the named leaves as columns in place of the whole parsed message."""
    return message_leaves(explode_events(spread_small_input(with_folder_day(envelopes))), names)
