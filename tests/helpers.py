"""Builders for small hand-made inputs: messages, envelopes and raw files.

Every value here is made up for the tests.
"""

from __future__ import annotations

import gzip
import json
import os

from tollgate.schemas import LEAVES


def message(**leaves) -> dict:
    """A request message with the given leaves (dotted names with '__'), others '-'."""
    flat = {path: "-" for path in LEAVES}
    for key, value in leaves.items():
        flat[key.replace("__", ".")] = value
    out: dict = {}
    for path, value in flat.items():
        node = out
        parts = path.split(".")
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = value
    return out


def envelope(messages: list, owner: str = "111111111111", group: str = "/aws/apigateway/access-logs/gw00000001/prod", first_id: int = 0) -> dict:
    events = []
    for i, m in enumerate(messages):
        text = m if isinstance(m, str) else json.dumps(m, separators=(",", ":"), ensure_ascii=False)
        events.append({"id": f"{first_id + i:024d}", "timestamp": 1709280000000 + i, "message": text})
    return {
        "messageType": "DATA_MESSAGE",
        "owner": owner,
        "logGroup": group,
        "logStream": "0" * 32,
        "subscriptionFilter": ["sf-test"],
        "logEvents": events,
    }


def envelope_text(env: dict) -> str:
    return json.dumps(env, separators=(",", ":"), ensure_ascii=False)


def write_raw(path: str, envelopes: list, compress: bool = False, sep: str = "") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    body = sep.join(e if isinstance(e, str) else envelope_text(e) for e in envelopes).encode("utf-8")
    with open(path, "wb") as fh:
        fh.write(gzip.compress(body) if compress else body)
    return path


def envelope_rows(spark, items: list):
    """A log_envelopes-shaped DataFrame from (source_file, envelope dict) pairs."""
    from tollgate.schemas import ENVELOPE_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("envelope_index", T.IntegerType())] + ENVELOPE_SCHEMA.fields)
    counters: dict = {}
    rows = []
    for source_file, env in items:
        idx = counters.get(source_file, 0)
        counters[source_file] = idx + 1
        events = None if env.get("logEvents") is None else [(e["id"], e["timestamp"], e["message"]) for e in env["logEvents"]]
        rows.append(
            (source_file, idx, env["messageType"], env["owner"], env["logGroup"], env["logStream"], env["subscriptionFilter"], events)
        )
    return spark.createDataFrame(rows, schema)
