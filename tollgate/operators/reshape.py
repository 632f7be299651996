"""Projections between the message, the nested table, the analysis view and the flat table.

Every reshape is a single `select` built from the field maps in
`tollgate.schemas`, so Catalyst collapses it into the scan's projection and
prunes what the caller does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.operators.events import MSG, leaf
from tollgate.schemas import (
    ANALYSIS_VIEW,
    DAY_COLUMN,
    FIELD_MAP,
    FLAT_ORDER,
    FLAT_SOURCES,
    LEAVES,
    NESTED_LAYOUTS,
)


def _nest(pairs: list[tuple[str, Column]]) -> list[Column]:
    """Build nested struct columns from (dotted target path, value) pairs, in order."""
    tree: dict = {}
    for path, value in pairs:
        node = tree
        parts = path.split(".")
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = value

    def build(name: str, node) -> Column:
        if isinstance(node, dict):
            return F.struct(*[build(k, v) for k, v in node.items()]).alias(name)
        return node.alias(name)

    return [build(k, v) for k, v in tree.items()]


def to_nested(parsed: DataFrame, day: Column | int | None = None, layout: str = "canonical", msg: str = MSG) -> DataFrame:
    """Parsed messages to one of the nested layouts, plus ano_mes_dia.

    canonical: every leaf text; typed: the catalog's names with integer
    latencies; shallow: one-level integration struct and the request id
    repeated where the hourly variant puts it.  day defaults to the
    frame's own ano_mes_dia column (the landing folder day).
    """
    if layout not in NESTED_LAYOUTS:
        raise ValueError(f"unknown nested layout {layout!r}")
    pairs = []
    for nested, src, kind in NESTED_LAYOUTS[layout]:
        value = leaf(src, msg)
        if kind == "int":
            value = S.lenient_int(value)
        pairs.append((nested, value))
    day_col = F.col(DAY_COLUMN) if day is None else (F.lit(day) if isinstance(day, int) else day)
    return parsed.select(*_nest(pairs), day_col.cast("int").alias(DAY_COLUMN))


def flatten_logs(nested: DataFrame) -> DataFrame:
    """Canonical nested table to the 35-column analysis view; leaves unchanged."""
    return nested.select(*[F.col(path).alias(view) for path, view in ANALYSIS_VIEW], F.col(DAY_COLUMN))


def analysis_rows(nested: DataFrame, layout: str) -> DataFrame:
    """A nested table of any layout in the analysis view's columns, matched by the leaf they hold.

    Latencies are INT whatever the layout stores.  The shallow layout has no
    authorizer endpoint id, so that column is NULL there.
    """
    stored: dict = {}
    for path, source, _ in NESTED_LAYOUTS[layout]:
        stored.setdefault(source, path)
    cols = []
    for source, _, view, _, _ in FIELD_MAP:
        if view is None:
            continue
        value = F.col(stored[source]) if source in stored else F.lit(None).cast("string")
        if source.endswith(".latency"):
            value = S.lenient_int(value.cast("string"))
        cols.append(value.alias(view))
    return nested.select(*cols, F.col(DAY_COLUMN))


def to_flat(parsed: DataFrame, day: Column | int | None = None, msg: str = MSG) -> DataFrame:
    """Parsed messages to the 39-column flat table: 30 texts, 8 INTs, 1 timestamp."""
    cols = []
    for name in FLAT_ORDER:
        src, kind = FLAT_SOURCES[name]
        value = leaf(src, msg)
        if kind == "int":
            value = S.lenient_int(value)
        elif kind == "timestamp":
            value = S.parse_request_time(value)
        cols.append(value.alias(name))
    day_col = F.col(DAY_COLUMN) if day is None else (F.lit(day) if isinstance(day, int) else day)
    return parsed.select(*cols, day_col.cast("int").alias(DAY_COLUMN))


def encode_messages(flat: DataFrame) -> DataFrame:
    """Flat rows back to message JSON text (the inverse of parsing).

    Integers become their decimal text, the request time the access-log
    format in UTC, and NULL leaves are left out (they parse back to NULL).
    """
    leaf_to_flat = {src: name for name, (src, _) in FLAT_SOURCES.items()}
    pairs = []
    for path in LEAVES:
        name = leaf_to_flat[path]
        kind = FLAT_SOURCES[name][1]
        c = F.col(name)
        if kind == "int":
            c = c.cast("string")
        elif kind == "timestamp":
            c = F.date_format(c, S.REQUEST_TIME_FORMAT)
        pairs.append((path, c))
    return flat.select("*", F.to_json(F.struct(*_nest(pairs))).alias("message"))
