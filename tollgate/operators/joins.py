"""Dimension joins with a checked broadcast.

A dimension snapshot is broadcast only when its row count is known to be
under a bound; above it the join falls back to a shuffle join that adaptive
execution may still turn into a broadcast at run time from real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension side may have to be broadcast (a few MB of text).
BROADCAST_MAX_ROWS = 200_000

JOIN_MODES = ("git", "api")


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """df with a broadcast hint when it has at most max_rows rows, else df unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_if_rows(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a side whose row count is already known to be small."""
    return F.broadcast(df) if rows <= max_rows else df


def check_mode(mode: str) -> str:
    if mode not in JOIN_MODES:
        raise ValueError(f"unknown join mode {mode!r}; expected one of {JOIN_MODES}")
    return mode
