"""Shared pieces of the DuckDB SQL that states what the queries return.

Each query module keeps its own statement beside its code; they all start
from these common table expressions over the same Parquet tables:

- `ev`: one row per log event with the envelope metadata, the folder day of
  its file and the 0-based event_index;
- `req`: `ev` plus `j`, the message when it is a JSON object, else NULL.

`leaf_sql(path)` reads a message leaf as text.
"""

from __future__ import annotations

FOLDER_RE = r"(?:^|/)(?:year=)?(\d{4})/(?:month=)?(\d{2})/(?:day=)?(\d{2})/(?:hour=)?(\d{2})/"


def folder_day_sql(path: str) -> str:
    parts = ", ".join(f"regexp_extract({path}, '{FOLDER_RE}', {i})" for i in (1, 2, 3))
    return f"CAST(NULLIF(concat({parts}), '') AS INTEGER)"


def leaf_sql(path: str, j: str = "j") -> str:
    steps = ".".join(f'"{p}"' if "-" in p else p for p in path.split("."))
    return f"json_extract_string({j}, '$.{steps}')"


def int_sql(expr: str) -> str:
    """Digits-only text (spaces trimmed) as INTEGER, else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({expr}), '[0-9]+') THEN TRY_CAST(trim({expr}) AS INTEGER) END)"


def time_sql(expr: str) -> str:
    """Access-log time text as a UTC timestamp, else NULL."""
    return f"CAST(timezone('UTC', try_strptime({expr}, '%d/%b/%Y:%H:%M:%S %z')) AS TIMESTAMP)"


REQUESTS_CTE = f"""
WITH ev AS (
  SELECT source_file, envelope_index, messageType, owner, logGroup, logStream,
         {folder_day_sql('source_file')} AS ano_mes_dia,
         generate_subscripts(logEvents, 1) - 1 AS event_index,
         unnest(logEvents) AS e
  FROM log_envelopes
), req AS (
  SELECT source_file, envelope_index, messageType, owner, logGroup, logStream, ano_mes_dia,
         event_index, e.id AS event_id, e."timestamp" AS event_ts, e.message AS message,
         CASE WHEN json_valid(e.message) THEN
           CASE WHEN json_type(e.message) = 'OBJECT' THEN e.message END END AS j
  FROM ev
)
"""


def client_sql(j: str = "j") -> str:
    """The client id when it names an application (10 or more characters)."""
    c = leaf_sql("authorizer.identity.client_id", j)
    return f"(CASE WHEN length({c}) >= 10 THEN {c} END)"
