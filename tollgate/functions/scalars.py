"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access-log request time, e.g. 05/Mar/2023:23:10:00 -0300.
REQUEST_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Landing folders: yyyy/MM/dd/HH/ or year=yyyy/month=MM/day=dd/hour=HH/.
FOLDER_PATTERN = r"(?:^|/)(?:year=)?(\d{4})/(?:month=)?(\d{2})/(?:day=)?(\d{2})/(?:hour=)?(\d{2})/"
KV_FOLDER_PATTERN = r"(?:^|/)year=\d{4}/month=\d{2}/day=\d{2}/hour=\d{2}/"

# Placeholders that stand for a missing value in any message leaf.
PLACEHOLDERS = ["-", "(none)", ""]

# Minimum client id length that marks an application client: shorter ids
# are placeholders or 9-digit person ids.
MIN_CLIENT_ID_LENGTH = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c) -> Column:
    """Text to INT: surrounding spaces removed, digits only, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def parse_request_time(c) -> Column:
    """Access-log time text to a UTC instant; NULL when it does not match."""
    return F.try_to_timestamp(_col(c), F.lit(REQUEST_TIME_FORMAT))


def folder_day(path) -> Column:
    """yyyyMMdd INT of a landing path's folder, taken as digits (no date check)."""
    p = _col(path)
    digits = F.concat(
        F.regexp_extract(p, FOLDER_PATTERN, 1),
        F.regexp_extract(p, FOLDER_PATTERN, 2),
        F.regexp_extract(p, FOLDER_PATTERN, 3),
    )
    return F.when(digits != "", digits.cast("int"))


def is_kv_layout(path) -> Column:
    """True for year=/month=/day=/hour= folders."""
    return _col(path).rlike(KV_FOLDER_PATTERN)


def relative_day_key(run_date: _dt.date | str, offset: int) -> int:
    """yyyyMMdd of run_date plus offset calendar days (-1 is yesterday)."""
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    d = run_date + _dt.timedelta(days=offset)
    return int(d.strftime("%Y%m%d"))


def day_key_to_date(day) -> Column:
    """yyyyMMdd INT to DATE.

    Landing folders are not checked against the calendar: 31 June is the day
    after 30 June, and a month that doesn't exist gives NULL.
    """
    digits = _col(day)
    month = F.try_to_timestamp(F.concat(F.floor(digits / 100).cast("string"), F.lit("01")), F.lit("yyyyMMdd")).cast("date")
    return F.date_add(month, (digits % 100 - 1).cast("int"))


def file_basename(c) -> Column:
    """Last segment of a path."""
    return F.substring_index(_col(c), "/", -1)


def user_agent_family(c) -> Column:
    """User agent up to its first '/', space or '('; NULL stays NULL."""
    return F.regexp_extract(_col(c), r"^[^/ (]*", 0)


def pow2_bucket(size) -> Column:
    """0 for 0, else the largest power of two not above size.

    The exponent is the number of binary digits minus one, and powers of two
    are exact in DOUBLE, so no rounding is involved.
    """
    s = _col(size).cast("long")
    return (
        F.when(s == 0, F.lit(0).cast("long"))
        .when(s > 0, F.pow(F.lit(2.0), F.length(F.bin(s)) - 1).cast("long"))
    )


def is_missing_text(c) -> Column:
    """NULL, empty or a placeholder."""
    x = _col(c)
    return x.isNull() | x.isin(*PLACEHOLDERS)
