"""Windowed stream counts drop late requests per file, in landing order.

The landing files, gateways and request times are made up for the tests.
Each case runs once with every file in one micro-batch and once with one
file per micro-batch; both must equal a brute-force walk over the files.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timedelta, timezone

import pytest

from helpers import envelope, message, write_raw
from tollgate.streaming import aggregates as A
from tollgate.streaming.sources import request_stream

UTC = timezone.utc


def _stamp(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)


# (file name, landed at, [(gateway, request time text, status)])
FILES = [
    ("a.json", "2024-03-10 00:00", [("gw-a", "09/Mar/2024:10:00:00 +0000", "200"), ("gw-a", "09/Mar/2024:10:30:00 +0000", "503")]),
    # lands second and moves the latest request time to 2024-03-20 12:00 UTC
    ("b.json", "2024-03-10 00:10", [("gw-a", "20/Mar/2024:15:00:00 +0300", "200")]),
    # one second past the allowance is late; exactly seven days is not; an unparsable time is dropped
    ("c.json", "2024-03-10 00:20", [
        ("gw-a", "13/Mar/2024:11:59:59 +0000", "500"),
        ("gw-a", "13/Mar/2024:12:00:00 +0000", "500"),
        ("gw-a", "-", "200"),
        (None, "13/Mar/2024:12:30:00 +0000", " 502 "),
    ]),
    # same landing time as d.json: the path decides which lands first
    ("c2.json", "2024-03-10 02:00", [("gw-b", "25/Mar/2024:00:00:00 +0000", "200")]),
    ("d.json", "2024-03-10 02:00", [("gw-b", "01/Mar/2024:00:00:00 +0000", "500"), ("gw-b", "19/Mar/2024:00:00:00 +0000", "599")]),
    ("e.json", "2024-03-10 03:00", [("gw-b", "18/Mar/2024:00:00:00 -0100", "404")]),
]


def _as_collected(t: datetime) -> datetime:
    """A UTC instant as collect() returns it: naive, in the machine's time zone."""
    return datetime.fromtimestamp(t.timestamp())


def _parse(text: str):
    try:
        return datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z").astimezone(UTC)
    except ValueError:
        return None


def _brute_force(window: timedelta, slide: timedelta) -> dict:
    out: dict = {}
    latest = None
    for _, _, reqs in sorted(FILES, key=lambda f: (f[1], f[0])):
        limit = latest - timedelta(days=7) if latest else None
        times = []
        for gw, text, status in reqs:
            t = _parse(text)
            if t is None:
                continue
            times.append(t)
            if limit is not None and t < limit:
                continue
            epoch = datetime(1970, 1, 1, tzinfo=UTC)
            start = epoch + ((t - epoch) // slide) * slide
            while start + window > t:
                key = (gw, _as_collected(start))
                n, e = out.get(key, (0, 0))
                out[key] = (n + 1, e + (500 <= int(status.strip()) <= 599))
                start -= slide
        if times:
            latest = max([latest, *times]) if latest else max(times)
    return out


def _land(root: str, names: set | None = None) -> None:
    for i, (name, landed, reqs) in enumerate(FILES):
        if names is not None and name not in names:
            continue
        msgs = [
            message(apigw__apigw_id=gw, transaction__request__request_time=t, transaction__response__status=s)
            for gw, t, s in reqs
        ]
        path = write_raw(f"{root}/2024/03/10/00/{name}", [envelope(msgs, first_id=100 * i)])
        stamp = _stamp(landed).timestamp()
        os.utime(path, (stamp, stamp))


@pytest.mark.parametrize("per_trigger", [None, 1])
@pytest.mark.parametrize("length,slide", [("1 hour", None), ("10 minutes", "5 minutes")])
def test_late_requests_dropped_per_file(spark, per_trigger, length, slide):
    root = tempfile.mkdtemp(prefix="landing-")
    _land(root)
    out = f"{spark.conf.get('spark.checkpoint.dir')}/windows-{uuid.uuid4().hex[:10]}"
    A.run_windowed_counts(request_stream(spark, root, root, per_trigger), out, f"{out}/_checkpoint", length, slide)
    got = {(r.apigw_id, r.window_start): (r.requests, r.errors_5xx) for r in A.windowed_totals(spark, out).collect()}
    to_delta = {"1 hour": timedelta(hours=1), "10 minutes": timedelta(minutes=10), "5 minutes": timedelta(minutes=5)}
    window = to_delta[length]
    assert got == _brute_force(window, to_delta[slide] if slide else window)


def test_restart_counts_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    _land(root)
    out = f"{spark.conf.get('spark.checkpoint.dir')}/windows-{uuid.uuid4().hex[:10]}"
    for _ in range(2):
        A.run_windowed_counts(request_stream(spark, root, root, 2), out, f"{out}/_checkpoint", "1 hour")
    got = {(r.apigw_id, r.window_start): (r.requests, r.errors_5xx) for r in A.windowed_totals(spark, out).collect()}
    assert got == _brute_force(timedelta(hours=1), timedelta(hours=1))


def test_closed_windows_are_final_and_not_counted_again(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    out = f"{spark.conf.get('spark.checkpoint.dir')}/windows-{uuid.uuid4().hex[:10]}"
    for names in ({"a.json", "b.json"}, {"c.json", "c2.json"}, {"d.json", "e.json"}):
        _land(root, names)
        A.run_windowed_counts(request_stream(spark, root, root, 1), out, f"{out}/_checkpoint", "1 hour")
    rows = A.windowed_totals(spark, out).collect()
    got = {(r.apigw_id, r.window_start): (r.requests, r.errors_5xx) for r in rows}
    assert len(got) == len(rows) and got == _brute_force(timedelta(hours=1), timedelta(hours=1))
    # the hour of 9 March ended over a week before the latest request time, so the first run closed it
    folds = spark.read.parquet(f"{out}/folds").where("closed = 1")
    assert folds.where("fold = 1").count() == 1 and folds.count() > 1


def test_threshold_orders_equal_landing_times_by_path(spark):
    rows = [
        ("x/b.json", _stamp("2024-03-10 02:00"), _stamp("2024-03-25 00:00")),
        ("x/a.json", _stamp("2024-03-10 02:00"), _stamp("2024-03-20 00:00")),
        ("x/c.json", _stamp("2024-03-10 01:59"), _stamp("2024-03-01 00:00")),
        ("x/d.json", _stamp("2024-03-10 04:00"), None),
    ]
    timed = spark.createDataFrame(rows, "source_file string, landed_at timestamp, t timestamp")
    earlier = int(_stamp("2024-03-02 00:00").timestamp() * 1_000_000)
    got = {r.source_file: r.latest_before for r in A.latest_before_each_file(timed, earlier).collect()}
    assert got == {
        "x/c.json": _as_collected(_stamp("2024-03-02 00:00")),
        "x/a.json": _as_collected(_stamp("2024-03-02 00:00")),
        "x/b.json": _as_collected(_stamp("2024-03-20 00:00")),
        "x/d.json": _as_collected(_stamp("2024-03-25 00:00")),
    }


def test_stream_reader_pins_the_session_to_utc(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    _land(root)
    key = "spark.sql.session.timeZone"
    spark.conf.set(key, "America/Sao_Paulo")
    try:
        request_stream(spark, root, root)
        assert spark.conf.get(key) == "UTC"
    finally:
        spark.conf.set(key, "UTC")


def test_streams_parse_only_the_named_leaves(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    _land(root)
    parsed = request_stream(spark, root, root, names=A.TIMED_LEAVES).schema["msg"].dataType
    assert parsed.simpleString() == "struct<apigw:struct<apigw_id:string>,transaction:struct<response:struct<status:string>,request:struct<request_time:string>>>"
