"""Raw landing files: framing, codecs, folder layouts and loud failures.

The files are made up for the tests, including messages that contain the
text an envelope starts with.
"""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from helpers import envelope, envelope_text, message, write_raw
from tollgate.sources import raw as RAW


def _envs(n: int, tricky: bool = False) -> list:
    out = []
    for i in range(n):
        agent = 'odd }{ agent {"messageType" \\ tab\t' if tricky and i % 3 == 0 else "okhttp/4"
        out.append(envelope([message(transaction__request__user_agent=agent, apigw__http_method="GET")], first_id=i))
    return out


def _count(spark, root):
    return RAW.scan_raw_logs(spark, root).count()


def test_one_line_newlines_and_gzip_members(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    write_raw(f"{root}/a/2024/03/01/00/one-line.json", _envs(30))
    write_raw(f"{root}/b/2024/03/01/00/lines.json", _envs(30), sep="\n")
    body = "".join(envelope_text(e) for e in _envs(30)).encode()
    os.makedirs(f"{root}/c/2024/03/01/00", exist_ok=True)
    with open(f"{root}/c/2024/03/01/00/two-members.gz", "wb") as fh:
        fh.write(gzip.compress(body) + gzip.compress(body))
    assert _count(spark, f"{root}/a") == 30
    assert _count(spark, f"{root}/b") == 30
    assert _count(spark, f"{root}/c") == 60


def test_text_inside_messages_never_splits(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    envs = _envs(12, tricky=True)
    write_raw(f"{root}/2024/03/01/00/f.json", envs)
    rows = RAW.split_concatenated_envelopes(RAW.raw_files(spark, [root]), root).orderBy("position").collect()
    assert [r.envelope for r in rows] == [envelope_text(e) for e in envs]
    assert [r.position for r in rows] == list(range(12))
    assert rows[0].source_file == "2024/03/01/00/f.json"


def test_gzip_without_extension_and_other_key_order(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    write_raw(f"{root}/2024/03/01/00/noext", _envs(5), compress=True)
    reordered = ['{"owner":"1","messageType":"DATA_MESSAGE","logEvents":[]}', '{"owner":"2","messageType":"CONTROL_MESSAGE"}']
    write_raw(f"{root}/2024/03/01/01/reordered.json", reordered)
    env = RAW.scan_raw_logs(spark, root)
    assert env.count() == 7
    assert sorted(r.owner for r in env.where("source_file like '%reordered%'").collect()) == ["1", "2"]


def test_empty_file_gives_no_rows(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    write_raw(f"{root}/2024/03/01/00/empty.json", [])
    assert _count(spark, root) == 0


def test_corrupt_gzip_fails_loudly(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    os.makedirs(f"{root}/2024/03/01/00")
    with open(f"{root}/2024/03/01/00/bad.gz", "wb") as fh:
        fh.write(b"\x1f\x8b\x08\x00garbage-not-deflate")
    with pytest.raises(Exception, match="cannot decode raw file"):
        RAW.scan_raw_logs(spark, root).collect()


def test_envelope_that_does_not_parse_fails(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    write_raw(f"{root}/2024/03/01/00/bad.json", ['{"messageType":"DATA_MESSAGE","owner":}'])
    with pytest.raises(Exception):
        RAW.scan_raw_logs(spark, root).collect()


def test_prefix_matches_both_layouts(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    write_raw(f"{root}/2024/03/01/05/a.json", _envs(2))
    write_raw(f"{root}/year=2024/month=03/day=01/hour=07/b.json", _envs(3))
    write_raw(f"{root}/2024/03/02/05/c.json", _envs(4))
    assert RAW.scan_raw_logs(spark, root, ["2024/03/01"]).count() == 5
    assert RAW.scan_raw_logs(spark, root, ["2024/03/01/07"]).count() == 3
    assert RAW.scan_raw_logs(spark, root, ["2024/03/03"]).count() == 0


def test_splitter_unit():
    text = envelope_text(envelope([message()])) + "\n  " + envelope_text(envelope([message()], owner="2"))
    assert len(RAW.split_envelope_text(text)) == 2
    assert RAW.scan_objects('{"a":"}{\\"x"} {"b":{"c":"}"}}') == ['{"a":"}{\\"x"}', '{"b":{"c":"}"}}']
    with pytest.raises(ValueError):
        RAW.scan_objects('{"a":"unterminated}')
