"""Scalar expressions on small hand-made values, including awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tollgate.functions import scalars as S


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_int(spark):
    got = _one(spark, S.lenient_int, ["007", "-", "", "1.5", " 42 ", None, "99999999999", "(none)"])
    assert got == [7, None, None, None, 42, None, None, None]


def test_parse_request_time(spark):
    got = _one(spark, S.parse_request_time, ["05/Mar/2023:23:10:00 -0300", "01/Mar/2024:08:18:05 +0000", "-", None, "1/Mar/2024:08:18:05 +0000"])
    assert got[0] == dt.datetime(2023, 3, 6, 2, 10, 0)
    assert got[1] == dt.datetime(2024, 3, 1, 8, 18, 5)
    assert got[2:] == [None, None, None]


def test_folder_day(spark):
    paths = [
        "landing/apigw-access-logs/2024/03/01/08/a.json",
        "landing/apigw-access-logs/year=2024/month=03/day=02/hour=23/b",
        "landing/2023/06/31/00/c.gz",
        "landing/no-date-here/d",
    ]
    assert _one(spark, S.folder_day, paths) == [20240301, 20240302, 20230631, None]
    assert _one(spark, S.is_kv_layout, paths) == [False, True, False, False]


def test_relative_day_key():
    assert S.relative_day_key("2024-03-01", -1) == 20240229
    assert S.relative_day_key(dt.date(2024, 1, 1), -1) == 20231231


def test_pow2_bucket(spark):
    got = _one(spark, S.pow2_bucket, [0, 1, 2, 3, 4, 1023, 1024, 2147483647, None], "bigint")
    assert got == [0, 1, 2, 2, 4, 512, 1024, 1073741824, None]


def test_user_agent_family(spark):
    values = ["okhttp/3.14.9", "Mozilla (compatible)", "", "/x", None, "Ünïcode/1", "curl 8", "plain"]
    assert _one(spark, S.user_agent_family, values) == ["okhttp", "Mozilla", "", "", None, "Ünïcode", "curl", "plain"]


def test_file_basename(spark):
    assert _one(spark, S.file_basename, ["a/b/c.gz", "c", "a/b/"]) == ["c.gz", "c", ""]


def test_application_client_filter(spark):
    from tollgate.operators.reuse import filter_clients

    df = spark.createDataFrame([(None,), ("-",), ("123456789",), ("svc1234567",)], "client_id string")
    assert [r[0] for r in filter_clients(df).collect()] == ["svc1234567"]
