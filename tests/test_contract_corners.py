"""Small hand-written cases for rules that ordinary data rarely touches.  All values are made up."""

from __future__ import annotations

from datetime import date, datetime

from helpers import envelope, envelope_rows
from pyspark.sql import functions as F
from tollgate import sinks
from tollgate.functions import scalars as S
from tollgate.operators.graph import connected_components
from tollgate.sources.dimensions import scan_dimension

FOLDER = "landing/apigw-access-logs/2024/06/31/05/"


def tables(path, spark, items, files) -> str:
    envelope_rows(spark, items).write.parquet(f"{path}/log_envelopes.parquet")
    spark.createDataFrame(files, "path string, landed_at timestamp, compression string").write.parquet(f"{path}/landing_files.parquet")
    return str(path)


def test_numbers_and_days_are_read_as_digits(spark):
    row = spark.createDataFrame([("48\n", "48", 20240631, 20241301)], "a string, b string, c int, d int")
    assert tuple(row.select(S.lenient_int("a"), S.lenient_int("b"), S.day_key_to_date("c"), S.day_key_to_date("d")).first()) == (None, 48, date(2024, 7, 1), None)


def test_a_rerun_without_rows_empties_its_day_only(spark, tmp_path):
    rows = spark.createDataFrame([(1, 20240601), (2, 20240602)], "v int, ano_mes_dia int")
    write = lambda df, days: sinks.write_parquet_table(spark, df, "rerun_check", str(tmp_path / "t"), "ano_mes_dia", days)
    try:
        write(rows, [20240601, 20240602])
        assert write(rows.where("false"), [20240601]).count() == 0
        assert [tuple(r) for r in spark.table("rerun_check").collect()] == [(2, 20240602)]
        assert [r["v"] for r in spark.read.parquet(str(tmp_path / "t")).collect()] == [2]
    finally:
        spark.sql("DROP TABLE IF EXISTS rerun_check")


def test_snapshots_split_by_day_folders_keep_their_day(spark, sf001, tmp_path):
    for name, fmt in (("owners", "csv"), ("gateways", "json")):
        full = spark.read.parquet(f"{sf001}/{name}.parquet").where(F.col("ano_mes_dia").isin(20240301, 20240302))
        full.write.partitionBy("ano_mes_dia").option("header", True).format(fmt).save(str(tmp_path / name))
        found = scan_dimension(spark, str(tmp_path / name), name, fmt, days=[20240302])
        assert found.count() == full.where("ano_mes_dia = 20240302").count() > 0


def test_long_chains_are_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), F.explode(F.array("id", F.col("id") + 1)).alias("dst"))
    assert connected_components(edges).select("component").distinct().count() == 1
