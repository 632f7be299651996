"""Typed reads of Parquet folders and dimension exports (made-up rows)."""

from __future__ import annotations

import datetime as dt
from tollgate.schemas import FLAT_SCHEMA
from tollgate.sources import dimensions as D
from tollgate.sources.tables import scan_parquet_typed


def test_folders_of_different_writers_read_alike(spark, tmp_path):
    path = str(tmp_path / "flat")
    names = "qtd_temp_rspa_tran_api_gtwy", "dat_hor_tran_requ_gtwy", "cod_requ_api"
    texts = [("007", "05/Mar/2024:23:10:00 -0300", "a"), ("48.5", "-", "b"), ("", None, "-"), (" 9 ", "05/Mar/2024:23:10:00 +0000", "")]
    spark.createDataFrame(texts, ", ".join(f"{n} string" for n in names)).write.parquet(f"{path}/ano_mes_dia=20240301")
    longs = spark.createDataFrame([("c", 12, 1 << 40), ("d", None, 5)], "cod_requ_api string, QTD_TEMP_RSPA_TRAN_API_GTWY long, num_tama_pyld_rspa_api long")
    longs.write.parquet(f"{path}/ano_mes_dia=20240302")
    found = scan_parquet_typed(spark, path)
    assert found.schema.simpleString() == FLAT_SCHEMA.simpleString()
    rows = {tuple(r) for r in found.select(*names, "num_tama_pyld_rspa_api", "ano_mes_dia").collect()}
    assert rows == {
        (7, dt.datetime(2024, 3, 6, 2, 10), "a", None, 20240301),
        (None, None, "b", None, 20240301),
        (None, None, "-", None, 20240301),
        (9, dt.datetime(2024, 3, 5, 23, 10), "", None, 20240301),
        (12, None, "c", None, 20240302),
        (None, None, "d", 5, 20240302),
    }
    assert scan_parquet_typed(spark, path, days=[20240302]).count() == 2


def test_dimension_files_of_any_format(spark, tmp_path):
    repos = spark.createDataFrame([(f"repo-{d}", "sa1", "vm", "mtls", "S", "openapi", "d", "h", "p", d) for d in (20240301, 20240302)], D.SCHEMAS["repositories"])
    repos.write.option("header", True).csv(str(tmp_path / "repos"))
    repos.write.parquet(str(tmp_path / "parquet"))
    for path, fmt in (("repos", None), ("parquet", "parquet")):
        assert [tuple(r) for r in D.scan_dimension(spark, str(tmp_path / path), "repositories", fmt, days=[20240302]).collect()] == [tuple(r) for r in repos.where("ano_mes_dia = 20240302").collect()]
    gateways = spark.createDataFrame([("gw00000001", "repo-a", "sa1", "vm", "mtls", None, "openapi", "d", "h", "p", 20240301)], D.SCHEMAS["gateways"])
    gateways.write.json(str(tmp_path / "gateways"), compression="gzip")
    assert [tuple(r) for r in D.scan_dimension(spark, str(tmp_path / "gateways"), "gateways").collect()] == [tuple(r) for r in gateways.collect()]
