"""Writing jobs: the reuse fact, compaction, the incremental ingest and export.

Inputs are small hand-made tables and raw files; every value is made up.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import envelope, envelope_rows, message, write_raw
from tollgate.plans import export as X
from tollgate.plans import fact_refresh as FR
from tollgate.plans import ingest as I
from tollgate.plans import maintenance as M
from tollgate.plans import quality as Q
from tollgate.plans import reuse_fact as RF
from tollgate.schemas import OWNER_SCHEMA, REPOSITORY_ATTRIBUTES
from tollgate.sinks import write_parquet_table
from tollgate.sources import dimensions as D
from tollgate.sources.tables import scan_parquet_typed


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def _req(client, repo="repo-a", gw="gw00000001", path="/r"):
    return message(
        authorizer__identity__client_id=client, apigw__http_method="GET", apigw__resource_path=path,
        repository_name=repo, apigw__apigw_id=gw,
        transaction__request__request_time="01/Mar/2024:10:00:00 +0000",
    )


def _dims(spark, days, repeat_key=False):
    repos = []
    for d in days:
        repos.append(("repo-a", "sa1") + tuple(f"{c}-{d}" for c in REPOSITORY_ATTRIBUTES[1:]) + (d,))
        if repeat_key:
            repos.append(("repo-a", "sa1") + tuple(f"{c}-x" for c in REPOSITORY_ATTRIBUTES[1:]) + (d,))
    cols = "nom_rpst_api_gtwy string, " + ", ".join(f"{c} string" for c in REPOSITORY_ATTRIBUTES) + ", ano_mes_dia int"
    owners = spark.createDataFrame([("sa1", "squad", "community", "group", "directorate", d) for d in days],
                                   "sig string, grupo_suporte string, nom_cmne string, nom_grup_supo string, nom_dret_cmne string, ano_mes_dia int")
    return spark.createDataFrame(repos, cols), owners


def _logs(spark):
    day1 = envelope([_req("app-client-1"), _req("app-client-2"), _req("app-client-2"), _req("-")])
    day2 = envelope([_req("app-client-3"), _req("app-client-3", repo="repo-unknown")])
    return envelope_rows(spark, [("landing/2024/03/01/10/a", day1), ("landing/year=2024/month=03/day=02/hour=00/b", day2)])


def test_fact_rerun_replaces_one_day(spark):
    repos, owners = _dims(spark, [20240301, 20240302])
    path = tempfile.mkdtemp(prefix="fact-")
    table = _name("fact")
    logs = _logs(spark)
    RF.build_reuse_fact(spark, logs, repos, owners, 20240301, "git", table, path)
    RF.build_reuse_fact(spark, logs, repos, owners, 20240302, "git", table, path)
    day2_files = sorted(os.listdir(f"{path}/ano_mes_dia_tran=20240302"))
    again = RF.build_reuse_fact(spark, logs, repos, owners, 20240301, "git", table, path).collect()
    assert [(r.nom_rpst_apli, r.num_calc_rtlo_api, r.num_requ_pont_fina_api_gtwy) for r in again] == [("repo-a", 1, 3)]
    assert sorted(os.listdir(f"{path}/ano_mes_dia_tran=20240302")) == day2_files
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert parts == {"ano_mes_dia_tran=20240301", "ano_mes_dia_tran=20240302"}
    rows = spark.table(table).orderBy("ano_mes_dia_tran").collect()
    assert [(r.ano_mes_dia_tran, r.num_calc_rtlo_api, r.num_requ_pont_fina_api_gtwy) for r in rows] == [(20240301, 1, 3), (20240302, 0, 1)]
    assert rows[0].nom_agru_squd_rspl_api == "squad" and rows[0].int_aute_api == "int_aute_api-20240301"


def test_backfill_equals_days_run_alone(spark):
    repos, owners = _dims(spark, [20240301, 20240302])
    logs = _logs(spark)
    both = RF.reuse_fact(logs, repos, owners, 20240301, 20240302, "git").collect()
    alone = RF.reuse_fact(logs, repos, owners, 20240301, 20240301, "git").collect() + RF.reuse_fact(logs, repos, owners, 20240302, 20240302, "git").collect()
    assert sorted(map(tuple, both)) == sorted(map(tuple, alone))


def test_repeated_dimension_key_fails_before_writing(spark):
    repos, owners = _dims(spark, [20240301], repeat_key=True)
    path = os.path.join(tempfile.mkdtemp(prefix="fact-"), "t")
    with pytest.raises(ValueError, match="missing or repeated keys"):
        RF.build_reuse_fact(spark, _logs(spark), repos, owners, 20240301, "git", _name("fact"), path)
    assert not os.path.exists(path)


def test_unknown_mode_is_rejected(spark):
    repos, owners = _dims(spark, [20240301])
    with pytest.raises(ValueError, match="unknown join mode"):
        RF.reuse_fact(_logs(spark), repos, owners, 20240301, 20240301, "svn")


def _flat_table(spark, days=(20240301, 20240302), files=6):
    rows = []
    for d in days:
        for i in range(30):
            rows.append((f"repo-{i % 3}", None if i % 7 == 0 else f"req-{d}-{i}", i, d))
    df = spark.createDataFrame(rows, "nom_rpst_api_gtwy string, cod_requ_api string, qtd int, ano_mes_dia int")
    path = tempfile.mkdtemp(prefix="flat-")
    df.repartition(files).write.mode("overwrite").partitionBy("ano_mes_dia").parquet(path)
    table = _name("flat")
    spark.sql(f"CREATE TABLE {table} (nom_rpst_api_gtwy string, cod_requ_api string, qtd int, ano_mes_dia int) USING parquet PARTITIONED BY (ano_mes_dia) LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)
    return df, table, path


def test_compact_in_place_twice(spark):
    df, table, path = _flat_table(spark)
    other = sorted(os.listdir(f"{path}/ano_mes_dia=20240302"))
    before = len([f for f in os.listdir(f"{path}/ano_mes_dia=20240301") if f.endswith(".parquet")])
    for _ in range(2):
        after_df = M.compact_partitions(spark, table, path, [20240301])
        assert sorted(map(tuple, after_df.select(*df.columns).collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    after = len([f for f in os.listdir(f"{path}/ano_mes_dia=20240301") if f.endswith(".parquet")])
    assert after < before and after >= 1
    assert sorted(os.listdir(f"{path}/ano_mes_dia=20240302")) == other
    assert spark.table(table).count() == df.count()


def test_compact_to_folder(spark):
    df, _, path = _flat_table(spark)
    dest = tempfile.mkdtemp(prefix="compacted-")
    out = M.compact_to(spark, path, 20240301, dest, 3)
    assert out.columns == ["nom_rpst_api_gtwy", "cod_requ_api", "qtd"]
    assert len([f for f in os.listdir(dest) if f.endswith(".parquet")]) == 3
    want = df.where("ano_mes_dia = 20240301").drop("ano_mes_dia")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    for bad in (path, f"{path}/ano_mes_dia=20240301/x", os.path.dirname(path)):
        with pytest.raises(ValueError, match="overlaps"):
            M.compact_to(spark, path, 20240301, bad, 1)


def _landing(root, day_hour, name, n, first_id=0):
    y, m, d, h = day_hour
    envs = [envelope([_req(f"app-client-{first_id + i}")], first_id=first_id + i) for i in range(n)]
    return write_raw(f"{root}/{y}/{m}/{d}/{h}/{name}", envs, compress=name.endswith(".gz"))


def test_incremental_ingest_restarts_and_late_files(spark):
    from tollgate.streaming.ingest import ingest_incremental

    base = tempfile.mkdtemp(prefix="landing-")
    root = f"{base}/landing"
    table_path = tempfile.mkdtemp(prefix="flat-inc-")
    table = _name("flat_inc")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    _landing(root, ("2024", "03", "01", "10"), "a.gz", 3)
    _landing(root, ("2024", "03", "02", "10"), "b.json", 2, first_id=10)
    assert ingest_incremental(spark, root, table, table_path, checkpoint, base) == [[20240301, 20240302]]
    day2 = sorted(os.listdir(f"{table_path}/ano_mes_dia=20240302"))
    assert ingest_incremental(spark, root, table, table_path, checkpoint, base) == []
    # one folder deeper than the others; the batch reader takes it too
    _landing(root, ("2024", "03", "01", "23"), "retry/late-for-day-1", 4, first_id=20)
    assert ingest_incremental(spark, root, table, table_path, checkpoint, base) == [[20240301]]
    assert sorted(os.listdir(f"{table_path}/ano_mes_dia=20240302")) == day2
    spark.catalog.refreshTable(table)
    counts = {r[0]: r[1] for r in spark.table(table).groupBy("ano_mes_dia").count().collect()}
    assert counts == {20240301: 7, 20240302: 2}


def test_export_round_trip_and_layout(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    root = f"{base}/landing"
    _landing(root, ("2024", "03", "01", "10"), "a.gz", 40)
    _landing(root, ("2024", "03", "02", "10"), "b.json", 250, first_id=100)
    flat = I.flat_rows(spark, root, None, base)
    out = tempfile.mkdtemp(prefix="export-")
    X.export_raw_landing(flat, out)
    back = I.flat_rows(spark, out, None, out)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, flat.collect()), key=repr)
    layout = X.export_layout_check(spark, out).collect()
    assert all(1 <= r.envelopes <= 30 and r.min_events >= 1 and r.max_events <= 7 and r.days == 1 for r in layout)
    assert sum(r.envelopes for r in layout) >= 290 // 7


def test_snapshot_with_empty_key_fails_before_writing(spark):
    repos, owners = _dims(spark, [20240301])
    empty = spark.createDataFrame([("", "squad", "c", "g", "d", 20240301)], owners.schema)
    path = os.path.join(tempfile.mkdtemp(prefix="fact-"), "t")
    with pytest.raises(ValueError, match="not ok"):
        RF.build_reuse_fact(spark, _logs(spark), repos, owners.unionByName(empty), 20240301, "git", _name("fact"), path)
    assert not os.path.exists(path)


def test_upsert_reapplying_a_day_changes_nothing(spark):
    from tollgate.plans.dimensions import merge_snapshot

    repos, _ = _dims(spark, [20240301, 20240302])
    changed = repos.where("ano_mes_dia = 20240302").withColumn("nom_ambi_hosg", F.lit("cloud-k8s"))
    newcomer = spark.createDataFrame(
        [("repo-b", "sb2") + tuple("x" for _ in REPOSITORY_ATTRIBUTES[1:]) + (20240302,)], repos.schema
    )
    day1 = repos.where("ano_mes_dia = 20240301")
    day2 = changed.unionByName(newcomer)
    schema = "nom_rpst_api_gtwy string, " + ", ".join(f"{c} string" for c in REPOSITORY_ATTRIBUTES) + ", first_seen int, last_seen int, versions int"
    empty = spark.createDataFrame([], schema)
    once = merge_snapshot(merge_snapshot(empty, day1), day2)
    twice = merge_snapshot(once, day2)
    rows = sorted(map(tuple, twice.collect()))
    assert rows == sorted(map(tuple, once.collect()))
    by_key = {r[0]: r for r in twice.collect()}
    assert by_key["repo-a"].versions == 2 and by_key["repo-a"].nom_ambi_hosg == "cloud-k8s"
    assert by_key["repo-b"].versions == 1 and by_key["repo-b"].first_seen == 20240302
    # a day absent from a later snapshot keeps its row
    assert merge_snapshot(twice, day1.where("false")).count() == 2


def test_fact_from_flat_table_equals_fact_from_envelopes(spark):
    repos, owners = _dims(spark, [20240301, 20240302])
    base = tempfile.mkdtemp(prefix="landing-")
    root = f"{base}/landing"
    logs_day1 = [_req("app-client-1"), _req("app-client-2"), _req("app-client-2"), _req("-")]
    write_raw(f"{root}/2024/03/01/10/a.gz", [envelope(logs_day1)], compress=True)
    write_raw(f"{root}/year=2024/month=03/day=02/hour=00/b", [envelope([_req("app-client-3"), _req("app-client-3", repo="repo-unknown")])])
    flat_path = tempfile.mkdtemp(prefix="flat-")
    table = _name("flat")
    I.ingest_flat(spark, root, table, flat_path, [20240301, 20240302], base)
    flat = spark.table(table)
    from_flat = RF.reuse_fact_from_flat(flat, repos, owners, 20240301, 20240302, "git")
    from_env = RF.reuse_fact(_raw_envelopes(spark, root, base), repos, owners, 20240301, 20240302, "git")
    assert sorted(map(tuple, from_flat.collect())) == sorted(map(tuple, from_env.collect()))
    one_day = RF.fact_requests_from_flat(flat, 20240302, 20240302, "git")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano_mes_dia" in plan
    assert "ReadSchema: struct<nom_rpst_api_gtwy:string,nom_rcur_api:string,nom_meto_api:string,cod_idef_clie_gerd:string>" in plan


def _raw_envelopes(spark, root, base):
    from tollgate.sources.raw import scan_raw_logs

    return scan_raw_logs(spark, root, None, base)


def test_clean_events_reach_the_log_table_and_others_the_quarantine(spark, tmp_path):
    good, no_route, no_time = _req("app-client-1"), _req("app-client-2", path=""), _req("app-client-3")
    no_time["transaction"]["request"]["request_time"] = "yesterday"
    path = "landing/2024/03/01/10/a"
    name = _name("checked")
    bad = Q.ingest_with_quarantine(spark, envelope_rows(spark, [(path, envelope([good, no_route, no_time, "cut {"]))]), f"{name}_log", f"{name}_bad", str(tmp_path))
    assert sorted((r.event_index, r.reason) for r in bad.collect()) == [(1, "missing_route"), (2, "bad_time"), (3, "not_json")]
    assert [r.cod_idef_clie_gerd for r in spark.table(f"{name}_log").collect()] == ["app-client-1"]
    again = Q.ingest_with_quarantine(spark, envelope_rows(spark, [(path, envelope([good]))]), f"{name}_log", f"{name}_bad", str(tmp_path))
    assert again.count() == 0 and spark.table(f"{name}_log").count() == 1


def test_new_columns_join_an_existing_table(spark, tmp_path):
    name, path = _name("widened"), str(tmp_path / "t")
    write_parquet_table(spark, spark.createDataFrame([(1, 20240301)], "a int, ano_mes_dia int"), name, path, "ano_mes_dia", [20240301])
    old = sorted(os.listdir(f"{path}/ano_mes_dia=20240301"))
    write_parquet_table(spark, spark.createDataFrame([("x", 2, 20240302)], "b string, a int, ano_mes_dia int"), name, path, "ano_mes_dia", [20240302])
    assert sorted((r.a, r.b) for r in spark.table(name).collect()) == [(1, None), (2, "x")]
    assert sorted(os.listdir(f"{path}/ano_mes_dia=20240301")) == old
    typed = scan_parquet_typed(spark, path, spark.table(name).schema)
    assert typed.count() == 2 and typed.exceptAll(spark.table(name)).isEmpty()


def test_refresh_builds_only_days_with_new_files(spark, tmp_path):
    repos, owners = _dims(spark, [20240301, 20240302])
    logs = _logs(spark)
    early, late = [r[0] for r in logs.select("source_file").distinct().orderBy("source_file").collect()]
    name, path, record = _name("nightly"), str(tmp_path / "fact"), str(tmp_path / "used")

    def run(day, landed):
        files = spark.createDataFrame(landed, "path string, landed_at timestamp")
        fact = FR.refresh_reuse_fact(spark, logs, files, repos, owners, dt.date(2024, 3, day), name, path, record)
        return {r[0]: r[1] for r in fact.groupBy("ano_mes_dia_tran").agg(F.sum("num_requ_pont_fina_api_gtwy")).collect()}

    landed = [(late, dt.datetime(2024, 3, 2, 5))]
    assert run(2, landed) == {}
    assert run(3, landed) == {20240302: 1}
    files = sorted(os.listdir(f"{path}/ano_mes_dia_tran=20240302"))
    # the first day's file lands two days late; the run builds that day and its own day before, which is empty
    landed.append((early, dt.datetime(2024, 3, 3, 5)))
    assert run(4, landed) == {20240301: 3, 20240302: 1}
    assert sorted(os.listdir(f"{path}/ano_mes_dia_tran=20240302")) == files
    assert run(4, landed) == {20240301: 3, 20240302: 1}


def test_snapshot_exports_keep_every_text(spark, tmp_path):
    texts = [None, "", " padded ", 'a "quote", and comma', "two\nlines", "00123", "back\\slash", "ção", "\\N", "\\\\N", "\\N\n", "N"]
    rows = [(f"s{i}", x, "-", None, "", 20240301 + i % 2) for i, x in enumerate(texts)]
    owners = spark.createDataFrame(rows, OWNER_SCHEMA)
    D.write_snapshots(owners, "owners", str(tmp_path / "owners"))
    back = D.load_snapshots(spark, {"owners": str(tmp_path / "owners")}).select(*owners.columns)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    one = D.load_snapshots(spark, {"owners": str(tmp_path / "owners")}, [20240302])
    assert one.count() == len(texts) // 2
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano_mes_dia" in plan


def test_compaction_compares_files_before_and_after(spark):
    _, table, path = _flat_table(spark)
    for r in M.compact_and_compare(spark, table, path).collect():
        assert r.files_before > r.files_after == 1 and r.bytes_before > 0 and r.bytes_after > 0 and r.rows > 0


def test_export_tasks_put_their_own_files_in_place(spark, monkeypatch):
    """An export has many small files; one process moving them all at the end would hold it up."""
    from pyspark.sql import DataFrameWriter

    given, options = {}, DataFrameWriter.options
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **some: (given.update(some), options(self, **some))[1])
    envelopes = spark.createDataFrame([(20240301, 0, 0, 0, "{}")], "ano_mes_dia int, _task long, _file long, _env long, envelope string")
    out = tempfile.mkdtemp(prefix="export-")
    X.write_landing(envelopes, out, "none")
    assert given["mapreduce.fileoutputcommitter.algorithm.version"] == "2"
    assert [r[0] for r in spark.read.option("recursiveFileLookup", "true").text(out).collect()] == ["{}"]
