"""Operators against brute-force Python on small made-up inputs, and plan checks."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from tollgate.operators.graph import connected_components
from tollgate.operators.stats import assign_sessions, nearest_rank_percentiles
from tollgate.plans.duckdb_sql import REQUESTS_CTE
from tollgate.session import read_table


def test_sessions_match_brute_force(spark):
    rnd = random.Random(3)
    start = dt.datetime(2024, 3, 1, 0, 0, 0)
    rows = []
    for key in ["k1", "k2", "k3"]:
        t = start
        for _ in range(200):
            t += dt.timedelta(seconds=rnd.choice([0, 60, 600, 1799, 1800, 1801, 3600, 7200]))
            rows.append((key, t))
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = {(r.k, r.t, r.session_start) for r in assign_sessions(df, ["k"], "t", 1800).collect()}
    want = set()
    for key in ["k1", "k2", "k3"]:
        times = sorted(t for k, t in rows if k == key)
        s = times[0]
        prev = None
        for t in times:
            if prev is not None and (t - prev).total_seconds() > 1800:
                s = t
            want.add((key, t, s))
            prev = t
    assert got == want


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"c{i}", f"a{i + 1}") for i in range(40)] + [(f"c{i + 1}", f"a{i + 1}") for i in range(40)]
    edges += [(f"x{rnd.randrange(30)}", f"b{rnd.randrange(15)}") for _ in range(60)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r.side, r.node): r.component for r in connected_components(df).collect()}
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        parent[find(("src", s))] = find(("dst", d))
    groups: dict = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        label = min(n for side, n in members if side == "src")
        for m in members:
            want[m] = label
    assert got == want


def test_nearest_rank_percentiles_match_brute_force(spark):
    rnd = random.Random(11)
    rows = [(g, rnd.choice([None, rnd.randrange(1000)])) for g in ["a", "b", None] for _ in range(rnd.randrange(1, 120))]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: (r.n, r.p50, r.p95, r.p99) for r in nearest_rank_percentiles(df, ["g"], "v", [50, 95, 99]).collect()}
    for g, (n, *ps) in got.items():
        vals = sorted(v for k, v in rows if k == g and v is not None)
        assert n == len(vals)
        for p, got_p in zip([50, 95, 99], ps):
            rank = -(-p * len(vals) // 100)
            assert got_p == vals[rank - 1]


def _lower_median(values):
    return sorted(values)[(len(values) + 1) // 2 - 1]


def test_route_reuse_plan_reads_one_column_and_stays_in_the_jvm(spark, odd):
    from tollgate.plans.reuse_reports import route_reuse_report

    plan = route_reuse_report(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<logEvents:array<struct<id:string,timestamp:bigint,message:string>>>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_json") == 1


def test_fact_joins_broadcast_the_day_snapshots(spark, odd):
    from tollgate.plans import reuse_fact as RF
    from tollgate.session import read_table

    fact = RF.reuse_fact(read_table(spark, odd, "log_envelopes"), read_table(spark, odd, "repositories"),
                         read_table(spark, odd, "owners"), 20240310, 20240310, "git")
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert "PushedFilters: [IsNotNull(ano_mes_dia), GreaterThanOrEqual(ano_mes_dia,20240310)" in plan


def test_rank_rows_numbers_across_sorted_partitions(spark):
    from tollgate.operators.reuse import rank_rows

    # made-up aggregate with ties on the first sort key and NULL keys
    rows = [(i % 7, None if i % 11 == 0 else f"r{i:04d}", i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "reuso long, route string, n long")
    order = [F.col("reuso").asc(), F.col("route").asc_nulls_first(), F.col("n").desc()]
    def key(r):
        return (r[0], r[1] is not None, r[1] or "", -r[2])

    want = [(i + 1, *r) for i, r in enumerate(sorted(rows, key=key))]
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = df.orderBy(*order).select(F.spark_partition_id().alias("p")).distinct().count()
        got = sorted((r.position, r.reuso, r.route, r.n) for r in rank_rows(df, order).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert parts > 1
    assert got == want
    top = sorted((r.position, r.reuso, r.route, r.n) for r in rank_rows(df, order, 25).collect())
    assert top == want[:25]


def test_rank_rows_shuffles_only_counts_by_partition_id(spark):
    from tollgate.operators.reuse import rank_rows

    df = spark.range(1000).select((F.col("id") % 13).alias("reuso"), F.col("id").cast("string").alias("route"))
    ranked = rank_rows(df, [F.col("reuso").asc(), F.col("route").asc()])
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan
    # the ranked rows are never shuffled by partition id: the one exchange on it carries partial counts
    lines = plan.splitlines()
    on_part = [i for i, line in enumerate(lines) if "hashpartitioning(_part" in line]
    assert len(on_part) == 1
    assert "partial_count" in lines[on_part[0] + 1]


def test_reports_parse_only_the_leaves_they_read(spark, odd):
    from tollgate.plans.reuse_reports import route_reuse_report

    plan = route_reuse_report(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "StructField(resource_path" in plan and "StructField(client_id" in plan
    assert "StructField(latency" not in plan and "StructField(user_agent" not in plan


def test_a_message_cut_short_has_no_leaves(spark):
    from tollgate.operators.events import message_leaves

    # made-up messages: whole, and cut inside a key that the report doesn't read
    rows = [('{"apigw":{"http_method":"GET"},"tracing":{"correlation_id":"a"}}',), ('{"apigw":{"http_method":"GET"},"tracing":{"corr',)]
    got = message_leaves(spark.createDataFrame(rows, "message string"), ["method"]).collect()
    assert sorted((r.method or "") for r in got) == ["", "GET"]
