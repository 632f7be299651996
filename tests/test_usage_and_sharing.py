"""Reports on how routes are used, error templates, stored summaries and shared copies (made-up requests)."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from random import Random

import pytest
from helpers import envelope, envelope_rows, message
from pyspark.sql import functions as F

from tollgate.plans import error_templates, lookups, masking, reuse_spans, usage, whole_messages


def _tables(spark, tmp_path, items) -> str:
    envelope_rows(spark, items).write.parquet(str(tmp_path / "log_envelopes.parquet"))
    return str(tmp_path)


def test_sequences_of_a_busy_client_cross_blocks_and_hours(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(usage, "BLOCK", 5)
    draw, calls, now = Random(1), [], 0
    for _ in range(120):
        now += draw.choice([0, 1, 60, 1799, 1800, 1801, 4000])
        calls.append((now, f"/r{draw.randrange(3)}"))
    items, order = [], []
    for i, (t, route) in enumerate(calls):
        clock = f"{1 + t // 86400:02d}/Mar/2024:{t // 3600 % 24:02d}:{t // 60 % 60:02d}:{t % 60:02d} +0000"
        m = message(authorizer__identity__client_id="app-client-1", apigw__http_method="GET", apigw__resource_path=route, transaction__request__request_time=clock)
        text = json.dumps(m, separators=(",", ":"))
        items += [("landing/2024/03/01/10/a", envelope([m], first_id=i))] * (1 + i % 2)  # every other one arrives twice
        order.append((t, f"{i:024d}", text, route))
    order.sort()
    truth, session = Counter(), []
    for at, (t, _, _, route) in enumerate(order):
        session = [*session, route] if at and t - order[at - 1][0] <= 1800 else [route]
        truth.update(tuple(f"GET {r}" for r in session[-n:]) for n in (2, 3, 4) if len(session) >= n)
    found = usage.call_sequences(spark, _tables(spark, tmp_path, items), longest=4).collect()
    assert {tuple(r.steps): r.occurrences for r in found} == truth and all(r.clients == 1 for r in found)


def test_peaks_over_midnight(spark, tmp_path):
    def call(clock, latency):
        return message(apigw__apigw_id="gw1", transaction__request__request_time=f"{clock} +0000", transaction__response__latency=latency)

    calls = [call("01/Mar/2024:23:59:59", "2000"), call("01/Mar/2024:23:59:59", "1000"), call("02/Mar/2024:00:00:00", "5"), call("02/Mar/2024:00:00:01", "7"), call("02/Mar/2024:00:00:01", "0")]
    rows = usage.peak_concurrency_by_gateway(spark, _tables(spark, tmp_path, [("landing/2024/03/01/10/a", envelope(calls))])).orderBy("day").collect()
    assert [(str(r.day), r.requests, r.peak, str(r.peak_at)) for r in rows] == [("2024-03-01", 2, 2, "2024-03-01 23:59:59"), ("2024-03-02", 3, 2, "2024-03-02 00:00:00")]


@pytest.mark.parametrize("parts", [1, 7])
def test_made_up_error_templates_are_found_however_rows_are_dealt(spark, parts):
    names = "anna bert carla dora emil".split()
    texts = [f"user {n} not found" for n in names] + [f"order {i} of {i * 7} failed" for i in range(9)] + ["timeout  after 30s", "timeout after 5s", "\ttimeout", "token expired"] * 2
    texts += [f"bad address ({x})" for x in ("abc", "x1", "def", "y2")] + ["disk full", "disk slow"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(parts)
    found = {r.template: (r.texts, r.occurrences) for r in error_templates.message_templates(rows).collect()}
    assert found == {
        "user <*> not found": (5, 5),
        "order <*> of <*> failed": (9, 9),
        "timeout after <*>": (2, 4),
        "timeout": (1, 2),
        "token expired": (1, 2),
        "bad address <*>": (4, 4),
        "disk full": (1, 1),
        "disk slow": (1, 1),
    }


def test_spans_are_answered_from_summaries_and_a_late_file_renews_its_day(spark, tmp_path):
    def day(d, clients):
        return [(f"landing/2024/03/{d:02d}/10/a", envelope([message(authorizer__identity__client_id=f"app-client-{c}", apigw__http_method="GET", apigw__resource_path="/x") for c in clients]))]

    path = str(tmp_path / "summaries")
    reuse_spans.store_summaries(envelope_rows(spark, day(1, range(30)) + day(2, range(20, 60))), path)
    reuse_spans.store_summaries(envelope_rows(spark, day(2, range(20, 70))), path)
    found = reuse_spans.reuse_over_spans(spark.read.parquet(path), [(20240301, 20240302), (20240302, 20240331), (20240301, 20240301)]).collect()
    assert {(r.first_day, r.last_day): (r.clients_est, r.reuso_est, r.total_requisicoes) for r in found} == {
        (20240301, 20240302): (70, 69, 80), (20240302, 20240331): (50, 49, 50), (20240301, 20240301): (30, 29, 30)
    }


def test_estimates_of_many_clients_are_close(spark):
    clients = spark.range(200_000).select(F.lit(20240301).alias("ano_mes_dia"), F.lit("GET").alias("method"), (F.col("id") % 3).cast("string").alias("resource_path"), F.concat(F.lit("client-"), F.col("id").cast("string")).alias("c"))
    summaries = clients.groupBy("ano_mes_dia", "method", "resource_path").agg(F.theta_sketch_agg("c", reuse_spans.SKETCH_SIZE).alias("clients"), F.count("*").alias("requests"))
    for r in reuse_spans.reuse_over_spans(summaries, [(20240301, 20240301)]).collect():
        assert abs(r.clients_est / r.total_requisicoes - 1) < 0.05


def test_unplanned_fields_are_read_back_and_other_texts_are_kept(spark, tmp_path):
    odd = ['{"a":{"b.c":1,"it\'s":"x"},"A":"y","n":null,"d":"1"}', "cut {", "", '{"a":"z"}']
    path = str(tmp_path / "messages")
    whole_messages.store_messages(envelope_rows(spark, [("landing/2024/03/01/10/a", envelope(odd))]), path)
    stored = spark.read.parquet(path)
    assert [r.text for r in stored.orderBy("event_index").collect()] == [None, "cut {", "", None]
    found = whole_messages.read_fields(stored, ["a", "A", "a.it's", "n", "d", "x.y"]).collect()
    assert {(r.event_index, r.field, r.value) for r in found} == {(0, "A", "y"), (0, "a.it's", "x"), (0, "d", "1"), (3, "a", "z")}


def test_pseudonyms_differ_repeat_and_need_the_secret(spark):
    people = spark.range(0, 1_000_000_000, 99_991).select(F.lpad(F.col("id").cast("string"), 9, "0").alias("c"))
    masked = people.select("c", masking.person_pseudonym("c", "s1").alias("p"), masking.person_pseudonym("c", "s2").alias("q"))
    total = people.count()
    assert masked.agg(F.count_distinct("p"), F.count_distinct("q"), F.min(F.length("p")), F.max(F.length("p"))).first() == (total, total, 9, 9)
    assert masked.where("p = q").count() < total / 1000 and masked.where("p = c").count() == 0
    texts = spark.createDataFrame([("10.0.0.1",), ("10.0.0.2",), ("-",), ("",), (None,)], "ip string")
    one, again, other = ([r[0] for r in texts.select(masking.pseudonym("ip", s, "ip-")).collect()] for s in ("s1", "s1", "s2"))
    assert one == again and one[2:] == ["-", "", None] and len({*one[:2], *other[:2]}) == 4


def test_days_are_dealt_to_files_of_equal_size(spark):
    rows = spark.range(1003).select(
        F.when(F.col("id") < 1000, 20240301).otherwise(20240302).alias("ano_mes_dia"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias(lookups.CLIENT),
        (F.col("id") % 10).cast("string").alias(lookups.ROUTE),
        F.col("id").cast("string").alias(lookups.REQUEST),
    )
    dealt = lookups.arranged(rows, files=8).withColumn("file", F.spark_partition_id()).groupBy("ano_mes_dia", "file").count().collect()
    sizes = defaultdict(list)
    for r in dealt:
        sizes[r.ano_mes_dia].append(r["count"])
    assert sorted(sizes[20240301]) == [125] * 8 and sizes[20240302] == [1, 1, 1]
    assert lookups.arranged(rows.limit(0)).count() == 0
