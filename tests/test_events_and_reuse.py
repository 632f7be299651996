"""The request view and the reuse rules on hand-made envelopes (all values made up)."""

from __future__ import annotations

from helpers import envelope, envelope_rows, message
from tollgate.operators import reuse as R
from tollgate.operators.events import explode_events, is_json_object, request_view, with_leaves


def _req(client, method="GET", path="/r"):
    return message(authorizer__identity__client_id=client, apigw__http_method=method, apigw__resource_path=path)


def test_empty_and_null_event_lists_give_no_rows(spark):
    env = envelope([])
    null_env = dict(envelope([]), logEvents=None)
    df = envelope_rows(spark, [("landing/2024/03/01/00/a", env), ("landing/2024/03/01/00/a", null_env)])
    assert explode_events(df).count() == 0


def test_message_that_is_not_json_keeps_its_row(spark):
    env = envelope(["not json at all", '{"apigw": {"http_method": "GET"', "", _req("svc0000001")])
    df = envelope_rows(spark, [("landing/2024/03/01/00/a", env)])
    rows = with_leaves(request_view(df), ["method", "client_id"]).select("event_index", "method", "client_id", is_json_object().alias("ok")).orderBy("event_index").collect()
    assert [(r.method, r.client_id, r.ok) for r in rows] == [
        (None, None, False),
        (None, None, False),
        (None, None, False),
        ("GET", "svc0000001", True),
    ]


def test_reuse_rules(spark):
    msgs = [_req("app-client-1"), _req("app-client-1"), _req("app-client-1"), _req("-", path="/only-dash"), _req(None, path="/only-null"),
            _req("123456789", path="/person"), _req("APP-CLIENT-1", path="/case"), _req("app-client-1", path="/case"),
            _req("app-client-2", path="/r/")]
    df = envelope_rows(spark, [("landing/2024/03/01/00/a", envelope(msgs))])
    req = with_leaves(request_view(df), ["method", "resource_path", "client_id"])
    out = {(r.method, r.resource_path): (r.reuso, r.total_requisicoes) for r in R.route_reuse(R.filter_clients(req)).collect()}
    assert out == {("GET", "/r"): (0, 3), ("GET", "/case"): (1, 2), ("GET", "/r/"): (0, 1)}


def test_redelivered_copies_count_twice(spark):
    env = envelope([_req("app-client-1"), _req("app-client-2")])
    df = envelope_rows(spark, [("landing/2024/03/01/00/a", env), ("landing/2024/03/02/05/b", env)])
    req = with_leaves(request_view(df), ["method", "resource_path", "client_id"])
    rows = R.route_reuse(R.filter_clients(req)).collect()
    assert [(r.reuso, r.total_requisicoes) for r in rows] == [(1, 4)]
    daily = R.route_reuse(R.filter_clients(req), ["ano_mes_dia", "method", "resource_path"]).orderBy("ano_mes_dia").collect()
    assert [(r.ano_mes_dia, r.reuso, r.total_requisicoes) for r in daily] == [(20240301, 1, 2), (20240302, 1, 2)]


def test_order_by_reuse_is_total(spark):
    df = spark.createDataFrame(
        [("GET", "/b", 1, 5), ("GET", "/a", 1, 5), (None, "/a", 1, 1), ("POST", None, 0, 2)],
        "method string, resource_path string, reuso bigint, total_requisicoes bigint",
    )
    rows = R.rank_by_reuse(df).collect()
    assert [(r.position, r.method, r.resource_path) for r in rows] == [
        (1, "POST", None), (2, None, "/a"), (3, "GET", "/a"), (4, "GET", "/b")
    ]
    assert [r.position for r in R.rank_by_reuse(df, n=2).collect()] == [1, 2]
