"""Nested layouts, the analysis view and the flat table on one made-up message."""

from __future__ import annotations

import os
import tempfile
import uuid

from helpers import envelope, envelope_rows, message, write_raw
from tollgate.operators.events import explode_events, parse_messages, with_folder_day
from tollgate.operators.reshape import encode_messages, flatten_logs, to_flat, to_nested
from tollgate.plans import ingest as I
from tollgate.schemas import ANALYSIS_VIEW, FLAT_SCHEMA

MSG = message(
    aws_account_id="123456789012",
    apigw__apigw_id="gw00000001",
    apigw__http_method="GET",
    apigw__resource_path="/v1/cards/{cardId}",
    transaction__request__request_id="req-1",
    transaction__request__request_time="05/Mar/2023:23:10:00 -0300",
    transaction__response__status=" 200 ",
    transaction__response__latency="007",
    transaction__response__payload_length="48.5",
    integration__response__latency="-",
    authorizer__response__latency="",
    authorizer__response__endpoint_id="ep-1",
    authorizer__identity__client_id="app-client-1",
)


def _parsed(spark):
    env = envelope_rows(spark, [("landing/2024/03/05/02/f", envelope([MSG]))])
    return parse_messages(explode_events(with_folder_day(env)))


def test_flat_schema_and_values(spark):
    flat = to_flat(_parsed(spark))
    assert flat.schema == FLAT_SCHEMA
    r = flat.collect()[0]
    assert (r.cod_rspa_tran_api_gtwy, r.qtd_temp_rspa_tran_api_gtwy, r.num_tama_pyld_rspa_api) == (200, 7, None)
    assert (r.qtd_temp_rspa_itgr_api_gtwy, r.qtd_temp_rspa_autz_api_gtwy) == (None, None)
    assert str(r.dat_hor_tran_requ_gtwy) == "2023-03-06 02:10:00"
    assert (r.cod_requ_autz_api_gtwy, r.cod_idef_clie_gerd, r.ano_mes_dia) == ("ep-1", "app-client-1", 20240305)


def test_canonical_nested_and_analysis_view(spark):
    nested = to_nested(_parsed(spark))
    api = nested.schema["txt_estr_api_gtwy"].dataType.names
    assert api == ["txt_cami_api", "cod_api_gtwy", "nom_esta_impl", "nom_cotx_api", "nom_base_url_api",
                   "cod_rcur_unic_api", "nom_meto_api", "nom_rcur_api"]
    view = flatten_logs(nested)
    assert view.columns == [v for _, v in ANALYSIS_VIEW] + ["ano_mes_dia"]
    assert len(view.columns) == 35
    r = view.collect()[0]
    assert (r.method, r.tran_resp_temp_ms, r.aut_resp_cod_req, r.tran_req_cod) == ("GET", "007", "ep-1", "req-1")


def test_typed_and_shallow_layouts(spark):
    typed = to_nested(_parsed(spark), layout="typed")
    aut = typed.schema["txt_estr_autz_gtwy"].dataType["txt_estr_rspa_autz"].dataType
    assert aut.names == ["cod_rspa_requ_gtwy", "txt_mens_erro_apli_gtwy", "cod_rpsa_requ_pont_fina_autz", "qtd_mlso_temp_rspa"]
    assert aut["qtd_mlso_temp_rspa"].dataType.simpleString() == "int"
    req = typed.schema["txt_estr_tran_gtwy"].dataType["txt_estr_tran_requ_gtwy"].dataType
    assert req.names[0] == "cod_req_api"
    r = typed.collect()[0]
    assert r.txt_estr_tran_gtwy.txt_estr_tran_rspa_gtwy.qtd_mlso_temp_rspa == 7
    shallow = to_nested(_parsed(spark), layout="shallow")
    names = shallow.schema.names
    assert "txt_estr_igtr_gtwy" in names and "txt_estr_itgr_gtwy" not in names
    s = shallow.collect()[0]
    assert s.txt_estr_tran_gtwy.txt_estr_tran_rspa_gtwy.cod_req_api == "req-1"
    assert s.txt_estr_autz_gtwy.txt_est_rspa_autz.cod_req_api == "req-1"


def test_encode_then_parse_is_lossless(spark):
    flat = to_flat(_parsed(spark))
    again = to_flat(parse_messages(encode_messages(flat).select("message", "ano_mes_dia")))
    assert again.collect() == flat.collect()


def test_ingest_day_registers_the_nested_table(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    write_raw(f"{base}/landing/2024/03/05/02/f.gz", [envelope([MSG, MSG])], compress=True)
    path = tempfile.mkdtemp(prefix="nested-")
    name = f"nested_{uuid.uuid4().hex[:8]}"
    out = I.ingest_nested(spark, f"{base}/landing", name, path, [20240305], base=base)
    assert out.count() == 2
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()] == ["ano_mes_dia=20240305"]
    assert {os.path.splitext(f)[1] for _, _, names in os.walk(path) for f in names if f.startswith("part-")} == {".gz"}  # its JSON takes about ten times the room
