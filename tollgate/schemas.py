"""Schemas and field maps of the access-log data.

Everything the jobs need to know about names and layouts is held here as
data: the raw envelope, the request message, the three nested layouts, the
35-column analysis view and the 39-column flat table.  Reshaping operators
build their projections from these tables, so a layout change is a data
change, not a code change.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw envelope as delivered by the log subscription.
EVENT_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("messageType", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("logGroup", T.StringType()),
        T.StructField("logStream", T.StringType()),
        T.StructField("subscriptionFilter", T.ArrayType(T.StringType())),
        T.StructField("logEvents", T.ArrayType(EVENT_TYPE)),
    ]
)

ENVELOPE_FIELDS = [f.name for f in ENVELOPE_SCHEMA.fields]

# The 38 string leaves of one request message, as dotted JSON paths, in the
# order the gateway writes them.
LEAVES = [
    "repository_name",
    "aws_account_id",
    "apigw.endpoint_url",
    "apigw.apigw_id",
    "apigw.stage",
    "apigw.context_path",
    "apigw.base_path_matched",
    "apigw.resource_id",
    "apigw.resource_path",
    "apigw.http_method",
    "transaction.request.request_id",
    "transaction.request.request_time",
    "transaction.request.source_ip",
    "transaction.request.user_agent",
    "transaction.request.tls_version",
    "transaction.request.protocol",
    "transaction.response.status",
    "transaction.response.error",
    "transaction.response.latency",
    "transaction.response.payload_length",
    "tracing.correlation_id",
    "tracing.x-ray-trace",
    "network.vpc_id",
    "network.vpce_id",
    "network.vpc_link",
    "integration.response.status",
    "integration.response.error",
    "integration.response.latency",
    "authorizer.identity.client_id",
    "authorizer.identity.type",
    "authorizer.identity.app_id",
    "authorizer.identity.kid",
    "authorizer.identity.access_token",
    "authorizer.identity.org_id",
    "authorizer.response.status",
    "authorizer.response.error",
    "authorizer.response.latency",
    "authorizer.response.endpoint_id",
]

# Top-level keys the fixed message schema expects.
EXPECTED_MESSAGE_KEYS = [
    "repository_name",
    "aws_account_id",
    "apigw",
    "transaction",
    "tracing",
    "network",
    "integration",
    "authorizer",
]


def struct_from_paths(paths: list[str], leaf_type: T.DataType = T.StringType()) -> T.StructType:
    """Nest dotted paths into a StructType, keeping first-seen order."""
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = None

    def build(node: dict) -> T.StructType:
        return T.StructType(
            [
                T.StructField(k, leaf_type if v is None else build(v))
                for k, v in node.items()
            ]
        )

    return build(tree)


MESSAGE_SCHEMA = struct_from_paths(LEAVES)

# Field map: (message leaf, canonical nested path, analysis view column,
# flat column, flat type).  The nested prefixes are abbreviated below.
_API = "txt_estr_api_gtwy"
_REQ = "txt_estr_tran_gtwy.txt_estr_tran_requ_gtwy"
_RSP = "txt_estr_tran_gtwy.txt_estr_tran_rspa_gtwy"
_ITG = "txt_estr_itgr_gtwy.txt_estr_itgr_rspa_gtwy"
_TRC = "txt_estr_rtmt_gtwy"
_NET = "txt_estr_rede_gtwy"
_IDN = "txt_estr_autz_gtwy.txt_estr_iden_autz"
_AUT = "txt_estr_autz_gtwy.txt_estr_rspa_autz"

FIELD_MAP = [
    ("aws_account_id", "num_cont_clod_pubi", "num_aws_account", "num_cont_clod_pubi", "string"),
    ("apigw.endpoint_url", f"{_API}.txt_cami_api", "api_gtw_url", "nom_url_api_gtwy", "string"),
    ("apigw.apigw_id", f"{_API}.cod_api_gtwy", "cod_api_gty", "cod_api_gtwy", "string"),
    ("apigw.stage", f"{_API}.nom_esta_impl", "stage", "nom_esta_impl", "string"),
    ("apigw.context_path", f"{_API}.nom_cotx_api", "context_path", "nom_rota_api_gtwy", "string"),
    ("apigw.base_path_matched", f"{_API}.nom_base_url_api", "base_path", "nom_base_url_api", "string"),
    ("apigw.resource_id", f"{_API}.cod_rcur_unic_api", "api_res_id", "cod_rcur_unic_api", "string"),
    ("apigw.http_method", f"{_API}.nom_meto_api", "method", "nom_meto_api", "string"),
    ("apigw.resource_path", f"{_API}.nom_rcur_api", "resource_path", "nom_rcur_api", "string"),
    ("transaction.request.request_id", f"{_REQ}.cod_requ_api", "tran_req_cod", "cod_requ_api", "string"),
    ("transaction.request.request_time", f"{_REQ}.dat_hor_tran_requ_gtwy", "tran_req_datetime_request", "dat_hor_tran_requ_gtwy", "timestamp"),
    ("transaction.request.source_ip", f"{_REQ}.cod_ende_prco_intt_requ", "tran_req_source_ip", "num_ende_ip_clie_orig", "string"),
    ("transaction.request.user_agent", f"{_REQ}.nom_cabe_usua_aget", "tran_req_user_agent", "nom_cabe_usua_aget", "string"),
    ("transaction.request.tls_version", f"{_REQ}.nom_tipo_prco_segc", "tran_req_tls_protocol", "cod_tipo_prco_segc", "string"),
    ("transaction.request.protocol", f"{_REQ}.nom_prco_conx", "tran_req_http_protocol", "nom_prco_conx", "string"),
    ("transaction.response.status", f"{_RSP}.cod_rspa_requ_gtwy", "tran_resp_status", "cod_rspa_tran_api_gtwy", "int"),
    ("transaction.response.error", f"{_RSP}.txt_mens_erro_gtwy", "tran_resp_error_msg", "txt_mens_erro_tran_api_gtwy", "string"),
    ("transaction.response.latency", f"{_RSP}.qtd_mlso_temp_rspa", "tran_resp_temp_ms", "qtd_temp_rspa_tran_api_gtwy", "int"),
    ("integration.response.status", f"{_ITG}.cod_rspa_requ_gtwy", "integ_resp_status", "cod_rspa_itgr_api_gtwy", "int"),
    ("integration.response.error", f"{_ITG}.txt_mens_erro_apli_gtwy", "integ_error_msg", "txt_mens_erro_itgr_api_gtwy", "string"),
    ("integration.response.latency", f"{_ITG}.qtd_mlso_temp_rspa", "integ_resp_temp_ms", "qtd_temp_rspa_itgr_api_gtwy", "int"),
    ("tracing.correlation_id", f"{_TRC}.cod_idef_crrl_requ_api", "xray_cod_request", "cod_idef_crrl_requ_api", "string"),
    ("tracing.x-ray-trace", f"{_TRC}.cod_idef_crrl_requ_clod_pubi", "xray_cod_aws", "cod_idef_crrl_requ_clod_pubi", "string"),
    ("network.vpc_id", f"{_NET}.cod_idef_rede_virt_clod_pubi", "vpc_id", "cod_idef_rede_virt_clod_pubi", "string"),
    ("network.vpce_id", f"{_NET}.cod_idef_pont_fina_rede_clod", "vpce_id", "cod_idef_pont_fina_rede_clod", "string"),
    ("network.vpc_link", f"{_NET}.cod_idef_link_rede_clod_pubi", "vpc_link", "cod_idef_link_rede_clod_pubi", "string"),
    ("authorizer.identity.client_id", f"{_IDN}.cod_idef_clie_gerd", "aut_req_client_id", "cod_idef_clie_gerd", "string"),
    ("authorizer.identity.type", f"{_IDN}.cod_tipo_emio_autr", "aut_req_provider", "cod_tipo_emio_autr", "string"),
    ("authorizer.identity.app_id", f"{_IDN}.txt_idef_api_csud", "aut_req_app_id", "txt_idef_apli_csud", "string"),
    ("authorizer.identity.kid", f"{_IDN}.cod_chav_pubi_assi", "aut_req_kid", "cod_chav_pubi_assi", "string"),
    ("authorizer.response.status", f"{_AUT}.cod_rspa_requ_gtwy", "aut_esp_status", "cod_rspa_autz_api_gtwy", "int"),
    ("authorizer.response.error", f"{_AUT}.txt_mens_erro_apli_gtwy", "aut_resp_error_msg", "txt_mens_erro_autz_api_gtwy", "string"),
    ("authorizer.response.latency", f"{_AUT}.qtd_mlso_temp_rspa", "aut_resp_temp_ms", "qtd_temp_rspa_autz_api_gtwy", "int"),
    ("authorizer.response.endpoint_id", f"{_AUT}.cod_requ_api", "aut_resp_cod_req", "cod_requ_autz_api_gtwy", "string"),
    ("repository_name", None, None, "nom_rpst_api_gtwy", "string"),
    ("transaction.response.payload_length", None, None, "num_tama_pyld_rspa_api", "int"),
    ("authorizer.identity.access_token", None, None, "cod_idt_tokn_aces_apli_autz", "string"),
    ("authorizer.identity.org_id", None, None, "cod_idef_orga_autz", "string"),
]

DAY_COLUMN = "ano_mes_dia"

# Canonical nested layout: (nested path, message leaf); every leaf is text.
NESTED_CANONICAL = [(nested, leaf) for leaf, nested, _, _, _ in FIELD_MAP if nested]

# Typed layout, as the catalog declares it: integer latencies, the request
# id spelt cod_req_api and the authorizer endpoint id under its own name.
_TYPED_ORDER = [
    ("num_cont_clod_pubi", "aws_account_id", "string"),
    (f"{_API}.cod_api_gtwy", "apigw.apigw_id", "string"),
    (f"{_API}.txt_cami_api", "apigw.endpoint_url", "string"),
    (f"{_API}.nom_esta_impl", "apigw.stage", "string"),
    (f"{_API}.nom_cotx_api", "apigw.context_path", "string"),
    (f"{_API}.nom_rcur_api", "apigw.resource_path", "string"),
    (f"{_API}.cod_rcur_unic_api", "apigw.resource_id", "string"),
    (f"{_API}.nom_meto_api", "apigw.http_method", "string"),
    (f"{_API}.nom_base_url_api", "apigw.base_path_matched", "string"),
    (f"{_REQ}.cod_req_api", "transaction.request.request_id", "string"),
    (f"{_REQ}.dat_hor_tran_requ_gtwy", "transaction.request.request_time", "string"),
    (f"{_REQ}.cod_ende_prco_intt_requ", "transaction.request.source_ip", "string"),
    (f"{_REQ}.nom_cabe_usua_aget", "transaction.request.user_agent", "string"),
    (f"{_REQ}.nom_tipo_prco_segc", "transaction.request.tls_version", "string"),
    (f"{_REQ}.nom_prco_conx", "transaction.request.protocol", "string"),
    (f"{_RSP}.cod_rspa_requ_gtwy", "transaction.response.status", "string"),
    (f"{_RSP}.txt_mens_erro_gtwy", "transaction.response.error", "string"),
    (f"{_RSP}.qtd_mlso_temp_rspa", "transaction.response.latency", "int"),
    (f"{_TRC}.cod_idef_crrl_requ_api", "tracing.correlation_id", "string"),
    (f"{_TRC}.cod_idef_crrl_requ_clod_pubi", "tracing.x-ray-trace", "string"),
    (f"{_NET}.cod_idef_rede_virt_clod_pubi", "network.vpc_id", "string"),
    (f"{_NET}.cod_idef_pont_fina_rede_clod", "network.vpce_id", "string"),
    (f"{_NET}.cod_idef_link_rede_clod_pubi", "network.vpc_link", "string"),
    (f"{_IDN}.cod_idef_clie_gerd", "authorizer.identity.client_id", "string"),
    (f"{_IDN}.cod_tipo_emio_autr", "authorizer.identity.type", "string"),
    (f"{_IDN}.txt_idef_api_csud", "authorizer.identity.app_id", "string"),
    (f"{_IDN}.cod_chav_pubi_assi", "authorizer.identity.kid", "string"),
    (f"{_AUT}.cod_rspa_requ_gtwy", "authorizer.response.status", "string"),
    (f"{_AUT}.txt_mens_erro_apli_gtwy", "authorizer.response.error", "string"),
    (f"{_AUT}.cod_rpsa_requ_pont_fina_autz", "authorizer.response.endpoint_id", "string"),
    (f"{_AUT}.qtd_mlso_temp_rspa", "authorizer.response.latency", "int"),
    (f"{_ITG}.cod_rspa_requ_gtwy", "integration.response.status", "string"),
    (f"{_ITG}.txt_mens_erro_apli_gtwy", "integration.response.error", "string"),
    (f"{_ITG}.qtd_mlso_temp_rspa", "integration.response.latency", "int"),
]
NESTED_TYPED = _TYPED_ORDER

# Shallow layout of the hourly variant: a one-level integration struct and
# the request id repeated in the response and authorizer structs.
_ITG_SHALLOW = "txt_estr_igtr_gtwy"
_AUT_SHALLOW = "txt_estr_autz_gtwy.txt_est_rspa_autz"
NESTED_SHALLOW = (
    [
        (nested.replace(f"{_REQ}.cod_requ_api", f"{_REQ}.cod_req_api"), leaf)
        for nested, leaf in NESTED_CANONICAL
        if not nested.startswith(("txt_estr_itgr_gtwy", "txt_estr_autz_gtwy.txt_estr_rspa_autz"))
        and not nested.startswith(_RSP)
    ]
)
# Insert the response struct (with the request id appended) after the
# request struct, then the one-level integration and the renamed authorizer.
_shallow_rsp = [
    (f"{_RSP}.cod_rspa_requ_gtwy", "transaction.response.status"),
    (f"{_RSP}.txt_mens_erro_gtwy", "transaction.response.error"),
    (f"{_RSP}.qtd_mlso_temp_rspa", "transaction.response.latency"),
    (f"{_RSP}.cod_req_api", "transaction.request.request_id"),
]
_shallow_itg = [
    (f"{_ITG_SHALLOW}.cod_rspa_requ_gtwy", "integration.response.status"),
    (f"{_ITG_SHALLOW}.txt_mens_erro_apli_gtwy", "integration.response.error"),
    (f"{_ITG_SHALLOW}.qtd_mlso_temp_rspa", "integration.response.latency"),
]
_shallow_aut = [
    (f"{_AUT_SHALLOW}.cod_rspa_requ_gtwy", "authorizer.response.status"),
    (f"{_AUT_SHALLOW}.txt_mens_erro_apli_gtwy", "authorizer.response.error"),
    (f"{_AUT_SHALLOW}.qtd_mlso_temp_rspa", "authorizer.response.latency"),
    (f"{_AUT_SHALLOW}.cod_req_api", "transaction.request.request_id"),
]


def _insert_after(rows, prefix, extra):
    last = max(i for i, (nested, _) in enumerate(rows) if nested.startswith(prefix))
    return rows[: last + 1] + extra + rows[last + 1 :]


NESTED_SHALLOW = _insert_after(NESTED_SHALLOW, _REQ, _shallow_rsp)
NESTED_SHALLOW = _insert_after(NESTED_SHALLOW, _RSP, _shallow_itg)
NESTED_SHALLOW = NESTED_SHALLOW + _shallow_aut

NESTED_LAYOUTS = {
    "canonical": [(nested, leaf, "string") for nested, leaf in NESTED_CANONICAL],
    "typed": NESTED_TYPED,
    "shallow": [(nested, leaf, "string") for nested, leaf in NESTED_SHALLOW],
}

# Analysis view: (nested canonical path, view column), in view order.
ANALYSIS_VIEW = [(nested, view) for _, nested, view, _, _ in FIELD_MAP if view]

# Flat typed table, in its column order.
FLAT_ORDER = [
    "nom_rpst_api_gtwy", "num_cont_clod_pubi", "cod_idef_crrl_requ_api",
    "cod_idef_crrl_requ_clod_pubi", "cod_idef_rede_virt_clod_pubi",
    "cod_idef_pont_fina_rede_clod", "cod_idef_link_rede_clod_pubi",
    "cod_rspa_itgr_api_gtwy", "txt_mens_erro_itgr_api_gtwy", "qtd_temp_rspa_itgr_api_gtwy",
    "nom_url_api_gtwy", "cod_api_gtwy", "nom_esta_impl", "nom_rota_api_gtwy",
    "nom_base_url_api", "cod_rcur_unic_api", "nom_rcur_api", "nom_meto_api",
    "cod_requ_api", "num_ende_ip_clie_orig", "nom_cabe_usua_aget",
    "cod_tipo_prco_segc", "nom_prco_conx", "cod_rspa_tran_api_gtwy",
    "txt_mens_erro_tran_api_gtwy", "qtd_temp_rspa_tran_api_gtwy", "num_tama_pyld_rspa_api",
    "cod_idef_clie_gerd", "cod_tipo_emio_autr", "txt_idef_apli_csud",
    "cod_chav_pubi_assi", "cod_idt_tokn_aces_apli_autz", "cod_idef_orga_autz",
    "cod_rspa_autz_api_gtwy", "txt_mens_erro_autz_api_gtwy", "qtd_temp_rspa_autz_api_gtwy",
    "cod_requ_autz_api_gtwy", "dat_hor_tran_requ_gtwy",
]

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "timestamp": T.TimestampType()}
FLAT_SOURCES = {flat: (leaf, kind) for leaf, _, _, flat, kind in FIELD_MAP}

FLAT_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[FLAT_SOURCES[name][1]]) for name in FLAT_ORDER]
    + [T.StructField(DAY_COLUMN, T.IntegerType())]
)

# Dimension snapshots: every attribute is text, the snapshot day an INT.
REPOSITORY_ATTRIBUTES = [
    "sigla", "nom_ambi_hosg", "int_aute_api", "ind_pssu_docu_api",
    "nom_espf_api", "nom_vip_dese", "nom_vip_homo", "nom_vip_prdu",
]
REPOSITORY_SCHEMA = T.StructType(
    [T.StructField("nom_rpst_api_gtwy", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in REPOSITORY_ATTRIBUTES]
    + [T.StructField(DAY_COLUMN, T.IntegerType())]
)
GATEWAY_SCHEMA = T.StructType(
    [T.StructField("codApiGtwy", T.StringType()), T.StructField("nom_rpst_api_gtwy", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in REPOSITORY_ATTRIBUTES]
    + [T.StructField(DAY_COLUMN, T.IntegerType())]
)
OWNER_ATTRIBUTES = ["grupo_suporte", "nom_cmne", "nom_grup_supo", "nom_dret_cmne"]
OWNER_SCHEMA = T.StructType(
    [T.StructField("sig", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in OWNER_ATTRIBUTES]
    + [T.StructField(DAY_COLUMN, T.IntegerType())]
)

# Reuse fact columns in order: (output column, source column).
FACT_COLUMNS = [
    ("nom_rota_api", "resource_path"),
    ("nom_ambi_hosg", "nom_ambi_hosg"),
    ("nom_meto_chma", "method"),
    ("nom_rpst_apli", "nom_rpst_api_gtwy"),
    ("int_aute_api", "int_aute_api"),
    ("ind_pssu_docu_api", "ind_pssu_docu_api"),
    ("num_requ_pont_fina_api_gtwy", "total_requisicoes"),
    ("nom_agru_squd_rspl_api", "grupo_suporte"),
    ("nom_espf_api", "nom_espf_api"),
    ("nom_vip_dese", "nom_vip_dese"),
    ("nom_vip_homo", "nom_vip_homo"),
    ("nom_vip_prdu", "nom_vip_prdu"),
    ("sig", "sig"),
    ("nom_cmne", "nom_cmne"),
    ("nom_grup_supo", "nom_grup_supo"),
    ("nom_dret_cmne", "nom_dret_cmne"),
    ("num_calc_rtlo_api", "reuso"),
    ("ano_mes_dia_tran", "ano_mes_dia_tran"),
]
