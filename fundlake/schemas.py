"""Column names and types of the stored tables (their fixed layout)."""

from __future__ import annotations

# Measures of a daily fund report line and their stored types.
REPORT_MEASURES = {
    "vl_total": "decimal(22,6)",
    "vl_quota": "decimal(22,8)",
    "vl_patrim_liq": "decimal(22,6)",
    "captc_dia": "decimal(22,6)",
    "resg_dia": "decimal(22,6)",
}

# Bronze daily-report table, keyed by (cnpj_fundo, dt_comptc).
BRONZE_REPORT_COLUMNS = [
    "cnpj_fundo", "dt_comptc", "tp_fundo", "vl_total", "vl_quota", "vl_patrim_liq",
    "captc_dia", "resg_dia", "nr_cotst", "ingested_at", "source_url",
]
REPORT_KEYS = ["cnpj_fundo", "dt_comptc"]

# Header names of the report CSV files: the layout used up to 2023 and the
# one used from 2024, whose first two columns were renamed.
REPORT_HEADER_OLD = [
    "TP_FUNDO", "CNPJ_FUNDO", "DT_COMPTC", "VL_TOTAL", "VL_QUOTA", "VL_PATRIM_LIQ",
    "CAPTC_DIA", "RESG_DIA", "NR_COTST",
]
REPORT_HEADER_NEW = [
    "TP_FUNDO_CLASSE", "CNPJ_FUNDO_CLASSE", "ID_SUBCLASSE", "DT_COMPTC", "VL_TOTAL", "VL_QUOTA",
    "VL_PATRIM_LIQ", "CAPTC_DIA", "RESG_DIA", "NR_COTST",
]
# New-layout header -> old-layout header.
REPORT_HEADER_ALIASES = {"CNPJ_FUNDO_CLASSE": "CNPJ_FUNDO", "TP_FUNDO_CLASSE": "TP_FUNDO"}

# The 41 fund-registry columns in source order (lower case; files use upper case).
REGISTRY_COLUMNS = [
    "cnpj_fundo", "tp_fundo", "denom_social", "cd_cvm", "dt_reg", "dt_const", "dt_cancel",
    "dt_ini_ativ", "dt_fim_ativ", "sit", "dt_ini_sit", "dt_ini_exerc", "dt_fim_exerc", "classe",
    "classe_anbima", "rentab_fundo", "publico_alvo", "condom", "fundo_cotas", "fundo_exclusivo",
    "trib_lprazo", "entid_invest", "invest_cempr_exter", "taxa_perfm", "inf_taxa_perfm",
    "taxa_adm", "inf_taxa_adm", "vl_patrim_liq", "dt_patrim_liq", "cnpj_admin", "admin",
    "diretor", "pf_pj_gestor", "cpf_cnpj_gestor", "gestor", "cnpj_auditor", "auditor",
    "cnpj_custodiante", "custodiante", "cnpj_controlador", "controlador",
]
REGISTRY_DATE_COLUMNS = [
    "dt_reg", "dt_const", "dt_cancel", "dt_ini_ativ", "dt_fim_ativ", "dt_ini_sit",
    "dt_ini_exerc", "dt_fim_exerc", "dt_patrim_liq",
]
REGISTRY_DECIMAL_COLUMNS = {
    "taxa_perfm": (10, 4),
    "taxa_adm": (10, 4),
    "vl_patrim_liq": (22, 6),
}
REGISTRY_AUDIT_COLUMNS = ["ingested_at", "updated_at", "source_url"]
# Registry file name recorded as the source of registry rows.
REGISTRY_SOURCE = "cad_fi.csv"

# Fund statuses kept in the silver fund dimension (exact text).
OPERATING_STATUSES = ["EM FUNCIONAMENTO NORMAL", "LIQUIDAÇÃO"]
# Accepted values of the exclusive-fund flag.
EXCLUSIVE_FLAGS = ["S", "N"]

# Columns of the silver fund dimension, in order.
FUNDOS_COLUMNS = [
    "cnpj_fundo", "tp_fundo", "denom_social", "sit", "classe", "classe_anbima", "publico_alvo",
    "fundo_exclusivo", "taxa_adm", "taxa_perfm", "dt_ini_ativ", "dt_fim_ativ", "admin", "gestor",
]

# Central-bank series value types per series name.
SERIES_VALUE_TYPES = {"SELIC": "decimal(10,6)", "IPCA": "decimal(6,4)", "PTAX": "decimal(10,4)"}
SERIES_SOURCE_API = "BCB_SGS"

FUNDO_MENSAL_COLUMNS = [
    "cnpj_fundo", "ano_mes", "tp_fundo", "gestor", "vl_quota_inicial", "vl_quota_final",
    "rentabilidade_mes_pct", "captacao_liquida_acumulada", "vl_patrim_liq_medio",
    "nr_cotst_medio", "meses_com_dados", "taxa_anual_bcb", "acumulado_12m_ipca",
    "alpha_selic", "alpha_ipca", "transformed_at",
]
