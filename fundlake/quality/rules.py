"""The data-quality rules declared for the nine built models, and the
freshness limits of the bronze sources."""

from __future__ import annotations

import datetime as dt

from fundlake.quality.checks import ERROR, WARN, FreshnessRule, Rule
from fundlake.schemas import EXCLUSIVE_FLAGS, OPERATING_STATUSES

MODELS = (
    "selic_daily", "ipca_monthly", "ptax_daily", "macro_mensal", "macro_diario",
    "fundos", "informe_diario", "fundo_diario", "fundo_mensal",
)
MACRO_MODELS = ("selic_daily", "ipca_monthly", "ptax_daily", "macro_mensal", "macro_diario")

# Required (not-null) columns per model, besides transformed_at everywhere
# and date in every macro model.
_NOT_NULL = {
    "selic_daily": ("taxa_diaria", "taxa_anual", "source_api"),
    "ipca_monthly": ("variacao_mensal", "source_api"),
    "ptax_daily": ("taxa_cambio", "source_api"),
    "macro_mensal": ("taxa_anual", "acumulado_12m", "selic_real", "ptax_media"),
    "macro_diario": ("taxa_anual", "taxa_cambio", "acumulado_12m", "selic_real"),
    "fundos": ("cnpj_fundo", "tp_fundo", "denom_social", "sit"),
    "informe_diario": ("cnpj_fundo", "dt_comptc"),
    "fundo_diario": ("cnpj_fundo", "dt_comptc"),
    "fundo_mensal": ("cnpj_fundo", "ano_mes", "meses_com_dados"),
}


def model_rules() -> list[Rule]:
    rules: list[Rule] = []
    for m in MODELS:
        rules.append(Rule(m, "transformed_at", "not_null"))
        if m in MACRO_MODELS:
            rules.append(Rule(m, "date", "not_null"))
        rules += [Rule(m, c, "not_null") for c in _NOT_NULL[m]]
    rules += [Rule(m, "date", "unique") for m in MACRO_MODELS]
    rules.append(Rule("fundos", "cnpj_fundo", "unique"))
    rules.append(Rule("fundos", "sit", "accepted_values", ERROR, tuple(OPERATING_STATUSES)))
    rules.append(Rule("fundos", "fundo_exclusivo", "accepted_values", WARN, tuple(EXCLUSIVE_FLAGS)))
    rules.append(Rule("informe_diario", "cnpj_fundo", "relationships", WARN, parent="fundos"))
    rules.append(Rule("fundo_diario", "cnpj_fundo", "relationships", WARN, parent="fundos"))
    return rules


# Series are loaded daily: warn after 2 days, error after 7 (on ingested_at).
# The registry is loaded daily: warn after 26 hours, error after 50 (on updated_at).
SERIES_FRESHNESS = (dt.timedelta(days=2), dt.timedelta(days=7))
REGISTRY_FRESHNESS = (dt.timedelta(hours=26), dt.timedelta(hours=50))


def freshness_rules() -> dict[str, FreshnessRule]:
    return {
        "selic_daily": FreshnessRule("selic_daily", "ingested_at", *SERIES_FRESHNESS),
        "ipca_monthly": FreshnessRule("ipca_monthly", "ingested_at", *SERIES_FRESHNESS),
        "ptax_daily": FreshnessRule("ptax_daily", "ingested_at", *SERIES_FRESHNESS),
        "cadastro": FreshnessRule("cadastro", "updated_at", *REGISTRY_FRESHNESS),
    }
