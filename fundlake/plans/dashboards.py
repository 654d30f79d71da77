"""Dashboard reports over the gold macro and fund-month tables.

Fund reports count only funds with enough history (``meses_com_dados`` of
at least 6); some also apply the outlier band on the monthly return. Means
are unweighted and exact before a single half-away-from-zero rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fundlake.functions.calendar import label_missing, month_start
from fundlake.functions.decimal_math import div_round, exact_mean
from fundlake.operators.relational import top_k, union_batches

MIN_MONTHS = 6
BAND = (-100, 500)


def eligible(fm: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    return fm.filter(F.col("meses_com_dados") >= min_months)


def in_band(col: str = "rentabilidade_mes_pct", band=BAND):
    return F.col(col).between(band[0], band[1])


def filter_eligible(fm: DataFrame, min_months: int = MIN_MONTHS, band=BAND, required=("alpha_selic",)) -> DataFrame:
    """History threshold, inclusive return band (NULL fails), required columns."""
    out = eligible(fm, min_months)
    if band is not None:
        out = out.filter(in_band(band=band))
    for c in required:
        out = out.filter(F.col(c).isNotNull())
    return out


def filter_report(fm: DataFrame, fund_type: str | None = None, period: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Optional dashboard filters: exact fund type and an inclusive month range."""
    out = fm
    if fund_type is not None:
        out = out.filter(F.col("tp_fundo") == fund_type)
    if period is not None:
        out = out.filter(F.col("ano_mes").between(F.lit(period[0]), F.lit(period[1])))
    return out


# Macro dashboard -----------------------------------------------------------

def real_rate_history(macro: DataFrame) -> DataFrame:
    return macro.select("date", "taxa_anual", "selic_real").orderBy("date")


def rate_vs_inflation(macro: DataFrame) -> DataFrame:
    return macro.select(
        "date", F.col("taxa_anual").alias("selic_anual"), F.col("acumulado_12m").alias("ipca_12m")
    ).orderBy("date")


def fx_monthly(macro: DataFrame) -> DataFrame:
    return macro.select("date", "ptax_media", "ptax_variacao_mensal_pct").orderBy("date")


# Fund dashboards ------------------------------------------------------------

def assets_by_type(fm: DataFrame) -> DataFrame:
    """Total of the funds' monthly mean net assets per month and type."""
    return (
        eligible(fm)
        .groupBy("ano_mes", "tp_fundo")
        .agg(F.sum("vl_patrim_liq_medio").cast(DecimalType(38, 6)).alias("pl_total"))
        .orderBy("ano_mes", "tp_fundo")
    )


def net_flow_by_month(fm: DataFrame) -> DataFrame:
    """Market-wide net inflow per month."""
    return (
        eligible(fm)
        .groupBy("ano_mes")
        .agg(F.sum("captacao_liquida_acumulada").cast(DecimalType(38, 6)).alias("captacao_total"))
        .orderBy("ano_mes")
    )


def holders_by_type(fm: DataFrame) -> DataFrame:
    """Mean shareholder count per month and fund type, whole holders."""
    return (
        eligible(fm)
        .groupBy("ano_mes", "tp_fundo")
        .agg(exact_mean("nr_cotst_medio", 0, 2).cast(DecimalType(12, 0)).alias("cotistas_medio"))
        .orderBy("ano_mes", "tp_fundo")
    )


def eligible_fund_count(fm: DataFrame) -> DataFrame:
    return eligible(fm).agg(F.count_distinct("cnpj_fundo").alias("fundos_com_dados"))


def top_fund_returns(fm: DataFrame, k: int = 10) -> DataFrame:
    """The best fund-months by rounded return inside the band, with manager."""
    rows = eligible(fm).filter(in_band()).select(
        "cnpj_fundo",
        label_missing("gestor").alias("gestor"),
        "ano_mes",
        F.round("rentabilidade_mes_pct", 4).cast(DecimalType(20, 4)).alias("rentabilidade_mes_pct"),
    )
    return top_k(rows, k, [F.col("rentabilidade_mes_pct").desc(), F.col("cnpj_fundo").asc(), F.col("ano_mes").asc()])


def _alpha_by_type(fm: DataFrame, alpha: str, out: str) -> DataFrame:
    return (
        eligible(fm)
        .filter(F.col(alpha).isNotNull())
        .groupBy("tp_fundo")
        .agg(exact_mean(alpha, 4, 6).cast(DecimalType(20, 4)).alias(out))
        .orderBy(F.col(out).desc(), F.col("tp_fundo").asc_nulls_first())
    )


def alpha_selic_by_type(fm: DataFrame) -> DataFrame:
    """Mean alpha over the policy rate per fund type, best first (no band)."""
    return _alpha_by_type(fm, "alpha_selic", "alpha_selic_medio")


def alpha_ipca_by_type(fm: DataFrame) -> DataFrame:
    """Mean alpha over inflation per fund type, best first (no band)."""
    return _alpha_by_type(fm, "alpha_ipca", "alpha_ipca_medio")


def return_distribution(fm: DataFrame) -> DataFrame:
    """Raw monthly returns of eligible fund-months inside the band."""
    return eligible(fm).filter(in_band()).select("rentabilidade_mes_pct")


def return_histogram(returns: DataFrame, width: int = 5) -> DataFrame:
    """Counts per ``width``-point bin starting at ``floor(r / width) * width``."""
    b = (F.floor(F.col("rentabilidade_mes_pct") / width) * width).cast("int")
    return returns.groupBy(b.alias("bin_start")).agg(F.count(F.lit(1)).alias("n")).orderBy("bin_start")


def top_managers(fm: DataFrame, k: int = 10, min_funds: int = 2) -> DataFrame:
    """Managers of at least two funds with the highest mean alpha (no band)."""
    g = (
        eligible(fm)
        .filter(F.col("alpha_selic").isNotNull() & F.col("gestor").isNotNull())
        .groupBy("gestor")
        .agg(
            F.count_distinct("cnpj_fundo").alias("qtd_fundos"),
            exact_mean("alpha_selic", 4, 6).cast(DecimalType(20, 4)).alias("alpha_selic_medio"),
            exact_mean("vl_patrim_liq_medio", 0, 6).cast(DecimalType(22, 0)).alias("pl_medio"),
        )
        .filter(F.col("qtd_fundos") >= min_funds)
    )
    return top_k(g, k, [F.col("alpha_selic_medio").desc(), F.col("gestor").asc()])


def alpha_by_manager_month(fm: DataFrame, min_funds: int = 2) -> DataFrame:
    """Mean alpha per manager and month, for the managers that
    :func:`top_managers` ranks; they keep months in which one fund reports."""
    rows = eligible(fm).filter(F.col("alpha_selic").isNotNull() & F.col("gestor").isNotNull())
    ranked = rows.groupBy("gestor").agg(F.count_distinct("cnpj_fundo").alias("funds")).filter(F.col("funds") >= min_funds)
    months = rows.groupBy("gestor", "ano_mes").agg(
        F.count_distinct("cnpj_fundo").alias("qtd_fundos"), exact_mean("alpha_selic", 4, 6).cast(DecimalType(20, 4)).alias("alpha_selic_medio")
    )
    return months.join(ranked, "gestor", "left_semi")


def _market_vs(fm: DataFrame, bench: str, out: str) -> DataFrame:
    return (
        eligible(fm)
        .filter(in_band() & F.col(bench).isNotNull())
        .groupBy("ano_mes")
        .agg(
            exact_mean("rentabilidade_mes_pct", 4, 6).cast(DecimalType(20, 4)).alias("rent_media_mercado"),
            div_round(F.max(bench), F.lit(12), 4, 0, 4).cast(DecimalType(20, 4)).alias(out),
        )
        .orderBy("ano_mes")
    )


def market_vs_selic(fm: DataFrame) -> DataFrame:
    """Mean fund return per month against a twelfth of the annual policy rate."""
    return _market_vs(fm, "taxa_anual_bcb", "selic_mensal")


def market_vs_ipca(fm: DataFrame) -> DataFrame:
    """Mean fund return per month against a twelfth of 12-month inflation."""
    return _market_vs(fm, "acumulado_12m_ipca", "ipca_mensal")


def share_beating_selic(fm: DataFrame) -> DataFrame:
    """Per month, the percentage of funds whose alpha over the policy rate is positive."""
    g = (
        eligible(fm)
        .filter(F.col("alpha_selic").isNotNull())
        .groupBy("ano_mes")
        .agg(
            F.count_if(F.col("alpha_selic") > 0).alias("wins"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    pct = div_round(F.col("wins") * F.lit(100), F.col("n"), 1, 0, 0)
    return g.select("ano_mes", pct.cast(DecimalType(4, 1)).alias("pct_bateu_selic")).orderBy("ano_mes")


def filtered_fund_months(fm: DataFrame, fund_type: str, period: tuple[dt.date, dt.date]) -> DataFrame:
    return filter_report(fm, fund_type, period).select(
        "cnpj_fundo", "ano_mes", "tp_fundo", "gestor", "rentabilidade_mes_pct",
        "meses_com_dados", "alpha_selic", "alpha_ipca",
    )


def all_cards(macro: DataFrame, fm: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard card over the stored monthly macro and fund-month tables."""
    by_type = alpha_selic_by_type(fm)
    return {
        "real_rate_history": real_rate_history(macro),
        "rate_vs_inflation": rate_vs_inflation(macro),
        "fx_monthly": fx_monthly(macro),
        "assets_by_type": assets_by_type(fm),
        "net_flow_by_month": net_flow_by_month(fm),
        "holders_by_type": holders_by_type(fm),
        "eligible_fund_count": eligible_fund_count(fm),
        "top_fund_returns": top_fund_returns(fm),
        "alpha_selic_by_type": by_type,
        "alpha_selic_by_category": by_type,
        "alpha_ipca_by_type": alpha_ipca_by_type(fm),
        "return_distribution": return_distribution(fm),
        "top_managers": top_managers(fm),
        "market_vs_selic": market_vs_selic(fm),
        "share_beating_selic": share_beating_selic(fm),
        "market_vs_ipca": market_vs_ipca(fm),
    }


def card_measures(cards: dict[str, DataFrame]) -> DataFrame:
    """All cards as one table with a row per card, card row and measure."""
    labels = {"ano_mes": "date", "cnpj_fundo": "string", "gestor": "string", "tp_fundo": "string"}
    parts = []
    for name, card in cards.items():
        card = card.withColumnRenamed("date", "ano_mes")
        own = [(F.col(c) if c in card.columns else F.lit(None).cast(kind)).alias(c) for c, kind in labels.items()]
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast(DecimalType(38, 6)).alias("value")) for c in card.columns if c not in labels]
        parts.append(card.select(F.lit(name).alias("card"), *own, F.inline(F.array(*measures))))
    return union_batches(parts)


# Approximate reports ---------------------------------------------------------

def approx_distinct_funds_by_month(informe: DataFrame, exact_below: int = 200, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting funds per month (HyperLogLog++).

    Months whose estimate is small are recounted exactly over their own
    rows only, so small months are exact while large months stay a
    fixed-size sketch per month regardless of volume.
    """
    rows = informe.select(month_start("dt_comptc").alias("ano_mes"), "cnpj_fundo")
    est = rows.groupBy("ano_mes").agg(F.approx_count_distinct("cnpj_fundo", rsd).alias("approx_funds"))
    small = est.filter(F.col("approx_funds") < exact_below).select("ano_mes")
    # One row per small month: bounded by the calendar.
    exact = (
        rows.join(F.broadcast(small), "ano_mes", "left_semi")
        .groupBy("ano_mes")
        .agg(F.count_distinct("cnpj_fundo").alias("exact_funds"))
    )
    return est.join(exact, "ano_mes", "left").select(
        "ano_mes", F.coalesce("exact_funds", "approx_funds").cast("bigint").alias("approx_funds")
    )


def approx_return_quantiles(fundo_dia: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily-return percentiles per fund type (a mergeable sketch)."""
    r = F.col("rentabilidade_diaria_pct").cast("double")
    q = F.percentile_approx(r, [0.01, 0.25, 0.5, 0.75, 0.99], accuracy)
    g = (
        fundo_dia.filter(F.col("rentabilidade_diaria_pct").isNotNull())
        .groupBy("tp_fundo")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    )
    return g.select(
        "tp_fundo",
        "n_rows",
        *[F.col("q")[i].alias(n) for i, n in enumerate(["p01", "p25", "p50", "p75", "p99"])],
    )
