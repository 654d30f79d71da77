"""Figures per fund and fund type over the gold fund-month table: how flows
persist, how risky returns are and how they move with the exchange rate.

A fund has one row per month, so the windows and lists per fund are bounded by
the calendar, whatever the number of funds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fundlake.functions.decimal_math import div_round

YEARLY = math.sqrt(12)


def _percent(part: str, whole: str) -> Column:
    pct = div_round(F.col(part) * F.lit(100), F.col(whole), 2, 0, 0).cast(DecimalType(5, 2))
    return F.when(F.col(whole) > 0, pct)


def flow_persistence(fm: DataFrame) -> DataFrame:
    """Per fund type, how often a month's net flow keeps its sign the next month.

    Only successive calendar months with both flows known form a pair; the
    earlier month gives the type. ``later_outflow_pct`` is the level that
    ``outflow_repeat_pct`` exceeds where outflows cluster.
    """
    by_fund = Window.partitionBy("cnpj_fundo").orderBy("ano_mes")
    sign = F.signum("captacao_liquida_acumulada")
    months = fm.select("cnpj_fundo", "ano_mes", "tp_fundo", sign.alias("now"))
    pairs = months.select(
        "tp_fundo", "ano_mes", "now", F.lead("ano_mes").over(by_fund).alias("next_month"), F.lead("now").over(by_fund).alias("later")
    ).filter("next_month = add_months(ano_mes, 1) and now is not null and later is not null")
    counts = pairs.groupBy("tp_fundo").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.expr("count_if(now = later)").alias("same"),
        F.expr("count_if(now < 0)").alias("n_outflows"),
        F.expr("count_if(now < 0 and later < 0)").alias("repeated"),
        F.expr("count_if(later < 0)").alias("later_out"),
    )
    return counts.select(
        "tp_fundo",
        "n_pairs",
        _percent("same", "n_pairs").alias("same_sign_pct"),
        "n_outflows",
        _percent("repeated", "n_outflows").alias("outflow_repeat_pct"),
        _percent("later_out", "n_pairs").alias("later_outflow_pct"),
    )


def _worst_fall(returns: Column) -> Column:
    """Lowest percent below the highest index so far, from monthly percent returns in order."""

    def month(state: Column, r: Column) -> Column:
        index = state["index"] * (1 + r / 100)
        peak = F.greatest(state["peak"], index)
        return F.struct(index.alias("index"), peak.alias("peak"), F.least(state["worst"], (index / peak - 1) * 100).alias("worst"))

    start = F.struct(F.lit(1.0).alias("index"), F.lit(1.0).alias("peak"), F.lit(0.0).alias("worst"))
    return F.aggregate(returns, start, month, lambda state: state["worst"])


def risk_profile(months: DataFrame) -> DataFrame:
    """Per fund: yearly volatility, alpha per unit of risk and worst drawdown.

    ``months`` are fund-months with a return and an alpha. One month has no
    volatility; equal returns have none to divide by.
    """
    ret, alpha = F.col("rentabilidade_mes_pct").cast("double"), F.col("alpha_selic").cast("double")
    per_fund = months.select("cnpj_fundo", "ano_mes", ret.alias("r"), alpha.alias("a")).groupBy("cnpj_fundo").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.stddev_samp("r").alias("sd_r"),
        (F.min("r") == F.max("r")).alias("same_r"),
        F.avg("a").alias("mean_a"),
        F.stddev_samp("a").alias("sd_a"),
        (F.min("a") == F.max("a")).alias("same_a"),
        F.array_sort(F.collect_list(F.struct("ano_mes", "r"))).alias("path"),
    )
    return per_fund.select(
        "cnpj_fundo",
        "n_months",
        F.when(F.col("n_months") > 1, F.when(F.col("same_r"), 0.0).otherwise(F.col("sd_r") * YEARLY)).alias("volatility_pct"),
        F.when(~F.col("same_a"), F.col("mean_a") / F.col("sd_a") * YEARLY).alias("information_ratio"),
        _worst_fall(F.col("path")["r"]).alias("max_drawdown_pct"),
    )


def fx_sensitivity(months: DataFrame, macro: DataFrame) -> DataFrame:
    """Per fund: slope and correlation of monthly returns on the exchange rate's monthly change.

    Without different rate changes there is neither; without different returns
    the slope is 0 and there is no correlation.
    """
    # One row per month, so the macro table is small whatever the number of funds.
    rate = macro.filter("ptax_variacao_mensal_pct is not null").select(F.col("date").alias("ano_mes"), F.col("ptax_variacao_mensal_pct").cast("double").alias("x"))
    both = months.select("cnpj_fundo", "ano_mes", F.col("rentabilidade_mes_pct").cast("double").alias("y")).join(F.broadcast(rate), "ano_mes")
    per_fund = both.groupBy("cnpj_fundo").agg(
        F.count(F.lit(1)).alias("n_months"),
        (F.min("x") == F.max("x")).alias("same_x"),
        (F.min("y") == F.max("y")).alias("same_y"),
        F.regr_slope("y", "x").alias("slope"),
        F.stddev_pop("x").alias("sd_x"),
        F.stddev_pop("y").alias("sd_y"),
    )
    return per_fund.select(
        "cnpj_fundo",
        "n_months",
        F.when(~F.col("same_x"), F.when(F.col("same_y"), 0.0).otherwise(F.col("slope"))).alias("fx_beta"),
        F.when(~F.col("same_x") & ~F.col("same_y"), F.expr("greatest(-1d, least(1d, slope * sd_x / sd_y))")).alias("fx_correlation"),
    )
