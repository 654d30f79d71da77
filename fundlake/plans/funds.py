"""Fund-domain models: silver fund dimension and fund-day table, gold
fund-day and fund-month tables, and fund-level audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from fundlake.functions.calendar import month_start
from fundlake.functions.decimal_math import div_round, excess_return, net_flow, safe_return
from fundlake.operators.relational import enrich_dimension, rollup_entity_month
from fundlake.operators.timeseries import previous_value, rolling_compound
from fundlake.schemas import FUNDO_MENSAL_COLUMNS, FUNDOS_COLUMNS, OPERATING_STATUSES, REPORT_MEASURES

_MAX_22_6 = 10**16


def _checked(c: Column, bound: int, what: str) -> Column:
    """Raise when a value would not fit its stored type (never silently NULL)."""
    return F.when(F.abs(c) >= bound, F.raise_error(F.lit(f"{what} out of range"))).otherwise(c)


def fundos(registry: DataFrame, run_ts: Column) -> DataFrame:
    """Silver fund dimension: registry rows of operating or liquidating funds.

    The status must match exactly (case, accents and spaces matter).
    """
    return registry.filter(F.col("sit").isin(*OPERATING_STATUSES)).select(
        *FUNDOS_COLUMNS, run_ts.alias("transformed_at")
    )


def informe_diario(bronze: DataFrame, run_ts: Column) -> DataFrame:
    """Silver fund-day table: bronze columns plus the day's net flow."""
    return bronze.select(
        "cnpj_fundo",
        "dt_comptc",
        "tp_fundo",
        *REPORT_MEASURES,
        net_flow("captc_dia", "resg_dia").cast(DecimalType(23, 6)).alias("captacao_liquida"),
        "nr_cotst",
        run_ts.alias("transformed_at"),
    )


def year_closes(informe: DataFrame) -> DataFrame:
    """Each fund's last report and its price (which may be NULL) in each year."""
    by_year = informe.groupBy("cnpj_fundo", F.year("dt_comptc").alias("year"))
    return by_year.agg(F.max("dt_comptc").alias("dt_comptc"), F.max_by("vl_quota", "dt_comptc").alias("vl_quota"))


def fundo_diario(informe: DataFrame, run_ts: Column, closes: DataFrame | None = None) -> DataFrame:
    """Gold fund-day table: previous reported price and the daily return.

    Where ``informe`` starts mid-history, ``closes`` holds the :func:`year_closes`
    of the years before it, so that no older day has to be read. The window is
    partitioned by fund; after the fund-day dedup a fund has at most one row per
    calendar day, so a partition is bounded by the length of the history, not by
    the data volume.
    """
    prev = previous_value("vl_quota", "dt_comptc", ["cnpj_fundo"])
    flow = _checked(F.col("captacao_liquida"), _MAX_22_6, "captacao_liquida")
    days = informe.select("cnpj_fundo", "dt_comptc", "tp_fundo", "vl_quota", "vl_patrim_liq", "captacao_liquida").withColumn("reported", F.lit(True))
    if closes is not None:
        last = closes.groupBy("cnpj_fundo").agg(F.max("dt_comptc").alias("dt_comptc"), F.max_by("vl_quota", "dt_comptc").alias("vl_quota"))
        days = days.unionByName(last, allowMissingColumns=True)
    return (
        days.withColumn("vl_quota_anterior", prev)
        .filter("reported")
        .select(
            "cnpj_fundo",
            "dt_comptc",
            "tp_fundo",
            "vl_quota",
            "vl_quota_anterior",
            "vl_patrim_liq",
            flow.cast(DecimalType(22, 6)).alias("captacao_liquida"),
            safe_return("vl_quota", "vl_quota_anterior", 6, 8).cast(DecimalType(20, 6)).alias("rentabilidade_diaria_pct"),
            run_ts.alias("transformed_at"),
        )
    )


def month_sums(informe: DataFrame) -> DataFrame:
    """Fund-day facts rolled up by fund and month, each month from its own days alone."""
    return rollup_entity_month(informe, "cnpj_fundo", "dt_comptc")


def fundo_mensal(informe: DataFrame, fundos_dim: DataFrame, macro_mensal: DataFrame, run_ts: Column) -> DataFrame:
    """Gold fund-month table from fund-day facts."""
    return fund_months(month_sums(informe), fundos_dim, macro_mensal, run_ts)


def fund_months(monthly: DataFrame, fundos_dim: DataFrame, macro_mensal: DataFrame, run_ts: Column) -> DataFrame:
    """Gold fund-month table from the :func:`month_sums` of a whole history.

    A fund-partitioned window over the monthly rows gives the history length;
    then come the manager and the month's benchmarks. The monthly macro table
    has one row per calendar month, so it is broadcast.
    """
    months = F.count(F.lit(1)).over(Window.partitionBy("cnpj_fundo"))
    ret = safe_return("vl_quota_final", "vl_quota_inicial", 6, 8).cast(DecimalType(20, 6))
    monthly = monthly.select(
        "cnpj_fundo",
        "ano_mes",
        "tp_fundo",
        F.col("vl_quota_inicial").cast(DecimalType(22, 8)).alias("vl_quota_inicial"),
        F.col("vl_quota_final").cast(DecimalType(22, 8)).alias("vl_quota_final"),
        ret.alias("rentabilidade_mes_pct"),
        _checked(F.col("captacao_liquida_acumulada"), _MAX_22_6, "captacao_liquida_acumulada")
        .cast(DecimalType(22, 6))
        .alias("captacao_liquida_acumulada"),
        F.col("vl_patrim_liq_medio").cast(DecimalType(22, 6)).alias("vl_patrim_liq_medio"),
        F.col("nr_cotst_medio").cast(DecimalType(10, 2)).alias("nr_cotst_medio"),
        months.cast(IntegerType()).alias("meses_com_dados"),
    )
    with_manager = enrich_dimension(monthly, fundos_dim, "cnpj_fundo", ["gestor"])
    bench = F.broadcast(
        macro_mensal.select(
            F.col("date").alias("ano_mes"),
            F.col("taxa_anual").alias("taxa_anual_bcb"),
            F.col("acumulado_12m").alias("acumulado_12m_ipca"),
        )
    )
    out = with_manager.join(bench, "ano_mes", "left")
    return out.withColumns(
        {
            "alpha_selic": excess_return("rentabilidade_mes_pct", "taxa_anual_bcb").cast(DecimalType(20, 6)),
            "alpha_ipca": excess_return("rentabilidade_mes_pct", "acumulado_12m_ipca").cast(DecimalType(20, 6)),
            "transformed_at": run_ts,
        }
    ).select(*FUNDO_MENSAL_COLUMNS)


def fund_type_changes(informe: DataFrame) -> DataFrame:
    """Fund-months reported under two or more distinct (non-NULL) types."""
    g = informe.filter(F.col("tp_fundo").isNotNull()).groupBy("cnpj_fundo", month_start("dt_comptc").alias("ano_mes"))
    agg = g.agg(F.array_sort(F.collect_set("tp_fundo")).alias("types"))
    return agg.filter(F.size("types") >= 2).select(
        "cnpj_fundo",
        "ano_mes",
        F.size("types").cast("bigint").alias("n_types"),
        "types",
        F.element_at("types", -1).alias("kept_type"),
    )


def price_outliers(fundo_dia: DataFrame, factor: int = 5) -> DataFrame:
    """Fund-days whose price moved at least ``factor``-fold from the previous
    report, up or down: the signature of a misplaced decimal point."""
    q, p = F.col("vl_quota"), F.col("vl_quota_anterior")
    valid = q.isNotNull() & p.isNotNull() & (q != 0) & (p != 0)
    ratio = div_round(q, p, 6, 8).cast(DecimalType(38, 6))
    # Bounds are tested on the exact quotient, by cross-multiplying.
    return (
        fundo_dia.filter(valid & _exact_ratio_outside(q, p, factor))
        .select(
            "cnpj_fundo",
            "dt_comptc",
            "vl_quota",
            "vl_quota_anterior",
            ratio.alias("ratio"),
            F.when(_exact_ratio_ge(q, p, factor), "up").otherwise("down").alias("direction"),
        )
    )


def _exact_ratio_ge(q: Column, p: Column, factor: int) -> Column:
    """``q / p >= factor`` without division, for any signs."""
    return F.when(p > 0, q >= p * factor).otherwise(q <= p * factor)


def _exact_ratio_outside(q: Column, p: Column, factor: int) -> Column:
    """``q / p >= factor or q / p <= 1 / factor`` for any signs."""
    le_inv = F.when(p > 0, q * factor <= p).otherwise(q * factor >= p)
    return _exact_ratio_ge(q, p, factor) | le_inv


def rolling_compound_by_fund(fundo_mes: DataFrame, n: int = 12) -> DataFrame:
    """Twelve-row compounded monthly return per fund (rows, not months)."""
    return fundo_mes.select(
        "cnpj_fundo",
        "ano_mes",
        rolling_compound("rentabilidade_mes_pct", "ano_mes", n, ["cnpj_fundo"], 4).alias("retorno_12m"),
    )


def registry_report_reconciliation(informe: DataFrame, registry: DataFrame) -> DataFrame:
    """Funds matched in both directions between reports and the registry."""
    rep = informe.groupBy("cnpj_fundo").agg(
        F.min("dt_comptc").alias("first_report"),
        F.max("dt_comptc").alias("last_report"),
        F.count(F.lit(1)).alias("n_reports"),
    ).withColumn("__r", F.lit(True))
    reg = registry.select("cnpj_fundo", "sit").withColumn("__g", F.lit(True))
    j = rep.join(reg, "cnpj_fundo", "full_outer")
    return j.select(
        "cnpj_fundo",
        F.col("__r").isNotNull().alias("in_reports"),
        F.col("__g").isNotNull().alias("in_registry"),
        "sit",
        "first_report",
        "last_report",
        F.coalesce("n_reports", F.lit(0)).cast("bigint").alias("n_reports"),
    )


def registry_gaps_by_month(informe: DataFrame, registry: DataFrame) -> DataFrame:
    """Per month, the funds that report without a registry row valid in it."""
    reporting = informe.select("cnpj_fundo", month_start("dt_comptc").alias("ano_mes")).distinct()
    terms = registry.select("cnpj_fundo", "dt_reg", "dt_cancel", F.lit(True).alias("registered"))
    in_term = "coalesce(dt_reg <= last_day(ano_mes), true) and coalesce(dt_cancel >= ano_mes, true)"
    counts = reporting.join(terms, "cnpj_fundo", "left").groupBy("ano_mes").agg(
        F.count(F.lit(1)).alias("reporting_funds"),
        F.expr("count_if(registered is null)").alias("unregistered_funds"),
        F.expr(f"count_if(registered and not ({in_term}))").alias("out_of_term_funds"),
    )
    return counts.withColumn("gap_funds", F.col("unregistered_funds") + F.col("out_of_term_funds"))
