"""Model, dashboard and audit jobs over a landing root.

Each function reads the landed tables under ``root`` and returns one
lazily planned DataFrame with the scheduled run's parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.jobs import layers
from fundlake.plans import dashboards as D
from fundlake.plans import funds, macro, profiles, registry, report_lines, series, track_records
from fundlake.session import new_work_dir
from fundlake.sinks.tables import overwrite_table, read_table
from fundlake.sources import landing

# Macro models ------------------------------------------------------------------


def build_selic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Silver daily policy rate with its 252-day annualized rate."""
    return layers.macro_tables(spark, root).selic_daily


def build_ipca_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Silver monthly inflation with the compounded inflation of 12 rows."""
    return layers.macro_tables(spark, root).ipca_monthly


def build_ptax_daily(spark: SparkSession, root: str) -> DataFrame:
    """Silver daily FX rate with its change from the previous published day."""
    return layers.macro_tables(spark, root).ptax_daily


def build_macro_mensal(spark: SparkSession, root: str) -> DataFrame:
    """Gold monthly macro table."""
    return layers.macro_tables(spark, root).macro_mensal


def build_macro_diario(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily macro table."""
    return layers.macro_tables(spark, root).macro_diario


def real_rate_history(spark: SparkSession, root: str) -> DataFrame:
    return D.real_rate_history(build_macro_mensal(spark, root))


def rate_vs_inflation(spark: SparkSession, root: str) -> DataFrame:
    return D.rate_vs_inflation(build_macro_mensal(spark, root))


def fx_monthly(spark: SparkSession, root: str) -> DataFrame:
    return D.fx_monthly(build_macro_mensal(spark, root))


def pct_change_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Percent change per observation of the daily series, all at once."""
    return macro.pct_change_by_series(layers.bronze_series(spark, root))


# Fund models -------------------------------------------------------------------


def build_fundos(spark: SparkSession, root: str) -> DataFrame:
    """Silver fund dimension of operating and liquidating funds."""
    return layers.fundos(spark, root)


def build_informe_diario(spark: SparkSession, root: str) -> DataFrame:
    """Silver fund-day table with the day's net flow (full load)."""
    return layers.informe_diario(spark, root)


def build_fundo_diario(spark: SparkSession, root: str) -> DataFrame:
    """Gold fund-day table with previous price and daily return."""
    return layers.fundo_diario(spark, root)


def build_fundo_mensal(spark: SparkSession, root: str) -> DataFrame:
    """Gold fund-month table with returns, flows, manager and alphas."""
    return layers.fundo_mensal(spark, root)


# Fund dashboards -----------------------------------------------------------------


def assets_by_type(spark: SparkSession, root: str) -> DataFrame:
    return D.assets_by_type(build_fundo_mensal(spark, root))


def net_flow_by_month(spark: SparkSession, root: str) -> DataFrame:
    return D.net_flow_by_month(build_fundo_mensal(spark, root))


def holders_by_type(spark: SparkSession, root: str) -> DataFrame:
    return D.holders_by_type(build_fundo_mensal(spark, root))


def eligible_fund_count(spark: SparkSession, root: str) -> DataFrame:
    return D.eligible_fund_count(build_fundo_mensal(spark, root))


def top_fund_returns(spark: SparkSession, root: str) -> DataFrame:
    return D.top_fund_returns(build_fundo_mensal(spark, root))


def alpha_selic_by_type(spark: SparkSession, root: str) -> DataFrame:
    return D.alpha_selic_by_type(build_fundo_mensal(spark, root))


def alpha_ipca_by_type(spark: SparkSession, root: str) -> DataFrame:
    return D.alpha_ipca_by_type(build_fundo_mensal(spark, root))


def return_distribution(spark: SparkSession, root: str) -> DataFrame:
    return D.return_distribution(build_fundo_mensal(spark, root))


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    return D.return_histogram(return_distribution(spark, root))


def top_managers(spark: SparkSession, root: str) -> DataFrame:
    return D.top_managers(build_fundo_mensal(spark, root))


def market_vs_selic(spark: SparkSession, root: str) -> DataFrame:
    return D.market_vs_selic(build_fundo_mensal(spark, root))


def market_vs_ipca(spark: SparkSession, root: str) -> DataFrame:
    return D.market_vs_ipca(build_fundo_mensal(spark, root))


def share_beating_selic(spark: SparkSession, root: str) -> DataFrame:
    return D.share_beating_selic(build_fundo_mensal(spark, root))


def filter_eligible(spark: SparkSession, root: str) -> DataFrame:
    """Fund-months with 6+ months of history, a return in [-100, 500] and an alpha."""
    return D.filter_eligible(build_fundo_mensal(spark, root)).select(
        "cnpj_fundo", "ano_mes", "meses_com_dados", "rentabilidade_mes_pct", "alpha_selic"
    )


def filtered_fund_months(spark: SparkSession, root: str) -> DataFrame:
    """The dashboards' optional filter: type FI over the months of 2024."""
    return D.filtered_fund_months(build_fundo_mensal(spark, root), "FI", (dt.date(2024, 1, 1), dt.date(2024, 12, 1)))


def rolling_compound_by_fund(spark: SparkSession, root: str) -> DataFrame:
    return funds.rolling_compound_by_fund(build_fundo_mensal(spark, root))


def fund_type_changes(spark: SparkSession, root: str) -> DataFrame:
    return funds.fund_type_changes(build_informe_diario(spark, root))


def price_outlier_detection(spark: SparkSession, root: str) -> DataFrame:
    return funds.price_outliers(build_fundo_diario(spark, root))


def registry_report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return funds.registry_report_reconciliation(build_informe_diario(spark, root), layers.bronze_registry(spark, root))


def registry_report_reconciliation_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Size of the gap between reporting and registered funds over time."""
    return funds.registry_gaps_by_month(build_informe_diario(spark, root), layers.bronze_registry(spark, root))


def registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Registry entries as dated versions, to look them up as of any day."""
    return registry.registry_history(landing.registry_lines(spark, root))


def restated_fund_months(spark: SparkSession, root: str) -> DataFrame:
    """Fund-months whose return would differ if corrected prices counted."""
    return report_lines.restated_fund_months(landing.report_lines(spark, root), landing.archive_listing(spark, root), layers.expected(spark))


def alpha_selic_by_manager_month(spark: SparkSession, root: str) -> DataFrame:
    return D.alpha_by_manager_month(build_fundo_mensal(spark, root))


def fund_flow_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Whether net flows keep their sign from one month to the next."""
    return profiles.flow_persistence(build_fundo_mensal(spark, root))


def fund_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volatility, drawdown and alpha per unit of risk of eligible funds."""
    return profiles.risk_profile(D.filter_eligible(build_fundo_mensal(spark, root)))


def fund_fx_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """How eligible funds' returns move with the exchange rate."""
    return profiles.fx_sensitivity(D.filter_eligible(build_fundo_mensal(spark, root)), build_macro_mensal(spark, root))


def fund_months_as_then_registered(spark: SparkSession, root: str) -> DataFrame:
    """Fund-months with the status, fee and manager registered at the time."""
    return track_records.months_as_registered(build_fundo_mensal(spark, root), registry_history(spark, root))


def manager_market_share(spark: SparkSession, root: str) -> DataFrame:
    """How net assets concentrate on managers, each month under its manager of the time."""
    return track_records.manager_market_share(fund_months_as_then_registered(spark, root))


def fund_trailing_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns over 1 to 60 months up to the last complete month, beside the policy rate."""
    return track_records.trailing_returns(build_informe_diario(spark, root), build_selic_daily(spark, root), dt.date(2025, 12, 1))


def performance_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Whether funds that did well against their peers do so again the next year."""
    return track_records.performance_persistence(build_informe_diario(spark, root))


def fund_redemption_stress(spark: SparkSession, root: str) -> DataFrame:
    """The 30 days in which each fund lost the largest share of its assets to redemptions."""
    return track_records.redemption_stress(build_informe_diario(spark, root))


def fund_report_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Times in which a living fund failed to report although the market did."""
    return track_records.report_gaps(build_informe_diario(spark, root))


def asset_growth_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Why net assets changed: new funds, closed funds, net flow or the market."""
    return track_records.asset_growth(build_informe_diario(spark, root))


def dashboards_from_stored_gold(spark: SparkSession, root: str) -> DataFrame:
    """Write the two monthly gold tables, then compute every card from them."""
    macro_path, fund_path = new_work_dir(spark, "macro_mensal"), new_work_dir(spark, "fundo_mensal")
    overwrite_table(build_macro_mensal(spark, root), macro_path)
    overwrite_table(build_fundo_mensal(spark, root), fund_path)
    return D.card_measures(D.all_cards(read_table(spark, macro_path), read_table(spark, fund_path)))


def approx_distinct_funds_by_month(spark: SparkSession, root: str) -> DataFrame:
    return D.approx_distinct_funds_by_month(build_informe_diario(spark, root))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return D.approx_return_quantiles(build_fundo_diario(spark, root))


def series_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return series.series_gap_report(layers.bronze_series(spark, root), landing.series_catalog(spark, root))
