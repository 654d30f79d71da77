"""Lazy bronze, silver and gold tables built from a landing root.

These compose the plans in dependency order without writing anything; the
refresh jobs in :mod:`fundlake.jobs.refresh` persist the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.jobs.params import DEFAULT_RUN, RunParams
from fundlake.plans import funds, macro, registry, report_lines, series
from fundlake.sources import landing
from fundlake.sources.archives import expected_archives


def expected(spark: SparkSession, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return expected_archives(spark, p.start_year, p.end_year, p.as_of, p.archive_prefix)


def report_candidates(spark: SparkSession, root: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Lines of the first CSV member of every expected, readable archive."""
    return report_lines.candidate_lines(
        landing.report_lines(spark, root), landing.archive_listing(spark, root), expected(spark, p)
    )


def bronze_reports(spark: SparkSession, root: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Bronze fund-day reports as the archive backfill stores them."""
    return report_lines.bronze_reports(report_candidates(spark, root, p), p.ingested_at)


def bronze_registry(spark: SparkSession, root: str) -> DataFrame:
    reg, _ = registry.registry_from_snapshots(landing.registry_lines(spark, root))
    return reg


def bronze_series(spark: SparkSession, root: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Bronze series (long form) loaded from an empty store."""
    _, result = series.ingest_series(
        series.empty_series_table(spark),
        landing.series_observations(spark, root),
        landing.series_catalog(spark, root),
        p.as_of,
        p.ingested_at,
    )
    return result


@dataclass
class MacroTables:
    selic_daily: DataFrame
    ipca_monthly: DataFrame
    ptax_daily: DataFrame
    macro_mensal: DataFrame
    macro_diario: DataFrame


def macro_tables(spark: SparkSession, root: str, p: RunParams = DEFAULT_RUN, bronze: DataFrame | None = None) -> MacroTables:
    b = bronze if bronze is not None else bronze_series(spark, root, p)
    ts = p.transformed_at
    s = macro.selic_daily(macro.series_rows(b, "SELIC"), ts)
    i = macro.ipca_monthly(macro.series_rows(b, "IPCA"), ts)
    x = macro.ptax_daily(macro.series_rows(b, "PTAX"), ts)
    m = macro.macro_mensal(s, i, x, ts)
    d = macro.macro_diario(m, s, x, ts)
    return MacroTables(s, i, x, m, d)


def fundos(spark: SparkSession, root: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return funds.fundos(bronze_registry(spark, root), p.transformed_at)


def informe_diario(spark: SparkSession, root: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return funds.informe_diario(bronze_reports(spark, root, p), p.transformed_at)


def fundo_diario(spark: SparkSession, root: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return funds.fundo_diario(informe_diario(spark, root, p), p.transformed_at)


def fundo_mensal(spark: SparkSession, root: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return funds.fundo_mensal(
        informe_diario(spark, root, p),
        fundos(spark, root, p),
        macro_tables(spark, root, p).macro_mensal,
        p.transformed_at,
    )
