"""Corrections of published reports, carried into the stored fund tables.

The regular loads keep the first line published for a fund-day, so that replays
change nothing. This job is the deliberate exception: it takes over what was
published later for the same line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.jobs.params import DEFAULT_RUN, RunParams
from fundlake.jobs.refresh import Layout, refresh_all, refresh_fund_gold
from fundlake.plans import funds, report_lines
from fundlake.schemas import BRONZE_REPORT_COLUMNS, REPORT_KEYS, REPORT_MEASURES
from fundlake.session import new_work_dir, remove_own_dir
from fundlake.sinks.tables import read_table, replace_partitions
from fundlake.sources import landing
from fundlake.sources.archives import expected_archives

#: What a later line can correct; keys, source and load time stay.
CORRECTED = ["tp_fundo", *REPORT_MEASURES, "nr_cotst"]


def corrected_rows(bronze: DataFrame, published: DataFrame) -> DataFrame:
    """The bronze rows that later lines change, with their new values.

    ``published`` is :func:`fundlake.plans.report_lines.published_days` of ``CORRECTED``.
    Fund-days that only one of the two tables holds are left out.
    """
    latest = published.select(*REPORT_KEYS, "latest")
    differs = ~F.struct(*CORRECTED).eqNullSafe(F.col("latest"))
    rows = bronze.join(latest, REPORT_KEYS).filter(differs)
    return rows.select(*[F.col(f"latest.{c}").alias(c) if c in CORRECTED else F.col(c) for c in BRONZE_REPORT_COLUMNS])


def replace_rows(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Put ``rows`` in the place of a stored table's rows of the same fund-days.

    Only the years that ``rows`` fall in are read and rewritten, all at once, by the
    tasks that join them.
    """
    years = rows.select(F.year("dt_comptc").alias("year")).distinct()
    stored = read_table(spark, path).join(F.broadcast(years), "year", "left_semi").drop("year")
    kept = stored.join(rows.select(*REPORT_KEYS), REPORT_KEYS, "left_anti")
    replace_partitions(spark, kept.unionByName(rows.select(*stored.columns)), path, "dt_comptc", rebalance=False)


def apply_corrections(spark: SparkSession, layout: Layout, root: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Correct the stored bronze, silver and gold fund tables; returns the fund-months.

    Fund-days are neither added nor removed, and only years with a correction are
    rewritten. Bronze comes last: what differs there is what is still to be done, so
    a run after a stop does the same corrections again and completes them. Another
    run changes nothing. A full refresh from the landed lines undoes corrections.
    """
    bronze_path = layout.table("bronze", "informe_diario")
    archives = expected_archives(spark, p.start_year, p.end_year, p.as_of, p.archive_prefix)
    published = report_lines.published_days(landing.report_lines(spark, root), landing.archive_listing(spark, root), archives, CORRECTED)
    stage = new_work_dir(spark, "corrections")
    try:
        corrected_rows(read_table(spark, bronze_path), published).write.parquet(stage)
        rows = spark.read.parquet(stage)
        since = rows.agg(F.min("dt_comptc")).first()[0]
        if since is not None:
            replace_rows(spark, layout.table("silver", "informe_diario"), funds.informe_diario(rows, p.transformed_at))
            refresh_fund_gold(spark, layout, p, since)
            replace_rows(spark, bronze_path, rows)
    finally:
        remove_own_dir(spark, stage)
    return read_table(spark, layout.table("gold", "fundo_mensal"))


def apply_report_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Load all layers into a fresh warehouse, then correct them; returns the fund-months."""
    return apply_corrections(spark, refresh_all(spark, root), root).drop("transformed_at")
