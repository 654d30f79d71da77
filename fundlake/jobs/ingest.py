"""Ingestion, merge and storage jobs over a landing root.

Jobs that persist tables write under a fresh folder of the session's
checkpoint location and return the stored table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.jobs import layers
from fundlake.jobs.params import DEFAULT_RUN, RunParams, ts_ntz
from fundlake.operators.merges import incremental_replace, insert_if_absent as merge_insert
from fundlake.plans import funds, registry, report_lines, series
from fundlake.quality.checks import check_constraints as constraints
from fundlake.schemas import REPORT_KEYS
from fundlake.session import new_work_dir
from fundlake.sinks.tables import overwrite_table, read_table, replace_partitions, scan_table, table_or_none
from fundlake.sinks.tables import write_partitioned as write_by_year
from fundlake.sources import landing
from fundlake.sources.archives import archive_contents, select_archives as flag_archives

# Report lines ------------------------------------------------------------------


def validate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed line with its status; rejects are the quarantine."""
    return report_lines.validate_reports(landing.report_lines(spark, root))


def parse_measures(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed line typed: key, date, decimal measures, holders."""
    return report_lines.parse_measures(landing.report_lines(spark, root))


def lost_measure_values(spark: SparkSession, root: str) -> DataFrame:
    """Measures lost in loading, per archive and reason; each unreadable or too
    large value is listed with its line in a ``lost_values`` table of this run."""
    values, path = report_lines.condensed_values(report_lines.measure_values(landing.report_lines(spark, root))), new_work_dir(spark, "measure_values")
    # Stored, so that the list and the counts take one pass over the lines.
    overwrite_table(values, path)
    values = read_table(spark, path)
    listed = values.filter(F.col("outcome").isin("unreadable", "too_large")).select(*report_lines.LINE_ID, "column_name", "value", "outcome")
    overwrite_table(listed, new_work_dir(spark, "lost_values"))
    return report_lines.lost_value_counts(values)


def _all_candidates(spark: SparkSession, root: str) -> DataFrame:
    return report_lines.candidate_lines(landing.report_lines(spark, root), landing.archive_listing(spark, root))


def dedup_reports(spark: SparkSession, root: str) -> DataFrame:
    """The representing line of each fund-day and its number of lines."""
    return report_lines.dedup_reports(_all_candidates(spark, root))


def duplicate_report_audit(spark: SparkSession, root: str) -> DataFrame:
    return report_lines.duplicate_report_audit(_all_candidates(spark, root))


def reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return report_lines.reject_counts(landing.report_lines(spark, root))


def select_archives(spark: SparkSession, root: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Archives the 2019-2025 period needs and whether each is landed."""
    return flag_archives(layers.expected(spark, p), landing.archive_listing(spark, root))


def archive_load_status(spark: SparkSession, root: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Per expected archive: load status, lines, valid lines, bronze rows supplied."""
    listing = landing.archive_listing(spark, root)
    exp = flag_archives(layers.expected(spark, p), listing)
    contents = archive_contents(listing)
    cands = report_lines.candidate_lines(landing.report_lines(spark, root), listing, layers.expected(spark, p))
    line_stats = (
        report_lines.classify_lines(report_lines.distinct_lines(cands))
        .groupBy(F.col("source_file").alias("archive_path"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == "ok").alias("valid"))
    )
    supplied = (
        report_lines.bronze_reports(cands, p.ingested_at)
        .groupBy(F.col("source_url").alias("archive_path"))
        .agg(F.count(F.lit(1)).alias("supplied"))
    )
    j = exp.join(contents, "archive_path", "left").join(line_stats, "archive_path", "left").join(supplied, "archive_path", "left")
    status = F.when(~F.col("present"), "missing").otherwise(F.col("status"))
    loaded = status == "loaded"
    return j.select(
        "archive_path",
        status.alias("status"),
        *[F.when(loaded, F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("bigint").alias(c) for c in ("lines", "valid", "supplied")],
    )


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Bronze constraints checked on every typed line of every readable archive."""
    # A line landed twice is still one line of its archive.
    batch = report_lines.typed_batch(report_lines.distinct_lines(_all_candidates(spark, root)))
    return constraints(
        batch,
        REPORT_KEYS,
        ["cnpj_fundo", "dt_comptc"],
        {"cnpj_fundo": 18, "tp_fundo": 50, "source_url": 300},
    )


# Report merges and storage ---------------------------------------------------------


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Append the 2024-2025 archive lines to a bronze table holding archives
    to 2023: stored rows win, the first batch line wins a new key."""
    p = DEFAULT_RUN
    target = layers.bronze_reports(spark, root, p.replace(as_of=dt.date(2024, 1, 10)))
    archives = layers.expected(spark, p).filter(F.year("period_start") >= 2024)
    cands = report_lines.candidate_lines(landing.report_lines(spark, root), landing.archive_listing(spark, root), archives)
    typed = report_lines.type_lines(report_lines.classify_lines(cands)).filter(F.col("status") == "ok")
    batch = typed.select(
        *REPORT_KEYS, "tp_fundo", "vl_total", "vl_quota", "vl_patrim_liq", "captc_dia", "resg_dia", "nr_cotst",
        p.ingested_at.alias("ingested_at"), F.col("source_file").alias("source_url"),
        "archive_period", "line_no",
    )
    return merge_insert(target, batch, REPORT_KEYS, ["archive_period", "line_no", "source_url"])


def write_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write bronze by year, then replace only the 2025 partition with a
    restated batch (prices doubled); return the stored table."""
    path = new_work_dir(spark, "bronze_reports")
    bronze = layers.bronze_reports(spark, root)
    write_by_year(bronze, path, "dt_comptc", mode="full")
    stored = read_table(spark, path)
    restated = stored.filter(F.col("year") == 2025).withColumn("vl_quota", (F.col("vl_quota") * 2).cast("decimal(22,8)"))
    replace_partitions(spark, restated, path, "dt_comptc")
    return read_table(spark, path)


def scan_reports_range(spark: SparkSession, root: str) -> DataFrame:
    """Read 2023-03-15 to 2024-02-10 from year-partitioned bronze storage."""
    path = new_work_dir(spark, "bronze_reports")
    write_by_year(layers.bronze_reports(spark, root), path, "dt_comptc", mode="full")
    df = scan_table(spark, path, "dt_comptc", dt.date(2023, 3, 15), dt.date(2024, 2, 10))
    return df.drop("year")


def informe_diario_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a stored silver table built from bronze rows up to 2025-09-30
    with the source rows inside 30 days of its newest date."""
    p = DEFAULT_RUN
    path = new_work_dir(spark, "informe_diario")
    bronze = layers.bronze_reports(spark, root, p)
    old = funds.informe_diario(bronze.filter(F.col("dt_comptc") <= F.lit(dt.date(2025, 9, 30))), p.transformed_at)
    replace_partitions(spark, old, path, "dt_comptc", whole=True)
    refresh_informe(spark, path, funds.informe_diario(bronze, p.transformed_at))
    return read_table(spark, path).drop("year")


def refresh_informe(spark: SparkSession, path: str, source: DataFrame, lookback_days: int = 30) -> None:
    """Incremental refresh of a stored, year-partitioned silver fund-day table.

    Only the years that the replaced rows fall in are rewritten, and readers see
    them all at once. A missing or empty target takes the whole source. Rows are
    stored by the tasks that read or join them, without another shuffle.
    """
    stored = table_or_none(spark, path)
    if stored is None or stored.isEmpty():
        replace_partitions(spark, source, path, "dt_comptc", whole=True, rebalance=False)
        return
    target = stored.drop("year")
    _, delta = incremental_replace(target, source, REPORT_KEYS, "dt_comptc", lookback_days)
    # Target rows of the touched years that the delta does not replace.
    touched = delta.select(F.year("dt_comptc").alias("year")).distinct()
    t_years = read_table(spark, path).join(F.broadcast(touched), "year", "left_semi").drop("year")
    kept = t_years.join(delta.select(*REPORT_KEYS), REPORT_KEYS, "left_anti")
    replace_partitions(spark, kept.unionByName(delta.select(*target.columns)), path, "dt_comptc", rebalance=False)


# Registry ------------------------------------------------------------------------


def ingest_registry_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The bronze registry after applying every snapshot in date order."""
    return layers.bronze_registry(spark, root)


def registry_snapshot_status(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: rows, unparseable values and whether it was rejected."""
    _, status = registry.registry_from_snapshots(landing.registry_lines(spark, root))
    return status


def upsert_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite the registry as of 2023-07-28 with a partial 2025-10-05
    batch of status, manager and fee."""
    lines = landing.registry_lines(spark, root)
    before, _ = registry.registry_from_snapshots(lines.filter(F.col("snapshot_date") <= F.lit(dt.date(2023, 7, 28))))
    snap = registry.clean_snapshot_rows(lines.filter(F.col("snapshot_date") == F.lit(dt.date(2025, 10, 5))))
    batch = registry.type_registry(snap).select("cnpj_fundo", "sit", "gestor", "taxa_adm", "line_no")
    return registry.upsert_registry_batch(before, batch, ts_ntz(dt.datetime(2025, 10, 5)))


# Series --------------------------------------------------------------------------


def series_load_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Ranges to fetch on 2026-01-10 after a load as of 2025-06-30 whose FX
    rows were then removed."""
    p = DEFAULT_RUN
    stored = layers.bronze_series(spark, root, p.replace(as_of=dt.date(2025, 6, 30)))
    stored = stored.filter(F.col("series") != "PTAX")
    return series.series_load_ranges(stored, landing.series_catalog(spark, root), p.as_of)


def _full_ranges(spark: SparkSession, root: str) -> DataFrame:
    return series.series_load_ranges(series.empty_series_table(spark), landing.series_catalog(spark, root), DEFAULT_RUN.as_of)


def split_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Fetch windows of at most nine years from each series' start to 2026-01-10."""
    return series.split_date_ranges(_full_ranges(spark, root))


def read_series(spark: SparkSession, root: str) -> DataFrame:
    """Landed observations inside each catalog series' fetch windows."""
    return series.read_series(
        landing.series_observations(spark, root),
        landing.series_catalog(spark, root),
        split_date_ranges(spark, root),
    )
