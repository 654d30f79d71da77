"""Reading the landed raw tables of a landing root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed raw tables: report lines, registry snapshot lines, series
# observations, the series catalog and the archive folder listing.
LANDED_TABLES = (
    "fund_daily_reports",
    "registry_snapshots",
    "series_observations",
    "series_catalog",
    "archive_listing",
)


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table stored as Parquet under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Session setting: tasks that parse report lines. Set it where the landed table is one
#: file with one row group, which a single task would read and parse; unset, no shuffle is added.
REPORT_TASKS = "spark.fundlake.reportTasks"


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed daily-report lines (the largest table)."""
    lines = read_landed(spark, root, "fund_daily_reports")
    tasks = spark.conf.get(REPORT_TASKS, None)
    return lines.repartition(int(tasks)) if tasks else lines


def archive_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "archive_listing")


def registry_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "registry_snapshots")


def series_observations(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "series_observations")


def series_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "series_catalog")
