"""Report archive planning: which archives a period needs and what each
listed archive holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Archive naming: one file per year up to the last annual year, under HIST/,
# then one file per month.
ANNUAL_TEMPLATE = "{prefix}/HIST/inf_diario_fi_%d.zip"
MONTHLY_TEMPLATE = "{prefix}/inf_diario_fi_%d%02d.zip"
LAST_ANNUAL_YEAR = 2020
ARCHIVE_NAME_PATTERN = r"inf_diario_fi_([0-9]{4})([0-9]{2})?\.zip$"


def expected_archives(
    spark: SparkSession,
    start_year: int,
    end_year: int,
    as_of: dt.date,
    prefix: str = "landing/cvm",
    last_annual_year: int = LAST_ANNUAL_YEAR,
) -> DataFrame:
    """Archives a period needs: ``archive_path, period_start, granularity``.

    Annual archives up to ``last_annual_year``, monthly ones after, complete
    months only: never the month of ``as_of`` or later.
    """
    cur_month = F.trunc(F.lit(as_of), "month")
    years = spark.range(start_year, end_year + 1).select(F.col("id").cast("int").alias("y"))
    annual = years.filter(F.col("y") <= last_annual_year).select(
        F.format_string(ANNUAL_TEMPLATE.format(prefix=prefix), "y").alias("archive_path"),
        F.make_date("y", F.lit(1), F.lit(1)).alias("period_start"),
        F.lit("year").alias("granularity"),
    )
    monthly = (
        years.filter(F.col("y") > last_annual_year)
        .select("y", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
        .filter(F.make_date("y", "m", F.lit(1)) < cur_month)
        .select(
            F.format_string(MONTHLY_TEMPLATE.format(prefix=prefix), "y", "m").alias("archive_path"),
            F.make_date("y", "m", F.lit(1)).alias("period_start"),
            F.lit("month").alias("granularity"),
        )
    )
    return annual.unionByName(monthly)


def select_archives(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Flag each expected archive as present in the folder listing or not."""
    present = listing.select(F.col("path").alias("archive_path")).distinct().withColumn("present", F.lit(True))
    return expected.join(present, "archive_path", "left").withColumn(
        "present", F.coalesce("present", F.lit(False))
    )


def first_csv_member(members: Column) -> Column:
    """First member name ending in ``.csv`` (any case), NULL if none."""
    csvs = F.filter(members, lambda m: F.lower(m).endswith(".csv"))
    return F.try_element_at(csvs, F.lit(1))


def archive_contents(listing: DataFrame) -> DataFrame:
    """Per listed file: its first CSV member and a load status.

    ``unreadable`` when the file has no readable member list, ``no_csv``
    when no member is a CSV, else ``loaded``.
    """
    first = first_csv_member(F.col("members"))
    return listing.select(
        F.col("path").alias("archive_path"),
        first.alias("first_member"),
        F.when(F.col("members").isNull(), "unreadable")
        .when(first.isNull(), "no_csv")
        .otherwise("loaded")
        .alias("status"),
    )


def archive_order(path: Column) -> Column:
    """Sortable period of an archive path: ``year * 100 + month``, month 0
    for an annual archive so a year's annual file sorts before its months."""
    y = F.regexp_extract(path, ARCHIVE_NAME_PATTERN, 1)
    m = F.regexp_extract(path, ARCHIVE_NAME_PATTERN, 2)
    return F.when(y != "", y.cast("int") * 100 + F.when(m != "", m.cast("int")).otherwise(0))
