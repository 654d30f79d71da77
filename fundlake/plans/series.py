"""Central-bank series loading: per-series load ranges from stored
high-water marks, fetch windows of at most nine years, selection of landed
observations and the idempotent bronze load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, DateType, TimestampNTZType

from fundlake.functions.parsing import parse_br_date, strict_decimal
from fundlake.operators.merges import new_rows
from fundlake.schemas import SERIES_SOURCE_API

BRONZE_SERIES_SCHEMA = StructType(
    [
        StructField("series", StringType(), False),
        StructField("date", DateType(), False),
        StructField("valor", DecimalType(10, 6), False),
        StructField("ingested_at", TimestampNTZType(), False),
        StructField("source_api", StringType(), False),
    ]
)


def series_load_ranges(stored: DataFrame, catalog: DataFrame, as_of: dt.date) -> DataFrame:
    """Per catalog series, ``[start_date, end_date]`` the next load fetches.

    Nothing stored: from the series start (``backfill``). Otherwise from the
    day after the newest stored date (``delta``). No row when that start is
    after ``as_of``, or for a monthly series whose ``as_of`` month is stored.
    """
    marks = stored.groupBy("series").agg(F.max("date").alias("newest"))
    c = catalog.select(F.col("name").alias("series"), "start_date", "frequency")
    j = c.join(marks, "series", "left")
    asof = F.lit(as_of)
    start = F.coalesce(F.date_add("newest", 1), F.col("start_date"))
    month_stored = (F.col("frequency") == "monthly") & (F.col("newest") >= F.trunc(asof, "month"))
    return j.filter((start <= asof) & ~F.coalesce(month_stored, F.lit(False))).select(
        "series",
        start.alias("start_date"),
        asof.alias("end_date"),
        F.when(F.col("newest").isNull(), "backfill").otherwise("delta").alias("mode"),
    )


def split_date_ranges(ranges: DataFrame, years: int = 9) -> DataFrame:
    """Cut each range into contiguous inclusive windows of at most ``years``.

    A window starting at ``s`` ends at ``min(s + years, end)`` (29 February
    plus whole years is 28 February in common years); the next starts the
    day after. A range whose start is after its end yields no window.
    """
    months = 12 * years

    def step(d: Column) -> Column:
        return F.date_add(F.add_months(d, months), 1)

    # An upper bound on the number of windows: each spans at least `years`.
    n = (F.floor(F.months_between("end_date", "start_date") / months) + 1).cast("int")
    starts = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        F.array(F.col("start_date")),
        lambda acc, _i: F.concat(acc, F.array(step(F.element_at(acc, -1)))),
    )
    r = ranges.filter(F.col("start_date") <= F.col("end_date"))
    w = r.select("series", "end_date", F.explode(starts).alias("window_start"))
    w = w.filter(F.col("window_start") <= F.col("end_date"))
    return w.select(
        "series",
        "window_start",
        F.least(F.add_months("window_start", months), F.col("end_date")).alias("window_end"),
    )


def read_series(observations: DataFrame, catalog: DataFrame, windows: DataFrame) -> DataFrame:
    """Observations of catalog codes dated inside their series' windows.

    Windows and catalog are a few rows per series, so they are broadcast and
    the range condition is checked next to the equi-join on series.
    """
    cat = F.broadcast(catalog.select(F.col("code").alias("series_code"), F.col("name").alias("series")))
    obs = observations.join(cat, "series_code", "inner").select(
        "series", parse_br_date("data").alias("date"), "valor", "fetched_at"
    )
    win = F.broadcast(windows.withColumnRenamed("series", "w_series"))
    cond = (F.col("series") == F.col("w_series")) & F.col("date").between(F.col("window_start"), F.col("window_end"))
    return obs.join(win, cond, "left_semi")


def ingest_series(
    stored: DataFrame,
    observations: DataFrame,
    catalog: DataFrame,
    as_of: dt.date,
    run_ts: Column,
    years: int = 9,
) -> tuple[DataFrame, DataFrame]:
    """Backfill or delta load of every catalog series at once.

    Returns ``(added, result)``: the rows to append and the whole bronze
    table after the load. Missing values are dropped, the earliest fetch of
    an observation wins and stored dates are never touched, so replaying a
    run adds nothing.
    """
    windows = split_date_ranges(series_load_ranges(stored, catalog, as_of), years)
    obs = read_series(observations, catalog, windows)
    obs = obs.filter(F.col("valor").isNotNull() & (F.col("valor") != ""))
    obs = obs.withColumn("valor", strict_decimal(F.trim("valor"), 10, 6)).filter(F.col("valor").isNotNull())
    added = new_rows(stored, obs, ["series", "date"], ["fetched_at"]).select(
        "series",
        "date",
        "valor",
        run_ts.alias("ingested_at"),
        F.lit(SERIES_SOURCE_API).alias("source_api"),
    )
    return added, stored.unionByName(added)


def rejected_observations(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observations of catalog series that have a value but can't be stored:
    their date or value does not parse, or the value does not fit the column."""
    names = F.broadcast(catalog.select(F.col("code").alias("series_code"), F.col("name").alias("series")))
    present = observations.join(names, "series_code").filter(F.col("valor").isNotNull() & (F.col("valor") != ""))
    value = strict_decimal(F.trim("valor"), 10, 6)
    return present.filter(parse_br_date("data").isNull() | value.isNull()).select("series", "data", "valor", "fetched_at")


def empty_series_table(spark) -> DataFrame:
    """An empty bronze series table the optimizer can see is empty, so joins
    against it are removed from the plan instead of shuffled."""
    cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in BRONZE_SERIES_SCHEMA.fields)
    return spark.sql(f"SELECT {cols}").where(F.lit(False))


def series_gap_report(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expected dates missing strictly inside each stored series' span.

    Daily series expect every Monday to Friday (holidays are not known);
    monthly series expect every month start.
    """
    freq = F.broadcast(catalog.select(F.col("name").alias("series"), "frequency"))
    span = stored.groupBy("series").agg(F.min("date").alias("lo"), F.max("date").alias("hi")).join(freq, "series")
    daily = (
        span.filter(F.col("frequency") == "daily")
        .filter(F.date_add("lo", 1) <= F.date_sub("hi", 1))
        .select("series", F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("missing_date"))
        .filter(F.dayofweek("missing_date").between(2, 6))
    )
    monthly = (
        span.filter(F.col("frequency") == "monthly")
        .filter(F.add_months(F.trunc("lo", "month"), 1) <= F.add_months(F.trunc("hi", "month"), -1))
        .select(
            "series",
            F.explode(
                F.sequence(
                    F.add_months(F.trunc("lo", "month"), 1),
                    F.add_months(F.trunc("hi", "month"), -1),
                    F.expr("interval 1 month"),
                )
            ).alias("missing_date"),
        )
    )
    have = stored.select("series", F.col("date").alias("missing_date"))
    return daily.unionByName(monthly).join(have, ["series", "missing_date"], "left_anti")
