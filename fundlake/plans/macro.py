"""Macro models: silver policy rate, inflation and FX tables, and the gold
monthly and daily macro tables.

Each series is one calendar-bounded time series (a row per business day or
month), so an ordered window over one series is small; windows over several
series at once are partitioned by series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fundlake.functions.calendar import month_start
from fundlake.functions.decimal_math import annualize_rate, exact_mean, real_rate
from fundlake.operators.relational import align_series, join_month
from fundlake.operators.timeseries import pct_change, rolling_compound

D8_4 = DecimalType(8, 4)


def series_rows(bronze_series: DataFrame, name: str) -> DataFrame:
    """One series of the long bronze table (``series, date, valor, ...``)."""
    return bronze_series.filter(F.col("series") == name)


def selic_daily(bronze: DataFrame, run_ts: Column) -> DataFrame:
    """Daily policy rate and its 252-business-day annualized rate."""
    return bronze.select(
        "date",
        F.col("valor").cast(DecimalType(10, 6)).alias("taxa_diaria"),
        annualize_rate("valor", 252, 4).cast(D8_4).alias("taxa_anual"),
        "source_api",
        run_ts.alias("transformed_at"),
    )


def ipca_monthly(bronze: DataFrame, run_ts: Column, window_rows: int = 12) -> DataFrame:
    """Monthly inflation and the compounded inflation of the last 12 rows.

    Rows, not calendar months: a missing month widens the window. A rate of
    -100 or less is an error.
    """
    acc = rolling_compound("valor", "date", window_rows, (), 4, strict_total_loss=True)
    return bronze.select(
        "date",
        F.col("valor").cast(DecimalType(6, 4)).alias("variacao_mensal"),
        acc.cast(D8_4).alias("acumulado_12m"),
        "source_api",
        run_ts.alias("transformed_at"),
    )


def ptax_daily(bronze: DataFrame, run_ts: Column) -> DataFrame:
    """Daily BRL per USD rate and its change from the previous published day."""
    return bronze.select(
        "date",
        F.col("valor").cast(DecimalType(10, 4)).alias("taxa_cambio"),
        pct_change("valor", "date", (), 4, 6).cast(D8_4).alias("variacao_diaria_pct"),
        "source_api",
        run_ts.alias("transformed_at"),
    )


def macro_mensal(selic: DataFrame, ipca: DataFrame, ptax: DataFrame, run_ts: Column) -> DataFrame:
    """Monthly macro table over days present in both daily series.

    Each day gets its own month's inflation (no carrying across months);
    months without 12-month inflation vanish. The real rate and the FX
    change are computed from the rounded monthly values.
    """
    days = align_series(selic.select("date", "taxa_anual"), ptax.select("date", "taxa_cambio"))
    infl = ipca.filter(F.col("acumulado_12m").isNotNull()).select("date", "acumulado_12m")
    days = join_month(days, infl)
    monthly = days.groupBy(month_start("date").alias("date")).agg(
        exact_mean("taxa_anual", 4, 4).cast(D8_4).alias("taxa_anual"),
        F.max("acumulado_12m").cast(D8_4).alias("acumulado_12m"),
        exact_mean("taxa_cambio", 4, 4).cast(D8_4).alias("ptax_media"),
    )
    return monthly.select(
        "date",
        "taxa_anual",
        "acumulado_12m",
        real_rate("taxa_anual", "acumulado_12m").cast(D8_4).alias("selic_real"),
        "ptax_media",
        pct_change("ptax_media", "date", (), 4, 4).cast(D8_4).alias("ptax_variacao_mensal_pct"),
        run_ts.alias("transformed_at"),
    )


def macro_diario(monthly: DataFrame, selic: DataFrame, ptax: DataFrame, run_ts: Column) -> DataFrame:
    """Daily macro table: the day's rates with its month's 12-month inflation."""
    days = align_series(
        selic.select("date", "taxa_anual"), ptax.select("date", "taxa_cambio", "variacao_diaria_pct")
    )
    days = join_month(days, monthly.select("date", "acumulado_12m"))
    return days.select(
        "date",
        "taxa_anual",
        "taxa_cambio",
        "variacao_diaria_pct",
        "acumulado_12m",
        real_rate("taxa_anual", "acumulado_12m").cast(D8_4).alias("selic_real"),
        run_ts.alias("transformed_at"),
    )


def pct_change_by_series(bronze_series: DataFrame, names=("SELIC", "PTAX")) -> DataFrame:
    """Percent change from the previous observation, per series at once."""
    rows = bronze_series.filter(F.col("series").isin(*names))
    return rows.select(
        "series",
        "date",
        F.col("valor").cast(DecimalType(10, 6)).alias("valor"),
        pct_change("valor", "date", ["series"], 4, 6).alias("pct_change"),
    )
