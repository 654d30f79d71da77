"""Track records over the fund tables: who ran a fund when, what it returned,
whether good years repeat, how fast investors left and when reports went missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fundlake.functions.decimal_math import div_round, safe_return
from fundlake.functions.text import WHITESPACE, strip_key

HORIZONS = (1, 3, 6, 12, 24, 36, 60)
UNKNOWN_MANAGER = "Não informado"
_REGISTERED = ("sit", "classe", "taxa_adm", "admin", "gestor")


def months_as_registered(fm: DataFrame, history: DataFrame) -> DataFrame:
    """Fund-months with the registry entry in force on the month's last day.

    ``history`` holds dated versions without gaps between them. Months before a
    fund's first version take that one. ``gestor_atual`` is today's manager.
    """
    # A fund has at most one version per registry snapshot, so the list stays short.
    versions = history.groupBy("cnpj_fundo").agg(F.array_sort(F.collect_list(F.struct("valid_from", *_REGISTERED))).alias("versions"))
    entry = "coalesce(try_element_at(filter(versions, v -> v.valid_from <= last_day(ano_mes)), -1), versions[0])"
    months = fm.withColumnRenamed("gestor", "gestor_atual").join(versions, "cnpj_fundo", "left").withColumn("entry", F.expr(entry))
    return months.select(
        "cnpj_fundo", "ano_mes", "rentabilidade_mes_pct", "vl_patrim_liq_medio", "meses_com_dados", "alpha_selic",
        *[F.col(f"entry.{c}").alias(c) for c in _REGISTERED], "gestor_atual",
    )


def _percent(part: Column, whole: Column, scale: int) -> Column:
    return div_round(part * F.lit(100), F.when(whole != 0, whole), scale, 6, 6)


def manager_market_share(months: DataFrame, least_months: int = 6) -> DataFrame:
    """Each manager's share of all net assets per month, with rank and cumulative share.

    Case and white space don't tell managers apart; funds without one count as one manager.
    """
    name = F.upper(strip_key(F.regexp_replace("gestor", f"[{WHITESPACE}]+", " ")))
    managers = months.filter(F.col("meses_com_dados") >= least_months).groupBy("ano_mes", F.coalesce(name, F.lit(UNKNOWN_MANAGER)).alias("gestor")).agg(
        F.count(F.lit(1)).alias("qtd_fundos"),
        F.coalesce(F.sum("vl_patrim_liq_medio"), F.lit(0)).cast(DecimalType(38, 6)).alias("pl_total"),
    )
    month = Window.partitionBy("ano_mes")
    # Managers with equal totals are peers of this window, so they share rank and cumulative share.
    ranked = month.orderBy(F.desc("pl_total"))
    total = F.sum("pl_total").over(month)
    return managers.select(
        "ano_mes", "gestor", "qtd_fundos", "pl_total",
        F.rank().over(ranked).cast("bigint").alias("rank"),
        _percent(F.col("pl_total"), total, 4).alias("share_pct"),
        _percent(F.sum("pl_total").over(ranked), total, 4).alias("cumulative_pct"),
    )


def trailing_returns(informe: DataFrame, selic: DataFrame, newest: dt.date, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Return of each fund with a price in month ``newest`` over several horizons.

    Prices are the last ones of their months. ``selic_pct`` compounds the daily
    policy rate from the start date up to the day before the end date.
    """
    month = F.trunc("dt_comptc", "month")
    wanted = [F.add_months(F.lit(newest), -h) for h in (0, *horizons)]
    closes = informe.filter((F.col("vl_quota") > 0) & month.isin(*wanted)).groupBy("cnpj_fundo", month.alias("month")).agg(
        F.max("dt_comptc").alias("date"), F.max_by("vl_quota", "dt_comptc").cast("double").alias("price")
    )
    by_fund = closes.groupBy("cnpj_fundo").agg(F.map_from_entries(F.collect_list(F.struct("month", F.struct("date", "price")))).alias("closes"))
    pairs = by_fund.withColumn("end", F.try_element_at("closes", F.lit(newest))).filter("end is not null").select(
        "cnpj_fundo", "closes", "end", F.explode(F.array(*map(F.lit, horizons))).alias("horizon_months")
    ).withColumn("start", F.try_element_at("closes", F.expr("add_months({}, -horizon_months)".format(f"date'{newest}'"))))
    pairs = pairs.select("cnpj_fundo", "horizon_months", F.col("start.date").alias("start_date"), F.col("end.date").alias("end_date"), (F.col("end.price") / F.col("start.price")).alias("ratio"))

    # One row per calendar day with the log growth of all rates before it: small whatever the number of funds.
    days = selic.agg(F.min("date").alias("first")).select(F.explode(F.expr(f"sequence(first, greatest(first, last_day(date'{newest}')))")).alias("date"))
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    growth = days.join(selic.select("date", F.log1p(F.col("taxa_diaria").cast("double") / 100).alias("rate")), "date", "left")
    growth = growth.select("date", F.coalesce(F.sum("rate").over(before), F.lit(0.0)).alias("growth"))
    for side in ("start", "end"):
        pairs = pairs.join(F.broadcast(growth.select(F.col("date").alias(f"{side}_date"), F.col("growth").alias(f"{side}_growth"))), f"{side}_date", "left")
    rate = F.expm1(F.coalesce("end_growth", F.lit(0.0)) - F.coalesce("start_growth", F.lit(0.0))) * 100
    result = pairs.withColumn("return_pct", (F.col("ratio") - 1) * 100).withColumn("selic_pct", F.when(F.col("start_date").isNotNull(), rate))
    return result.select("cnpj_fundo", "horizon_months", "start_date", "end_date", "return_pct", "selic_pct", (F.col("return_pct") - F.col("selic_pct")).alias("excess_pct"))


def performance_persistence(informe: DataFrame) -> DataFrame:
    """How funds of each return quartile of their type rank a year later; 0 stands for no longer ranked."""
    years = informe.filter("vl_quota > 0").groupBy("cnpj_fundo", F.year("dt_comptc").alias("year")).agg(
        F.max_by("vl_quota", "dt_comptc").alias("price"), F.expr("max_by(tp_fundo, dt_comptc) filter (where tp_fundo is not null)").alias("tp_fundo")
    )
    by_fund = Window.partitionBy("cnpj_fundo").orderBy("year")
    ranked = years.withColumns({"before": F.lag("price").over(by_fund), "year_before": F.lag("year").over(by_fund)}).filter("year_before = year - 1")
    ranked = ranked.select("cnpj_fundo", "year", "tp_fundo", safe_return("price", "before", 6, 8).alias("ret"))
    # One row per fund and year is left here, a small part of the daily reports.
    peers = Window.partitionBy("year", "tp_fundo")
    higher = F.rank().over(peers.orderBy(F.desc("ret"))) - 1
    quartile = F.floor(4 * higher / F.count(F.lit(1)).over(peers)).cast("int") + 1
    ranked = ranked.select("cnpj_fundo", "year", quartile.alias("quartile"))
    later = F.when(F.lead("year").over(by_fund) == F.col("year") + 1, F.lead("quartile").over(by_fund))
    counts = ranked.withColumn("next_quartile", F.coalesce(later, F.lit(0))).groupBy("year", "quartile", "next_quartile").agg(F.count(F.lit(1)).alias("n_funds"))
    share = _percent(F.col("n_funds"), F.sum("n_funds").over(Window.partitionBy("year", "quartile")), 2)
    counts = counts.withColumns({"share_pct": share.cast(DecimalType(5, 2)), "newest": F.max("year").over(Window.partitionBy())})
    return counts.filter("year < newest").drop("newest")


def redemption_stress(informe: DataFrame, days: int = 30) -> DataFrame:
    """Per fund, the ``days`` calendar days in which the largest share of its assets was withdrawn.

    Assets are the last known before the first of these days, which is a report date.
    """
    by_day = Window.partitionBy("cnpj_fundo").orderBy(F.unix_date("dt_comptc"))
    windows = informe.select(
        "cnpj_fundo",
        F.col("dt_comptc").alias("window_start"),
        F.last("vl_patrim_liq", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("assets"),
        (-F.sum("captacao_liquida").over(by_day.rangeBetween(0, days - 1))).cast(DecimalType(38, 6)).alias("outflow"),
    ).filter("outflow is not null and assets > 0")
    windows = windows.withColumn("outflow_pct", _percent(F.col("outflow"), F.col("assets"), 4))
    worst = F.min(F.struct((-F.col("outflow_pct")).alias("least"), "window_start", "assets", "outflow", "outflow_pct"))
    return windows.groupBy("cnpj_fundo").agg(worst.alias("worst")).select("cnpj_fundo", "worst.window_start", "worst.assets", "worst.outflow", "worst.outflow_pct")


def report_gaps(informe: DataFrame) -> DataFrame:
    """Times in which a fund was silent although the market reported.

    On a market day at least a tenth of the funds between their first and last
    report do report, so days of a missing archive are nobody's gap.
    """
    reports = informe.groupBy("dt_comptc").agg(F.count(F.lit(1)).alias("reporting"))
    lives = informe.groupBy("cnpj_fundo").agg(F.min("dt_comptc").alias("first"), F.max("dt_comptc").alias("last"))
    starts = lives.groupBy(F.col("first").alias("dt_comptc")).agg(F.count(F.lit(1)).alias("starting"))
    ends = lives.groupBy(F.col("last").alias("dt_comptc")).agg(F.count(F.lit(1)).alias("ending"))
    # One row per calendar day from here, so windows over all days are small.
    days = reports.join(starts, "dt_comptc", "left").join(ends, "dt_comptc", "left").na.fill(0)
    so_far = Window.orderBy("dt_comptc")
    live = F.sum(F.col("starting") - F.col("ending")).over(so_far) + F.col("ending")
    days = days.withColumn("market", (F.col("reporting") * 10 >= live).cast("int"))
    days = days.select("dt_comptc", "market", F.sum("market").over(so_far).alias("market_days"))
    by_fund = Window.partitionBy("cnpj_fundo").orderBy("dt_comptc")
    gaps = informe.select("cnpj_fundo", "dt_comptc").join(F.broadcast(days), "dt_comptc").select(
        "cnpj_fundo",
        F.lag("dt_comptc").over(by_fund).alias("last_report"),
        F.col("dt_comptc").alias("next_report"),
        (F.col("market_days") - F.col("market") - F.lag("market_days").over(by_fund)).alias("missed_days"),
    )
    return gaps.filter("missed_days > 0")


def asset_growth(informe: DataFrame) -> DataFrame:
    """Split each month's change in net assets per fund type into its causes.

    A fund lives from its first to its last month with known assets, which carry over
    silent months. What neither new or closed funds nor net flows explain is the
    market's effect. A fund's type is its newest one.
    """
    assets, flow, kind = "vl_patrim_liq", "captacao_liquida", "tp_fundo"
    newest = "max_by({0}, dt_comptc) filter (where {0} is not null)".format
    months = informe.groupBy("cnpj_fundo", F.trunc("dt_comptc", "month").alias("ano_mes")).agg(F.expr(newest(assets)).alias(assets), F.sum(flow).alias(flow), F.expr(newest(kind)).alias(kind))
    fund = Window.partitionBy("cnpj_fundo")
    so_far, known = fund.orderBy("ano_mes"), F.when(F.col(assets).isNotNull(), F.col("ano_mes"))
    months = months.select(
        "ano_mes", assets, flow,
        F.last(kind, ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(kind),
        F.last(assets, ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min(known).over(fund).alias("first"),
        F.max(known).over(fund).alias("last"),
    ).filter("ano_mes between first and last")

    # Only changes are added up, so that silent months need no rows of their own.
    living = f"""struct(ano_mes, coalesce({assets} - coalesce(before, 0), 0) as change, if(ano_mes = first, {assets}, 0) as new_funds,
        0 as closed_funds, if(ano_mes > first, coalesce({flow}, 0), 0) as net_flow)"""
    closed = f"struct(add_months(ano_mes, 1) as ano_mes, -{assets} as change, 0 as new_funds, {assets} as closed_funds, 0 as net_flow)"
    events = months.select(kind, "last", F.expr(f"inline(if(ano_mes = last, array({living}, {closed}), array({living})))"))
    parts = "change", "new_funds", "closed_funds", "net_flow"
    sums = events.groupBy(kind, "ano_mes").agg(F.max("last").alias("last"), *[F.sum(c).cast(DecimalType(38, 6)).alias(c) for c in parts])

    # One row per type and month from here.
    by_type = Window.partitionBy(kind)
    in_order = by_type.orderBy("ano_mes")
    sums = sums.withColumns({"last": F.max("last").over(by_type), "next": F.lead("ano_mes").over(in_order)}).filter("ano_mes <= last")
    every = sums.withColumn("month", F.explode(F.expr("sequence(ano_mes, add_months(next, -1), interval 1 month)")))
    every = every.select(kind, F.col("month").alias("ano_mes"), *[F.when(F.col("month") == F.col("ano_mes"), F.col(c)).otherwise(0).cast(DecimalType(38, 6)).alias(c) for c in parts])
    closing = F.sum("change").over(in_order).cast(DecimalType(38, 6))
    return every.withColumn("closing_assets", closing).select(
        kind, "ano_mes",
        (F.col("closing_assets") - F.col("change")).cast(DecimalType(38, 6)).alias("opening_assets"),
        "new_funds", "closed_funds", "net_flow",
        (F.col("change") - F.col("new_funds") + F.col("closed_funds") - F.col("net_flow")).cast(DecimalType(38, 6)).alias("market_effect"),
        "closing_assets",
    )
