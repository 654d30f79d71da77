"""Each rule and model on a few worked rows, with the edges and failures that it exists for."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fundlake.functions.decimal_math import net_flow
from fundlake.jobs import ingest
from fundlake.jobs.params import RunParams
from fundlake.plans import dashboards, funds, macro, registry, report_lines, series

day = dt.date


def _df(spark, schema, *rows):
    return spark.createDataFrame(list(rows), schema)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


RUN = RunParams(run_ts=dt.datetime(2026, 1, 10, 12))


def test_audit_timestamps_are_those_of_the_run(spark):
    row = spark.range(1).select(RUN.transformed_at.alias("t"), RUN.ingested_at.alias("i"))
    assert [f.dataType.simpleString() for f in row.schema] == ["timestamp", "timestamp_ntz"]
    assert row.select(F.col("t").cast("string"), "i").first()[:] == ("2026-01-10 12:00:00", RUN.run_ts)


def test_net_flow(spark):
    df = _df(spark, "a decimal(22,6), b decimal(22,6)", (D("5.5"), D("7")), (None, D(1)), (D(1), None))
    assert [r[0] for r in df.select(net_flow("a", "b")).collect()] == [D("-1.5"), None, None]


CATALOG = "name string, code long, start_date date, frequency string"


def test_series_ranges_skip_what_is_up_to_date(spark):
    catalog = _df(spark, CATALOG, *[(n, i, day(2000, 1, 1), f) for i, (n, f) in enumerate([("new", "daily"), ("behind", "daily"), ("today", "daily"), ("month", "monthly"), ("old", "monthly")])], ("future", 9, day(2025, 1, 1), "daily"))
    stored = _df(spark, "series string, date date", ("behind", day(2024, 3, 1)), ("behind", day(2024, 2, 1)), ("today", day(2024, 3, 10)), ("month", day(2024, 3, 1)), ("old", day(2024, 2, 1)))
    end = day(2024, 3, 10)
    assert _rows(series.series_load_ranges(stored, catalog, end)) == [
        ("behind", day(2024, 3, 2), end, "delta"),
        ("new", day(2000, 1, 1), end, "backfill"),
        ("old", day(2024, 2, 2), end, "delta"),
    ]


def test_series_are_read_inside_their_windows_and_null_values_dropped(spark):
    catalog = _df(spark, CATALOG, ("SELIC", 11, day(2024, 1, 1), "daily"))
    at = dt.datetime(2024, 2, 1)
    seen = _df(
        spark, "series_code long, data string, valor string, fetched_at timestamp",
        (11, "31/12/2023", "1", at), (11, "01/01/2024", "2", at), (11, "01/01/2024", "9", dt.datetime(2024, 3, 1)), (11, "02/01/2024", "", at),
        (11, "03/01/2024", None, at), (11, "04/01/2024", "x", at), (11, "05/01/2024", "99999", at), (12, "01/01/2024", "5", at), (11, "11/01/2024", "6", at),
    )
    windows = _df(spark, "series string, window_start date, window_end date", ("SELIC", day(2024, 1, 1), day(2024, 1, 10)))
    assert _rows(series.read_series(seen, catalog, windows), "date", "valor") == [
        (day(2024, 1, 1), "2"), (day(2024, 1, 1), "9"), (day(2024, 1, 2), ""), (day(2024, 1, 3), None), (day(2024, 1, 4), "x"), (day(2024, 1, 5), "99999")
    ]
    added, _ = series.ingest_series(series.empty_series_table(spark), seen, catalog, day(2024, 1, 10), RUN.ingested_at)
    assert _rows(added, "series", "date", "valor", "source_api") == [("SELIC", day(2024, 1, 1), D(2), "BCB_SGS")]
    assert _rows(series.rejected_observations(seen, catalog), "valor") == [("99999",), ("x",)]


def test_registry_tokens_keys_and_status(spark):
    lines = _df(spark, "line_no long, cnpj_fundo string, gestor string, sit string", (1, " 1\t", "nan", "EM FUNCIONAMENTO NORMAL"), (2, " ", "A", "x"), (3, "NaN", "B", "x"), (4, None, "C", "x"), (5, "2", " NA", "LIQUIDAÇÃO"), (6, "3", "NA", "LIQUIDACAO"), (7, "4", "", None), (8, "5", "None", " LIQUIDAÇÃO"))
    clean = registry.clean_snapshot_rows(lines)
    assert _rows(clean, "cnpj_fundo", "gestor") == [("1", None), ("2", " NA"), ("3", None), ("4", None), ("5", None)]
    typed = registry.type_registry(clean)
    dimension = funds.fundos(registry.upsert_registry_batch(registry.empty_registry(spark), typed, RUN.ingested_at, "line_no"), RUN.transformed_at)
    assert _rows(dimension, "cnpj_fundo", "gestor", "sit") == [("1", None, "EM FUNCIONAMENTO NORMAL"), ("2", " NA", "LIQUIDAÇÃO")]


MONTHS = "cnpj_fundo string, ano_mes date, tp_fundo string, meses_com_dados int, rentabilidade_mes_pct decimal(20,6), alpha_selic decimal(20,6)"


def test_dashboard_filters(spark):
    m = day(2024, 1, 1)
    rows = [("a", m, "FI", 6, D(500), D(1)), ("b", m, "FI", 5, D(1), D(1)), ("c", m, "FI", 6, D("500.000001"), D(1)), ("d", m, "FI", 6, D(-100), D(1)), ("e", m, "FI", 6, None, D(1)), ("f", m, "FI", 6, D(1), None), ("g", m, None, None, D(1), D(1))]
    table = _df(spark, MONTHS, *rows)
    assert _rows(dashboards.filter_eligible(table), "cnpj_fundo") == [("a",), ("d",)]
    months = _df(spark, MONTHS, *[(t, day(2024, i, 1), t, 6, D(1), D(1)) for i in (1, 2, 3, 4) for t in ("FI", "FIF")], ("x", day(2024, 2, 1), None, 6, D(1), D(1)))
    assert _rows(dashboards.filter_report(months, "FI", (day(2024, 2, 1), day(2024, 3, 1))), "ano_mes") == [(day(2024, 2, 1),), (day(2024, 3, 1),)]
    assert dashboards.filter_report(months).count() == 9


SERIES = "date date, valor decimal(10,6), source_api string"


def test_daily_macro_models(spark):
    rates = _df(spark, SERIES, (day(2024, 1, 2), D("0.043739"), "s"), (day(2024, 1, 3), D(0), "s"), (day(2024, 2, 1), D("0.043739"), "s"))
    selic = macro.selic_daily(rates, RUN.transformed_at)
    # (1 + 0.00043739) ** 252 - 1 = 11.64993 %
    assert _rows(selic, "date", "taxa_diaria", "taxa_anual") == [
        (day(2024, 1, 2), D("0.043739"), D("11.6499")), (day(2024, 1, 3), D(0), D(0)), (day(2024, 2, 1), D("0.043739"), D("11.6499"))
    ]
    ptax = macro.ptax_daily(_df(spark, SERIES, (day(2024, 1, 2), D(5), "s"), (day(2024, 1, 5), D("5.1"), "s"), (day(2024, 2, 1), D("4.845"), "s")), RUN.transformed_at)
    assert _rows(ptax, "taxa_cambio", "variacao_diaria_pct") == [(D("4.8450"), D("-5.0000")), (D("5.0000"), None), (D("5.1000"), D("2.0000"))]
    monthly = _df(spark, "date date, acumulado_12m decimal(8,4)", (day(2024, 1, 1), D(4)))
    # A day needs both rates and its own month's inflation.
    daily = macro.macro_diario(monthly, selic, ptax, RUN.transformed_at)
    assert _rows(daily, "date", "taxa_anual", "taxa_cambio", "acumulado_12m", "selic_real") == [(day(2024, 1, 2), D("11.6499"), D(5), D(4), D("7.6499"))]


LINES = "source_file string, member string, line_no long, cnpj_fundo string, id_subclasse string, dt_comptc string, tp_fundo string, vl_total string, vl_quota string, vl_patrim_liq string, captc_dia string, resg_dia string, nr_cotst string"


def _line(n, *measures, key="A", date="2024-01-02"):
    return ("f", "m", n, key, None, date, "FI", *measures)


def test_fund_days_from_report_lines(spark):
    lines = _df(spark, LINES, _line(1, "1", "2,5", "3", "10", "4", "7"), _line(2, "1", "2", "x", "10", "", "7.9", key=" B "), _line(3, "1", "1", "1", "1", "1", "1", key=" "))
    batch = report_lines.typed_batch(lines).filter("cnpj_fundo is not null")
    informe = funds.informe_diario(batch, RUN.transformed_at)
    assert _rows(informe, "cnpj_fundo", "vl_quota", "vl_patrim_liq", "captacao_liquida", "nr_cotst") == [("A", D("2.5"), D(3), D(6), 7), ("B", D(2), None, None, 7)]


def test_lost_values_by_reason(spark):
    lines = [
        _line(1, "123456789012345678", " NaN ", None, "1.234,56", "1e3", "99999999999"),
        _line(1, "123456789012345678", " NaN ", None, "1.234,56", "1e3", "99999999999"),
        _line(2, "1e30", "N/D", " \t", "inf", "1,5", "1,5"),
        _line(3, "1", "1", "1", "1", "1", "1e2", date="N/D"),
    ]
    values = report_lines.measure_values(_df(spark, LINES, *lines))
    assert _rows(report_lines.lost_value_counts(values), "column_name", "n_lines", "n_missing", "n_unreadable", "n_too_large") == [
        ("captc_dia", 2, 0, 2, 0), ("nr_cotst", 2, 0, 1, 1), ("resg_dia", 2, 0, 0, 0), ("vl_patrim_liq", 2, 2, 0, 0), ("vl_quota", 2, 1, 1, 0), ("vl_total", 2, 0, 0, 2)
    ]


def test_lost_values_take_one_pass_over_the_lines(spark, tmp_path):
    lines = _df(spark, LINES, *[_line(i, "1", "N/D", None, "1", "1", "1") for i in range(50)])
    condensed = report_lines.condensed_values(report_lines.measure_values(lines))
    assert condensed.count() == 5 + 50
    lines.write.parquet(f"{tmp_path}/fund_daily_reports.parquet")
    counts = ingest.lost_measure_values(spark, str(tmp_path))
    assert not [file for file in counts.inputFiles() if "fund_daily_reports" in file]
    assert _rows(counts) == _rows(report_lines.lost_value_counts(condensed)) == _rows(report_lines.lost_value_counts(report_lines.measure_values(lines)))
