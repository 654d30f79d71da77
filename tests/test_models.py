"""Silver and gold models on small hand-checkable inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fundlake.plans import funds, macro



def ts():
    return F.lit("2026-01-10 12:00:00").cast("timestamp")

INFORME = (
    "cnpj_fundo string, dt_comptc date, tp_fundo string, vl_total decimal(22,6), vl_quota decimal(22,8), "
    "vl_patrim_liq decimal(22,6), captc_dia decimal(22,6), resg_dia decimal(22,6), captacao_liquida decimal(23,6), nr_cotst int"
)


def _inf(spark, rows):
    return spark.createDataFrame(rows, INFORME)


def _day(f, d, q, tp="FI", pl="100", cap="5", res="2", n=10):
    c = None if cap is None else Decimal(cap)
    r = None if res is None else Decimal(res)
    flow = None if c is None or r is None else c - r
    return (f, d, tp, Decimal("1"), None if q is None else Decimal(q), Decimal(pl), c, r, flow, n)


def test_fundo_diario_previous_price_and_return(spark):
    d = dt.date
    rows = [_day("A", d(2024, 1, i + 2), q) for i, q in enumerate(["10", "10.1", "10.2", "0", "5"])]
    out = funds.fundo_diario(_inf(spark, rows), ts()).orderBy("dt_comptc").collect()
    assert [r.rentabilidade_diaria_pct for r in out] == [None, Decimal("1.000000"), Decimal("0.990099"), Decimal("-100.000000"), None]
    assert out[1].vl_quota_anterior == Decimal("10")


def test_fundo_mensal_worked_example(spark):
    d = dt.date
    rows = [_day("A", d(2024, 3, 4), "10"), _day("A", d(2024, 3, 5), "10.1", tp="FIF"), _day("A", d(2024, 3, 6), "10.2", cap=None)]
    rows += [_day("B", d(2024, 3, 4), "7")]
    rows += [_day("C", d(2024, 3, 4), None), _day("C", d(2024, 3, 5), "3")]
    fundos = spark.createDataFrame([("A", "GESTOR A")], "cnpj_fundo string, gestor string")
    macro_m = spark.createDataFrame([(d(2024, 3, 1), Decimal("14.6499"), Decimal("4.1428"))], "date date, taxa_anual decimal(8,4), acumulado_12m decimal(8,4)")
    out = {r.cnpj_fundo: r for r in funds.fundo_mensal(_inf(spark, rows), fundos, macro_m, ts()).collect()}
    a = out["A"]
    assert a.rentabilidade_mes_pct == Decimal("2.000000")
    assert (a.alpha_selic, a.alpha_ipca) == (Decimal("0.779175"), Decimal("1.654767"))
    assert a.tp_fundo == "FIF" and a.gestor == "GESTOR A" and a.meses_com_dados == 1
    assert a.captacao_liquida_acumulada == Decimal("6.000000")
    assert out["B"].rentabilidade_mes_pct == Decimal("0.000000") and out["B"].gestor is None
    assert out["C"].rentabilidade_mes_pct is None and out["C"].vl_quota_inicial is None


def test_macro_mensal_real_rate_and_missing_month(spark):
    d = dt.date
    sel = spark.createDataFrame(
        [(d(2024, 1, 2), Decimal("14.6499")), (d(2024, 2, 1), Decimal("10")), (d(2024, 3, 1), Decimal("12"))], "date date, taxa_anual decimal(8,4)"
    )
    ptx = spark.createDataFrame(
        [(d(2024, 1, 2), Decimal("5.0000")), (d(2024, 2, 1), Decimal("6.0000")), (d(2024, 3, 1), Decimal("5.5000"))], "date date, taxa_cambio decimal(10,4)"
    )
    ipca = spark.createDataFrame([(d(2024, 1, 1), Decimal("4.1428")), (d(2024, 3, 1), Decimal("4.0000"))], "date date, acumulado_12m decimal(8,4)")
    out = macro.macro_mensal(sel, ipca, ptx, ts()).orderBy("date").collect()
    assert [r.date for r in out] == [d(2024, 1, 1), d(2024, 3, 1)]
    assert out[0].selic_real == Decimal("10.5071")
    assert out[0].ptax_variacao_mensal_pct is None and out[1].ptax_variacao_mensal_pct == Decimal("10.0000")


def test_ipca_rejects_total_loss(spark):
    import pytest

    rows = [(dt.date(2020, m, 1), Decimal("-100"), "BCB_SGS") for m in range(1, 3)]
    df = spark.createDataFrame(rows, "date date, valor decimal(6,4), source_api string")
    with pytest.raises(Exception):
        macro.ipca_monthly(df, ts()).collect()


def test_price_outliers_exact_bounds(spark):
    d = dt.date
    rows = [_day("A", d(2024, 1, 2), "1"), _day("A", d(2024, 1, 3), "5"), _day("A", d(2024, 1, 4), "1"), _day("A", d(2024, 1, 5), "4.99")]
    fd = funds.fundo_diario(_inf(spark, rows), ts())
    out = {r.dt_comptc: r.direction for r in funds.price_outliers(fd).collect()}
    assert out == {d(2024, 1, 3): "up", d(2024, 1, 4): "down"}
