"""Dashboard cards and fund profiles on small fund-month rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from fundlake.plans import dashboards as D
from fundlake.plans import profiles, registry
from fundlake.schemas import REGISTRY_COLUMNS

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))
MONTHS = (
    "cnpj_fundo string, ano_mes date, tp_fundo string, gestor string, rentabilidade_mes_pct decimal(20,6), captacao_liquida_acumulada decimal(22,6), "
    "vl_patrim_liq_medio decimal(22,6), nr_cotst_medio decimal(10,2), meses_com_dados int, taxa_anual_bcb decimal(8,4), acumulado_12m_ipca decimal(8,4), "
    "alpha_selic decimal(20,6), alpha_ipca decimal(20,6)"
)


def _month(fund, month, kind, manager, ret, flow, alpha, n=6, assets="10", holders="3"):
    number = lambda x: None if x is None else Decimal(x)
    return (fund, month, kind, manager, number(ret), number(flow), Decimal(assets), Decimal(holders), n, Decimal("12"), Decimal("6"), number(alpha), number(alpha))


@pytest.fixture(scope="module")
def months(spark):
    rows = [
        _month("A", JAN, "FI", "M1", "500", "5", "1"),
        _month("A", FEB, "FI", "M1", "-50", "-2", "-3", holders="4"),
        _month("A", MAR, "FIF", "M1", "20", "-1", "2"),
        _month("B", JAN, "FI", "M1", "500.000001", "-1", "1.0001", holders="4"),
        _month("B", MAR, None, None, "-100", "7", None),
        _month("C", JAN, None, "M2", "1", None, "9"),
        _month("D", JAN, "FI", "M2", "3", "100", "50", n=5),
    ]
    return spark.createDataFrame(rows, MONTHS).cache()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_totals_and_means_by_month_and_type(months):
    assert _rows(D.assets_by_type(months)) == [(JAN, None, 10), (JAN, "FI", 20), (FEB, "FI", 10), (MAR, None, 10), (MAR, "FIF", 10)]
    assert _rows(D.net_flow_by_month(months)) == [(JAN, 4), (FEB, -2), (MAR, 6)]
    # 3.5 holders round away from zero.
    assert _rows(D.holders_by_type(months))[:2] == [(JAN, None, 3), (JAN, "FI", 4)]
    assert _rows(D.eligible_fund_count(months)) == [(3,)]


def test_the_band_includes_its_edges(months):
    assert sorted(r[0] for r in _rows(D.return_distribution(months))) == [-100, -50, 1, 20, 500]
    assert _rows(D.return_histogram(D.return_distribution(months))) == [(-100, 1), (-50, 1), (0, 1), (20, 1), (500, 1)]
    assert _rows(D.top_fund_returns(months, 2)) == [("A", "M1", JAN, 500), ("A", "M1", MAR, 20)]
    assert [r[3] for r in _rows(D.top_fund_returns(months))] == [500, 20, 1, -50, -100]
    assert _rows(D.top_fund_returns(months))[-1][1] == "Não informado"


def test_alphas_by_type_and_manager(months):
    # FI: (1 - 3 + 1.0001) / 3 = -0.3333
    assert _rows(D.alpha_selic_by_type(months)) == [(None, 9), ("FIF", 2), ("FI", Decimal("-0.3333"))]
    assert _rows(D.alpha_ipca_by_type(months)) == _rows(D.alpha_selic_by_type(months))
    # M2 has one eligible fund only.
    assert _rows(D.top_managers(months)) == [("M1", 2, Decimal("0.2500"), 10)]
    assert sorted(_rows(D.alpha_by_manager_month(months))) == [("M1", JAN, 2, Decimal("1.0001")), ("M1", FEB, 1, -3), ("M1", MAR, 1, 2)]


def test_market_against_benchmarks(months):
    assert _rows(D.market_vs_selic(months)) == [(JAN, Decimal("250.5"), 1), (FEB, -50, 1), (MAR, -40, 1)]
    assert _rows(D.market_vs_ipca(months))[0] == (JAN, Decimal("250.5"), Decimal("0.5"))
    assert _rows(D.share_beating_selic(months)) == [(JAN, 100), (FEB, 0), (MAR, 100)]


def test_macro_cards_are_in_date_order_and_all_cards_unfold(spark, months):
    macro = spark.createDataFrame(
        [(FEB, Decimal("11"), Decimal("4"), Decimal("7"), Decimal("5.1"), Decimal("2")), (JAN, Decimal("12"), Decimal("5"), Decimal("7"), Decimal("5"), None)],
        "date date, taxa_anual decimal(8,4), acumulado_12m decimal(8,4), selic_real decimal(8,4), ptax_media decimal(10,4), ptax_variacao_mensal_pct decimal(8,4)",
    )
    assert _rows(D.real_rate_history(macro)) == [(JAN, 12, 7), (FEB, 11, 7)]
    assert _rows(D.rate_vs_inflation(macro)) == [(JAN, 12, 5), (FEB, 11, 4)]
    assert _rows(D.fx_monthly(macro)) == [(JAN, 5, None), (FEB, Decimal("5.1"), 2)]
    cards = D.all_cards(macro, months)
    table = _rows(D.card_measures(cards))
    assert len({r[0] for r in table}) == 16
    assert ("fx_monthly", JAN, None, None, None, "ptax_variacao_mensal_pct", None) in table
    assert ("top_managers", None, None, "M1", None, "qtd_fundos", 2) in table
    assert sum(r[0] == "return_distribution" for r in table) == 5


def test_flows_pair_only_successive_months(months):
    # A: in, out, out. B skips February; C's flow is unknown.
    assert _rows(profiles.flow_persistence(months)) == [("FI", 2, 50, 1, 100, 100)]


def test_risk_of_a_fall_and_of_one_month(spark):
    rows = [_month("A", m, "FI", None, r, None, a) for m, r, a in ((MAR, "20", "3"), (JAN, "10", "1"), (FEB, "-50", "2"))]
    rows += [_month("B", JAN, "FI", None, "1", None, "1"), *(_month("C", m, "FI", None, "2", None, "1") for m in (JAN, FEB))]
    found = {r.cnpj_fundo: r for r in profiles.risk_profile(spark.createDataFrame(rows, MONTHS)).collect()}
    assert found["A"].max_drawdown_pct == pytest.approx(-50) and found["A"].information_ratio == pytest.approx(2 * 12**0.5)
    assert found["A"].volatility_pct == pytest.approx((4300 / 3) ** 0.5 * 12**0.5)
    assert tuple(found["B"])[1:] == (1, None, None, 0) and tuple(found["C"])[1:] == (2, 0, None, 0)


def test_returns_that_follow_the_exchange_rate(spark):
    change = {JAN: "1", FEB: "-2", MAR: "4"}
    macro = spark.createDataFrame([(m, Decimal(x)) for m, x in change.items()], "date date, ptax_variacao_mensal_pct decimal(8,4)")
    rows = [_month("A", m, "FI", None, 2 * Decimal(x), None, "1") for m, x in change.items()]
    rows += [_month("B", m, "FI", None, "7", None, "1") for m in change] + [_month("C", JAN, "FI", None, "7", None, "1")]
    found = {r.cnpj_fundo: tuple(r)[1:] for r in profiles.fx_sensitivity(spark.createDataFrame(rows, MONTHS), macro).collect()}
    assert found["A"] == (3, pytest.approx(2), pytest.approx(1)) and found["B"] == (3, 0, None) and found["C"] == (1, None, None)


def test_registry_versions_change_and_return(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4, 5)]
    empty = dict.fromkeys(REGISTRY_COLUMNS)
    # The fund is absent on the second day; the fourth day's first line is overruled by its second.
    listed = [(days[0], 1, "X"), (days[2], 1, "Y"), (days[3], 1, "Z"), (days[3], 2, "Y"), (days[4], 1, "X")]
    rows = [(day, line, *{**empty, "cnpj_fundo": " 1 ", "gestor": manager}.values()) for day, line, manager in listed]
    lines = spark.createDataFrame(rows, "snapshot_date date, line_no long, " + ", ".join(f"{c} string" for c in REGISTRY_COLUMNS))
    versions = registry.registry_history(lines).orderBy("valid_from").select("cnpj_fundo", "gestor", "valid_from", "valid_to")
    assert _rows(versions) == [("1", "X", days[0], days[2]), ("1", "Y", days[2], days[4]), ("1", "X", days[4], None)]
