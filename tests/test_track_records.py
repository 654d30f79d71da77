"""Track records on a few worked rows."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from fundlake.plans import track_records as T

day = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _informe(spark, *rows):
    """Fund, date, price, assets, net flow, type; what is left out is null."""
    schema = "cnpj_fundo string, dt_comptc date, vl_quota decimal(22,8), vl_patrim_liq decimal(22,6), captacao_liquida decimal(23,6), tp_fundo string"
    number = lambda x: None if x is None else D(str(x))
    full = [(*r, *[None] * (6 - len(r))) for r in rows]
    return spark.createDataFrame([(r[0], r[1], number(r[2]), number(r[3]), number(r[4]), r[5]) for r in full], schema)


def test_months_take_the_entry_in_force(spark):
    fm = spark.createDataFrame(
        [("a", day(2020, m, 1), D(m), D(1), 9, D(0), "today") for m in (1, 2, 3)] + [("b", day(2020, 1, 1), None, None, 1, None, None)],
        "cnpj_fundo string, ano_mes date, rentabilidade_mes_pct decimal(20,6), vl_patrim_liq_medio decimal(22,6), meses_com_dados int, alpha_selic decimal(20,6), gestor string",
    )
    history = spark.createDataFrame(
        [("a", "on", "x", D(1), "adm", "first", day(2020, 2, 10), day(2020, 3, 31)), ("a", "off", None, D(2), "adm", None, day(2020, 3, 31), None)],
        "cnpj_fundo string, sit string, classe string, taxa_adm decimal(10,4), admin string, gestor string, valid_from date, valid_to date",
    )
    found = T.months_as_registered(fm, history).select("cnpj_fundo", "ano_mes", "sit", "classe", "gestor", "gestor_atual")
    assert _rows(found) == [
        ("a", day(2020, 1, 1), "on", "x", "first", "today"),
        ("a", day(2020, 2, 1), "on", "x", "first", "today"),
        ("a", day(2020, 3, 1), "off", None, None, "today"),
        ("b", day(2020, 1, 1), None, None, None, None),
    ]


def test_market_share_ignores_spelling_and_shares_ranks(spark):
    month = day(2024, 1, 1)
    rows = [(month, " Alfa  Gestora", D(30), 6), (month, "ALFA GESTORA\t", D(10), 9), (month, "beta", D(40), 6), (month, None, D(10), 6), (month, " ", None, 6), (month, "young", D(99), 5), (day(2024, 2, 1), "beta", None, 6)]
    months = spark.createDataFrame(rows, "ano_mes date, gestor string, vl_patrim_liq_medio decimal(22,6), meses_com_dados int")
    assert _rows(T.manager_market_share(months)) == sorted([
        (month, "ALFA GESTORA", 2, D("40.000000"), 1, D("44.4444"), D("88.8889")),
        (month, "BETA", 1, D("40.000000"), 1, D("44.4444"), D("88.8889")),
        (month, "Não informado", 2, D("10.000000"), 3, D("11.1111"), D("100.0000")),
        (day(2024, 2, 1), "BETA", 1, D("0.000000"), 1, None, None),
    ], key=repr)


def test_trailing_returns_compound_the_rate_over_the_same_days(spark):
    informe = _informe(spark, ("a", day(2025, 12, 30), 121), ("a", day(2025, 12, 31), 0), ("a", day(2025, 11, 27), 100), ("a", day(2025, 11, 28), 110), ("gone", day(2025, 11, 28), 5))
    rates = [(day(2025, 11, 27), D(50)), (day(2025, 11, 28), D(1)), (day(2025, 12, 29), D(2)), (day(2025, 12, 30), D(50))]
    selic = spark.createDataFrame(rates, "date date, taxa_diaria decimal(10,6)")
    one, three = _rows(T.trailing_returns(informe, selic, day(2025, 12, 1), (1, 3)))
    assert one[:4] == ("a", 1, day(2025, 11, 28), day(2025, 12, 30))
    assert one[4:] == pytest.approx((10, 3.02, 6.98))
    assert three == ("a", 3, None, day(2025, 12, 30), None, None, None)
    assert T.trailing_returns(informe, selic.limit(0), day(2025, 12, 1), (1,)).first().selic_pct == 0


def test_persistence_keeps_vanished_funds(spark):
    prices = {"a": (1, 5, 6), "b": (1, 4, 9), "c": (1, 3, 3), "d": (1, 2), "e": (1, 2, 2)}
    rows = [(f, day(2020 + i, 6, 1), p, None, None, "FI" if i else None) for f, ps in prices.items() for i, p in enumerate(ps)]
    found = _rows(T.performance_persistence(_informe(spark, *rows)))
    # 2021: a, b, c, then d and e as equals; 2022: b, a, then c and e as equals.
    assert found == [(2021, 1, 1, 1, D("50.00")), (2021, 1, 2, 1, D("50.00")), (2021, 2, 3, 1, D("100.00")), (2021, 3, 0, 1, D("50.00")), (2021, 3, 3, 1, D("50.00"))]


def test_redemption_stress_takes_the_worst_days(spark):
    start = day(2024, 1, 1)
    flows = {0: (100, None), 1: (None, -10), 11: (80, -15), 31: (60, -20), 60: (0, 5), 61: (9, -5)}
    rows = [("a", start + dt.timedelta(d), 1, *v) for d, v in flows.items()]
    found = _rows(T.redemption_stress(_informe(spark, *rows, ("b", start, 1, 5, -5), ("c", start, 1, 5, None), ("c", day(2024, 2, 1), 1, 5, 1))))
    # Day 11 opens a window with days 11 and 31: 35 of 100.
    assert found == [("a", day(2024, 1, 12), D("100.000000"), D("35.000000"), D("35.0000")), ("c", day(2024, 2, 1), D("5.000000"), D("-1.000000"), D("-20.0000"))]


def test_gaps_equal_a_plain_count(spark):
    start = day(2024, 1, 1)
    days = {f"f{f}": [d for d in range(40) if (f * 7 + d * d) % (3 + f % 4) and not 10 <= d < 15] for f in range(25)}
    days["late"] = [12, 30]  # alone in days whose archive is missing
    rows = [(f, start + dt.timedelta(d), 1) for f, ds in days.items() for d in ds]
    market = [d for d in range(40) if (n := sum(d in ds for ds in days.values())) and 10 * n >= sum(ds[0] <= d <= ds[-1] for ds in days.values())]
    expected = [(f, start + dt.timedelta(a), start + dt.timedelta(b), missed) for f, ds in days.items() for a, b in zip(ds, ds[1:]) if (missed := sum(a < d < b for d in market))]
    assert 12 not in market and _rows(T.report_gaps(_informe(spark, *rows))) == sorted(expected, key=repr)


def test_asset_growth_equals_a_plain_sum_over_funds(spark):
    rng = random.Random(5)
    month = lambda m: day(2023 + m // 12, m % 12 + 1, 1)
    rows, funds = [], {}
    for f in range(30):
        for m in sorted(rng.sample(range(16), rng.randint(1, 8))):
            for d in sorted(rng.sample(range(28), 2)):
                row = (f"f{f}", month(m) + dt.timedelta(d), 1, rng.choice([None, rng.randint(1, 99)]), rng.choice([None, rng.randint(-9, 9)]), rng.choice([None, "FI", "FIC"]) if f % 5 else None)
                rows.append(row)
                funds.setdefault(f, []).append((m, *row[3:]))
    rows += [("empty", day(2020, 1, 1), 1, None, 5, "FI"), ("lone", day(2023, 1, 5), 1, 7, 1, "FAPI"), ("late", day(2023, 5, 5), 1, 8, 1, "FAPI")]
    funds |= {"lone": [(0, 7, 1, "FAPI")], "late": [(4, 8, 1, "FAPI")]}
    cells = {}
    for seen in funds.values():
        known = [m for m, a, _, _ in seen if a is not None]
        kind = next((k for *_, k in reversed(seen) if k), None)
        for m in range(known[0], known[-1] + 2) if known else ():
            at = lambda end: next((a for n, a, _, _ in reversed(seen) if n <= end and a is not None), 0)
            cell = cells.setdefault(kind, {}).setdefault(m, [0, 0, 0, 0, False])
            if m > known[-1]:
                cell[1] += at(m)
                continue
            cell[3], cell[4] = cell[3] + at(m), True
            if m == known[0]:
                cell[0] += at(m)
            else:
                cell[2] += sum(x or 0 for n, _, x, _ in seen if n == m)
    expected = []
    for kind, by_month in cells.items():
        opening, living = 0, [m for m, c in by_month.items() if c[4]]
        for m in range(min(living), max(living) + 1):
            new, closed, flow, closing, _ = by_month.get(m, [0] * 5)
            expected.append((kind, month(m), opening, new, closed, flow, closing - opening - new + closed - flow, closing))
            opening = closing
    found = {r[:2]: r[2:] for r in map(tuple, T.asset_growth(_informe(spark, *rows)).collect())}
    assert found == {r[:2]: r[2:] for r in expected} and ("FAPI", month(2)) in found
