"""Scalar parsing and exact decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlake.functions import (
    annualize_rate,
    div_round,
    excess_return,
    exact_mean,
    parse_br_date,
    parse_date,
    parse_decimal,
    parse_int,
    pct_change,
    safe_return,
    strip_key,
)


def one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_decimal_lenient(spark):
    vals = ["1,5", "1e3", "1.234,56", "inf", "NaN", "N/D", "12.5.3", " 7 ", "\t8\xa0", "", None, "-", "#REF!", "1.5d"]
    got = one(spark, vals, parse_decimal("s", 22, 6))
    want = [Decimal("1.5"), Decimal("1000"), None, None, None, None, None, Decimal(7), Decimal(8), None, None, None, None, None]
    assert got == want


def test_parse_decimal_rounds_half_up_and_overflow(spark):
    got = one(spark, ["0.0000005", "-0.0000005", "12345678901234567.5", "1e16"], parse_decimal("s", 22, 6))
    assert got == [Decimal("0.000001"), Decimal("-0.000001"), None, None]


def test_parse_int_truncates(spark):
    got = one(spark, ["-3.9", "1000.0", "123.0", "1,5", "inf", "1e3", None, "x"], parse_int("s"))
    assert got == [-3, 1000, 123, None, None, 1000, None, None]


def test_parse_date_strict(spark):
    vals = ["2024-01-05", "2023-02-30", "31/12/2023", "20240105", "N/D", "2024-1-5", " 2024-01-05", None]
    got = one(spark, vals, parse_date("s"))
    assert [str(d) if d else None for d in got] == ["2024-01-05"] + [None] * 7


def test_parse_br_date(spark):
    got = one(spark, ["05/01/2024", "30/02/2023", "2024-01-05"], parse_br_date("s"))
    assert [str(d) if d else None for d in got] == ["2024-01-05", None, None]


def test_strip_key_any_whitespace(spark):
    # Keys made up for the test, with tab, no-break space, CR and ideographic space.
    vals = [" 11.222.333/0001-44\t", "\xa0x\r", "  ", None, " y　", "a b"]
    assert one(spark, vals, strip_key("s")) == ["11.222.333/0001-44", "x", None, None, "y", "a b"]


def test_annualize_rate_worked_figures(spark):
    got = one(spark, [Decimal("0.054266"), Decimal("0.0435"), Decimal("0")], annualize_rate("s"), "s decimal(10,6)")
    assert got == [Decimal("14.6499"), Decimal("11.5827"), Decimal("0.0000")]


def test_pct_change_and_safe_return(spark):
    df = spark.createDataFrame([(Decimal("5.1"), Decimal("5.0")), (Decimal("5.049"), Decimal("5.1"))], "n decimal(10,4), o decimal(10,4)")
    assert [r[0] for r in df.select(pct_change("n", "o", 4, 4)).collect()] == [Decimal("2.0000"), Decimal("-1.0000")]
    df = spark.createDataFrame(
        [(Decimal("10.1"), Decimal("10")), (Decimal("10.2"), Decimal("10.1")), (Decimal("0"), Decimal("10.2")), (Decimal("5"), Decimal("0")), (Decimal("5"), None)],
        "n decimal(22,8), o decimal(22,8)",
    )
    got = [r[0] for r in df.select(safe_return("n", "o")).collect()]
    assert got == [Decimal("1.000000"), Decimal("0.990099"), Decimal("-100.000000"), None, None]


def test_pct_change_zero_predecessor_raises(spark):
    df = spark.createDataFrame([(Decimal("1"), Decimal("0"))], "n decimal(10,4), o decimal(10,4)")
    with pytest.raises(Exception):
        df.select(pct_change("n", "o", 4, 4)).collect()


def test_excess_return_worked_figures(spark):
    df = spark.createDataFrame([(Decimal("2"), Decimal("14.6499"), Decimal("4.1428"))], "r decimal(20,6), s decimal(8,4), i decimal(8,4)")
    r = df.select(excess_return("r", "s"), excess_return("r", "i")).first()
    assert (r[0], r[1]) == (Decimal("0.779175"), Decimal("1.654767"))


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=-(10**14), max_value=10**14),
            st.integers(min_value=1, max_value=10**14),
        ),
        min_size=1,
        max_size=30,
    ),
    st.sampled_from([0, 1, 2, 4, 6, 8]),
)
def test_div_round_is_exact(spark, pairs, scale):
    rows = [(Decimal(a) / 10**8, Decimal(b) / 10**8 * (1 if i % 2 else -1)) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "a decimal(22,8), b decimal(22,8)")
    got = [r[0] for r in df.select(div_round("a", "b", scale, 8)).collect()]
    q = Decimal(1).scaleb(-scale)
    want = [(a / b).quantize(q, ROUND_HALF_UP) for a, b in rows]
    assert got == want


def test_exact_mean_single_rounding(spark):
    df = spark.createDataFrame([(Decimal("1.00005"),), (Decimal("1.00004"),), (Decimal("1.00006"),), (None,)], "v decimal(22,6)")
    r = df.agg(exact_mean("v", 4, 6), exact_mean("v", 6, 6)).first()
    assert (r[0], r[1]) == (Decimal("1.0001"), Decimal("1.000050"))
    empty = df.filter(F.col("v").isNull()).agg(exact_mean("v", 4, 6)).first()[0]
    assert empty is None
