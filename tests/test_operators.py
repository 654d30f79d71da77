"""Generic operators: dedup, merges, windows and date-range splitting."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fundlake.operators.merges import incremental_replace, insert_if_absent, upsert_scd1
from fundlake.operators.relational import dedup_by_key
from fundlake.operators.timeseries import rolling_compound
from fundlake.plans.series import split_date_ranges


def test_dedup_first_in_order_with_hot_key(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", 5, "w")] + [("hot", i, f"v{i}") for i in range(500, 0, -1)]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = {r.k: r.v for r in dedup_by_key(df, ["k"], ["o"]).collect()}
    assert got == {"a": "y", "b": "w", "hot": "v1"}
    last = {r.k: r.v for r in dedup_by_key(df, ["k"], ["o"], keep="last").collect()}
    assert last["hot"] == "v500"


def test_insert_if_absent_stored_rows_win(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 2, 1), ("b", 3, 1), ("b", 4, 2)], "k string, v int, o int")
    out = insert_if_absent(target, batch, ["k"], ["o"])
    assert sorted(map(tuple, out.collect())) == [("a", 1), ("b", 3)]
    again = insert_if_absent(out, batch, ["k"], ["o"])
    assert sorted(map(tuple, again.collect())) == [("a", 1), ("b", 3)]
    empty = insert_if_absent(out, batch.limit(0), ["k"], ["o"])
    assert empty.count() == 2


def test_upsert_scd1_null_overwrites_and_missing_columns_kept(spark):
    ts0 = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame(
        [("a", 1, "keep-a", ts0, ts0, "src"), ("c", 9, "keep-c", ts0, ts0, "src")],
        "k string, v int, other string, ingested_at timestamp_ntz, updated_at timestamp_ntz, source_url string",
    )
    batch = spark.createDataFrame([("a", None, 1), ("b", 3, 1), ("b", 4, 2)], "k string, v int, line_no int")
    run = F.lit("2025-10-05 00:00:00").cast("timestamp_ntz")
    out = {r.k: r for r in upsert_scd1(target, batch, ["k"], ["line_no"], run, {"source_url": F.lit("new")}).collect()}
    assert out["a"].v is None and out["a"].other == "keep-a"
    assert out["a"].ingested_at == ts0 and out["a"].updated_at == dt.datetime(2025, 10, 5)
    assert out["b"].v == 4 and out["b"].other is None and out["b"].source_url == "new"
    assert out["c"].v == 9 and out["c"].updated_at == ts0


def test_incremental_replace_lookback(spark):
    d = dt.date
    target = spark.createDataFrame([("f", d(2024, 2, 29), 1), ("f", d(2024, 3, 1), 1), ("f", d(2024, 3, 31), 1), ("g", d(2024, 3, 31), 7)], "k string, d date, v int")
    source = spark.createDataFrame([("f", d(2024, 2, 29), 2), ("f", d(2024, 3, 1), 2), ("f", d(2024, 3, 31), 1)], "k string, d date, v int")
    out, _ = incremental_replace(target, source, ["k", "d"], "d", 30)
    got = {(r.k, r.d): r.v for r in out.collect()}
    assert got[("f", d(2024, 3, 1))] == 2 and got[("f", d(2024, 2, 29))] == 1 and got[("g", d(2024, 3, 31))] == 7
    empty_target = target.limit(0)
    out2, _ = incremental_replace(empty_target, source, ["k", "d"], "d", 30)
    assert out2.count() == 3


def test_rolling_compound_rows_and_nulls(spark):
    vals = [Decimal("0.5")] * 12 + [Decimal("-0.2")]
    rows = [("s", dt.date(2020, 1, 1) + dt.timedelta(days=31 * i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "s string, d date, v decimal(6,4)")
    got = [r[0] for r in df.select(rolling_compound("v", "d", 12, ["s"], 4)).orderBy(F.lit(1)).collect()]
    got = [r.x for r in df.select("d", rolling_compound("v", "d", 12, ["s"], 4).alias("x")).orderBy("d").collect()]
    assert got[:11] == [None] * 11 and got[11:] == [Decimal("6.1678"), Decimal("5.4283")]
    with_null = spark.createDataFrame(rows[:5] + [("s", rows[5][1], None)] + rows[6:], "s string, d date, v decimal(6,4)")
    got2 = [r.x for r in with_null.select("d", rolling_compound("v", "d", 12, ["s"], 4).alias("x")).orderBy("d").collect()]
    assert got2[11] is None and got2[12] is None


def test_split_date_ranges_contiguous(spark):
    ranges = spark.createDataFrame(
        [("A", dt.date(2000, 1, 1), dt.date(2026, 4, 23)), ("B", dt.date(2000, 2, 29), dt.date(2020, 1, 1)), ("C", dt.date(2026, 2, 1), dt.date(2026, 1, 1))],
        "series string, start_date date, end_date date",
    )
    w = split_date_ranges(ranges).orderBy("series", "window_start").collect()
    a = [(r.window_start, r.window_end) for r in w if r.series == "A"]
    assert [s for s, _ in a] == [dt.date(2000, 1, 1), dt.date(2009, 1, 2), dt.date(2018, 1, 3)]
    assert a[-1][1] == dt.date(2026, 4, 23)
    b = [(r.window_start, r.window_end) for r in w if r.series == "B"]
    assert b[0] == (dt.date(2000, 2, 29), dt.date(2009, 2, 28)) and b[1][0] == dt.date(2009, 3, 1)
    for (s1, e1), (s2, _) in zip(b, b[1:]):
        assert s2 == e1 + dt.timedelta(days=1)
    assert not [r for r in w if r.series == "C"]
