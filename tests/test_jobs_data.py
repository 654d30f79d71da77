"""Jobs over the smallest landed tables: expected-result SQL and equality laws."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fundlake.jobs import ingest, quality, reports
from fundlake.plans import dashboards as D
from fundlake.plans import sql

TABLES = ["fund_daily_reports", "registry_snapshots", "archive_listing", "series_observations", "series_catalog"]


def _duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(root, t)}.parquet'")
    return con


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize(
    "name,job",
    [
        ("reject_counts", ingest.reject_counts),
        ("check_unique", quality.check_unique),
        ("select_archives", ingest.select_archives),
        ("eligible_fund_count", reports.eligible_fund_count),
    ],
)
def test_matches_expected_sql(spark, small_root, name, job):
    df = job(spark, small_root)
    want = sorted(tuple(r) for r in _duck(small_root).execute(sql.load(name)).fetchall())
    assert _rows(df) == want


def test_incremental_equals_full_refresh(spark, small_root):
    inc = ingest.informe_diario_incremental(spark, small_root).drop("transformed_at")
    full = reports.build_informe_diario(spark, small_root).drop("transformed_at")
    assert _rows(inc) == _rows(full, inc.columns)


def test_insert_if_absent_equals_single_backfill(spark, small_root):
    out = ingest.insert_if_absent(spark, small_root)
    bronze = reports.build_informe_diario(spark, small_root)
    assert out.count() == bronze.count()
    assert out.groupBy("cnpj_fundo", "dt_comptc").count().filter("count > 1").count() == 0


def test_write_partitioned_replaces_only_2025(spark, small_root):
    stored = ingest.write_partitioned(spark, small_root)
    base = reports.build_informe_diario(spark, small_root).select("cnpj_fundo", "dt_comptc", "vl_quota")
    j = stored.join(base.withColumnRenamed("vl_quota", "q0"), ["cnpj_fundo", "dt_comptc"])
    bad = j.filter(
        ((F.col("year") == 2025) & (F.col("vl_quota") != F.col("q0") * 2))
        | ((F.col("year") < 2025) & ~F.col("vl_quota").eqNullSafe(F.col("q0")))
    )
    assert bad.count() == 0 and stored.count() == base.count()


def test_scan_range_equals_filter(spark, small_root):
    got = ingest.scan_reports_range(spark, small_root)
    lo, hi = dt.date(2023, 3, 15), dt.date(2024, 2, 10)
    assert got.filter(~F.col("dt_comptc").between(lo, hi)).count() == 0
    want = reports.build_informe_diario(spark, small_root).filter(F.col("dt_comptc").between(lo, hi)).count()
    assert got.count() == want


def test_quality_report_has_every_rule(spark, small_root):
    q = quality.quality_report(spark, small_root).collect()
    assert len(q) == 50
    assert {r.status for r in q} <= {"pass", "warn", "error"}
    rel = [r for r in q if r.test == "relationships"]
    assert all(r.status in ("pass", "warn") for r in rel)


def test_approx_distinct_exact_for_small_months(spark, small_root):
    approx = {r.ano_mes: r.approx_funds for r in reports.approx_distinct_funds_by_month(spark, small_root).collect()}
    inf = reports.build_informe_diario(spark, small_root)
    exact = {
        r.m: r.n
        for r in inf.groupBy(F.trunc("dt_comptc", "month").alias("m")).agg(F.count_distinct("cnpj_fundo").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for m, n in exact.items():
        if n < 100:
            assert approx[m] == n
        else:
            assert abs(approx[m] - n) <= 0.05 * n


def test_cards_from_stored_gold_equal_rebuilt_ones(spark, small_root):
    cards = reports.dashboards_from_stored_gold(spark, small_root).cache()
    for name in ("top_managers", "market_vs_selic"):
        rebuilt = D.card_measures({name: getattr(reports, name)(spark, small_root)})
        assert sorted(map(repr, cards.filter(F.col("card") == name).collect())) == sorted(map(repr, rebuilt.collect()))


def test_approx_quantiles_within_rank_tolerance(spark, small_root):
    got = {r.tp_fundo: r for r in reports.approx_return_quantiles(spark, small_root).collect()}
    fd = reports.build_fundo_diario(spark, small_root).filter(F.col("rentabilidade_diaria_pct").isNotNull())
    values = {}
    for r in fd.select("tp_fundo", F.col("rentabilidade_diaria_pct").cast("double").alias("v")).collect():
        values.setdefault(r.tp_fundo, []).append(r.v)
    assert set(got) == set(values)
    for tp, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[tp].n_rows == n
        for q, col in [(0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = getattr(got[tp], col)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, f"{tp} {col} is not a value of the group"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
