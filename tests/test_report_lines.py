"""How report lines are grouped: one shuffle, and no sort of what a task reads."""

import datetime as dt

from pyspark.sql import functions as F

from fundlake.plans import report_lines
from fundlake.sinks.tables import read_table, replace_partitions

COLUMNS = ["source_file", "member", "line_no", "cnpj_fundo", "dt_comptc", "vl_quota", "archive_period"]


def _lines(spark):
    # Report lines made up for the test: one landed twice, one corrected in a later archive.
    rows = [
        ("a.zip", "a.csv", 2, "11", "2023-01-02", "1.5", 202301),
        ("a.zip", "a.csv", 2, "11", "2023-01-02", "1.5", 202301),
        ("b.zip", "b.csv", 2, "11", "2023-01-02", "1,7", 202302),
        ("b.zip", "b.csv", 3, "22", "2023-01-02", "2", 202302),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'line_no' else 'int' if c == 'archive_period' else 'string'}" for c in COLUMNS))
    return df.withColumns({c: F.lit("1") for c in ("tp_fundo", "vl_total", "vl_patrim_liq", "captc_dia", "resg_dia", "nr_cotst")})


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_typed_lines_are_not_sorted_before_the_shuffle(spark):
    df = report_lines.parse_measures(_lines(spark))
    assert "Sort" not in _plan(df).rsplit("Exchange hashpartitioning", 1)[1]
    assert df.count() == 3


def test_bronze_lines_are_not_sorted_before_the_shuffle(spark):
    df = report_lines.bronze_reports(_lines(spark), F.localtimestamp())
    assert "Sort" not in _plan(df).rsplit("Exchange hashpartitioning", 1)[1]
    assert {(r.cnpj_fundo, str(r.vl_quota), r.source_url) for r in df.collect()} == {("11", "1.50000000", "a.zip"), ("22", "2.00000000", "b.zip")}


def test_duplicate_audit_shuffles_each_line_once(spark):
    df = report_lines.duplicate_report_audit(_lines(spark))
    assert "Expand" not in _plan(df) and _plan(df).count("Exchange") == 1
    assert [tuple(r) for r in df.collect()] == [("11", dt.date(2023, 1, 2), 2, 2, "a.zip", "b.zip")]


def test_published_lines_are_shuffled_once_and_as_lines(spark):
    listing = spark.createDataFrame([("inf_diario_fi_202301.zip", ["a.csv", "b.csv"])], "path string, members array<string>")
    lines = _lines(spark).drop("archive_period").withColumns({"source_file": F.lit("inf_diario_fi_202301.zip"), "id_subclasse": F.lit(None).cast("string")})
    days = report_lines.published_days(lines, listing, listing.select(F.col("path").alias("archive_path")), ["vl_quota"])
    plan = _plan(days)
    assert plan.count("Exchange hashpartitioning(cnpj_fundo") == 1
    assert "Aggregate" not in plan.rsplit("Exchange hashpartitioning(cnpj_fundo", 1)[1].split("BroadcastExchange")[0]
    assert [(r.cnpj_fundo, str(r.kept.vl_quota), str(r.latest.vl_quota)) for r in days.collect()] == [("11", "1.50000000", "1.70000000")]


def test_years_can_be_replaced_without_a_shuffle(spark, tmp_path):
    path = str(tmp_path / "days")
    days = spark.range(800).select("id", F.date_add(F.lit(dt.date(2022, 1, 1)), F.col("id").cast("int")).alias("day"))
    replace_partitions(spark, days, path, "day", whole=True, rebalance=False)
    replace_partitions(spark, days.filter("year(day) = 2023").withColumn("id", -F.col("id")), path, "day", rebalance=False)
    stored = read_table(spark, path)
    assert stored.count() == 800 and stored.filter("id < 0").count() == 365
