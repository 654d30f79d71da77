"""Stored tables: uneven years, first loads, quiet days, damaged archives."""

import datetime as dt
import zipfile

import pytest
from pyspark.sql import functions as F

from fundlake.functions.parsing import parse_int
from fundlake.jobs.ingest import refresh_informe
from fundlake.sinks.tables import overwrite_table, read_table, replace_partitions, table_or_none, write_partitioned


def _days(spark, n, start="2024-01-01"):
    return spark.range(n).select(F.col("id").cast("string").alias("cnpj_fundo"), F.expr(f"date '{start}' + cast(id % 300 as int)").alias("dt_comptc"), F.rand(1).alias("v"))


def test_a_large_year_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        write_partitioned(_days(spark, 200_000), str(tmp_path / "t"), "dt_comptc", mode="full")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "t" / "year=2024").glob("*.parquet"))) > 1


def test_refresh_of_missing_empty_and_quiet_targets(spark, tmp_path):
    path, rows = str(tmp_path / "t"), _days(spark, 50)
    assert table_or_none(spark, path) is None
    refresh_informe(spark, path, rows)
    assert read_table(spark, path).count() == 50
    refresh_informe(spark, path, rows.filter("false"))
    replace_partitions(spark, rows.filter("false"), path, "dt_comptc")
    assert read_table(spark, path).count() == 50
    empty = str(tmp_path / "e")
    write_partitioned(rows.filter("false"), empty, "dt_comptc", mode="full")
    refresh_informe(spark, empty, rows)
    assert read_table(spark, empty).agg(F.max("dt_comptc")).first()[0] == dt.date(2024, 2, 19)


def test_a_refresh_stores_rows_where_they_are_read(spark, tmp_path):
    path = str(tmp_path / "t")
    refresh_informe(spark, path, _days(spark, 4000).coalesce(3))
    stored = read_table(spark, path)
    assert stored.count() == 4000 and len(stored.inputFiles()) == 3


def test_a_failed_refresh_keeps_the_table(spark, tmp_path):
    path, rows = str(tmp_path / "t"), _days(spark, 20)
    overwrite_table(rows, path)
    with pytest.raises(Exception, match="made up"):
        overwrite_table(rows.withColumn("v", F.raise_error(F.lit("failure made up for the test")).cast("double")), path)
    assert read_table(spark, path).count() == 20
    overwrite_table(read_table(spark, path).filter("cnpj_fundo < '2'"), path)
    assert read_table(spark, path).count() == 12


def test_a_second_refresh_rewrites_only_its_years(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = _days(spark, 300, "2023-01-01").unionByName(_days(spark, 300))
    refresh_informe(spark, path, rows)

    def files():
        return {r.f for r in read_table(spark, path).filter("year = 2023").select(F.input_file_name().alias("f")).distinct().collect()}

    before = files()
    refresh_informe(spark, path, rows.withColumn("v", F.lit(7.0)))
    assert files() == before
    assert read_table(spark, path).filter("v = 7").agg(F.min("dt_comptc")).first()[0] == dt.date(2024, 9, 26)


def test_counts_are_truncated_at_any_length(spark):
    row = spark.createDataFrame([("0.9999999999999999", "-3.99999999999999", "12")], "a string, b string, c string")
    assert tuple(row.select(*(parse_int(c) for c in "abc")).first()) == (0, -3, 12)
