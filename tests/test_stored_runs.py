"""Runs on stored tables: failed writes, months added later, late and damaged archives, streams."""

import datetime as dt
import os
import zipfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from fundlake.sinks import tables
from fundlake.sinks.tables import overwrite_table, read_table, replace_partitions, write_partitioned

HEADER = "TP_FUNDO;CNPJ_FUNDO;DT_COMPTC;VL_TOTAL;VL_QUOTA;VL_PATRIM_LIQ;CAPTC_DIA;RESG_DIA;NR_COTST"


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def _years(spark, *years, value=0):
    return spark.createDataFrame([(y, dt.date(y, 5, d), value) for y in years for d in (1, 2)], "k long, day date, v long")


def test_a_broken_switch_leaves_the_old_table(spark, tmp_path, monkeypatch):
    whole, yearly = f"file://{tmp_path}/whole", str(tmp_path / "yearly")
    overwrite_table(_years(spark, 2023), whole)
    replace_partitions(spark, _years(spark, 2023, 2024), yearly, "day", whole=True)
    before = _rows(read_table(spark, whole)), _rows(read_table(spark, yearly))

    def broken(*_):
        raise OSError("failure made up for the test")

    with monkeypatch.context() as m:
        m.setattr(tables, "_switch", broken)
        for write in (
            lambda: overwrite_table(_years(spark, 2025, value=1), whole),
            lambda: replace_partitions(spark, _years(spark, 2024, 2025, value=1), yearly, "day"),
        ):
            with pytest.raises(OSError):
                write()
    assert (_rows(read_table(spark, whole)), _rows(read_table(spark, yearly))) == before
    # The next refresh succeeds, and readers of the old table can finish.
    old = read_table(spark, yearly)
    replace_partitions(spark, _years(spark, 2024, 2025, value=2), yearly, "day")
    assert _rows(old) == before[1]
    assert _rows(read_table(spark, yearly), "k", "v") == [(2023, 0)] * 2 + [(2024, 2)] * 2 + [(2025, 2)] * 2


def test_yearly_tables_grow_shrink_and_reject_undated_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    write_partitioned(_years(spark, 2022, 2023), path, "day", mode="append")
    replace_partitions(spark, read_table(spark, path).filter("year = 2023").drop("year").withColumn("v", F.lit(1).cast("long")), path, "day")
    write_partitioned(_years(spark, 2023, 2024, value=5), path, "day", mode="append")
    assert _rows(read_table(spark, path), "k", "v") == [(2022, 0)] * 2 + [(2023, 1)] * 2 + [(2023, 5)] * 2 + [(2024, 5)] * 2
    replace_partitions(spark, _years(spark, 2024), path, "day", whole=True)
    write_partitioned(_years(spark, 2022, value=7), path, "day", mode="append")
    assert _rows(read_table(spark, path), "k", "v") == [(2022, 7)] * 2 + [(2024, 0)] * 2
    with pytest.raises(ValueError, match="without day"):
        replace_partitions(spark, _years(spark, 2024).withColumn("day", F.lit(None).cast("date")), path, "day")
    assert read_table(spark, path).count() == 4
    replace_partitions(spark, _years(spark, 2024).filter("false"), path, "day", whole=True)
    assert read_table(spark, path).columns == ["k", "day", "v", "year"] and read_table(spark, path).count() == 0


def _bronze(spark, rows):
    columns = "cnpj_fundo string, dt_comptc date, tp_fundo string, vl_total decimal(22,6), vl_quota decimal(22,8), vl_patrim_liq decimal(22,6), captc_dia decimal(22,6), resg_dia decimal(22,6), nr_cotst int"
    one = Decimal(1)
    return spark.createDataFrame([(f, d, "FI", one, q and Decimal(q), one, one, one, 5) for f, d, q in rows], columns)


def _macro(spark, layout):
    months = [(dt.date(y, m, 1), Decimal(12), Decimal(4)) for y in (2023, 2024, 2025) for m in range(1, 13)]
    overwrite_table(spark.createDataFrame(months, "date date, taxa_anual decimal(8,4), acumulado_12m decimal(8,4)"), layout.table("gold", "macro_mensal"))
    overwrite_table(spark.createDataFrame([("A", "G")], "cnpj_fundo string, gestor string"), layout.table("silver", "fundos"))


def _archive(root, month, lines):
    path = os.path.join(root, "landing/cvm", f"inf_diario_fi_{month}.zip")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.csv", "\n".join([HEADER, *lines]))
