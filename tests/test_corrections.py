"""Later corrections of reports in the stored fund tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlake.jobs import corrections, reports
from fundlake.plans import report_lines

LINE = "source_file string, member string, line_no long, cnpj_fundo string, id_subclasse string, dt_comptc string, tp_fundo string, vl_total string, vl_quota string, vl_patrim_liq string, captc_dia string, resg_dia string, nr_cotst string"
JAN, FEB = (f"landing/cvm/inf_diario_fi_2024{m}.zip" for m in ("01", "02"))


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_latest_values_come_from_later_lines_of_the_same_subclass(spark):
    # Report lines made up for the test.
    def line(file, member, no, fund, subclass, price, holders="5", day="2024-01-02"):
        return file, member, no, fund, subclass, day, "FI", "1", price, "1", "1", "0", holders

    lines = [
        line(JAN, "a.csv", 1, "A", None, "10"),
        line(JAN, "a.csv", 2, "A", "S1", "99"),  # another subclass, later in the file
        line(JAN, "fix.CSV", 1, "A", "", "11", holders=None),  # a correction without holders
        line(FEB, "b.csv", 9, "A", "S1", "98"),
        line(JAN, "a.csv", 3, "B", "S2", "20"),
        line(FEB, "b.csv", 1, "B", "S2", "21"),
        line(FEB, "b.csv", 2, "B", "S2", "junk", holders="7"),
        line(JAN, "fix.CSV", 2, "C", None, "30"),  # only in a restatement member: no fund-day of bronze
        line(JAN, "a.csv", 4, "D", None, None, holders=None),
        line(JAN, "notes.txt", 1, "D", None, "40"),
        line(FEB, "b.csv", 3, "D", None, "41", day="2024-02-30"),
    ]
    listing = spark.createDataFrame(
        [(JAN, 1, dt.datetime(2024, 2, 1), ["notes.txt", "a.csv", "fix.CSV"]), (FEB, 1, dt.datetime(2024, 3, 1), ["b.csv"])],
        "path string, length long, modified timestamp_ntz, members array<string>",
    )
    archives = spark.createDataFrame([(JAN,), (FEB,)], "archive_path string")
    days = report_lines.published_days(spark.createDataFrame(lines, LINE), listing, archives, corrections.CORRECTED)

    def values(which):
        return {r.cnpj_fundo: (r.q and int(r.q), r.n) for r in days.select("cnpj_fundo", F.col(f"{which}.vl_quota").alias("q"), F.col(f"{which}.nr_cotst").alias("n")).collect()}

    assert values("kept") == {"A": (10, 5), "B": (20, 5), "D": (None, None)}
    assert values("latest") == {"A": (11, 5), "B": (21, 7), "D": (None, None)}
