"""Parquet table sinks.

A refreshed table keeps its rows, or each year of them, in one of two slots below its
folder. New rows go to the slot that readers don't see; then one small file that names the
slots is replaced. So a reader finds the whole old or the whole new table, whenever a write
fails, and a table may be computed from itself. Append-only tables are plain Parquet until
their first refresh. Read both kinds with :func:`read_table`.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fundlake.session import path_exists

_POINTER = "_slots.json"
_WHOLE = "whole"


def _pointer(spark: SparkSession, path: str) -> dict | None:
    """``schema`` and, for each year or the whole table, the slot in use; None for plain Parquet."""
    jvm, file = spark._jvm, f"{path.rstrip('/')}/{_POINTER}"
    if not path_exists(spark, file):
        return None
    p = jvm.org.apache.hadoop.fs.Path(file)
    stream = p.getFileSystem(spark._jsc.hadoopConfiguration()).open(p)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _switch(spark: SparkSession, path: str, schema: StructType, slots: dict[str, str]) -> None:
    """Point readers at ``slots``, in one step."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    target, draft = (jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}") for name in (_POINTER, f"{_POINTER}.draft"))
    stream = target.getFileSystem(conf).create(draft, True)
    stream.write(bytearray(json.dumps({"schema": schema.jsonValue(), "slots": slots}).encode()))
    stream.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, options)


def _other(slot: str | None) -> str:
    return "b" if slot == "a" else "a"


def overwrite_table(df: DataFrame, path: str) -> None:
    """Full refresh of a table; ``df`` may be computed from the table itself."""
    spark = df.sparkSession
    slot = _other((_pointer(spark, path) or {"slots": {}})["slots"].get(_WHOLE))
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/slot={slot}")
    _switch(spark, path, df.schema, {_WHOLE: slot})


def with_year(df: DataFrame, date_col: str, year_col: str = "year") -> DataFrame:
    return df.withColumn(year_col, F.year(date_col))


def write_partitioned(df: DataFrame, path: str, date_col: str, mode: str = "replace", year_col: str = "year") -> None:
    """Write rows partitioned by the year of ``date_col``.

    ``mode="replace"`` overwrites only the year partitions present in ``df``
    (dynamic partition overwrite) and ``"full"`` the whole of a plain table;
    ``"append"`` adds files to any table. Rows are rebalanced by year before the
    write: small years share a task and a large one is split over several.
    """
    spark = df.sparkSession
    out = with_year(df, date_col, year_col) if year_col not in df.columns else df
    pointer = _pointer(spark, path) if mode == "append" else None
    if pointer is not None:
        known = [int(y) for y in pointer["slots"]]
        in_use = _slot_column(year_col, pointer["slots"])
        old = out.filter(F.col(year_col).isin(known)).hint("rebalance", year_col).withColumn("slot", in_use)
        old.write.partitionBy("slot", year_col).mode("append").parquet(path)
        replace_partitions(spark, out.filter(~F.col(year_col).isin(known)), path, date_col, year_col)
        return
    out = out.hint("rebalance", year_col)
    w = out.write.partitionBy(year_col)
    if mode == "append":
        w.mode("append").parquet(path)
    elif mode == "full":
        w.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    else:
        w.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def _slot_column(year_col: str, slots: dict[str, str]):
    """The slot of each row's year, ``a`` where ``slots`` has none."""
    return F.when(F.col(year_col).isin([int(y) for y, slot in slots.items() if slot == "b"]), "b").otherwise("a")


def replace_partitions(
    spark: SparkSession, df: DataFrame, path: str, date_col: str, year_col: str = "year", whole: bool = False, rebalance: bool = True
) -> None:
    """Replace the years that ``df`` holds, all at once; with ``whole``, drop all other years.

    ``df`` may be computed from the table itself. Unless ``whole``, nothing changes
    without rows. Without ``rebalance``, each task of ``df`` writes its rows as they are,
    a file for each year; that saves a shuffle where a join or grouping has just spread them.
    """
    out = df if year_col in df.columns else with_year(df, date_col, year_col)
    out = out.select(*[c for c in out.columns if c != year_col], year_col)
    pointer = _pointer(spark, path)
    if pointer is None and not whole:
        plain = table_or_none(spark, path)
        if plain is not None:  # its other years move along
            # Joined by shuffle, all rows of a year would meet in one task.
            out = plain.join(F.broadcast(out.select(year_col).distinct()), year_col, "left_anti").select(*out.columns).unionByName(out)
    slots = pointer["slots"] if pointer else {}
    seen = Observation()
    hidden = _slot_column(year_col, {year: _other(slot) for year, slot in slots.items()})
    rows = (out.hint("rebalance", year_col) if rebalance else out).observe(
        seen, F.collect_set(year_col).alias("years"), F.count_if(F.col(year_col).isNull()).alias("undated")
    )
    w = rows.withColumn("slot", hidden).write.partitionBy("slot", year_col)
    w.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    if seen.get["undated"]:
        raise ValueError(f"{seen.get['undated']} rows without {date_col}")
    written = {str(year): _other(slots.get(str(year), "b")) for year in seen.get["years"]}
    if written or whole or pointer is None:
        _switch(spark, path, out.schema, written if whole else {**slots, **written})


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table as it is now. It stays readable until the second refresh after this."""
    pointer = _pointer(spark, path)
    if pointer is None:
        return spark.read.parquet(path)
    schema, slots, folder = StructType.fromJson(pointer["schema"]), pointer["slots"], path.rstrip("/")
    if _WHOLE in slots:
        return spark.read.schema(schema).parquet(f"{folder}/slot={slots[_WHOLE]}")
    if not slots:
        return spark.createDataFrame([], schema)
    years = [f"{folder}/slot={slot}/{schema.names[-1]}={year}" for year, slot in slots.items()]
    with_slot = StructType([*schema.fields]).add("slot", StringType())
    return spark.read.schema(with_slot).option("basePath", folder).parquet(*years).select(*schema.names)


def scan_table(
    spark: SparkSession,
    path: str,
    date_col: str | None = None,
    since: dt.date | None = None,
    until: dt.date | None = None,
    year_col: str = "year",
) -> DataFrame:
    """Read a stored table, optionally only a date range of it.

    The range is applied to the year partition column as well as to the
    date, so only the touched year folders are listed and read.
    """
    df = read_table(spark, path)
    if date_col is None:
        return df
    has_year = year_col in df.columns
    if since is not None:
        df = df.filter(F.col(date_col) >= F.lit(since))
        if has_year:
            df = df.filter(F.col(year_col) >= since.year)
    if until is not None:
        df = df.filter(F.col(date_col) <= F.lit(until))
        if has_year:
            df = df.filter(F.col(year_col) <= until.year)
    return df


def table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None if there is none yet or it holds no files."""
    try:
        return read_table(spark, path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
