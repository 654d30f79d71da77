"""Fund registry: header mapping, snapshot validation, typing and the keyed
current-state (SCD type 1) registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType

from fundlake.functions.text import NULL_TOKENS, WHITESPACE
from fundlake.operators.merges import upsert_scd1
from fundlake.schemas import (
    FUNDOS_COLUMNS,
    REGISTRY_COLUMNS,
    REGISTRY_DATE_COLUMNS,
    REGISTRY_DECIMAL_COLUMNS,
    REGISTRY_SOURCE,
)


def _q(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


_TOKENS_SQL = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def _blank_to_null_sql(c: str) -> str:
    return f"CASE WHEN {_q(c)} IN ({_TOKENS_SQL}) THEN NULL ELSE {_q(c)} END"


def _typed_sql(c: str) -> str:
    if c in REGISTRY_DATE_COLUMNS:
        return f"CASE WHEN length({_q(c)}) = 10 THEN try_to_date({_q(c)}, 'yyyy-MM-dd') END"
    if c in REGISTRY_DECIMAL_COLUMNS:
        p, sc = REGISTRY_DECIMAL_COLUMNS[c]
        return f"try_cast({_q(c)} AS DECIMAL({p},{sc}))"
    return _q(c)


def map_registry_columns(df: DataFrame, keep: tuple[str, ...] = ("source_file", "line_ordinal")) -> DataFrame:
    """Upper-case registry headers to their lower-case names.

    Unknown columns are dropped; a known column missing from the input stays
    missing; exact blank tokens become NULL (no trimming, case kept).
    """
    by_upper = {c.upper(): c for c in df.columns}
    exprs = [_q(c) for c in keep if c in df.columns]
    for name in REGISTRY_COLUMNS:
        src = by_upper.get(name.upper())
        if src is not None:
            exprs.append(f"{_blank_to_null_sql(src)} AS {_q(name)}")
    return df.selectExpr(*exprs)


def clean_snapshot_rows(lines: DataFrame) -> DataFrame:
    """Stripped keys, blank keys dropped, blank tokens NULL in every column."""
    present = [c for c in REGISTRY_COLUMNS if c in lines.columns]
    others = [_q(c) for c in lines.columns if c not in present]
    exprs = []
    for c in present:
        e = _blank_to_null_sql(c)
        if c == "cnpj_fundo":
            ws = WHITESPACE.replace("\\", "\\\\").replace("'", "\\'")
            e = f"nullif(btrim({e}, '{ws}'), '')"
        exprs.append(f"{e} AS {_q(c)}")
    return lines.selectExpr(*others, *exprs).filter(F.col("cnpj_fundo").isNotNull())


def bad_value_count(rows: DataFrame) -> Column:
    """Per row: how many present values fail their date or number type."""
    checks = [
        f"CASE WHEN {_q(c)} IS NOT NULL AND ({_typed_sql(c)}) IS NULL THEN 1 ELSE 0 END"
        for c in (*REGISTRY_DATE_COLUMNS, *REGISTRY_DECIMAL_COLUMNS)
        if c in rows.columns
    ]
    return F.expr(" + ".join(checks))


def snapshot_status(rows: DataFrame, batch_col: str = "snapshot_date") -> DataFrame:
    """One row per snapshot: its rows, bad values and whether it is rejected.

    A snapshot with any unparseable date or number is rejected whole, so a
    half-applied registry never exists.
    """
    return rows.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(bad_value_count(rows)).alias("bad_values"),
    ).withColumn("rejected", F.col("bad_values") > 0)


def type_registry(rows: DataFrame) -> DataFrame:
    keep = [_q(c) for c in rows.columns if c not in REGISTRY_COLUMNS]
    typed = [f"{_typed_sql(c)} AS {_q(c)}" for c in REGISTRY_COLUMNS if c in rows.columns]
    return rows.selectExpr(*keep, *typed)


def apply_snapshots(
    typed: DataFrame,
    target: DataFrame | None = None,
    batch_col: str = "snapshot_date",
    order_col: str = "line_no",
) -> DataFrame:
    """Apply full snapshots in date order as keyed overwrites, in one pass.

    Each snapshot carries every column, so applying them one after another
    leaves, per key, the row of the latest snapshot holding it (the highest
    line within it), first loaded at the earliest such snapshot and updated
    at the latest. That is one aggregation per key instead of a sequential
    loop; keys absent from all snapshots keep their stored rows.
    """
    payload = [c for c in REGISTRY_COLUMNS if c != "cnpj_fundo"]
    agg = typed.groupBy("cnpj_fundo").agg(
        F.max(F.struct(batch_col, order_col, *payload)).alias("last"),
        F.min(batch_col).alias("first_seen"),
    )
    batch = agg.select(
        "cnpj_fundo",
        *[F.col(f"last.{c}").alias(c) for c in payload],
        F.col("first_seen").cast(TimestampNTZType()).alias("ingested_at"),
        F.col(f"last.{batch_col}").cast(TimestampNTZType()).alias("updated_at"),
        F.lit(REGISTRY_SOURCE).alias("source_url"),
    )
    if target is None:
        return batch
    # Stored keys keep their first load time; every other column comes from
    # the snapshots when the key appears in any of them.
    t = target.withColumn("__t", F.lit(True))
    b = batch.withColumn("__b", F.lit(True))
    j = t.alias("t").join(b.alias("b"), "cnpj_fundo", "full_outer")
    in_b = F.col("__b").isNotNull()
    cols = [F.col("cnpj_fundo")]
    for c in payload + ["updated_at", "source_url"]:
        cols.append(F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    cols.append(F.coalesce(F.col("t.ingested_at"), F.col("b.ingested_at")).alias("ingested_at"))
    return j.select(*cols).select(*REGISTRY_COLUMNS, "ingested_at", "updated_at", "source_url")


def upsert_registry_batch(target: DataFrame, batch: DataFrame, run_ts: Column, order_col: str = "line_no") -> DataFrame:
    """Keyed overwrite of the registry by a (possibly partial) batch."""
    return upsert_scd1(target, batch, ["cnpj_fundo"], [order_col], run_ts, {"source_url": F.lit(REGISTRY_SOURCE)})


def accepted_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of every valid snapshot, and the status of all snapshots."""
    rows = clean_snapshot_rows(lines)
    status = snapshot_status(rows)
    ok = rows.join(F.broadcast(status.filter(~F.col("rejected")).select("snapshot_date")), "snapshot_date", "left_semi")
    return type_registry(ok), status


def registry_from_snapshots(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registry after applying every valid snapshot, and the snapshot status.

    Rejected snapshots change nothing; their status row records why.
    """
    typed, status = accepted_rows(lines)
    return apply_snapshots(typed), status


def registry_history(lines: DataFrame) -> DataFrame:
    """Each fund's registry entry as dated versions, ``valid_to`` exclusive.

    A version starts at the first snapshot that lists changed values and ends
    where the next one starts; a snapshot without the fund changes nothing.
    """
    typed, _ = accepted_rows(lines)
    compared = [c for c in FUNDOS_COLUMNS if c != "cnpj_fundo"]
    listings = typed.groupBy("cnpj_fundo", "snapshot_date").agg(F.max(F.struct("line_no", *compared)).alias("last"))
    entry = F.struct(*[F.col(f"last.{c}").alias(c) for c in compared])
    # A fund has one listing per snapshot, so its window is bounded by their number.
    by_fund = Window.partitionBy("cnpj_fundo").orderBy("snapshot_date")
    changed = listings.select("cnpj_fundo", "snapshot_date", entry.alias("entry")).withColumn("before", F.lag("entry").over(by_fund))
    versions = changed.filter(~F.col("entry").eqNullSafe(F.col("before")))
    return versions.select("cnpj_fundo", "entry.*", F.col("snapshot_date").alias("valid_from"), F.lead("snapshot_date").over(by_fund).alias("valid_to"))


def empty_registry(spark: SparkSession) -> DataFrame:
    """The bronze registry before its first load."""
    kinds = {**dict.fromkeys(REGISTRY_DATE_COLUMNS, "date"), **{c: f"decimal({p},{s})" for c, (p, s) in REGISTRY_DECIMAL_COLUMNS.items()}}
    columns = [f"{c} {kinds.get(c, 'string')}" for c in REGISTRY_COLUMNS]
    return spark.createDataFrame([], ", ".join([*columns, "ingested_at timestamp_ntz", "updated_at timestamp_ntz", "source_url string"]))
