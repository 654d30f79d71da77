"""Keyed merges expressed as pure ``(target, batch) -> DataFrame`` functions.

Parquet has no MERGE, so each merge is an anti-join plus a union (or a full
outer join for overwrites); :mod:`fundlake.sinks` persists the result by
rewriting only the partitions it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.relational import dedup_by_key


def new_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Batch rows to append: the first batch row of each key absent from target."""
    first = dedup_by_key(batch, keys, order, keep="first")
    return first.join(target.select(*keys), list(keys), "left_anti")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Idempotent append: stored rows win, inside a batch the first row wins.

    Replaying the same batch adds nothing; an empty batch changes nothing.
    """
    return target.unionByName(new_rows(target, batch, keys, order).select(*target.columns))


def upsert_scd1(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    run_ts: Column,
    defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """Keyed overwrite keeping current state only (SCD type 1).

    New keys are inserted; matched keys take every batch column's value,
    NULLs included (a batch NULL is a value, not "no change"); columns the
    batch lacks keep their stored values. Within the batch the last row by
    ``order`` wins. ``updated_at`` moves to ``run_ts`` on every batch key,
    ``ingested_at`` keeps its first value; ``defaults`` fill other audit
    columns of new keys.
    """
    keys = list(keys)
    defaults = defaults or {}
    audit = {"ingested_at", "updated_at"}
    b = dedup_by_key(batch, keys, order, keep="last")
    b_cols = [c for c in b.columns if c not in keys and c in target.columns and c not in audit]
    b = b.select(*keys, *b_cols).withColumn("__in_batch", F.lit(True))
    t = target.withColumn("__in_target", F.lit(True))
    j = t.alias("t").join(b.alias("b"), keys, "full_outer")
    in_b = F.col("__in_batch").isNotNull()
    in_t = F.col("__in_target").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in b_cols:
            out.append(F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == "ingested_at":
            out.append(F.when(in_t, F.col("t.ingested_at")).otherwise(run_ts).alias(c))
        elif c == "updated_at":
            out.append(F.when(in_b, run_ts).otherwise(F.col("t.updated_at")).alias(c))
        elif c in defaults:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(defaults[c]).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out)


def lookback_cutoff(target: DataFrame, date_col: str, days: int = 30) -> Column:
    """Scalar subquery: newest target date minus ``days`` (NULL if empty)."""
    return target.select(F.date_sub(F.max(date_col), days)).scalar()


def lookback_filter(source: DataFrame, target: DataFrame, date_col: str, days: int = 30) -> DataFrame:
    """Source rows dated on or after the cutoff; everything if target is empty."""
    cutoff = lookback_cutoff(target, date_col, days)
    return source.filter(cutoff.isNull() | (F.col(date_col) >= cutoff))


def incremental_replace(
    target: DataFrame, source: DataFrame, keys: Sequence[str], date_col: str, lookback_days: int = 30
) -> tuple[DataFrame, DataFrame]:
    """Replace by key the source rows inside the lookback window.

    Returns ``(result, delta)``: the whole refreshed table and the rows that
    were (re)written. Target keys absent from the source survive.
    """
    delta = lookback_filter(source, target, date_col, lookback_days)
    kept = target.join(delta.select(*keys), list(keys), "left_anti")
    return kept.unionByName(delta.select(*target.columns)), delta
