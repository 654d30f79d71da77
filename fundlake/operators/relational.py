"""Relational operators: keyed dedup, rollups, joins, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.decimal_math import exact_mean
from fundlake.functions.calendar import month_start


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], keep: str = "first"
) -> DataFrame:
    """One row per key: the first (or last) row by ``order``.

    Written as ``min``/``max`` of a struct that leads with the order columns,
    so it is one aggregation with a map-side partial step: a key repeated
    hundreds of times is collapsed before the shuffle, and no key's rows are
    ever sorted as a whole. ``dropDuplicates`` would keep an arbitrary row.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c) for c in payload],
    )
    pick = F.min(ordered) if keep == "first" else F.max(ordered)
    return df.groupBy(*keys).agg(pick.alias("__pick")).select(
        *keys, *[F.col(f"__pick.{c}").alias(c) for c in payload]
    )


def rollup_entity_month(df: DataFrame, key: str, date_col: str, out_date: str = "ano_mes") -> DataFrame:
    """Per entity and month: greatest type, opening and closing price,
    summed net flow, mean net assets and mean holders (NULLs skipped)."""
    return df.groupBy(key, month_start(date_col).alias(out_date)).agg(
        F.max("tp_fundo").alias("tp_fundo"),
        F.min_by("vl_quota", date_col).alias("vl_quota_inicial"),
        F.max_by("vl_quota", date_col).alias("vl_quota_final"),
        F.sum("captacao_liquida").alias("captacao_liquida_acumulada"),
        exact_mean("vl_patrim_liq", 6, 6).alias("vl_patrim_liq_medio"),
        exact_mean(F.col("nr_cotst").cast("decimal(12,0)"), 2, 0).alias("nr_cotst_medio"),
    )


def align_series(left: DataFrame, right: DataFrame, on: str = "date") -> DataFrame:
    """Inner join of two series on date: a day missing from either is lost."""
    return left.join(right, on, "inner")


def join_month(daily: DataFrame, monthly: DataFrame, date_col: str = "date", monthly_date: str = "date") -> DataFrame:
    """Give each day its own month's row; days of a missing month are dropped.

    ``monthly`` has one row per calendar month, so it is bounded by the
    calendar, not by the data volume, and is broadcast.
    """
    m = monthly.withColumnRenamed(monthly_date, "__month")
    return daily.join(F.broadcast(m), month_start(date_col) == F.col("__month"), "inner").drop("__month")


def enrich_dimension(fact: DataFrame, dim: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Left join of selected dimension columns; unmatched facts keep NULLs.

    No broadcast hint: the dimension grows with the number of entities, so
    adaptive execution decides from its measured size.
    """
    return fact.join(dim.select(key, *cols), key, "left")


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a bounded top-k, not a sort)."""
    return df.orderBy(*order).limit(k)


def union_batches(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a batch become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
