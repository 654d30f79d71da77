"""Ordered-window operators; each takes ``partition_by`` so many series or
funds are processed in parallel instead of in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fundlake.functions.decimal_math import pct_change as _pct


def _window(partition_by: Sequence[str], order: str):
    w = Window.orderBy(order)
    return Window.partitionBy(*partition_by).orderBy(order) if partition_by else w


def rolling_compound(
    value: str,
    order: str,
    n: int = 12,
    partition_by: Sequence[str] = (),
    scale: int = 4,
    strict_total_loss: bool = False,
) -> Column:
    """``(prod(1 + v/100) - 1) * 100`` over the last ``n`` rows (not months).

    NULL until ``n`` rows exist and whenever a value in the window is NULL.
    The product is taken directly in double precision (relative error near
    1e-15) and rounded once. With ``strict_total_loss`` a value of -100 or
    less raises, as a compounded inflation index cannot pass through zero.
    """
    w = _window(partition_by, order)
    frame = w.rowsBetween(-(n - 1), 0)
    v = F.col(value)
    if strict_total_loss:
        v = F.when(v <= -100, F.raise_error(F.lit(f"{value} of -100 or less"))).otherwise(v)
    growth = F.lit(1.0) + v.cast("double") / F.lit(100.0)
    factors = F.collect_list(growth).over(frame)
    product = F.aggregate(factors, F.lit(1.0), lambda acc, x: acc * x)
    full = (F.row_number().over(w) >= n) & (F.count(v).over(frame) == n)
    return F.when(full, F.round((product - F.lit(1.0)) * F.lit(100.0), scale).cast(DecimalType(38, scale)))


def pct_change(value: str, order: str, partition_by: Sequence[str] = (), scale: int = 4, den_scale: int = 8) -> Column:
    """Percent change from the previous row; NULL first; a zero predecessor raises."""
    prev = F.lag(value).over(_window(partition_by, order))
    return _pct(F.col(value), prev, scale, den_scale)


def previous_value(value: str, order: str, partition_by: Sequence[str]) -> Column:
    """The previous row's value across gaps; a NULL predecessor is not skipped."""
    return F.lag(value).over(_window(partition_by, order))
