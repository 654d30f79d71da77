"""Exact decimal arithmetic for rates and returns.

Spark's decimal division picks its result scale from the operand types and
then the caller usually casts again, which rounds twice. ``div_round`` sets
the operand types so the division itself rounds exactly once, half away
from zero, at the requested scale. This relies on Spark's default
``spark.sql.decimalOperations.allowPrecisionLoss=true``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from fundlake.functions.text import _col

# Spark never lowers a division's scale below this when it must drop digits.
_MIN_DIV_SCALE = 6


def div_round(num, den, scale: int, den_scale: int, num_scale: int = 8) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    ``den_scale`` and ``num_scale`` must be at least the scales of ``den`` and
    ``num``. NULL if either side is NULL; division by zero follows the
    session (an error in ANSI mode).
    """
    eff = max(scale, _MIN_DIV_SCALE)
    # Widening the divisor's scale is exact and lets the numerator keep all
    # of its digits while the quotient's scale stays at ``eff``.
    b = max(den_scale, num_scale - eff)
    d = _col(den).cast(DecimalType(38, b))
    n = _col(num).cast(DecimalType(38, b + eff))
    if scale >= _MIN_DIV_SCALE:
        q = n / d
    else:
        # Divide a value 10^k times smaller at scale 6, then scale back up:
        # rounding x / 10^k at 6 places is rounding x at 6 - k places.
        k = _MIN_DIV_SCALE - scale
        p10 = F.lit(10**k).cast(DecimalType(k + 1, 0))
        # Precision 36 - k keeps the product within 38 digits, so Spark does
        # not cut the divisor's scale.
        d_shift = _col(den).cast(DecimalType(36 - k, b)) * p10
        q = (n / d_shift) * p10
    return q.cast(DecimalType(38, scale))


def exact_mean(c, scale: int, input_scale: int = 8) -> Column:
    """Aggregate: unweighted mean of non-NULL values, rounded once to ``scale``.

    ``avg`` on decimals rounds to its own scale first; summing exactly and
    dividing once avoids a second rounding. NULL when no value is present.
    """
    col = _col(c)
    return div_round(F.sum(col), F.count(col), scale, 0, input_scale)


def safe_return(new, old, scale: int = 6, den_scale: int = 8) -> Column:
    """Percent change ``(new - old) / old * 100``; NULL if ``old`` is NULL or 0."""
    n, o = _col(new), _col(old)
    o_nz = F.when(o != 0, o)
    return div_round((n - o) * F.lit(100).cast(DecimalType(3, 0)), o_nz, scale, den_scale)


def pct_change(new, old, scale: int = 4, den_scale: int = 8) -> Column:
    """``(new / old - 1) * 100`` rounded to ``scale``; a zero ``old`` raises."""
    n, o = _col(new), _col(old)
    checked = F.when(
        o == 0, F.raise_error(F.lit("percent change from a zero predecessor"))
    ).otherwise(o)
    return div_round((n - o) * F.lit(100).cast(DecimalType(3, 0)), checked, scale, den_scale)


def annualize_rate(daily_pct, periods: int = 252, scale: int = 4) -> Column:
    """``((1 + d/100)^periods - 1) * 100``: a daily percent as an annual one.

    The power is real-valued, so the result is computed in double precision
    and rounded once at the end.
    """
    d = _col(daily_pct).cast(DoubleType())
    v = (F.pow(F.lit(1.0) + d / F.lit(100.0), F.lit(float(periods))) - F.lit(1.0)) * F.lit(100.0)
    return F.round(v, scale).cast(DecimalType(38, scale))


def real_rate(nominal, inflation) -> Column:
    """Real rate as the plain difference (not the Fisher ratio)."""
    return _col(nominal) - _col(inflation)


def net_flow(inflow, outflow) -> Column:
    """Inflow minus redemptions; NULL if either is missing (missing is not zero)."""
    return _col(inflow) - _col(outflow)


def excess_return(monthly_pct, annual_pct, scale: int = 6, monthly_scale: int = 6) -> Column:
    """Linear monthly alpha ``monthly - annual / 12``; NULL if either is NULL."""
    m = _col(monthly_pct).cast(DecimalType(38, monthly_scale))
    twelve = F.lit(12).cast(DecimalType(2, 0))
    return div_round(m * twelve - _col(annual_pct), twelve, scale, 0)
