"""Column expressions: parsing of landed text and exact decimal finance math.

All functions return :class:`pyspark.sql.Column` built from Spark built-ins,
so they stay inside whole-stage code generation.
"""

from fundlake.functions.text import is_blank, strip_key
from fundlake.functions.parsing import (
    parse_br_date,
    parse_date,
    parse_decimal,
    parse_int,
    strict_decimal,
)
from fundlake.functions.decimal_math import (
    annualize_rate,
    div_round,
    excess_return,
    exact_mean,
    net_flow,
    pct_change,
    real_rate,
    safe_return,
)
from fundlake.functions.calendar import month_start, label_missing

__all__ = [
    "annualize_rate",
    "div_round",
    "exact_mean",
    "excess_return",
    "is_blank",
    "label_missing",
    "month_start",
    "net_flow",
    "parse_br_date",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "pct_change",
    "real_rate",
    "safe_return",
    "strict_decimal",
    "strip_key",
]
