"""Calendar and presentation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.text import _col

# Label the fund dashboards show for a fund without a known manager.
MISSING_MANAGER = "Não informado"


def month_start(c) -> Column:
    """First day of the month as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(c), "month")


def label_missing(c, label: str = MISSING_MANAGER) -> Column:
    return F.coalesce(_col(c), F.lit(label))
