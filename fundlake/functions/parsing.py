"""Lenient and strict parsers for landed text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from fundlake.functions.text import WHITESPACE, _col



def _stripped(c) -> Column:
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strict_decimal(c, precision: int, scale: int) -> Column:
    """Plain decimal text (no comma) to an exact decimal, else NULL.

    Spark's string-to-decimal cast accepts exactly the plain grammar (sign,
    digits, optional point, optional exponent) and rejects ``inf``, ``NaN``
    and suffixes, so no separate pattern check is needed. Rounds half away
    from zero to ``scale``; out-of-range values are NULL.
    """
    return _col(c).try_cast(DecimalType(precision, scale))


def parse_decimal(c, precision: int, scale: int) -> Column:
    """Lenient measure parser: strip, decimal comma to point, exact decimal.

    Blank, ``nan``, ``inf``, ``N/D``, ``1.234,56`` and out-of-range values
    give NULL; ``1,5`` is 1.5 and ``1e3`` is 1000.
    """
    s = F.translate(_stripped(c), ",", ".")
    return strict_decimal(s, precision, scale)


def parse_int(c) -> Column:
    """Integer count written as a real number, truncated toward zero.

    ``1000.0`` is 1000 and ``-3.9`` is -3; a decimal comma or junk is NULL.
    """
    # Places beyond the decimal's scale are cut off here, as the cast would round them.
    cut = F.regexp_replace(_stripped(c), r"^([+-]?[0-9]*\.[0-9]{12})[0-9]+$", "$1")
    return cut.try_cast(DecimalType(38, 12)).try_cast(IntegerType())


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """A valid calendar date in the exact layout, else NULL (no trimming)."""
    s = _col(c)
    # The parser is strict about field widths and trailing text; the length
    # check only rejects values that cannot match cheaply.
    return F.when(F.length(s) == len(fmt), F.try_to_date(s, fmt))


def parse_br_date(c) -> Column:
    """Central-bank dates written ``dd/MM/yyyy``."""
    s = _col(c)
    return F.when(F.length(s) == 10, F.try_to_date(s, "dd/MM/yyyy"))
