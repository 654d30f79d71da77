"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space of any kind: every character Python's
# ``str.isspace`` accepts (ASCII blanks, tab, CR/LF, no-break space, the
# Unicode space separators, line and paragraph separators).
WHITESPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())

# Tokens that pandas-style loaders treat as a missing value.
NULL_TOKENS = ("", "nan", "NaN", "None", "NA")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_key(c) -> Column:
    """Remove surrounding white space of any kind; NULL when nothing remains.

    ``trim`` without a character set only removes ASCII spaces, so tabs,
    carriage returns and no-break spaces would survive it and split one
    fund into two keys.
    """
    s = F.btrim(_col(c), F.lit(WHITESPACE))
    return F.when(F.length(s) > 0, s)


def is_blank(c) -> Column:
    """True when the value is NULL, empty or only white space."""
    return strip_key(c).isNull()
