"""The three meanings of "has a value" used by the jobs.

* exists    -- the cell is not NULL (an empty value is still a cell);
* non-empty -- the cell exists and holds at least one byte or character;
* non-blank -- the cell holds a character other than Unicode white space.

They differ on purpose: payload and ad-id checks use non-empty, object keys used for
exports and recovery use non-blank, and a scan shows a row when any selected cell exists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: any character that is not Unicode white space ((?U) switches \s to the
# Unicode White_Space property, so tabs, no-break and ideographic spaces are all blank).
NON_BLANK_PATTERN = r"(?U)\S"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exists(c) -> Column:
    return _col(c).isNotNull()


def non_empty(c) -> Column:
    """True when the value is not NULL and has at least one byte (binary) or character."""
    return F.coalesce(F.octet_length(_col(c)) > 0, F.lit(False))


def non_blank(c) -> Column:
    """True when the value holds a character other than Unicode white space."""
    return F.coalesce(_col(c).rlike(NON_BLANK_PATTERN), F.lit(False))


def any_not_null(columns) -> Column:
    """True when at least one of the columns is not NULL (scan visibility)."""
    cols = [_col(c).isNotNull() for c in columns]
    if not cols:
        raise ValueError("any_not_null needs at least one column")
    return reduce(lambda a, b: a | b, cols)
