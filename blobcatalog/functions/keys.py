"""Object keys and origins derived from a location URI or path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def object_key(location) -> Column:
    """The text after the last '/' of the location.

    NULL for a NULL location and '' when the location has no '/' at all.  The bucket, host
    and directories are dropped; a query string stays; nothing is trimmed or decoded.
    (`substring_index` alone would return the whole string when there is no slash.)
    """
    loc = _col(location)
    return (
        F.when(loc.isNull(), F.lit(None).cast("string"))
        .when(F.instr(loc, "/") == 0, F.lit(""))
        .otherwise(F.substring_index(loc, "/", -1))
    )


def location_origin(location) -> Column:
    """Scheme and host or bucket of a URI: the text before the first '/' after '://'.

    The whole location when no '/' follows '://', and NULL when there is no '://'.
    """
    loc = _col(location)
    sep = F.instr(loc, "://")
    rest = F.substring(loc, sep + 3, 1 << 30)
    slash = F.instr(rest, "/")
    return (
        F.when(loc.isNull() | (sep == 0), F.lit(None).cast("string"))
        .when(slash == 0, loc)
        .otherwise(F.substring(loc, 1, sep + 1 + slash))
    )
