"""Text helpers: manifest line parsing and decimal validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blobcatalog.functions.keys import object_key


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c) -> Column:
    """True when the text is one or more ASCII digits and nothing else.

    `\\z` is the absolute end of input: Java's `$` would also accept a trailing line break.
    """
    return F.coalesce(_col(c).rlike(r"\A[0-9]+\z"), F.lit(False))


def manifest_fields(value) -> Column:
    """Parse a manifest line `location,date_time[,...]` into a struct.

    The line is split at every comma and empty pieces are dropped; nothing is trimmed and
    quotes are ordinary characters.  Fields: location (first piece), date_time (second),
    object_key (text after the last '/' of location) and status: 'malformed' with fewer than
    two pieces, 'no_key' when the key is empty (white space alone is a key), else 'ok'.
    Malformed lines keep their first piece (NULL when there is none) and NULL date and key.
    """
    pieces = F.array_remove(F.split(_col(value), ",", -1), "")
    first = F.get(pieces, 0)
    second = F.get(pieces, 1)
    malformed = F.size(pieces) < 2
    key = object_key(first)
    status = (
        F.when(malformed, F.lit("malformed"))
        .when(F.octet_length(key) == 0, F.lit("no_key"))
        .otherwise(F.lit("ok"))
    )
    return F.struct(
        first.alias("location"),
        F.when(malformed, F.lit(None).cast("string")).otherwise(second).alias("date_time"),
        F.when(malformed, F.lit(None).cast("string")).otherwise(key).alias("object_key"),
        status.alias("status"),
    )
