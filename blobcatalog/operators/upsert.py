"""Upserting cells into a catalog snapshot.

An update names cells of some rows: NULL means "not written", any other value -- the empty
string included -- overwrites.  Unknown keys are inserted with only the written cells.
The plan is a left join of the target to the updates plus an anti join for new keys rather
than a full outer join: a small update set is then broadcast at run time (adaptive
execution) so the payload-carrying target is not shuffled, and the anti join reads only
the target's key column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobcatalog.schema import ROW_KEY

_NEW = "_new_"


def upsert_columns(target: DataFrame, updates: DataFrame, key: str = ROW_KEY) -> DataFrame:
    """Overwrite the named cells, keep the others and insert unknown keys.

    `updates` holds `key` and a subset of the target's columns, at most one row per key
    (collapse repeated writes first).  Update rows with no non-NULL cell write nothing.
    """
    upd_cols = [c for c in updates.columns if c != key]
    if not upd_cols:
        raise ValueError("updates must name at least one column besides the key")
    unknown = [c for c in upd_cols if c not in target.columns]
    if unknown:
        raise ValueError(f"update columns not in target: {unknown}")
    types = dict((f.name, f.dataType) for f in target.schema.fields)
    writes = updates.where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in upd_cols]))
    renamed = writes.select(key, *[F.col(c).cast(types[c]).alias(_NEW + c) for c in upd_cols])

    kept = target.join(renamed, key, "left").select(
        *[
            (F.coalesce(F.col(_NEW + c), F.col(c)) if c in upd_cols else F.col(c)).alias(c)
            for c in target.columns
        ]
    )
    inserted = renamed.join(target.select(key), key, "left_anti").select(
        *[
            (F.col(key) if c == key else F.col(_NEW + c) if c in upd_cols else F.lit(None).cast(types[c])).alias(c)
            for c in target.columns
        ]
    )
    return kept.unionByName(inserted)
