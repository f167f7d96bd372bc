"""Collapsing repeated writes of a cell to the one that wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_writes(writes: DataFrame, keys, order_by, value: str = "value", extra=()) -> DataFrame:
    """One row per `keys`: the write with the greatest `order_by` tuple.

    `order_by` lists the columns that decide the winner, most significant first; the value
    itself breaks remaining ties, so the result never depends on arrival order.  The
    aggregate is `max` of a struct, which Spark combines map-side: a hot key sends one
    partial result per task through the shuffle, not all of its writes.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    carried = [c for c in [*order_by, value, *extra] if c not in keys]
    seen = []
    for c in carried:
        if c not in seen:
            seen.append(c)
    best = F.max(F.struct(*[F.col(c) for c in seen])).alias("_best")
    return writes.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in seen])


def latest_cell_values(puts: DataFrame) -> DataFrame:
    """Latest put of every cell (row_key, column_name): greatest cell_ts, then put_seq.

    Redelivered copies share a put_seq and are identical, so they cannot change the winner.
    """
    return collapse_writes(puts, ["row_key", "column_name"], ["cell_ts", "put_seq"], "value").select(
        "row_key", "column_name", "value", "cell_ts", "put_seq"
    )
