"""Skew-safe ranks and running maxima within groups (a segmented scan).

A window partitioned by group puts a whole group into one task; when one group holds a
third of the rows, that task does a third of the work.  Here rows are range-partitioned on
(group, order) -- which splits a hot group over many partitions -- and sorted within each
partition.  A small aggregate gives, per partition, its first and last group with their
row counts and maxima (one row per partition); the Spark driver chains these P rows into the
carry each partition needs from the partitions before it; then one pass over the sorted
partitions adds the carry to local running values.  The sorted rows are read from a
reliable checkpoint, so both steps see the same partitions and a lost executor only
recomputes its own part.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blobcatalog.sources.storage import work_root

RANK = "_rank"
PRIOR_MAX = "_prior_max"
_G = "_group"
_V = "_value"
_PID = "_pid"


def _group_key(group_cols):
    """One exact, non-NULL text key per group ('' when there are no group columns).

    JSON keeps NULL group values apart from every text value, so partition summaries
    (min and max of the key) never skip a group.
    """
    if not group_cols:
        return F.lit("")
    return F.to_json(F.array(*[F.col(c).cast("string") for c in group_cols]))


def _carries(summary_rows):
    """Carry (count, max) into each partition's first group from earlier partitions."""
    carry = {}
    prev_last, prev_count, prev_max = None, 0, None
    for r in sorted(summary_rows, key=lambda r: r[_PID]):
        if r["first"] == prev_last and prev_last is not None:
            carry[r[_PID]] = (r["first"], prev_count, prev_max)
            run_count, run_max = prev_count, prev_max
        else:
            run_count, run_max = 0, None
        if r["first"] == r["last"]:
            prev_count = run_count + r["n_last"]
            prev_max = _max(run_max, r["max_last"])
        else:
            prev_count, prev_max = r["n_last"], r["max_last"]
        prev_last = r["last"]
    return carry


def _max(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)


def segmented_scan(df: DataFrame, group_cols, order_cols, *, value_col: str | None = None,
                   num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add `_rank` (0-based position in its group by `order_cols`) and, with `value_col`
    (an integer or timestamp column), `_prior_max`: the greatest value among earlier rows
    of the group, NULL for the first row.  `order_cols` must order each group totally.

    Returns the DataFrame and the total number of rows.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    spark = df.sparkSession
    work_root(spark)
    is_ts = False
    # Python would read timestamps in the session's time zone, where an hour may occur twice.
    times = [f.name for f in df.schema if isinstance(f.dataType, T.TimestampType)]
    staged = df.withColumn(_G, _group_key(group_cols))
    if value_col is not None:
        vtype = df.schema[value_col].dataType
        is_ts = isinstance(vtype, (T.TimestampType, T.TimestampNTZType))
        staged = staged.withColumn(_V, F.unix_micros(value_col) if is_ts else F.col(value_col).cast("bigint"))
    else:
        staged = staged.withColumn(_V, F.lit(None).cast("bigint"))
    staged = staged.withColumns({c: F.unix_micros(c) for c in times})
    # Without an explicit count the range exchange uses the session's shuffle partitions,
    # which adaptive execution may coalesce to fit the data.
    ranged = (staged.repartitionByRange(num_partitions, _G, *order_cols) if num_partitions
              else staged.repartitionByRange(_G, *order_cols))
    sorted_df = ranged.sortWithinPartitions(_G, *order_cols).checkpoint(eager=True)

    per_group = sorted_df.groupBy(F.spark_partition_id().alias(_PID), _G).agg(
        F.count(F.lit(1)).alias("n"), F.max(_V).alias("mx")
    )
    summary = per_group.groupBy(_PID).agg(
        F.min(_G).alias("first"), F.max(_G).alias("last"), F.sum("n").alias("n_rows"),
        F.max_by(F.struct("n", "mx"), _G).alias("last_stats"),
    ).select(_PID, "first", "last", "n_rows", F.col("last_stats.n").alias("n_last"),
             F.col("last_stats.mx").alias("max_last"))
    rows = [r.asDict() for r in summary.collect()]
    total = int(sum(r["n_rows"] for r in rows))
    carry = _carries(rows)

    out_schema = T.StructType(
        [f for f in sorted_df.schema.fields if f.name not in (_G, _V)]
        + [T.StructField(RANK, T.LongType())]
        + ([T.StructField(PRIOR_MAX, T.LongType())] if value_col else [])
    )
    keep = [f.name for f in sorted_df.schema.fields if f.name not in (_G, _V)]
    with_value = value_col is not None

    def scan(batches):
        import numpy as np
        import pandas as pd

        pid = TaskContext.get().partitionId()
        state_g, state_n, state_max = carry.get(pid, (None, 0, None))
        for pdf in batches:
            if pdf.empty:
                continue
            g = pdf[_G]
            rank = pdf.groupby(_G, sort=False).cumcount().to_numpy().astype(np.int64)
            cont = (g == state_g).to_numpy() if state_g is not None else np.zeros(len(pdf), bool)
            rank[cont] += state_n
            out = pdf[keep].copy()
            out[RANK] = rank
            last_g = g.iat[-1]
            last_mask = (g == last_g).to_numpy()
            if with_value:
                v = pdf[_V].astype("float64")
                prior = v.groupby(g, sort=False).cummax().groupby(g, sort=False).shift(1).to_numpy()
                if state_max is not None and cont.any():
                    prior[cont] = np.fmax(prior[cont], float(state_max))
                vmax_last = v[last_mask].max()
                new_max = None if np.isnan(vmax_last) else int(vmax_last)
                if last_g == state_g:
                    new_max = _max(new_max, state_max)
                as_int = pd.array(np.where(np.isnan(prior), 0, prior).astype(np.int64), dtype="Int64")
                as_int[np.isnan(prior)] = pd.NA
                out[PRIOR_MAX] = as_int
                state_max = new_max
            state_n = int(last_mask.sum()) + (state_n if last_g == state_g else 0)
            state_g = last_g
            yield out

    out = sorted_df.mapInPandas(scan, out_schema)
    back = {c: F.timestamp_micros(c) for c in [*times, *([PRIOR_MAX] if is_ts else [])]}
    if value_col and not is_ts:
        back[PRIOR_MAX] = F.col(PRIOR_MAX).cast(df.schema[value_col].dataType)
    return out.withColumns(back), total


def rank_within_groups(df: DataFrame, group_cols, order_cols, rank_col: str = "rank",
                       num_partitions: int | None = None) -> DataFrame:
    """0-based rank of each row within its group, computed without a single-task group."""
    out, _ = segmented_scan(df, group_cols, order_cols, num_partitions=num_partitions)
    return out.withColumnRenamed(RANK, rank_col)
