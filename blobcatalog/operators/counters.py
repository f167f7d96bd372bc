"""Job outcome counters.

Each job classifies its rows and reports named counts per stage (`scan`, `fetch`,
`write`).  Counts are gathered with `DataFrame.observe` on the DataFrame a job writes, so
they come from the same single pass as the output -- no second action re-reads the input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def observed(df: DataFrame, stage: str, **conditions) -> tuple[DataFrame, Observation]:
    """Attach counters to `df`: `name=condition` counts rows where the condition holds.

    A condition of `True` counts every row.  Read the values after the action that consumes
    the returned DataFrame with `counts(observation)`.
    """
    obs = Observation(f"{stage}-{uuid.uuid4().hex[:8]}")
    exprs = []
    for name, cond in conditions.items():
        c = F.lit(True) if cond is True else cond
        exprs.append(F.count_if(F.coalesce(c, F.lit(False))).alias(name))
    return df.observe(obs, *exprs), obs


def counts(obs: Observation) -> dict[str, int]:
    return {k: int(v) for k, v in obs.get.items()}


def job_counters(spark: SparkSession, stages: dict[str, dict[str, int]]) -> DataFrame:
    """A small `(stage, counter, n)` DataFrame from collected counter values."""
    rows = [(stage, name, int(n)) for stage, values in stages.items() for name, n in values.items()]
    schema = T.StructType([
        T.StructField("stage", T.StringType(), False),
        T.StructField("counter", T.StringType(), False),
        T.StructField("n", T.LongType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def count_outcomes(df: DataFrame, **conditions) -> DataFrame:
    """One row of counts over `df`: a single aggregate pass, `name=condition`."""
    exprs = []
    for name, cond in conditions.items():
        c = F.lit(True) if cond is True else cond
        exprs.append(F.count_if(F.coalesce(c, F.lit(False))).cast("bigint").alias(name))
    return df.agg(*exprs)
