"""What a finished job reports: its output path and outcome counters."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from blobcatalog.operators.counters import job_counters


@dataclass
class JobRun:
    """What a finished job wrote and its outcome counters per stage."""

    output: str | None
    counters: dict[str, dict[str, int]] = field(default_factory=dict)

    def counters_frame(self, spark: SparkSession) -> DataFrame:
        return job_counters(spark, self.counters)
