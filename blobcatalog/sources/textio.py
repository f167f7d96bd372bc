"""Plain-text sources and sinks: manifests and base64 TSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_manifest_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest as plain text lines (`value`), no header."""
    return spark.read.text(path)


def write_base64_tsv(lines: DataFrame, path: str, *, key: str = "row_key", line: str = "line",
                     num_partitions: int | None = None) -> None:
    """Write export lines as text files, no header, each file sorted by key in byte order.

    Spark compares strings by their UTF-8 bytes, so sorting by the key column is byte order.
    The lines keep the partitioning they arrive with (no extra shuffle) unless
    `num_partitions` asks for a given number of files.  An existing path is an error.
    """
    out = lines
    if num_partitions:
        out = out.repartition(num_partitions, key)
    out.sortWithinPartitions(key).select(line).write.mode("errorifexists").text(path)


def read_base64_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read export lines back: `row_key` (text before the first tab) and decoded `content`.

    Damaged lines stay: `content` is NULL where a line has no tab or its rest is not base64.
    """
    encoded = F.when(F.instr("value", "\t") > 0, F.expr("substring(value, instr(value, '\t') + 1)"))
    return spark.read.text(path).select(F.substring_index("value", "\t", 1).alias("row_key"),
                                        F.try_to_binary(encoded, F.lit("base64")).alias("content"))
