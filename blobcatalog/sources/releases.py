"""Publishing several tables at once: readers see all tables of a release, or all of the one before.

A release is a folder of its own.  Its tables are written first and a marker last, and
readers take the newest folder that has one.  A run that stops anywhere leaves a folder
without a marker, which nobody reads; nothing is overwritten or moved.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from blobcatalog.sources.storage import _hadoop_fs, committed

_NAME = re.compile(r"release=(\d+)-[0-9a-f]+")
_MARKER = "published"


def _releases(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """`(number, name, path)` of all published releases."""
    fs, path = _hadoop_fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    found = [(int(m[1]), name, f"{root.rstrip('/')}/{name}") for name in names if (m := _NAME.fullmatch(name))]
    return [r for r in found if committed(spark, f"{r[2]}/{_MARKER}")]


def current_release(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published release, or None."""
    return max(_releases(spark, root), default=(0, "", None))[2]


def new_release(spark: SparkSession, root: str) -> str:
    """Path for the tables of the next release; it counts once it is published."""
    number = max(_releases(spark, root), default=(0,))[0] + 1
    return f"{root.rstrip('/')}/release={number:08d}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, release: str) -> None:
    """Make a release whose tables are complete the current one."""
    spark.range(1).coalesce(1).write.mode("errorifexists").parquet(f"{release}/{_MARKER}")
