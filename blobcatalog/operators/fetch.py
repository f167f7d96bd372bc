"""Fetching objects for catalog rows from an object store.

Two stores are supported:

* a *table store*: a DataFrame `(object_key, content)` such as a bucket listing loaded into
  Parquet.  The fetch is a skew-safe left join on the exact key bytes;
* a *URI store*: a root URI (local folder, HDFS, S3 via the cluster's filesystem) read with
  `pyarrow.fs` inside `mapInArrow`, one filesystem handle per task.

Every fetch reports a status: 'ok', 'zero_bytes' (found but empty), 'service_error' (absent
or denied), 'client_error' (store unreachable or key refused) and 'read_error' (failed while
reading).  A failed fetch never stops the job; callers decide what to do per status.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blobcatalog.operators.skew import salted_join

OK, ZERO_BYTES, SERVICE_ERROR, CLIENT_ERROR, READ_ERROR = (
    "ok", "zero_bytes", "service_error", "client_error", "read_error"
)
STATUSES = (OK, ZERO_BYTES, SERVICE_ERROR, CLIENT_ERROR, READ_ERROR)


def fetch_status(found, n_bytes):
    return (
        F.when(~F.coalesce(found, F.lit(False)), F.lit(SERVICE_ERROR))
        .when(n_bytes == 0, F.lit(ZERO_BYTES))
        .otherwise(F.lit(OK))
    )


def lookup_objects(rows: DataFrame, objects: DataFrame, *, key: str = "object_key",
                   with_content: bool = True, how: str = "left", **skew) -> DataFrame:
    """Attach `found`, `n_bytes` (and `content`) of each row's object from a table store.

    Keys match only when equal exactly (bytes, case and Unicode form as stored).  Without
    `with_content` only the length crosses the shuffle, not the object bytes.
    """
    cols = [F.col("object_key").alias(key), F.octet_length("content").cast("bigint").alias("n_bytes"),
            F.lit(True).alias("found")]
    if with_content:
        cols.append(F.col("content"))
    store = objects.select(*cols)
    joined = salted_join(rows, store, key, how=how, **skew)
    if how == "left":
        joined = joined.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))
    return joined


def fetch_objects(rows: DataFrame, store, *, key: str = "object_key", **options) -> DataFrame:
    """Rows with the fetched `content` (NULL unless found), `n_bytes`, `found` and `status`.

    `store` is a table store -- a DataFrame `(object_key, content)` -- or the root URI of a
    real object store.  Table stores are read through the skew-safe join (`options` tune
    its hot-key splitting); URI stores through `fetch_from_uri` (`options` may give its
    options too).
    """
    if isinstance(store, str):
        uri_options = {k: options.pop(k) for k in URI_OPTIONS if k in options}
        # Fetch every distinct key once -- a placeholder named by millions of rows is read
        # once, not once per row -- then attach the objects with the skew-safe join.
        keys = rows.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
        objects = fetch_from_uri(keys, store, key=key, **uri_options).select(
            F.col(key), "content", F.col("status").alias("_uri_status")
        )
        joined = salted_join(rows, objects, key, how="left", **options)
        status = F.coalesce(F.col("_uri_status"), F.lit(SERVICE_ERROR))
        return joined.withColumn("status", status).drop("_uri_status").withColumn(
            "found", F.col("status").isin(OK, ZERO_BYTES)
        ).withColumn("n_bytes", F.octet_length("content").cast("bigint"))
    joined = lookup_objects(rows, store, key=key, with_content=True, **options)
    return joined.withColumn("status", fetch_status(F.col("found"), F.col("n_bytes")))


def _safe_relative_key(object_key: str) -> bool:
    parts = object_key.split("/")
    return bool(object_key) and not object_key.startswith("/") and ".." not in parts and "\x00" not in object_key


URI_OPTIONS = ("num_partitions", "max_batch_bytes", "open_store", "retries", "wait_seconds")

# How file systems word that a store was not reached; for remote ones all errors are plain OSErrors.
_UNREACHED = re.compile(r"NETWORK_CONNECTION|curl ?code|could ?n.t (?:connect|resolve)|could not (?:connect|resolve)|unable to connect|timed? ?out"
                        r"|connection (?:refused|reset|closed)", re.IGNORECASE)


def open_uri(root: str):
    """`(file system, base path)` of a URI, as `pyarrow.fs` knows it."""
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(root)


def error_status(error: Exception, reading: bool) -> str:
    """The status of a failed fetch: not reached, answered with an error, or broken off while `reading`."""
    if isinstance(error, (ConnectionError, TimeoutError)) or _UNREACHED.search(str(error)):
        return CLIENT_ERROR
    return READ_ERROR if reading else SERVICE_ERROR


def _fetch_one(handle, path: str) -> tuple[bytes | None, str]:
    import pyarrow.fs as pafs

    reading = False
    try:
        if handle.get_file_info(path).type != pafs.FileType.File:
            return None, SERVICE_ERROR
        with handle.open_input_file(path) as file:
            reading = True
            content = file.read()
        return content, OK if content else ZERO_BYTES
    except OSError as error:
        return None, error_status(error, reading)


def fetch_from_uri(rows: DataFrame, root: str, *, key: str = "object_key", num_partitions: int | None = None,
                   max_batch_bytes: int = 64 << 20, open_store=open_uri, retries: int = 2, wait_seconds: float = 0.1) -> DataFrame:
    """Fetch each row's object from the store under `root` (e.g. 's3://bucket', a folder).

    The rows are shuffled by key first (so repeated keys meet in one task) and each task
    opens one filesystem handle with `open_store(root)`, which returns it and a base path; any
    object with `get_file_info` and `open_input_file` will do.  Keys that would leave the root
    ('..', absolute paths) are refused with 'client_error'.  A store that isn't reached and a
    read that breaks off are tried again up to `retries` times, after a wait that doubles.
    Objects are opened for random access, never through a
    stream that would decompress names ending in '.gz'.  Output batches are cut at
    `max_batch_bytes` of payload so large objects do not build huge Arrow batches.
    """
    import pyarrow as pa

    out_schema = T.StructType(rows.schema.fields + [
        T.StructField("content", T.BinaryType()),
        T.StructField("status", T.StringType()),
    ])
    root_uri = root.rstrip("/")
    key_name = key

    def fetch_partition(batches):
        handle = base = None
        try:
            handle, base = open_store(root_uri)
        except Exception:  # store unreachable: every fetch of this task is a client error
            pass

        def fetch(object_key):
            if handle is None:
                return None, CLIENT_ERROR
            if object_key is None or not _safe_relative_key(object_key):
                return None, SERVICE_ERROR if object_key is None else CLIENT_ERROR
            path = f"{base.rstrip('/')}/{object_key}" if base else object_key
            for attempt in range(retries + 1):
                content, status = _fetch_one(handle, path)
                if status not in (CLIENT_ERROR, READ_ERROR) or attempt == retries:
                    return content, status
                time.sleep(wait_seconds * 2**attempt)

        for batch in batches:
            keys = batch.column(batch.schema.get_field_index(key_name)).to_pylist()
            contents, statuses, sizes = [], [], 0
            start = 0
            for i, k in enumerate(keys):
                content, status = fetch(k)
                contents.append(content)
                statuses.append(status)
                sizes += len(content) if content else 0
                if sizes >= max_batch_bytes:
                    piece = batch.slice(start, i + 1 - start)
                    yield _with_fetch_columns(pa, piece, contents, statuses)
                    start, contents, statuses, sizes = i + 1, [], [], 0
            if start < batch.num_rows:
                yield _with_fetch_columns(pa, batch.slice(start), contents, statuses)

    shuffled = rows.repartition(num_partitions, key) if num_partitions else rows.repartition(key)
    return shuffled.mapInArrow(fetch_partition, out_schema)


def _with_fetch_columns(pa, batch, contents, statuses):
    arrays = list(batch.columns) + [pa.array(contents, type=pa.binary()), pa.array(statuses, type=pa.string())]
    names = list(batch.schema.names) + ["content", "status"]
    return pa.RecordBatch.from_arrays(arrays, names=names)
