"""Jobs between the catalog and its object store: import, export, recovery and drift reports.

Object keys come from the text after the last '/' of `meta_location`; they match store
objects only when equal exactly.  All lookups go through the skew-safe join of
`operators.fetch`, since a placeholder object may be named by a large share of rows.
Reports that need only presence or size move `(key, length)` through the shuffle, never the
object bytes.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.functions.keys import object_key
from blobcatalog.functions.payload import base64_line, byte_length, payload_present
from blobcatalog.functions.predicates import any_not_null, non_blank, non_empty
from blobcatalog.functions.unicode import nfc
from blobcatalog.operators.counters import counts, observed
from blobcatalog.operators.fetch import (
    OK,
    SERVICE_ERROR,
    STATUSES,
    URI_OPTIONS,
    ZERO_BYTES,
    fetch_from_uri,
    fetch_objects,
    fetch_status,
    lookup_objects,
)
from blobcatalog.operators.scans import scan_key_range
from blobcatalog.operators.selection import resolve_object_keys
from blobcatalog.operators.skew import salted_join
from blobcatalog.operators.upsert import upsert_columns
from blobcatalog.plans.common import JobRun
from blobcatalog.plans.estimates import key_split_points
from blobcatalog.plans.merge import column_writes
from blobcatalog.plans.sharing import payload_digest
from blobcatalog.schema import IMAGE_ORIG, META_ADS_ID, META_COLUMNS, META_LOCATION, ROW_KEY
from blobcatalog.sources.storage import committed, new_work_dir, path_exists, work_root, write_snapshot
from blobcatalog.sources.tables import read_table
from blobcatalog.sources.textio import read_base64_tsv, write_base64_tsv

FETCH_KEY = "_fetch_key"
#: Keys that the store lacks are sent to all tasks up to this many bytes.
ABSENT_BYTES = 64 << 20

_KEY_SQL = ("CASE WHEN meta_location IS NULL THEN NULL WHEN strpos(meta_location, '/') = 0 THEN '' "
            "ELSE regexp_extract(meta_location, '[^/]*$') END")
_VISIBLE_SQL = ("(meta_location IS NOT NULL OR meta_mimetype IS NOT NULL OR meta_ads_id IS NOT NULL "
                "OR meta_type IS NOT NULL OR meta_size IS NOT NULL)")
_NONBLANK = "coalesce(regexp_matches(k, '\\S'), false)"


# ---------------------------------------------------------------- payload import

def _with_fetch_key(images: DataFrame) -> DataFrame:
    """Rows with the key of the object to import; NULL for rows that are no candidates."""
    candidate = any_not_null(META_COLUMNS) & non_empty(object_key(META_LOCATION))
    return images.withColumn(FETCH_KEY, F.when(candidate, object_key(META_LOCATION)))


def _import_join(images: DataFrame, objects: DataFrame, **skew) -> DataFrame:
    """All rows with `found`, and `content` where their object was found; those come without their old payload.

    Keys are matched first, without payloads, which tells the keys that the store lacks.
    Rows that name one, and rows that are no candidates, stay where they were read.  All
    others are joined to their objects and leave the payload that is to be replaced behind.
    """
    work_root(images.sparkSession)
    keyed = _with_fetch_key(images)
    wanted = keyed.where(F.col(FETCH_KEY).isNotNull())
    absent = wanted.select(FETCH_KEY).distinct().join(objects.select(F.col("object_key").alias(FETCH_KEY)), FETCH_KEY, "left_anti").checkpoint()
    size = absent.agg(F.sum(F.octet_length(FETCH_KEY) + 32)).first()[0] or 0
    if size <= ABSENT_BYTES:
        unmatched = wanted.join(F.broadcast(absent), FETCH_KEY, "left_semi")
    else:
        unmatched = salted_join(wanted, absent, FETCH_KEY, how="left_semi", **skew)
    kept = keyed.where(F.col(FETCH_KEY).isNull()).unionByName(unmatched).withColumns({"found": F.lit(False), "content": F.lit(None).cast("binary")})
    matched = lookup_objects(wanted.drop(IMAGE_ORIG), objects, key=FETCH_KEY, how="inner", **skew).drop("n_bytes")
    return kept.unionByName(matched.withColumn(IMAGE_ORIG, F.lit(None).cast("binary")))


def _imported(fetched: DataFrame, columns) -> DataFrame:
    out = fetched.withColumn(IMAGE_ORIG, F.when(F.col("found"), F.col("content")).otherwise(F.col(IMAGE_ORIG)))
    return out.select(*columns)


def import_payloads(images: DataFrame, store, **options) -> DataFrame:
    """The catalog with each candidate row's payload replaced by its object from the store.

    Candidates are rows visible to a metadata scan whose object key is not empty (white
    space counts).  A found object replaces the payload even when empty; rows that are not
    candidates, or whose object is absent, stay as they were.  With a table store keys are
    matched at once, and a skew-safe join brings the objects.  With a URI store the candidates are fetched and upserted by row key.
    """
    if isinstance(store, str):
        return _import_from_uri(images, store, **options)
    return _imported(_import_join(images, store, **options), images.columns)


def _import_from_uri(images: DataFrame, root: str, **options) -> DataFrame:
    candidates = resolve_object_keys(images, "non_empty")
    fetched = fetch_objects(candidates, root, **options)
    updates = fetched.where(F.col("found")).select(ROW_KEY, F.col("content").alias(IMAGE_ORIG))
    return upsert_columns(images, updates)


def run_payload_import(images: DataFrame, store, out_path: str, **options) -> JobRun:
    """Write the imported snapshot at a new path; count scanned rows, fetches and writes."""
    if isinstance(store, str):
        return run_uri_import(images, store, out_path, **options)[0]
    fetched = _import_join(images, store, **options)
    tried = F.col(FETCH_KEY).isNotNull()
    observed_rows, obs = observed(
        fetched, "import",
        attempts=any_not_null(META_COLUMNS),
        fetches=tried,
        objects_fetched=tried & F.col("found"),
        service_error=tried & ~F.col("found"),
        rows_written=True,
    )
    write_snapshot(_imported(observed_rows, images.columns), out_path)
    return JobRun(out_path, {"import": counts(obs)})


def run_uri_import(images: DataFrame, root: str, out_path: str, *, name=None, **options) -> tuple[JobRun, DataFrame]:
    """Import from a store reached by URI; also returns each fetch's outcome.

    Each distinct object is fetched once and kept in a work table, from which both the new
    snapshot and the report `(row_key, object_key, status, payload_bytes)` are made, so they
    can't disagree.  `payload_bytes` is the row's payload after the import: a failed fetch
    leaves the old one.  `name` is a column expression that turns an object key (column
    `object_key`) into its name under the root, if they differ.  Counts rows scanned, fetches
    by status and rows written.
    """
    spark = images.sparkSession
    keyed = _with_fetch_key(images)
    names = keyed.select(F.col(FETCH_KEY).alias("object_key")).where(F.col("object_key").isNotNull()).distinct() \
        .withColumn("_name", F.col("object_key") if name is None else name)
    work = new_work_dir(spark, "fetched_objects")
    fetch_from_uri(names, root, key="_name", **{k: options.pop(k) for k in URI_OPTIONS if k in options}).drop("_name").write.parquet(work)
    objects = spark.read.parquet(work).withColumnRenamed("object_key", FETCH_KEY)
    found = F.col("status").isin(OK, ZERO_BYTES)
    joined, obs = observed(
        salted_join(keyed, objects, FETCH_KEY, **options), "import",
        attempts=any_not_null(META_COLUMNS), fetches=F.col(FETCH_KEY).isNotNull(), objects_fetched=found,
        **{status: F.col("status") == status for status in STATUSES}, rows_written=True)
    write_snapshot(_imported(joined.withColumn("found", found), images.columns), out_path)
    stored = spark.read.parquet(out_path).select(ROW_KEY, byte_length(IMAGE_ORIG).alias("payload_bytes"))
    fetches = keyed.where(F.col(FETCH_KEY).isNotNull()).select(ROW_KEY, FETCH_KEY)
    report = salted_join(fetches, objects.select(FETCH_KEY, "status"), FETCH_KEY, how="inner", **options).join(stored, ROW_KEY)
    return JobRun(out_path, {"import": counts(obs)}), report.select(ROW_KEY, F.col(FETCH_KEY).alias("object_key"), "status", "payload_bytes")


def payload_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """New catalog snapshot with payloads fetched from the store for every candidate row."""
    images = read_table(spark, data_dir, "images")
    objects = read_table(spark, data_dir, "bucket_objects")
    out = new_work_dir(spark, "payload_import")
    run_payload_import(images, objects, out)
    return spark.read.parquet(out)


PAYLOAD_IMPORT_SQL = f"""
SELECT i.row_key, CASE WHEN o.object_key IS NOT NULL THEN o.content ELSE i.image_orig END AS image_orig,
       i.meta_location, i.meta_mimetype, i.meta_ads_id, i.meta_type, i.meta_size
FROM (SELECT *, CASE WHEN {_VISIBLE_SQL} AND length({_KEY_SQL}) > 0 THEN {_KEY_SQL} END AS fk FROM images) i
LEFT JOIN bucket_objects o ON i.fk = o.object_key
"""

def _write_note(spark: SparkSession, path: str, note) -> None:
    """Write a small JSON value as a text dataset of one line."""
    spark.createDataFrame([(json.dumps(note),)], "value string").coalesce(1).write.mode("errorifexists").text(path)


def _read_note(spark: SparkSession, path: str):
    return json.loads(spark.read.text(path).first().value)


def _read_splits(spark: SparkSession, out_path: str) -> list[str] | None:
    """The recorded split keys, or None when no plan has been committed yet."""
    plans = _committed_attempts(spark, f"{out_path}/_plan")
    return _read_note(spark, plans[0]) if plans else None


def _counters_path(attempt: str) -> str:
    return attempt.replace("/attempt=", "/counters=")


def _finished_attempts(spark: SparkSession, range_dir: str) -> list[str]:
    """Attempts at a range whose rows and counters are both committed."""
    return [a for a in _committed_attempts(spark, range_dir) if committed(spark, _counters_path(a))]


def _committed_attempts(spark: SparkSession, range_dir: str) -> list[str]:
    if not path_exists(spark, range_dir):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(range_dir)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(jpath):
        p = status.getPath().toString()
        if status.isDirectory() and p.rsplit("/", 1)[-1].startswith("attempt=") and committed(spark, p):
            done.append(p)
    return sorted(done)


def _objects_by_range(images: DataFrame, objects: DataFrame, out_path: str, splits: list[str]) -> str:
    """The folder that holds, for each key range, the objects that its rows name; made by the first run only."""
    spark = images.sparkSession
    done = _committed_attempts(spark, f"{out_path}/_objects")
    if done:
        return done[0]
    number = sum((F.when(F.col(ROW_KEY) >= split, 1).otherwise(0) for split in splits), F.lit(0))
    named = _with_fetch_key(images).select(F.col(FETCH_KEY).alias("object_key"), number.alias("part")).where(F.col("object_key").isNotNull()).distinct()
    attempt = f"{out_path}/_objects/attempt={uuid.uuid4().hex[:12]}"
    named.join(objects.select("object_key", "content"), "object_key").write.partitionBy("part").parquet(attempt)
    return attempt


def run_resumable_import(images: DataFrame, objects: DataFrame, out_path: str, *, n_ranges: int = 16,
                         max_ranges: int | None = None, **skew) -> JobRun:
    """Payload import committed range by range, so a stopped run can be resumed.

    The first run cuts the key space into `n_ranges` ranges of equal size and records the
    split keys under `out_path`.  Each range is a separate Spark write into its own fresh
    attempt folder; a range counts as done once Spark has committed both an attempt's rows
    and its counters, so half-written attempts of a stopped run, at a range or at the split
    keys, are simply ignored.  A rerun with the same
    output path reads the recorded splits, skips committed ranges and writes the rest.
    The first run also reads the table store, once, and lays down each range's objects.
    `max_ranges` limits how many ranges this run commits (a time-boxed run).  The result
    is complete when every range is committed; `resumable_snapshot` reads it back.
    Counters are stored beside each committed range, so the totals cover each row once.
    """
    spark = images.sparkSession
    splits = _read_splits(spark, out_path)
    if splits is None:
        splits = key_split_points(images, n_ranges)
        _write_note(spark, f"{out_path}/_plan/attempt={uuid.uuid4().hex[:12]}", splits)
    bounds = [None, *splits, None]
    by_range = None if isinstance(objects, str) else _objects_by_range(images, objects, out_path, splits)
    written = 0
    totals: dict[str, int] = {}
    for i in range(len(bounds) - 1):
        range_dir = f"{out_path}/range={i:05d}"
        attempts = _finished_attempts(spark, range_dir)
        if not attempts:
            if max_ranges is not None and written >= max_ranges:
                continue
            part = scan_key_range(images, bounds[i], bounds[i + 1])
            attempt = f"{range_dir}/attempt={uuid.uuid4().hex[:12]}"
            store = objects
            if by_range:
                own = f"{by_range}/part={i}"
                store = spark.read.schema("object_key string, content binary").parquet(own) if path_exists(spark, own) else objects.limit(0)
            run = run_payload_import(part, store, attempt, **skew)
            _write_note(spark, _counters_path(attempt), run.counters["import"])
            written += 1
            attempts = [attempt]
        for k, v in _read_note(spark, _counters_path(attempts[0])).items():
            totals[k] = totals.get(k, 0) + int(v)
    return JobRun(out_path, {"import": totals})


def resumable_complete(spark: SparkSession, out_path: str) -> bool:
    splits = _read_splits(spark, out_path)
    return splits is not None and all(
        _finished_attempts(spark, f"{out_path}/range={i:05d}") for i in range(len(splits) + 1))


def resumable_snapshot(spark: SparkSession, out_path: str) -> DataFrame:
    """The finished snapshot of a resumable import: one committed attempt per range."""
    splits = _read_splits(spark, out_path)
    if splits is None:
        raise RuntimeError(f"{out_path} holds no committed plan yet")
    paths = []
    for i in range(len(splits) + 1):
        attempts = _finished_attempts(spark, f"{out_path}/range={i:05d}")
        if not attempts:
            raise RuntimeError(f"range {i} of {out_path} is not committed yet")
        paths.append(attempts[0])
    return spark.read.parquet(*paths)


def payload_import_restart(spark: SparkSession, data_dir: str, n_ranges: int = 16) -> DataFrame:
    """A payload import stopped after committing half of its ranges, then resumed to the end."""
    images = read_table(spark, data_dir, "images")
    objects = read_table(spark, data_dir, "bucket_objects")
    out = new_work_dir(spark, "payload_import_resumable")
    run_resumable_import(images, objects, out, n_ranges=n_ranges, max_ranges=n_ranges // 2)
    run_resumable_import(images, objects, out, n_ranges=n_ranges)
    return resumable_snapshot(spark, out)


PAYLOAD_IMPORT_RESTART_SQL = PAYLOAD_IMPORT_SQL


# ---------------------------------------------------------------- fetch reports

def fetch_list_status(rows: DataFrame, objects: DataFrame) -> DataFrame:
    """`(row_key, object_key, status, n_bytes)` of a fetch list; only lengths cross the shuffle."""
    looked = lookup_objects(rows, objects, with_content=False)
    return looked.select(ROW_KEY, "object_key", fetch_status(F.col("found"), F.col("n_bytes")).alias("status"), "n_bytes")


def object_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row the import would fetch: found or not and the object's size."""
    images = read_table(spark, data_dir, "images")
    objects = read_table(spark, data_dir, "bucket_objects")
    return fetch_list_status(resolve_object_keys(images, "non_empty"), objects)


OBJECT_FETCH_STATUS_SQL = f"""
SELECT i.row_key, i.k AS object_key,
       CASE WHEN o.object_key IS NULL THEN 'service_error' WHEN octet_length(o.content) = 0 THEN 'zero_bytes' ELSE 'ok' END AS status,
       CAST(octet_length(o.content) AS BIGINT) AS n_bytes
FROM (SELECT row_key, {_KEY_SQL} AS k FROM images WHERE {_VISIBLE_SQL}) i
LEFT JOIN bucket_objects o ON i.k = o.object_key WHERE length(i.k) > 0
"""


def fetch_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's fetch outcomes counted by status; all three statuses always appear."""
    images = read_table(spark, data_dir, "images")
    objects = read_table(spark, data_dir, "bucket_objects")
    status = fetch_list_status(resolve_object_keys(images, "non_blank"), objects)
    totals = status.agg(*[F.count_if(F.col("status") == s).cast("bigint").alias(s) for s in (OK, ZERO_BYTES, SERVICE_ERROR)])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("status"), F.col(s).alias("n")) for s in (OK, ZERO_BYTES, SERVICE_ERROR)
    ])).alias("c")).select("c.*")


FETCH_STATUS_COUNTS_SQL = f"""
WITH f AS (
  SELECT CASE WHEN o.object_key IS NULL THEN 'service_error' WHEN octet_length(o.content) = 0 THEN 'zero_bytes' ELSE 'ok' END AS status
  FROM (SELECT row_key, {_KEY_SQL} AS k FROM images WHERE {_VISIBLE_SQL}) i
  LEFT JOIN bucket_objects o ON i.k = o.object_key WHERE {_NONBLANK})
SELECT s.status, count(f.status) AS n FROM (VALUES ('ok'), ('zero_bytes'), ('service_error')) s(status)
LEFT JOIN f ON f.status = s.status GROUP BY s.status
"""


# ---------------------------------------------------------------- exports

def export_lines(rows: DataFrame, store) -> tuple[DataFrame, DataFrame]:
    """Fetch each listed row's object and build export lines from the store's bytes.

    Returns `(lines, fetched)`: lines `(row_key, line)` for objects with at least one
    byte, and the fetched rows with their status for counting.
    """
    fetched = fetch_objects(rows, store)
    lines = fetched.where(F.col("status") == OK).select(ROW_KEY, base64_line(ROW_KEY, "content").alias("line"))
    return lines, fetched


def _run_export(rows: DataFrame, scanned_obs, store, out_path: str, num_partitions=None) -> JobRun:
    fetched = fetch_objects(rows, store)
    fetched, fetch_obs = observed(
        fetched, "fetch", attempts=True,
        objects_fetched=F.col("status") == OK,
        zero_bytes=F.col("status") == ZERO_BYTES,
        service_error=F.col("status") == SERVICE_ERROR,
        client_error=F.col("status") == "client_error",
        read_error=F.col("status") == "read_error",
    )
    lines = fetched.where(F.col("status") == OK).select(ROW_KEY, base64_line(ROW_KEY, "content").alias("line"))
    write_base64_tsv(lines, out_path, num_partitions=num_partitions)
    return JobRun(out_path, {"scan": counts(scanned_obs), "fetch": counts(fetch_obs)})


def export_payloads(images: DataFrame, store, out_path: str, start=None, stop=None,
                    num_partitions: int | None = None) -> JobRun:
    """Export the store's bytes of each visible row's object as base64 TSV at `out_path`.

    The bytes come from the store, never from the stored payload.  Counts: rows scanned,
    keys found or blank; fetches ok, zero-byte and not found.
    """
    visible = scan_key_range(images.select(ROW_KEY, *META_COLUMNS), start, stop).where(any_not_null(META_COLUMNS))
    keyed = visible.select(ROW_KEY, object_key(META_LOCATION).alias("object_key"))
    keyed, scan_obs = observed(keyed, "scan", attempts=True,
                               key_present=non_blank("object_key"),
                               key_blank=~non_blank("object_key"))
    return _run_export(keyed.where(non_blank("object_key")), scan_obs, store, out_path, num_partitions)


def _lines_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.substring_index("value", "\t", 1).alias(ROW_KEY), F.col("value").alias("line"))


def payload_export_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store's bytes of each row's object as `row_key<TAB>base64` and return the lines."""
    images = read_table(spark, data_dir, "images")
    objects = read_table(spark, data_dir, "bucket_objects")
    out = new_work_dir(spark, "payload_export")
    export_payloads(images, objects, out)
    return _lines_back(spark, out)


PAYLOAD_EXPORT_TSV_SQL = f"""
SELECT i.row_key, i.row_key || chr(9) || to_base64(o.content) AS line
FROM (SELECT row_key, {_KEY_SQL} AS k FROM images WHERE {_VISIBLE_SQL}) i
JOIN bucket_objects o ON i.k = o.object_key WHERE {_NONBLANK} AND octet_length(o.content) > 0
"""


def roundtrip_check(spark: SparkSession, export_path: str, rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Decode exported lines and compare them with the store's bytes for the same rows.

    Digests are compared, so no object bytes are shuffled.  A damaged line does not match.
    """
    back = read_base64_tsv(spark, export_path).select(
        ROW_KEY, byte_length("content").alias("n_bytes"), payload_digest("content").alias("_digest"))
    store = objects.select("object_key", payload_digest("content").alias("_expected"))
    expected = salted_join(rows, store, "object_key", how="inner").select(ROW_KEY, "_expected")
    matches = F.coalesce(F.col("_digest") == F.col("_expected"), F.lit(False))
    return back.join(expected, ROW_KEY, "left").select(ROW_KEY, "n_bytes", matches.alias("matches"))


def export_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, read the lines back and check each decodes to the store's bytes."""
    images = read_table(spark, data_dir, "images")
    objects = read_table(spark, data_dir, "bucket_objects")
    out = new_work_dir(spark, "roundtrip_export")
    export_payloads(images, objects, out)
    return roundtrip_check(spark, out, resolve_object_keys(images, "non_blank"), objects)


EXPORT_ROUNDTRIP_CHECK_SQL = f"""
SELECT i.row_key, CAST(octet_length(o.content) AS BIGINT) AS n_bytes, true AS matches
FROM (SELECT row_key, {_KEY_SQL} AS k FROM images WHERE {_VISIBLE_SQL}) i
JOIN bucket_objects o ON i.k = o.object_key WHERE {_NONBLANK} AND octet_length(o.content) > 0
"""


def recover_missing(images: DataFrame, store, out_path: str, start=None, stop=None,
                    num_partitions: int | None = None) -> JobRun:
    """Export the store's bytes for rows lacking a payload; the catalog is not repaired.

    Counts: rows scanned, payloads present, keys found or blank among rows without a
    payload; fetches ok, zero-byte and not found.
    """
    cols = [IMAGE_ORIG, *META_COLUMNS]
    rows = scan_key_range(images.select(ROW_KEY, *cols), start, stop).where(any_not_null(cols))
    keyed = rows.select(ROW_KEY, payload_present(IMAGE_ORIG).alias("_has"), object_key(META_LOCATION).alias("object_key"))
    keyed, scan_obs = observed(
        keyed, "scan", attempts=True,
        image_exists=F.col("_has"),
        key_present=~F.col("_has") & non_blank("object_key"),
        key_blank=~F.col("_has") & ~non_blank("object_key"),
    )
    candidates = keyed.where(~F.col("_has") & non_blank("object_key")).select(ROW_KEY, "object_key")
    return _run_export(candidates, scan_obs, store, out_path, num_partitions)


def missing_payload_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base64 lines of the store's bytes for rows without a payload, read back from the export."""
    images = read_table(spark, data_dir, "images")
    objects = read_table(spark, data_dir, "bucket_objects")
    out = new_work_dir(spark, "missing_recovery")
    recover_missing(images, objects, out)
    return _lines_back(spark, out)


MISSING_PAYLOAD_RECOVERY_SQL = f"""
SELECT i.row_key, i.row_key || chr(9) || to_base64(o.content) AS line
FROM (SELECT row_key, image_orig, {_KEY_SQL} AS k FROM images WHERE image_orig IS NOT NULL OR {_VISIBLE_SQL}) i
JOIN bucket_objects o ON i.k = o.object_key
WHERE {_NONBLANK} AND (i.image_orig IS NULL OR octet_length(i.image_orig) = 0) AND octet_length(o.content) > 0
"""


# ---------------------------------------------------------------- store reports

def recovery_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad: images, those lacking a payload, and those the store could restore."""
    images = read_table(spark, data_dir, "images", [ROW_KEY, META_ADS_ID, IMAGE_ORIG, META_LOCATION])
    objects = read_table(spark, data_dir, "bucket_objects")
    rows = images.where(non_empty(META_ADS_ID)).select(
        ROW_KEY, F.col(META_ADS_ID).alias("ads_id"), (~payload_present(IMAGE_ORIG)).alias("missing"),
        F.when(~payload_present(IMAGE_ORIG), object_key(META_LOCATION)).alias("object_key"),
    )
    looked = lookup_objects(rows, objects, with_content=False)
    return looked.groupBy("ads_id").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count_if("missing").cast("bigint").alias("n_missing"),
        F.count_if(F.col("missing") & (F.col("n_bytes") > 0)).cast("bigint").alias("n_recoverable"),
    )


RECOVERY_BY_AD_SQL = f"""
SELECT i.meta_ads_id AS ads_id, count(*) AS n_images,
       count(*) FILTER (WHERE i.missing) AS n_missing,
       count(*) FILTER (WHERE i.missing AND octet_length(o.content) > 0) AS n_recoverable
FROM (SELECT meta_ads_id, NOT coalesce(octet_length(image_orig) > 0, false) AS missing, {_KEY_SQL} AS k
      FROM images WHERE length(meta_ads_id) > 0) i
LEFT JOIN bucket_objects o ON i.k = o.object_key GROUP BY 1
"""


def usable_keys(images: DataFrame) -> DataFrame:
    """Distinct usable object keys named by the catalog (one row per key, partial aggregate)."""
    return images.select(object_key(META_LOCATION).alias("object_key")).where(non_blank("object_key")).distinct()


def orphan_store_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects no catalog row points at, with their size: candidates for clean-up."""
    images = read_table(spark, data_dir, "images", [META_LOCATION])
    objects = read_table(spark, data_dir, "bucket_objects")
    sized = objects.select("object_key", byte_length("content").alias("n_bytes"))
    return sized.join(usable_keys(images), "object_key", "left_anti")


ORPHAN_STORE_OBJECTS_SQL = f"""
SELECT object_key, CAST(octet_length(content) AS BIGINT) AS n_bytes FROM bucket_objects
WHERE object_key NOT IN (SELECT k FROM (SELECT {_KEY_SQL} AS k FROM images) WHERE {_NONBLANK})
"""


def dangling_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible rows whose usable object key names no object in the store."""
    images = read_table(spark, data_dir, "images")
    objects = read_table(spark, data_dir, "bucket_objects")
    rows = resolve_object_keys(images, "non_blank")
    keys = objects.select("object_key")
    return salted_join(rows, keys, "object_key", how="left_anti").select(ROW_KEY, "object_key")


DANGLING_LOCATIONS_SQL = f"""
SELECT row_key, k AS object_key FROM (SELECT row_key, {_KEY_SQL} AS k FROM images WHERE {_VISIBLE_SQL})
WHERE {_NONBLANK} AND k NOT IN (SELECT object_key FROM bucket_objects)
"""


def stored_vs_store_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose stored payload differs from the bytes of the object their location names.

    Lengths and digests are compared, so no payload bytes are shuffled.
    """
    images = read_table(spark, data_dir, "images", [ROW_KEY, IMAGE_ORIG, META_LOCATION])
    objects = read_table(spark, data_dir, "bucket_objects")
    rows = images.where(payload_present(IMAGE_ORIG)).select(
        ROW_KEY, object_key(META_LOCATION).alias("object_key"), byte_length(IMAGE_ORIG).alias("stored_bytes"),
        payload_digest().alias("_stored"),
    ).where(non_blank("object_key"))
    store = objects.select("object_key", byte_length("content").alias("object_bytes"), payload_digest("content").alias("_object"))
    return salted_join(rows, store, "object_key", how="inner").where(F.col("_stored") != F.col("_object")).select(
        ROW_KEY, "object_key", "stored_bytes", "object_bytes")


STORED_VS_STORE_DRIFT_SQL = f"""
SELECT i.row_key, i.k AS object_key, CAST(octet_length(i.image_orig) AS BIGINT) AS stored_bytes,
       CAST(octet_length(o.content) AS BIGINT) AS object_bytes
FROM (SELECT row_key, image_orig, {_KEY_SQL} AS k FROM images WHERE octet_length(image_orig) > 0) i
JOIN bucket_objects o ON i.k = o.object_key WHERE {_NONBLANK} AND i.image_orig <> o.content
"""


def unicode_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose object key misses the store only because of its Unicode normalization form.

    Only rows whose key matches no object exactly are normalized.  Pure-ASCII text is
    already in NFC, so on the store side only keys with a non-ASCII character go through the
    (vectorized) normalization helper; every store key still takes part in the join, since a
    non-ASCII row key may normalize to an ASCII one.
    """
    images = read_table(spark, data_dir, "images")
    objects = read_table(spark, data_dir, "bucket_objects")
    non_ascii = F.col("object_key").rlike(r"[^\x00-\x7F]")
    rows = resolve_object_keys(images, "non_blank")
    missing = salted_join(rows, objects.select("object_key"), "object_key", how="left_anti")
    candidates = missing.withColumn("_nfc", F.when(non_ascii, nfc("object_key")).otherwise(F.col("object_key")))
    store = (
        objects.select("object_key")
        .withColumn("_nfc", F.when(non_ascii, nfc("object_key")).otherwise(F.col("object_key")))
        .groupBy("_nfc").agg(F.min("object_key").alias("store_key"))
    )
    return salted_join(candidates, store, "_nfc", how="inner").select(ROW_KEY, "object_key", "store_key")


UNICODE_KEY_MISMATCH_SQL = f"""
WITH r AS (SELECT row_key, k FROM (SELECT row_key, {_KEY_SQL} AS k FROM images WHERE {_VISIBLE_SQL})
           WHERE {_NONBLANK} AND k NOT IN (SELECT object_key FROM bucket_objects))
SELECT r.row_key, r.k AS object_key, min(o.object_key) AS store_key
FROM r JOIN bucket_objects o ON nfc_normalize(r.k) = nfc_normalize(o.object_key)
GROUP BY r.row_key, r.k
"""


# ---------------------------------------------------------------- merge, then import

def run_location_refresh(source: DataFrame, images: DataFrame, objects: DataFrame, out_path: str, **skew) -> JobRun:
    """Merge newer locations from `source`, then import payloads from the merged locations.

    One snapshot is written; counts: location values copied, fetches found and not found.
    """
    writes, merge_obs = observed(column_writes(source, META_LOCATION), "merge", values_copied=True)
    merged = upsert_columns(images, writes)
    run = run_payload_import(merged, objects, out_path, **skew)
    return JobRun(out_path, {"merge": counts(merge_obs), **run.counters})


def location_refresh_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take newer locations from the scraped table, then fetch payloads from them: one new snapshot."""
    source = read_table(spark, data_dir, "scrape_metadata")
    images = read_table(spark, data_dir, "images")
    objects = read_table(spark, data_dir, "bucket_objects")
    out = new_work_dir(spark, "location_refresh")
    run_location_refresh(source, images, objects, out)
    return spark.read.parquet(out)


LOCATION_REFRESH_IMPORT_SQL = f"""
WITH merged AS (
  SELECT coalesce(i.row_key, s.row_key) AS row_key, i.image_orig,
         coalesce(s.meta_location, i.meta_location) AS meta_location, i.meta_mimetype, i.meta_ads_id, i.meta_type, i.meta_size
  FROM images i FULL OUTER JOIN (SELECT row_key, meta_location FROM scrape_metadata WHERE length(meta_location) > 0) s
    ON i.row_key = s.row_key)
{PAYLOAD_IMPORT_SQL.replace("FROM images)", "FROM merged)")}
"""

