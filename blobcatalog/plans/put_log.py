"""The cell-write log: deduplication, validation, collapse to latest values and reports.

A put is identified by `put_seq`; redelivered copies share it and are identical.  The latest
put of a cell (row_key, column_name) is the one with the greatest `cell_ts`, ties broken by
the greatest `put_seq`: arrival order never decides, so a late put with an older timestamp
loses.  Collapsing is a `max` of a struct, combined map-side, so a hot row costs one partial
result per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.functions.text import is_decimal
from blobcatalog.operators.collapse import latest_cell_values
from blobcatalog.operators.counters import counts, observed
from blobcatalog.operators.ranking import PRIOR_MAX, RANK, segmented_scan
from blobcatalog.operators.upsert import upsert_columns
from blobcatalog.plans.common import JobRun
from blobcatalog.schema import CELL_NAME_TO_COLUMN, META_SIZE, ROW_KEY
from blobcatalog.sources.families import update_meta_family
from blobcatalog.sources.storage import new_work_dir, write_snapshot
from blobcatalog.sources.tables import read_table

AS_OF_CUTOFF = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)
PUT_COLUMNS = ["row_key", "column_name", "value", "cell_ts", "put_seq", "writer"]


def utc_date(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def dedupe_puts(puts: DataFrame) -> DataFrame:
    """One row per put_seq; rows are never merged across different put_seq values."""
    return puts.dropDuplicates(["put_seq"])


def put_log_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The write log with redelivered copies removed."""
    return dedupe_puts(read_table(spark, data_dir, "cell_puts")).select(*PUT_COLUMNS)


PUT_LOG_DEDUPE_SQL = "SELECT DISTINCT row_key, column_name, value, cell_ts, put_seq, writer FROM cell_puts"


def put_status(column_name="column_name", value="value") -> F.Column:
    """'bad_size' for non-decimal size writes, 'unknown_column' for unknown cells, else 'ok'."""
    col_name = F.col(column_name)
    return (
        F.when((col_name == "meta:size") & ~is_decimal(value), F.lit("bad_size"))
        .when(~col_name.isin(*CELL_NAME_TO_COLUMN), F.lit("unknown_column"))
        .otherwise(F.lit("ok"))
    )


def validate_puts(puts: DataFrame) -> DataFrame:
    """Each distinct put with its validation status."""
    return dedupe_puts(puts).withColumn("status", put_status())


def run_put_validation(puts: DataFrame, valid_path: str, quarantine_path: str) -> JobRun:
    """Write valid puts to one table and the others, with their status, to a quarantine table.

    Each write deduplicates the log itself and keeps one status, so every put lands in
    exactly one of the two tables.  Counts: valid and quarantined puts.
    """
    checked = validate_puts(puts)
    valid, valid_obs = observed(checked.where(F.col("status") == "ok").drop("status"), "valid", puts=True)
    valid.write.mode("errorifexists").parquet(valid_path)
    held, held_obs = observed(checked.where(F.col("status") != "ok"), "quarantine", puts=True,
                              bad_size=F.col("status") == "bad_size",
                              unknown_column=F.col("status") == "unknown_column")
    held.write.mode("errorifexists").parquet(quarantine_path)
    return JobRun(valid_path, {"valid": counts(valid_obs), "quarantine": counts(held_obs)})


def put_log_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every put, read back from the tables of valid and of quarantined puts."""
    out = new_work_dir(spark, "put_log_validate")
    run_put_validation(read_table(spark, data_dir, "cell_puts"), out, out + "-quarantine")
    valid = spark.read.parquet(out).select("put_seq", F.lit("ok").alias("status"))
    return valid.unionByName(spark.read.parquet(out + "-quarantine").select("put_seq", "status"))


PUT_LOG_VALIDATE_SQL = """
SELECT DISTINCT put_seq,
       CASE WHEN column_name = 'meta:size' AND NOT regexp_full_match(value, '[0-9]+') THEN 'bad_size'
            WHEN column_name NOT IN ('meta:size', 'meta:mimetype', 'meta:type', 'meta:ads_id', 'meta:location')
            THEN 'unknown_column' ELSE 'ok' END AS status
FROM cell_puts
"""


def put_log_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest value of every cell of the write log."""
    return latest_cell_values(read_table(spark, data_dir, "cell_puts"))


_LATEST_SQL = """
SELECT row_key, column_name, value, cell_ts, put_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, column_name ORDER BY cell_ts DESC, put_seq DESC) AS rn
  FROM (SELECT DISTINCT row_key, column_name, value, cell_ts, put_seq FROM cell_puts {where}))
WHERE rn = 1
"""
PUT_LOG_COLLAPSE_SQL = _LATEST_SQL.format(where="")


def put_log_as_of(spark: SparkSession, data_dir: str, cutoff: dt.datetime = AS_OF_CUTOFF) -> DataFrame:
    """The value each cell had at `cutoff` (puts with cell_ts before it; default end of 2015)."""
    puts = read_table(spark, data_dir, "cell_puts")
    return latest_cell_values(puts.where(F.col("cell_ts") < F.lit(cutoff)))


PUT_LOG_AS_OF_SQL = _LATEST_SQL.format(where="WHERE cell_ts < TIMESTAMPTZ '2016-01-01 00:00:00+00'")


def cell_updates(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn latest cell values into catalog updates and quarantined size values.

    Returns `(updates, quarantine)`: updates hold row_key and the five metadata columns
    (NULL = not written); a winning meta:size value that is not a decimal number, or too
    large for the column, writes nothing and goes to the quarantine instead.
    """
    known = latest.where(F.col("column_name").isin(*CELL_NAME_TO_COLUMN))
    fits = is_decimal("value") & F.expr("try_cast(value AS BIGINT)").isNotNull()
    bad = (F.col("column_name") == "meta:size") & ~fits
    quarantine = known.where(bad).withColumn("status", F.lit("bad_size"))
    good = known.where(~bad)
    pivoted = good.groupBy(ROW_KEY).pivot("column_name", list(CELL_NAME_TO_COLUMN)).agg(F.first("value"))
    updates = pivoted.select(
        ROW_KEY,
        *[
            (F.expr(f"try_cast(`{cell}` AS BIGINT)") if col == META_SIZE else F.col(f"`{cell}`")).alias(col)
            for cell, col in CELL_NAME_TO_COLUMN.items()
        ],
    )
    return updates, quarantine


def apply_put_log(images: DataFrame, puts: DataFrame) -> DataFrame:
    """The catalog with the latest value of every logged cell applied."""
    updates, _ = cell_updates(latest_cell_values(puts))
    return upsert_columns(images, updates)


def run_put_log_apply(images: DataFrame, puts: DataFrame, out_path: str, quarantine_path: str | None = None) -> JobRun:
    """Write the catalog with the log applied (and the quarantined size values, if asked).

    Counts: puts read, rows with updates, rows written.
    """
    read, read_obs = observed(puts, "log", puts_read=True)
    updates, quarantine = cell_updates(latest_cell_values(read))
    updates, upd_obs = observed(updates, "apply", rows_updated=True)
    snapshot, write_obs = observed(upsert_columns(images, updates), "write", rows_written=True)
    write_snapshot(snapshot, out_path)
    stages = {"log": counts(read_obs), "apply": counts(upd_obs), "write": counts(write_obs)}
    if quarantine_path:
        quarantine, q_obs = observed(quarantine, "quarantine", bad_size=True)
        quarantine.write.mode("errorifexists").parquet(quarantine_path)
        stages["quarantine"] = counts(q_obs)
    return JobRun(out_path, stages)


def put_log_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """New catalog snapshot with the latest value of every logged cell applied."""
    images = read_table(spark, data_dir, "images")
    puts = read_table(spark, data_dir, "cell_puts")
    out = new_work_dir(spark, "put_log_apply")
    run_put_log_apply(images, puts, out, out + "-quarantine")
    return spark.read.parquet(out)


PUT_LOG_APPLY_SQL = f"""
WITH latest AS ({PUT_LOG_COLLAPSE_SQL}),
u AS (
  SELECT row_key,
    max(value) FILTER (WHERE column_name = 'meta:location') AS meta_location,
    max(value) FILTER (WHERE column_name = 'meta:mimetype') AS meta_mimetype,
    max(value) FILTER (WHERE column_name = 'meta:ads_id') AS meta_ads_id,
    max(value) FILTER (WHERE column_name = 'meta:type') AS meta_type,
    max(TRY_CAST(value AS BIGINT)) FILTER (WHERE column_name = 'meta:size' AND regexp_full_match(value, '[0-9]+')) AS meta_size
  FROM latest GROUP BY row_key),
w AS (SELECT * FROM u WHERE meta_location IS NOT NULL OR meta_mimetype IS NOT NULL OR meta_ads_id IS NOT NULL
                          OR meta_type IS NOT NULL OR meta_size IS NOT NULL)
SELECT coalesce(i.row_key, w.row_key) AS row_key, i.image_orig,
       coalesce(w.meta_location, i.meta_location) AS meta_location,
       coalesce(w.meta_mimetype, i.meta_mimetype) AS meta_mimetype,
       coalesce(w.meta_ads_id, i.meta_ads_id) AS meta_ads_id,
       coalesce(w.meta_type, i.meta_type) AS meta_type,
       coalesce(w.meta_size, i.meta_size) AS meta_size
FROM images i FULL OUTER JOIN w ON i.row_key = w.row_key
"""


def late_puts(puts: DataFrame) -> DataFrame:
    """Puts that arrived after a put of the same cell with a newer timestamp.

    max_prior_ts is the greatest cell_ts among the cell's puts with a smaller put_seq,
    computed by a segmented scan so a hot cell is spread over many tasks.  Copies of a put
    are removed after the (much smaller) late set is found.
    """
    scanned, _ = segmented_scan(
        puts.select("put_seq", "row_key", "column_name", "cell_ts"),
        ["row_key", "column_name"], ["put_seq"], value_col="cell_ts",
    )
    late = scanned.where(F.col(PRIOR_MAX) > F.col("cell_ts"))
    return late.select("put_seq", "row_key", "column_name", "cell_ts", F.col(PRIOR_MAX).alias("max_prior_ts")).dropDuplicates(["put_seq"])


def late_put_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts whose timestamp is older than an earlier-arrived put of the same cell."""
    return late_puts(read_table(spark, data_dir, "cell_puts"))


LATE_PUT_REPORT_SQL = """
SELECT put_seq, row_key, column_name, cell_ts, max_prior_ts FROM (
  SELECT *, max(cell_ts) OVER (PARTITION BY row_key, column_name ORDER BY put_seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
  FROM (SELECT DISTINCT put_seq, row_key, column_name, cell_ts FROM cell_puts))
WHERE max_prior_ts > cell_ts
"""


def cell_history(puts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """`(row_key, column_name, valid_from, valid_to, value)`: each value of each cell with the time it held.

    Puts are ordered by their write time, so late ones fall into place; of several at one time
    the greatest put_seq counts.  A put that repeats the value before it goes on with its span.
    valid_to is NULL for a cell's latest value.  A cell's puts are ranked over many tasks and
    then meet their neighbours by rank, so a cell with a third of all puts is no bottleneck.
    """
    cell = ["row_key", "column_name"]
    written = puts.groupBy(*cell, "cell_ts").agg(F.max_by("value", "put_seq").alias("value"))
    ranked, _ = segmented_scan(written, cell, ["cell_ts"], num_partitions=num_partitions)
    before = ranked.select(*cell, (F.col(RANK) + 1).alias(RANK), F.col("value").alias("_before"), F.lit(True).alias("_follows"))
    begins = ranked.join(before, [*cell, RANK], "left").where(F.col("_follows").isNull() | ~F.col("value").eqNullSafe(F.col("_before")))
    # From the last span to the first, the greatest negated time so far is that of the span that follows.
    spans, _ = segmented_scan(begins.select(*cell, "cell_ts", "value", (-F.unix_micros("cell_ts")).alias("_back")), cell, ["_back"],
                              value_col="_back", num_partitions=num_partitions)
    return spans.select(*cell, F.col("cell_ts").alias("valid_from"), F.timestamp_micros(-F.col(PRIOR_MAX)).alias("valid_to"), "value")


def cell_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that each logged cell ever had, with the time span in which it held."""
    return cell_history(read_table(spark, data_dir, "cell_puts"))


CELL_VALUE_HISTORY_SQL = """
WITH written AS (
  SELECT row_key, column_name, cell_ts, arg_max(value, put_seq) AS value FROM cell_puts GROUP BY ALL),
begins AS (
  SELECT * FROM written
  WINDOW cell AS (PARTITION BY row_key, column_name ORDER BY cell_ts)
  QUALIFY value IS DISTINCT FROM lag(value) OVER cell OR row_number() OVER cell = 1)
SELECT row_key, column_name, cell_ts AS valid_from,
       lead(cell_ts) OVER (PARTITION BY row_key, column_name ORDER BY cell_ts) AS valid_to, value
FROM begins
"""


def put_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells written at the same timestamp with different values."""
    puts = read_table(spark, data_dir, "cell_puts")
    return (
        puts.groupBy(ROW_KEY, "column_name", "cell_ts")
        .agg(F.count_distinct("put_seq").alias("n_puts"), F.sort_array(F.collect_set("value")).alias("values"))
        .where(F.size("values") >= 2)
    )


PUT_CONFLICTS_SQL = """
SELECT row_key, column_name, cell_ts, count(DISTINCT put_seq) AS n_puts, list_sort(list_distinct(list(value))) AS "values"
FROM cell_puts GROUP BY row_key, column_name, cell_ts HAVING count(DISTINCT value) >= 2
"""


def writer_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per writer (NULL is a group) and UTC day: distinct puts and distinct rows written."""
    puts = read_table(spark, data_dir, "cell_puts", ["writer", "cell_ts", "put_seq", ROW_KEY])
    return puts.groupBy("writer", utc_date("cell_ts").alias("day")).agg(
        F.count_distinct("put_seq").alias("n_puts"), F.count_distinct(ROW_KEY).alias("n_rows")
    )


WRITER_DAILY_ACTIVITY_SQL = """
SELECT writer, CAST(cell_ts AS DATE) AS day, count(DISTINCT put_seq) AS n_puts, count(DISTINCT row_key) AS n_rows
FROM cell_puts GROUP BY 1, 2
"""


def log_changes(images: DataFrame, puts: DataFrame) -> DataFrame:
    """Every catalog cell that applying the write log changes, with old and new value.

    One row per (row_key, column) whose value after applying the log differs from before
    (NULL compared as a value); values are text, sizes as decimal digits.  change is
    'inserted' for keys not yet in the catalog, else 'overwritten'.  Quarantined size values
    write nothing and so change nothing.
    """
    updates, _ = cell_updates(latest_cell_values(puts))
    cols = list(CELL_NAME_TO_COLUMN.values())
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ]))
    new = updates.select(ROW_KEY, stack.alias("c")).select(ROW_KEY, "c.column_name", F.col("c.value").alias("new_value")) \
        .where(F.col("new_value").isNotNull())
    old = images.select(ROW_KEY, *cols, F.lit(True).alias("_in_catalog")).select(
        ROW_KEY, "_in_catalog", stack.alias("c")
    ).select(ROW_KEY, "_in_catalog", "c.column_name", F.col("c.value").alias("old_value"))
    joined = new.join(old, [ROW_KEY, "column_name"], "left")
    return joined.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        ROW_KEY, "column_name", "old_value", "new_value",
        F.when(F.col("_in_catalog"), F.lit("overwritten")).otherwise(F.lit("inserted")).alias("change"),
    )


def put_log_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What applying the write log changes in the catalog: each changed cell, old and new value."""
    return log_changes(read_table(spark, data_dir, "images"), read_table(spark, data_dir, "cell_puts"))


PUT_LOG_CHANGE_LOG_SQL = f"""
WITH latest AS ({PUT_LOG_COLLAPSE_SQL}),
new AS (
  SELECT row_key, CASE column_name WHEN 'meta:size' THEN 'meta_size' WHEN 'meta:mimetype' THEN 'meta_mimetype'
                  WHEN 'meta:type' THEN 'meta_type' WHEN 'meta:ads_id' THEN 'meta_ads_id' ELSE 'meta_location' END AS column_name,
         CASE WHEN column_name = 'meta:size' THEN CAST(TRY_CAST(value AS BIGINT) AS VARCHAR) ELSE value END AS new_value
  FROM latest
  WHERE column_name IN ('meta:size', 'meta:mimetype', 'meta:type', 'meta:ads_id', 'meta:location')
    AND (column_name <> 'meta:size' OR (regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL))),
old AS (
  SELECT row_key, 'meta_size' AS column_name, CAST(meta_size AS VARCHAR) AS old_value FROM images
  UNION ALL SELECT row_key, 'meta_mimetype', meta_mimetype FROM images
  UNION ALL SELECT row_key, 'meta_type', meta_type FROM images
  UNION ALL SELECT row_key, 'meta_ads_id', meta_ads_id FROM images
  UNION ALL SELECT row_key, 'meta_location', meta_location FROM images)
SELECT n.row_key, n.column_name, o.old_value, n.new_value,
       CASE WHEN n.row_key IN (SELECT row_key FROM images) THEN 'overwritten' ELSE 'inserted' END AS change
FROM new n LEFT JOIN old o ON n.row_key = o.row_key AND n.column_name = o.column_name
WHERE o.old_value IS DISTINCT FROM n.new_value
"""


def run_put_log_apply_families(spark: SparkSession, family_dir: str, puts: DataFrame, out_dir: str) -> dict[str, str]:
    """Apply the write log to a per-family catalog: only the metadata dataset is rewritten."""
    return update_meta_family(spark, family_dir, lambda meta: apply_put_log(meta, puts), out_dir)
