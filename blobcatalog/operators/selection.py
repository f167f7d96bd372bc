"""Row selections of the catalog jobs: fetch lists, present cells, missing and untyped payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobcatalog.functions.keys import object_key
from blobcatalog.functions.payload import payload_present
from blobcatalog.functions.predicates import any_not_null, non_blank, non_empty
from blobcatalog.operators.scans import scan_key_range
from blobcatalog.schema import (
    IMAGE_ORIG,
    META_ADS_ID,
    META_COLUMNS,
    META_LOCATION,
    META_MIMETYPE,
    ROW_KEY,
)

KEY_TESTS = {"non_blank": non_blank, "non_empty": non_empty}


def visible_meta(table: DataFrame, extra=(), start=None, stop=None) -> DataFrame:
    """Rows with at least one non-NULL metadata cell: the view of a `meta` family scan."""
    cols = [ROW_KEY, *META_COLUMNS, *[c for c in extra if c not in META_COLUMNS]]
    return scan_key_range(table.select(*cols), start, stop).where(any_not_null(META_COLUMNS))


def resolve_object_keys(table: DataFrame, test: str = "non_blank", start=None, stop=None) -> DataFrame:
    """The fetch list `(row_key, object_key)` of rows visible to a metadata scan.

    `test` decides which keys count: 'non_blank' (the export) or 'non_empty' (the import,
    where a key of only white space is still a key).
    """
    if test not in KEY_TESTS:
        raise ValueError(f"test must be one of {sorted(KEY_TESTS)}")
    keyed = visible_meta(table, start=start, stop=stop).select(
        ROW_KEY, object_key(META_LOCATION).alias("object_key")
    )
    return keyed.where(KEY_TESTS[test]("object_key"))


def select_present(table: DataFrame, column: str) -> DataFrame:
    """Rows whose cell is non-empty (at least one character; white space counts)."""
    return table.select(ROW_KEY, column).where(non_empty(column))


def ad_pairs(table: DataFrame, start=None, stop=None) -> DataFrame:
    """Current (ads_id, row_key) pairs: rows whose ad id is non-empty, compared exactly."""
    rows = scan_key_range(table.select(ROW_KEY, META_ADS_ID), start, stop)
    return select_present(rows, META_ADS_ID).select(F.col(META_ADS_ID).alias("ads_id"), ROW_KEY)


def find_missing(table: DataFrame, start=None, stop=None) -> DataFrame:
    """Rows with an absent or empty payload and a non-blank object key: `(row_key, object_key)`.

    Only rows with at least one non-NULL cell are scanned.
    """
    cols = [IMAGE_ORIG, *META_COLUMNS]
    rows = scan_key_range(table.select(ROW_KEY, *cols), start, stop).where(any_not_null(cols))
    keyed = rows.select(
        ROW_KEY, IMAGE_ORIG, object_key(META_LOCATION).alias("object_key")
    )
    return keyed.where(~payload_present(IMAGE_ORIG) & non_blank("object_key")).select(ROW_KEY, "object_key")


def select_untyped(table: DataFrame, start=None, stop=None) -> DataFrame:
    """Rows with a present payload and a blank MIME type: `(row_key, image_orig)`."""
    rows = scan_key_range(table.select(ROW_KEY, IMAGE_ORIG, META_MIMETYPE), start, stop)
    return rows.where(payload_present(IMAGE_ORIG) & ~non_blank(META_MIMETYPE)).select(ROW_KEY, IMAGE_ORIG)
