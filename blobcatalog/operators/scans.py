"""Catalog scans: by column family, by key range and by typed, renamed cells.

A row is visible to a scan only when it has at least one non-NULL cell among the selected
columns, the way a wide-column store returns only rows with a cell in the scanned families.
Column selection prunes the Parquet scan (metadata jobs never read the payload column) and
key bounds become Parquet-pushed range filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobcatalog.functions.predicates import any_not_null
from blobcatalog.schema import ROW_KEY, family_columns


def _bound(value) -> str | None:
    """A blank bound (None, '' or white space only) is open."""
    if value is None or str(value).strip() == "":
        return None
    return str(value)


def key_range_condition(start=None, stop=None, key: str = ROW_KEY):
    """Keys in [start, stop) compared as strings in byte order; blank bounds are open."""
    start, stop = _bound(start), _bound(stop)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(key) >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col(key) < F.lit(stop))
    return cond


def scan_key_range(table: DataFrame, start=None, stop=None, key: str = ROW_KEY) -> DataFrame:
    """Rows whose key lies in [start, stop) in byte order (not numeric order)."""
    start, stop = _bound(start), _bound(stop)
    if start is None and stop is None:
        return table
    return table.where(key_range_condition(start, stop, key))


def scan_families(table: DataFrame, families, start=None, stop=None) -> DataFrame:
    """Key and the columns of the chosen families, for rows with a cell in them."""
    cols = family_columns(families)
    scanned = scan_key_range(table.select(ROW_KEY, *cols), start, stop)
    return scanned.where(any_not_null(cols))


def scan_cells(table: DataFrame, columns, start=None, stop=None) -> DataFrame:
    """Key and the named cells, for rows with at least one of them."""
    cols = list(columns)
    scanned = scan_key_range(table.select(ROW_KEY, *cols), start, stop)
    return scanned.where(any_not_null(cols))


def scan_columns(table: DataFrame, columns: dict, key_alias: str = "id") -> DataFrame:
    """Load the key and named cells typed and renamed: `{column: (alias, type)}`.

    Rows with none of the cells are not returned; NULL stays NULL.
    """
    names = list(columns)
    visible = table.select(ROW_KEY, *names).where(any_not_null(names))
    return visible.select(
        F.col(ROW_KEY).alias(key_alias),
        *[F.col(c).cast(t).alias(alias) for c, (alias, t) in columns.items()],
    )


def list_row_keys(table: DataFrame, columns) -> DataFrame:
    """Keys of the rows that hold at least one of the named cells."""
    return scan_cells(table, columns).select(ROW_KEY)


__all__ = [
    "key_range_condition",
    "list_row_keys",
    "scan_cells",
    "scan_columns",
    "scan_families",
    "scan_key_range",
]
