"""Column names, column families and table schemas of the catalog."""

from __future__ import annotations

from pyspark.sql import types as T

ROW_KEY = "row_key"
IMAGE_ORIG = "image_orig"
META_LOCATION = "meta_location"
META_MIMETYPE = "meta_mimetype"
META_ADS_ID = "meta_ads_id"
META_TYPE = "meta_type"
META_SIZE = "meta_size"

# Column families: a scan selects families, and a row is visible to a scan only when it has
# at least one non-NULL cell in a selected family.
FAMILIES: dict[str, tuple[str, ...]] = {
    "image": (IMAGE_ORIG,),
    "meta": (META_LOCATION, META_MIMETYPE, META_ADS_ID, META_TYPE, META_SIZE),
}
META_COLUMNS = FAMILIES["meta"]
CELL_COLUMNS = FAMILIES["image"] + META_COLUMNS
CATALOG_COLUMNS = (ROW_KEY,) + CELL_COLUMNS

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField(ROW_KEY, T.StringType(), False),
        T.StructField(IMAGE_ORIG, T.BinaryType()),
        T.StructField(META_LOCATION, T.StringType()),
        T.StructField(META_MIMETYPE, T.StringType()),
        T.StructField(META_ADS_ID, T.StringType()),
        T.StructField(META_TYPE, T.StringType()),
        T.StructField(META_SIZE, T.LongType()),
    ]
)

OBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("ads_id", T.StringType(), False),
        T.StructField("image_ids", T.ArrayType(T.StringType(), False), False),
    ]
)

PUTS_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("cell_ts", T.TimestampType()),
        T.StructField("put_seq", T.LongType()),
        T.StructField("writer", T.StringType()),
    ]
)

MANIFEST_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

# Cell names used by the write log (`family:qualifier`) and the catalog column each one fills.
CELL_NAME_TO_COLUMN: dict[str, str] = {
    "meta:size": META_SIZE,
    "meta:mimetype": META_MIMETYPE,
    "meta:type": META_TYPE,
    "meta:ads_id": META_ADS_ID,
    "meta:location": META_LOCATION,
}


def family_columns(families) -> tuple[str, ...]:
    """Columns of the named families, in catalog order."""
    if isinstance(families, str):
        families = [families]
    unknown = [f for f in families if f not in FAMILIES]
    if unknown:
        raise ValueError(f"unknown column families: {unknown}")
    wanted = {c for f in families for c in FAMILIES[f]}
    return tuple(c for c in CELL_COLUMNS if c in wanted)
