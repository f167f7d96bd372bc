"""Spark jobs that maintain a keyed catalog of binary objects (images) and their metadata.

The catalog is a Parquet table with one row per image: a unique text ``row_key``, the stored
payload ``image_orig`` and metadata cells ``meta_*``.  The jobs import payloads from an object
store or a manifest, audit and re-export missing payloads, export base64 text, build an
inverted ad index, merge metadata between tables, apply a cell-write log and backfill sizes
and MIME types.  Everything is expressed with DataFrames so Spark plans, partitions and
shuffles the work.
"""

__version__ = "0.1.0"
