"""Reading the catalog's tables and writing snapshots, text exports and work tables."""

from blobcatalog.sources.tables import read_table, table_path
from blobcatalog.sources.storage import (
    committed,
    new_work_dir,
    work_root,
    write_snapshot,
)
from blobcatalog.sources.textio import read_base64_tsv, read_manifest_text, write_base64_tsv

__all__ = [
    "committed",
    "new_work_dir",
    "read_base64_tsv",
    "read_manifest_text",
    "read_table",
    "table_path",
    "work_root",
    "write_base64_tsv",
    "write_snapshot",
]
