"""Column expressions shared by the catalog jobs; all run JVM-side inside whole-stage codegen."""

from blobcatalog.functions.predicates import any_not_null, exists, non_blank, non_empty
from blobcatalog.functions.keys import location_origin, object_key
from blobcatalog.functions.payload import (
    base64_line,
    byte_length,
    detect_mime,
    normalized_mime,
    payload_present,
)
from blobcatalog.functions.text import is_decimal, manifest_fields

__all__ = [
    "any_not_null",
    "base64_line",
    "byte_length",
    "detect_mime",
    "exists",
    "is_decimal",
    "location_origin",
    "manifest_fields",
    "non_blank",
    "non_empty",
    "normalized_mime",
    "object_key",
    "payload_present",
]
