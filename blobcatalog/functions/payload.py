"""Payload expressions: presence, length, format detection and base64 export lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File signatures (leading bytes, hex) and the MIME type each one means.  Anything else,
# WebP included, is reported as application/octet-stream.
SIGNATURES: tuple[tuple[str, str], ...] = (
    ("FFD8FF", "image/jpeg"),
    ("89504E470D0A1A0A", "image/png"),
    ("474946383761", "image/gif"),  # "GIF87a"
    ("474946383961", "image/gif"),  # "GIF89a"
)
UNKNOWN_MIME = "application/octet-stream"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_present(c) -> Column:
    """Payload is not NULL and has at least one byte."""
    return F.coalesce(F.octet_length(_col(c)) > 0, F.lit(False))


def byte_length(c) -> Column:
    """Byte length as BIGINT (NULL for NULL)."""
    return F.octet_length(_col(c)).cast("bigint")


def detect_mime(c) -> Column:
    """MIME type detected from the payload's leading bytes (NULL for a NULL payload)."""
    payload = _col(c)
    expr = None
    for hex_sig, mime in SIGNATURES:
        cond = F.startswith(payload, F.lit(bytes.fromhex(hex_sig)))
        expr = F.when(cond, F.lit(mime)) if expr is None else expr.when(cond, F.lit(mime))
    return F.when(payload.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(UNKNOWN_MIME))
    )


def normalized_mime(c) -> Column:
    """Declared MIME type without parameters (from the first ';') or white space around it, lower-cased.

    White space is Unicode's: tabs, line breaks and no-break spaces count.
    """
    raw = _col(c)
    return F.lower(F.regexp_replace(F.substring_index(raw, ";", 1), r"(?U)^\s+|\s+$", ""))


def base64_text(c) -> Column:
    """Standard base64 with padding and without line breaks, however long the value.

    Spark's `base64` may wrap its output every 76 characters with CRLF; the base64
    alphabet has neither character, so removing them restores the unwrapped encoding.
    """
    return F.translate(F.base64(_col(c)), "\r\n", "")


def base64_line(key, content) -> Column:
    """Export line: key, a tab, then the content in unwrapped base64.

    A key holding a tab, carriage return or line feed would corrupt the line format, so such
    a key fails the job instead of writing a broken line.
    """
    k = _col(key)
    bad = k.rlike("[\t\r\n]")
    line = F.concat(k, F.lit("\t"), base64_text(content))
    return F.when(bad, F.raise_error(F.concat(F.lit("row key holds a tab or line break: "), F.to_json(F.struct(k))))).otherwise(line)
