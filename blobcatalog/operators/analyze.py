"""Running a user-supplied payload analyzer over catalog rows.

An analyzer maps payload bytes to `(col_name, data)` or None.  The factory is called once
per task, so an analyzer may hold expensive state (a model, a decoder).  Rows are streamed
through Arrow batches with `mapInArrow`; a None result skips the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from blobcatalog.functions.payload import SIGNATURES, UNKNOWN_MIME

ANALYSIS_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("col_name", T.StringType()),
    T.StructField("data", T.BinaryType()),
])


class SignatureAnalyzer:
    """Default analyzer: the MIME type from the payload's leading bytes, as `mimetype`."""

    def analyze(self, payload: bytes):
        if payload is None:
            return None
        for hex_sig, mime in SIGNATURES:
            if payload.startswith(bytes.fromhex(hex_sig)):
                return ("mimetype", mime.encode("utf-8"))
        return ("mimetype", UNKNOWN_MIME.encode("utf-8"))


def apply_analyzer(rows: DataFrame, analyzer_factory=SignatureAnalyzer, *, key: str = "row_key",
                   payload: str = "image_orig") -> DataFrame:
    """`(row_key, col_name, data)` for every row whose analyzer result is not None."""
    import pyarrow as pa

    def run(batches):
        analyzer = analyzer_factory()
        for batch in batches:
            keys = batch.column(batch.schema.get_field_index(key)).to_pylist()
            payloads = batch.column(batch.schema.get_field_index(payload)).to_pylist()
            out_k, out_n, out_d = [], [], []
            for k, p in zip(keys, payloads):
                result = analyzer.analyze(p)
                if result is None:
                    continue
                name, data = result
                out_k.append(k)
                out_n.append(name)
                out_d.append(data)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_k, pa.string()), pa.array(out_n, pa.string()), pa.array(out_d, pa.binary())],
                names=["row_key", "col_name", "data"],
            )

    return rows.select(key, payload).mapInArrow(run, ANALYSIS_SCHEMA)
