"""Encode texts into SentencePiece ids and decode them again.

The pieces of the models served here never hold a space marker after another character, so
no merge crosses from one marked word (leading markers and the characters up to the next
marker) into the next.  The library puts one marker before a text, so every word has one.
Each task therefore keeps a table of the distinct marked words it has met, segments each of
them once with the library, and joins the ids back by position.
`check_model` refuses a model for which this would not give the library's own ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blobcatalog.llm.words import cut_by_size, text_bytes
from blobcatalog.sources.tables import read_table

MARK = "▁"
TABLE_CHARS = 2_000_000
CHUNK_BYTES = 2_000_000


def check_model(model: bytes) -> None:
    """Raise ValueError unless marked words can be segmented apart from each other."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    parsed = proto.ModelProto()
    parsed.ParseFromString(model)
    spec = parsed.normalizer_spec
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix or not spec.escape_whitespaces:
        raise ValueError("only models that mark the text's start and every space, and change nothing else, are supported")
    if parsed.trainer_spec.model_type != proto.TrainerSpec.BPE or parsed.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("only byte-pair models that mark spaces as prefixes are supported")
    if any(MARK in p.piece.lstrip(MARK) for p in parsed.pieces):
        raise ValueError("a piece of the model crosses from one word into the next")


def marked_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The marked words of all texts in order, and the number of each text's first word (and the end).

    Every word starts with a space, which stands for a marker; an empty text has no words.
    """
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    spaced = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), MARK, " ")
    spaced = pc.if_else(pc.equal(spaced, nothing), nothing, pc.binary_join_element_wise(space, spaced, nothing))
    data, offsets = text_bytes(spaced)
    is_space = data == 32
    starts = is_space.copy()
    starts[1:] &= ~is_space[:-1]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    at = np.flatnonzero(starts)
    # The words lie end to end, so their starts are the offsets of an array over the same bytes.
    bounds = np.append(at, len(data)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    return words.dictionary_encode(), np.searchsorted(at, offsets)


class MarkedWords:
    """Ids and decoded text of the distinct marked words met so far.

    The table starts anew once its words hold `TABLE_CHARS` characters, which bounds memory.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end = self.library.eos_id()
        self.mark = [self.library.piece_to_id(MARK)]
        self.known: dict[str, tuple[np.ndarray, str]] = {}
        self.chars = 0

    def look_up(self, words: list[str]) -> list[tuple[np.ndarray, str]]:
        if self.chars > TABLE_CHARS:
            self.known, self.chars = {}, 0
        new = [w for w in words if w not in self.known]
        if new:
            # The library itself marks the start of what it encodes and drops that mark in decoding.
            ids = [x or self.mark for x in self.library.encode([w[1:] for w in new], num_threads=1)]
            texts = self.library.decode(ids, num_threads=1)
            self.known.update((w, (np.array(x, np.int32), " " + t)) for w, x, t in zip(new, ids, texts, strict=True))
            self.chars += sum(map(len, new))
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The ids of each text, the end id last, and what they decode to."""
        words, bounds = marked_words(texts)
        found = self.look_up(words.dictionary.to_pylist())
        code = words.indices.to_numpy()
        flat = np.concatenate([np.zeros(0, np.int32), *[ids for ids, _ in found]])
        sizes = np.array([len(ids) for ids, _ in found], np.int64)
        each = sizes[code]
        ends = np.concatenate([[0], np.cumsum(each)])
        place = np.repeat((np.cumsum(sizes) - sizes)[code] - ends[:-1], each) + np.arange(ends[-1])
        stops = ends[bounds]
        ids = np.insert(flat[place], stops[1:], self.end)
        lists = pa.ListArray.from_arrays(pa.array((stops + np.arange(len(stops))).astype(np.int32)), pa.array(ids, pa.int32()))
        decoded = pa.array([text for _, text in found], pa.large_string()).take(words.indices)
        data, offsets = text_bytes(decoded)
        whole = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets[bounds].astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
        return lists, pc.utf8_slice_codeunits(whole, 1).cast(pa.string())


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the ids of each text, an end id last, and the text they decode to.

    A NULL or empty text has the end id alone and decodes to an empty text.  Columns that
    `docs` already has under the names `ids` and `decoded` are replaced; all others stay.
    """
    check_model(model)
    kept = docs.drop(ids, decoded)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType())),
                           T.StructField(decoded, T.StringType())])
    at = kept.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = MarkedWords(model)
        for whole in batches:
            sizes = pc.binary_length(whole.column(at)).fill_null(0).to_numpy(zero_copy_only=False)
            for start, stop in cut_by_size(sizes, CHUNK_BYTES):
                batch = whole.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*batch.columns, *table.encode(batch.column(at))], [*batch.schema.names, ids, decoded])

    return kept.mapInArrow(encode, schema)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default `piece_bpe_32k.model` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of ids, and SHA-256 of its ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return digests(encode_texts(docs, read_model())).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def digests(encoded: DataFrame) -> DataFrame:
    """Replace `ids` and `decoded` by their count and SHA-256 digests (ids as decimals, one space between)."""
    return encoded.select(
        *[c for c in encoded.columns if c not in ("ids", "decoded")],
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
