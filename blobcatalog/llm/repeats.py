"""Remove text that an earlier document holds too, found by sorting suffixes.

Every run of `LENGTH` bytes belongs to its anchor, the smallest-hashed piece of `PIECE`
bytes within it, so equal runs have equal anchors.  Texts are cut into stretches of runs
with one anchor, and stretches are dealt to tasks by anchor.  A task drops stretches whose
anchor only one document has, builds the suffix array of the rest by induced sorting, and
reads from neighbours in it which runs are equal and which document has each run first.
The runs that a smaller key has are then merged per document and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blobcatalog.llm.blocks import pack, unpack
from blobcatalog.llm.suffixes import equal_runs, suffix_array
from blobcatalog.llm.words import byte_hashes, cut_by_size, joined_batches, mix, text_bytes, text_chunks
from blobcatalog.sources.tables import read_table

LENGTH = 50
PIECE = 8
#: A run has at least this many bytes besides its anchor on one side of it.
SIDE = (LENGTH - PIECE) // 2
#: Bytes of text cut into stretches at a time.
CHUNK_BYTES = 1_500_000
#: Bytes of text that make up one packet for a task, and the most whose stretches are dealt at once.
PACKET_BYTES, MOST_BYTES = 16_000, 16_000_000
#: Bytes of text per task; their stretches take about four times as much.
TASK_BYTES = 8_000_000
#: Bytes of stretches hashed, and of shared stretches sorted, at a time.
HASH_BYTES, SORT_BYTES = 1_000_000, 1_000_000
#: Runs whose documents are compared at a time; a common passage has as many as there are documents.
COMPARED_RUNS = 500_000
PLACE_BITS = np.uint64(24)


def _expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, `length` numbers each."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, document number, start and end of every stretch of runs with one anchor."""
    hashes = byte_hashes(data)
    n = len(data) - LENGTH + 1
    # The upper bits decide; among equal pieces the first counts.  A text longer than the
    # place bits can hold repeats places, which only cuts stretches where they start anew.
    least = (hashes(np.arange(len(data) - PIECE + 1), PIECE) >> PLACE_BITS << PLACE_BITS) | (
        np.arange(len(data) - PIECE + 1, dtype=np.uint64) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1)))
    width, pieces = 1, LENGTH - PIECE + 1
    while width < pieces:
        step = min(width, pieces - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    doc = np.searchsorted(offsets, np.arange(n), side="right") - 1
    whole = np.arange(n) + LENGTH <= offsets[doc + 1]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new & whole)
    ends = np.append(np.flatnonzero(new), n)
    last = np.minimum(ends[np.searchsorted(ends, first, side="right")], offsets[doc[first] + 1] - LENGTH + 1)
    return mix(least[first] >> PLACE_BITS), doc[first], first, last + LENGTH - 1


def _deal(tasks: int):
    # More tasks get their stretches from more text at a time, so that a packet keeps its size as the table grows.
    at_once = max(CHUNK_BYTES, min(tasks * PACKET_BYTES, MOST_BYTES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(joined_batches(batches, at_once), at_once):
            data, offsets = text_bytes(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            found = []
            for a, b in cut_by_size(np.diff(offsets), CHUNK_BYTES):
                part = data[offsets[a]:offsets[b]]
                if len(part) >= LENGTH:
                    anchors, doc, start, end = _stretches(part, offsets[a:b + 1] - offsets[a])
                    found.append(((anchors % np.uint64(tasks)).astype(np.int32), byte_hashes(part)(start, end - start),
                                  doc + a, start + offsets[a], end + offsets[a]))
            if not found:
                continue
            to, content, doc, start, end = map(np.concatenate, zip(*found, strict=True))
            order = np.argsort(to, kind="stable")
            cuts = np.searchsorted(to[order], np.arange(tasks + 1))
            used, rows = np.flatnonzero(np.diff(cuts)), []
            for task in used:
                at = order[cuts[task]:cuts[task + 1]]
                _, one, same = np.unique(content[at], return_index=True, return_inverse=True)
                # Copies within the chunk are sent as numbers of the stretch, not as text.
                once = at[np.sort(one)]
                number = np.argsort(np.argsort(one))[same].astype(np.int32)
                text = data[_expand(start[once], end[once] - start[once])]
                rows.append(pack((end[once] - start[once]).astype(np.int32), text, number,
                                 np.diff(ids[doc[at]], prepend=0), (start[at] - offsets[doc[at]]).astype(np.int32), level=3))
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(rows, pa.binary())], ["task", "stretches"])

    return deal


def _hashed(text: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of each stretch: its text, its anchor, and the anchor with `SIDE` bytes before or after it (0 if cut off)."""
    content, anchor, left, right = np.zeros((4, len(begin)), np.uint64)
    cuts = np.unique(np.searchsorted(begin, np.arange(0, len(text) + HASH_BYTES, HASH_BYTES)))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        at = begin[a:b] - begin[a]
        hashes = byte_hashes(text[begin[a]:begin[b - 1] + length[b - 1]])
        content[a:b] = hashes(at, length[a:b])
        pieces = _expand(at, np.full(b - a, LENGTH - PIECE + 1))
        pieces = (hashes(pieces, PIECE) >> PLACE_BITS).reshape(b - a, -1)
        anchor[a:b], place = pieces.min(axis=1), pieces.argmin(axis=1)
        before, after = np.flatnonzero(place >= SIDE), np.flatnonzero(place + PIECE + SIDE <= length[a:b])
        left[a + before] = hashes((at + place - SIDE)[before], PIECE + SIDE)
        right[a + after] = hashes((at + place)[after], PIECE + SIDE)
    return content, anchor, left, right


def _range(groups: np.ndarray, n: int, values: np.ndarray, most: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Smallest of `values` and largest of `most` (or of `values`) in each of n groups."""
    low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min)
    np.minimum.at(low, groups, values)
    np.maximum.at(high, groups, values if most is None else most)
    return low, high


def _repeated(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """`id, start, end` of the text that each document shares with one of a smaller id."""
    lengths, texts, numbers, ids, starts, known = [], [], [], [], [], 0
    for row in rows["stretches"]:
        length, text, number, id_steps, start = unpack(row)
        lengths.append(length)
        texts.append(text)
        numbers.append(number.astype(np.int64) + known)
        ids.append(np.cumsum(id_steps))
        starts.append(start)
        known += len(length)
    length, text, number, id_, start = map(np.concatenate, (lengths, texts, numbers, ids, starts))
    begin = np.cumsum(length) - length
    content, anchor, left, right = _hashed(text, begin, length)
    _, one, same = np.unique(content, return_index=True, return_inverse=True)
    length, begin, anchor, number = length[one].astype(np.int64), begin[one], anchor[one], same[number]
    # A run repeats only where several documents have its anchor with what lies on one side of it.
    low, high = _range(number, len(one), id_)
    shared = np.zeros(len(one), bool)
    for side in (left[one], right[one]):
        _, group = np.unique(side, return_inverse=True)
        first, last = _range(group, len(one), low, high)
        shared |= (first < last)[group] & (side > 0)
    parts = int(length[shared].sum()) // SORT_BYTES + 1
    part = np.where(shared, mix(anchor) % np.uint64(parts), np.uint64(parts)).astype(np.int64)
    found = [pd.DataFrame({"id": [], "start": [], "end": []}, dtype=np.int64)]
    for i in range(parts):
        own, entries = part == i, part[number] == i
        if own.any():
            renumber = np.cumsum(own) - 1
            found.append(_sorted_out(text[_expand(begin[own], length[own])], length[own], low[own],
                                     renumber[number[entries]], id_[entries], start[entries]))
    return pd.concat(found)


def _sorted_out(text: np.ndarray, length: np.ndarray, low: np.ndarray, number: np.ndarray, id_: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """The result for stretches that lie end to end in `text`.

    `length` and `low`, the smallest id that has it, are given by stretch; documents `id_` have stretch `number` at `start`.
    """
    runs = length - LENGTH + 1
    begin = np.cumsum(length) - length
    holder = np.full(len(text), -1, np.int32)  # the stretch whose run starts here
    holder[_expand(begin, runs)] = np.repeat(np.arange(len(length)), runs)
    order = suffix_array(text, LENGTH)
    order = order[holder[order] >= 0]
    equal = equal_runs(text, order, LENGTH)
    earliest, _ = _range(equal, equal[-1] + 1, low[holder[order]])
    by_place = np.full(len(text), np.iinfo(np.int64).max)
    by_place[order] = earliest[equal]
    out = []
    for a, b in cut_by_size(runs[number], COMPARED_RUNS):  # every document compares its own id with the first one of each run
        n, i, s = number[a:b], id_[a:b], start[a:b]
        at, entry = _expand(begin[n], runs[n]), np.repeat(np.arange(len(n)), runs[n])
        repeats = by_place[at] < i[entry]
        edge = np.append(True, entry[1:] != entry[:-1])
        opens = np.flatnonzero(repeats & (edge | ~np.append(False, repeats[:-1])))
        closes = np.flatnonzero(repeats & (np.append(edge[1:], True) | ~np.append(repeats[1:], False)))
        shift = s[entry[opens]] - begin[n][entry[opens]]
        out.append(pd.DataFrame({"id": i[entry[opens]], "start": at[opens] + shift, "end": at[closes] + shift + LENGTH}))
    return pd.concat(out)


def _shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the last column, the text, for its way through the shuffle."""
    for batch in batches:
        packed = [None if t is None else zstandard.compress(t.encode(), 1) for t in batch.columns[-1].to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packed, pa.binary())], [*batch.schema.names[:-1], "_packed"])


def _whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span widened so that it splits no character."""
    while start > 0 and data[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool = False) -> Iterator[pa.RecordBatch]:
    """Turn the last two columns, packed text and found spans, into text, merged spans and what is left."""
    for whole in batches:
        for first in range(0, whole.num_rows, 512):
            batch = whole.slice(first, 512)
            texts, spans, left = [], [], []
            for packed, found in zip(*[c.to_pylist() for c in batch.columns[-2:]], strict=True):
                data, merged = b"" if packed is None else zstandard.decompress(packed), []
                for start, end in sorted((s["start"], min(s["end"], len(data))) for s in found or []):
                    if whole_characters and start < end:
                        start, end = _whole_characters(data, start, end)
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    elif start < end:
                        merged.append({"start": start, "end": end})
                edges = [0, *[x for s in merged for x in (s["start"], s["end"])], len(data)]
                texts.append(None if packed is None else data.decode())
                spans.append(merged)
                left.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(texts, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(left, pa.binary())],
                [*batch.schema.names[:-2], "_text", "removed_spans", "kept_bytes"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", *, whole_characters: bool = False) -> DataFrame:
    """Add `removed_spans` (byte offsets) and `kept_bytes` to every document.

    A byte is removed if a run of `LENGTH` bytes over it also occurs in a document with a
    smaller key; overlapping runs count, and all are judged on the texts as given.  NULL
    counts as an empty text.  Keys are whole numbers and should be unique: rows with equal
    keys do not repeat each other, and lose what any of them would lose.  Rows with a NULL
    key lose nothing and nothing is removed on their account.  With `whole_characters`, a
    character that would lose some of its bytes goes as a whole, so `kept_bytes` is a text.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = max(1, -(-total // TASK_BYTES))
    dealt = texts.mapInArrow(_deal(tasks), "task int, stretches binary")
    found = dealt.repartition(tasks, "task").groupBy("task").applyInPandas(_repeated, "id bigint, start bigint, end bigint")
    spans = found.groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("start", "end")).alias("_found"))
    plain = docs.drop("removed_spans", "kept_bytes")
    others = [f for f in plain.schema if f.name != text]
    packed = plain.select(*[f.name for f in others], F.col(text).alias("_text")) \
        .mapInArrow(_shrink, T.StructType([*others, T.StructField("_packed", T.BinaryType())]))
    joined = packed.join(spans, F.col(key).cast("bigint") == F.col("_id"), "left").drop("_id")
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*others, T.StructField("_text", T.StringType()), T.StructField("removed_spans", T.ArrayType(span)),
                           T.StructField("kept_bytes", T.BinaryType())])
    return joined.mapInArrow(partial(_cut, whole_characters=whole_characters), schema).withColumnRenamed("_text", text).select(*plain.columns, "removed_spans", "kept_bytes")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, the bytes and spans removed as repeats, and a digest of what is left."""
    docs = remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept_bytes")).alias("n_removed"),
                       F.size("removed_spans").cast("bigint").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
