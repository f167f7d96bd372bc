"""Words of a text: maximal runs of characters other than space and U+0009 to U+000D.

`words` is a column expression; `hashed_words` does the same for whole Arrow columns inside
a task, where a word is a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAPS = "\t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a NULL or blank text."""
    spaced = F.coalesce(text, F.lit(""))
    for gap in GAPS:
        spaced = F.replace(spaced, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def keep_rows(docs: DataFrame, condition: Column) -> DataFrame:
    """Rows for which a costly condition holds.

    The optimizer moves plain filters below the columns they read and computes those again
    within the filter, which for array functions can mean once per element.  It leaves
    `explode` where it is, so each row is repeated once or not at all.
    """
    return docs.withColumn("_keep", F.explode(F.when(condition, F.array(F.lit(True))))).drop("_keep")


def text_chunks(batches: Iterator[pa.RecordBatch], max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches with a string column `text` into runs of rows of about `max_bytes` of text.

    A longer text stays whole, in a run of its own, so working memory follows the longest text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index("text")
        texts = batch.column(at).cast(pa.large_string()).fill_null("")
        batch = pa.RecordBatch.from_arrays(
            [texts if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)
        for start, stop in cut_by_size(np.diff(_offsets(texts)), max_bytes):
            yield batch.slice(start, stop - start)


def joined_batches(batches: Iterator[pa.RecordBatch], least_bytes: int) -> Iterator[pa.RecordBatch]:
    """Put batches together until they hold `least_bytes` or more; the last ones may hold less."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= least_bytes:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, size = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def cut_by_size(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Start and end of runs whose sizes add up to at most `most`; a larger one forms a run of its own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield start, stop
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    buffer = texts.buffers()[1]
    if buffer is None or not len(texts):
        return np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(buffer, np.int64)[texts.offset: texts.offset + len(texts) + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset where each text starts (and the end)."""
    offsets = _offsets(texts)
    buffer = texts.buffers()[2]
    if buffer is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_GAP = np.zeros(256, bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    return values


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(n + n // 4, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def byte_hashes(data: np.ndarray, lower: bool = False) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function from starts and lengths to the hashes of those stretches of `data`."""
    power, inverse = _power_tables(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[data] * power[:len(data)], out=prefix[1:])

    def hashes(starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((prefix[starts + lengths] - prefix[starts]) * inverse[starts] + np.asarray(lengths).astype(np.uint64))

    return hashes


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in `text_bytes` output, and the number of each text's first word (and the end)."""
    n = len(data)
    inside = ~_GAP[data]
    first = np.zeros(n + 1, bool)  # a text starts here, so a word cannot go on from before
    first[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:n]
    ends[:-1] &= ~inside[1:] | first[1:n]
    s = np.flatnonzero(starts)
    return s, np.flatnonzero(ends) + 1, np.searchsorted(s, offsets)


def hashed_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word of all texts in order, number of each text's first word and the end).

    A word's hash depends on its bytes alone; with `lower`, A-Z count as a-z.
    """
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_places(data, offsets)
    return byte_hashes(data, lower)(starts, ends - starts), bounds


def shingles(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `n` words within each text; a text of fewer words gives one run.

    A text without words gives none.  Returns the hashes and each text's bounds among them.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    starts = np.repeat(bounds[:-1] - out_bounds[:-1], runs) + np.arange(out_bounds[-1])
    used = np.minimum(np.repeat(counts, runs), n)
    total = np.zeros(len(starts), np.uint64)
    for i in range(n):
        word = np.where(used > i, padded[starts + i], np.uint64(0))
        total = total * np.uint64(_BASE) + word
    return mix(total + used.astype(np.uint64)), out_bounds
