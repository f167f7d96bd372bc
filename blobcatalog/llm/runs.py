"""Periodic runs: stretches of a text where the same words come round again and again.

A run's words repeat with a period, such as a menu printed ten times over.  Each run holds a
Lyndon word (smaller than all its own endings) as long as its period, if words are compared
in the right one of two opposite orders.  So the longest Lyndon word at each place is found
under both orders, by the first phase of Baier's suffix sorting: places are grouped by how
they start, and from the greatest group down, each group is appended to the places before
it that start with something smaller.  Where such a word comes twice in a row, it is
extended to both sides as far as the text agrees with itself.

Only stretches whose word 8-grams all come again within the text are searched.  A run of at
least 24 words and three periods is always part of one: within it, each 8-gram stands also
one period further on or back.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from blobcatalog.llm.words import mix

MIN_WORDS = 24
MIN_REPEATS = 3
_GRAM = 8

RUNS = T.StructType([
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))),
    T.StructField("top_run", T.LongType()),
    T.StructField("collapsed", T.StringType()),
])


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place."""
    places: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        places.setdefault(symbol, []).append(i)
    n = len(symbols)
    members = [places[symbol] for symbol in sorted(places)]
    group = [0] * n
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    length = [1] * len(members)
    above, below = list(range(1, len(members) + 1)), list(range(-1, len(members) - 1))
    lengths = [0] * n  # stays 0 until the place's group has been taken
    smaller = [0] * n  # then, the nearest place before it that starts with something smaller
    g = len(members) - 1
    while g >= 0:
        size, followed = length[g], {}
        for i in members[g]:
            if group[i] != g:
                continue
            before = i - 1
            while before >= 0 and lengths[before]:
                before = smaller[before]
            lengths[i], smaller[i] = size, before
            if before >= 0:
                followed[before] = followed.get(before, 0) + 1
        # What is followed by more copies of this group's word is greater, but stays next to its old group.
        fresh: dict[tuple[int, int], int] = {}
        for i, times in sorted(followed.items(), key=lambda x: -x[1]) if len(followed) > 1 else followed.items():
            old = group[i]
            new = fresh.get((old, times))
            if new is None:
                new = fresh[old, times] = len(members)
                members.append([])
                length.append(length[old] + times * size)
                up = above[old]
                above.append(up)
                below.append(old)
                above[old] = new
                if up < len(below):
                    below[up] = new
            members[new].append(i)
            group[i] = new
        g = below[g]
    return lengths


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading symbols of two arrays are equal."""
    n, done, step = min(len(a), len(b)), 0, 32
    while done < n:
        differ = a[done:min(done + step, n)] != b[done:min(done + step, n)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 4
    return n


def _stretches(symbols: np.ndarray) -> list[tuple[int, int]]:
    """Stretches in which every 8-gram also stands elsewhere in the text, if long enough for a run."""
    n = len(symbols) - _GRAM + 1
    if n < MIN_WORDS - _GRAM + 1:
        return []
    hashes = np.zeros(n, np.uint64)
    spread = mix(symbols.astype(np.uint64) + np.uint64(1))
    for i in range(_GRAM):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + spread[i:i + n]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return []
    again = np.zeros(n + 2, np.int8)
    again[order[1:][same] + 1] = again[order[:-1][same] + 1] = 1
    edges = np.flatnonzero(np.diff(again)).reshape(-1, 2)
    return [(a, b + _GRAM - 1) for a, b in edges.tolist() if b - a > MIN_WORDS - _GRAM]


def periodic_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """`(start, length, period)` of all runs of at least 24 words and three periods, by start, then period."""
    found = set()
    for first, end in _stretches(symbols):
        part = symbols[first:end]
        for signed in (part, -part):
            periods = np.array(lyndon_lengths(signed.tolist()))
            at = np.flatnonzero(np.arange(len(part)) + 2 * periods <= len(part))
            at = at[(part[at] == part[at + periods[at]]) & (part[at + periods[at] - 1] == part[at + 2 * periods[at] - 1])]
            covered: dict[int, int] = {}
            for i, period in zip(at.tolist(), periods[at].tolist(), strict=True):
                if i < covered.get(period, 0):
                    continue
                right = i + period + _agreeing(part[i:], part[i + period:])
                if right < i + 2 * period:
                    continue
                start = i - _agreeing(part[:i][::-1], part[:i + period][::-1])
                covered[period] = right - period
                if right - start >= max(MIN_WORDS, MIN_REPEATS * period):
                    found.add((first + start, right - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(text: str | None) -> tuple[list[dict], int | None, str]:
    words = (text or "").encode("utf-8", "surrogatepass").split()  # at the six ASCII gaps only
    known: dict[bytes, int] = {}
    symbols = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    runs = periodic_runs(symbols)
    top = None
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
        top = max(range(len(runs)), key=lambda i: (Fraction(runs[i][1], runs[i][2]), -runs[i][0], -runs[i][2]))
    return [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], top, b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every row's `doc_id` with its `runs`, the index `top_run` of the most repetitive one, and its text `collapsed`.

    A run is as long as it can be: no neighbouring word keeps its period, which is the smallest.
    `top_run` has the greatest length for its period (ties: smallest start, then period), and is
    NULL without runs.  `collapsed` has each run's first period only, unless another run
    drops that as well, and one space between words.  A NULL text counts as empty.  Rows are
    judged one by one, so NULL and repeated ids stay as they are.
    """
    schema = T.StructType([docs.schema["doc_id"], *RUNS.fields])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [_collapsed(text.as_py()) for text in part["text"]]
                kinds = kinds or (pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(search, schema)
