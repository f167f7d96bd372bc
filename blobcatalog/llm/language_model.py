"""Score texts with a hierarchical Pitman-Yor language model.

The model predicts a word from the one before.  Each context is a restaurant: a training
word that follows it is a customer, seated at a table that serves this word.  The first
customer of a table is also one of the parent restaurant, so contexts share what they
learn: those whose last word ends alike have one parent, and all parents share the root,
which falls back to equal chances for all words.  Seats are sampled by Gibbs sweeps, in
which the customers of each word in each restaurant get up and are seated again one by one
given all others, and predictions are averaged over the samples after the first ones.

Words are dealt to tasks by hash, so a task seats all customers of its words in all
restaurants.  What it must know of other words are the restaurants' totals; there are at
most `CONTEXTS` restaurants, so totals are summed after every sweep and sent to all tasks.
Tasks keep nothing between sweeps: seats follow from the totals and a seed, and are sampled anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from tempfile import SpooledTemporaryFile
from typing import IO
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.llm.blocks import pack, unpack
from blobcatalog.llm.words import byte_hashes, cut_by_size, joined_batches, mix, text_bytes, text_chunks, word_places
from blobcatalog.sources.storage import work_root
from blobcatalog.sources.tables import read_table

#: A context is the last two bytes of the word before and four bits of its hash; without those bits, its parent.
OWN_BITS = 4
CONTEXTS = 1 << (16 + OWN_BITS)
SWEEPS, FIRST_SAMPLES = 3, 1
DISCOUNTS = (0.5, 0.7, 0.8)
STRENGTHS = (10.0, 5.0, 1.0)
#: Bytes of text read as tokens at a time.
CHUNK_BYTES = 4_000_000
#: Bytes of text that make up one packet for a task, and the most whose tokens are dealt at once.
PACKET_BYTES, MOST_BYTES = 64_000, 16_000_000
TASK_BYTES = 16_000_000
#: Pairs counted before they are added up, and packets held in memory rather than in a file until they are scored.
PENDING, SPOOL_BYTES = 500_000, 8_000_000
END = np.uint64(0x5EED)
_LOWER = np.arange(256, dtype=np.int32)
_LOWER[65:91] += 32


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, context and document number of every token; each text ends in one `END`."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_places(data, offsets)
    words = byte_hashes(data, lower=True)(starts, ends - starts)
    tail = (_LOWER[data[ends - 1]] << 8) | np.where(ends - starts > 1, _LOWER[data[np.maximum(ends - 2, 0)]], 0)
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds) + 1)
    closing = bounds[1:] + np.arange(len(texts))
    token, after = np.full(len(doc), END), np.zeros(len(doc), np.int32)
    inner = np.ones(len(doc), bool)
    inner[closing] = False
    token[inner] = words
    after[inner] = (tail << OWN_BITS) | (words & np.uint64((1 << OWN_BITS) - 1)).astype(np.int32)
    return token, np.concatenate([[0], after[:-1]]).astype(np.int32), doc


def _deal(tasks: int) -> Callable:
    # More tasks get their tokens from more text at a time, so that a packet keeps its size as the table grows.
    at_once = max(CHUNK_BYTES, min(tasks * PACKET_BYTES, MOST_BYTES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(joined_batches(batches, at_once), at_once):
            ids = np.diff(batch.column(0).to_numpy(zero_copy_only=False), prepend=0)
            learn = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint8)
            found = []
            for a, b in cut_by_size(np.diff(text_bytes(batch.column(2))[1]), CHUNK_BYTES):
                token, context, doc = _tokens(batch.column(2).slice(a, b - a))
                found.append((token, context, (doc + a).astype(np.int32)))
            token, context, doc = map(np.concatenate, zip(*found, strict=True))
            to = (mix(token) % np.uint64(tasks)).astype(np.int32)
            order = np.lexsort((token, to))
            cuts = np.searchsorted(to[order], np.arange(tasks + 1))
            used, rows = np.flatnonzero(np.diff(cuts)), []
            for task in used:
                at = order[cuts[task]:cuts[task + 1]]
                words, counts = np.unique(token[at], return_counts=True)
                rows.append(pack(ids, learn, words, counts.astype(np.int32), context[at], doc[at]))
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(rows, pa.binary())], ["task", "tokens"])

    return deal


def _seat(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by each group of customers of one word, seated one by one.

    `new` is the weight of a new table; that of the taken ones is their customers less a
    discount per table.  Once many sit, several are seated at a time with equal chances.
    """
    order = np.argsort(-customers, kind="stable")
    customers, new = customers[order].astype(np.int64), new[order]
    tables = np.minimum(customers, 1).astype(np.float64)
    seated = 1
    while (still := int(np.searchsorted(-customers, -seated, side="left"))):
        now = np.minimum(max(1, seated // 32), customers[:still] - seated)
        chance = new[:still] / (new[:still] + seated - discount * tables[:still])
        tables[:still] += rng.binomial(now, chance) if seated >= 64 else rng.random(still) < chance
        seated += max(1, seated // 32)
    out = np.empty_like(tables)
    out[order] = tables
    return out


def _counted(word: np.ndarray, context: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every different pair of word and context, in order, and how often it was learned."""
    order = np.lexsort((context, word))
    word, context = word[order], context[order]
    new = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (context[1:] != context[:-1]))[:len(word)])
    return word[new], context[new], np.add.reduceat(learned[order], new) if len(new) else learned


class Words:
    """The words of one task: their customers and tables in all restaurants.

    Tokens are counted packet by packet as they arrive, so memory follows the different pairs
    of word and context, not how often a common word occurs.
    """

    def __init__(self, task: int, packets: Iterable[bytes]):
        self.task = task
        counted, waiting, size = None, [], 0
        for packet in packets:
            _, learn, words, counts, context, doc = unpack(packet)
            waiting.append(_counted(np.repeat(words, counts), context, learn[doc].astype(np.int64)))
            size += len(waiting[-1][0])
            if size > max(PENDING, 0 if counted is None else len(counted[0])):
                counted = _counted(*map(np.concatenate, zip(*waiting, *([counted] if counted else []), strict=True)))
                waiting, size = [], 0
        word, context, self.customers = _counted(*map(np.concatenate, zip(*waiting, *([counted] if counted else []), strict=True)))
        self.words, number = np.unique(word, return_inverse=True)
        self.pairs = number * CONTEXTS + context
        self.context = context
        above, self.up = np.unique(self.pairs >> OWN_BITS, return_inverse=True)
        self.parent, self.word = above % (CONTEXTS >> OWN_BITS), above // (CONTEXTS >> OWN_BITS)
        self.count = np.bincount(self.word[self.up], self.customers).astype(np.int64)

    def samples(self, totals: Iterable[dict[str, np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
        """After each sweep: customers and tables at the root, of the parents and of the contexts."""
        tables = np.minimum(self.customers, 1).astype(np.float64)
        middle = np.minimum(np.bincount(self.up, tables), 1)
        top = np.minimum(self.count, 1).astype(np.float64)
        yield top, middle, tables
        for sweep, total in enumerate(totals):
            rng = np.random.default_rng([sweep, self.task])
            root, parents, _ = self.chances(total, top, middle, tables)
            tables = _seat(self.customers, (STRENGTHS[2] + DISCOUNTS[2] * total["tables"][self.context]) * parents[self.up], DISCOUNTS[2], rng)
            middle = _seat(np.bincount(self.up, tables), (STRENGTHS[1] + DISCOUNTS[1] * total["middle"][self.parent]) * root[self.word], DISCOUNTS[1], rng)
            top = _seat(np.bincount(self.word, middle), np.full(len(top), (STRENGTHS[0] + DISCOUNTS[0] * total["top"][0]) / (total["words"][0] + 1)), DISCOUNTS[0], rng)
            yield top, middle, tables

    def chances(self, total: dict[str, np.ndarray], top: np.ndarray, middle: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each word's probability at the root, in its parents and in its contexts."""
        def chance(level: int, customers: np.ndarray, own: np.ndarray, all_customers: np.ndarray, all_tables: np.ndarray, base: np.ndarray) -> np.ndarray:
            discount, strength = DISCOUNTS[level], STRENGTHS[level]
            return (customers - discount * own + (strength + discount * all_tables) * base) / (strength + all_customers)

        root = chance(0, np.bincount(self.word, middle), top, total["middle"].sum(), total["top"][0], 1 / (total["words"][0] + 1))
        parents = chance(1, np.bincount(self.up, tables), middle, total["tables"].reshape(-1, 1 << OWN_BITS).sum(axis=1)[self.parent],
                         total["middle"][self.parent], root[self.word])
        return root, parents, chance(2, self.customers, tables, total["customers"][self.context], total["tables"][self.context], parents[self.up])


def _by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[bytes]]]:
    """Each task's number and its packets, which must be read before the next task's."""
    rows = ((t, r) for b in batches for t, r in zip(b.column(0).to_pylist(), b.column(1), strict=True))
    for task, own in groupby(rows, key=lambda row: row[0]):
        yield task, (r.as_py() for _, r in own)


def _kept(packets: Iterator[bytes], file: IO[bytes]) -> Iterator[bytes]:
    """The packets, written to a file on their way."""
    for packet in packets:
        file.write(len(packet).to_bytes(8, "little") + packet)
        yield packet


def _again(file: IO[bytes]) -> Iterator[bytes]:
    """The packets that `_kept` wrote."""
    file.seek(0)
    while size := file.read(8):
        yield file.read(int.from_bytes(size, "little"))


TOTALS = {"customers": CONTEXTS, "tables": CONTEXTS, "middle": CONTEXTS >> OWN_BITS, "top": 1, "words": 1}
SLICES = 64


def _opened(totals: list[bytes]) -> Iterator[dict[str, np.ndarray]]:
    """The totals after each sweep, unpacked one at a time."""
    return (dict(zip(TOTALS, unpack(x), strict=True)) for x in totals)


def _totals(dealt: DataFrame, known: list[bytes]) -> bytes:
    """The restaurants' totals after one more sweep than `known` has: a number per context, whatever the corpus.

    They stay packed on their way to the tasks, as most contexts never occur.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for task, packets in _by_task(batches):
            words = Words(task, packets)
            for top, middle, tables in words.samples(_opened(known)):
                pass
            own = np.concatenate([np.bincount(words.context, words.customers, CONTEXTS), np.bincount(words.context, tables, CONTEXTS),
                                  np.bincount(words.parent, middle, CONTEXTS >> OWN_BITS), [top.sum(), np.count_nonzero(words.count)]])
            sums = own if sums is None else sums + own
        if sums is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([pack(x) for x in np.array_split(sums, SLICES)], pa.binary())],
                                             ["slice", "sums"])

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": [key[0]], "sums": [pack(np.sum([unpack(x)[0] for x in rows["sums"]], axis=0))]})

    found = dealt.mapInArrow(measure, "slice int, sums binary").groupBy("slice").applyInPandas(add, "slice int, sums binary").collect()
    flat = np.concatenate([unpack(row.sums)[0] for row in sorted(found)] or [np.zeros(sum(TOTALS.values()))])
    return pack(*np.split(flat, np.cumsum([*TOTALS.values()])[:-1]))


SUMS = ["n_tokens", "n_known", "counts", "score"]


def _added(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """`id` and its `SUMS` over all packed shares."""
    steps, *shares = zip(*map(unpack, rows["shares"]), strict=True)
    ids, number = np.unique(np.concatenate([np.cumsum(x) for x in steps]), return_inverse=True)
    sums = {name: np.bincount(number, np.concatenate(x), len(ids)) for name, x in zip(SUMS, shares, strict=True)}
    return pd.DataFrame({"id": ids, **sums}).astype({"n_tokens": np.int64, "n_known": np.int64})


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key, n_tokens, n_known, train_tokens, base_score, score`, the scores being log10 probabilities.

    Learns from the rows for which `learn` holds and scores all.  Case of A-Z is ignored,
    every text ends in a token of its own, and NULL counts as empty.  `base_score` is that of
    word frequencies with one added to each.  Keys are whole numbers; rows with equal keys
    are scored as one, and rows with a NULL key take no part.  With nothing to learn from,
    all words are equally likely.
    """
    work_root(docs.sparkSession)
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = max(1, -(-size // TASK_BYTES))
    dealt = texts.mapInArrow(_deal(tasks), "task int, tokens binary").repartition(tasks, "task").sortWithinPartitions("task").checkpoint()
    totals: list[bytes] = []
    for _ in range(SWEEPS + 1):
        totals.append(_totals(dealt, totals))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task, packets in _by_task(batches):
            with SpooledTemporaryFile(SPOOL_BYTES) as file:
                words = Words(task, _kept(packets, file))
                chance = np.zeros(len(words.pairs))
                for sweep, (total, seats) in enumerate(zip(_opened(totals), words.samples(_opened(totals[:-1])), strict=True)):
                    if sweep > FIRST_SAMPLES:
                        chance += words.chances(total, *seats)[2]
                chance = np.log10(chance / (SWEEPS - FIRST_SAMPLES))
                for packet in _again(file):
                    id_steps, _, word, counts, context, doc = unpack(packet)
                    pair = np.searchsorted(words.pairs, np.repeat(np.searchsorted(words.words, word), counts) * CONTEXTS + context)
                    count = words.count[words.word[words.up[pair]]]
                    sums = [np.bincount(doc, values, len(id_steps)) for values in (None, count > 0, np.log10(count + 1), chance[pair])]
                    met = sums[0] > 0
                    shares = pack(np.diff(np.cumsum(id_steps)[met], prepend=0), *[x[met].astype(np.int32) for x in sums[:2]], *[x[met] for x in sums[2:]])
                    yield pa.RecordBatch.from_arrays([pa.array([crc32(id_steps)], pa.int64()), pa.array([shares], pa.binary())], ["chunk", "shares"])

    # A text's words are scored by many tasks.  Their shares travel packed, and are first added up among texts dealt together.
    scored = dealt.mapInArrow(score, "chunk bigint, shares binary").groupBy("chunk") \
        .applyInPandas(_added, "id bigint, n_tokens bigint, n_known bigint, counts double, score double") \
        .groupBy("id").agg(*[F.sum(c).alias(c) for c in SUMS])
    first = next(_opened(totals))
    n, v = int(first["customers"].sum()), int(first["words"][0])
    return scored.select(F.col("id").alias(key), "n_tokens", "n_known", F.lit(n).cast("bigint").alias("train_tokens"),
                         (F.col("counts") - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that learns from six in seven of them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
