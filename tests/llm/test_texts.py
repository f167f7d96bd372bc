"""Operations on texts, each against a plain version of itself, with odd rows."""

import collections
import hashlib
import math
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from blobcatalog.llm import language_model, licenses, near_duplicates, pieces, quality, repeats, suffixes
from blobcatalog.llm.blocks import pack, unpack

from llm.texts import A, ROWS, SCHEMA, text

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(folder + "/documents.parquet")
    return folder


def shingle_set(value, n):
    words = [w.decode() for w in (value or "").encode().lower().split()]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark, data_dir):
    got = {r.doc_id: r for r in near_duplicates.document_near_duplicates(spark, data_dir).collect()}
    sets = {r[0]: shingle_set(r[1], 3) for r in ROWS}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_large_nodes_branch_and_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SIZE", 3)
    words = A.split()
    rows = [(i, " ".join(words[:i * 5] + [f"new{i}"] + words[i * 5 + 1:])) for i in range(20)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words=3, percent=85).collect()
    assert len(got) == 20 and {r.component_id for r in got} == {0}


def test_repeats_match_a_search_of_all_runs(spark, data_dir):
    first, want = {}, {}
    for i, value, *_ in ROWS:
        data = (value or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], i) < i:
                gone[p:p + 50] = True
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0
        want[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeats.documents_without_repeats(spark, data_dir).collect()} == want


def test_more_tasks_do_not_get_their_text_in_more_packets(monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 2_000)
    words = np.random.default_rng(1).integers(0, 10**6, (400, 250)).astype(str)
    batches = pa.table({"id": range(400), "text": [" ".join(w) for w in words]}).to_batches(max_chunksize=20)

    def dealt(tasks):
        packets = [p for out in repeats._deal(tasks)(iter(batches)) for p in out.column(1).to_pylist()]
        found = set()
        for length, text, number, id_steps, start in map(unpack, packets):
            begin = np.cumsum(length) - length
            found |= {(i, s, text[begin[n]:begin[n] + length[n]].tobytes()) for n, i, s in zip(number, np.cumsum(id_steps), start, strict=True)}
        return len(packets), found

    (few, found), (many, also) = dealt(10), dealt(40)
    assert many <= 1.5 * few and found == also
    assert all(" ".join(words[i])[s:s + len(t)].encode() == t for i, s, t in found)


@pytest.mark.parametrize("n, letters", [(0, 1), (1, 1), (40, 1), (300, 2), (2000, 4)])
def test_suffix_array_is_sorted(n, letters, monkeypatch):
    monkeypatch.setattr(suffixes.CharacterQueue.__init__, "__defaults__", (50,))  # so that positions wait on disk
    data = np.random.default_rng(n).integers(1, 1 + letters, n).astype(np.uint8)
    order = suffixes.suffix_array(data, n)
    assert [bytes(data[i:]) for i in order] == sorted(bytes(data[i:]) for i in range(n))


def test_table_of_encoded_words_stays_small():
    table = pieces.MarkedWords(pieces.read_model())
    for start in range(0, 500_000, 50_000):
        table.encode(pa.array([" ".join(f"{i:09d}" for i in range(start, start + 50_000))]))
        assert len(table.known) <= 300_000


def test_pieces_equal_the_library(spark, docs):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in pieces.encode_texts(docs, model).collect():
        want = library.encode(r.text or "", add_eos=True)
        assert (r.ids, r.decoded) == (want, library.decode(want))


def test_quality_signals_match_a_plain_count(spark, data_dir):
    want = {}
    for i, value, *_ in ROWS:
        value = value or ""
        words = re.findall(WORD, value)
        runs = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        again = {p + k for p in range(len(words) - 2) if runs[tuple(words[p:p + 3])] > 1 for k in range(3)}
        lines = [line for line in value.split("\n") if re.search(WORD, line)]
        want[i] = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in value), len(lines) - len(set(lines)),
                   len(again), len(words) < 50 or 2 * len(again) > len(words))
    got = quality.document_quality(spark, data_dir).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == want
    assert not any(r.kept and r.base_failed for r in got)


def test_symbols_between_words_are_rejected(spark):
    good = [(i, text(100, i), "en") for i in range(40)]
    bad = (99, " ".join(w + "###" for w in text(100, 99).split()), "en")
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame([*good, bad], "doc_id bigint, text string, lang string")).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_long_words_are_part_of_a_language(spark):
    # Made-up texts: every other word is a common one, longer than four bytes; the last text has none of them.
    common = ["который", "потому", "никогда", "сегодня"]
    rows = [(i, " ".join(f"{common[(i + k) % 4]} слово{chr(1072 + i % 30)}{chr(1072 + k)}" for k in range(30)), "ru") for i in range(30)]
    rows.append((99, " ".join(f"слово{chr(1072 + a)}{chr(1072 + b)}я" for a in range(2) for b in range(30)), "ru"))
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_licenses_are_found_within_long_texts(spark):
    notice = licenses.NOTICES["MIT"][0]
    rows = [(1, A + "\n" + notice.upper() + "\n" + A), (2, A), (3, None), (4, notice), (5, " ".join(licenses.NOTICES["GPL-3.0"])), (6, "MIT License")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "MIT"), (4, "MIT"), (5, "GPL-3.0")}


def test_model_learns_what_follows(spark):
    rows = [(i, "left right " * 30 if i % 2 else "up down " * 30) for i in range(40)] + [(98, "left right left right"), (99, "left up right down"), (97, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 90).collect()}
    assert got[98].score > got[99].score and math.isclose(got[98].base_score, got[99].base_score)
    assert (got[97].n_tokens, got[97].n_known, got[97].train_tokens) == (1, 1, 40 * 61)


def test_scores_travel_in_packets_not_by_text_and_task(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TASK_BYTES", 5_000)
    docs = spark.createDataFrame([(i, text(60, i), i % 7 > 0) for i in range(200)], "doc_id bigint, text string, learn boolean").coalesce(1)
    made, plain = [], type(docs).mapInArrow

    def counted(df, function, schema):
        made.append(plain(df, function, schema))
        return made[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", counted)
    got = language_model.score_texts(docs, F.col("learn")).collect()
    tasks = made[0].select("task").distinct().count()
    assert tasks > 10 and made[-1].count() <= tasks
    assert {r.doc_id: r.n_tokens for r in got} == {i: 61 for i in range(200)} and all(r.score < 0 for r in got)


def test_a_common_word_takes_no_more_memory_the_more_often_it_occurs():
    def peak(packets):
        doc = np.repeat(np.arange(1000, dtype=np.int32), 50)
        packet = pack(np.ones(1000, np.int64), np.ones(1000, np.uint8), np.array([7], np.uint64), np.array([len(doc)], np.int32), doc % 90, doc)
        tracemalloc.start()
        words = language_model.Words(0, (packet for _ in range(packets)))
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert words.count.tolist() == [packets * len(doc)]
        return used

    assert peak(100) < 1.5 * peak(5)


def test_odd_documents_keep_their_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    n = spark.read.parquet(odd + "/documents.parquet").count()
    assert repeats.documents_without_repeats(spark, odd).count() == n == near_duplicates.document_near_duplicates(spark, odd).count()


def test_pieces_of_random_markers_equal_the_library(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "".join(rng.choice(list(" ▁ab\né漢\x00."), rng.integers(0, 30)))) for i in range(3000)] + [(-1, None), (-2, "word " * 500_000)]
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    got = pieces.encode_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), pieces.read_model()).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = library.encode(r.text or "")
        assert r.ids == [*ids, library.eos_id()] and r.decoded == library.decode(ids)


def test_cuts_can_keep_characters_whole(spark):
    # Accented letters here end in the same byte, and the two Chinese ones start with the same two, so cuts go through them.
    same = "0123456789" * 5
    rows = [(1, "é" + same + "漢"), (2, "�ũ" + same + "漣�"), (3, "ĩ" + same + "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: bytes(r.kept_bytes).decode() for r in repeats.remove_repeats(docs, whole_characters=True).collect()}
    assert got == {1: rows[0][1], 2: "��", 3: "x"}
