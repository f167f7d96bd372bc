"""Personal data in texts against the same patterns in plain Python, and the trees on texts they haven't seen."""

import os
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from blobcatalog.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, hit):
    digits = [int(c) for c in hit if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in hit.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if passes(kind, m.group())]
    return sorted(found)


# Invented addresses and numbers for the test.
TEXTS = [
    None, "", "no data", "é漢😀 a.b@c.example, x@y z@1.2.3.4", "a@b.c_d@e.f@g.h-i.", "a@b@c.d. 1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.255",
    "+1 (988) 555-2485, +49 30 1234 -- 5. +123 ++1234567890123456", "4041894974608795 4041-8949 7460 8795 4041 8949 7460 8796 1", "x" * 50_000 + "@", "1" * 30_000,
    "a@b" + ".c" * 20_000, "+1" + " " * 20_000, "1 " * 20_000, "u@v.example " * 300,
]


@pytest.fixture(scope="module")
def detector(spark):
    return personal_data.train(personal_data.made_examples(spark, 40))


def test_plain_spans_equal_the_patterns_in_python(spark, detector):
    rows = [(i % 12, t) for i, t in enumerate(TEXTS * 2)] + [(None, TEXTS[3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({c: F.lit(1) for c in ("spans", "key", "kind")})
    got = [(r.doc_id, [(s.start, s.rank, s.end, s.kind) for s in r.spans if s.plain]) for r in personal_data.find_personal_data(docs, detector).collect()]
    assert sorted(got, key=repr) == sorted(((i, plain_spans(t)) for i, t in rows), key=repr)
    assert personal_data.find_personal_data(docs.limit(0), detector).collect() == []


def test_unusual_forms_are_judged_by_context(spark, detector):
    # Invented texts, with numbers and names that the examples don't have.
    texts = {"you may call (312) 555-0187 today": "phone", "my mail is eva.k [at] posthaus [dot] de": "email", "credit card: 4111 1111 1111 1112": "card",
             "we saw 4111111111111111 there": "card",
             "order no. 312-555-0187": None, "on 2015-04-12 we met": None, "total 312 555 018": None, "look at this dot": None}
    docs = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    got = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs, detector).collect()}
    assert [got[i] for i in range(len(texts))] == [[kind] if kind else [] for kind in texts.values()]


def test_trees_are_right_on_texts_they_have_not_seen(spark, detector):
    examples = personal_data.made_examples(spark, 60).where(F.length("text") > 0)
    seen = personal_data.made_examples(spark, 40).select("text")
    labels = examples.join(seen, "text", "left_anti").withColumn("key", F.md5("text")).withColumnRenamed("kind", "own_kind")
    found = detector.selected(personal_data._proposals(labels)).select("key", "kind").distinct()
    rows = labels.join(found, "key", "left").select((F.col("kind") == F.col("own_kind")).alias("found"), "personal").collect()
    right = sum(bool(r.found) == r.personal for r in rows)
    assert len(rows) > 500 and right > 0.95 * len(rows)


@pytest.mark.parametrize("table", ["odd"])
def test_whole_table(spark, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    want = {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        spans = plain_spans(r.text)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        want[r.doc_id] = (*[sum(s[3] == kind for s in spans) for kind in PATTERNS], sha256(listed.encode()).hexdigest())
    got = personal_data.document_personal_data(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == want and len(got) == len(want)
    assert all(r.spans.count(":") >= 2 * sum(tuple(r)[1:5]) for r in got)
