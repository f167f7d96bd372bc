"""The stages that prepare a corpus, each on its own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm.texts import A, B, C, text

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, kept string, domain string, copies string, n_words string, removed_spans string"
MARKS = ["k", "d", None, "w", "r"]
TEXTS = {1: A + " � end", 2: A + " � end", 3: C + " � " + " ".join(A.split()[:60]), 4: None, 5: "", 6: text(400, 9), 7: B, 8: B}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, None if i % 3 == 0 else "a", None if i % 2 else "en", len(t or ""), t, *MARKS) for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[5], (None, None, None, 3, text(90, 11), *MARKS)], SCHEMA)


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_keep_columns_and_nulls(spark, docs, name):
    done = STAGES[name](spark, docs, "").checkpoint()
    assert done.columns == docs.columns
    rows = done.collect()
    assert rows and all(list(r)[5:] == MARKS for r in rows)
    given = {(r.doc_id, r.source, r.lang) for r in docs.collect()}
    assert {(r.doc_id, r.source, r.lang) for r in rows} <= given
    assert STAGES[name](spark, docs.limit(0), "").count() == 0


def test_only_repeated_text_is_cut(spark, docs):
    got = {r.doc_id: r for r in STAGES["repeated text"](spark, docs.where("doc_id != 5 OR doc_id IS NULL"), "").collect()}
    assert got[1].text == TEXTS[1] and 2 not in got and got[6].text == TEXTS[6]
    assert got[3].text.startswith(C + " �") and len(got[3].text) < len(C) + 10 and got[3].n_chars == len(got[3].text)
    assert None in got


def test_one_of_each_group_of_copies_stays(spark, docs):
    left = STAGES["near duplicates"](spark, docs, "").groupBy("doc_id").agg(F.count("*").alias("n")).collect()
    assert {r.doc_id: r.n for r in left} == {1: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: 1, None: 1}


def test_encoding_gives_ids(spark, docs):
    got = STAGES["encoding"](spark, docs.withColumn("ids", F.lit("x")), "").collect()
    assert len(got) == docs.count() and all(len(r.ids) == r.n_tokens >= 1 for r in got)
    assert STAGES["encoding"](spark, docs.limit(0), "").count() == 0
