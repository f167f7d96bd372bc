"""Vector search, source mixing and quotation linking."""

import os

import pytest
from pyspark.sql import functions as F

from blobcatalog.llm import mixing, quotes, topk
from conftest import assert_same_rows


def test_top_k_equals_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_same_rows(topk.nearest_embeddings(spark, folder), topk.NEAREST_EMBEDDINGS_SQL, folder)


def test_top_k_with_ties_and_bad_vectors(spark):
    nan = float("nan")
    rows = [(i, [1.0, 0.5]) for i in range(30)] + [(40, None), (60, [nan, 1.0]), (61, [None, 1.0]), (80, []), (62, [9.0, 9.0])]
    vectors = topk.quantized(spark.createDataFrame(rows, "vec_id bigint, v array<double>"), "vec_id", "v")
    got = topk.top_k(vectors.where("id % 20 = 0"), vectors, 3, candidate_block=7).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 62), (0, 1), (0, 2), (20, 62), (20, 0), (20, 1), (80, 0), (80, 1), (80, 2)]
    assert topk.top_k(vectors.limit(0), vectors, 3).collect() == []


@pytest.fixture(scope="module")
def sources(spark):
    rows = [(i, "web" if i % 3 else "books", "en" if i % 2 else None, f"s{i % 5}", 10) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id bigint, domain string, lang string, source string, n_tokens bigint")


def test_mixture_meets_weights_and_shortages_go_to_siblings(sources):
    targets = {("web",): 0.25, ("books",): 0.75}
    used = dict(mixing.mix(sources, targets, budget=12_000).groupBy("domain").agg(F.sum(F.col("copies") * 10)).collect())
    assert abs(used["web"] - 3_000) <= 100 and abs(used["books"] - 9_000) <= 100
    # Books have 10,000 tokens, so two epochs fill up at 20,000 and the web takes the rest.
    used = dict(mixing.mix(sources, targets, budget=30_000, max_epochs=2).groupBy("domain").agg(F.sum(F.col("copies") * 10)).collect())
    assert used["books"] == 20_000 and abs(used["web"] - 10_000) <= 100


def test_budgets_reach_all_siblings_but_those_left_out(spark):
    leaves = spark.createDataFrame([("web", "en", "a", 100), ("web", "", "a", 100), ("books", "en", "a", 100)],
                                   "domain string, lang string, source string, tokens bigint").localCheckpoint()

    def budgets(targets, *args):
        return {(r.domain, r.lang): round(r.budget) for r in mixing.leaf_budgets(leaves, targets, *args).collect()}

    assert budgets({("web",): 0.5, ("books",): 0.5, ("web", "en"): 1.0}, 120) == {("web", "en"): 30, ("web", ""): 30, ("books", "en"): 60}
    # The web can use 100 tokens of its share of 162, so books take the rest.
    assert budgets({("web",): 0.9, ("books",): 0.1, ("web", "en"): 0.0}, 180, 1) == {("web", "en"): 0, ("web", ""): 100, ("books", "en"): 80}


def test_mixture_is_repeatable_and_handles_empty_tables(sources):
    one, two = (sorted(map(tuple, mixing.mix(sources, {}, budget=9_000).collect()), key=str) for _ in range(2))
    assert one == two and len(one) == 3000
    assert mixing.mix(sources.limit(0), {}).collect() == []


# Made-up messages for the test.
MESSAGES = [
    ("a", 1, "Shall we meet?\n\nI am free on Monday."),
    ("b", 2, "> Shall we   meet?\n\nYes."),
    ("c", 3, "> > Shall we meet?\n>\n> Yes.\n\nGood."),
    ("d", 4, ">> Yes.\n> Good.\nSee you."),
    ("e", 5, "> nobody wrote this\nHello"), ("f", 6, None), ("g", None, "> Yes."), (None, 7, "> Yes."),
]


def test_quotes_link_replies(spark):
    got = {r.message_id: r for r in quotes.build_conversations(spark.createDataFrame(MESSAGES, "message_id string, sent bigint, text string")).collect()}
    assert [(got[k].conversation, got[k].turn, got[k].parent) for k in "abcd"] == [("a", 0, None), ("a", 1, "a"), ("a", 2, "b"), ("a", 3, "c")]
    assert [got[k].text for k in "bcdef"] == ["Yes.", "Good.", "See you.", "Hello", ""]
    assert got["e"].turn == got["g"].turn == 0 and len(got) == len(MESSAGES)


def test_common_answers_are_linked_within_their_thread(spark):
    # Made-up messages: "Yes" is also written elsewhere, before and after the right one.
    rows = [("x", 1, "Yes"), ("q", 2, "Is it raining?"), ("y", 3, "> Is it raining?\n\nYes"), ("z", 4, "> Is it late?\n\nYes"), ("w", 5, "Yes"),
            ("r", 6, ">> Is it raining?\n> Yes\n\nThen I stay."), ("s", 6, "> Yes\nFine."), ("t", 7, ">>> Is it raining?\n>> Yes\n> Then I stay.\nMe too.")]
    got = {r.message_id: r for r in quotes.build_conversations(spark.createDataFrame(rows, "message_id string, sent bigint, text string")).collect()}
    assert {k: got[k].parent for k in "xqyzwrst"} == {"x": None, "q": None, "y": "q", "z": None, "w": None, "r": "y", "s": "w", "t": "r"}
    assert (got["t"].conversation, got["t"].turn) == ("q", 3)


def test_odd_messages(spark):
    schema = "message_id string, sent bigint, text string, parent int, turn string"
    assert quotes.build_conversations(spark.createDataFrame([], schema)).count() == 0
    # Made up: equal times, a key used twice whose replies would run in a circle, and a long text.
    rows = [("a", 1, "one", 7, "t"), ("b", 1, "> one\ntwo", 7, "t"), ("c", 3, "> one\n\nthree", 7, "t"), ("a", 5, "> three\nfour", 7, "t"),
            ("d", 6, "\n\n".join(f"> line {i}" for i in range(20_000)) + "\n\n> two", 7, "t")]
    got = quotes.build_conversations(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.message_id, r.sent, r.conversation, r.turn, r.parent) for r in got if r.parent) == [("c", 3, "a", 1, "a"), ("d", 6, "b", 1, "b")]
    assert len(got) == 5
