"""Periodic runs against a search of all periods."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blobcatalog.llm import runs


def plain_lyndon(s):
    """Longest prefix of each ending that is smaller than all its own endings."""
    return [max(k for k in range(1, len(s) - i + 1) if all(s[i:i + k] < s[i + j:i + k] for j in range(1, k))) for i in range(len(s))]


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_lyndon_lengths_equal_a_plain_search(letters):
    rng = random.Random(letters)
    for n in [0, 1, 2, 3, *range(4, 26)] * 4:
        s = [rng.randrange(letters) for _ in range(n)]
        assert runs.lyndon_lengths(s) == plain_lyndon(s)


def plain_runs(s):
    found = {}
    for p in range(1, len(s) // 3 + 1):
        i = 0
        while i + p < len(s):
            j = i
            while j + p < len(s) and s[j] == s[j + p]:
                j += 1
            if j + p - i >= max(24, 3 * p) and (i, j + p) not in found:
                found[i, j + p] = p
            i = j + 1
    return sorted(((i, j - i, p) for (i, j), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic(rng):
    """A made-up sequence with runs, some within others or broken by a changed word."""
    s = []
    while len(s) < rng.randrange(20, 300):
        root = [rng.randrange(3) for _ in range(rng.randrange(1, 12))]
        s += root * rng.randrange(1, 9) + root[:rng.randrange(len(root))] + [rng.randrange(90) for _ in range(rng.randrange(9))]
        if rng.random() < 0.2:
            s = s[-40:] * 4
    return s


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(8)
    for _ in range(400):
        s = periodic(rng)
        assert runs.periodic_runs(np.array(s, np.int64)) == plain_runs(s)


def test_texts_keep_one_period_of_each_run(spark):
    menu = "home news sport weather"
    rows = [(1, "start " + f"{menu}\n" * 9 + "end"), (2, "no  runs\there"), (3, None), (3, ""), (None, " \n "), (4, "ha " * 5000), (5, "ha " * 23), (6, "é\u00a0x " * 24)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({c: F.lit(0) for c in ("runs", "collapsed", "start")})
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.top_run, r.collapsed) for r in runs.collapse_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted([
        (1, [(1, 36, 4)], 0, f"start {menu} end"), (2, [], None, "no runs here"), (3, [], None, ""), (3, [], None, ""), (None, [], None, ""),
        (4, [(0, 5000, 1)], 0, "ha"), (5, [], None, ("ha " * 23).strip()), (6, [(0, 24, 1)], 0, "é\u00a0x")], key=repr)
    assert runs.collapse_runs(docs.limit(0)).collect() == []


def test_the_most_repetitive_run_is_named(spark):
    text = " ".join(["a b c"] * 10 + [f"w{i}" for i in range(9)] + ["d"] * 40 + ["x"] + ["e"] * 40)
    row = runs.collapse_runs(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert len(row.runs) == 3 and row.runs[row.top_run].start == 39
