import pytest

from blobcatalog.operators.graph import connected_components
from blobcatalog.plans import sharing as q
from conftest import assert_same_rows, data_dir

CASES = [
    (q.duplicate_payloads, q.DUPLICATE_PAYLOADS_SQL),
    (q.shared_object_keys, q.SHARED_OBJECT_KEYS_SQL),
    (q.ads_sharing_payloads, q.ADS_SHARING_PAYLOADS_SQL),
    (q.ad_similarity_jaccard, q.AD_SIMILARITY_JACCARD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    d = data_dir(folder)
    assert_same_rows(query(spark, d), sql, d)


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_item = {}
    for n, i in edges:
        by_item.setdefault(i, []).append(n)
    for members in by_item.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder):
    d = data_dir(folder)
    images = spark.read.parquet(f"{d}/images.parquet")
    ads = sorted({r.meta_ads_id for r in images.collect() if r.meta_ads_id})
    by_obj = q.ad_components_shared_objects(spark, d, shares=500)
    keyed = q._usable_keys(images).collect()
    counts = {}
    for r in keyed:
        counts[r.object_key] = counts.get(r.object_key, 0) + 1
    edges = [(r.meta_ads_id, r.object_key) for r in keyed if r.meta_ads_id and counts[r.object_key] <= 100]
    assert {r.ads_id: r.component for r in by_obj.collect()} == _brute_components(ads, edges)
    by_payload = q.ad_components_shared_payloads(spark, d)
    pay_edges = [(r.meta_ads_id, bytes(r.image_orig)) for r in images.collect() if r.meta_ads_id and r.image_orig]
    assert {r.ads_id: r.component for r in by_payload.collect()} == _brute_components(ads, pay_edges)


def test_long_chain_settles(spark):
    # A made-up chain a0 - a1 - ... - a30 linked through consecutive shared items.
    nodes = spark.createDataFrame([(f"a{i:02d}",) for i in range(31)], "node string")
    edges = spark.createDataFrame(
        [(f"a{i:02d}", f"i{i}") for i in range(30)] + [(f"a{i + 1:02d}", f"i{i}") for i in range(30)],
        "node string, item string",
    )
    comp = connected_components(nodes, edges)
    assert {r.component for r in comp.collect()} == {"a00"}


def test_jaccard_pairs_match_brute_force_on_made_up_sets(spark):
    import itertools
    import random

    from blobcatalog.operators.similarity import jaccard_pairs

    # Made-up sets: random members from a small pool plus one token held by nearly everyone.
    rnd = random.Random(9)
    sets = {f"e{i:03d}": {f"t{rnd.randrange(40)}" for _ in range(rnd.randrange(1, 9))} | {"common"}
            for i in range(120)}
    df = spark.createDataFrame([(e, t) for e, ts in sets.items() for t in ts], "entity string, token string")
    got = {(r.a, r.b): r.jaccard for r in jaccard_pairs(df, threshold=0.5, shares=50).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.5:
            want[(a, b)] = j
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
