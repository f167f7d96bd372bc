"""Approximate reports checked against brute-force answers computed in the test."""

import pytest

from blobcatalog.plans import estimates
from conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_ads_within_two_percent(spark, folder):
    d = data_dir(folder)
    images = spark.read.parquet(f"{d}/images.parquet").collect()
    exact = len({r.meta_ads_id for r in images if r.meta_ads_id})
    est = estimates.distinct_ads_estimate(spark, d).first().n_ads
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_size_quantiles_rank_within_tolerance(spark, folder):
    d = data_dir(folder)
    sizes = sorted(len(r.image_orig) for r in spark.read.parquet(f"{d}/images.parquet").collect()
                   if r.image_orig is not None and len(r.image_orig) > 0)
    n = len(sizes)
    got = {r.quantile: r.size_bytes for r in estimates.payload_size_quantiles(spark, d).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, size in got.items():
        lo = sum(1 for s in sizes if s < size)
        hi = sum(1 for s in sizes if s <= size)
        # Some rank of `size` among the sorted sizes lies within 0.005 N of q N.
        assert lo - 0.005 * n <= q * n <= hi + 0.005 * n


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_range_split_points_balance_the_catalog(spark, folder):
    d = data_dir(folder)
    keys = sorted(r.row_key for r in spark.read.parquet(f"{d}/images.parquet").select("row_key").collect())
    points = [r.row_key for r in estimates.range_split_points(spark, d).orderBy("split_no").collect()]
    assert len(points) == 15 and points == sorted(points)
    bounds = [None, *points, None]
    n = len(keys)
    for lo, hi in zip(bounds, bounds[1:]):
        size = sum(1 for k in keys if (lo is None or k >= lo) and (hi is None or k < hi))
        assert abs(size - n / 16) <= 0.01 * n
