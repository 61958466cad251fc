"""Approximate jobs against their stated error bounds, checked exactly."""
import os

import pytest
from pyspark.sql import functions as F

from skygrid.plans import catalog_jobs as cj
from skygrid.sources.tables import valid_detections


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_quantile_splitters_within_rank_error(spark, data_dir, folder):
    sf_dir = os.path.join(data_dir, folder)
    split = {r["i"]: r["splitter"] for r in cj.approx_quantile_splitters(spark, sf_dir).collect()}
    decl = valid_detections(spark, sf_dir).select("decl")
    n = decl.count()
    present = {r[0] for r in decl.distinct().collect()}
    assert sorted(split) == list(range(1, 10))
    assert all(split[i] <= split[i + 1] for i in range(1, 9))
    for i, s in split.items():
        assert s in present
        below = decl.where(F.col("decl") < s).count()
        at_most = decl.where(F.col("decl") <= s).count()
        assert below <= i * n / 10 + 0.001 * n
        assert at_most >= i * n / 10 - 0.001 * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_parts_sizes_and_order(spark, data_dir, folder):
    sf_dir = os.path.join(data_dir, folder)
    parted = cj.approx_equi_depth_partition(spark, sf_dir)
    n = parted.count()
    sizes = {r["part_id"]: r["count"] for r in parted.groupBy("part_id").count().collect()}
    assert sorted(sizes) == list(range(10))
    assert all(0.99 * n / 10 <= s <= 1.01 * n / 10 for s in sizes.values())
    key = F.struct("decl", "sourceId", "procHistoryId")
    bounds = parted.groupBy("part_id").agg(F.min(key).alias("lo"), F.max(key).alias("hi")).orderBy("part_id").collect()
    for a, b in zip(bounds, bounds[1:]):
        assert tuple(a["hi"]) <= tuple(b["lo"])
