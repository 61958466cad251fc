"""Properties of the index on made-up points with ties and repeats: any
rectangle returns exactly the rows a full scan returns, and its plan reads
only candidate cells with the rectangle pushed to the Parquet reader."""
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import points
from skygrid.functions.geometry import in_rect
from skygrid.plans.index import build_index

COORDS = st.sampled_from([-20.0, -7.5, -0.5, 0.0, 0.25, 3.0, 12.5, 19.99, 25.0, 40.0, 55.0])


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    rnd = random.Random(5)
    items = [(i, float(rnd.choice([0.0, 12.5, 25.0, rnd.uniform(0, 50)])),
              float(rnd.choice([-7.5, 0.0, rnd.uniform(-20, 20)]))) for i in range(600)]
    items += items[:40]
    df = points(spark, items).cache()
    path = os.path.join(str(tmp_path_factory.mktemp("prop")), "index")
    return df, build_index(df, path, 5, "decl", "ra", ["source_id"])


@settings(max_examples=25, deadline=None)
@given(d0=COORDS, d1=COORDS, r0=COORDS, r1=COORDS)
def test_zone_query_equals_scan(indexed, d0, d1, r0, r1):
    df, index = indexed
    got = sorted(r["source_id"] for r in index.zone_query(d0, d1, r0, r1).collect())
    want = sorted(r["source_id"] for r in df.where(in_rect("decl", "ra", d0, d1, r0, r1)).collect())
    assert got == want


def test_zone_plan_prunes_cells_and_pushes_bounds(indexed):
    _, index = indexed
    plan = index.zone_query(-7.5, 0.0, 10.0, 30.0).select("source_id")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [cell_id" in plan
    assert "(decl" in plan and ">= -7.5" in plan
    assert "Exchange" not in plan


def test_manifest_partitions_rows_exactly(indexed):
    df, index = indexed
    stored = index.stored_rows().groupBy("cell_id").count()
    joined = stored.join(index.manifest(), "cell_id")
    assert joined.where(F.col("count") != F.col("n_rows")).count() == 0
    assert index.manifest().agg(F.sum("n_rows")).collect()[0][0] == df.count()
