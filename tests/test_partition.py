"""Key-ordered splits on small made-up tables: sizes, order, ties, bad keys."""
import math
import random

import pytest
from pyspark.sql import functions as F

from helpers import points
from skygrid.operators.partition import (
    equi_depth_partition,
    key_rank,
    median_split,
    part_sizes,
    partition_sizes,
    split_at_rank,
    threshold_split,
)


def sizes(df, col="part_id", n=None):
    got = {r[col]: r["count"] for r in df.groupBy(col).count().collect()}
    top = n if n is not None else (max(got) + 1 if got else 0)
    return [got.get(i, 0) for i in range(top)]


def sample(spark, n, seed=1, dup_every=0):
    rnd = random.Random(seed)
    items = [(i, rnd.uniform(0, 360), round(rnd.uniform(-90, 90), 1)) for i in range(n)]
    if dup_every:
        items += [items[i] for i in range(0, n, dup_every)]
    return points(spark, items)


@pytest.mark.parametrize("n,parts,expected", [
    (5, 2, [2, 3]),
    (56, 10, [5, 6, 5, 6, 6, 5, 6, 5, 6, 6]),
    (14, 4, [3, 4, 3, 4]),
    (502, 2, [251, 251]),
])
def test_equi_depth_sizes(spark, n, parts, expected):
    parted, _ = equi_depth_partition(sample(spark, n), ["decl", "source_id"], parts)
    assert sizes(parted, n=parts) == expected
    assert part_sizes(n, parts) == expected


def test_parts_keep_key_order_and_every_row(spark):
    df = sample(spark, 997, dup_every=7)
    parted, _ = equi_depth_partition(df, ["decl", "source_id"], 7)
    assert parted.count() == df.count()
    bounds = parted.groupBy("part_id").agg(F.min("decl").alias("lo"), F.max("decl").alias("hi")) \
        .orderBy("part_id").collect()
    for a, b in zip(bounds, bounds[1:]):
        assert a["hi"] <= b["lo"]
    s = sizes(parted, n=7)
    assert max(s) - min(s) <= 1


def test_one_key_everywhere_splits_by_tie_break(spark):
    df = points(spark, [(i, 1.0, 5.0) for i in range(1000)])
    parted, _ = equi_depth_partition(df, ["decl", "source_id"], 4)
    assert sizes(parted, n=4) == [250, 250, 250, 250]
    firsts = parted.groupBy("part_id").agg(F.min("source_id").alias("m")).orderBy("part_id").collect()
    assert [r["m"] for r in firsts] == [0, 250, 500, 750]


def test_identical_rows_may_straddle_a_cut(spark):
    df = points(spark, [(1, 1.0, 1.0)] * 9)
    parted, _ = equi_depth_partition(df, ["decl", "source_id"], 2)
    assert sizes(parted, n=2) == [4, 5]


def test_single_part_and_invalid_part_count(spark):
    df = sample(spark, 10)
    parted, _ = equi_depth_partition(df, ["decl", "source_id"], 1)
    assert sizes(parted, n=1) == [10]
    with pytest.raises(ValueError):
        equi_depth_partition(df, ["decl", "source_id"], 0)


@pytest.mark.parametrize("bad", [None, float("nan")])
def test_null_or_nan_key_raises(spark, bad):
    df = points(spark, [(1, 1.0, 1.0), (2, 2.0, bad), (3, 3.0, 3.0)])
    with pytest.raises(ValueError):
        equi_depth_partition(df, ["decl", "source_id"], 2)


def test_rank_is_exact_across_many_buckets(spark):
    df = sample(spark, 3000, dup_every=5)
    one = key_rank(df, ["decl", "source_id"]).select("source_id", "decl", "k")
    many = key_rank(df, ["decl", "source_id"], bucket_rows=50).select("source_id", "decl", "k")
    ks = sorted(r["k"] for r in many.collect())
    assert ks == list(range(1, df.count() + 1))
    a = sorted((r["decl"], r["source_id"], r["k"]) for r in one.collect())
    b = sorted((r["decl"], r["source_id"], r["k"]) for r in many.collect())
    assert [x[:2] for x in a] == [x[:2] for x in b]


def test_split_at_rank_and_median(spark):
    df = sample(spark, 101)
    assert sizes(split_at_rank(df, ["decl", "source_id"], 30), n=2) == [30, 71]
    assert sizes(split_at_rank(df, ["decl", "source_id"], 500), n=2) == [101, 0]
    assert sizes(median_split(df, ["decl", "source_id"]), n=2) == [50, 51]


def test_threshold_ties_go_high(spark):
    df = points(spark, [(1, 0.0, -0.0), (2, 0.0, 0.0), (3, 0.0, -1e-300), (4, 0.0, 2.0)])
    got = {r["source_id"]: r["part_id"] for r in threshold_split(df, "decl", 0.0).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 1}


def test_partition_sizes_lists_empty_parts(spark):
    df = sample(spark, 3)
    parted, _ = equi_depth_partition(df, ["decl", "source_id"], 5)
    out = {r["part_id"]: (r["n_rows"], r["total_rows"], r["n_parts"]) for r in partition_sizes(parted, 5).collect()}
    assert sorted(out) == [0, 1, 2, 3, 4]
    assert sum(v[0] for v in out.values()) == 3
    assert all(v[1:] == (3, 5) for v in out.values())


def test_bucketed_plan_never_sorts_in_one_task(spark):
    df = sample(spark, 2000)
    parted, _ = equi_depth_partition(df, ["decl", "source_id"], 10, bucket_rows=100)
    plan = parted._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert math.isclose(parted.count(), 2000)


def test_median_tree_window_levels_match_cut_levels(spark):
    from skygrid.operators.tree import NODE, leaf_boxes, median_tree
    df = sample(spark, 700, dup_every=9)
    axes = [["decl", "source_id"], ["ra", "source_id"]]
    cut = leaf_boxes(median_tree(df, axes, max_depth=5))
    win = leaf_boxes(median_tree(df, axes, max_depth=5, max_groups=2))
    assert sorted(cut.collect()) == sorted(win.collect())
    cap_cut = leaf_boxes(median_tree(df, axes, capacity=40))
    cap_win = leaf_boxes(median_tree(df, axes, capacity=40, max_groups=3))
    assert sorted(cap_cut.collect()) == sorted(cap_win.collect())
    assert cap_cut.agg(F.max("n_rows")).collect()[0][0] <= 40
    assert NODE in median_tree(df, axes, max_depth=1).columns


def test_text_extents_keep_spelling(spark):
    from skygrid.operators.extent import column_extents
    df = spark.createDataFrame([("15",), (" 2.50e1",), ("NULL",), ("-3",), (None,)], "v string")
    row = column_extents(df, ["v"]).collect()[0]
    assert (row["min_v"], row["max_v"]) == ("-3", " 2.50e1")


def test_hash_sample_with_copies_across_tasks(spark):
    import hashlib
    from skygrid.operators.sampling import hash_sample
    items = [(i % 300, i % 7) for i in range(3000)]
    df = spark.createDataFrame(items, "a long, b long").repartition(13)
    got = [tuple(r) for r in hash_sample(df, ["a", "b"], 50, 42).collect()]
    pairs = sorted({(hashlib.md5(f"42:{a}:{b}".encode()).hexdigest(), a, b) for a, b in items})[:50]
    assert sorted(got, key=lambda r: (r[2], r[0], r[1])) == [(a, b, h) for h, a, b in pairs]
    per_group = hash_sample(df, ["a"], 3, 7, group_cols=["b"])
    assert per_group.groupBy("b").count().where("count != 3").count() == 0


def test_rank_and_grid_plans_spread_the_rows(spark):
    from skygrid.operators.partition import grid_partition
    from skygrid.operators.rank import with_row_position
    df = sample(spark, 3000)
    ranked = key_rank(df, ["decl", "source_id"], bucket_rows=200)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and "hashpartitioning(_bucket" in plan
    celled, _ = grid_partition(with_row_position(df), "decl", "ra", ["source_id"], 6, bucket_rows=200)
    plan = celled._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    sizes = [r["count"] for r in celled.groupBy("cell_id").count().collect()]
    assert len(sizes) == 36 and max(sizes) - min(sizes) <= 1


def test_one_row_is_in_the_upper_half(spark):
    from skygrid.operators.partition import median_split
    assert [r["part_id"] for r in median_split(points(spark, [(1, 2.0, 3.0)]), ["decl"]).collect()] == [1]


def test_buckets_stay_even_on_sorted_rows(spark):
    from skygrid.operators.rank import plan_ranking
    rows = spark.range(0, 200_000, numPartitions=8).selectExpr("id", "id % 3 = 0 as third")
    for groups in ([], ["third"]):
        layout = plan_ranking(rows, ["id"], groups, unique=True, bucket_rows=5_000, max_buckets=20)
        assert sum(map(len, layout.bucket_counts.values())) <= 22
        for group, counts in layout.bucket_counts.items():
            assert max(counts.values()) < 2.5 * layout.group_sizes[group] / len(counts)


def test_ranks_stay_whole_when_file_splits_change_between_passes(spark, tmp_path):
    """Copies are told apart by their place in a file, not by how Spark deals files to tasks."""
    from skygrid.operators.rank import plan_ranking, ranked, with_row_position

    path = str(tmp_path / "copies")
    spark.range(4000).selectExpr("0.0D AS decl", "id % 3 AS other").repartition(8).write.parquet(path)
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        df = with_row_position(spark.read.parquet(path).where("decl = 0").select("decl"))
        layout = plan_ranking(df, ["decl"], bucket_rows=300)
        assert layout.length > 1
        spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))
        ranks = sorted(r["k"] for r in ranked(df, layout).select("k").collect())
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    assert ranks == list(range(1, 4001))


def test_splits_report_their_sizes(spark, tiny, caplog):
    from skygrid.plans.partition_jobs import split_catalog_in_n, split_catalog_in_two
    with caplog.at_level("INFO", logger="skygrid"):
        halves, tenths = split_catalog_in_two(spark, tiny), split_catalog_in_n(spark, tiny)
    for record, parted in zip(caplog.records, (halves, tenths)):
        counts = {r["part_id"]: r["count"] for r in parted.groupBy("part_id").count().collect()}
        assert record.args[1] == [counts[k] for k in sorted(counts)]
