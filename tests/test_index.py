"""The stored grid index on small made-up tables: boxes, edges, emptiness,
atomic builds, resume and append."""
import os
import random

import pytest
from pyspark.sql import functions as F

from helpers import points
from skygrid.functions.geometry import in_rect
from skygrid.operators.partition import grid_partition
from skygrid.operators.rank import with_row_position
from skygrid.plans.index import append_to_index, build_index, open_index, resume_index_build, validate


def grid_points(spark, n=400, seed=3):
    rnd = random.Random(seed)
    return points(spark, [(i, round(rnd.uniform(0, 50), 2), round(rnd.uniform(-20, 20), 2)) for i in range(n)])


def build(df, scratch, n=4):
    path = os.path.join(scratch, "index")
    return build_index(df, path, n, "decl", "ra", ["source_id"])


def test_manifest_boxes_hold_their_rows(spark, scratch):
    index = build(grid_points(spark), scratch)
    m = index.manifest()
    assert m.agg(F.sum("n_rows")).collect()[0][0] == 400
    assert validate(index).where(~F.col("ok")).count() == 0


def test_zone_query_equals_full_scan(spark, scratch):
    df = grid_points(spark)
    index = build(df, scratch)
    rnd = random.Random(9)
    for _ in range(12):
        d0, d1 = sorted(rnd.uniform(-25, 25) for _ in range(2))
        r0, r1 = sorted(rnd.uniform(-5, 55) for _ in range(2))
        got = sorted(r["source_id"] for r in index.zone_query(d0, d1, r0, r1).collect())
        want = sorted(r["source_id"] for r in df.where(in_rect("decl", "ra", d0, d1, r0, r1)).collect())
        assert got == want


def test_rows_on_box_edges_are_found(spark, scratch):
    df = grid_points(spark)
    index = build(df, scratch)
    top = index.manifest().orderBy(F.desc("max_decl")).first()
    row = df.where(F.col("decl") == top["max_decl"]).first()
    assert index.zone_query(row["decl"], row["decl"] + 1, row["ra"], row["ra"]).count() >= 1
    assert index.zone_query(row["decl"], row["decl"], row["ra"], row["ra"]).count() >= 1


def test_three_rows_in_a_four_by_four_grid(spark, scratch):
    index = build(points(spark, [(1, 1.0, 1.0), (2, 2.0, 2.0), (3, 3.0, 3.0)]), scratch)
    assert index.manifest().count() == 3
    assert index.zone_query(-90, 90, 0, 360).count() == 3


def test_empty_input_gives_a_queryable_index(spark, scratch):
    index = build(points(spark, []), scratch)
    assert index.manifest().count() == 0
    result = index.zone_query(-90, 90, 0, 360)
    assert result.count() == 0 and result.columns == ["source_id", "ra", "decl"]


def test_rectangle_outside_and_across_zero(spark, scratch):
    index = build(grid_points(spark), scratch)
    assert index.zone_query(60, 70, 0, 10).count() == 0
    assert index.zone_query(-90, 90, 359, 1).count() == 0
    assert index.zone_query(None, 90, 0, 10).count() == 0


def test_invalid_positions_are_set_aside(spark, scratch):
    df = points(spark, [(1, 1.0, None), (2, float("nan"), 1.0), (3, 3.0, 3.0), (4, 400.0, 95.0)])
    index = build(df, scratch, n=2)
    assert index.manifest().agg(F.sum("n_rows")).collect()[0][0] == 2


def test_second_build_fails_and_first_stays(spark, scratch):
    df = grid_points(spark)
    index = build(df, scratch)
    with pytest.raises(FileExistsError):
        build(df, scratch)
    assert open_index(spark, index.path).manifest().count() == index.manifest().count()


def test_resume_finishes_an_interrupted_build(spark, scratch):
    df = grid_points(spark)
    path = os.path.join(scratch, "index")
    celled, _ = grid_partition(with_row_position(df), "decl", "ra", ["source_id"], 4)
    # A build stopped after writing a few cells: data but no manifest.
    celled.where(F.col("cell_id") < 5).drop("_row_pos", "band").write.partitionBy("cell_id") \
        .parquet(os.path.join(path, "data", "stopped"))
    resumed = resume_index_build(df, path, 4, "decl", "ra", ["source_id"])
    clean = build(df, os.path.join(scratch, "clean"))
    assert sorted(resumed.manifest().collect()) == sorted(clean.manifest().collect())
    with pytest.raises(FileExistsError):
        resume_index_build(df, path, 4, "decl", "ra", ["source_id"])


def test_append_routes_by_frozen_cuts(spark, scratch):
    df = grid_points(spark)
    index = build(df, scratch)
    before = {r["cell_id"]: r for r in index.manifest().collect()}
    extra = points(spark, [(1000, 25.0, 0.0), (1001, -100.0, -100.0), (1002, 500.0, 100.0)])
    grown = append_to_index(index, extra)
    after = {r["cell_id"]: r for r in grown.manifest().collect()}
    assert sum(r["n_rows"] for r in after.values()) == 403
    assert set(after) == set(before)
    assert (after[0]["min_decl"], after[0]["min_ra"]) == (-100.0, -100.0)
    assert (after[15]["max_decl"], after[15]["max_ra"]) == (100.0, 500.0)
    assert grown.zone_query(-200, 200, -200, 600).count() == 403
    again = append_to_index(grown, extra, stream_batch=None)
    assert again.manifest().agg(F.sum("n_rows")).collect()[0][0] == 406


def test_rectangle_batches_with_cell_slices(spark, scratch):
    from skygrid.operators.zones import points_in_rects_by_cell, rect_cell_candidates
    df = grid_points(spark, n=900)
    index = build(df, scratch, n=3)
    rnd = random.Random(4)
    rects = []
    for i in range(40):
        d0, d1 = sorted(rnd.uniform(-25, 25) for _ in range(2))
        r0, r1 = sorted(rnd.uniform(-5, 55) for _ in range(2))
        rects.append((i, d0, d1, r0, r1))
    rects += [(100, 5.0, 5.0, 0.0, 50.0), (101, 3.0, -3.0, 0.0, 50.0), (102, None, 1.0, 0.0, 50.0)]
    rect_df = spark.createDataFrame(rects, "request_id long, min_decl double, max_decl double, min_ra double, max_ra double")
    manifest = index.manifest()
    cand = rect_cell_candidates(rect_df, manifest)
    for zone_rows in (1000, 7):
        got = points_in_rects_by_cell(index.stored_rows(), cand, "decl", "ra", manifest, zone_rows=zone_rows)
        got = sorted((r["request_id"], r["source_id"]) for r in got.collect())
        want = sorted((rid, r["source_id"]) for rid, d0, d1, r0, r1 in rects
                      for r in df.where(in_rect("decl", "ra", d0, d1, r0, r1)).collect())
        assert got == want


def test_zone_joins_with_quantile_zones(spark):
    from skygrid.operators.zones import DeclZones, boxes_meeting_boxes, points_in_boxes
    rnd = random.Random(8)
    pts = points(spark, [(i, rnd.uniform(0, 50), rnd.choice([0.0, 0.5, rnd.uniform(-30, 30)])) for i in range(500)])
    boxes = []
    for i in range(60):
        d0, d1 = sorted(rnd.uniform(-35, 35) for _ in range(2))
        r0, r1 = sorted(rnd.uniform(-5, 55) for _ in range(2))
        boxes.append((i, d0, d1, r0, r1))
    boxes.append((99, 0.0, 0.0, 0.0, 50.0))
    bdf = spark.createDataFrame(boxes, "request_id long, min_decl double, max_decl double, min_ra double, max_ra double")
    want = sorted((b[0], r["source_id"]) for b in boxes for r in pts.where(in_rect("decl", "ra", *b[1:])).collect())
    for zones in (DeclZones([]), DeclZones.of(pts, "decl", rows_per_zone=20), DeclZones([0.0, 0.5, 10.0])):
        got = sorted((r["request_id"], r["source_id"]) for r in points_in_boxes(pts, bdf, "decl", "ra", zones=zones).collect())
        assert got == want
    other = bdf.select(F.col("request_id").alias("oid"), *[F.col(c).alias("o_" + c) for c in
                                                           ["min_decl", "max_decl", "min_ra", "max_ra"]])
    meet = boxes_meeting_boxes(bdf, other, ["min_decl", "max_decl", "min_ra", "max_ra"],
                               ["o_min_decl", "o_max_decl", "o_min_ra", "o_max_ra"],
                               DeclZones.of(other, "o_min_decl", rows_per_zone=5))
    got = sorted((r["request_id"], r["oid"]) for r in meet.collect())
    want = sorted((a[0], b[0]) for a in boxes for b in boxes
                  if a[1] <= b[2] and b[1] <= a[2] and a[3] <= b[4] and b[3] <= a[4])
    assert got == want


def test_validate_reports_stray_rows_and_cells(spark, scratch):
    index = build(grid_points(spark), scratch)
    cell = index.manifest().orderBy("cell_id").first()
    # Made-up damage: a row outside its cell's box and a cell the manifest lacks.
    stray = spark.createDataFrame([(5000, cell["max_ra"] + 100.0, cell["max_decl"] + 100.0, cell["cell_id"]),
                                   (5001, 1.0, 1.0, 999)], "source_id long, ra double, decl double, cell_id long")
    stray.write.mode("append").partitionBy("cell_id").parquet(index.roots[0])
    report = {r["cell_id"]: r for r in validate(open_index(spark, index.path)).collect()}
    assert report[999]["manifest_rows"] is None and not report[999]["ok"]
    damaged = report[cell["cell_id"]]
    assert damaged["outside_box"] == 1 and damaged["stored_rows"] == damaged["manifest_rows"] + 1
    assert not damaged["ok"]
    healthy = [r for c, r in report.items() if c not in (999, cell["cell_id"])]
    assert healthy and all(r["outside_box"] == 0 and r["manifest_rows"] == r["stored_rows"] for r in healthy)
