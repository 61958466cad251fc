"""Searches, matches and changes of stored indexes."""
import os
import random

import pytest
from pyspark.sql import functions as F

from helpers import duck, points, rows
from skygrid.operators.nearest import nearest_rows
from skygrid.plans import stored_jobs as sj
from skygrid.plans.index import append_to_index, build_index, compact_cells, keep_latest_versions, open_index, rebalance

CASES = [
    (sj.nearest_objects, sj.NEAREST_OBJECTS_SQL),
    (sj.purge_superseded_versions, sj.PURGE_SUPERSEDED_VERSIONS_SQL),
    (sj.rebalance_index, sj.REBALANCE_INDEX_SQL),
    (sj.cell_join_crossmatch, sj.CELL_JOIN_CROSSMATCH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    sf_dir = os.path.join(data_dir, folder)
    assert rows(job(spark, sf_dir)) == duck(sf_dir, sql)


@pytest.fixture()
def crowded(spark, scratch):
    draw = random.Random(6)
    table = [(i, draw.gauss(10, 0.01), draw.gauss(0, 0.01)) for i in range(300)] + [(300 + i, draw.uniform(0, 90), draw.uniform(-40, 40)) for i in range(60)]
    return table, build_index(points(spark, table), f"{scratch}/index", 4, "decl", "ra", ["source_id"])


def test_a_far_centre_reads_few_cells(spark, crowded, monkeypatch):
    table, index = crowded
    read = set()
    stored_rows = type(index).stored_rows
    monkeypatch.setattr(type(index), "stored_rows", lambda self, ids=None: read.update(ids) or stored_rows(self, ids))
    centres = spark.createDataFrame([(1, 500.0, 500.0)], "centre_id long, c_decl double, c_ra double")
    found = [r.source_id for r in nearest_rows(index, centres, 3, "source_id").orderBy("rank").collect()]
    assert found == [i for _, i in sorted((((d - 500) ** 2 + (r - 500) ** 2), i) for i, r, d in table)[:3]]
    assert len(read) < index.manifest().count()


def test_many_appends_are_one_scan(spark, crowded):
    table, index = crowded
    for k in range(4):
        index = append_to_index(index, points(spark, [(1000 + k, 10.0 + k, 1.0)]))
    before = rows(index.stored_rows())
    plan = index.zone_query(-5.0, 5.0, 0.0, 20.0)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "PartitionFilters: [isnotnull(cell_id" in plan or "PartitionFilters: [cell_id" in plan
    small = compact_cells(index)
    assert rows(small.stored_rows()) == before == rows(open_index(spark, index.path).stored_rows())
    assert len(small.stored_rows().inputFiles()) < len(index.stored_rows().inputFiles())
    assert small.cuts == index.cuts


def test_removed_versions_stay_removed(spark, scratch):
    table = [(i % 40, float(i % 9), float(i % 7), i // 40) for i in range(100)] + [(99, 1.0, 1.0, 5)] * 3
    source = spark.createDataFrame(table, "source_id long, ra double, decl double, version long")
    index = build_index(source, f"{scratch}/versions", 3, "decl", "ra", ["source_id", "version"])
    latest = {}
    for r in table:
        latest[r[0]] = max(latest.get(r[0], 0), r[3])
    purged = keep_latest_versions(index, "source_id", "version")
    kept = sorted((r.source_id, r.ra, r.decl, r.version) for r in purged.stored_rows().collect())
    assert kept == sorted(r for r in table if r[3] == latest[r[0]])
    assert purged.cuts == index.cuts
    assert keep_latest_versions(purged, "source_id", "version") is purged
    # the version that was open before still answers
    assert index.stored_rows().count() == len(table)
    later = append_to_index(purged, source.limit(2))
    assert later.stored_rows().count() == len(kept) + 2


def test_rebalanced_cells_take_later_appends(spark, crowded):
    table, index = crowded
    grown = append_to_index(index, points(spark, [(2000 + i, 80.0 + i / 100, 30.0) for i in range(200)]))
    even = rebalance(grown)
    sizes = [r.n_rows for r in even.manifest().collect()]
    assert max(sizes) - min(sizes) <= 2 and sum(sizes) == len(table) + 200
    assert rebalance(even).cuts == even.cuts != index.cuts
    assert append_to_index(even, points(spark, [(1, 1.0, 1.0)])).cuts == even.cuts


def test_index_from_text(spark, scratch):
    from skygrid.schemas import SOURCE_COLUMNS, SOURCE_REQUIRED
    def line(k):
        return ",".join(str(k) if n in SOURCE_REQUIRED else "NULL" for n, _ in SOURCE_COLUMNS)
    text = [line(k) for k in range(50)] + ["", "1,2,3", line(7) + "\r"]
    spark.createDataFrame([(t,) for t in text], "value string").write.text(f"{scratch}/text")
    index = sj.index_text(spark, f"{scratch}/text", f"{scratch}/from-text", f"{scratch}/rejects", 3)
    assert index.manifest().agg(F.sum("n_rows")).first()[0] == 51
    assert [(r.line, r.reason) for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [("1,2,3", "field_count")]
    assert len(index.row_schema) == len(SOURCE_COLUMNS)
    with pytest.raises(FileExistsError):
        sj.index_text(spark, f"{scratch}/text", f"{scratch}/from-text", f"{scratch}/other")
    assert not os.path.exists(f"{scratch}/other")


def test_matches_across_cells_and_gaps(spark, scratch):
    """Points on a coarse grid with copies, made up for the test; many lie just outside the other index's boxes."""
    draw = random.Random(8)
    left = [(i, draw.randrange(60) / 4, draw.randrange(60) / 4) for i in range(150)]
    right = [(i, draw.randrange(60) / 4 + 0.125, draw.randrange(60) / 4) for i in range(120)]
    a = build_index(points(spark, left + left[:9]), f"{scratch}/a", 4, "decl", "ra", ["source_id"])
    b = build_index(points(spark, right), f"{scratch}/b", 5, "decl", "ra", ["source_id"])
    b_rows = b.stored_rows
    b.stored_rows = lambda ids: b_rows(ids).withColumnRenamed("source_id", "object_id")
    found = sj.match_indexes(a, b, ["source_id"], "object_id", 0.25).select("source_id", "object_id")
    near = {(i, j) for i, r, d in left for j, q, e in right if abs(r - q) <= 0.25 and abs(d - e) <= 0.25}
    assert near and sorted(map(tuple, found.collect())) == sorted(near)
