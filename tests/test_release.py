"""Release jobs against SQL, and what they promise about tables made up for the test."""
import os

import pytest

from helpers import duck, rows
from skygrid.plans import release_jobs as rj
from skygrid.sources.tables import read_objects

CASES = [
    (rj.catalog_change_report, rj.CATALOG_CHANGE_REPORT_SQL),
    (rj.associate_all_sources, rj.ASSOCIATE_ALL_SOURCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    sf_dir = os.path.join(data_dir, folder)
    assert rows(job(spark, sf_dir)) == duck(sf_dir, sql)


def test_kinds_of_change(spark):
    nan = float("nan")
    old = spark.createDataFrame([(1, None, 0.0), (2, 5, nan), (3, 6, 1.0)], "k int, a int, b double")
    new = spark.createDataFrame([(1, 4, -0.0), (2, None, nan), (3, 7, nan), (4, 8, None)], "k int, a int, b double")
    found = {r[0]: tuple(r[1:]) for r in rj.column_changes(old, new, "k", ["k", "a", "b"]).collect()}
    assert found == {"k": (1, 0, 0, 0), "a": (1, 1, 1, 1), "b": (0, 0, 0, 1)}
    assert all(sum(r[1:]) == 0 for r in rj.column_changes(old, old, "k", ["k", "a", "b"]).collect())


def test_new_objects_join_the_known_ones(spark, tiny):
    objects = read_objects(spark, tiny)
    members = spark.createDataFrame([(7, 7, 1.0, 2.0, 70), (9, 7, 3.0, 4.0, 90), (8, 8, 5.0, 6.0, 80)],
                                    "sourceId long, new_object_id long, decl double, ra double, htmId20 long")
    grown = rj.with_new_objects(objects, members)
    last = objects.agg({"objectId": "max"}).first()[0]
    added = grown.where(grown.objectId > last).select("objectId", "decl_PS", "ra_PS", "htmId20").collect()
    assert sorted(map(tuple, added)) == [(last + 1, 2.0, 3.0, 70), (last + 2, 5.0, 6.0, 80)]
    assert rows(grown.where(grown.objectId <= last)) == rows(objects)
    assert rows(rj.with_new_objects(objects, members.limit(0))) == rows(objects)
