"""Jobs over the object catalogue against SQL, and rows of long groups against a plain window."""
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import duck, rows
from skygrid.operators.series import with_previous
from skygrid.plans import object_jobs as oj
from skygrid.sources.tables import read_objects

CASES = [
    (oj.discover_new_objects, oj.DISCOVER_NEW_OBJECTS_SQL),
    (oj.object_light_curves, oj.OBJECT_LIGHT_CURVES_SQL),
    (oj.refresh_object_statistics, oj.REFRESH_OBJECT_STATISTICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    sf_dir = os.path.join(data_dir, folder)
    assert rows(job(spark, sf_dir)) == duck(sf_dir, sql)


def test_refresh_leaves_other_columns(spark, tiny):
    new = {f"{f}{k}" for f in oj.FILTERS for k in oj.STATISTICS}
    old = read_objects(spark, tiny)
    same = [c for c in old.columns if c not in new]
    assert len(same) == 205
    fresh = oj.refreshed_objects(spark, tiny)
    assert fresh.dtypes == old.dtypes
    assert rows(fresh.select(*same)) == rows(old.select(*same))


def test_a_group_longer_than_a_piece(spark):
    """One group holds most rows, made up for the test."""
    table = spark.range(3000).selectExpr("if(id % 10 < 8, null, id % 50) g", "(id * 7919) % 1000 t", "id", "id * 0.5 v")
    found = with_previous(table, ["g"], ["t", "id"], ["v"], pieces=16)
    w = Window.partitionBy("g").orderBy("t", "id")
    wanted = table.select("*", F.row_number().over(w).alias("seq"), F.lag(F.struct("v")).over(w).alias("previous"))
    assert rows(found) == rows(wanted)
