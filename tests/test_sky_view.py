"""A 7 x 7 index over points derived from the events table (exact binary
fractions, many ties in decl), checked against a window-query statement of
the same grid and against the expected zone-query figures."""
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import norm, rows
from skygrid.plans.index import build_index

SKY = """SELECT event_id AS source_id, user_id AS object_id,
       CAST((event_id * 104729) % 92160 AS DOUBLE) / 256 AS ra,
       CAST((event_id * 7919) % 5761 + (event_id * (user_id + 1) * 31) % 5761 AS DOUBLE) / 64 - 90 AS decl,
       value AS flux FROM events"""

BOUNDS_SQL = f"""WITH sky AS ({SKY}),
  ranked AS (SELECT *, row_number() OVER (ORDER BY decl, source_id) AS k, count(*) OVER () AS n FROM sky),
  banded AS (SELECT *, (k * 7 - 1) // n AS band FROM ranked),
  grid AS (SELECT *, band * 7 + (row_number() OVER (PARTITION BY band ORDER BY ra, source_id) * 7 - 1)
                       // count(*) OVER (PARTITION BY band) AS cell_id FROM banded)
  SELECT cell_id::BIGINT, min(decl), max(decl), min(ra), max(ra), count(*)::BIGINT FROM grid GROUP BY cell_id"""


@pytest.mark.parametrize("folder,rows_in_rect,cells", [("sf0.001", 63, 8), ("sf0.01", 515, 8)])
def test_sky_grid_and_rectangle(spark, data_dir, scratch, folder, rows_in_rect, cells):
    sf_dir = os.path.join(data_dir, folder)
    spark.read.parquet(f"{sf_dir}/events.parquet").createOrReplaceTempView("events")
    sky = spark.sql(SKY)
    index = build_index(sky, os.path.join(scratch, "sky"), 7, "decl", "ra", ["source_id"], unique=True)
    got = rows(index.manifest())
    con_rows = duck_events(sf_dir, BOUNDS_SQL)
    assert got == con_rows
    assert index.manifest().count() == 49
    assert len(index.candidate_cells(-10, 20, 100, 160)) == cells
    assert index.zone_query(-10, 20, 100, 160).count() == rows_in_rect
    assert index.manifest().agg(F.sum("n_rows")).collect()[0][0] == sky.count()


def duck_events(sf_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM '{sf_dir}/events.parquet'")
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())

