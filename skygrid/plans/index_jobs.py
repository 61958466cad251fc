"""Jobs that build, query, extend and check stored grid indexes.

Every job writes its index to a fresh folder under the session's shared
checkpoint folder and returns what it reads back from storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.plans.delivery_jobs import PARSED_LINES_SQL, delivered_records
from skygrid.plans.index import (
    GridIndex,
    append_to_index,
    build_index,
    export_rows,
    open_index,
    validate,
)
from skygrid.plans.partition_jobs import GRID_SQL, VALID_SQL
from skygrid.schemas import DETECTION_SUMMARY, DETECTION_TIE, MANIFEST_COLUMNS, SOURCE_SCHEMA
from skygrid.session import scratch_dir
from skygrid.sources.tables import read_detections, read_objects

GRID_N = 10
STANDARD_RECT = (-3.5, 0.0, 10.0, 50.0)


def build_detection_index(spark: SparkSession, sf_dir: str, n_parts: int = GRID_N) -> GridIndex:
    """Builds the detection grid index in a fresh folder and opens it."""
    path = scratch_dir(spark, "detection-index")
    return build_index(read_detections(spark, sf_dir), path, n_parts, "decl", "ra", DETECTION_TIE)


def build_object_grid_index(spark: SparkSession, sf_dir: str, n_parts: int = GRID_N) -> GridIndex:
    """Builds the object grid index on the PS position in a fresh folder."""
    path = scratch_dir(spark, "object-index")
    return build_index(read_objects(spark, sf_dir), path, n_parts, "decl_PS", "ra_PS", ["objectId"], unique=True)


def build_sky_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Builds the 10 x 10 detection index; returns its manifest read back."""
    return build_detection_index(spark, sf_dir).manifest().select(*MANIFEST_COLUMNS)


BUILD_SKY_INDEX_SQL = f"""SELECT cell_id::BIGINT AS cell_id, min(decl) AS min_decl, max(decl) AS max_decl,
  min(ra) AS min_ra, max(ra) AS max_ra, count(*)::BIGINT AS n_rows FROM {GRID_SQL} GROUP BY cell_id"""


def run_zone_query(spark: SparkSession, sf_dir: str, rect=STANDARD_RECT) -> DataFrame:
    """Answers a rectangle from the stored index, exports the rows as text and
    returns the export read back."""
    index = open_index(spark, build_detection_index(spark, sf_dir).path)
    out = scratch_dir(spark, "zone-result")
    export_rows(index.zone_query(*rect), out)
    back = spark.read.schema(SOURCE_SCHEMA).option("nullValue", "NULL").option("mode", "FAILFAST").csv(out)
    return back.select(*DETECTION_SUMMARY)


ZONE_QUERY_SQL = f"""SELECT {', '.join(DETECTION_SUMMARY)} FROM {VALID_SQL}
  WHERE decl >= -3.5 AND decl <= 0.0 AND ra >= 10.0 AND ra <= 50.0"""


WHOLE_SKY = (-90.0, 90.0, 0.0, 360.0)


def export_whole_sky(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exports all that the index holds within the nominal sky.

    Nearly every cell is read.  The rows go from scan to export without a shuffle, so no task holds
    more than its own piece, however much larger than memory the answer is.
    """
    return run_zone_query(spark, sf_dir, WHOLE_SKY)


EXPORT_WHOLE_SKY_SQL = f"""SELECT {', '.join(DETECTION_SUMMARY)} FROM {VALID_SQL}
  WHERE decl BETWEEN -90 AND 90 AND ra BETWEEN 0 AND 360"""


def zone_query_job(spark: SparkSession, sf_dir: str, rect=STANDARD_RECT) -> DataFrame:
    """Rows of the detection index inside a rectangle, read from candidate cells only."""
    return build_detection_index(spark, sf_dir).zone_query(*rect).select(*DETECTION_SUMMARY)


def overlapping_cells(spark: SparkSession, sf_dir: str, rect=STANDARD_RECT) -> DataFrame:
    """Ids of the index cells whose box meets a rectangle, edges included."""
    ids = build_detection_index(spark, sf_dir).candidate_cells(*rect)
    return spark.createDataFrame([(i,) for i in ids], "cell_id bigint")


OVERLAPPING_CELLS_SQL = f"""SELECT cell_id FROM ({BUILD_SKY_INDEX_SQL})
  WHERE min_decl <= 0.0 AND max_decl >= -3.5 AND min_ra <= 50.0 AND max_ra >= 10.0"""


def cell_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stores every valid detection in its cell; returns the stored rows' keys and cells."""
    rows = build_detection_index(spark, sf_dir).stored_rows()
    return rows.select("sourceId", "procHistoryId", "decl", "ra", "cell_id")


CELL_WRITE_SQL = f"SELECT sourceId, procHistoryId, decl, ra, cell_id::BIGINT AS cell_id FROM {GRID_SQL}"


def cell_scan(spark: SparkSession, sf_dir: str, rect=STANDARD_RECT) -> DataFrame:
    """Reads back only the cells whose box meets a rectangle, all their rows."""
    index = build_detection_index(spark, sf_dir)
    rows = index.stored_rows(index.candidate_cells(*rect))
    return rows.select("sourceId", "procHistoryId", "decl", "ra", "cell_id")


CELL_SCAN_SQL = f"""SELECT sourceId, procHistoryId, decl, ra, cell_id::BIGINT AS cell_id FROM {GRID_SQL}
  WHERE cell_id IN (SELECT cell_id FROM ({OVERLAPPING_CELLS_SQL}))"""


def manifest_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Opens the index from its path alone and reads its manifest."""
    path = build_detection_index(spark, sf_dir).path
    return open_index(spark, path).manifest().select(*MANIFEST_COLUMNS)


def build_object_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Builds the 10 x 10 object index on the PS position; returns its manifest."""
    return build_object_grid_index(spark, sf_dir).manifest().select(*MANIFEST_COLUMNS)


BUILD_OBJECT_INDEX_SQL = """WITH r AS (SELECT *, row_number() OVER (ORDER BY decl_PS, objectId) AS k,
    count(*) OVER () AS n FROM sky_object),
  b AS (SELECT *, (k * 10 - 1) // n AS band FROM r),
  c AS (SELECT *, band * 10 + (row_number() OVER (PARTITION BY band ORDER BY ra_PS, objectId) * 10 - 1)
        // count(*) OVER (PARTITION BY band) AS cell_id FROM b)
  SELECT cell_id::BIGINT AS cell_id, min(decl_PS) AS min_decl, max(decl_PS) AS max_decl, min(ra_PS) AS min_ra,
    max(ra_PS) AS max_ra, count(*)::BIGINT AS n_rows FROM c GROUP BY cell_id"""


def object_zone_query(spark: SparkSession, sf_dir: str, rect=STANDARD_RECT) -> DataFrame:
    """Objects in a rectangle, read from the candidate cells of the object index."""
    rows = build_object_grid_index(spark, sf_dir).zone_query(*rect)
    return rows.select("objectId", "iauId", "ra_PS", "decl_PS")


OBJECT_ZONE_QUERY_SQL = """SELECT objectId, iauId, ra_PS, decl_PS FROM sky_object
  WHERE decl_PS >= -3.5 AND decl_PS <= 0.0 AND ra_PS >= 10.0 AND ra_PS <= 50.0"""


def overlapping_cell_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of detection and object index cells whose boxes meet: the plan of
    a cell-by-cell spatial join.  Both manifests have at most N^2 rows."""
    # The two builds are independent; their jobs run side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        det_build = pool.submit(build_detection_index, spark, sf_dir)
        obj_build = pool.submit(build_object_grid_index, spark, sf_dir)
        det, obj = det_build.result().manifest(), obj_build.result().manifest()
    d = det.select(*[F.col(c).alias(f"d_{c}") for c in MANIFEST_COLUMNS])
    o = obj.select(*[F.col(c).alias(f"o_{c}") for c in MANIFEST_COLUMNS])
    meet = ((F.col("d_min_decl") <= F.col("o_max_decl")) & (F.col("o_min_decl") <= F.col("d_max_decl"))
            & (F.col("d_min_ra") <= F.col("o_max_ra")) & (F.col("o_min_ra") <= F.col("d_max_ra")))
    return d.join(F.broadcast(o), meet).select(
        F.col("d_cell_id").alias("det_cell_id"), F.col("o_cell_id").alias("obj_cell_id"),
        F.col("d_n_rows").alias("det_rows"), F.col("o_n_rows").alias("obj_rows"))


OVERLAPPING_CELL_PAIRS_SQL = f"""SELECT d.cell_id AS det_cell_id, o.cell_id AS obj_cell_id, d.n_rows AS det_rows,
  o.n_rows AS obj_rows FROM ({BUILD_SKY_INDEX_SQL}) d JOIN ({BUILD_OBJECT_INDEX_SQL}) o
  ON d.min_decl <= o.max_decl AND o.min_decl <= d.max_decl AND d.min_ra <= o.max_ra AND o.min_ra <= d.max_ra"""


def validate_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checks the stored detection index against its rows, one verdict per cell."""
    return validate(build_detection_index(spark, sf_dir))


VALIDATE_INDEX_SQL = f"""SELECT cell_id, n_rows AS manifest_rows, n_rows AS stored_rows, 0::BIGINT AS outside_box,
  true AS ok FROM ({BUILD_SKY_INDEX_SQL})"""


def append_delivery_to_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Adds the accepted delivered records to the detection index by its frozen
    cut points; returns the new manifest."""
    index = build_detection_index(spark, sf_dir)
    grown = append_to_index(index, delivered_records(spark, sf_dir))
    return grown.manifest().select(*MANIFEST_COLUMNS)


ROUTED_DELIVERIES_SQL = f"""(WITH g AS (SELECT * FROM {GRID_SQL}),
  bands AS (SELECT band, min(decl) AS band_start FROM g GROUP BY band),
  cells AS (SELECT cell_id, band, min(ra) AS cell_start FROM g GROUP BY cell_id, band),
  new AS (SELECT * FROM {PARSED_LINES_SQL} WHERE NOT blank AND reason IS NULL AND NOT isnan(ra) AND NOT isnan(decl)),
  nb AS (SELECT *, coalesce((SELECT max(band) FROM bands WHERE band_start <= new.decl), 0) AS band FROM new)
  SELECT file_id, line_no, sourceId, decl, ra, taiMidPoint,
    coalesce((SELECT max(cell_id) FROM cells c WHERE c.band = nb.band AND c.cell_start <= nb.ra),
             (SELECT min(cell_id) FROM cells c WHERE c.band = nb.band))::BIGINT AS cell_id FROM nb)"""

APPEND_DELIVERY_TO_INDEX_SQL = f"""WITH allrows AS (SELECT cell_id, decl, ra FROM {GRID_SQL}
    UNION ALL SELECT cell_id, decl, ra FROM {ROUTED_DELIVERIES_SQL})
  SELECT cell_id::BIGINT AS cell_id, min(decl) AS min_decl, max(decl) AS max_decl, min(ra) AS min_ra,
    max(ra) AS max_ra, count(*)::BIGINT AS n_rows FROM allrows GROUP BY cell_id"""
