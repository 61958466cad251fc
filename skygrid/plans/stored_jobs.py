"""Jobs that search, match and maintain stored grid indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.functions.geometry import boxes_meet, rect_usable
from skygrid.operators.nearest import nearest_rows
from skygrid.operators.zones import BOX, pairs_within
from skygrid.plans.delivery_jobs import PARSED_LINES_SQL, delivered_records
from skygrid.plans.index import GridIndex, append_to_index, build_index, keep_latest_versions, rebalance
from skygrid.plans.index_jobs import (
    APPEND_DELIVERY_TO_INDEX_SQL,
    BUILD_OBJECT_INDEX_SQL,
    build_detection_index,
    build_object_grid_index,
)
from skygrid.plans.partition_jobs import GRID_SQL
from skygrid.plans.zone_jobs import CROSSMATCH_HALF_WIDTH
from skygrid.schemas import DETECTION_TIE, MANIFEST_COLUMNS
from skygrid.session import path_exists, stored
from skygrid.sources.delivery import accepted_records, parse_lines, rejected_lines
from skygrid.sources.tables import read_table


def with_old_counts(new: GridIndex, old: GridIndex, name: str) -> DataFrame:
    """The manifest of an index with each cell's row count in an older version."""
    before = old.manifest().select("cell_id", F.col("n_rows").alias(name))
    return new.manifest().select(*MANIFEST_COLUMNS).join(F.broadcast(before), "cell_id", "left").fillna(0, [name])


def purge_superseded_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Removes outdated processing versions of sources from the stored detection index;
    returns the manifest with the number of rows that each cell lost."""
    index = build_detection_index(spark, sf_dir)
    cells = with_old_counts(keep_latest_versions(index, "sourceId", "procHistoryId"), index, "before")
    return cells.withColumn("n_removed", F.col("before") - F.col("n_rows")).drop("before")


PURGE_SUPERSEDED_VERSIONS_SQL = f"""WITH g AS (SELECT cell_id, decl, ra,
    procHistoryId = max(procHistoryId) OVER (PARTITION BY sourceId) AS latest FROM {GRID_SQL})
  SELECT cell_id::BIGINT AS cell_id, min(decl) FILTER (WHERE latest) AS min_decl, max(decl) FILTER (WHERE latest) AS max_decl,
    min(ra) FILTER (WHERE latest) AS min_ra, max(ra) FILTER (WHERE latest) AS max_ra,
    count(*) FILTER (WHERE latest) AS n_rows, count(*) FILTER (WHERE NOT latest) AS n_removed
  FROM g GROUP BY cell_id HAVING count(*) FILTER (WHERE latest) > 0"""


def rebalance_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recuts the detection index after a delivery was appended by its old cut points;
    returns the new manifest with each cell's row count before."""
    grown = append_to_index(build_detection_index(spark, sf_dir), delivered_records(spark, sf_dir))
    return with_old_counts(rebalance(grown), grown, "rows_before")


def _grid_manifest_sql(rows: str) -> str:
    """Manifest of a 10 x 10 grid over rows with full tie-breaks."""
    return f"""(SELECT cell_id::BIGINT AS cell_id, min(decl) AS min_decl, max(decl) AS max_decl, min(ra) AS min_ra,
    max(ra) AS max_ra, count(*)::BIGINT AS n_rows FROM (
    SELECT decl, ra, band * 10 + (row_number() OVER (PARTITION BY band ORDER BY ra, sourceId, procHistoryId, decl) * 10 - 1)
      // count(*) OVER (PARTITION BY band) AS cell_id
    FROM (SELECT *, (row_number() OVER (ORDER BY decl, sourceId, procHistoryId, ra) * 10 - 1) // count(*) OVER () AS band
      FROM ({rows}))) GROUP BY cell_id)"""


ACCEPTED_SQL = f"""SELECT sourceId, procHistoryId, decl, ra FROM {PARSED_LINES_SQL}
  WHERE NOT blank AND reason IS NULL AND NOT isnan(ra) AND NOT isnan(decl)"""

REBALANCE_INDEX_SQL = f"""SELECT m.*, coalesce(b.n_rows, 0)::BIGINT AS rows_before
  FROM {_grid_manifest_sql(f"SELECT sourceId, procHistoryId, decl, ra FROM {GRID_SQL} UNION ALL {ACCEPTED_SQL}")} m
  LEFT JOIN ({APPEND_DELIVERY_TO_INDEX_SQL}) b ON m.cell_id = b.cell_id"""


def match_indexes(points: GridIndex, objects: GridIndex, key: list[str], object_key: str, half_width: float,
                  where: str = "true") -> DataFrame:
    """Rows of two indexes that lie within a small box of each other, cell pair by cell pair.

    Cells are paired when their boxes lie up to ``half_width`` apart (at most N^2 x N^2 pairs), so a
    match across a gap between two boxes is found.  Rows of a pair meet on a fine grid, which
    spreads a dense pair over many tasks.  Rows equal in ``key`` are copies and count once,
    in their smallest cell.
    """
    gap = half_width * (1 + 1e-9)
    mine, theirs = points.manifest(), objects.manifest().select(*[F.col(c).alias(f"o_{c}") for c in MANIFEST_COLUMNS])
    wide = tuple(F.col(c) + (gap if c.startswith("max") else -gap) for c in BOX)
    pairs = mine.join(F.broadcast(theirs), boxes_meet(wide, tuple(F.col(f"o_{c}") for c in BOX)))
    pairs = pairs.select(F.col("cell_id").alias("det_cell_id"), F.col("o_cell_id").alias("obj_cell_id"))
    cells = {c: [r[0] for r in pairs.select(c).distinct().collect()] for c in pairs.columns}
    left = points.stored_rows(cells["det_cell_id"]).where(where).groupBy(*key).agg(
        F.min("cell_id").alias("det_cell_id"), F.first(points.decl).alias("decl"), F.first(points.ra).alias("ra"))
    right = objects.stored_rows(cells["obj_cell_id"]).select(
        object_key, F.col("cell_id").alias("obj_cell_id"), F.col(objects.decl).alias("obj_decl"), F.col(objects.ra).alias("obj_ra"))
    return pairs_within(left.join(F.broadcast(pairs), "det_cell_id"), right, ("decl", "ra"), ("obj_decl", "obj_ra"), half_width, ["obj_cell_id"])


def cell_join_crossmatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matches detections without an object with all objects in a small box, from the two stored indexes."""
    found = match_indexes(build_detection_index(spark, sf_dir), build_object_grid_index(spark, sf_dir), DETECTION_TIE,
                          "objectId", CROSSMATCH_HALF_WIDTH, "objectId is null")
    return found.select(*DETECTION_TIE, "objectId", "det_cell_id", "obj_cell_id",
                        (F.col("decl") - F.col("obj_decl")).alias("d_decl"), (F.col("ra") - F.col("obj_ra")).alias("d_ra"))


CELL_JOIN_CROSSMATCH_SQL = f"""WITH o AS (WITH r AS (SELECT *, row_number() OVER (ORDER BY decl_PS, objectId) AS k,
      count(*) OVER () AS n FROM sky_object), b AS (SELECT *, (k * 10 - 1) // n AS band FROM r)
    SELECT objectId, decl_PS, ra_PS, band * 10 + (row_number() OVER (PARTITION BY band ORDER BY ra_PS, objectId) * 10 - 1)
      // count(*) OVER (PARTITION BY band) AS obj_cell_id FROM b),
  d AS (SELECT sourceId, procHistoryId, any_value(decl) AS decl, any_value(ra) AS ra, min(cell_id) AS det_cell_id
    FROM {GRID_SQL} WHERE objectId IS NULL GROUP BY sourceId, procHistoryId)
  SELECT sourceId, procHistoryId, objectId, det_cell_id::BIGINT AS det_cell_id, obj_cell_id::BIGINT AS obj_cell_id,
    decl - decl_PS AS d_decl, ra - ra_PS AS d_ra FROM d JOIN o ON abs(decl - decl_PS) <= 0.0005 AND abs(ra - ra_PS) <= 0.0005"""


def nearest_objects(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The objects nearest to the centre of every usable request, from the stored object index."""
    bounds = [F.col(c) for c in BOX]
    finite = rect_usable(*bounds)
    for b in bounds:
        finite = finite & (F.abs(b) < float("inf"))
    centres = read_table(spark, sf_dir, "zone_request").where(finite).select(
        F.col("request_id").alias("centre_id"), ((bounds[0] + bounds[1]) / 2).alias("c_decl"), ((bounds[2] + bounds[3]) / 2).alias("c_ra"))
    found = nearest_rows(build_object_grid_index(spark, sf_dir), centres, k, "objectId")
    return found.select(F.col("centre_id").alias("request_id"), "rank", "objectId", "dist")


NEAREST_OBJECTS_SQL = """SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY dist, objectId) AS rank, objectId, dist
  FROM (SELECT request_id, objectId, sqrt((decl_PS - (min_decl + max_decl) / 2) * (decl_PS - (min_decl + max_decl) / 2)
      + (ra_PS - (min_ra + max_ra) / 2) * (ra_PS - (min_ra + max_ra) / 2)) AS dist
    FROM zone_request, sky_object WHERE isfinite(min_decl) AND isfinite(max_decl) AND isfinite(min_ra) AND isfinite(max_ra)
      AND min_decl <= max_decl AND min_ra <= max_ra AND NOT isnan(decl_PS) AND NOT isnan(ra_PS)) QUALIFY rank <= 5"""


def index_text(spark: SparkSession, text: str, path: str, rejects: str, n_parts: int = 10) -> GridIndex:
    """Builds a detection index at ``path`` straight from delivered catalogue text files.

    ``text`` is a file, a folder or a glob.  Lines are read once; those that do not hold a record
    go to ``rejects`` with their file and a reason, and the records are stored in their cells with
    all declared columns.  Fails before writing anything if one of the two paths exists.
    """
    for out in (path, rejects):
        if path_exists(spark, out):
            raise FileExistsError(f"path already exists: {out}")
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(text)
    lines = lines.select(F.col("_metadata.file_path").alias("file_id"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))
    parsed = parse_lines(lines)
    rejected_lines(parsed).withColumnRenamed("file_id", "file").drop("line_no").write.parquet(rejects)
    records = stored(accepted_records(parsed).drop("file_id", "line_no"), "text-records")
    return build_index(records, path, n_parts, "decl", "ra", [*DETECTION_TIE, "ra", "decl"])


BUILD_INDEX_FROM_TEXT_SQL = f"SELECT * FROM {_grid_manifest_sql(ACCEPTED_SQL)}"
