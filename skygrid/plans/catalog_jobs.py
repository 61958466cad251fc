"""Catalogue profiling, cleaning, filtering and sampling jobs.

Each job takes a Spark session and the folder holding the catalogue tables.
Rows equal in (sourceId, procHistoryId) are identical copies, so that pair
identifies a distinct detection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skygrid.functions.geometry import in_rect
from skygrid.functions.ordering import md5_order_key
from skygrid.operators.approx import approx_equi_depth, quantile_splitters
from skygrid.operators.dedupe import dedupe_rows, latest_per_key
from skygrid.operators.extent import column_extents
from skygrid.operators.sampling import hash_sample
from skygrid.plans.partition_jobs import DECL_ORDER, GRID_SQL, VALID_SQL, detection_grid
from skygrid.schemas import DETECTION_SUMMARY, DETECTION_TIE, SOURCE_COLUMNS, SOURCE_SCHEMA
from skygrid.session import scratch_dir
from skygrid.sources.tables import read_detections, valid_detections

STANDARD_RECT = (-3.5, 0.0, 10.0, 50.0)
SAMPLE_SEED = 42


def column_extent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Minimum and maximum decl and ra over all detections, ignoring null and NaN."""
    ext = column_extents(read_detections(spark, sf_dir), ["decl", "ra"])
    return ext.select("min_decl", "max_decl", "min_ra", "max_ra")


COLUMN_EXTENT_SQL = """SELECT min(decl) FILTER (WHERE NOT isnan(decl)) AS min_decl,
  max(decl) FILTER (WHERE NOT isnan(decl)) AS max_decl, min(ra) FILTER (WHERE NOT isnan(ra)) AS min_ra,
  max(ra) FILTER (WHERE NOT isnan(ra)) AS max_ra FROM detection"""


def box_rows(df: DataFrame, rect, decl: str = "decl", ra: str = "ra") -> DataFrame:
    """All rows inside a rectangle (edges included), every column unchanged."""
    return df.where(in_rect(decl, ra, *rect))


def box_filter(spark: SparkSession, sf_dir: str, rect=STANDARD_RECT) -> DataFrame:
    """Detections inside a rectangle found by scanning the whole table."""
    return box_rows(read_detections(spark, sf_dir), rect).select(*DETECTION_SUMMARY)


BOX_FILTER_SQL = f"""SELECT {', '.join(DETECTION_SUMMARY)} FROM {VALID_SQL}
  WHERE decl >= -3.5 AND decl <= 0.0 AND ra >= 10.0 AND ra <= 50.0"""


def coordinate_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detections with missing, NaN or out-of-range coordinates, with the reason."""
    ra, decl = F.col("ra"), F.col("decl")
    reason = (
        F.when(ra.isNull() | decl.isNull(), "missing")
        .when(F.isnan(ra) | F.isnan(decl), "not_a_number")
        .when((decl < -90) | (decl > 90) | (ra < 0) | (ra >= 360), "out_of_range")
    )
    return read_detections(spark, sf_dir).select("sourceId", "procHistoryId", "ra", "decl",
                                                 reason.alias("reason")).where(F.col("reason").isNotNull())


COORDINATE_QUARANTINE_SQL = """SELECT * FROM (SELECT sourceId, procHistoryId, ra, decl,
  CASE WHEN ra IS NULL OR decl IS NULL THEN 'missing' WHEN isnan(ra) OR isnan(decl) THEN 'not_a_number'
       WHEN decl < -90 OR decl > 90 OR ra < 0 OR ra >= 360 THEN 'out_of_range' END AS reason FROM detection)
  WHERE reason IS NOT NULL"""


def null_profile(df: DataFrame) -> DataFrame:
    """For every column: row count, null count and NaN count (0 for non-floats).

    One aggregation pass over the table, then the single result row is turned
    into one row per column.
    """
    float_cols = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(df.columns):
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"_null{i}"))
        nan = F.sum(F.isnan(F.col(c)).cast("long")) if c in float_cols else F.lit(0).cast("long")
        aggs.append(F.coalesce(nan, F.lit(0)).alias(f"_nan{i}"))
    row = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null{i}").alias("n_null"),
                               F.col(f"_nan{i}").alias("n_nan")) for i, c in enumerate(df.columns)])
    return row.select(F.col("_n").alias("n_rows"), F.inline(cells)).select(
        "column_name", F.col("n_rows").cast("long"), F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
        F.col("n_nan").cast("long"))


def catalog_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null and NaN counts of every column of the raw detection table."""
    return null_profile(read_detections(spark, sf_dir))


CATALOG_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE \"{name}\" IS NULL)::BIGINT AS n_null, "
    + (f"count(*) FILTER (WHERE isnan(\"{name}\"))::BIGINT" if kind == "double" else "0::BIGINT")
    + " AS n_nan FROM detection"
    for name, kind in SOURCE_COLUMNS)


def dedupe_detections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Removes exact repeated rows, writes the deduplicated table and returns it."""
    deduped = dedupe_rows(read_detections(spark, sf_dir), DETECTION_TIE)
    out = scratch_dir(spark, "detections-deduped")
    deduped.write.mode("errorifexists").parquet(out)
    return spark.read.schema(SOURCE_SCHEMA).parquet(out).select(*DETECTION_SUMMARY)


DEDUPE_DETECTIONS_SQL = f"SELECT DISTINCT {', '.join(DETECTION_SUMMARY)} FROM (SELECT DISTINCT * FROM detection)"


def zone_distinct_sources(spark: SparkSession, sf_dir: str, rect=STANDARD_RECT) -> DataFrame:
    """Each source inside a rectangle once, in its latest processing version."""
    cols = ["sourceId", "procHistoryId", "objectId", "ra", "decl", "taiMidPoint", "psfFlux"]
    inside = box_rows(read_detections(spark, sf_dir), rect).select(*cols)
    return latest_per_key(inside, ["sourceId"], ["procHistoryId"]).select(*cols)


ZONE_DISTINCT_SOURCES_SQL = f"""SELECT sourceId, procHistoryId, objectId, ra, decl, taiMidPoint, psfFlux FROM (
  SELECT *, row_number() OVER (PARTITION BY sourceId ORDER BY procHistoryId DESC) AS rn FROM {VALID_SQL}
  WHERE decl >= -3.5 AND decl <= 0.0 AND ra >= 10.0 AND ra <= 50.0) WHERE rn = 1"""


def sample_rows(spark: SparkSession, sf_dir: str, size: int = 1000, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample of distinct detections without replacement.

    Distinct (sourceId, procHistoryId) pairs are ordered by the MD5 of
    '<seed>:<sourceId>:<procHistoryId>' and the first ``size`` kept.  Each task
    keeps only its own ``size`` smallest pairs, so no full deduplication runs.
    """
    return hash_sample(read_detections(spark, sf_dir), DETECTION_TIE, size, seed)


SAMPLE_ROWS_SQL = """SELECT sourceId, procHistoryId, md5('42:' || sourceId || ':' || procHistoryId) AS h
  FROM (SELECT DISTINCT sourceId, procHistoryId FROM detection) ORDER BY h, sourceId, procHistoryId LIMIT 1000"""


def stratified_cell_sample(spark: SparkSession, sf_dir: str, per_cell: int = 5,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to five distinct detections from every cell of the grid, repeatably.

    The rank filter lets Spark keep only the top rows of each cell inside
    every task before the shuffle, so a crowded cell costs no more than
    another.
    """
    celled, _ = detection_grid(spark, sf_dir)
    h = md5_order_key(seed, *DETECTION_TIE)
    w = Window.partitionBy("cell_id").orderBy("_h", *DETECTION_TIE)
    ranked = celled.select("cell_id", *DETECTION_TIE, "ra", "decl", h.alias("_h")) \
        .withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= per_cell)
    return ranked.select("cell_id", *DETECTION_TIE, "ra", "decl").distinct()


STRATIFIED_CELL_SAMPLE_SQL = f"""SELECT cell_id::BIGINT AS cell_id, sourceId, procHistoryId, ra, decl FROM (
  SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY md5('42:' || sourceId || ':' || procHistoryId),
    sourceId, procHistoryId) AS rn FROM (SELECT DISTINCT cell_id, sourceId, procHistoryId, ra, decl FROM {GRID_SQL}))
  WHERE rn <= 5"""


def heavy_objects_approx(spark: SparkSession, sf_dir: str, share: float = 0.01) -> DataFrame:
    """Objects holding at least 1% of all detections, with their counts.

    Counts per object come from a partial aggregation, so even an object with
    a third of the rows is summed inside each task first.  The counts are
    exact, which is within any requested tolerance.
    """
    df = read_detections(spark, sf_dir)
    n = df.count()
    counts = df.where(F.col("objectId").isNotNull()).groupBy("objectId").agg(
        F.count(F.lit(1)).cast("long").alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(share * n))


HEAVY_OBJECTS_SQL = """SELECT objectId, count(*)::BIGINT AS approx_count FROM detection WHERE objectId IS NOT NULL
  GROUP BY objectId HAVING count(*) >= 0.01 * (SELECT count(*) FROM detection)"""


def approx_quantile_splitters(spark: SparkSession, sf_dir: str, n_parts: int = 10) -> DataFrame:
    """Nine declination splitters of a ten-part split, from a quantile sketch."""
    values = quantile_splitters(valid_detections(spark, sf_dir), "decl", n_parts)
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(values)], "i int, splitter double")


def approx_equi_depth_partition(spark: SparkSession, sf_dir: str, n_parts: int = 10) -> DataFrame:
    """Ten declination-ordered parts of near-equal size, without exact ranking."""
    parted = approx_equi_depth(valid_detections(spark, sf_dir), DECL_ORDER, n_parts)
    return parted.select("sourceId", "procHistoryId", "decl", "part_id")

