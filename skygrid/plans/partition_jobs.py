"""Jobs that split the detection catalogue in key order.

Each job takes a Spark session and the folder holding the catalogue tables,
and returns a DataFrame.  Valid detections are those with ra and decl set and
not NaN; out-of-range values stay (the plane is flat).  Ranks order rows by
(decl, sourceId, procHistoryId), repeats counted, and the SQL constants state
the same results as plain window queries over the tables, for testing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.operators.partition import (
    equi_depth_partition,
    grid_partition,
    key_rank,
    median_split,
    partition_sizes,
    split_at_rank,
    threshold_split,
)
from skygrid.operators.rank import plan_ranking, rows_at_ranks, with_row_position
from skygrid.operators.tree import NODE, leaf_boxes, median_tree
from skygrid.plans.index import cell_bounds
from skygrid.sources.tables import read_detections, read_table, valid_detections

LOG = logging.getLogger(__name__)

DECL_ORDER = ["decl", "sourceId", "procHistoryId"]
RA_ORDER = ["ra", "sourceId", "procHistoryId"]
TIE = ["sourceId", "procHistoryId"]
GRID_N = 10

VALID_SQL = "(SELECT * FROM detection WHERE ra IS NOT NULL AND decl IS NOT NULL AND NOT isnan(ra) AND NOT isnan(decl))"
RANKED_SQL = f"""(SELECT *, row_number() OVER (ORDER BY decl, sourceId, procHistoryId) AS k,
                  count(*) OVER () AS n FROM {VALID_SQL})"""
GRID_SQL = f"""(SELECT *, band * 10 + (row_number() OVER (PARTITION BY band ORDER BY ra, sourceId, procHistoryId) * 10 - 1)
                          // count(*) OVER (PARTITION BY band) AS cell_id
                FROM (SELECT *, (k * 10 - 1) // n AS band FROM {RANKED_SQL}))"""


def _parts(df: DataFrame) -> DataFrame:
    return df.select("sourceId", "procHistoryId", "decl", F.col("part_id").cast("long"))


def report_sizes(sizes: list[int]) -> None:
    """Logs the number of parts and their row counts, which the split knows before it reads the rows."""
    LOG.info("%d parts of %s rows", len(sizes), sizes)


def split_catalog_in_two(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two declination-ordered halves; the lower holds floor(n/2) rows.  Logs both sizes."""
    return _parts(median_split(valid_detections(spark, sf_dir), DECL_ORDER, report=report_sizes))


SPLIT_CATALOG_IN_TWO_SQL = f"""SELECT sourceId, procHistoryId, decl,
  CASE WHEN k <= n // 2 THEN 0 ELSE 1 END::BIGINT AS part_id FROM {RANKED_SQL}"""


def split_catalog_in_n(spark: SparkSession, sf_dir: str, n_parts: int = 10) -> DataFrame:
    """N declination-ordered parts whose sizes differ by at most one.  Logs the size of each."""
    parted, split = equi_depth_partition(valid_detections(spark, sf_dir), DECL_ORDER, n_parts)
    report_sizes(split.sizes())
    return _parts(parted)


SPLIT_CATALOG_IN_N_SQL = f"""SELECT sourceId, procHistoryId, decl, ((k * 10 - 1) // n)::BIGINT AS part_id
  FROM {RANKED_SQL}"""


def key_rank_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each valid detection's exact 1-based position in declination order."""
    return key_rank(valid_detections(spark, sf_dir), DECL_ORDER).select(
        "sourceId", "procHistoryId", "decl", "k")


KEY_RANK_SQL = f"SELECT sourceId, procHistoryId, decl, k::BIGINT AS k FROM {RANKED_SQL}"


def threshold_split_job(spark: SparkSession, sf_dir: str, value: float = 0.0) -> DataFrame:
    """Valid detections split at a declination; rows equal to it go high."""
    return _parts(threshold_split(valid_detections(spark, sf_dir), "decl", value))


THRESHOLD_SPLIT_SQL = f"""SELECT sourceId, procHistoryId, decl, CASE WHEN decl >= 0.0 THEN 1 ELSE 0 END::BIGINT AS part_id
  FROM {VALID_SQL}"""


def split_at_rank_job(spark: SparkSession, sf_dir: str, x: int = 10000) -> DataFrame:
    """The x lowest-declination valid detections (part 0) and all the rest."""
    return _parts(split_at_rank(valid_detections(spark, sf_dir), DECL_ORDER, x))


SPLIT_AT_RANK_SQL = f"""SELECT sourceId, procHistoryId, decl, CASE WHEN k <= 10000 THEN 0 ELSE 1 END::BIGINT AS part_id
  FROM {RANKED_SQL}"""


def partition_sizes_job(spark: SparkSession, sf_dir: str, n_parts: int = 10) -> DataFrame:
    """Rows per part of the ten-part declination split, empty parts included."""
    parted, _ = equi_depth_partition(valid_detections(spark, sf_dir), DECL_ORDER, n_parts)
    return partition_sizes(parted, n_parts)


PARTITION_SIZES_SQL = f"""WITH p AS (SELECT (k * 10 - 1) // n AS part_id FROM {RANKED_SQL}),
  ids AS (SELECT range AS part_id FROM range(10))
  SELECT ids.part_id::BIGINT AS part_id, count(p.part_id)::BIGINT AS n_rows,
         (SELECT count(*) FROM p)::BIGINT AS total_rows, 10::BIGINT AS n_parts
  FROM ids LEFT JOIN p ON ids.part_id = p.part_id GROUP BY ids.part_id"""


def part_key_ranges(spark: SparkSession, sf_dir: str, n_parts: int = 10) -> DataFrame:
    """The cut table of the ten-part declination split: size and key range of each part."""
    parted, _ = equi_depth_partition(valid_detections(spark, sf_dir), DECL_ORDER, n_parts)
    order = F.struct(*[F.col(c) for c in DECL_ORDER])
    return parted.groupBy("part_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min("decl").alias("min_decl"), F.max("decl").alias("max_decl"),
        F.min_by("sourceId", order).alias("first_source"),
        F.max_by("sourceId", order).alias("last_source"),
    ).select(F.col("part_id").cast("long"), "n_rows", "min_decl", "max_decl", "first_source", "last_source")


PART_KEY_RANGES_SQL = f"""SELECT ((k * 10 - 1) // n)::BIGINT AS part_id, count(*)::BIGINT AS n_rows,
  min(decl) AS min_decl, max(decl) AS max_decl, arg_min(sourceId, k) AS first_source,
  arg_max(sourceId, k) AS last_source FROM {RANKED_SQL} GROUP BY 1"""


def median_split_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The median split of valid detections by declination, as part ids."""
    return split_catalog_in_two(spark, sf_dir)


def equi_depth_partition_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten-part equi-depth split of valid detections by declination."""
    return split_catalog_in_n(spark, sf_dir)


def kth_key_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rows at the median and decile ranks of declination order."""
    df = with_row_position(valid_detections(spark, sf_dir))
    layout = plan_ranking(df, DECL_ORDER)
    n = layout.total
    ranks = {max(1, (n * q) // 10) for q in range(1, 10)} if n else set()
    if n >= 2:
        ranks.add(n // 2)
    found = rows_at_ranks(df, layout, {(): sorted(ranks)}) if ranks else {}
    rows = [(r, key[0], key[1], key[2]) for (_, r), key in sorted(found.items())]
    return spark.createDataFrame(rows, "k bigint, decl double, sourceId bigint, procHistoryId bigint")


KTH_KEY_SELECT_SQL = f"""SELECT k::BIGINT AS k, decl, sourceId, procHistoryId FROM {RANKED_SQL}
  WHERE k IN (SELECT DISTINCT greatest(1, (n * q) // 10) FROM (SELECT count(*) AS n FROM {VALID_SQL}), range(1, 10) t(q))
     OR (k = n // 2 AND n >= 2)"""


def time_equi_depth_partition(spark: SparkSession, sf_dir: str, n_slices: int = 12) -> DataFrame:
    """Twelve equal-count time slices of all detections, with their time ranges."""
    df = read_detections(spark, sf_dir)
    parted, _ = equi_depth_partition(df, ["taiMidPoint", *TIE], n_slices, out="slice")
    return parted.groupBy("slice").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min("taiMidPoint").alias("min_tai"), F.max("taiMidPoint").alias("max_tai"),
    ).select(F.col("slice").cast("long"), "n_rows", "min_tai", "max_tai")


TIME_EQUI_DEPTH_PARTITION_SQL = """WITH r AS (SELECT taiMidPoint,
    row_number() OVER (ORDER BY taiMidPoint, sourceId, procHistoryId) AS k, count(*) OVER () AS n FROM detection)
  SELECT ((k * 12 - 1) // n)::BIGINT AS slice, count(*)::BIGINT AS n_rows, min(taiMidPoint) AS min_tai,
         max(taiMidPoint) AS max_tai FROM r GROUP BY 1"""


def detection_grid(spark: SparkSession, sf_dir: str, n_parts: int = GRID_N, group_cols=()):
    """Valid detections with band and cell_id of the N x N grid, and the grid."""
    df = with_row_position(valid_detections(spark, sf_dir))
    return grid_partition(df, "decl", "ra", TIE, n_parts, group_cols)


def grid_partition_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every valid detection's band and cell in the 10 x 10 grid."""
    celled, _ = detection_grid(spark, sf_dir)
    return celled.select("sourceId", "procHistoryId", "decl", "ra", "band", "cell_id")


GRID_PARTITION_SQL = f"SELECT sourceId, procHistoryId, decl, ra, band::BIGINT AS band, cell_id::BIGINT AS cell_id FROM {GRID_SQL}"


def cell_bounds_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tight box and row count of every grid cell, computed from the rows."""
    celled, _ = detection_grid(spark, sf_dir)
    return cell_bounds(celled, "decl", "ra")


CELL_BOUNDS_SQL = f"""SELECT cell_id::BIGINT AS cell_id, min(decl) AS min_decl, max(decl) AS max_decl,
  min(ra) AS min_ra, max(ra) AS max_ra, count(*)::BIGINT AS n_rows FROM {GRID_SQL} GROUP BY cell_id"""


def grid_cut_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The frozen cut points of the grid: where each band and cell begins."""
    _, grid = detection_grid(spark, sf_dir)
    return spark.createDataFrame(grid.cut_rows(), "cell_id bigint, band bigint, band_start double, cell_start double")


GRID_CUT_TABLE_SQL = f"""SELECT cell_id::BIGINT AS cell_id, band::BIGINT AS band,
  min(min(decl)) OVER (PARTITION BY band) AS band_start, min(ra) AS cell_start
  FROM {GRID_SQL} GROUP BY cell_id, band"""


def index_balance_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per declination band: rows, smallest and largest cell, and decl range."""
    celled, grid = detection_grid(spark, sf_dir)
    n = grid.n_parts
    cells = celled.groupBy("band", "cell_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("decl").alias("lo"), F.max("decl").alias("hi"))
    return cells.groupBy("band").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.when(F.count(F.lit(1)) < n, F.lit(0)).otherwise(F.min("n")).cast("long").alias("min_cell_rows"),
        F.max("n").cast("long").alias("max_cell_rows"),
        F.min("lo").alias("band_min_decl"), F.max("hi").alias("band_max_decl"),
    ).select(F.col("band").cast("long"), "n_rows", "min_cell_rows", "max_cell_rows",
             "band_min_decl", "band_max_decl")


INDEX_BALANCE_REPORT_SQL = f"""WITH c AS (SELECT band, cell_id, count(*) AS n, min(decl) AS lo, max(decl) AS hi
  FROM {GRID_SQL} GROUP BY band, cell_id)
  SELECT band::BIGINT AS band, sum(n)::BIGINT AS n_rows,
    (CASE WHEN count(*) < 10 THEN 0 ELSE min(n) END)::BIGINT AS min_cell_rows, max(n)::BIGINT AS max_cell_rows,
    min(lo) AS band_min_decl, max(hi) AS band_max_decl FROM c GROUP BY band"""


def cell_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, flat box area and rows per square degree of every grid cell."""
    bounds = cell_bounds_job(spark, sf_dir)
    area = (F.col("max_ra") - F.col("min_ra")) * (F.col("max_decl") - F.col("min_decl"))
    return bounds.select(
        "cell_id", "n_rows", area.alias("area"),
        F.when(area == 0, F.lit(None)).otherwise(F.try_divide(F.col("n_rows"), area)).alias("density"))


CELL_DENSITY_SQL = f"""SELECT cell_id, n_rows, (max_ra - min_ra) * (max_decl - min_decl) AS area,
  CASE WHEN (max_ra - min_ra) * (max_decl - min_decl) = 0 THEN NULL
       ELSE n_rows / ((max_ra - min_ra) * (max_decl - min_decl)) END AS density
  FROM ({CELL_BOUNDS_SQL})"""


def cell_filter_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid detections per grid cell and photometric filter."""
    celled, _ = detection_grid(spark, sf_dir)
    bands = read_table(spark, sf_dir, "filter_band").select(
        F.col("filter_id").cast("smallint").alias("filterId"), "filter_name")
    counts = celled.groupBy("cell_id", "filterId").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    # The filter list is a fixed six-row table, safe to broadcast.
    return counts.join(F.broadcast(bands), "filterId", "left").select("cell_id", "filter_name", "n_rows")


CELL_FILTER_COUNTS_SQL = f"""SELECT g.cell_id::BIGINT AS cell_id, f.filter_name, count(*)::BIGINT AS n_rows
  FROM {GRID_SQL} g LEFT JOIN filter_band f ON g.filterId = f.filter_id GROUP BY g.cell_id, f.filter_name"""


def grid_partition_by_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A separate 10 x 10 grid per photometric filter, as one manifest per filter."""
    celled, _ = detection_grid(spark, sf_dir, group_cols=["filterId"])
    bounds = celled.groupBy("filterId", "cell_id").agg(
        F.min("decl").alias("min_decl"), F.max("decl").alias("max_decl"),
        F.min("ra").alias("min_ra"), F.max("ra").alias("max_ra"),
        F.count(F.lit(1)).cast("long").alias("n_rows"))
    bands = read_table(spark, sf_dir, "filter_band").select(
        F.col("filter_id").cast("smallint").alias("filterId"), "filter_name")
    return bounds.join(F.broadcast(bands), "filterId").select(
        "filter_name", F.col("cell_id").cast("long"), "min_decl", "max_decl", "min_ra", "max_ra", "n_rows")


GRID_PARTITION_BY_FILTER_SQL = f"""WITH r AS (SELECT *, row_number() OVER (PARTITION BY filterId ORDER BY decl, sourceId, procHistoryId) AS k,
    count(*) OVER (PARTITION BY filterId) AS n FROM {VALID_SQL}),
  b AS (SELECT *, (k * 10 - 1) // n AS band FROM r),
  c AS (SELECT *, band * 10 + (row_number() OVER (PARTITION BY filterId, band ORDER BY ra, sourceId, procHistoryId) * 10 - 1)
        // count(*) OVER (PARTITION BY filterId, band) AS cell_id FROM b)
  SELECT f.filter_name, cell_id::BIGINT AS cell_id, min(decl) AS min_decl, max(decl) AS max_decl,
         min(ra) AS min_ra, max(ra) AS max_ra, count(*)::BIGINT AS n_rows
  FROM c JOIN filter_band f ON c.filterId = f.filter_id GROUP BY f.filter_name, cell_id"""


def recursive_median_tree(spark: SparkSession, sf_dir: str, levels: int = 6) -> DataFrame:
    """A six-level tree of median splits alternating decl and ra; one row per leaf."""
    tree = median_tree(valid_detections(spark, sf_dir), [DECL_ORDER, RA_ORDER], max_depth=levels)
    leaves = leaf_boxes(tree)
    return leaves.select(
        (F.col(NODE) - F.lit(1 << levels)).cast("long").alias("leaf_id"),
        "n_rows", "min_decl", "max_decl", "min_ra", "max_ra")


def split_until_capacity(spark: SparkSession, sf_dir: str, capacity: int = 5000) -> DataFrame:
    """Halves parts, alternating decl and ra, until each holds at most 5000 rows."""
    tree = median_tree(valid_detections(spark, sf_dir), [DECL_ORDER, RA_ORDER], capacity=capacity)
    leaves = leaf_boxes(tree)
    path = F.expr(f"substring(bin({NODE}), 2)")
    return leaves.select(
        path.alias("path"), F.length(path).cast("int").alias("depth"),
        "n_rows", "min_decl", "max_decl", "min_ra", "max_ra")


def _tree_sql(levels: int, capacity: int | None) -> str:
    """Window-per-level SQL of the median tree: node ids with a leading 1 bit."""
    ctes = [f"l0 AS (SELECT *, 1::BIGINT AS node FROM {VALID_SQL})"]
    for d in range(levels):
        order = "decl, sourceId, procHistoryId" if d % 2 == 0 else "ra, sourceId, procHistoryId"
        m = "count(*) OVER (PARTITION BY node)"
        split = (f"node * 2 + CASE WHEN row_number() OVER (PARTITION BY node ORDER BY {order}) > {m} // 2 "
                 f"THEN 1 ELSE 0 END")
        if capacity is not None:
            split = f"CASE WHEN {m} > {capacity} AND length(bin(node)) - 1 = {d} THEN {split} ELSE node END"
        ctes.append(f"l{d + 1} AS (SELECT * REPLACE ({split} AS node) FROM l{d})")
    return "WITH " + ",\n  ".join(ctes) + f"\nSELECT * FROM l{levels}"


RECURSIVE_MEDIAN_TREE_SQL = f"""SELECT (node - 64)::BIGINT AS leaf_id, count(*)::BIGINT AS n_rows, min(decl) AS min_decl,
  max(decl) AS max_decl, min(ra) AS min_ra, max(ra) AS max_ra FROM ({_tree_sql(6, None)}) GROUP BY node"""

SPLIT_UNTIL_CAPACITY_SQL = f"""SELECT substring(bin(node), 2) AS path, (length(bin(node)) - 1)::INT AS depth,
  count(*)::BIGINT AS n_rows, min(decl) AS min_decl, max(decl) AS max_decl, min(ra) AS min_ra, max(ra) AS max_ra
  FROM ({_tree_sql(24, 5000)}) GROUP BY node"""
