"""Jobs that keep the object catalogue in step with its detections.

A source counts once in all of them, in its latest processing version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skygrid.functions.geometry import valid_position
from skygrid.operators.clusters import near_groups
from skygrid.operators.dedupe import latest_per_key
from skygrid.operators.series import with_previous
from skygrid.operators.zones import pairs_within
from skygrid.plans.zone_jobs import CROSSMATCH_HALF_WIDTH
from skygrid.schemas import OBJECT_SCHEMA
from skygrid.session import scratch_dir, stored
from skygrid.sources.tables import read_detections, read_objects, read_table
from skygrid.sources.versioned import commit_version, read_current


def latest_sources(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Each source once, in its latest processing version, with the columns asked for."""
    rows = read_detections(spark, sf_dir).select("sourceId", "procHistoryId", *columns)
    return latest_per_key(rows, ["sourceId"], ["procHistoryId"]).drop("procHistoryId")


LATEST_SOURCES_SQL = """(SELECT * FROM detection QUALIFY row_number() OVER
  (PARTITION BY sourceId ORDER BY procHistoryId DESC) = 1)"""


def new_object_members(spark: SparkSession, sf_dir: str, half_width: float = CROSSMATCH_HALF_WIDTH) -> DataFrame:
    """Sources that match no known object, each with the new object it belongs to.

    A source takes part when it names no object, has a usable position and no object lies within
    the small box around it.  Sources that lie within such a box of each other share an object.
    """
    sources = latest_sources(spark, sf_dir, "objectId", "decl", "ra")
    sources = stored(sources.where(F.col("objectId").isNull() & valid_position()).drop("objectId"), "free-sources")
    objects = read_objects(spark, sf_dir).select("decl_PS", "ra_PS")
    known = pairs_within(sources, objects, ("decl", "ra"), ("decl_PS", "ra_PS"), half_width).select("sourceId")
    free = stored(sources.join(known, "sourceId", "left_anti"), "unmatched-sources")
    return near_groups(free, "sourceId", "decl", "ra", half_width).withColumnRenamed("group_id", "new_object_id")


def discover_new_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Founds new objects from sources that match none; writes which source belongs to which
    and returns each new object with its mean position."""
    members = stored(new_object_members(spark, sf_dir), "new-object-members")
    return members.groupBy("new_object_id").agg(
        F.count(F.lit(1)).alias("n_sources"), F.avg("decl").alias("decl_PS"), F.avg("ra").alias("ra_PS"))


DISCOVER_NEW_OBJECTS_SQL = f"""WITH RECURSIVE free AS (SELECT sourceId, decl, ra FROM {LATEST_SOURCES_SQL} s
    WHERE objectId IS NULL AND ra IS NOT NULL AND decl IS NOT NULL AND NOT isnan(ra) AND NOT isnan(decl)
      AND NOT EXISTS (SELECT 1 FROM sky_object o WHERE abs(s.decl - o.decl_PS) <= 0.0005 AND abs(s.ra - o.ra_PS) <= 0.0005)),
  near AS (SELECT a.sourceId AS a, b.sourceId AS b FROM free a JOIN free b
    ON abs(a.decl - b.decl) <= 0.0005 AND abs(a.ra - b.ra) <= 0.0005 AND a.sourceId <> b.sourceId),
  reach AS (SELECT sourceId AS id, sourceId AS other FROM free UNION SELECT reach.id, near.b FROM reach JOIN near ON near.a = reach.other),
  member AS (SELECT id, min(other) AS new_object_id FROM reach GROUP BY id)
  SELECT new_object_id, count(*)::BIGINT AS n_sources, avg(decl) AS decl_PS, avg(ra) AS ra_PS
  FROM member JOIN free ON sourceId = id GROUP BY new_object_id"""


def object_light_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every object's observations per filter in time order, with the time and flux change since
    the one before.  Sources without an object, flux or time are left out."""
    rows = latest_sources(spark, sf_dir, "objectId", "filterId", "taiMidPoint", "psfFlux")
    rows = rows.where("objectId is not null and psfFlux is not null and not isnan(psfFlux) and not isnan(taiMidPoint)")
    curves = with_previous(rows, ["objectId", "filterId"], ["taiMidPoint", "sourceId"], ["taiMidPoint", "psfFlux"])
    return curves.select(
        "objectId", "filterId", "sourceId", "seq", "taiMidPoint", "psfFlux",
        (F.col("taiMidPoint") - F.col("previous.taiMidPoint")).alias("gap_days"),
        (F.col("psfFlux") - F.col("previous.psfFlux")).alias("flux_change"))


OBJECT_LIGHT_CURVES_SQL = f"""SELECT objectId, filterId, sourceId, row_number() OVER w AS seq, taiMidPoint, psfFlux,
    taiMidPoint - lag(taiMidPoint) OVER w AS gap_days, psfFlux - lag(psfFlux) OVER w AS flux_change
  FROM {LATEST_SOURCES_SQL} WHERE objectId IS NOT NULL AND psfFlux IS NOT NULL AND NOT isnan(psfFlux) AND NOT isnan(taiMidPoint)
  WINDOW w AS (PARTITION BY objectId, filterId ORDER BY taiMidPoint, sourceId)"""

FILTERS = "ugrizy"
STATISTICS = {"NumObs": "bigint", "Flux_PS": "double", "EarliestObsTime": "double", "LatestObsTime": "double"}


def object_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per object with detections: number, mean flux and time span in each filter, as named in
    the object catalogue.  All filters are aggregated in one pass, partially in each task."""
    bands = F.broadcast(read_table(spark, sf_dir, "filter_band").select(F.col("filter_id").alias("filterId"), "filter_name"))
    rows = latest_sources(spark, sf_dir, "objectId", "filterId", "taiMidPoint", "psfFlux").join(bands, "filterId")
    time, flux = (F.when(~F.isnan(c), F.col(c)) for c in ("taiMidPoint", "psfFlux"))
    columns = []
    for name in FILTERS:
        mine = F.col("filter_name") == name
        values = (F.count(F.when(mine, 1)), F.avg(F.when(mine, flux)), F.min(F.when(mine, time)), F.max(F.when(mine, time)))
        columns += [value.alias(f"{name}{kind}") for value, kind in zip(values, STATISTICS)]
    return rows.where("objectId is not null").groupBy("objectId").agg(*columns)


def refreshed_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The object catalogue with its per-filter counts, mean fluxes and time spans taken from the
    detections; an object without any has counts of 0 and nothing else in these columns."""
    new = [f"{name}{kind}" for name in FILTERS for kind in STATISTICS]
    stats = object_statistics(spark, sf_dir).select("objectId", F.struct(*new).alias("_new"))
    joined = read_objects(spark, sf_dir).join(stats, "objectId", "left")
    fresh = {c: F.coalesce(F.col(f"_new.{c}"), F.lit(0)) if c.endswith("NumObs") else F.col(f"_new.{c}") for c in new}
    return joined.select(*[fresh.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in OBJECT_SCHEMA.fields])


def refresh_object_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Commits the refreshed object catalogue as a new version and returns its statistics."""
    table = scratch_dir(spark, "objects")
    commit_version(refreshed_objects(spark, sf_dir), table)
    new = [f"{name}{kind}" for name in FILTERS for kind in STATISTICS]
    return read_current(spark, table, OBJECT_SCHEMA).select("objectId", *new)


def _statistics_sql() -> str:
    out = []
    for name in FILTERS:
        mine = f"FILTER (WHERE filter_name = '{name}'"
        out += [f"count(sourceId) {mine}) AS {name}NumObs", f"avg(psfFlux) {mine} AND NOT isnan(psfFlux)) AS {name}Flux_PS",
                f"min(taiMidPoint) {mine} AND NOT isnan(taiMidPoint)) AS {name}EarliestObsTime",
                f"max(taiMidPoint) {mine} AND NOT isnan(taiMidPoint)) AS {name}LatestObsTime"]
    return ",\n  ".join(out)


REFRESH_OBJECT_STATISTICS_SQL = f"""SELECT o.objectId, {_statistics_sql()}
  FROM sky_object o LEFT JOIN (SELECT s.*, b.filter_name FROM {LATEST_SOURCES_SQL} s JOIN filter_band b ON s.filterId = b.filter_id) d
  ON d.objectId = o.objectId GROUP BY o.objectId"""
