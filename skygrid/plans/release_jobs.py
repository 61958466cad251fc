"""Jobs that prepare a new release of the catalogue from a delivery.

One reports what the merged deliveries change, column by column.  The other gives every source
its object and founds new objects where none is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.functions.geometry import valid_position
from skygrid.operators.clusters import near_groups
from skygrid.operators.dedupe import latest_per_key, latest_versions
from skygrid.operators.zones import pairs_within
from skygrid.plans.delivery_jobs import PARSED_LINES_SQL, UPSERT_DETECTIONS_SQL, delivered_records
from skygrid.plans.object_jobs import LATEST_SOURCES_SQL
from skygrid.plans.zone_jobs import CROSSMATCH_HALF_WIDTH
from skygrid.schemas import OBJECT_SCHEMA, SOURCE_COLUMNS
from skygrid.session import scratch_dir, stored
from skygrid.sources.tables import read_detections, read_objects, read_table
from skygrid.sources.versioned import commit_version, read_current

COLUMNS = [name for name, _ in SOURCE_COLUMNS]
CHANGES = ["added", "filled", "emptied", "changed"]


def arrived_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted delivered records with the time their file arrived."""
    files = read_table(spark, sf_dir, "delivery_file").select("file_id", "arrived_at")
    return delivered_records(spark, sf_dir).join(files, "file_id", "left")


def column_changes(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per column, how many values differ between two versions of a table with one row per key.

    ``n_added`` counts values in rows that only ``new`` has, ``n_filled`` nulls that got a value,
    ``n_emptied`` values that became null and ``n_changed`` values that became another.  NaN equals
    NaN and 0.0 equals -0.0.  Every column is listed, also without any change.
    """
    pairs = new.select(key, F.struct(*columns).alias("new")).join(old.select(key, F.struct(*columns).alias("old")), key, "left")

    def change(name: str):
        before, after = F.col(f"old.{name}"), F.col(f"new.{name}")
        kind = (F.when(after.isNull(), F.when(before.isNotNull(), "emptied"))
                .when(F.col("old").isNull(), "added").when(before.isNull(), "filled").when(before != after, "changed"))
        return F.struct(F.lit(name).alias("column_name"), kind.alias("kind"))

    changes = pairs.select(F.inline(F.filter(F.array(*map(change, columns)), lambda c: c.kind.isNotNull())))
    counts = changes.groupBy("column_name").agg(*[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in CHANGES])
    names = new.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    counted = names.join(counts, "column_name", "left")
    return counted.select("column_name", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in CHANGES])


def catalog_change_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What merging the deliveries changes in each column of the detection catalogue.

    Only sources that were delivered can change, so only their stored rows are compared.
    """
    delivered = stored(arrived_records(spark, sf_dir), "arrived-records")
    touched = read_detections(spark, sf_dir).join(delivered.select("sourceId").distinct(), "sourceId", "left_semi")
    touched = stored(touched.select(*COLUMNS), "touched-sources")
    old = latest_per_key(touched, ["sourceId"], ["procHistoryId"])
    return column_changes(old, latest_versions(touched, delivered), "sourceId", COLUMNS)


def _change_counts_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, count(*) FILTER (WHERE o.sourceId IS NULL AND n."{name}" IS NOT NULL) AS n_added,
    count(*) FILTER (WHERE o.sourceId IS NOT NULL AND o."{name}" IS NULL AND n."{name}" IS NOT NULL) AS n_filled,
    count(*) FILTER (WHERE o."{name}" IS NOT NULL AND n."{name}" IS NULL) AS n_emptied,
    count(*) FILTER (WHERE o."{name}" <> n."{name}") AS n_changed FROM n LEFT JOIN o ON n.sourceId = o.sourceId"""


_ALL = ", ".join(f'"{c}"' for c in COLUMNS)
CATALOG_CHANGE_REPORT_SQL = f"""WITH c AS (
    SELECT {_ALL}, 0 AS origin, NULL::TIMESTAMP AS arrived_at, NULL::BIGINT AS file_id, NULL::INT AS line_no FROM detection
    UNION ALL SELECT {_ALL}, 1, f.arrived_at, p.file_id, p.line_no
    FROM {PARSED_LINES_SQL} p LEFT JOIN delivery_file f ON p.file_id = f.file_id WHERE NOT p.blank AND p.reason IS NULL),
  n AS MATERIALIZED (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY sourceId ORDER BY procHistoryId DESC, origin DESC,
    arrived_at DESC NULLS LAST, file_id DESC NULLS LAST, line_no DESC NULLS LAST) = 1),
  o AS MATERIALIZED (SELECT * FROM {LATEST_SOURCES_SQL})
  {' UNION ALL '.join(map(_change_counts_sql, COLUMNS))}"""


def associate(sources: DataFrame, objects: DataFrame, half_width: float = CROSSMATCH_HALF_WIDTH) -> DataFrame:
    """Gives every source its object: ``sourceId``, ``how``, ``objectId`` and ``new_object_id``.

    ``sources`` has one row per ``sourceId`` with ``objectId``, ``decl`` and ``ra``.  A source keeps an
    object that is ``known``, wherever it lies.  Else it is ``matched`` with the nearest object in the small
    box around it, the smaller id on a tie.  Without a usable position it gets ``none``.  All others
    are ``new``: those linked by such boxes found an object together, named by its smallest source.
    """
    known_ids = objects.select("objectId", F.lit(True).alias("known"))
    sources = stored(sources.select("sourceId", "objectId", "decl", "ra").join(known_ids, "objectId", "left"), "sources-to-associate")
    known = sources.where("known").select("sourceId", F.lit("known").alias("how"), "objectId")
    free = sources.where("known is null").select("sourceId", "decl", "ra")
    placed = free.where(valid_position())

    places = objects.select(F.col("objectId").alias("near_id"), "decl_PS", "ra_PS")
    d_decl, d_ra = F.col("decl") - F.col("decl_PS"), F.col("ra") - F.col("ra_PS")
    near = pairs_within(placed, places, ("decl", "ra"), ("decl_PS", "ra_PS"), half_width)
    nearest = near.groupBy("sourceId").agg(F.min(F.struct((d_decl * d_decl + d_ra * d_ra).alias("d2"), "near_id")).alias("best"))
    matched = stored(nearest.select("sourceId", F.lit("matched").alias("how"), F.col("best.near_id").alias("objectId")), "matched-sources")

    unmatched = stored(placed.join(matched, "sourceId", "left_anti"), "sources-of-new-objects")
    founded = near_groups(unmatched, "sourceId", "decl", "ra", half_width)
    founded = founded.select("sourceId", F.lit("new").alias("how"), F.col("group_id").alias("new_object_id"))
    lost = free.where(~valid_position()).select("sourceId", F.lit("none").alias("how"))
    rows = known.unionByName(matched).unionByName(founded, True).unionByName(lost, True)
    return rows.select("sourceId", "how", "objectId", "new_object_id")


def with_new_objects(objects: DataFrame, members: DataFrame) -> DataFrame:
    """The object catalogue with a row for each new object; known objects stay as they are.

    ``members`` has ``sourceId``, ``new_object_id``, ``decl``, ``ra`` and ``htmId20``.  A new object lies at
    the mean position of its sources.  Its id follows the greatest known one, at the distance of
    its smallest source from the smallest of all new ones, so ids never meet.
    """
    ends = objects.agg(F.coalesce(F.max("objectId"), F.lit(0)).alias("last"))
    first = members.agg(F.min("new_object_id").alias("first"))
    new = members.groupBy("new_object_id").agg(
        F.avg("decl").alias("decl_PS"), F.avg("ra").alias("ra_PS"), F.min_by("htmId20", "sourceId").alias("htmId20"))
    new = new.join(F.broadcast(ends.join(first)))
    new = new.withColumn("objectId", F.col("last") + 1 + F.col("new_object_id") - F.col("first"))
    rows = objects.unionByName(new.select("objectId", "decl_PS", "ra_PS", "htmId20"), allowMissingColumns=True)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in OBJECT_SCHEMA.fields])


def associate_all_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gives every stored or delivered source its object.

    Commits the object catalogue with the new objects added, then the sources with their objects,
    and returns the latter.
    """
    used = [c for c in SOURCE_COLUMNS if c[0] in ("sourceId", "procHistoryId", "objectId", "decl", "ra", "htmId20")]
    sources = stored(latest_versions(read_detections(spark, sf_dir), arrived_records(spark, sf_dir), used), "current-sources")
    objects = read_objects(spark, sf_dir)
    rows = stored(associate(sources, objects), "associated-sources")
    members = rows.where("how = 'new'").select("sourceId", "new_object_id").join(sources, "sourceId")
    release = scratch_dir(spark, "release")
    commit_version(with_new_objects(objects, members), f"{release}/objects")
    commit_version(rows, f"{release}/sources")
    return read_current(spark, f"{release}/sources", rows.schema)


ASSOCIATE_ALL_SOURCES_SQL = f"""WITH RECURSIVE s AS MATERIALIZED ({UPSERT_DETECTIONS_SQL}),
  near AS (SELECT s.sourceId, arg_min(o.objectId, ((decl - decl_PS) * (decl - decl_PS) + (ra - ra_PS) * (ra - ra_PS), o.objectId)) AS match
    FROM s JOIN sky_object o ON abs(decl - decl_PS) <= 0.0005 AND abs(ra - ra_PS) <= 0.0005 GROUP BY s.sourceId),
  a AS MATERIALIZED (SELECT s.sourceId, decl, ra, coalesce(k.objectId, match) AS objectId,
    CASE WHEN k.objectId IS NOT NULL THEN 'known' WHEN match IS NOT NULL THEN 'matched'
      WHEN ra IS NULL OR decl IS NULL OR isnan(ra) OR isnan(decl) THEN 'none' ELSE 'new' END AS how
    FROM s LEFT JOIN sky_object k ON s.objectId = k.objectId LEFT JOIN near ON near.sourceId = s.sourceId),
  free AS MATERIALIZED (SELECT * FROM a WHERE how = 'new'),
  link AS MATERIALIZED (SELECT x.sourceId AS a, y.sourceId AS b FROM free x JOIN free y
    ON abs(x.decl - y.decl) <= 0.0005 AND abs(x.ra - y.ra) <= 0.0005 AND x.sourceId <> y.sourceId),
  reach AS (SELECT sourceId AS id, sourceId AS other FROM free UNION SELECT reach.id, link.b FROM reach JOIN link ON link.a = reach.other),
  member AS (SELECT id, min(other) AS new_object_id FROM reach GROUP BY id)
  SELECT sourceId, how, objectId, new_object_id FROM a LEFT JOIN member ON id = sourceId"""
