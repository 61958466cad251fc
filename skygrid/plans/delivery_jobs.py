"""Jobs over delivered detection files: ingestion, quarantine, reconciliation,
and merging the delivered records into the stored catalogue.

The SQL constants restate the line rules of ``sources.delivery`` in DuckDB,
generated from the declared column list, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.operators.dedupe import latest_versions
from skygrid.schemas import DETECTION_SUMMARY, SOURCE_COLUMNS, SOURCE_REQUIRED, SOURCE_SCHEMA
from skygrid.session import scratch_dir
from skygrid.sources.delivery import (
    DOUBLE_PATTERN,
    INTEGER_PATTERN,
    accepted_records,
    ingest,
    parse_lines,
    project_keys,
    reconcile,
    rejected_lines,
)
from skygrid.sources.tables import read_detections, read_table
from skygrid.sources.versioned import commit_version, read_current

SUMMARY_WITH_LINE = ["file_id", "line_no", *DETECTION_SUMMARY]


def parsed_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every delivered line, classified and typed."""
    return parse_lines(read_table(spark, sf_dir, "delivery_line"))


def delivered_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted delivered records: file_id, line_no and all 107 typed columns."""
    return accepted_records(parsed_deliveries(spark, sf_dir))


def ingest_detection_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingests the delivered files: typed records to a staging table, rejected
    lines to quarantine, and a per-file report; returns the staged records."""
    parsed = parsed_deliveries(spark, sf_dir)
    out = scratch_dir(spark, "ingest")
    files = read_table(spark, sf_dir, "delivery_file")
    ingest(parsed, files, f"{out}/staging", f"{out}/quarantine", f"{out}/report")
    staged = spark.read.parquet(f"{out}/staging")
    return staged.select(*SUMMARY_WITH_LINE)


def delivery_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Declared record count of every delivered file against what was found."""
    return reconcile(parsed_deliveries(spark, sf_dir), read_table(spark, sf_dir, "delivery_file"))


def delivery_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every rejected delivered line with its reason code."""
    return rejected_lines(parsed_deliveries(spark, sf_dir))


def key_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """sourceId, ra and decl read by position from raw delivered lines."""
    lines = read_table(spark, sf_dir, "delivery_line")
    return project_keys(lines, {"sourceId": (0, "bigint"), "ra": (6, "double"), "decl": (9, "double")})


def merge_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored detections and newly delivered records as one catalogue,
    duplicates kept, each row labelled with its origin."""
    cols = ["sourceId", "procHistoryId", "ra", "decl"]
    stored = read_detections(spark, sf_dir).select(*cols).withColumn("origin", F.lit("stored"))
    delivered = delivered_records(spark, sf_dir).select(*cols).withColumn("origin", F.lit("delivered"))
    return stored.unionByName(delivered)


def upsert_detections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merges delivered records into the detection table so that each source
    keeps its latest processing version; commits the winners as a new version
    of the detection table (readers switch to it all at once) and returns it."""
    stored = read_detections(spark, sf_dir)
    files = read_table(spark, sf_dir, "delivery_file").select("file_id", "arrived_at")
    delivered = delivered_records(spark, sf_dir).join(files, "file_id", "left")
    winners = latest_versions(stored, delivered)
    table = scratch_dir(spark, "detections")
    commit_version(winners, table)
    return read_current(spark, table, SOURCE_SCHEMA).select(*DETECTION_SUMMARY)


def _sql_fields() -> str:
    return ",\n    ".join(
        f"nullif(regexp_replace(f[{i + 1}], '^\\s+|\\s+$', '', 'g'), 'NULL') AS v{i}"
        for i in range(len(SOURCE_COLUMNS)))


def _sql_typed() -> str:
    out = []
    for i, (name, kind) in enumerate(SOURCE_COLUMNS):
        pattern = INTEGER_PATTERN if kind in ("bigint", "int", "smallint") else DOUBLE_PATTERN
        out.append(f"CASE WHEN regexp_matches(v{i}, '{pattern}') THEN TRY_CAST(v{i} AS {kind.upper()}) END AS \"{name}\"")
    return ",\n    ".join(out)


def _sql_bad() -> str:
    return " OR ".join(f"(v{i} IS NOT NULL AND \"{name}\" IS NULL)" for i, (name, _) in enumerate(SOURCE_COLUMNS))


def _sql_missing() -> str:
    index = {name: i for i, (name, _) in enumerate(SOURCE_COLUMNS)}
    return " OR ".join(f"v{index[c]} IS NULL" for c in SOURCE_REQUIRED)


PARSED_LINES_SQL = f"""(WITH t AS (
    SELECT file_id, line_no, line,
      regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS txt
    FROM delivery_line),
  s AS (SELECT *, regexp_matches(txt, '^\\s*$') AS blank, string_split(txt, ',') AS f FROM t),
  v AS (SELECT file_id, line_no, line, blank, len(f) AS n_fields,
    {_sql_fields()}
    FROM s),
  p AS (SELECT *,
    {_sql_typed()}
    FROM v)
  SELECT *, CASE WHEN blank THEN NULL WHEN n_fields <> {len(SOURCE_COLUMNS)} THEN 'field_count'
    WHEN {_sql_bad()} THEN 'bad_value' WHEN {_sql_missing()} THEN 'missing_required' END AS reason
  FROM p)"""

INGEST_DETECTION_FILES_SQL = f"""SELECT file_id, line_no, sourceId, scienceCcdExposureId, objectId,
  procHistoryId, ra, decl, taiMidPoint, psfFlux, flagForDetection
  FROM {PARSED_LINES_SQL} WHERE NOT blank AND reason IS NULL"""

DELIVERY_QUARANTINE_SQL = f"SELECT file_id, line_no, line, reason FROM {PARSED_LINES_SQL} WHERE reason IS NOT NULL"

DELIVERY_RECONCILIATION_SQL = f"""WITH c AS (SELECT file_id, sum(CASE WHEN blank THEN 1 ELSE 0 END) AS blank_lines,
    sum(CASE WHEN NOT blank AND reason IS NULL THEN 1 ELSE 0 END) AS accepted,
    sum(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END) AS rejected FROM {PARSED_LINES_SQL} GROUP BY file_id)
  SELECT f.file_id, f.declared_lines, coalesce(blank_lines, 0)::BIGINT AS blank_lines,
    coalesce(accepted, 0)::BIGINT AS accepted, coalesce(rejected, 0)::BIGINT AS rejected,
    coalesce(accepted, 0) + coalesce(rejected, 0) = f.declared_lines AS matches
  FROM delivery_file f LEFT JOIN c ON f.file_id = c.file_id"""

KEY_PROJECTION_SQL = f"""WITH t AS (SELECT file_id, line_no,
    regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS txt FROM delivery_line),
  s AS (SELECT file_id, line_no, string_split(txt, ',') AS f FROM t WHERE NOT regexp_matches(txt, '^\\s*$')),
  v AS (SELECT file_id, line_no,
    nullif(regexp_replace(f[1], '^\\s+|\\s+$', '', 'g'), 'NULL') AS a,
    nullif(regexp_replace(f[7], '^\\s+|\\s+$', '', 'g'), 'NULL') AS b,
    nullif(regexp_replace(f[10], '^\\s+|\\s+$', '', 'g'), 'NULL') AS c FROM s)
  SELECT file_id, line_no,
    CASE WHEN regexp_matches(a, '{INTEGER_PATTERN}') THEN TRY_CAST(a AS BIGINT) END AS sourceId,
    CASE WHEN regexp_matches(b, '{DOUBLE_PATTERN}') THEN TRY_CAST(b AS DOUBLE) END AS ra,
    CASE WHEN regexp_matches(c, '{DOUBLE_PATTERN}') THEN TRY_CAST(c AS DOUBLE) END AS decl
  FROM v"""

MERGE_PARTS_SQL = f"""SELECT sourceId, procHistoryId, ra, decl, 'stored' AS origin FROM detection
  UNION ALL SELECT sourceId, procHistoryId, ra, decl, 'delivered' AS origin
  FROM {PARSED_LINES_SQL} WHERE NOT blank AND reason IS NULL"""

UPSERT_DETECTIONS_SQL = f"""WITH c AS (
    SELECT sourceId, scienceCcdExposureId, objectId, procHistoryId, ra, decl, taiMidPoint, psfFlux,
      flagForDetection, 0 AS origin, NULL::TIMESTAMP AS arrived_at, NULL::BIGINT AS file_id, NULL::INT AS line_no
    FROM detection
    UNION ALL
    SELECT p.sourceId, p.scienceCcdExposureId, p.objectId, p.procHistoryId, p.ra, p.decl, p.taiMidPoint,
      p.psfFlux, p.flagForDetection, 1, f.arrived_at, p.file_id, p.line_no
    FROM {PARSED_LINES_SQL} p LEFT JOIN delivery_file f ON p.file_id = f.file_id
    WHERE NOT p.blank AND p.reason IS NULL),
  r AS (SELECT *, row_number() OVER (PARTITION BY sourceId ORDER BY procHistoryId DESC, origin DESC,
    arrived_at DESC NULLS LAST, file_id DESC NULLS LAST, line_no DESC NULLS LAST) AS rn FROM c)
  SELECT sourceId, scienceCcdExposureId, objectId, procHistoryId, ra, decl, taiMidPoint, psfFlux, flagForDetection
  FROM r WHERE rn = 1"""
