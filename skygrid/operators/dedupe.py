"""Removing repeated rows and keeping the latest version of each record.

Both are hash aggregations with partial (map-side) aggregation, so a key with
many copies is collapsed inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygrid.schemas import SOURCE_COLUMNS


def dedupe_rows(df: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row.

    With ``identity``, rows equal in those columns are known to be identical
    copies, so only those columns are compared; otherwise all columns are
    (nulls equal nulls and NaN equals NaN, as in Spark's grouping).
    """
    return df.dropDuplicates(list(identity)) if identity else df.distinct()


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the row with the greatest ``order`` (compared left to right)."""
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*key).agg(best.alias("_best")).select("_best.*")


def latest_versions(stored: DataFrame, delivered: DataFrame,
                    columns: Sequence[tuple[str, str]] = SOURCE_COLUMNS) -> DataFrame:
    """Upserts delivered records into stored rows, one winner per sourceId.

    A source keeps its greatest procHistoryId; among candidates of that
    version a delivered record beats a stored row, and among delivered records
    the one from the latest-arrived file, then the larger file_id, then the
    larger line_no wins.  ``delivered`` carries ``arrived_at``, ``file_id`` and
    ``line_no`` besides the record.  Applying the same delivery twice gives
    the same table.
    """
    names = [n for n, _ in columns]
    s = stored.select(
        *names, F.lit(0).alias("_origin"), F.lit(None).cast("timestamp_ntz").alias("_arrived"),
        F.lit(None).cast("long").alias("_file"), F.lit(None).cast("int").alias("_line"))
    d = delivered.select(
        *names, F.lit(1).alias("_origin"), F.col("arrived_at").cast("timestamp_ntz").alias("_arrived"),
        F.col("file_id").cast("long").alias("_file"), F.col("line_no").cast("int").alias("_line"))
    order = ["procHistoryId", "_origin", "_arrived", "_file", "_line"]
    best = F.max_by(F.struct(*[F.col(c) for c in names]), F.struct(*[F.col(c) for c in order]))
    return s.unionByName(d).groupBy("sourceId").agg(best.alias("_best")).select("_best.*")
