"""Tables replaced atomically by writing versions side by side.

A table root holds ``v=<n>`` folders.  Writing a new version never touches
the old ones; readers take the newest version whose write finished, so a
failed or partial write is invisible and a replacement is all or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skygrid.session import is_committed, list_children


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n[2:]) for n in list_children(spark, root) if n.startswith("v="))


def current_version(spark: SparkSession, root: str) -> int | None:
    for v in reversed(_versions(spark, root)):
        if is_committed(spark, f"{root.rstrip('/')}/v={v:08d}"):
            return v
    return None


def commit_version(df: DataFrame, root: str) -> int:
    """Writes ``df`` as the next version of the table at ``root``."""
    spark = df.sparkSession
    seen = _versions(spark, root)
    version = (max(seen) + 1) if seen else 1
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/v={version:08d}")
    return version


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed version of the table (empty when there is none)."""
    v = current_version(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/v={v:08d}")
