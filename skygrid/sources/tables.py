"""Readers for the catalogue tables stored as Parquet, one file or folder per table.

The detection and object tables are read with their declared schemas, so a
file whose types drift fails at read time instead of producing wrong keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skygrid.functions.geometry import valid_position
from skygrid.schemas import OBJECT_SCHEMA, SOURCE_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``, with ``schema`` when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_detections(spark: SparkSession, folder: str) -> DataFrame:
    """The detection table with the declared 107-column Source schema."""
    return read_table(spark, folder, "detection", SOURCE_SCHEMA)


def read_objects(spark: SparkSession, folder: str) -> DataFrame:
    """The object table with the declared 229-column Object schema."""
    return read_table(spark, folder, "sky_object", OBJECT_SCHEMA)


def valid_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Detections with a usable position (ra and decl set and not NaN).

    Out-of-range values stay: the plane is flat and is not range-checked.
    """
    return read_detections(spark, folder).where(valid_position("ra", "decl"))
