"""Streaming sources: delivered files and rectangle requests as they land.

Each landed Parquet file is one delivered text file (its lines with
``file_id``, ``line_no``, ``line`` and the file's ``arrived_at``) or one batch
of requests.  Files are taken oldest first, up to a given size per micro-batch,
so the number of batches follows the bytes that landed and not the number of
files.  Late files are simply later batches: nothing is dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDED_LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("asked_at", T.TimestampNTZType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("min_decl", T.DoubleType()),
    T.StructField("max_decl", T.DoubleType()),
    T.StructField("min_ra", T.DoubleType()),
    T.StructField("max_ra", T.DoubleType()),
])


def landed_stream(spark: SparkSession, landing: str, schema: T.StructType, bytes_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in a folder, oldest first.

    A batch takes files up to ``bytes_per_batch`` together, at least one; all when None."""
    reader = (spark.readStream.schema(schema)
              .option("latestFirst", False)
              .option("maxFileAge", "365000d"))  # a thousand years: no file is too old
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(landing)


def delivery_stream(spark: SparkSession, landing: str, bytes_per_batch: int | None = None) -> DataFrame:
    return landed_stream(spark, landing, LANDED_LINE_SCHEMA, bytes_per_batch)


def request_stream(spark: SparkSession, landing: str, bytes_per_batch: int | None = None) -> DataFrame:
    return landed_stream(spark, landing, REQUEST_SCHEMA, bytes_per_batch)
