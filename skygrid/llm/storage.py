"""Intermediate tables and grouped Arrow batches shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skygrid.session import scratch_dir
from skygrid.sources.tables import read_table

__all__ = ["groups_of", "packed", "read_table", "stored", "unpacked"]


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Writes a table to the shared scratch folder and reads it back.

    Later steps then neither repeat the work nor lose it with an executor, and
    the planner knows the table's size.
    """
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(values: np.ndarray) -> bytes:
    """Compressed bytes, one byte plane after another, as high bytes are mostly equal."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The values that :func:`packed` was given."""
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def groups_of(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Splits batches that are sorted by ``keys`` into one table per key."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        rows = list(zip(*columns))
        start = 0
        for i in range(1, len(rows) + 1):
            if i == len(rows) or rows[i] != rows[start]:
                if held and held_key != rows[start]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, i - start))
                held_key = rows[start]
                start = i
    if held:
        yield pa.Table.from_batches(held)
