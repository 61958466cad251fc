"""An idempotent sink for ``foreachBatch`` outputs.

A replayed micro-batch (after a failure between writing and committing its
offsets) writes the same rows again.  Each batch therefore goes to its own
folder ``stream=<id>/batch=<id>/attempt=<uuid>``; readers take, per stream and
batch id, one attempt whose write finished.  A stream begun again from a new
checkpoint counts its batches from 0 under an id of its own, so none of its rows
is taken for a replay.  Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skygrid.session import is_committed, list_children


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of a checkpoint folder when it first began."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


class BatchLog:
    """Per-batch results of one or more streams, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, checkpoint: str):
        self.spark, self.root, self.schema, self.checkpoint = spark, root.rstrip("/"), schema, checkpoint
        self._own: str | None = None

    def own_folder(self) -> str:
        """Folder of the stream that writes; known once the stream has begun."""
        if self._own is None:
            self._own = f"{self.root}/stream={stream_id(self.spark, self.checkpoint)}"
        return self._own

    def committed(self, folder: str) -> str | None:
        """The finished attempt under a batch's folder."""
        for name in list_children(self.spark, folder):
            if name.startswith("attempt=") and is_committed(self.spark, f"{folder}/{name}"):
                return f"{folder}/{name}"
        return None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Writes one batch's rows unless that batch is already committed."""
        folder = f"{self.own_folder()}/batch={batch_id:012d}"
        if self.committed(folder) is None:
            df.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_all(self) -> DataFrame:
        """The rows of every committed batch of every stream, each batch once."""
        streams = [f"{self.root}/{n}" for n in list_children(self.spark, self.root) if n.startswith("stream=")]
        batches = [f"{s}/{n}" for s in streams for n in list_children(self.spark, s) if n.startswith("batch=")]
        return self._read([p for p in map(self.committed, batches) if p])

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch of this stream; none if it is not committed."""
        path = self.committed(f"{self.own_folder()}/batch={batch_id:012d}")
        return self._read([path] if path else [])

    def read_latest(self) -> DataFrame:
        """The rows of this stream's newest committed batch (a full snapshot)."""
        return self.read_before(None)

    def read_before(self, batch_id: int | None) -> DataFrame:
        """The snapshot that a batch continues: that of the newest committed batch before it."""
        own = self.own_folder()
        for name in reversed(list_children(self.spark, own)):
            if not name.startswith("batch=") or (batch_id is not None and int(name[6:]) >= batch_id):
                continue
            path = self.committed(f"{own}/{name}")
            if path:
                return self._read([path])
        return self._read([])
