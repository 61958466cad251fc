"""Continuous jobs over delivered detection files and rectangle requests.

Every job is a Structured Streaming query with its own checkpoint folder, run
here with an ``availableNow`` trigger: it processes what has landed, files up to
a given size per micro-batch, then stops.  Started again with the same checkpoint it
resumes after the last committed batch, so nothing is lost or repeated.

* Stateless jobs (ingest, zone watch, routing) write to the built-in file
  sink, whose commit log makes the output exactly-once.
* Deduplication keeps the first record of every seen (sourceId, procHistoryId)
  in the state store, for as long as the stream runs.
* Cell counts are a state-store aggregation whose full result is written as
  a snapshot per batch.
* Standing requests wait in a snapshot of open requests that each batch replaces.
* Index maintenance and request answering run per batch through
  ``foreachBatch``; their writes are idempotent per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skygrid.functions.geometry import in_rect, rect_usable, valid_position
from skygrid.operators.rect_search import first_in_rects
from skygrid.operators.zones import BOX
from skygrid.plans.index import GridIndex, append_to_index, open_index, route_by_cuts
from skygrid.plans.zone_jobs import index_totals
from skygrid.schemas import SOURCE_COLUMNS, SOURCE_SCHEMA
from skygrid.session import stored
from skygrid.sources.delivery import accepted_records, parse_lines, rejected_lines
from skygrid.streaming.sinks import BatchLog, stream_id
from skygrid.streaming.sources import REQUEST_SCHEMA, delivery_stream, request_stream

SUMMARY = ["sourceId", "scienceCcdExposureId", "objectId", "procHistoryId", "ra", "decl",
           "taiMidPoint", "psfFlux", "flagForDetection"]


def _run(*writers) -> None:
    """Runs the streams side by side until each has taken all that landed; one that fails stops the rest."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise RuntimeError(f"streaming query failed: {query.exception()}")
    finally:
        for query in queries:
            query.stop()


# Bytes of landed files per micro-batch.  Every job gives the same final result for any
# value; larger batches trade latency for fewer, bigger jobs.
BYTES_PER_BATCH = 128 << 20


def accepted_stream(spark: SparkSession, landing: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Accepted records of the landed delivery files, with their file's arrival time."""
    return accepted_records(parse_lines(delivery_stream(spark, landing, bytes_per_batch), keep=["arrived_at"]),
                            keep=["arrived_at"])


def _to_files(df: DataFrame, out: str, checkpoint: str):
    return df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)


def ingest_continuously(spark: SparkSession, landing: str, out: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Appends accepted records (all typed columns) to ``out/accepted`` and
    rejected lines with a reason to ``out/quarantine``; returns both tables."""
    accepted = accepted_stream(spark, landing).drop("arrived_at")
    rejected = rejected_lines(parse_lines(delivery_stream(spark, landing, BYTES_PER_BATCH)))
    _run(_to_files(accepted, f"{out}/accepted", f"{checkpoint}/accepted"),
         _to_files(rejected, f"{out}/quarantine", f"{checkpoint}/quarantine"))
    accepted_schema = T.StructType([T.StructField("file_id", T.LongType()),
                                    T.StructField("line_no", T.IntegerType())] + SOURCE_SCHEMA.fields)
    return (spark.read.schema(accepted_schema).parquet(f"{out}/accepted"),
            spark.read.parquet(f"{out}/quarantine"))


def watch_zone(spark: SparkSession, landing: str, out: str, checkpoint: str, rect) -> DataFrame:
    """Emits every accepted record inside a fixed rectangle as it arrives."""
    hits = accepted_stream(spark, landing).where(in_rect("decl", "ra", *rect)).select(
        "file_id", "line_no", "sourceId", "ra", "decl", "arrived_at")
    _run(_to_files(hits, out, checkpoint))
    return spark.read.schema(hits.schema).parquet(out)


def routed_stream(spark: SparkSession, landing: str, cuts, decl: str = "decl", ra: str = "ra") -> DataFrame:
    """Accepted records with a usable position, routed to frozen grid cells."""
    rows = accepted_stream(spark, landing).where(valid_position(ra, decl))
    return route_by_cuts(rows, cuts, decl, ra)


def route_continuously(spark: SparkSession, landing: str, out: str, checkpoint: str, cuts) -> DataFrame:
    """Routes every arriving accepted record to its cell of a frozen grid."""
    routed = routed_stream(spark, landing, cuts).select("file_id", "line_no", "sourceId", "cell_id")
    _run(_to_files(routed, out, checkpoint))
    return spark.read.schema(routed.schema).parquet(out)


COUNT_SCHEMA = T.StructType([T.StructField("cell_id", T.LongType()), T.StructField("mjd_day", T.LongType()),
                             T.StructField("n_rows", T.LongType())])


def count_cells_continuously(spark: SparkSession, landing: str, out: str, checkpoint: str, cuts) -> DataFrame:
    """Running counts of arriving records per grid cell and observation day.

    No watermark: a file observed weeks earlier still counts when it arrives.
    The state holds one counter per (cell, day), a bounded set, so one task per core
    writes the snapshot, whatever the number of shuffle partitions: every task reports to
    the driver after every batch.
    """
    writers = spark.sparkContext.defaultParallelism
    counts = routed_stream(spark, landing, cuts) \
        .withColumn("mjd_day", F.floor("taiMidPoint").cast("long")) \
        .groupBy("cell_id", "mjd_day").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    log = BatchLog(spark, out, COUNT_SCHEMA, checkpoint)
    _run(counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, batch_id: log.write(df.coalesce(writers), batch_id)))
    return log.read_latest()


FIRST_SEEN_SCHEMA = T.StructType([
    T.StructField("sourceId", T.LongType()), T.StructField("procHistoryId", T.LongType()),
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
])


def dedupe_continuously(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Passes each (sourceId, procHistoryId) through once, at its first
    occurrence in arrival order, however long ago that was.

    The state keeps a key's first record and the times of the first and the latest
    batch that held the key; they are equal only in the batch that brings it first."""
    rows = accepted_stream(spark, landing).select("sourceId", "procHistoryId", "file_id", "line_no", "arrived_at")
    batch = F.current_timestamp()  # in a stream, one time for the whole batch, kept when it is repeated
    seen = rows.withColumn("_batch", batch).groupBy("sourceId", "procHistoryId").agg(
        F.min(F.struct("arrived_at", "file_id", "line_no")).alias("first"),
        F.min("_batch").alias("_began"), F.max("_batch").alias("_latest"))
    firsts = seen.where("_began = _latest").select("sourceId", "procHistoryId", "first.file_id", "first.line_no")
    log = BatchLog(spark, out, FIRST_SEEN_SCHEMA, checkpoint)
    _run(firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(log.write))
    return log.read_all()


def maintain_index(spark: SparkSession, landing: str, checkpoint: str, index_path: str) -> GridIndex:
    """Appends every arriving accepted record to its frozen cell of a stored
    index; each batch publishes a manifest version after its cells are written.
    A replayed batch is recognised by its id and skipped."""
    cols = [name for name, _ in SOURCE_COLUMNS]
    rows = accepted_stream(spark, landing).select(*cols)

    def apply(df: DataFrame, batch_id: int) -> None:
        append_to_index(open_index(spark, index_path), df, stream_batch=batch_id, stream=stream_id(spark, checkpoint))

    _run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply))
    return open_index(spark, index_path)


ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("asked_at", T.TimestampNTZType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_sources", T.LongType()),
])


def answer_batch(index: GridIndex, rects: DataFrame) -> DataFrame:
    """Matching rows and distinct sources of each request, from the candidate cells only."""
    stats = index_totals(index, rects, "sourceId").withColumnRenamed("n_ids", "n_sources")
    return rects.select("request_id", "asked_at").join(stats, "request_id", "left").fillna(
        0, ["n_rows", "n_sources"]).select(
        "request_id", "asked_at", F.col("n_rows").cast("long"), F.col("n_sources").cast("long"))


def answer_requests_continuously(spark: SparkSession, landing: str, out: str, checkpoint: str,
                                 index_path: str) -> DataFrame:
    """Answers rectangle requests as they arrive, each exactly once."""
    log = BatchLog(spark, out, ANSWER_SCHEMA, checkpoint)
    index = open_index(spark, index_path)  # it does not change while requests arrive

    def apply(df: DataFrame, batch_id: int) -> None:
        log.write(answer_batch(index, df), batch_id)

    _run(request_stream(spark, landing, BYTES_PER_BATCH).writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply))
    return log.read_all()


FIRST_ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("sourceId", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])


def first_answers(waiting: DataFrame, records: DataFrame) -> DataFrame:
    """For each waiting request, the first record inside it that arrived once it was asked."""
    return first_in_rects(records, waiting, "asked_at", ["arrived_at", "file_id", "line_no"]).select(
        *FIRST_ANSWER_SCHEMA.names)


def answer_standing_requests(spark: SparkSession, deliveries: str, requests: str, out: str, checkpoint: str) -> DataFrame:
    """Keeps every rectangle request open until a later delivery brings a record inside it.

    Both folders are read by one stream, so they share its checkpoint.  A batch writes
    its answers, then the requests that stay open; each is written once, and a repeated batch
    begins from the open requests that it found the first time, so nothing is answered twice.
    A request that lands after a delivery waits for the next one.
    """
    answers = BatchLog(spark, f"{out}/answers", FIRST_ANSWER_SCHEMA, checkpoint)
    open_requests = BatchLog(spark, f"{out}/open", REQUEST_SCHEMA, checkpoint)
    records = accepted_stream(spark, deliveries).select("file_id", "line_no", "sourceId", "ra", "decl", "arrived_at")
    # Requests are small and must not lag behind deliveries, so each batch takes all that have landed.
    asked = request_stream(spark, requests)
    both = records.select(F.struct("*").alias("record")).unionByName(asked.select(F.struct("*").alias("request")), allowMissingColumns=True)

    def apply(df: DataFrame, batch_id: int) -> None:
        arrived = stored(df, "standing-requests")
        fresh = arrived.where("request is not null").select("request.*").where(rect_usable(*[F.col(c) for c in BOX]))
        waiting = stored(open_requests.read_before(batch_id).unionByName(fresh), "waiting-requests")
        answers.write(first_answers(waiting, arrived.where("record is not null").select("record.*")), batch_id)
        open_requests.write(waiting.join(answers.read_batch(batch_id), "request_id", "left_anti"), batch_id)

    _run(both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply))
    return answers.read_all()
