"""Repeating work never doubles it: replayed stream batches, repeated
upserts, and versioned table replacement."""
import os

from pyspark.sql import functions as F

from helpers import points
from skygrid.operators.dedupe import latest_versions
from skygrid.plans.index import append_to_index, build_index, open_index
from skygrid.sources.versioned import commit_version, current_version, read_current


def test_replayed_stream_batch_is_skipped(spark, scratch):
    base = points(spark, [(i, float(i % 17), float(i % 11)) for i in range(200)])
    index = build_index(base, os.path.join(scratch, "idx"), 3, "decl", "ra", ["source_id"])
    extra = points(spark, [(1000, 3.0, 4.0), (1001, 9.0, 2.0)])
    once = append_to_index(index, extra, stream_batch=0)
    again = append_to_index(open_index(spark, index.path), extra, stream_batch=0)
    assert again.version == once.version
    total = open_index(spark, index.path).manifest().agg(F.sum("n_rows")).collect()[0][0]
    assert total == 202
    later = append_to_index(open_index(spark, index.path), extra, stream_batch=1)
    assert later.manifest().agg(F.sum("n_rows")).collect()[0][0] == 204


def test_upsert_twice_equals_once(spark):
    cols = "sourceId long, procHistoryId long, ra double, decl double"
    stored = spark.createDataFrame([(1, 5, 1.0, 1.0), (1, 5, 1.0, 1.0), (2, 7, 2.0, 2.0), (3, 1, 3.0, 3.0)], cols)
    delivered = spark.createDataFrame(
        [(1, 5, 1.5, 1.5, "2026-01-02 00:00:00", 10, 1), (1, 5, 1.6, 1.6, "2026-01-03 00:00:00", 11, 4),
         (2, 6, 9.0, 9.0, "2026-01-05 00:00:00", 12, 2), (4, 2, 4.0, 4.0, "2026-01-01 00:00:00", 10, 2)],
        cols + ", arrived_at string, file_id long, line_no int")
    columns = [("sourceId", "bigint"), ("procHistoryId", "bigint"), ("ra", "double"), ("decl", "double")]
    once = latest_versions(stored, delivered, columns)
    twice = latest_versions(once, delivered, columns)
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, 5, 1.6, 1.6), (2, 7, 2.0, 2.0), (3, 1, 3.0, 3.0), (4, 2, 4.0, 4.0)]
    assert sorted(tuple(r) for r in twice.collect()) == got


def test_versioned_table_switches_whole(spark, scratch):
    root = os.path.join(scratch, "table")
    schema = spark.createDataFrame([], "x long").schema
    assert read_current(spark, root, schema).count() == 0
    commit_version(spark.createDataFrame([(1,), (2,)], "x long"), root)
    # A failed write leaves a folder without its commit marker.
    os.makedirs(os.path.join(root, "v=00000002"))
    assert current_version(spark, root) == 1
    commit_version(spark.createDataFrame([(3,)], "x long"), root)
    assert [r["x"] for r in read_current(spark, root, schema).collect()] == [3]


def test_batches_of_another_stream_are_added(spark, scratch):
    rows = points(spark, [(i, float(i % 7), float(i % 5)) for i in range(60)])
    index = build_index(rows, f"{scratch}/two-streams", 2, "decl", "ra", ["source_id"])
    extra = points(spark, [(100, 1.0, 1.0)])
    for stream in ("first", "second", "second"):
        index = append_to_index(open_index(spark, index.path), extra, stream_batch=0, stream=stream)
    assert index.stored_rows().count() == 62


def test_answers_of_a_stream_begun_again_are_kept(spark, scratch):
    from pyspark.sql import functions as F

    from skygrid.streaming.sinks import BatchLog
    rows = spark.range(5)
    rows.write.parquet(f"{scratch}/landing")
    for run in ("a", "b"):
        checkpoint = f"{scratch}/checkpoint-{run}"
        log = BatchLog(spark, f"{scratch}/out", rows.schema, checkpoint)
        query = spark.readStream.schema(rows.schema).parquet(f"{scratch}/landing").writeStream \
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(log.write).start()
        query.awaitTermination()
    assert log.read_all().count() == 10 and log.read_latest().count() == 5
    assert log.read_all().agg(F.countDistinct("id")).first()[0] == 5
