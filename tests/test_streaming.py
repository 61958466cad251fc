"""Streaming jobs over made-up landed delivery files, stopped and resumed."""
import os

import pandas as pd
from pyspark.sql.streaming import DataStreamWriter

from skygrid.streaming import jobs


def good_line(source_id, phid, decl, ra):
    """A made-up delivered record with the required fields set."""
    f = ["NULL"] * 107
    f[0], f[2], f[5], f[6], f[8], f[9], f[11], f[12] = str(source_id), "1", str(phid), str(ra), "0.1", str(decl), "0.1", "7"
    f[35], f[76], f[77] = "56000.5", "5.0", "1.0"
    return ",".join(f)


def land(folder, seq, file_id, arrived, lines):
    os.makedirs(folder, exist_ok=True)
    pdf = pd.DataFrame({"file_id": pd.Series([file_id] * len(lines), dtype="int64"),
                        "line_no": pd.Series(range(1, len(lines) + 1), dtype="int32"),
                        "line": lines,
                        "arrived_at": pd.Series([pd.Timestamp(arrived)] * len(lines), dtype="datetime64[us]")})
    path = os.path.join(folder, f"{seq:06d}.parquet")
    pdf.to_parquet(path, index=False)
    stamp = pd.Timestamp(arrived).timestamp()
    os.utime(path, (stamp, stamp))


def test_dedupe_and_ingest_resume_without_loss_or_repeat(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    land(landing, 0, 100, "2026-01-01 00:00:00",
         [good_line(1, 9, 1.0, 1.0), good_line(1, 9, 1.0, 1.0), "bad,line", "", good_line(2, 9, -1.0, 20.0)])
    first, rejected = jobs.ingest_continuously(spark, landing, f"{out}/ingest", f"{ck}/ingest")
    assert first.count() == 3 and rejected.count() == 1
    seen = jobs.dedupe_continuously(spark, landing, f"{out}/dedupe", f"{ck}/dedupe")
    assert sorted(tuple(r) for r in seen.collect()) == [(1, 9, 100, 1), (2, 9, 100, 5)]

    land(landing, 1, 101, "2026-02-01 00:00:00", [good_line(1, 9, 1.0, 1.0), good_line(3, 9, 0.0, 5.0)])
    again, _ = jobs.ingest_continuously(spark, landing, f"{out}/ingest", f"{ck}/ingest")
    assert again.count() == 5
    seen = jobs.dedupe_continuously(spark, landing, f"{out}/dedupe", f"{ck}/dedupe")
    assert sorted(tuple(r) for r in seen.collect()) == [(1, 9, 100, 1), (2, 9, 100, 5), (3, 9, 101, 2)]


def test_ingest_runs_its_two_streams_side_by_side(spark, scratch, monkeypatch):
    landing, start, active = f"{scratch}/landing", DataStreamWriter.start, []

    def counted(self, *args, **kwargs):
        query = start(self, *args, **kwargs)
        active.append(len(spark.streams.active))
        return query

    monkeypatch.setattr(DataStreamWriter, "start", counted)
    land(landing, 0, 100, "2026-01-01 00:00:00", [good_line(1, 9, 1.0, 1.0), "bad,line"])
    accepted, rejected = jobs.ingest_continuously(spark, landing, f"{scratch}/out", f"{scratch}/ck")
    assert (accepted.count(), rejected.count()) == (1, 1)
    assert active == [1, 2] and not spark.streams.active


def test_zone_watch_and_routing(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, 0, 5, "2026-03-01 00:00:00",
         [good_line(1, 1, -1.0, 20.0), good_line(2, 1, 5.0, 20.0), good_line(3, 1, -3.5, 50.0)])
    hits = jobs.watch_zone(spark, landing, f"{scratch}/watch", f"{scratch}/ck-watch", (-3.5, 0.0, 10.0, 50.0))
    assert sorted(r["sourceId"] for r in hits.collect()) == [1, 3]
    cuts = [(0, 0, -10.0, 0.0), (1, 0, -10.0, 30.0), (2, 1, 2.0, 0.0), (3, 1, 2.0, 15.0)]
    routed = jobs.route_continuously(spark, landing, f"{scratch}/route", f"{scratch}/ck-route", cuts)
    assert sorted((r["sourceId"], r["cell_id"]) for r in routed.collect()) == [(1, 0), (2, 3), (3, 1)]


def test_cell_counts_are_written_by_one_task_per_core(spark, scratch):
    """Made-up records of 60 cells; the second file adds to counts kept over a stop."""
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    cuts = [(cell, 0, 0.0, float(cell)) for cell in range(60)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        for seq in range(2):
            land(landing, seq, 100 + seq, f"2026-0{seq + 1}-01 00:00:00", [good_line(i, 1, 1.0, i + 0.5) for i in range(60)])
            counts = jobs.count_cells_continuously(spark, landing, out, ck, cuts)
            assert sorted(tuple(r) for r in counts.collect()) == [(cell, 56000, seq + 1) for cell in range(60)]
            assert len(counts.inputFiles()) <= spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def land_requests(folder, seq, requests):
    os.makedirs(folder, exist_ok=True)
    names = ["request_id", "asked_at", "requested_by", "min_decl", "max_decl", "min_ra", "max_ra"]
    pdf = pd.DataFrame(requests, columns=names).astype({"asked_at": "datetime64[us]"})
    pdf.to_parquet(os.path.join(folder, f"{seq:06d}.parquet"), index=False)


def test_standing_requests_are_answered_once(spark, scratch):
    """Made-up requests that wait over several stops; 4 comes too late and 5 is upside down."""
    landing, asked, out, ck = (f"{scratch}/{n}" for n in ("landing", "asked", "out", "ck"))
    may = "2026-05-01 00:00:00"
    land_requests(asked, 0, [(1, "2026-01-01", "a", 0.0, 1.0, 0.0, 1.0), (2, "2026-01-01", "a", 5.0, 6.0, 5.0, 6.0),
                             (3, may, "a", 0.0, 1.0, 0.0, 1.0), (5, "2026-01-01", "a", 1.0, 0.0, 0.0, 1.0)])
    land(landing, 0, 100, "2026-02-01 00:00:00", [good_line(7, 9, 3.0, 3.0), good_line(8, 9, 1.0, 0.0), good_line(9, 9, 0.5, 0.5)])

    def answered():
        found = jobs.answer_standing_requests(spark, landing, asked, out, ck).collect()
        return sorted((r.request_id, r.file_id, r.line_no, r.sourceId) for r in found)

    assert answered() == [(1, 100, 2, 8)]
    land(landing, 1, 101, may, [good_line(8, 9, 1.0, 0.0)])
    assert answered() == [(1, 100, 2, 8), (3, 101, 1, 8)]
    land_requests(asked, 1, [(4, "2026-07-01", "a", 5.0, 6.0, 5.0, 6.0)])
    land(landing, 2, 102, "2026-06-01 00:00:00", [good_line(10, 9, 5.5, 5.5)])
    assert answered() == [(1, 100, 2, 8), (2, 102, 1, 10), (3, 101, 1, 8)]
