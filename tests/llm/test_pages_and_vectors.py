import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from skygrid.llm import archives, embedding_duplicates, urls


def test_archives_round_trip(spark, tmp_path):
    big, other = "<p>" + "é" * 200, "<p>" + "z" * 99_000
    made = [(3, "http://a/\r\nX: y", big), (1, "http://b/", big), (2, None, "small"), (4, "c", "small"), (5, "d", None),
            (6, "e", other), (6, "e", other), (None, "f", big), (7, "g", "a\r\n\r\nb" * 30)]
    pages = spark.createDataFrame([(*r, 9) for r in made], "page_id long, url string, html string, digest int")
    rows = archives.read_archives(archives.write_archives(spark, pages, str(tmp_path))).collect()
    assert len(rows) == len(made)
    html = {i: (h or "").encode() for i, _, h in made}
    for r in rows:
        body = html[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        refers_to = 1 if r.page_id in (3, None) else None
        assert (r.record_type, r.refers_to) == ("revisit" if refers_to else "response", refers_to)
        assert r.payload == (None if refers_to else body)
    assert archives.read_archives(archives.write_archives(spark, pages.limit(0), str(tmp_path))).count() == 0


def test_zip64_directory():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        with archive.open("big", "w", force_zip64=True) as member:
            member.write(b"x" * 1000)
        archive.writestr("deflated", b"y" * 1000, zipfile.ZIP_DEFLATED)
        archive.writestr("last", b"z" * 10)
    data = packed.getvalue()
    file = pa.BufferReader(data)
    members = {m.name: data[m.start : m.start + m.size] for m in archives.stored_members(file)}
    assert members == {"big": b"x" * 1000, "last": b"z" * 10}


def test_url_rules(spark):
    made = ["https://A.Example.org/es/1", "http://example.org/en/12", "http://example.org/en/2", "http://x.com/fr/a?b", "http://x.com/de/", None,
            "no scheme", "http://notexample.org", "http://org/x#y", "http://a.net/q?u=http://b.org/"]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id long, url string")
    rows = {r.page_id: r for r in urls.filter_urls(spark, pages).collect()}
    assert [rows[i].rule for i in range(10)] == [
        "example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None, "org/", None]
    assert [rows[i].verdict for i in range(5)] == ["block", "block", "allow", "allow", "block"]
    assert (rows[0].host, rows[3].path, rows[5].host, rows[6].path, rows[8].path) == ("a.example.org", "/fr/a", "", "", "/x")
    assert all(r.verdict in ("allow", "block") for r in rows.values())
    assert urls.filter_urls(spark, pages.limit(0)).count() == 0


def test_url_model_learns_from_rules(spark):
    made = [f"http://h{i}.{'com' if i % 3 else 'net'}/{'fr' if i // 7 % 2 else 'de'}/{i}" for i in range(3000)]
    rows = urls.filter_urls(spark, spark.createDataFrame(list(enumerate(made)), "page_id long, url string")).where("rule is null").collect()
    assert sum((r.verdict == "allow") == r.path.startswith("/fr/") for r in rows) > 0.95 * len(rows)


def test_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(40, 16))
    vectors = [(base[i % 40] + draw.normal(size=16) * 0.12).tolist() for i in range(600)] + [base[0].tolist()] * 30
    labels = [i % 40 % 3 for i in range(600)] + [0] * 30
    odd = [(None, 0), ([0.0] * 16, 0), ([float("nan")] * 16, 0), ([1.0] * 3, 0), ([None] + [1.0] * 15, 0), (vectors[0], None)]
    rows = [(i, v, label) for i, (v, label) in enumerate([*zip(vectors, labels), *odd])] + [(None, vectors[0], 0)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, copies int")
    settings = embedding_duplicates.VectorSettings(block=64)
    found = {r.vec_id: r for r in embedding_duplicates.near_duplicate_vectors(spark, table, settings).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    np.fill_diagonal(linked, False)
    roots = np.arange(len(vectors))
    for _ in range(50):
        roots = np.minimum(roots, np.where(linked, roots[None], len(roots)).min(1))
    assert [found[i].n_links for i in range(630)] == linked.sum(1).tolist()
    assert [found[i].component_id for i in range(630)] == roots.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(630, 636), None])
    assert embedding_duplicates.near_duplicate_vectors(spark, table.limit(0)).count() == 0


def test_a_damaged_payload_raises():
    page = {"page_id": 1, "url": "http://a.org/", "payload": b"hello", "digest": hashlib.sha256(b"hello").hexdigest(), "refers_to": None}
    record = archives._record(page, "2026-01-01T00:00:00Z")
    assert archives.parse_record(record)["payload"] == b"hello"
    with pytest.raises(ValueError):
        archives.parse_record(record.replace(b"hello", b"hullo"))
