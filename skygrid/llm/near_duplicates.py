"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct word shingles.  Each hash permutation
gives two values of a signature, the smallest and the largest hash of the set,
so a signature costs half the hash evaluations of plain MinHash.  Documents
that agree on a whole band of signature values are candidates, and candidates
are linked when the Jaccard similarity of their full sets reaches a threshold.

Documents with equal sets are represented by one of them.  Within a band bucket
a task never lists all pairs: it emits a spanning forest of the confirmed
links, which has the same connected components.  Buckets larger than a task
should hold are cut into blocks that share a few members; a second pass
compares what is then still apart with every block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.components import smallest_reachable
from skygrid.llm.storage import groups_of, read_table, stored
from skygrid.llm.words import WHITE_SPACE, mix, shingles, words_of
from skygrid.operators.components import connected_components


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``bands`` bands of ``rows`` values find a pair of similarity s with
    probability 1 - (1 - s**rows)**bands: 0.99993 at 0.8.  Similarity is in
    percent.  A task compares at most about ``block`` documents at once."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 5
    block: int = 512
    seed: int = 7


def _multipliers(s: NearDuplicateSettings) -> np.ndarray:
    draws = np.random.default_rng(s.seed).integers(0, 1 << 63, s.bands * s.rows // 2, dtype=np.uint64)
    return draws * np.uint64(2) + np.uint64(1)


def _shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text: first row, values sorted by document, and
    their bounds.  Fewer words than ``length`` make one shingle."""
    for words in words_of(texts, WHITE_SPACE):
        counts = words.counts()
        places = np.maximum(counts - length + 1, np.minimum(counts, 1))
        owner = np.repeat(np.arange(len(counts)), places)
        values = np.zeros(len(owner), dtype=np.uint64)
        firsts = np.concatenate([[0], np.cumsum(places)])
        full = counts >= length
        runs = shingles(words.hashes, length)
        at = np.arange(len(owner)) - firsts[owner] + words.bounds[owner]
        whole = full[owner]
        values[whole] = runs[at[whole]]
        for i in np.flatnonzero(~full & (counts > 0)):
            few = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            values[firsts[i]] = shingles(few, len(few))[0] ^ np.uint64(len(few))
        for a, b in zip(firsts[:-1], firsts[1:]):
            values[a:b].sort()
        new = np.ones(len(values), dtype=bool)
        new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        values, owner = values[new], owner[new]
        yield words.first, values, np.searchsorted(owner, np.arange(len(counts) + 1))


def _signatures(values: np.ndarray, bounds: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Smallest and largest value of each set under each permutation."""
    starts = bounds[:-1]
    out = np.empty((len(starts), 2 * len(multipliers)), dtype=np.uint64)
    for k, m in enumerate(multipliers):
        hashed = values * m
        out[:, 2 * k] = np.minimum.reduceat(hashed, starts)
        out[:, 2 * k + 1] = np.maximum.reduceat(hashed, starts)
    return out


def _sketcher(s: NearDuplicateSettings):
    multipliers = _multipliers(s)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in _shingle_sets(batch.column(1), s.shingle_words):
                n = len(bounds) - 1
                sizes = np.diff(bounds)
                held = np.flatnonzero(sizes)
                digests = np.zeros((n, 2), dtype=np.uint64)
                keys = np.zeros((len(held), s.bands), dtype=np.uint64)
                if len(held):
                    packed = np.append(bounds[:-1][held], len(values))
                    digests[held, 0] = np.add.reduceat(mix(values), packed[:-1])
                    digests[held, 1] = np.add.reduceat(mix(values ^ np.uint64(s.seed)), packed[:-1])
                    signature = _signatures(values, packed, multipliers).reshape(len(held), s.bands, s.rows)
                    for r in range(s.rows):
                        keys = mix(keys + signature[:, :, r] + np.arange(s.bands, dtype=np.uint64))
                offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, s.bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(digests[:, 0].view(np.int64)),
                        pa.array(digests[:, 1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands"],
                )

    return sketch


def _set_writer(length: int):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in _shingle_sets(batch.column(1), length):
                raw = values.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(bounds) - 1),
                        pa.array([raw[8 * a : 8 * b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                    ],
                    names=["id", "shingles"],
                )

    return sets


class _Overlaps:
    """Shared shingles of one set with all sets of a group, by inverted lists."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(x) for x in sets])
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        _, self.terms = np.unique(np.concatenate(sets), return_inverse=True)
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(self.terms, kind="stable")]
        self.lists = np.concatenate([[0], np.cumsum(np.bincount(self.terms))])

    def linked(self, i: int, percent: int) -> np.ndarray:
        terms = self.terms[self.bounds[i] : self.bounds[i + 1]]
        lengths = self.lists[terms + 1] - self.lists[terms]
        skip = np.repeat(self.lists[terms] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        shared = np.bincount(self.holders[skip + np.arange(len(skip))], minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= percent * (self.sizes + self.sizes[i] - shared))


def confirmed_links(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links of a group that have the same components as all of its links.

    ``known`` marks sets already known to be connected with each other.  All
    others are compared with the whole group.  Without it, one set and what it
    links to take that part.
    """
    if len(sets) == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(0, 1)] if 100 * shared >= percent * (len(sets[0]) + len(sets[1]) - shared) else []
    overlaps = _Overlaps(sets)
    found = []
    if known is None:
        known = np.zeros(len(sets), dtype=bool)
        near = overlaps.linked(0, percent)
        known[near] = True
        found = [(0, int(j)) for j in near if j]
    for i in np.flatnonzero(~known):
        found += [(int(i), int(j)) for j in overlaps.linked(i, percent) if j != i]
    return found


def _linker(percent: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ["bucket", "block", "other"]):
            if group.num_rows < 2:
                continue
            ids = group.column("id").to_numpy()
            sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group.column("shingles")]
            known = group.column("known").to_numpy()
            pairs = confirmed_links(sets, percent, known if known.any() else None)
            if pairs:
                roots = smallest_reachable(*np.array(pairs).T, len(ids))
                linked = np.flatnonzero(roots != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], names=["a", "b"])

    return link


def _links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links within each (bucket, block, other) group."""
    keys = ["bucket", "block", "other"]
    rows = rows.select(*keys, "id", "known").join(sets, "id")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_linker(percent), "a long, b long")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Finds groups of near-duplicate documents.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest doc_id reachable over links, its own
    included) and ``kept`` (true for that smallest one).

    Null texts and texts without words have an empty set and link with nothing.
    Rows that repeat a doc_id are one document for linking and are all returned.
    A null doc_id gets a null component_id and is kept.
    """
    s = settings
    schema = "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>"
    sketches = stored(spark, docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketcher(s), schema), "sketches")
    digest = ["digest_a", "digest_b"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(
        spark, filled.groupBy(*digest).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "classes"
    )

    members = filled.join(classes.select(*digest, F.col("id").alias("doc_id")), [*digest, "doc_id"], "left_semi")
    # rows that repeat a doc_id would cancel out in a bucket's content
    members = stored(spark, members.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket")).distinct(), "bands")
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("content")
    )
    alike = buckets.where("size > 1").groupBy("size", "first", "content")
    buckets = alike.agg(F.min("bucket").alias("bucket"))
    buckets = stored(spark, buckets.select("bucket", "size"), "buckets")
    members = stored(spark, members.join(buckets, "bucket"), "members")

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    wanted = members.select("id").distinct()
    sets = stored(
        spark,
        texts.join(wanted.hint("shuffle_hash"), "id", "left_semi").mapInArrow(
            _set_writer(s.shingle_words), "id long, shingles binary"
        ),
        "shingles",
    )

    blocks = F.ceil(F.col("size") / s.block)
    own = F.array(F.pmod(F.xxhash64("id"), blocks))
    shared = F.pmod(F.xxhash64("id", "bucket"), F.col("size")) < 16
    rows = members.withColumn("blocks", F.when((blocks > 1) & shared, F.sequence(F.lit(0), blocks - 1)).otherwise(own))
    rows = rows.select("bucket", "id", F.explode("blocks").alias("block"), F.lit(0).alias("other"), F.lit(False).alias("known"))
    links = stored(spark, _links(rows, sets, s.percent), "block-links")

    large = members.where(F.col("size") > s.block)
    if not large.isEmpty():
        rest = _apart(spark, large, connected_components(links), s.block)
        links = links.unionAll(stored(spark, _links(rest, sets, s.percent), "rest-links"))

    same = filled.join(classes.where("copies > 1"), digest).where("doc_id <> id")
    same = same.select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    components = connected_components(links.unionAll(same))
    out = sketches.select("doc_id", "n_shingles").join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def _apart(spark: SparkSession, large: DataFrame, components: DataFrame, block: int) -> DataFrame:
    """Groups that compare members outside a bucket's main component with all of its blocks."""
    labelled = large.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    labelled = stored(spark, labelled, "labelled")
    parts = labelled.groupBy("bucket", "component").agg(F.count("*").alias("part"))
    main = parts.groupBy("bucket").agg(
        F.max(F.struct("part", "component")).alias("main"), F.sum("part").alias("size")
    )
    main = stored(spark, main.where("size > main.part").select(
        "bucket", F.col("main.component").alias("main"),
        F.ceil((F.col("size") - F.col("main.part")) / block).alias("others"),
    ), "main-components")
    rows = labelled.join(main, "bucket")
    blocks = F.ceil(F.col("size") / block)
    known = F.col("component") == F.col("main")
    place = F.xxhash64("id")
    inner = rows.select("bucket", "id", known.alias("known"), F.pmod(place, blocks).alias("block"),
                        F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("other"))
    outer = rows.where(~known).select("bucket", "id", known.alias("known"),
                                      F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"),
                                      F.pmod(place, F.col("others")).alias("other"))
    return inner.unionAll(outer)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: 4-word shingles, similarity 0.8."""
    return near_duplicates(spark, read_table(spark, folder, "documents"), NearDuplicateSettings(shingle_words=4))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keeps one document of each near-duplicate group, with all of its columns.

    Of equal rows one stays, and rows without a doc_id all stay.  Rows that share a doc_id but
    not their text are documents of their own.
    """
    columns, text = docs.columns, F.xxhash64(F.coalesce("text", F.lit("")))
    shared = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("a"), F.max(text).alias("b"))
    shared = stored(spark, shared.where("a <> b").select("doc_id", F.lit(True).alias("_shared")), "shared-ids")
    docs = docs.withColumn("_own_id", F.col("doc_id"))
    if not shared.isEmpty():
        own = F.when(F.col("_shared"), F.xxhash64("doc_id", text)).otherwise(F.col("doc_id"))
        docs = docs.join(shared, "doc_id", "left").withColumn("_own_id", own).drop("_shared")
    return _one_of_each_group(spark, docs, settings).select(columns)


def _one_of_each_group(spark: SparkSession, docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """The same for documents that ``_own_id`` tells apart."""
    known = docs.select(F.col("_own_id").alias("doc_id"), "text")
    groups = stored(spark, near_duplicates(spark, known, settings), "duplicate-groups")
    groups = groups.withColumnRenamed("doc_id", "_own_id")
    ids = groups.where("_own_id is not null").groupBy("_own_id").agg(F.first("kept").alias("kept"), F.count("*").alias("rows"))
    apart = stored(spark, ids.where("not kept or rows > 1"), "repeated-ids")
    single = docs.join(apart.select("_own_id"), "_own_id", "left_anti")
    repeated = apart.where("kept").select("_own_id")
    if not repeated.isEmpty():
        single = single.unionByName(docs.join(repeated, "_own_id", "left_semi").dropDuplicates(["_own_id"]))
    return single
