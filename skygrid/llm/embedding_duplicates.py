"""Near-duplicate vectors by product quantisation.

Vectors of one label are linked when their cosine reaches a threshold.  Coarse
centroids split them into inverted lists, and the rest after subtracting the
centroid is kept as one code per subspace.  A vector is looked up in every list
whose border is near enough for a partner to lie behind it.  Distances to the
coded vectors come from one small table per subspace; what may be near enough,
given each vector's own coding error, is checked by its exact cosine.

The codes lose no link.  A list is passed over when its border is more than
``deviations`` standard deviations away, counting how far a partner in a random
direction gets towards it; at 3, at most one link in 700 can be missed.

Neighbouring lists form shards, so that a vector travels once to each shard and
not once to each list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.components import smallest_reachable
from skygrid.llm.storage import groups_of, read_table, stored
from skygrid.operators.components import connected_components


@dataclass(frozen=True)
class VectorSettings:
    """``sample_rows`` bounds the vectors that centroids and codes are fitted on;
    every vector is indexed.  ``deviations`` sets how many lists are searched.
    A task compares at most about ``block`` by ``block`` vectors at once."""

    cosine: float = 0.93
    sample_rows: int = 20_000
    subspaces: int = 8
    codes: int = 64
    deviations: float = 3.0
    block: int = 4096
    seed: int = 5


def _nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((centers**2).sum(1) - 2 * points @ centers.T).argmin(1)


def _cluster(points: np.ndarray, k: int, random: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Centers of ``k`` clusters by Lloyd's algorithm."""
    centers = points[random.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(points, centers)
        sizes = np.bincount(own, minlength=len(centers))
        sums = np.stack([np.bincount(own, column, len(centers)) for column in points.T], axis=1)
        centers[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centers


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class VectorIndex:
    """Coarse centroids and the codes of each subspace.

    ``radii`` (of each list) and ``shards`` (that each list belongs to) are set
    once all vectors are in their lists.
    """

    radii: np.ndarray
    shards: np.ndarray

    def __init__(self, sample: np.ndarray, lists: int, s: VectorSettings):
        random = np.random.default_rng(s.seed)
        self.centers = _cluster(sample, lists, random)
        self.apart = np.stack([np.linalg.norm(self.centers - c, axis=1) for c in self.centers])
        rest = sample - self.centers[_nearest(sample, self.centers)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(s.subspaces, sample.shape[1]))
        self.books = [_cluster(rest[:, part], s.codes, random) for part in self.parts]
        #: largest distance between linked unit vectors, with room for rounding
        self.reach = float(np.sqrt(2 - 2 * s.cosine)) + 1e-6
        self.margin = self.reach * min(1.0, s.deviations / np.sqrt(sample.shape[1]))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """List, distance to its centroid, codes, and distance to what the codes stand for."""
        own = _nearest(vectors, self.centers)
        rest = vectors - self.centers[own]
        codes = np.stack([_nearest(rest[:, p], book) for p, book in zip(self.parts, self.books)], axis=1).astype(np.uint8)
        errors = sum(((rest[:, p] - book[codes[:, i]]) ** 2).sum(1) for i, (p, book) in enumerate(zip(self.parts, self.books)))
        return own, np.linalg.norm(rest, axis=1), codes, np.sqrt(errors)

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Which lists (columns) each vector (row) is looked up in."""
        squares = np.maximum(1 + (self.centers**2).sum(1) - 2 * vectors @ self.centers.T, 0)
        own = squares.argmin(1)
        nearest = squares[np.arange(len(vectors)), own]
        behind = squares - nearest[:, None] <= 2 * self.margin * self.apart[own] + 1e-9
        return behind & (np.sqrt(squares) <= self.radii + self.reach)

    def decode(self, cells: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """What the codes stand for."""
        out = self.centers[cells]
        for i, (part, book) in enumerate(zip(self.parts, self.books)):
            out[:, part] += book[codes[:, i]]
        return out


def _indexer(index):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells, away, codes, errors = index.value.encode(_vectors(batch.column("embedding")))
                columns = [cells.astype(np.int32), away, pa.array([c.tobytes() for c in codes], pa.binary()), errors]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *map(pa.array, columns)], names=[*batch.schema.names, "cell", "away", "codes", "error"]
                )

    return encode


def _router(index):
    """Sends each coded vector to the shard of its list, and as a query (with a
    null ``cell``) to every shard with a list that it is looked up in."""

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = index.value.shards
        order = np.argsort(shards, kind="stable")
        starts = np.searchsorted(shards[order], np.arange(shards.max() + 1))
        for batch in batches:
            if not batch.num_rows:
                continue
            own = shards[batch.column("cell").to_numpy()].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own)], names=[*batch.schema.names, "shard"])
            probes = index.value.probes(_vectors(batch.column("embedding")))
            rows, visited = np.nonzero(np.logical_or.reduceat(probes[:, order], starts, axis=1))
            queries = batch.take(pa.array(rows))
            columns = [
                pa.nulls(len(rows), field.type) if field.name in ("cell", "codes", "error") else column
                for field, column in zip(queries.schema, queries.columns)
            ]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(visited.astype(np.int32))], names=[*batch.schema.names, "shard"])

    return route


def _linked(index: VectorIndex, asked: np.ndarray, members: pa.Table, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of queries and of members, sorted by list, whose cosine reaches the threshold."""
    near, cells = _vectors(members.column("embedding")), members.column("cell").to_numpy()
    codes = np.stack([np.frombuffer(c.as_buffer(), dtype=np.uint8) for c in members.column("codes")])
    allowed = members.column("error").to_numpy() + index.reach
    squares = (index.decode(cells, codes) ** 2).sum(1)
    probes = index.probes(asked)
    tables = [asked[:, part] @ book.T for part, book in zip(index.parts, index.books)]
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    for a, b in zip(starts, np.append(starts[1:], len(cells))):
        looking = np.flatnonzero(probes[:, cells[a]])
        size = max(1, 65_536 // (b - a))
        for k in range(0, len(looking), size):
            rows = looking[k : k + size]
            products = np.repeat((asked[rows] @ index.centers[cells[a]])[:, None], b - a, axis=1)
            for i, table in enumerate(tables):
                products += table[rows][:, codes[a:b, i]]
            distances = np.sqrt(np.maximum(1 + squares[a:b] - 2 * products, 0))
            q, m = np.nonzero(distances <= allowed[a:b])
            q, m = rows[q], a + m
            exact = np.einsum("ij,ij->i", asked[q], near[m]) >= cosine
            yield q[exact], m[exact]


def _comparer(index, cosine: float):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ["label", "shard", "block", "other"]):
            listed = group.column("cell").is_valid()
            members, queries = group.filter(listed).sort_by("cell"), group.filter(pc.invert(listed))
            if not members.num_rows or not queries.num_rows:
                continue
            ids, weights = members.column("vec_id").to_numpy(), members.column("copies").to_numpy()
            own = queries.column("vec_id").to_numpy()
            nodes, at = np.unique(np.concatenate([own, ids]), return_inverse=True)
            links, roots = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
            for q, m in _linked(index.value, _vectors(queries.column("embedding")), members, cosine):
                a, b = at[q], at[len(own) + m]
                other = a != b
                if other.any():
                    a, b = a[other], b[other]
                    links += np.bincount(a, weights[m[other]], len(nodes)).astype(np.int64)
                    every = np.arange(len(nodes))
                    roots = smallest_reachable(np.concatenate([a, every]), np.concatenate([b, roots]), len(nodes))
            used = np.flatnonzero((links > 0) | (roots != np.arange(len(nodes))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[used]), pa.array(links[used]), pa.array(nodes[roots[used]])], names=["vec_id", "links", "root"]
            )

    return compare


def near_duplicate_vectors(spark: SparkSession, table: DataFrame, settings: VectorSettings = VectorSettings()) -> DataFrame:
    """Links vectors of equal label whose cosine reaches ``settings.cosine``.

    ``table`` needs ``vec_id``, ``embedding`` (array of numbers) and ``label``;
    other columns are ignored.  Returns for every row ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest vec_id
    reachable, its own included) and ``kept`` (true for that smallest one).

    A vector links with nothing when its label is null, or it is null, zero, of
    another length than most, or holds a null or non-finite number.  Rows that
    repeat a vec_id are one vector, the smallest of their (label, embedding).  A
    null vec_id links with nothing and is kept.
    """
    s = settings
    kind = "array<float>" if table.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = table.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast(kind))
    length = rows.select(F.mode(F.size("embedding"))).first()[0] or 0
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    sound = sound & F.exists("embedding", lambda x: x != 0) & (F.size("embedding") == length)
    usable = rows.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
    usable = usable.select("vec_id", "v.*").where(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    usable = stored(spark, usable, "vectors")
    same = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = stored(spark, same, "distinct-vectors")
    n = distinct.count()
    links = spark.createDataFrame([], "vec_id long, links long, root long")
    if n:
        links = stored(spark, _links(spark, distinct, n, s), "vector-links")

    classes = distinct.where("copies > 1").select("label", "embedding", F.col("vec_id").alias("first"), "copies")
    copies = usable.join(classes, ["label", "embedding"]).select("vec_id", "first", "copies")
    copies = stored(spark, copies, "copies")
    edges = links.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))
    components = connected_components(edges.unionAll(copies.select(F.col("vec_id").alias("a"), F.col("first").alias("b"))))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    out = rows.select("vec_id").join(copies, "vec_id", "left")
    out = out.join(counts.withColumnRenamed("vec_id", "of"), F.coalesce("first", "vec_id") == F.col("of"), "left")
    out = out.join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _links(spark: SparkSession, distinct: DataFrame, n: int, s: VectorSettings) -> DataFrame:
    """Number of links of each distinct vector, and links with the same components as all of them."""
    share = min(1.0, s.sample_rows / n)
    drawn = distinct.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    sample = drawn.select("embedding").toArrow().column("embedding")
    if not len(sample):
        sample = distinct.select("embedding").limit(1).toArrow().column("embedding")
    lists = int(np.clip(np.sqrt(n), 1, 4096))
    index = VectorIndex(_vectors(sample), lists, s)
    columns = f"label long, embedding {distinct.schema['embedding'].dataType.simpleString()}, vec_id long, copies long"
    columns += ", cell int, away double, codes binary, error double"
    coded = stored(spark, distinct.mapInArrow(_indexer(spark.sparkContext.broadcast(index)), columns), "coded-vectors")

    index.radii, sizes = np.full(len(index.centers), -np.inf), np.zeros(len(index.centers))
    for row in coded.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect():
        index.radii[row["cell"]], sizes[row["cell"]] = row["radius"], row["n"]
    # a shard of the largest label holds about a block of vectors
    largest = coded.groupBy("label").count().agg(F.max("count")).first()[0]
    index.shards = np.unique(((np.cumsum(sizes) - sizes) * largest / n / s.block).astype(np.int64), return_inverse=True)[1]

    routed = coded.mapInArrow(_router(spark.sparkContext.broadcast(index)), columns + ", shard int")
    listed = F.col("cell").isNotNull()
    groups = routed.groupBy("label", "shard").agg(
        F.ceil(F.count("cell") / s.block).alias("blocks"), F.ceil(F.count_if(~listed) / s.block).alias("others")
    )
    groups = stored(spark, groups.where("blocks > 0 and others > 0"), "shard-sizes")

    def numbers(count: str, fixed: Column) -> Column:
        """The row's own number below ``count``, or all of them."""
        own = F.array(F.pmod(F.xxhash64("vec_id"), count))
        return F.explode(F.when(fixed, own).otherwise(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)))

    keys = ["label", "shard", "block", "other"]
    rows = routed.drop("away").join(groups, ["label", "shard"])
    rows = rows.withColumn("block", numbers("blocks", listed)).withColumn("other", numbers("others", ~listed))
    rows = rows.drop("blocks", "others").repartition(*keys).sortWithinPartitions(*keys)
    return rows.mapInArrow(_comparer(spark.sparkContext.broadcast(index), s.cosine), "vec_id long, links long, root long")


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table at cosine 0.93."""
    return near_duplicate_vectors(spark, read_table(spark, folder, "embeddings"))
