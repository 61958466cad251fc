"""A stored grid index of a point catalogue, and the queries it answers.

Layout under the index path::

    data/root=<id>/cell_id=<id>/part-*.parquet   rows of each cell, all columns
    meta/v=<version>/                          one row: N, coordinate and
                                               tie-break columns, row schema,
                                               live data roots, frozen cuts, and
                                               the first live root of rewritten cells
    manifest/v=<version>/                      one bounding box per non-empty cell

A build writes the cells, then the meta row, then the manifest; the manifest
is the commit point.  Readers take the newest version whose manifest finished,
so an interrupted build or append is invisible, and nothing is ever deleted:
a resumed build writes a fresh data root, and an append adds a new root and a
new version.  Boxes are computed from the stored rows, not from cut values, so
they are tight and a rectangle query that checks boxes with edges included
never misses a row.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skygrid.functions.geometry import boxes_meet, in_rect, valid_position
from skygrid.operators.partition import Grid, grid_partition, route_by_starts
from skygrid.operators.rank import ROW_POS, with_row_position
from skygrid.schemas import MANIFEST_COLUMNS, MANIFEST_SCHEMA
from skygrid.session import is_committed, list_children, matching_paths, path_exists, stored

# Rows per stored file; large cells are spread over several files.
ROWS_PER_FILE = 2_000_000

META_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("n_parts", T.IntegerType()),
    T.StructField("decl_col", T.StringType()),
    T.StructField("ra_col", T.StringType()),
    T.StructField("tie_cols", T.ArrayType(T.StringType())),
    T.StructField("row_schema", T.StringType()),
    T.StructField("roots", T.ArrayType(T.StringType())),
    T.StructField("cuts", T.ArrayType(T.StructType([
        T.StructField("cell_id", T.LongType()),
        T.StructField("band", T.LongType()),
        T.StructField("band_start", T.DoubleType()),
        T.StructField("cell_start", T.DoubleType()),
    ]))),
    T.StructField("stream_batches", T.MapType(T.StringType(), T.LongType())),
    T.StructField("first_roots", T.MapType(T.LongType(), T.IntegerType())),
])


@dataclass
class GridIndex:
    """An opened index version: its metadata and where its rows live."""

    spark: SparkSession
    path: str
    version: int
    n_parts: int
    decl: str
    ra: str
    tie_cols: list[str]
    row_schema: T.StructType
    roots: list[str]
    cuts: list[tuple[int, int, float, float]]
    stream_batches: dict[str, int] = field(default_factory=dict)
    # Place in ``roots`` from which a rewritten cell is read; older roots hold what it replaced.
    first_roots: dict[int, int] = field(default_factory=dict)
    _manifest_rows: list | None = field(default=None, repr=False, compare=False)

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(self.row_schema.fields + [T.StructField("cell_id", T.LongType())])

    def manifest(self) -> DataFrame:
        """The cell boxes of this version: cell_id, bounds, n_rows.

        A committed version never changes, so its rows (at most N^2) are read
        once and then served from the driver.
        """
        if self._manifest_rows is None:
            stored = (self.spark.read.schema(MANIFEST_SCHEMA)
                      .parquet(_version_path(self.path, "manifest", self.version)))
            self._manifest_rows = stored.collect()
        return self.spark.createDataFrame(self._manifest_rows, MANIFEST_SCHEMA)

    def cut_table(self) -> DataFrame:
        """Frozen cut points: where each band and each cell of a band begins."""
        schema = "cell_id bigint, band bigint, band_start double, cell_start double"
        return self.spark.createDataFrame(self.cuts, schema)

    def stored_rows(self, cell_ids: Sequence[int] | None = None) -> DataFrame:
        """Rows of the chosen cells (all when None) with their ``cell_id``.

        Only the chosen cells' folders are listed and read, so the cost follows
        the number of candidates, not N^2; the id list is also kept as a
        partition filter.  However many appends there were, this is one scan.
        """
        names = ["cell_id=*"] if cell_ids is None else [f"cell_id={int(c)}" for c in cell_ids]
        order = {root.rsplit("/", 1)[-1]: k for k, root in enumerate(self.roots)}
        paths = []
        for path in matching_paths(self.spark, f"{self.path.rstrip('/')}/data", list(order), names):
            root, cell = path.rstrip("/").split("/")[-2:]
            if order[root] >= self.first_roots.get(int(cell.split("=")[1]), 0):
                paths.append(path)
        if not paths:
            return self.spark.createDataFrame([], self.stored_schema)
        reader = self.spark.read.schema(self.stored_schema).option("basePath", f"{self.path.rstrip('/')}/data")
        rows = reader.parquet(*paths).select(*self.stored_schema.names)
        return rows if cell_ids is None else rows.where(F.col("cell_id").isin([int(c) for c in cell_ids]))

    def candidate_cells(self, min_decl, max_decl, min_ra, max_ra) -> list[int]:
        """Ids of the cells whose box meets the rectangle, edges included.

        Only manifest rows (at most N^2) reach the driver."""
        m = self.manifest()
        box = (F.col("min_decl"), F.col("max_decl"), F.col("min_ra"), F.col("max_ra"))
        hit = m.where(boxes_meet(box, (min_decl, max_decl, min_ra, max_ra)))
        return sorted(int(r[0]) for r in hit.select("cell_id").collect())

    def zone_query(self, min_decl, max_decl, min_ra, max_ra) -> DataFrame:
        """Rows inside a rectangle, edges included, with the catalogue's schema.

        Reads the manifest, then only the candidate cells; within them the
        rectangle is pushed to the Parquet reader as well.
        """
        cells = self.candidate_cells(min_decl, max_decl, min_ra, max_ra)
        rows = self.stored_rows(cells)
        hit = rows.where(in_rect(self.decl, self.ra, min_decl, max_decl, min_ra, max_ra))
        return hit.select(*[f.name for f in self.row_schema.fields])

    def route(self, df: DataFrame, out: str = "cell_id") -> DataFrame:
        """Sends rows to cells by the frozen cut points (see :func:`route_by_cuts`)."""
        return route_by_cuts(df, self.cuts, self.decl, self.ra, out)


def route_by_cuts(df: DataFrame, cuts: Sequence[tuple[int, int, float, float]], decl: str, ra: str,
                  out: str = "cell_id") -> DataFrame:
    """Routes rows to grid cells by frozen cut points, without moving them.

    ``cuts`` are (cell_id, band, band_start, cell_start) of the non-empty
    cells.  A row goes to the highest band whose start is <= its decl (band 0
    when none), then to the highest non-empty cell of that band whose start is
    <= its ra (the band's first cell when none), so an empty cell never
    receives rows.  Two narrow binary searches against literal start lists.
    """
    bands = sorted({(band, start) for _, band, start, _ in cuts}, key=lambda x: (x[1], x[0]))
    band_starts = {None: [(band, start) for band, start in bands]}
    cells: dict[int, list] = {}
    for cell, band, _, start in sorted(cuts, key=lambda c: (c[3], c[0])):
        cells.setdefault(band, []).append((cell, start))
    routed = route_by_starts(df, band_starts, decl, None, "_route_band")
    routed = route_by_starts(routed, cells, ra, "_route_band", out)
    return routed.drop("_route_band")


def _version_path(path: str, kind: str, version: int) -> str:
    return f"{path.rstrip('/')}/{kind}/v={version:08d}"


def new_root(path: str) -> str:
    """A fresh folder for cells under an index path."""
    return f"{path.rstrip('/')}/data/root={uuid.uuid4().hex}"


def _versions(spark: SparkSession, path: str, kind: str) -> list[int]:
    out = []
    for name in list_children(spark, f"{path.rstrip('/')}/{kind}"):
        if name.startswith("v="):
            out.append(int(name[2:]))
    return sorted(out)


def committed_version(spark: SparkSession, path: str) -> int | None:
    """Newest version whose manifest write finished, or None."""
    for v in reversed(_versions(spark, path, "manifest")):
        if is_committed(spark, _version_path(path, "manifest", v)):
            return v
    return None


def open_index(spark: SparkSession, path: str) -> GridIndex:
    """Opens the newest committed version of the index at ``path``."""
    version = committed_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished index at {path}")
    meta = spark.read.schema(META_SCHEMA).parquet(_version_path(path, "meta", version)).collect()[0]
    return GridIndex(
        spark, path, version, meta["n_parts"], meta["decl_col"], meta["ra_col"],
        list(meta["tie_cols"]), T.StructType.fromJson(json.loads(meta["row_schema"])),
        list(meta["roots"]),
        [(c["cell_id"], c["band"], c["band_start"], c["cell_start"]) for c in meta["cuts"]],
        dict(meta["stream_batches"] or {}), dict(meta["first_roots"] or {}),
    )


def _files_per_cell(max_cell_rows: int, rows_per_file: int) -> int:
    return max(1, math.ceil(max_cell_rows / rows_per_file))


def write_cells(df: DataFrame, root: str, decl: str, tie_cols: Sequence[str], max_cell_rows: int,
                total_rows: int, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Stores rows that carry ``cell_id``, one folder per cell.

    Rows are shuffled once, hashed on the cell and on a hash of content and
    row position that spreads a large cell over ``ceil(cell rows /
    rows_per_file)`` tasks, even when it holds many identical copies.  The
    number of tasks follows ``total_rows``, at about half a file's rows each.
    Inside a file rows are sorted by decl so Parquet row-group statistics prune
    declination ranges.  ``maxRecordsPerFile`` bounds every file.
    """
    files = _files_per_cell(max_cell_rows, rows_per_file)
    # The row position joins the hash so that identical copies spread too; it
    # is deterministic for a deterministic input, so a retried task reproduces it.
    position = F.monotonically_increasing_id()
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in [decl, *tie_cols]], position), F.lit(files))
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(2 * total_rows / rows_per_file))
    (df.repartition(tasks, F.col("cell_id"), salt)
       .sortWithinPartitions("cell_id", decl)
       .write.option("maxRecordsPerFile", rows_per_file)
       .partitionBy("cell_id").mode("errorifexists").parquet(root))


def cell_bounds(rows: DataFrame, decl: str, ra: str) -> DataFrame:
    """The tight box and row count of every cell, from the rows themselves."""
    return rows.groupBy("cell_id").agg(
        F.min(decl).alias("min_decl"), F.max(decl).alias("max_decl"),
        F.min(ra).alias("min_ra"), F.max(ra).alias("max_ra"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(F.col("cell_id").cast("long"), "min_decl", "max_decl", "min_ra", "max_ra",
             F.col("n_rows").cast("long"))


def _commit(spark: SparkSession, path: str, version: int, meta_row: dict, manifest: DataFrame) -> None:
    spark.createDataFrame([meta_row], META_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        _version_path(path, "meta", version))
    manifest.select(*MANIFEST_COLUMNS).coalesce(1).write.mode("errorifexists").parquet(
        _version_path(path, "manifest", version))


def _next_version(spark: SparkSession, path: str) -> int:
    seen = _versions(spark, path, "manifest") + _versions(spark, path, "meta")
    return (max(seen) + 1) if seen else 1


def _build(df: DataFrame, path: str, n_parts: int, decl: str, ra: str, tie_cols: Sequence[str],
           unique: bool, rows_per_file: int, ties: Sequence[str] = (),
           stream_batches: dict[str, int] | None = None) -> GridIndex:
    spark = df.sparkSession
    row_schema = df.schema
    valid = df.where(valid_position(ra, decl))
    source = valid if unique else with_row_position(valid)
    celled, grid = grid_partition(source, decl, ra, list(ties or tie_cols), n_parts, unique=unique)
    root = new_root(path)
    max_cell = max(grid.cell_sizes().values(), default=0)
    write_cells(celled.drop("band", ROW_POS), root, decl, tie_cols, max_cell, grid.total, rows_per_file)
    index = GridIndex(spark, path, 0, n_parts, decl, ra, list(tie_cols), row_schema, [root],
                      _cut_list(grid), dict(stream_batches or {}))
    manifest = cell_bounds(index.stored_rows(), decl, ra)
    version = _next_version(spark, path)
    _commit(spark, path, version, _meta_row(index, version), manifest)
    return open_index(spark, path)


def _cut_list(grid: Grid) -> list[tuple[int, int, float, float]]:
    return [(int(c), int(b), float(bs), float(cs)) for c, b, bs, cs in grid.cut_rows()]


def _meta_row(index: GridIndex, version: int) -> dict:
    return {
        "version": version, "n_parts": index.n_parts, "decl_col": index.decl, "ra_col": index.ra,
        "tie_cols": list(index.tie_cols), "row_schema": json.dumps(index.row_schema.jsonValue()),
        "roots": list(index.roots),
        "cuts": [{"cell_id": c, "band": b, "band_start": bs, "cell_start": cs}
                 for c, b, bs, cs in index.cuts],
        "stream_batches": dict(index.stream_batches), "first_roots": dict(index.first_roots),
    }


def build_index(df: DataFrame, path: str, n_parts: int = 10, decl: str = "decl", ra: str = "ra",
                tie_cols: Sequence[str] = (), unique: bool = False,
                rows_per_file: int = ROWS_PER_FILE) -> GridIndex:
    """Builds an N x N grid index of ``df`` at ``path``.

    Rows with a null or NaN coordinate are set aside.  ``tie_cols`` order rows
    with equal coordinates; pass ``unique=True`` when (coordinate, *tie_cols)
    identifies a row, otherwise the input must be a deterministic scan.  Fails
    with ``FileExistsError`` before writing anything when ``path`` exists.
    """
    spark = df.sparkSession
    if n_parts < 1:
        raise ValueError("the number of parts must be at least 1")
    if path_exists(spark, path):
        raise FileExistsError(f"index path already exists: {path}")
    return _build(df, path, n_parts, decl, ra, tie_cols, unique, rows_per_file)


def resume_index_build(df: DataFrame, path: str, n_parts: int = 10, decl: str = "decl", ra: str = "ra",
                       tie_cols: Sequence[str] = (), unique: bool = False,
                       rows_per_file: int = ROWS_PER_FILE) -> GridIndex:
    """Finishes an index whose build stopped before its manifest was written.

    The unfinished attempt's files are left untouched and unreferenced; the
    rows are written again to a fresh data root, so no cell holds partial or
    doubled rows, and the manifest is written last.  Refuses an index that
    already has a finished manifest.
    """
    spark = df.sparkSession
    if committed_version(spark, path) is not None:
        raise FileExistsError(f"index at {path} is already complete")
    return _build(df, path, n_parts, decl, ra, tie_cols, unique, rows_per_file)


def append_to_index(index: GridIndex, new_rows: DataFrame, rows_per_file: int = ROWS_PER_FILE,
                    stream_batch: int | None = None, stream: str = "") -> GridIndex:
    """Adds rows to an index without moving its cut points.

    New rows with a usable position are routed by the frozen cuts, stored under
    a new data root, and a new manifest version widens the boxes and adds the
    counts.  Old cells are not rewritten or re-read.  A streaming caller passes
    its micro-batch id and the stream's own id; the version records the last
    batch of each stream, so replaying a batch that was already committed
    changes nothing, and another stream's batches are its own.
    """
    if stream_batch is not None and stream_batch <= index.stream_batches.get(stream, -1):
        return index
    spark = index.spark
    cols = [f.name for f in index.row_schema.fields]
    fresh = new_rows.select(*cols).where(valid_position(index.ra, index.decl))
    routed = index.route(fresh)
    root = new_root(index.path)
    cells = routed.groupBy("cell_id").count()
    largest, total = (n or 0 for n in cells.agg(F.max("count"), F.sum("count")).first())
    write_cells(routed, root, index.decl, index.tie_cols, largest, total, rows_per_file)
    added = cell_bounds(spark.read.schema(index.stored_schema).parquet(root), index.decl, index.ra)
    merged = merge_bounds(index.manifest(), added)
    version = _next_version(spark, index.path)
    grown = GridIndex(spark, index.path, version, index.n_parts, index.decl, index.ra, index.tie_cols,
                      index.row_schema, index.roots + [root], index.cuts,
                      index.stream_batches | ({} if stream_batch is None else {stream: stream_batch}), index.first_roots)
    _commit(spark, index.path, version, _meta_row(grown, version), merged)
    return open_index(spark, index.path)


def merge_bounds(old: DataFrame, added: DataFrame) -> DataFrame:
    """Combines two manifests cell by cell: union of boxes, sum of counts."""
    return old.unionByName(added).groupBy("cell_id").agg(
        F.min("min_decl").alias("min_decl"), F.max("max_decl").alias("max_decl"),
        F.min("min_ra").alias("min_ra"), F.max("max_ra").alias("max_ra"),
        F.sum("n_rows").cast("long").alias("n_rows"),
    )


def rewrite_cells(index: GridIndex, rows: DataFrame, cell_ids: Sequence[int],
                  rows_per_file: int = ROWS_PER_FILE) -> GridIndex:
    """Replaces the whole content of some cells by ``rows``, which carry ``cell_id``.

    The rows go to a new data root, and the new version reads these cells from there on.
    Other cells and all cut points stay as they are.  Readers see the old version until the
    new manifest is written, and an attempt that stops before that changes nothing.
    """
    spark, cells = index.spark, [int(c) for c in cell_ids]
    mine = F.col("cell_id").isin(cells)
    largest, total = (n or 0 for n in index.manifest().where(mine).agg(F.max("n_rows"), F.sum("n_rows")).first())
    root = new_root(index.path)
    write_cells(rows, root, index.decl, index.tie_cols, largest, total, rows_per_file)
    fresh = cell_bounds(spark.read.schema(index.stored_schema).parquet(root), index.decl, index.ra)
    version = _next_version(spark, index.path)
    changed = replace(index, version=version, roots=index.roots + [root], _manifest_rows=None,
                      first_roots=index.first_roots | {c: len(index.roots) for c in cells})
    _commit(spark, index.path, version, _meta_row(changed, version), index.manifest().where(~mine).unionByName(fresh))
    return open_index(spark, index.path)


def keep_latest_versions(index: GridIndex, key: str, version: str) -> GridIndex:
    """Removes rows whose ``key`` has a row with a greater ``version`` in any cell.

    Only cells that hold such rows are rewritten.  Returns the index unchanged when there are none.
    """
    slim = index.stored_rows().select(key, version, "cell_id")
    several = slim.groupBy(key).agg(F.min(version).alias("_oldest"), F.max(version).alias("_latest"))
    several = stored(several.where("_oldest < _latest").select(key, "_latest"), "several-versions")
    outdated = slim.join(several, key).where(F.col(version) < F.col("_latest"))
    cells = [r["cell_id"] for r in outdated.select("cell_id").distinct().collect()]
    if not cells:
        return index
    rows = index.stored_rows(cells).join(several, key, "left")
    kept = rows.where(F.col("_latest").isNull() | (F.col(version) >= F.col("_latest"))).drop("_latest")
    return rewrite_cells(index, kept.select(*index.stored_schema.names), cells)


def compact_cells(index: GridIndex, cell_ids: Sequence[int] | None = None) -> GridIndex:
    """Rewrites cells (all by default) that appends left in many small files; answers stay the same."""
    cells = [r["cell_id"] for r in index.manifest().select("cell_id").collect()] if cell_ids is None else list(cell_ids)
    return rewrite_cells(index, index.stored_rows(cells), cells) if cells else index


def rebalance(index: GridIndex, rows_per_file: int = ROWS_PER_FILE) -> GridIndex:
    """Recuts an index from its own rows, so that its cells hold near-equal shares again.

    Rows with equal coordinates are ordered by the index's tie-break columns, then by the
    other coordinate.  The new version has cut points of its own, by which later
    appends are routed; the old version stays readable until it is complete.
    """
    rows = index.stored_rows().drop("cell_id")
    return _build(rows, index.path, index.n_parts, index.decl, index.ra, index.tie_cols, False, rows_per_file,
                  ties=[*index.tie_cols, index.ra, index.decl], stream_batches=index.stream_batches)


def export_rows(df: DataFrame, out: str) -> None:
    """Writes rows as headerless, unquoted comma-separated text with ``NULL``
    for missing values.  An empty result still creates the folder."""
    (df.write.mode("errorifexists").option("header", False).option("nullValue", "NULL")
       .option("quote", "").option("escape", "").csv(out))


def validate(index: GridIndex) -> DataFrame:
    """Checks stored rows against the manifest, one verdict per cell.

    Per cell: the manifest count, the rows found in storage, the stored rows
    outside the manifest box (edges count as inside), and ``ok`` when the
    counts agree, nothing lies outside, the cell's band is within one row of
    every other band and the cell within one row of every other cell of its
    band (an absent cell counting 0).  A stored cell the manifest lacks gets a
    row with a null manifest count and ``ok`` false.  The manifest side has at
    most N^2 rows, so it is broadcast and the cell statistics are tiny.
    """
    n = index.n_parts
    box = index.manifest().select("cell_id", *[F.col(c).alias(f"m_{c}") for c in MANIFEST_COLUMNS[1:5]])
    inside = (F.col(index.decl).between(F.col("m_min_decl"), F.col("m_max_decl"))
              & F.col(index.ra).between(F.col("m_min_ra"), F.col("m_max_ra")))
    per_cell = index.stored_rows().join(F.broadcast(box), "cell_id", "left").groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.sum(F.when(F.coalesce(inside, F.lit(False)), 0).otherwise(1)).alias("outside_box"))
    counts = index.manifest().select("cell_id", F.col("n_rows").alias("manifest_rows"))
    cells = counts.join(per_cell, "cell_id", "full").fillna(0, ["stored_rows", "outside_box"])
    band = F.floor(F.col("cell_id") / n)
    by_band = Window.partitionBy(band.alias("_band"))
    everything = Window.partitionBy()
    band_rows = F.sum("stored_rows").over(by_band)
    cells = cells.withColumn("_band_rows", band_rows) \
        .withColumn("_cells_in_band", F.count(F.lit(1)).over(by_band)) \
        .withColumn("_cell_min", F.when(F.col("_cells_in_band") < n, F.lit(0))
                    .otherwise(F.min("stored_rows").over(by_band))) \
        .withColumn("_cell_max", F.max("stored_rows").over(by_band))
    cells = cells.withColumn("_band_min", F.min("_band_rows").over(everything)) \
        .withColumn("_band_max", F.max("_band_rows").over(everything))
    ok = (
        F.col("manifest_rows").isNotNull() & (F.col("manifest_rows") == F.col("stored_rows"))
        & (F.col("outside_box") == 0)
        & (F.col("_band_rows") - F.col("_band_min") <= 1) & (F.col("_band_max") - F.col("_band_rows") <= 1)
        & (F.col("stored_rows") - F.col("_cell_min") <= 1) & (F.col("_cell_max") - F.col("stored_rows") <= 1)
    )
    return cells.select(
        F.col("cell_id").cast("long"), F.col("manifest_rows").cast("long"),
        F.col("stored_rows").cast("long"), F.col("outside_box").cast("long"),
        F.coalesce(ok, F.lit(False)).alias("ok"))
