"""Exact ranking in key order without sending every row to one task.

A window ordered by the key alone runs in a single task.  Instead, rows are
bucketed by frozen splitters of the composite key (taken from a small sample),
the buckets are counted, and the prefix sums of those counts give every
bucket's first rank.  Then:

* a row's exact rank is its bucket's offset plus its position inside the
  bucket (a window partitioned by bucket, so the sort is spread over tasks);
* the rows at chosen ranks (the cuts of an equi-depth split) are found by
  ranking only the few buckets that hold them; every other row is assigned to
  its part by a binary search against those cut keys, with no shuffle.

Splitter quality affects only load balance, never the answer.  Only metadata
reaches the driver: group sizes, splitters, bucket counts and cut keys, all
bounded by the bucket and part counts, never by the row count.

Repeated identical rows share a key.  So that cuts can fall between copies,
the row position from :func:`with_row_position` is the last tie-break.  For
Parquet tables with filters and projections it is the row's place in its file,
which stays the same however Spark splits the files.  For any other input, or
rows that a join or explode has multiplied, pass ``unique=True`` with a key that
is unique per row.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skygrid.functions.ordering import (
    column_types,
    count_keys_at_most,
    key_struct,
    literal_key_array,
    padded_length,
)

ROW_POS = "_row_pos"
BUCKET = "_bucket"

# Rows per ranking bucket.  A bucket is sorted by one task, so this bounds the
# memory of that sort; the count of buckets grows with the data.
DEFAULT_BUCKET_ROWS = 1 << 21
# Upper bound of buckets over all groups, which bounds the splitter literals.
MAX_BUCKETS = 8192
# Sampled keys per bucket when choosing splitters.
SAMPLE_PER_BUCKET = 32
# Groups are listed on the driver; more than this calls for a window instead.
MAX_GROUPS = 4096


def with_row_position(df: DataFrame) -> DataFrame:
    """Adds the row-position tie-break used to separate identical rows.

    Inputs that do not know their rows' places in files are numbered as Spark
    reads them, which is only stable while their partitions stay the same.
    """
    try:
        file, row = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
        return df.withColumn(ROW_POS, F.struct(file.alias("file"), row.alias("row")))
    except AnalysisException:
        return df.withColumn(ROW_POS, F.monotonically_increasing_id())


def _group_struct(group_cols: Sequence[str]):
    return F.struct(*[F.col(c).alias(f"g{i}") for i, c in enumerate(group_cols)])


def _group_literal(values: Sequence, types: Sequence[T.DataType]):
    return F.struct(*[F.lit(v).cast(t).alias(f"g{i}") for i, (v, t) in enumerate(zip(values, types))])


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


@dataclass
class RankLayout:
    """Frozen bucketing of a DataFrame by a composite key, per group."""

    order_cols: list[str]
    group_cols: list[str]
    key_types: list[T.DataType]
    group_types: list[T.DataType]
    group_sizes: dict[tuple, int]
    splitters: dict[tuple, list[tuple]] = field(default_factory=dict)
    length: int = 0
    bucket_counts: dict[tuple, dict[int, int]] = field(default_factory=dict)

    @property
    def total(self) -> int:
        return sum(self.group_sizes.values())

    def group_key(self):
        return _group_struct(self.group_cols)

    def per_group(self, arrays: dict[tuple, object]):
        """A column holding, for each row, the value ``arrays[group]``."""
        if not self.group_cols:
            return arrays[()]
        items = []
        for g, value in arrays.items():
            items += [_group_literal(g, self.group_types), value]
        return F.try_element_at(F.create_map(*items), self.group_key())

    def bucketed(self, df: DataFrame) -> DataFrame:
        """Adds the bucket column (0 when a group has a single bucket)."""
        if self.length == 0:
            return df.withColumn(BUCKET, F.lit(0))
        arrays = {
            g: literal_key_array(s, self.key_types, self.length)
            for g, s in self.splitters.items() if s
        }
        if not arrays:
            return df.withColumn(BUCKET, F.lit(0))
        keys = self.per_group(arrays)
        return count_keys_at_most(df, key_struct(self.order_cols), keys, self.length, BUCKET)

    def offsets(self, group: tuple) -> list[tuple[int, int, int]]:
        """(bucket, first rank - 1, size) of the non-empty buckets of a group, in order."""
        counts = self.bucket_counts.get(group, {})
        out, acc = [], 0
        for b in sorted(counts):
            out.append((b, acc, counts[b]))
            acc += counts[b]
        return out

    def locate(self, group: tuple, rank: int) -> tuple[int, int]:
        """(bucket, rank inside the bucket) of a 1-based rank of a group."""
        offs = self.offsets(group)
        starts = [o for _, o, _ in offs]
        i = bisect.bisect_left(starts, rank) - 1
        bucket, off, size = offs[i]
        if not (off < rank <= off + size):
            raise ValueError(f"rank {rank} outside group {group}")
        return bucket, rank - off


def plan_ranking(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    *,
    unique: bool = False,
    sizes: dict[tuple, int] | None = None,
    check_cols: Sequence[str] = (),
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    max_buckets: int = MAX_BUCKETS,
    seed: int = 7,
) -> RankLayout:
    """Measures a DataFrame and freezes a bucketing of it by ``order_cols``.

    Raises ``ValueError`` when a sort key (or one of ``check_cols``) is null or
    NaN.  Unless ``unique``, ``df`` must carry the :data:`ROW_POS` column, which
    is appended to the key.  Runs up to three small jobs: group sizes, a
    splitter sample, bucket counts.  Callers that already know the exact group
    sizes (children of a split) pass ``sizes`` and skip the first job.
    """
    order = list(order_cols) + ([] if unique else [ROW_POS])
    groups = list(group_cols)
    key_types = column_types(df, order)
    group_types = column_types(df, groups)
    keys = df.select(*groups, *order)
    if sizes is None:
        sizes = _group_sizes(df, groups, order + [c for c in check_cols if c not in order])
    sizes = {g: n for g, n in sizes.items() if n > 0 or not groups}
    layout = RankLayout(order, groups, key_types, group_types, sizes)

    large = {g: n for g, n in sizes.items() if n > bucket_rows}
    if not large:
        layout.bucket_counts = {g: {0: n} for g, n in sizes.items()}
        return layout

    # Fuller buckets when there would be too many literals; each large group keeps at least two.
    rows_per_bucket = max(bucket_rows, math.ceil(sum(large.values()) / max_buckets))
    wanted = {g: max(2, math.ceil(n / rows_per_bucket)) for g, n in large.items()}
    # The rate sets the sample's size, whatever the order of the rows; nothing is cut off.
    fraction = min(1.0, SAMPLE_PER_BUCKET * sum(wanted.values()) / sum(large.values()))
    if len(large) < len(sizes):
        keys_of_large = [_group_literal(g, group_types) for g in large]
        sampled = keys.where(_group_struct(groups).isin(keys_of_large))
    else:
        sampled = keys
    sample = sampled.sample(False, fraction, seed).collect()
    by_group: dict[tuple, list[tuple]] = {}
    for r in sample:
        g = tuple(r[c] for c in groups)
        if wanted.get(g, 1) > 1:
            by_group.setdefault(g, []).append(tuple(r[c] for c in order))
    splitters = {}
    for g, pts in by_group.items():
        pts.sort()
        b = min(wanted[g], len(pts) + 1)
        splitters[g] = [pts[(i * len(pts)) // b] for i in range(1, b)]
    layout.splitters = {g: s for g, s in splitters.items() if s}
    if not layout.splitters:
        layout.bucket_counts = {g: {0: n} for g, n in sizes.items()}
        return layout
    layout.length = padded_length(max(len(s) for s in layout.splitters.values()))

    counted = layout.bucketed(keys).groupBy(*groups, BUCKET).count().collect()
    for r in counted:
        g = tuple(r[c] for c in groups)
        layout.bucket_counts.setdefault(g, {})[int(r[BUCKET])] = int(r["count"])
    return layout


def _group_sizes(df: DataFrame, groups: list[str], checked: list[str]) -> dict[tuple, int]:
    """Rows per group, failing on a null or NaN value of a checked column."""
    types = column_types(df, checked)
    bad = F.lit(0)
    for c, t in zip(checked, types):
        flag = F.col(c).isNull()
        if _is_float(t):
            flag = flag | F.isnan(F.col(c))
        bad = bad + flag.cast("long")
    stats = df.select(*groups, *checked).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.sum(bad).alias("bad"))
    rows = stats.limit(MAX_GROUPS + 1).collect()
    if len(rows) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} groups; rank with a window per group instead")
    if any(r["bad"] for r in rows):
        raise ValueError(f"null or NaN sort key in {checked}")
    return {tuple(r[g] for g in groups): int(r["n"]) for r in rows}


def ranked(df: DataFrame, layout: RankLayout, out: str = "k") -> DataFrame:
    """Adds the exact 1-based rank of every row within its group as a long.

    One shuffle of the rows, partitioned by (group, bucket); each bucket is
    sorted by its own task.
    """
    b = layout.bucketed(df)
    arrays = {}
    for g in layout.group_sizes:
        offs = {bucket: off for bucket, off, _ in layout.offsets(g)}
        top = max(offs) if offs else 0
        arrays[g] = F.expr("array(" + ", ".join(f"{offs.get(i, 0)}L" for i in range(top + 1)) + ")")
    offset = F.try_element_at(layout.per_group(arrays), F.col(BUCKET) + 1)
    w = Window.partitionBy(*layout.group_cols, BUCKET).orderBy(*layout.order_cols)
    return b.withColumn(out, offset + F.row_number().over(w).cast("long")).drop(BUCKET)


def rows_at_ranks(df: DataFrame, layout: RankLayout, ranks: dict[tuple, Sequence[int]]) -> dict:
    """The key of the row at each requested 1-based rank of each group.

    Only the buckets holding a requested rank are read past the bucketing and
    ranked, so the cost is a few buckets, not the table.  Returns
    ``{(group, rank): key tuple}``.
    """
    spark = df.sparkSession
    wanted = []
    for g, rs in ranks.items():
        for r in sorted(set(rs)):
            bucket, j = layout.locate(g, r)
            wanted.append((*g, bucket, j, r))
    if not wanted:
        return {}
    gnames = [f"_g{i}" for i in range(len(layout.group_cols))]
    schema = T.StructType(
        [T.StructField(n, t) for n, t in zip(gnames, layout.group_types)]
        + [T.StructField(BUCKET, T.IntegerType()), T.StructField("_j", T.LongType()),
           T.StructField("_rank", T.LongType())]
    )
    want = spark.createDataFrame(wanted, schema)
    cond = [F.col(c) == F.col(n) for c, n in zip(layout.group_cols, gnames)]
    keys = layout.bucketed(df.select(*layout.group_cols, *layout.order_cols))
    buckets = F.broadcast(want.select(*gnames, BUCKET).distinct())
    chosen = keys.join(buckets, cond + [keys[BUCKET] == buckets[BUCKET]], "left_semi")
    w = Window.partitionBy(*layout.group_cols, BUCKET).orderBy(*layout.order_cols)
    chosen = chosen.withColumn("_j", F.row_number().over(w).cast("long"))
    targets = want.withColumnRenamed(BUCKET, "_wb").withColumnRenamed("_j", "_wj")
    hit = chosen.join(
        F.broadcast(targets),
        cond + [F.col(BUCKET) == F.col("_wb"), F.col("_j") == F.col("_wj")],
    )
    out = {}
    for r in hit.select(*layout.group_cols, *layout.order_cols, "_rank").collect():
        g = tuple(r[c] for c in layout.group_cols)
        out[(g, int(r["_rank"]))] = tuple(r[c] for c in layout.order_cols)
    return out


def part_starts(n: int, n_parts: int) -> list[int]:
    """First ranks of parts 1..n_parts-1 when part ``i`` ends at ``floor((i+1)n/N)``."""
    return [(i * n) // n_parts + 1 for i in range(1, n_parts)]


def cut_keys(df: DataFrame, layout: RankLayout, n_parts: int) -> tuple[dict, dict]:
    """Per group, the keys of the first rows of parts 1..N-1 of an equi-depth
    split, and the key of the group's first row.  One job for all groups."""
    if n_parts < 1:
        raise ValueError("the number of parts must be at least 1")
    ranks = {g: [1] + part_starts(n, n_parts) for g, n in layout.group_sizes.items() if n > 0}
    found = rows_at_ranks(df, layout, ranks)
    cuts = {g: [found[(g, r)] for r in rs[1:]] for g, rs in ranks.items()}
    firsts = {g: found[(g, 1)] for g in ranks}
    return cuts, firsts


def assign_by_cuts(
    df: DataFrame, layout: RankLayout, cuts: dict[tuple, list[tuple]], out: str
) -> DataFrame:
    """Adds ``out``: how many cut keys of the row's group are <= its key, which
    is its part number.  A narrow projection: no shuffle."""
    n_cuts = {len(c) for c in cuts.values()}
    if not cuts or n_cuts == {0}:
        return df.withColumn(out, F.lit(0).cast("long"))
    if len(n_cuts) != 1:
        raise ValueError("every group needs the same number of cuts")
    count = n_cuts.pop()
    length = padded_length(count)
    arrays = {g: literal_key_array(c, layout.key_types, length) for g, c in cuts.items()}
    tmp = out + "_raw"
    df = count_keys_at_most(df, key_struct(layout.order_cols), layout.per_group(arrays), length, tmp)
    return df.withColumn(out, F.least(F.col(tmp), F.lit(count)).cast("long")).drop(tmp)
