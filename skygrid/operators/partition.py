"""Key-ordered partitioning: threshold, rank, median and equi-depth splits, and
the two-level grid (declination bands cut into right-ascension cells).

Ranks are 1-based positions in ascending key order, repeats counted.  With n
rows and N parts, part ``i`` ends at rank ``floor((i+1) n / N)``, so
``part_id = floor((k N - 1) / n)`` and sizes differ by at most one.  Parts
are assigned by comparing each row with the frozen first key of every part,
which the rank layer finds without sorting the table (see ``rank``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skygrid.functions.ordering import column_types, count_keys_at_most, key_struct, literal_key_array
from skygrid.operators.rank import (
    ROW_POS,
    RankLayout,
    assign_by_cuts,
    cut_keys,
    plan_ranking,
    ranked,
    rows_at_ranks,
    with_row_position,
)


def _check_parts(n_parts: int) -> None:
    if not isinstance(n_parts, int) or n_parts < 1:
        raise ValueError(f"the number of parts must be a positive integer, got {n_parts!r}")


def part_sizes(n: int, n_parts: int) -> list[int]:
    """Sizes of the parts of an equi-depth split of ``n`` rows."""
    return [((i + 1) * n) // n_parts - (i * n) // n_parts for i in range(n_parts)]


def threshold_split(df: DataFrame, key: str, value: float, out: str = "part_id") -> DataFrame:
    """Part 1 for rows whose key is >= ``value`` (ties go high), else part 0."""
    return df.withColumn(out, (F.col(key) >= F.lit(value)).cast("long"))


def key_rank(df: DataFrame, order_cols: Sequence[str], out: str = "k", **kw) -> DataFrame:
    """Adds each row's exact 1-based position in ``order_cols`` order as a long.

    Raises ``ValueError`` on a null or NaN key.
    """
    pos = with_row_position(df)
    layout = plan_ranking(pos, order_cols, **kw)
    return ranked(pos, layout, out).drop(ROW_POS)


def split_at_rank(df: DataFrame, order_cols: Sequence[str], x: int, out: str = "part_id", **kw) -> DataFrame:
    """Part 0 holds the ``x`` lowest-key rows (all rows when n <= x), part 1 the rest."""
    if x < 0:
        raise ValueError("x must be non-negative")
    pos = with_row_position(df)
    layout = plan_ranking(pos, order_cols, **kw)
    n = layout.total
    if x >= n:
        return pos.withColumn(out, F.lit(0).cast("long")).drop(ROW_POS)
    if x == 0:
        return pos.withColumn(out, F.lit(1).cast("long")).drop(ROW_POS)
    first_high = rows_at_ranks(pos, layout, {(): [x + 1]})[((), x + 1)]
    return assign_by_cuts(pos, layout, {(): [first_high]}, out).drop(ROW_POS)


def median_split(df: DataFrame, order_cols: Sequence[str], out: str = "part_id",
                 report: Callable[[list[int]], None] | None = None, **kw) -> DataFrame:
    """Two key-ordered halves; the lower holds ``floor(n / 2)`` rows,
    so a single row is in the upper.  ``report`` is told both sizes."""
    pos = with_row_position(df)
    layout = plan_ranking(pos, order_cols, **kw)
    if report:
        report(part_sizes(layout.total, 2))
    if layout.total < 2:
        return pos.withColumn(out, F.lit(1).cast("long")).drop(ROW_POS)
    middle = layout.total // 2 + 1
    cuts = {(): [rows_at_ranks(pos, layout, {(): [middle]})[((), middle)]]}
    return assign_by_cuts(pos, layout, cuts, out).drop(ROW_POS)


@dataclass
class EquiDepthSplit:
    """An equi-depth split: its layout, part count and frozen cut keys."""

    layout: RankLayout
    n_parts: int
    cuts: dict[tuple, list[tuple]]
    firsts: dict[tuple, tuple]

    def starts(self, group: tuple = ()) -> dict[int, tuple]:
        """Key of the first row of every non-empty part of a group."""
        sizes = self.sizes(group)
        keys = [self.firsts[group]] + self.cuts[group] if group in self.firsts else []
        return {i: keys[i] for i, size in enumerate(sizes) if size}

    def sizes(self, group: tuple = ()) -> list[int]:
        return part_sizes(self.layout.group_sizes.get(group, 0), self.n_parts)


def equi_depth_split(
    df: DataFrame,
    order_cols: Sequence[str],
    n_parts: int,
    group_cols: Sequence[str] = (),
    out: str = "part_id",
    unique: bool = False,
    **kw,
) -> tuple[DataFrame, EquiDepthSplit]:
    """Cuts each group into ``n_parts`` key-ordered parts of near-equal size.

    ``df`` must carry :data:`ROW_POS` unless ``unique`` (see ``rank``).  Returns
    the rows with ``out`` and the split's metadata.  Raises ``ValueError`` on a
    null or NaN key or when ``n_parts`` < 1.
    """
    _check_parts(n_parts)
    layout = plan_ranking(df, order_cols, group_cols, unique=unique, **kw)
    return _split_with_layout(df, layout, n_parts, out)


def _split_with_layout(df: DataFrame, layout: RankLayout, n_parts: int, out: str):
    cuts, firsts = cut_keys(df, layout, n_parts)
    return assign_by_cuts(df, layout, cuts, out), EquiDepthSplit(layout, n_parts, cuts, firsts)


def equi_depth_partition(df: DataFrame, order_cols: Sequence[str], n_parts: int, out: str = "part_id",
                         **kw) -> tuple[DataFrame, EquiDepthSplit]:
    """Equi-depth split of a whole table; adds the row position tie-break itself."""
    parted, split = equi_depth_split(with_row_position(df), order_cols, n_parts, out=out, **kw)
    return parted.drop(ROW_POS), split


def partition_sizes(parted: DataFrame, n_parts: int, part_col: str = "part_id") -> DataFrame:
    """Rows per part 0..N-1 (0 for an empty part), with the total and part count."""
    spark = parted.sparkSession
    counts = parted.groupBy(part_col).agg(F.count(F.lit(1)).alias("n_rows"))
    parts = spark.range(n_parts).withColumnRenamed("id", part_col)
    joined = parts.join(F.broadcast(counts), part_col, "left").fillna(0, ["n_rows"])
    total = F.sum("n_rows").over(Window.partitionBy())
    return joined.select(
        F.col(part_col).cast("long").alias(part_col),
        F.col("n_rows").cast("long").alias("n_rows"),
        total.cast("long").alias("total_rows"),
        F.lit(n_parts).cast("long").alias("n_parts"),
    )


@dataclass
class Grid:
    """A frozen two-level grid: ``n_parts`` bands, each cut into ``n_parts`` cells."""

    n_parts: int
    decl: str
    ra: str
    band_split: EquiDepthSplit
    cell_split: EquiDepthSplit
    band_first: dict[int, tuple] = field(default_factory=dict)
    # first keys are only kept for an ungrouped grid
    cell_first: dict[int, tuple] = field(default_factory=dict)

    @property
    def total(self) -> int:
        return self.band_split.layout.total

    def band_size(self, band: int) -> int:
        return self.band_split.sizes()[band]

    def cell_sizes(self) -> dict[int, int]:
        """Rows of every non-empty cell, by cell id."""
        out = {}
        for band in range(self.n_parts):
            for tile, size in enumerate(part_sizes(self.band_size(band), self.n_parts)):
                if size:
                    out[band * self.n_parts + tile] = size
        return out

    def cut_rows(self) -> list[tuple[int, int, float, float]]:
        """(cell_id, band, band_start, cell_start) of every non-empty cell: the
        smallest decl of its band and the smallest ra of the cell."""
        rows = []
        for cell in sorted(self.cell_sizes()):
            band = cell // self.n_parts
            rows.append((cell, band, self.band_first[band][0], self.cell_first[cell][0]))
        return rows


def grid_partition(
    df: DataFrame,
    decl: str,
    ra: str,
    tie_cols: Sequence[str],
    n_parts: int,
    group_cols: Sequence[str] = (),
    unique: bool = False,
    **kw,
) -> tuple[DataFrame, Grid]:
    """Assigns ``band`` and ``cell_id`` of an N x N grid to every row.

    Bands are equi-depth by (decl, *tie_cols); inside each band, cells are
    equi-depth by (ra, *tie_cols), so the ra cuts differ between bands.
    ``cell_id = band * N + tile``.  With ``group_cols`` every group gets its own
    grid.  ``df`` must carry :data:`ROW_POS` unless ``unique``.  Both levels are
    narrow projections against frozen cut keys; no row is shuffled here.
    """
    _check_parts(n_parts)
    groups = list(group_cols)
    banded, band_split = equi_depth_split(
        df, [decl, *tie_cols], n_parts, groups, "band", unique, check_cols=[ra], **kw)
    band_sizes = {
        (*g, b): size
        for g in band_split.layout.group_sizes
        for b, size in enumerate(band_split.sizes(g)) if size
    }
    cell_layout = plan_ranking(banded, [ra, *tie_cols], [*groups, "band"], unique=unique,
                               sizes=band_sizes, **kw)
    celled, cell_split = _split_with_layout(banded, cell_layout, n_parts, "_tile")
    celled = celled.withColumn("cell_id", F.col("band") * n_parts + F.col("_tile")).drop("_tile")
    grid = Grid(n_parts, decl, ra, band_split, cell_split)
    if not groups:
        grid.band_first = band_split.starts(())
        for (band,) in cell_split.layout.group_sizes:
            for tile, key in cell_split.starts((band,)).items():
                grid.cell_first[band * n_parts + tile] = key
    return celled, grid


def route_by_starts(df: DataFrame, starts: dict[int, list[tuple[int, float]]], value: str,
                    group: str | None, out: str) -> DataFrame:
    """Routes rows by frozen start values: the highest entry whose start is <=
    the row's value, else the first entry.

    ``starts`` maps a group value (or ``None`` when ``group`` is None) to
    (target id, start) pairs in ascending start order.  A narrow binary search.
    """
    types = column_types(df, [value])
    items = []
    length = 1
    for entries in starts.values():
        while length < len(entries):
            length = length * 2 + 1
    for g, entries in starts.items():
        ids = F.array(*[F.lit(t).cast("long") for t, _ in entries])
        keys = literal_key_array([(s,) for _, s in entries], types, length)
        items.append((g, ids, keys, len(entries)))
    if group is None:
        _, ids, keys, count = items[0]
        count_col = F.lit(count)
    else:
        key_map = F.create_map(*[x for g, _, k, _ in items for x in (F.lit(g).cast("long"), k)])
        id_map = F.create_map(*[x for g, i, _, _ in items for x in (F.lit(g).cast("long"), i)])
        n_map = F.create_map(*[x for g, _, _, c in items for x in (F.lit(g).cast("long"), F.lit(c))])
        keys = F.try_element_at(key_map, F.col(group))
        ids = F.try_element_at(id_map, F.col(group))
        count_col = F.try_element_at(n_map, F.col(group))
    df = count_keys_at_most(df, key_struct([value]), keys, length, "_pos_raw")
    index = F.greatest(F.least(F.col("_pos_raw"), count_col), F.lit(1))
    return df.withColumn(out, F.try_element_at(ids, index)).drop("_pos_raw")
