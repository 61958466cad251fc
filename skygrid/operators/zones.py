"""Spatial joins on the flat (decl, ra) plane, expressed as equi-joins.

Spark has no range join, and a nested-loop join of two growing tables does not
scale.  Each join here turns geometry into equality on a coarse key and then
applies the exact predicate to the few pairs that share a key:

* ``points_in_rects_by_cell``: rectangles are matched to the cells of a grid
  index (at most N^2 boxes, a proven bound, so that side is broadcast), then
  to the rows of those cells by ``cell_id`` and a declination sub-zone of the
  cell, so a request compares only rows in the slices of a cell it overlaps.
* ``points_in_boxes`` / ``boxes_meeting_boxes``: declination zones with
  equal row counts, cut at quantiles of the larger side (one sketch pass), so
  a dense stripe of the sky spreads over many zones.  A box is listed in
  every zone it spans and a point in one; box pairs are reported once, in
  the first zone both span.
* ``pairs_within``: points within a small box of each other, on a fine 2-D
  grid; each left point is listed in the (at most four) cells its box meets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skygrid.functions.geometry import boxes_meet, in_rect, rect_usable
from skygrid.functions.ordering import count_keys_at_most, literal_key_array, padded_length

# Candidate (rectangle, cell zone) pairs up to this count are broadcast to the rows.
BROADCAST_CANDIDATES = 2_000_000
# Rows per declination sub-zone of a cell, and the most sub-zones in a cell.
ZONE_ROWS = 50_000
MAX_CELL_ZONES = 4096

BOX = ("min_decl", "max_decl", "min_ra", "max_ra")


# Rows per declination zone of a zone join.
ROWS_PER_ZONE = 50_000
ZONE_ACCURACY = 10_000


class DeclZones:
    """Declination zones cut at quantiles of a column: a value's zone is the
    number of cut values <= it, found by a binary search against literals."""

    def __init__(self, cuts: list[float]):
        self.cuts = sorted(set(float(c) for c in cuts if c is not None and c == c))

    @classmethod
    def of(cls, df: DataFrame, col: str, rows_per_zone: int = ROWS_PER_ZONE) -> "DeclZones":
        n = df.where(F.col(col).isNotNull() & ~F.isnan(col)).count()
        zones = max(1, min(4096, -(-n // rows_per_zone)))
        if zones == 1:
            return cls([])
        qs = [i / zones for i in range(1, zones)]
        row = df.agg(F.percentile_approx(col, qs, ZONE_ACCURACY).alias("q")).collect()[0]
        return cls(list(row["q"] or []))

    def assign(self, df: DataFrame, value: str, out: str) -> DataFrame:
        """Adds ``out``, the zone of column ``value`` (monotone in the value)."""
        if not self.cuts:
            return df.withColumn(out, F.lit(0).cast("long"))
        length = padded_length(len(self.cuts))
        keys = literal_key_array([(c,) for c in self.cuts], [T.DoubleType()], length)
        df = count_keys_at_most(df, F.struct(F.col(value).alias("k0")), keys, length, out)
        return df.withColumn(out, F.least(F.col(out), F.lit(len(self.cuts))).cast("long"))


def _cols(names: Sequence[str]) -> tuple[Column, ...]:
    return tuple(F.col(c) for c in names)


def rect_cell_candidates(rects: DataFrame, manifest: DataFrame, rect_cols: Sequence[str] = BOX) -> DataFrame:
    """(rectangle row, cell_id) for every grid cell whose box meets the rectangle.

    The manifest has at most N^2 rows, so it is broadcast.
    """
    cells = manifest.select(
        "cell_id", *[F.col(c).alias(f"_cell_{c}") for c in BOX])
    cell_box = _cols([f"_cell_{c}" for c in BOX])
    joined = rects.join(F.broadcast(cells), boxes_meet(_cols(rect_cols), cell_box))
    return joined.drop(*[f"_cell_{c}" for c in BOX])


def cell_zones(manifest: DataFrame, zone_rows: int = ZONE_ROWS) -> DataFrame:
    """Per cell: its declination range cut into ``ceil(n_rows / zone_rows)``
    equal slices (at least one, at most MAX_CELL_ZONES)."""
    n = F.least(F.greatest(F.ceil(F.col("n_rows") / F.lit(zone_rows)), F.lit(1)), F.lit(MAX_CELL_ZONES))
    return manifest.select(
        "cell_id", F.col("min_decl").alias("_z_lo"), n.cast("long").alias("_z_n"),
        ((F.col("max_decl") - F.col("min_decl")) / n).alias("_z_h"))


def _zone_in_cell(value: Column) -> Column:
    raw = F.floor(F.try_divide(value - F.col("_z_lo"), F.col("_z_h")))
    inside = F.least(F.greatest(raw, F.lit(0)), F.col("_z_n") - 1)
    return F.when(F.col("_z_h") > 0, inside).otherwise(F.lit(0)).cast("long")


def with_cell_zone(points: DataFrame, manifest: DataFrame, decl: str, zone_rows: int = ZONE_ROWS) -> DataFrame:
    """Adds ``_zone``, the declination slice of its cell that a point lies in."""
    zones = F.broadcast(cell_zones(manifest, zone_rows))
    return points.join(zones, "cell_id").withColumn("_zone", _zone_in_cell(F.col(decl))).drop("_z_lo", "_z_n", "_z_h")


def points_in_rects_by_cell(points: DataFrame, candidates: DataFrame, decl: str, ra: str,
                            manifest: DataFrame, rect_cols: Sequence[str] = BOX,
                            broadcast_limit: int = BROADCAST_CANDIDATES,
                            zone_rows: int = ZONE_ROWS) -> DataFrame:
    """Pairs (point, rectangle) with the point inside, edges included.

    ``points`` carry ``cell_id``; ``candidates`` are rectangles listed per cell
    (see :func:`rect_cell_candidates`).  Each cell's declination range is cut
    into slices from its row count in ``manifest``; a point gets its slice by
    a narrow lookup and a rectangle is listed in the slices it overlaps.  The
    candidate list is broadcast only after its size is checked, so the rows
    are not shuffled for a batch of moderate size; a large batch is a shuffle
    join on (cell, slice) whose keys grow with the data.
    """
    zones = F.broadcast(cell_zones(manifest, zone_rows))
    lo_c, hi_c = _cols(rect_cols)[0], _cols(rect_cols)[1]
    cand = candidates.join(zones, "cell_id").withColumn(
        "_zone", F.explode(F.sequence(_zone_in_cell(lo_c), _zone_in_cell(hi_c)))).drop("_z_lo", "_z_n", "_z_h")
    pts = with_cell_zone(points, manifest, decl, zone_rows)
    n = cand.count()
    cand = F.broadcast(cand) if n <= broadcast_limit else cand
    joined = pts.join(cand, ["cell_id", "_zone"]).drop("_zone")
    return joined.where(in_rect(decl, ra, *_cols(rect_cols)))


def points_in_boxes(points: DataFrame, boxes: DataFrame, decl: str, ra: str,
                    box_cols: Sequence[str] = BOX, zones: DeclZones | None = None) -> DataFrame:
    """Pairs (point, box) with the point inside the box, edges included.

    Equi-join on declination zones cut at quantiles of the points: a box is
    listed once per zone it spans.  Unusable boxes (null or NaN bound, minimum
    above maximum) match nothing.
    """
    zones = zones or DeclZones.of(points, decl)
    b = boxes.where(rect_usable(*_cols(box_cols)))
    b = zones.assign(zones.assign(b, box_cols[0], "_zlo"), box_cols[1], "_zhi")
    b = b.withColumn("_zone", F.explode(F.sequence("_zlo", "_zhi"))).drop("_zlo", "_zhi")
    p = zones.assign(points, decl, "_zone")
    return p.join(b, "_zone").where(in_rect(decl, ra, *_cols(box_cols))).drop("_zone")


def boxes_meeting_boxes(left: DataFrame, right: DataFrame, left_cols: Sequence[str],
                        right_cols: Sequence[str], zones: DeclZones | None = None) -> DataFrame:
    """Pairs of boxes that share a point (edges count), each pair once, in the
    first zone both span.  Zones are cut at quantiles of the right side's
    lower decl bound unless given."""
    zones = zones or DeclZones.of(right, right_cols[0])

    def spread(df: DataFrame, cols: Sequence[str], tag: str) -> DataFrame:
        df = df.where(rect_usable(*_cols(cols)))
        df = zones.assign(zones.assign(df, cols[0], f"_{tag}lo"), cols[1], f"_{tag}hi")
        return df.withColumn(f"_{tag}zone", F.explode(F.sequence(f"_{tag}lo", f"_{tag}hi")))

    lz = spread(left, left_cols, "l")
    rz = spread(right, right_cols, "r")
    joined = lz.join(rz, F.col("_lzone") == F.col("_rzone"))
    first_shared = F.greatest(F.col("_llo"), F.col("_rlo"))
    keep = boxes_meet(_cols(left_cols), _cols(right_cols)) & (F.col("_lzone") == first_shared)
    return joined.where(keep).drop("_llo", "_lhi", "_lzone", "_rlo", "_rhi", "_rzone")


def pairs_within(left: DataFrame, right: DataFrame, left_pos: tuple[str, str], right_pos: tuple[str, str],
                 half_width: float, equal: Sequence[str] = ()) -> DataFrame:
    """Pairs with |decl_l - decl_r| <= w and |ra_l - ra_r| <= w (flat, no wrap)
    that also agree in the ``equal`` columns.

    Cells of size 2w on both axes; each left point is listed in the cells its
    box meets (at most 2 x 2), each right point in its own cell.  The cell
    range is widened by a hair so rounding never drops a pair; the exact
    predicate decides.
    """
    size = 2.0 * half_width
    pad = half_width * (1.0 + 1e-9)
    (ld, lr), (rd, rr) = left_pos, right_pos

    def cell(v: Column) -> Column:
        return F.floor(v / F.lit(size)).cast("long")

    lx = left.withColumn("_cd", F.explode(F.sequence(cell(F.col(ld) - pad), cell(F.col(ld) + pad)))) \
        .withColumn("_cr", F.explode(F.sequence(cell(F.col(lr) - pad), cell(F.col(lr) + pad))))
    rx = right.withColumn("_cd", cell(F.col(rd))).withColumn("_cr", cell(F.col(rr)))
    joined = lx.join(rx, ["_cd", "_cr", *equal])
    close = (F.abs(F.col(ld) - F.col(rd)) <= half_width) & (F.abs(F.col(lr) - F.col(rr)) <= half_width)
    return joined.where(close).drop("_cd", "_cr")
