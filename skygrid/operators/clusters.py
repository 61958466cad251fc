"""Groups points that lie close together, directly or through others.

Points are dealt to square cells a little narrower than the linking distance, so all
points of a cell belong together and need no pairs among them.  Between
cells only border points count: a point that another of its cell outdoes towards all four
corners can add no link.  Crowded cells therefore cost no more than their borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skygrid.operators.components import connected_components
from skygrid.operators.zones import pairs_within
from skygrid.session import stored

# Points of a crowded cell are first compared in slices, so that no task gets all of them.
CELL_SLICES = 64


def _border(points: DataFrame, cell: list[str], x: str, y: str) -> DataFrame:
    """Points that no other of their cell outdoes towards some corner (and perhaps a few more)."""
    keep = F.lit(False)
    for order in (F.asc(x), F.desc(x)):
        before = Window.partitionBy(*cell).orderBy(order, y, "id").rowsBetween(Window.unboundedPreceding, -1)
        after_equal = Window.partitionBy(*cell).orderBy(order, F.desc(y), "id").rowsBetween(Window.unboundedPreceding, -1)
        keep = keep | F.coalesce(F.col(y) < F.min(y).over(before), F.lit(True)) | F.coalesce(F.col(y) > F.max(y).over(after_equal), F.lit(True))
    return points.withColumn("_keep", keep).where("_keep").drop("_keep")


def near_groups(points: DataFrame, id_col: str, x: str, y: str, distance: float) -> DataFrame:
    """Adds ``group_id``, the smallest id that a point is linked with through any number of others.

    Two points are linked when they differ by at most ``distance`` in ``x`` and in ``y``, on
    the flat plane.  ``points`` has one row per id and usable positions.  A point without links
    is a group of its own.
    """
    side = distance * (1 - 1e-6)
    cells = [F.floor(F.col(c) / side).cast("long").alias(n) for c, n in ((x, "cell_x"), (y, "cell_y"))]
    placed = stored(points.select(F.col(id_col).alias("id"), F.col(x).alias("x"), F.col(y).alias("y"), *cells), "placed-points")
    cell = ["cell_x", "cell_y"]
    heads = stored(placed.groupBy(*cell).agg(F.min("id").alias("head"), F.count("*").alias("n")), "cell-heads")

    crowded = placed.join(heads.where("n > 2").select(*cell), cell, "left_semi")
    crowded = crowded.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(CELL_SLICES)))
    border = _border(_border(crowded, [*cell, "slice"], "x", "y").drop("slice"), cell, "x", "y")
    border = placed.join(heads.where("n <= 2").select(*cell), cell, "left_semi").unionByName(border)
    border = stored(border.join(heads.select(*cell, "head"), cell).select("head", "x", "y"), "border-points")

    other = border.select(F.col("head").alias("other"), F.col("x").alias("other_x"), F.col("y").alias("other_y"))
    near = pairs_within(border, other, ("x", "y"), ("other_x", "other_y"), distance).where("head < other")
    groups = connected_components(near.select(F.col("head").alias("a"), F.col("other").alias("b")))
    heads = heads.join(groups.withColumnRenamed("id", "head"), "head", "left")
    member = placed.join(heads.select(*cell, F.coalesce("component", "head").alias("group_id")), cell)
    return points.join(member.select(F.col("id").alias(id_col), "group_id"), id_col)
