"""The k nearest rows of a stored grid index to each of many centres.

The manifest says how near and how far the rows of each cell can lie, and so bounds the
distance to the k-th nearest row.  The search begins with a circle that should hold k rows
at the density of the nearest cell, and reads only cells that meet it.  Centres whose
circle holds fewer rows try again with a wider one, up to that bound, so a dense area
costs no more than a thin one and a far centre reads only the cells nearest to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skygrid.operators.zones import BOX, points_in_rects_by_cell
from skygrid.plans.index import GridIndex
from skygrid.session import stored

# How much wider each further circle is.
WIDER = 3.0
# Keeps rounding from hiding a row on the edge of a circle.
HAIR = 1 + 1e-9


def _distance(x: Column, y: Column) -> Column:
    return F.sqrt(x * x + y * y)


def _cell_distances(centres: DataFrame, index: GridIndex) -> DataFrame:
    """Each centre with each cell (at most N^2): the least and greatest distance of its rows."""
    def near(c: str, name: str) -> Column:
        return F.greatest(F.col(f"min_{name}") - F.col(c), F.lit(0.0), F.col(c) - F.col(f"max_{name}"))

    def far(c: str, name: str) -> Column:
        return F.greatest(F.abs(F.col(f"min_{name}") - F.col(c)), F.abs(F.col(f"max_{name}") - F.col(c)))

    area = (F.col("max_decl") - F.col("min_decl")) * (F.col("max_ra") - F.col("min_ra"))
    return centres.join(F.broadcast(index.manifest())).select(
        "centre_id", "c_decl", "c_ra", "cell_id", "n_rows", area.alias("area"),
        _distance(near("c_decl", "decl"), near("c_ra", "ra")).alias("near"),
        _distance(far("c_decl", "decl"), far("c_ra", "ra")).alias("far"))


def nearest_rows(index: GridIndex, centres: DataFrame, k: int, id_col: str) -> DataFrame:
    """The ``k`` rows nearest to each centre on the flat plane, or all if there are fewer.

    ``centres`` has ``centre_id``, ``c_decl`` and ``c_ra``.  Returns centre_id, rank (from 1),
    ``id_col`` and dist; equal distances are in order of ``id_col``, which identifies a row.
    """
    spark = index.spark
    cells = _cell_distances(centres, index)
    by_far = Window.partitionBy("centre_id").orderBy("far", "cell_id")
    cells = cells.withColumn("held", F.sum("n_rows").over(by_far))
    first = F.min_by(F.struct("near", "area", "n_rows"), F.struct("near", "cell_id"))
    sizes = cells.groupBy("centre_id", "c_decl", "c_ra").agg(
        F.coalesce(F.min(F.when(F.col("held") >= k, F.col("far"))), F.max("far")).alias("enough"), first.alias("first"))
    guess = F.col("first.near") + F.sqrt(F.lit(2.0 * k) * F.col("first.area") / F.col("first.n_rows"))
    open_ = stored(sizes.select("centre_id", "c_decl", "c_ra", "enough", F.least("enough", guess).alias("radius")), "centres")
    answers = []
    manifest = index.manifest()
    while not open_.isEmpty():
        meeting = _cell_distances(open_, index).where("near is not null").select("centre_id", "cell_id", "near")
        reach = F.col("radius") * HAIR
        box = [F.col("c_decl") - reach, F.col("c_decl") + reach, F.col("c_ra") - reach, F.col("c_ra") + reach]
        circles = open_.select("centre_id", "c_decl", "c_ra", "radius", *[b.alias(n) for b, n in zip(box, BOX)])
        candidates = stored(circles.join(meeting, "centre_id").where(F.col("near") <= reach).drop("near"), "candidate-cells")
        ids = [r["cell_id"] for r in candidates.select("cell_id").distinct().collect()]
        rows = index.stored_rows(ids).select("cell_id", id_col, index.decl, index.ra)
        found = points_in_rects_by_cell(rows, candidates, index.decl, index.ra, manifest)
        found = found.withColumn("dist", _distance(F.col(index.decl) - F.col("c_decl"), F.col(index.ra) - F.col("c_ra")))
        nearest = Window.partitionBy("centre_id").orderBy("dist", id_col)
        found = found.where(F.col("dist") <= reach).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        found = stored(found.select("centre_id", F.col("rank").cast("long").alias("rank"), id_col, "dist"), "nearest")
        full = found.groupBy("centre_id").count().where(F.col("count") >= k).select("centre_id", F.lit(True).alias("full"))
        state = open_.join(full, "centre_id", "left").withColumn("done", F.coalesce("full", F.col("radius") >= F.col("enough")))
        state = stored(state.drop("full"), "centres")
        answers.append(found.join(state.where("done").select("centre_id"), "centre_id", "left_semi"))
        wider = F.least("enough", F.col("radius") * WIDER).alias("radius")
        open_ = state.where("not done").select("centre_id", "c_decl", "c_ra", "enough", wider)
    if not answers:
        kinds = {f.name: f.dataType.simpleString() for f in index.row_schema.fields}
        return spark.createDataFrame([], f"centre_id long, rank long, {id_col} {kinds[id_col]}, dist double")
    out = answers[0]
    for part in answers[1:]:
        out = out.unionByName(part)
    return out
