"""Connected components of a link table, by repeated contraction on Spark.

In each round every id moves to the neighbour (or itself) that comes first in a random
order of that round, and links between ids that moved together disappear.  In
expectation at least half of the ids of a chain go, whatever their numbers, so
the rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skygrid.session import stored


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def contraction_steps(links: DataFrame) -> list[DataFrame]:
    """One table (id, parent) for each round; the ids of a round are the parents of the one before."""
    links = stored(_distinct(links), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def draw(name: str) -> Column:
            return F.struct(F.xxhash64(name, F.lit(len(steps))).alias("draw"), F.col(name).alias("id"))

        first = both.groupBy(F.col("a").alias("id")).agg(F.min(draw("b")).alias("first"))
        parents = stored(first.select("id", F.least("first", draw("id"))["id"].alias("parent")), "parents")
        moved = links.join(parents.select(F.col("id").alias("a"), F.col("parent").alias("to_a")), "a")
        moved = moved.join(parents.select(F.col("id").alias("b"), F.col("parent").alias("to_b")), "b")
        links = stored(_distinct(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))), "links")
        steps.append(parents)
    return steps


def connected_components(links: DataFrame) -> DataFrame:
    """Labels every linked id with the smallest id that it can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and links to oneself
    do not matter.  Returns ``id`` and ``component``, one row for each id that has a
    link to another.
    """
    steps = contraction_steps(links.select("a", "b"))
    if not steps:
        return links.sparkSession.createDataFrame([], "id long, component long")
    # Each table is about half as long as the one before, so this costs little more than the first.
    ends = steps[-1].withColumnRenamed("parent", "end")
    for step in reversed(steps[:-1]):
        later = ends.select(F.col("id").alias("parent"), F.col("end").alias("later"))
        ends = step.join(later, "parent", "left").select("id", F.coalesce("later", "parent").alias("end"))
    ends = stored(ends, "component-ends")
    smallest = ends.groupBy("end").agg(F.min("id").alias("component"))
    return ends.join(smallest, "end").select("id", "component")
