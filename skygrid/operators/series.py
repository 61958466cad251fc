"""Each row with the one before it, for groups of any length.

A window over a group sorts it in one task.  Here rows are sorted by group and order together
and cut into pieces of equal size wherever that falls, so a group that holds a large share of
all rows spreads over many tasks.  Positions and last rows are carried over the
few cuts that fall inside a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skygrid.session import stored


def with_previous(rows: DataFrame, group: Sequence[str], order: Sequence[str], carried: Sequence[str],
                  pieces: int | None = None) -> DataFrame:
    """Adds ``seq``, the 1-based position in the group, and ``previous``, a struct of the
    ``carried`` columns of the row before (null for the first).

    ``order`` must tell the rows of a group apart.  ``pieces`` is the number of sorted
    pieces, by default that of shuffle partitions.
    """
    spark = rows.sparkSession
    pieces = pieces or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    # Stored, so that a repeated task cannot cut the pieces elsewhere.
    cut = stored(rows.repartitionByRange(pieces, *group, *order).withColumn("_piece", F.spark_partition_id()), "sorted-pieces")
    key = ["_piece", *group]
    within = Window.partitionBy(*key).orderBy(*order)
    values = F.struct(*[F.col(c) for c in carried])

    # One row for each piece of a group; only groups that a cut divides have something to carry.
    ends = cut.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.max_by(values, F.struct(*[F.col(c) for c in order])).alias("_last"))
    divided = Window.partitionBy(*group)
    ends = ends.withColumn("_pieces", F.count(F.lit(1)).over(divided)).where("_pieces > 1")
    earlier = Window.partitionBy(*group).orderBy("_piece")
    ends = ends.select(*key, F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"), F.lag("_last").over(earlier).alias("_carried"))

    out = cut.withColumn("seq", F.row_number().over(within).cast("long")).withColumn("previous", F.lag(values).over(within))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}")) for c in key]
    # at most two groups of a piece are divided, so this side has at most 2 * pieces rows
    out = out.alias("r").join(F.broadcast(ends.alias("e")), same, "left")
    return out.select(
        *[F.col(f"r.{c}") for c in rows.columns], (F.col("seq") + F.coalesce("_before", F.lit(0))).alias("seq"),
        F.coalesce("previous", "_carried").alias("previous"))
