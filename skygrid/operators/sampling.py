"""Repeatable samples by hash order.

Rows are ordered by the MD5 of '<seed>:<key columns>' and the first ones
kept, so the same seed always gives the same sample and no randomness is
involved.  Selecting the ``size`` smallest distinct keys needs no full
deduplication: a key among the global ``size`` smallest is also among the
``size`` smallest of every task that holds it, so each task keeps only its own
top ``size`` distinct keys (Spark's window group limit runs inside the task,
before any shuffle) and the small remainder is deduplicated and cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skygrid.functions.ordering import md5_order_key


def hash_sample(df: DataFrame, key_cols: Sequence[str], size: int, seed: int, hash_col: str = "h",
                group_cols: Sequence[str] = ()) -> DataFrame:
    """The ``size`` distinct keys with the smallest hash (then key), per group.

    Returns the group columns, key columns and the hash.  Within a group,
    copies of a key are returned once.
    """
    keys, groups = list(key_cols), list(group_cols)
    order = [hash_col, *keys]
    rows = df.select(*groups, *keys, md5_order_key(seed, *keys).alias(hash_col))
    local = rows.withColumn("_task", F.spark_partition_id())
    per_task = Window.partitionBy("_task", *groups).orderBy(*order)
    local = local.withColumn("_r", F.dense_rank().over(per_task)).where(F.col("_r") <= size)
    distinct = local.select(*groups, *keys, hash_col).distinct()
    if not groups:
        return distinct.orderBy(*order).limit(size)
    final = Window.partitionBy(*groups).orderBy(*order)
    return distinct.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= size).drop("_r")
