"""Approximate order statistics from mergeable sketches, without ranking rows.

``percentile_approx`` keeps a bounded quantile summary per task and merges
them, so splitters cost one aggregation whatever the table size.  A value
repeated by many rows (a heavily observed position) can hold more than a
part's share; such a tie group is itself cut by a second quantile of the
tie-break column, so part sizes stay close to ``n / N``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygrid.functions.ordering import column_types, count_keys_at_most, key_struct, literal_key_array, padded_length

# Relative rank accuracy 1 / ACCURACY of the quantile summaries.
ACCURACY = 20000

_LONG_MIN = -(1 << 63)


def quantile_splitters(df: DataFrame, col: str, n_parts: int, accuracy: int = ACCURACY) -> list:
    """Values of ``col`` near the ranks i*n/N, i = 1..N-1, each a value present
    in the column; rank error at most n / accuracy."""
    qs = [i / n_parts for i in range(1, n_parts)]
    row = df.agg(F.percentile_approx(col, qs, accuracy).alias("q")).collect()[0]
    return list(row["q"] or [])


def approx_equi_depth(df: DataFrame, order_cols: Sequence[str], n_parts: int, out: str = "part_id",
                      accuracy: int = ACCURACY) -> DataFrame:
    """Adds ``out``: an order-preserving part in 0..N-1 with sizes near n/N.

    ``order_cols`` is (key, tie-break, ...); rows with equal composite keys
    always share a part.  Three small aggregation jobs, then a narrow binary
    search per row.
    """
    key, tie = order_cols[0], order_cols[1]
    if n_parts == 1:
        return df.withColumn(out, F.lit(0).cast("long"))
    values = quantile_splitters(df, key, n_parts, accuracy)
    if not values:
        return df.withColumn(out, F.lit(0).cast("long"))
    sums = []
    for i, v in enumerate(values):
        sums += [F.sum((F.col(key) < F.lit(v)).cast("long")).alias(f"lt{i}"),
                 F.sum((F.col(key) == F.lit(v)).cast("long")).alias(f"eq{i}")]
    stats = df.agg(F.count(F.lit(1)).alias("n"), *sums).collect()[0]
    n = stats["n"]
    splits = []
    ties = {}
    for i, v in enumerate(values):
        target = (i + 1) * n / n_parts
        lt, eq = stats[f"lt{i}"], stats[f"eq{i}"]
        if eq and lt < target < lt + eq and (target - lt) > 1:
            ties[i] = (v, (target - lt) / eq)
        splits.append([v, _LONG_MIN])
    if ties:
        aggs = [F.percentile_approx(F.when(F.col(key) == F.lit(v), F.col(tie)), q, accuracy).alias(f"t{i}")
                for i, (v, q) in ties.items()]
        row = df.agg(*aggs).collect()[0]
        for i in ties:
            if row[f"t{i}"] is not None:
                splits[i][1] = row[f"t{i}"]
    keys = [tuple(s) + (_LONG_MIN,) * (len(order_cols) - 2) for s in sorted(map(tuple, splits))]
    types = column_types(df, order_cols)
    length = padded_length(len(keys))
    arr = literal_key_array(keys, types, length)
    tmp = out + "_raw"
    df = count_keys_at_most(df, key_struct(order_cols), arr, length, tmp)
    return df.withColumn(out, F.least(F.col(tmp), F.lit(len(keys))).cast("long")).drop(tmp)
