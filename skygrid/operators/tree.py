"""Recursive median splitting: a k-d tree of key-ordered halves.

Each node splits its m rows so the lower child takes the first ``floor(m/2)``
in the order of the node's axis, the axes alternating with depth.  Node ids
carry their path with a leading 1 bit (root = 1, children 2n and 2n+1), so a
node's depth is its bit length minus one.

Every level is one exact median selection for all its nodes at once (see
``rank``); rows are then relabelled by a narrow comparison with their node's
median key.  Child sizes are known exactly, so later levels skip counting.
Once a level has more nodes than can be listed on the driver, the nodes are
small and many: each level is then a window per node (one shuffle, spread
over the nodes), checkpointed to cut the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skygrid.operators.rank import (
    MAX_GROUPS,
    ROW_POS,
    assign_by_cuts,
    plan_ranking,
    rows_at_ranks,
    with_row_position,
)
from skygrid.session import checkpoint_root

NODE = "_node"


def _depth(node: int) -> int:
    return node.bit_length() - 1


def median_tree(
    df: DataFrame,
    axes: Sequence[Sequence[str]],
    max_depth: int | None = None,
    capacity: int | None = None,
    check_cols: Sequence[str] = (),
    max_groups: int = MAX_GROUPS,
) -> DataFrame:
    """Adds ``_node``: the id of each row's leaf.

    ``axes[d % len(axes)]`` is the order used at depth d.  Splitting stops at
    ``max_depth`` or, with ``capacity``, for nodes holding at most that many
    rows.  Raises ``ValueError`` on a null or NaN key.
    """
    if max_depth is None and capacity is None:
        raise ValueError("give max_depth, capacity or both")
    if capacity is not None and capacity < 1:
        raise ValueError("capacity must be at least 1")
    cur = with_row_position(df).withColumn(NODE, F.lit(1).cast("long"))
    sizes: dict[tuple, int] | None = None
    depth = 0
    while max_depth is None or depth < max_depth:
        if sizes is not None and len(sizes) > max_groups:
            return _split_by_windows(cur, axes, depth, max_depth, capacity).drop(ROW_POS)
        order = list(axes[depth % len(axes)])
        layout = plan_ranking(cur, order, [NODE], sizes=sizes,
                              check_cols=[c for a in axes for c in a] if sizes is None else ())
        sizes = dict(layout.group_sizes)
        active = {g: m for g, m in sizes.items()
                  if _depth(g[0]) == depth and (capacity is None or m > capacity)}
        if not active:
            break
        want = {g: [m // 2 + 1] for g, m in active.items() if m >= 2}
        found = rows_at_ranks(cur, layout, want)
        cuts = {g: [found[(g, r[0])]] for g, r in want.items()}
        if cuts:
            cur = assign_by_cuts(cur, layout, cuts, "_bit")
        else:
            cur = cur.withColumn("_bit", F.lit(1).cast("long"))
        singles = [g[0] for g, m in active.items() if m < 2]
        bit = F.when(F.col(NODE).isin(singles), F.lit(1)).otherwise(F.col("_bit")) if singles else F.col("_bit")
        ids = [g[0] for g in active]
        cur = cur.withColumn(
            NODE, F.when(F.col(NODE).isin(ids), F.col(NODE) * 2 + bit).otherwise(F.col(NODE))
        ).drop("_bit")
        nxt = {}
        for g, m in sizes.items():
            if g in active:
                low = m // 2
                if low:
                    nxt[(g[0] * 2,)] = low
                nxt[(g[0] * 2 + 1,)] = m - low
            else:
                nxt[g] = m
        sizes = nxt
        depth += 1
    return cur.drop(ROW_POS)


def _split_by_windows(cur: DataFrame, axes, depth: int, max_depth: int | None, capacity: int | None) -> DataFrame:
    """Continues splitting with a window per node: rank and size of each row in
    its node, then the row's side of the median.  Each level is checkpointed."""
    spark = cur.sparkSession
    checkpoint_root(spark)
    node_depth = F.length(F.bin(F.col(NODE))) - 1
    while max_depth is None or depth < max_depth:
        order = list(axes[depth % len(axes)])
        by_node = Window.partitionBy(NODE)
        k = F.row_number().over(by_node.orderBy(*order, ROW_POS))
        m = F.count(F.lit(1)).over(by_node)
        cur = cur.withColumn("_k", k).withColumn("_m", m)
        active = node_depth == depth
        if capacity is not None:
            active = active & (F.col("_m") > capacity)
        bit = (F.col("_k") > F.floor(F.col("_m") / 2)).cast("long")
        cur = cur.withColumn("_active", active)
        split_any = cur.where("_active").limit(1).count() > 0
        if not split_any:
            return cur.drop("_k", "_m", "_active")
        cur = cur.withColumn(NODE, F.when(F.col("_active"), F.col(NODE) * 2 + bit).otherwise(F.col(NODE))) \
            .drop("_k", "_m", "_active").checkpoint()
        depth += 1
    return cur


def leaf_boxes(tree: DataFrame, decl: str = "decl", ra: str = "ra") -> DataFrame:
    """Size and box of every non-empty leaf, keyed by ``_node``."""
    return tree.groupBy(NODE).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min(decl).alias("min_decl"), F.max(decl).alias("max_decl"),
        F.min(ra).alias("min_ra"), F.max(ra).alias("max_ra"),
    )
