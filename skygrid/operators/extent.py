"""Extremes of columns, compared as numbers.

Numeric columns ignore null and NaN values.  Text columns (fields of a raw
text catalogue) are compared by their numeric value and returned as the
original text, so a value keeps its spelling; text that is not a number is
ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _extremes(df: DataFrame, col: str) -> tuple[Column, Column]:
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, T.StringType):
        value = F.trim(c).try_cast("double")
        usable = F.when(value.isNotNull() & ~F.isnan(value), c)
        return F.min_by(usable, F.when(usable.isNotNull(), value)), F.max_by(usable, F.when(usable.isNotNull(), value))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = F.when(~F.isnan(c), c)
    return F.min(c), F.max(c)


def column_extents(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with ``min_<col>`` and ``max_<col>`` for every column, in one pass."""
    aggs = []
    for col in cols:
        lo, hi = _extremes(df, col)
        aggs += [lo.alias(f"min_{col}"), hi.alias(f"max_{col}")]
    return df.agg(*aggs)
