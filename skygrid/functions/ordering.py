"""Expressions for composite sort keys and for placing rows between frozen keys.

A sort key is a tuple of columns compared left to right.  Frozen keys (the
splitters of a bucketing, or the first key of each part of a split) are turned
into literal arrays, and a row's position among them is found with a binary
search made of ``log2(len)`` stacked projections.  Everything stays inside the
JVM and inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_literal(value, dtype: T.DataType) -> str:
    """Exact SQL text of a literal of the given type.

    Doubles use Python's shortest round-trip spelling with the ``D`` suffix, so
    the literal parses back to the very same double.
    """
    if value is None:
        return f"CAST(NULL AS {dtype.simpleString()})"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = float(value)
        if v != v or v in (float("inf"), float("-inf")):
            return f"CAST('{v}' AS DOUBLE)"
        return f"({v!r}D)" if repr(v).startswith("-") else f"{v!r}D"
    if isinstance(dtype, T.LongType):
        return f"{int(value)}L"
    if isinstance(dtype, T.IntegerType):
        return f"CAST({int(value)} AS INT)"
    if isinstance(dtype, T.ShortType):
        return f"{int(value)}S"
    if isinstance(dtype, T.StringType):
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(dtype, T.BooleanType):
        return "true" if value else "false"
    if isinstance(dtype, T.StructType):
        fields = (f"'{f.name}', {sql_literal(v, f.dataType)}" for f, v in zip(dtype.fields, value))
        return f"named_struct({', '.join(fields)})"
    return f"CAST('{value}' AS {dtype.simpleString()})"


def sql_struct(values: Sequence, types: Sequence[T.DataType], prefix: str = "k") -> str:
    fields = ", ".join(f"'{prefix}{i}', {sql_literal(v, t)}" for i, (v, t) in enumerate(zip(values, types)))
    return f"named_struct({fields})"


def key_struct(cols: Sequence[str]) -> Column:
    """The composite key of a row as a struct with positional field names."""
    return F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)])


def literal_key(values: Sequence, types: Sequence[T.DataType]) -> Column:
    """A literal struct comparable with :func:`key_struct` of the same columns."""
    return F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(values, types))])


def column_types(df: DataFrame, cols: Sequence[str]) -> list[T.DataType]:
    fields = {f.name: f.dataType for f in df.schema.fields}
    return [fields[c] for c in cols]


def padded_length(count: int) -> int:
    """Smallest 2^L - 1 that holds ``count`` keys (at least 1)."""
    size = 1
    while size < count:
        size = size * 2 + 1
    return size


def literal_key_array(keys: Sequence[Sequence], types: Sequence[T.DataType], length: int) -> Column:
    """A sorted literal array of keys padded to ``length`` by repeating its last key.

    Repeating the last key keeps the array sorted; rows at or above it simply
    skip the padded (empty) buckets.
    """
    if not keys:
        raise ValueError("no keys to search")
    padded = list(keys) + [keys[-1]] * (length - len(keys))
    return F.expr(literal_key_array_sql(padded, types))


def literal_key_array_sql(keys: Sequence[Sequence], types: Sequence[T.DataType]) -> str:
    return "array(" + ", ".join(sql_struct(k, types) for k in keys) + ")"


def count_keys_at_most(df: DataFrame, key: Column, keys: Column, length: int, out: str) -> DataFrame:
    """Adds ``out``: how many entries of the sorted literal array ``keys`` (of
    size ``length`` = 2^L - 1) are <= ``key``.  Null ``keys`` give 0.

    The search is a chain of L projections, each halving the candidate range.
    """
    df = df.withColumn(out, F.lit(0))
    step = (length + 1) // 2
    while step >= 1:
        cand = F.col(out) + F.lit(step)
        df = df.withColumn(out, F.when(key >= F.try_element_at(keys, cand), cand).otherwise(F.col(out)))
        step //= 2
    return df


def md5_order_key(seed: int, *cols: str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<c1>:<c2>...'`` with integers in plain
    decimal: a repeatable pseudo-random order for sampling."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))
