"""Headerless, unquoted comma-separated catalogue text: reading and writing.

Catalogue deliveries and exports are plain text with one record per line, the
fields in declared column order and the bare word ``NULL`` for a missing
value.  Reading trims white space around fields, skips blank lines, types
every field with the declared schema and fails on a malformed record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_field_counts(spark: SparkSession, path: str, n_fields: int) -> None:
    """Raises ``ValueError`` when a non-blank line does not hold ``n_fields`` fields.

    A narrow scan of the raw lines; the typed reader alone may skip fields a
    query does not use, so the count is checked on the text itself.
    """
    lines = spark.read.text(path)
    bad = lines.where(~F.col("value").rlike(r"^\s*$")) \
        .where(F.size(F.split("value", ",", -1)) != n_fields).limit(1).collect()
    if bad:
        raise ValueError(f"record with a wrong field count in {path}: {bad[0]['value'][:80]!r}")


def read_catalog_text(spark: SparkSession, path: str, schema: T.StructType, check: bool = True) -> DataFrame:
    """Reads catalogue text with the declared schema.

    Fields are trimmed, ``NULL`` is null, blank lines are skipped and a value
    that does not parse as its type fails the read.  With ``check``, records
    with a wrong field count are rejected first.
    """
    if check:
        check_field_counts(spark, path, len(schema.fields))
    return (spark.read.schema(schema)
            .option("header", False).option("nullValue", "NULL").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
            .option("quote", "").option("escape", "")
            .csv(path))
