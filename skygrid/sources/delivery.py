"""Parsing delivered detection files: raw text lines into typed Source rows.

A delivery line is one physical line of a headerless, unquoted,
comma-separated file.  Cleaning drops one leading byte-order mark and one
trailing carriage return; a line that is then empty or white space is blank
and skipped.  Other lines are split on commas and every field is trimmed; the
bare word ``NULL`` is a missing value.  A record is accepted when it has
exactly the declared number of fields, every present field parses as its
declared type (integers as plain digits with an optional sign, doubles in
decimal or exponent notation, no NaN or infinity words) and every NOT NULL
column is present.  Otherwise the line is rejected with the first reason that
applies: ``field_count``, ``bad_value`` or ``missing_required``.

All checks are built-in column expressions, so parsing runs in the JVM, one
pass over the lines, with no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skygrid.schemas import SOURCE_COLUMNS, SOURCE_REQUIRED

# Accepted spellings: integers are plain digits with an optional sign; doubles
# are decimal or exponent notation.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_INTEGER_TYPES = {"bigint", "int", "smallint"}


def clean_text(line: Column) -> Column:
    """The line without one leading byte-order mark and one trailing CR."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def is_blank(text: Column) -> Column:
    return text.rlike(r"^\s*$")


# White space trimmed around fields: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def _trim_null(x: Column) -> Column:
    return F.nullif(F.btrim(x, F.lit(WHITE_SPACE)), F.lit("NULL"))


def trimmed_field(fields: Column, position: int) -> Column:
    """Field ``position`` (from 0) trimmed of white space; null when missing
    or when it is the word NULL."""
    return _trim_null(F.try_element_at(fields, F.lit(position + 1)))


def parse_value(text: Column, kind: str) -> Column:
    """The typed value of a field, or null when it does not parse."""
    pattern = INTEGER_PATTERN if kind in _INTEGER_TYPES else DOUBLE_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(kind))


# Type codes of declared columns, used to check every field in one pass.
_KIND_CODES = {"bigint": 0, "int": 1, "smallint": 2, "double": 3}


def _parses(x: Column, code: Column) -> Column:
    return (
        F.when(code == 3, x.rlike(DOUBLE_PATTERN))
        .when(code == 0, x.rlike(INTEGER_PATTERN) & x.try_cast("bigint").isNotNull())
        .when(code == 1, x.rlike(INTEGER_PATTERN) & x.try_cast("int").isNotNull())
        .otherwise(x.rlike(INTEGER_PATTERN) & x.try_cast("smallint").isNotNull())
    )


# Numbers with so few digits fit their type without a look at their value.
_SAFE_DIGITS = {"bigint": 18, "int": 9, "smallint": 4}


def plain_record_pattern(columns: Sequence[tuple[str, str]], required: Sequence[str]) -> str:
    """One pattern for a whole line whose fields are all sure to be accepted.

    Nothing in it steps back, so a line is read once.  A line that it does not match may still be good."""
    space = r"[ \t\n\r\f\x0B]*+"
    fields = []
    for name, kind in columns:
        value = (f"[+-]?+[0-9]{{1,{_SAFE_DIGITS[kind]}}}+" if kind in _INTEGER_TYPES
                 else "[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+")
        fields.append(space + (value if name in set(required) else f"(?:NULL|{value})") + space)
    return r"\A" + ",".join(fields) + r"\z"


def parse_lines(lines: DataFrame, columns: Sequence[tuple[str, str]] = SOURCE_COLUMNS,
                required: Sequence[str] = SOURCE_REQUIRED, keep: Sequence[str] = ()) -> DataFrame:
    """Classifies every delivery line.

    Input columns: ``file_id``, ``line_no``, ``line``.  Output adds ``blank``
    (boolean), ``n_fields``, ``reason`` (null for an accepted or blank line)
    and ``fields``, the trimmed field texts with NULL as null; ``keep`` columns
    pass through.  Every field gets one status code in a single pass over the
    field array (0 fine, 1 a required field missing, 2 unparsable), so the plan
    stays the same size whatever the number of columns.
    """
    kinds = F.array(*[F.lit(_KIND_CODES[kind]) for _, kind in columns])
    needed = F.array(*[F.lit(name in set(required)) for name, _ in columns])
    text = clean_text(F.col("line"))
    # Trimming comes in a step of its own, so that each field is trimmed once.
    trimmed = F.transform(F.split(text, ",", -1), lambda x: F.btrim(x, F.lit(WHITE_SPACE)))
    staged = lines.select(
        "file_id", "line_no", "line", *keep,
        is_blank(text).alias("blank"),
        F.size(F.split(text, ",", -1)).alias("n_fields"),
        F.transform(trimmed, lambda x: F.nullif(x, F.lit("NULL"))).alias("fields"),
    )
    codes = F.transform("fields", lambda x, i: (
        F.when(x.isNull(), F.when(F.try_element_at(needed, i + 1), F.lit(1)).otherwise(F.lit(0)))
        .when(_parses(x, F.try_element_at(kinds, i + 1)), F.lit(0))
        .otherwise(F.lit(2))))
    # The worst code names the reason, so the fields are checked once per line, and only where the line as a whole
    # does not show that all are fine.
    plain = clean_text(F.col("line")).rlike(plain_record_pattern(columns, required))
    staged = staged.select("*", F.when(plain, F.lit(0)).otherwise(F.array_max(codes)).alias("_worst"))
    reason = (
        F.when(F.col("blank"), F.lit(None))
        .when(F.col("n_fields") != len(columns), F.lit("field_count"))
        .otherwise(F.try_element_at(F.array(F.lit("missing_required"), F.lit("bad_value")),
                                    F.nullif(F.col("_worst"), F.lit(0))))
    )
    return staged.select("file_id", "line_no", "line", *keep, "blank", "n_fields", reason.alias("reason"),
                         "fields")


def typed_record(text: Column, columns: Sequence[tuple[str, str]] = SOURCE_COLUMNS) -> Column:
    """The declared columns of a cleaned, already accepted line, as one struct.

    Accepted lines hold exactly the declared fields, plain numbers or NULL and
    no quotes, so Spark's CSV field parser types them exactly as checked.
    """
    ddl = ", ".join(f"`{name}` {kind}" for name, kind in columns)
    options = {"nullValue": "NULL", "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true",
               "quote": "\u0000", "mode": "PERMISSIVE"}
    return F.from_csv(text, ddl, options)


def accepted_records(parsed: DataFrame, columns: Sequence[tuple[str, str]] = SOURCE_COLUMNS,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Accepted lines: ``file_id``, ``line_no``, ``keep`` columns and the typed record."""
    ok = parsed.where(~F.col("blank") & F.col("reason").isNull())
    return ok.select("file_id", "line_no", *keep, typed_record(clean_text(F.col("line")), columns).alias("_rec")) \
        .select("file_id", "line_no", *keep, *[F.col(f"_rec.{name}").alias(name) for name, _ in columns])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected non-blank lines with the line as received and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")


def reconcile(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: declared record count against the blank, accepted
    and rejected lines found.  Files without lines appear with zeros."""
    counts = parsed.groupBy("file_id").agg(
        F.sum(F.col("blank").cast("long")).alias("blank_lines"),
        F.sum((~F.col("blank") & F.col("reason").isNull()).cast("long")).alias("accepted"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("rejected"),
    )
    out = files.select("file_id", "declared_lines").join(counts, "file_id", "left").fillna(
        0, ["blank_lines", "accepted", "rejected"])
    return out.select(
        "file_id", "declared_lines",
        F.col("blank_lines").cast("long"), F.col("accepted").cast("long"), F.col("rejected").cast("long"),
        ((F.col("accepted") + F.col("rejected")) == F.col("declared_lines")).alias("matches"),
    )


def project_keys(lines: DataFrame, positions: dict[str, tuple[int, str]]) -> DataFrame:
    """Reads chosen fields by position from non-blank lines, without validating
    the rest of the record.  ``positions`` maps an output name to (field
    position from 0, declared type); a missing or unparsable field is null."""
    text = clean_text(F.col("line"))
    staged = lines.where(~is_blank(text)).select(
        "file_id", "line_no", F.split(text, ",", -1).alias("_fields"))
    return staged.select(
        "file_id", "line_no",
        *[parse_value(trimmed_field(F.col("_fields"), pos), kind).alias(name)
          for name, (pos, kind) in positions.items()],
    )


def ingest(parsed: DataFrame, files: DataFrame, staging: str, quarantine: str, report: str) -> None:
    """Writes accepted records (all typed columns) to the staging table, the
    rejected lines with their reason to the quarantine table, and the per-file
    reconciliation report.  Each output is a new folder."""
    accepted_records(parsed).write.mode("errorifexists").parquet(staging)
    rejected_lines(parsed).write.mode("errorifexists").parquet(quarantine)
    reconcile(parsed, files).write.mode("errorifexists").parquet(report)
