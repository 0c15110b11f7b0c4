"""Parsing of raw capture text lines into typed connection records.

A capture line is 42 comma-separated fields in record order.  Parsing is a
single projection of built-in string functions (split, regular-expression
tests and safe casts), so it runs inside generated code, never fails a job
on bad input, and works the same on a batch table and on a stream.

Rules:
- one trailing carriage return is dropped; a line that is then empty is blank;
- a well-formed line has exactly 42 fields;
- an integer field is empty or an optional '-' and digits within BIGINT range;
- a rate field is empty, 'NaN', or a plain decimal ('-'? digits with an
  optional fraction, or '.' and digits);
- empty fields and 'NaN' become NULL; text fields are kept exactly, and an
  empty text field becomes NULL.
A line that is not blank and not well-formed is quarantined with the first
rule it breaks: ``field_count``, ``bad_integer`` or ``bad_rate``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry import schema as S

INTEGER_PATTERN = r"^-?[0-9]+\z"
RATE_PATTERN = r"^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"
KEY_COLUMNS = ["line_id", "file_name", "line_no"]


def _field(i: int) -> Column:
    return F.try_element_at(F.col("_fields"), F.lit(i + 1))


def _int_ok(raw: Column) -> Column:
    return (raw == "") | (raw.rlike(INTEGER_PATTERN) & raw.try_cast("bigint").isNotNull())


def _rate_ok(raw: Column) -> Column:
    return (raw == "") | (raw == "NaN") | raw.rlike(RATE_PATTERN)


def _positions(names: list[str]) -> list[int]:
    return [i for i, f in enumerate(S.RECORD_FIELDS) if f in names]


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_text`` (line without one trailing CR), ``_fields`` and ``reason``.

    reason is NULL for a well-formed line, 'blank' for a blank one, else the
    first broken rule.  The line is split once; the integer and rate checks
    are one higher-order ``exists`` each over the fields of that kind, which
    keeps the generated code small whatever the number of fields.
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    # The split is produced by a generator so that the optimizer cannot copy it
    # into every field expression (or into a pushed-down filter): each line is
    # split exactly once.
    df = lines.withColumn("_text", text) \
        .select("*", F.explode(F.array(F.split(F.col("_text"), ",", -1))).alias("_fields"))
    ints = F.array(*[_field(i) for i in _positions(S.INTEGER_FIELDS)])
    rates = F.array(*[_field(i) for i in _positions(S.RATE_FIELDS)])
    int_bad = F.exists(ints, lambda x: ~F.coalesce(_int_ok(x), F.lit(False)))
    rate_bad = F.exists(rates, lambda x: ~F.coalesce(_rate_ok(x), F.lit(False)))
    reason = (F.when(F.col("_text") == "", F.lit("blank"))
              .when(F.size("_fields") != len(S.RECORD_FIELDS), F.lit("field_count"))
              .when(int_bad, F.lit("bad_integer"))
              .when(rate_bad, F.lit("bad_rate")))
    return df.withColumn("reason", reason)


def typed_fields() -> list[Column]:
    """The 42 record fields typed from ``_fields`` of a well-formed line."""
    cols = []
    for i, name in enumerate(S.RECORD_FIELDS):
        raw = _field(i)
        if name in S.INTEGER_FIELDS:
            value = F.when(raw == "", F.lit(None)).otherwise(raw.try_cast("bigint")).cast("bigint")
        elif name in S.RATE_FIELDS:
            value = F.when((raw == "") | (raw == "NaN"), F.lit(None)).otherwise(raw.try_cast("double")).cast("double")
        else:
            value = F.when(raw == "", F.lit(None)).otherwise(raw).cast("string")
        cols.append(value.alias(name))
    return cols


def parse_capture_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines as typed records: line_id, file_name, line_no and the 42 fields."""
    c = classify_lines(lines)
    return c.where(F.col("reason").isNull()).select(*KEY_COLUMNS, *typed_fields())


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that fail parsing, with the first rule broken and the original text."""
    c = classify_lines(lines)
    return c.where(F.col("reason").isNotNull() & (F.col("reason") != "blank")) \
        .select(*KEY_COLUMNS, "reason", "line")


def capture_ingest_audit(lines: DataFrame) -> DataFrame:
    """Per capture file: lines, blank, parsed, rejected and valid connections."""
    from flowsentry.functions import rules as R
    c = classify_lines(lines)
    typed = c.select("file_name", "reason", *typed_fields())
    valid = F.col("reason").isNull() & R.valid_connection(typed)
    return typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason") == "blank").alias("blank"),
        F.count_if(F.col("reason").isNull()).alias("parsed"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "blank")).alias("rejected"),
        F.count_if(valid).alias("valid"))
