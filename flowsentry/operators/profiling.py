"""Data-quality profiles of the capture tables.

Each profile is one or two hash aggregations.  Distinct-record counts
first collapse redelivered copies with a ``distinct`` on narrow columns
(copies are identical, so map-side partial de-duplication removes a hot
group of copies before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry.functions import rules as R


def missing_value_count(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per field: rows where it is NULL (or NaN for floating-point fields).

    One global aggregation over all fields, then an unpivot of its single row.
    """
    fields = S.RECORD_FIELDS if fields is None else fields
    wide = df.agg(*[F.count_if(R.is_missing(df, f)).alias(f"m{i}") for i, f in enumerate(fields)])
    pairs = ", ".join(f"'{f}', m{i}" for i, f in enumerate(fields))
    return wide.selectExpr(f"stack({len(fields)}, {pairs}) as (`column`, missing)")


def family_counts_by_sensor(df: DataFrame) -> DataFrame:
    """Distinct records and distinct valid records per (sensor_id, family).

    Expects ``family``.  NULL sensor_id forms its own group.
    """
    records = (df.select("record_id", "sensor_id", "family",
                         R.valid_connection(df).cast("int").alias("_valid"))
               .distinct())
    return (records.groupBy("sensor_id", "family")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("_valid").cast("long").alias("valid_records")))


def train_test_overlap(train_valid: DataFrame, test: DataFrame) -> DataFrame:
    """Per family of the valid training rows: distinct records and how many occur in the test capture."""
    train_ids = train_valid.select("record_id", "family").distinct()
    test_ids = test.select("record_id").distinct().withColumn("_hit", F.lit(1))
    return (train_ids.join(test_ids, "record_id", "left")
            .groupBy("family")
            .agg(F.count(F.lit(1)).alias("train_records"),
                 F.count("_hit").alias("in_test")))


def novel_test_labels(test_valid: DataFrame, train_valid: DataFrame) -> DataFrame:
    """Raw test labels that no valid training row carries, with rows and first capture time.

    Label comparison is exact and NULL-safe; the training side is reduced to
    its distinct labels before the anti join.
    """
    per_label = (test_valid.groupBy("label")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.min("captured_at").alias("first_captured_at")))
    seen = train_valid.select(F.col("label").alias("_seen")).distinct()
    novel = per_label.join(seen, per_label["label"].eqNullSafe(seen["_seen"]), "left_anti")
    return novel.select("label", R.family_of(F.col("label")).alias("family"),
                        "rows", "first_captured_at")
