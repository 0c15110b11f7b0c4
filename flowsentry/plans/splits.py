"""Sampling jobs: the exact stratified train/validation split, split sizes and the resample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry import session as W
from flowsentry.operators import encoding as ENC
from flowsentry.operators import sampling as SMP
from flowsentry.plans.traffic import valid_with_family, valid_with_flags

VALIDATION_FRACTION = 0.2
RESAMPLE_SIZE = 100_000


def split_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid training rows with flags, family and a seeded exact 80/20 ``split``."""
    return SMP.stratified_split(valid_with_flags(spark, root, "conn_train"), VALIDATION_FRACTION,
                                seed=S.DEFAULT_SEED)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """record_id, family and split of each valid training row, written partitioned by split."""
    out = split_training_rows(spark, root).select("record_id", "family", "split")
    path = W.workspace_for(spark, root) + "/splits/stratified_split"
    out.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("record_id", "family", "split")


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and feature columns of the train, validation and test feature tables."""
    train = valid_with_flags(spark, root, "conn_train")
    vocab = ENC.fit_vocabulary(train, S.CATEGORICAL_FIELDS)
    width = 2 * len(S.NUMERIC_FEATURES) + vocab.size()
    split = SMP.stratified_split(train, VALIDATION_FRACTION).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    test = valid_with_family(spark, root, "conn_test").agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("test").alias("split"), "rows")
    return split.unionByName(test).select("split", "rows", F.lit(width).cast("int").alias("features"))


def stratified_resample(spark: SparkSession, root: str) -> DataFrame:
    """Exactly 100,000 draws with replacement in family proportion, or all rows when there are fewer."""
    rows = valid_with_family(spark, root, "conn_train").select("record_id", "family")
    return SMP.stratified_resample(rows, RESAMPLE_SIZE, seed=S.DEFAULT_SEED)
