"""Column operators and the comma-separated log reader (write, read back, compare)."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry.operators import columns as C
from flowsentry.plans.traffic import valid_with_family
from flowsentry.sources.tables import read_table


def test_align_schema_adds_drops_and_orders(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "a long, b double, extra string")
    out = C.align_schema(df, ["b", "c", "a"])
    assert out.columns == ["b", "c", "a"]
    assert tuple(out.first()) == (2.0, 0, 1)


def test_select_by_role_and_projection(spark):
    df = spark.createDataFrame([(1, 0.1, 0.2, 0.3)], "record_id long, z_a double, mm_a double, z_b double")
    assert C.select_by_role(df, "z_").columns == ["z_a", "z_b"]
    assert C.project_selected(df, ["mm_a", "z_a"], keep=["record_id"]).columns == ["record_id", "mm_a", "z_a"]
    arr = spark.createDataFrame([(7, [1.0, 2.0, 3.0])], "record_id long, features array<double>")
    got = C.selected_from_array(arr, ["f1", "f2", "f3"], ["f3", "f1"], keep=["record_id"]).first()
    assert tuple(got) == (7, 3.0, 1.0)


def test_numeric_columns_by_exclusion(spark, sf_small):
    df = read_table(spark, sf_small, "conn_test").select(*S.RECORD_FIELDS)
    assert C.numeric_columns(df) == S.NUMERIC_RECORD_FIELDS


def test_union_batches_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k long, v string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "v string, k long")
    assert sorted(map(tuple, C.union_batches([a, b, a]).collect())) == [(1, "x"), (1, "x"), (1, "x"), (2, "y")]


def test_read_feature_split_prunes(spark, sf_small):
    path = tempfile.mkdtemp(prefix="flowsentry-split-") + "/t"
    df = valid_with_family(spark, sf_small, "conn_train").select("record_id", "family")
    df.withColumn("split", F.when(F.col("record_id") % 2 == 0, "train").otherwise("val")) \
        .write.partitionBy("split").parquet(path)
    val = C.read_feature_split(spark, path, "val")
    assert val.where(F.col("split") != "val").count() == 0
    plan = val._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(split" in plan and "(split#" in plan
    assert val.count() == df.where(F.col("record_id") % 2 != 0).count()
