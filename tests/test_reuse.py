"""Committed outputs follow their input and parameters; filters reach the scan; reports are complete."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from flowsentry.operators import filtering as FIL
from flowsentry.operators import forest as FR
from flowsentry.plans import detector, jobs, model, monitoring, traffic
from flowsentry.sources.tables import read_table
from flowsentry.streaming import jobs as streams


@pytest.fixture
def captures(tmp_path, sf_tiny):
    for name in ("conn_train", "conn_test"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copyfile(f"{sf_tiny}/{name}.parquet", tmp_path / f"{name}.parquet" / "part-0.parquet")
    return tmp_path


def test_split_rows_follow_the_table(spark, captures):
    first = model.split_rows(spark, str(captures))
    n, files = first.count(), first.inputFiles()
    assert model.split_rows(spark, str(captures)).inputFiles() == files
    part = captures / "conn_train.parquet"
    shutil.copyfile(part / "part-0.parquet", part / "part-1.parquet")
    assert model.split_rows(spark, str(captures)).count() == 2 * n


def test_training_leaves_the_test_capture_alone(spark, captures):
    """The test capture is made unreadable for this test."""
    (captures / "conn_test.parquet" / "part-0.parquet").write_text("not a table")
    run = jobs.train_stage(spark, str(captures), FR.ForestParams(num_trees=2, max_depth=3))
    assert spark.read.parquet(f"{run}/validation_report").count()


def test_comparison_with_deployed_versions_writes_no_test_features(spark, captures, sf_tiny):
    shutil.copyfile(f"{sf_tiny}/detector_scores.parquet", captures / "detector_scores.parquet")
    monitoring.compare_with_deployed(spark, str(captures)).collect()
    assert jobs.W.committed_run(spark, jobs._stage(spark, str(captures), "prepare", jobs.PREPARED)) is None


def test_records_and_their_stored_features_score_alike(spark, sf_tiny):
    forest = model.trained_detector(spark, sf_tiny)
    rows = lambda df: sorted(tuple(r) for r in df.select("record_id", "probs").collect())
    stored = spark.read.parquet(f"{jobs.prepare_stage(spark, sf_tiny)}/features").where("split = 'test'")
    assert rows(forest.predict(traffic.valid_with_flags(spark, sf_tiny, "conn_test"))) == rows(jobs.score_prepared(forest, stored))


def test_any_forest_parameter_changes_the_key():
    keys = {FR.ForestParams(**p).key() for p in ({}, {"seed": 1}, {"min_instances_per_node": 9}, {"num_trees": 3}, {"max_bins": 32})}
    assert len(keys) == 5 and FR.ForestParams().key() == FR.ForestParams().key()


def test_validity_filter_reaches_the_scan(spark, sf_tiny):
    length = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(length)
    spark.conf.set(length, "2000")
    try:
        plan = FIL.filter_valid_connections(read_table(spark, sf_tiny, "conn_test"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(length, before)
    pushed = plan.split("PushedFilters: [")[1].split("]\n")[0]
    assert "protocol_type" in pushed and "GreaterThan(src_bytes,0)" in pushed and "GreaterThan(dst_bytes,0)" in pushed


def test_detector_pairs_use_hash_aggregation(spark, sf_tiny):
    plan = detector.evaluation_pairs(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_training_order_ignores_the_input_partitions(spark):
    rows = spark.range(500).withColumnRenamed("id", "record_id")
    place = lambda df: sorted(map(tuple, FR.spread(df).select("record_id", F.spark_partition_id()).collect()))
    assert place(rows.repartition(3)) == place(rows.repartition(11))


def test_evaluation_writes_its_confusion_matrix(spark, captures):
    run = jobs.evaluate_stage(spark, str(captures), FR.ForestParams(num_trees=3, max_depth=4))
    cells = spark.read.parquet(f"{run}/confusion_matrix")
    assert cells.agg(F.sum("n")).first()[0] == jobs.prepare_dataset(spark, str(captures)).where("split = 'test'").count()


def test_only_a_missing_stream_output_is_empty(spark, tmp_path):
    schema = spark.range(1).schema
    assert streams._empty_or_read(spark, str(tmp_path / "none"), schema).count() == 0
