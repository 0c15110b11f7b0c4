"""Feature tables written as CSV and read back."""

from __future__ import annotations

import csv
import glob
import gzip
import math

from flowsentry.operators.assembly import FeatureEncoder
from flowsentry.plans import jobs
from flowsentry.sources.feature_csv import read_feature_csv, write_feature_csv


def plain(rows, label):
    return sorted(((r.record_id, r[label], tuple(map(repr, r.features))) for r in rows), key=repr)


def test_names_and_values_survive(spark, tmp_path):
    """Names and numbers are made up for the test."""
    names = ["a,b", 'say "x"', "two\nlines", " blank ", "http", "HTTP", "dotted.name"]
    rows = [(1, "train", "DoS", [0.1 + 0.2, None, math.nan, -0.0, 5e-324, 1.7976931348623157e308, math.inf]), (2, "train", "normal", [None] * 7),
            (1, "train", "DoS", [1 / 3, 2.0, 3.0, 1e22, 1e-7, -math.inf, 123456789.123]), (3, "val", "Probe", [0.0] * 7)]
    table = spark.createDataFrame(rows, "record_id long, split string, family string, features array<double>")
    table.write.partitionBy("split").parquet(f"{tmp_path}/features")
    write_feature_csv(spark, f"{tmp_path}/features", names, "train", f"{tmp_path}/train")
    back = read_feature_csv(spark, f"{tmp_path}/train", 7)
    assert plain(back.collect(), "attack") == plain(table.where("split = 'train'").collect(), "family")
    for file in glob.glob(f"{tmp_path}/train/*.csv"):
        with open(file, newline="") as lines:
            assert next(csv.reader(lines)) == ["record_id", "attack", *names]


def test_exported_tables_equal_prepared_ones(spark, sf_tiny):
    prepared, exported = jobs.prepare_dataset(spark, sf_tiny).collect(), jobs.export_feature_csv(spark, sf_tiny).collect()
    for split in ("train", "val", "test"):
        rows = [r for r in exported if r.split == split]
        assert rows and plain(rows, "attack") == plain([r for r in prepared if r.split == split], "family")


def test_exported_files_are_small_and_open_with_common_tools(spark, sf_tiny):
    jobs.export_feature_csv(spark, sf_tiny)
    run = jobs.W.committed_run(spark, jobs._stage(spark, sf_tiny, "feature_csv", jobs.PREPARED))
    names = FeatureEncoder.load(spark, f"{jobs.prepare_stage(spark, sf_tiny)}/encoder").feature_names()
    files = glob.glob(f"{run.removeprefix('file:')}/test/*.csv.gz")
    assert files
    for file in files:
        with gzip.open(file, "rt", newline="") as lines:
            assert next(csv.reader(lines)) == ["record_id", "attack", *names]
