"""What the staged jobs leave behind, read back: reports, metadata, reduced tables and both presets."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry.operators import columns as COL
from flowsentry.operators import forest as FR
from flowsentry.operators.assembly import FeatureEncoder
from flowsentry.plans import features as FT
from flowsentry.plans import jobs as J
from flowsentry.plans import traffic as T

SMALL_FOREST = FR.ForestParams(num_trees=3, max_depth=5)


def csv_rows(spark, path):
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def test_evaluation_reports(spark, sf_small):
    run = J.evaluate_stage(spark, sf_small)
    rates = {r["Class"]: (r["Detection Rate"], r["False Alarm Rate"]) for r in csv_rows(spark, f"{run}/detection_rates").collect()}
    found = J.evaluate_model(spark, sf_small).collect()
    assert {r["class"]: (r.detection_rate, r.false_alarm_rate) for r in found} == rates
    cells = {(r.actual, r.predicted): r.n for r in J.forest_test_confusion(spark, sf_small).collect()}
    classes = {c for c, _ in cells}
    assert set(cells) == {(a, b) for a in classes for b in classes} and classes == set(rates)
    families = {r.family: r["rows"] for r in T.valid_with_family(spark, sf_small, "conn_test").groupBy("family").agg(F.count("*").alias("rows")).collect()}
    total = sum(families.values())
    for c in classes:
        actual, said = sum(cells[c, p] for p in classes), sum(cells[a, c] for a in classes)
        assert actual == families.get(c, 0)
        assert rates[c][0] == pytest.approx(cells[c, c] / actual if actual else 0) and rates[c][1] == pytest.approx((said - cells[c, c]) / (total - actual))
    accuracy = csv_rows(spark, f"{run}/test_accuracy").first()
    assert accuracy["rows"] == total and accuracy.accuracy == pytest.approx(sum(cells[c, c] for c in classes) / total)
    info = spark.read.json(f"{run}/threshold_info").first()
    assert (info.dos_threshold, info.probe_threshold) == (0.3, 0.3)


def test_run_metadata(spark, sf_small):
    run = J.prepare_stage(spark, sf_small)
    assert {r.label: r.family for r in spark.read.json(f"{run}/metadata/attack_mapping").collect()} == S.LABEL_TO_FAMILY
    assert {r.flag: r.description for r in spark.read.json(f"{run}/metadata/new_features").collect()} == S.FLAG_DESCRIPTIONS


def test_selected_features_and_reduced_tables(spark, sf_small):
    run = J.select_stage(spark, sf_small)
    scores = {r["rank"]: r.feature for r in J.select_features(spark, sf_small).collect()}
    chosen = [r.feature for r in spark.read.parquet(f"{run}/selected_features").orderBy("rank").collect()]
    assert chosen == [scores[k] for k in range(1, 26)]
    prepared = f"{J.prepare_stage(spark, sf_small)}"
    names = FeatureEncoder.load(spark, f"{prepared}/encoder").feature_names()
    at = [names.index(f) for f in chosen]
    want = Counter((r.record_id, r.split, tuple(r.features[k] for k in at)) for r in spark.read.parquet(f"{prepared}/features").where("split != 'test'").collect())
    assert Counter((r.record_id, r.split, tuple(r.features)) for r in spark.read.parquet(f"{run}/reduced").collect()) == want


def test_assembled_features_are_the_three_blocks(spark, sf_tiny):
    names = [r.feature_name for r in FT.one_hot_vocabulary(spark, sf_tiny).orderBy("position").collect()]
    scaled = [{r.record_id: tuple(r)[1:] for r in job(spark, sf_tiny).collect()} for job in (FT.zscore_scale, FT.minmax_scale)]
    raw = {r.record_id: r for r in FT.fit_rows(spark, sf_tiny).collect()}
    rows = FT.assemble_features(spark, sf_tiny).collect()
    assert len(rows) == FT.fit_rows(spark, sf_tiny).count()
    for r in rows:
        active = {f"{c}_{'nan' if raw[r.record_id][c] is None else raw[r.record_id][c]}" for c in S.CATEGORICAL_FIELDS}
        assert tuple(r.features) == scaled[0][r.record_id] + scaled[1][r.record_id] + tuple(float(n in active) for n in names)


def test_features_and_label_keep_the_key(spark):
    df = spark.createDataFrame([(1, 2.0, "DoS"), (1, 3.0, None)], "record_id long, x double, family string")
    rows, labels = COL.split_features_label(df)
    assert rows.columns == ["record_id", "x"] and sorted(map(tuple, labels.collect()), key=str) == [(1, "DoS"), (1, None)]


def test_presets(spark, sf_small):
    found = J.compare_presets(spark, sf_small, SMALL_FOREST).collect()
    support = {p: {r["class"]: r.support for r in found if r.preset == p and r.support} for p in ("reference", "strict")}
    assert support["reference"] == support["strict"] and len({r.preset for r in found}) == 2
    first, strict = J.PRESETS
    prepared = {p.name: J.prepare_stage(spark, sf_small, p) for p in J.PRESETS}
    # The strict statistics come from the train rows, the others from all training rows.
    counts = {p: spark.read.parquet(f"{run}/encoder/scaler").where("feature = 'src_bytes'").first().n for p, run in prepared.items()}
    split = Counter(r.split for r in spark.read.parquet(f"{prepared['strict']}/features").select("split").collect())
    assert counts == {"reference": split["train"] + split["val"], "strict": split["train"]}
    # Only a range of their own takes every feature of the test rows to 1 at most.
    most = {p: max(spark.read.parquet(f"{run}/features").where("split = 'test'").select(*(F.max(F.col("features")[len(S.NUMERIC_FEATURES) + k]) for k in range(len(S.NUMERIC_FEATURES)))).first()) for p, run in prepared.items()}
    assert most["reference"] == 1.0 < most["strict"]
    gains = [spark.read.parquet(f"{J.W.committed_run(spark, J._stage(spark, sf_small, 'gains', p))}/feature_gains") for p in J.PRESETS]
    assert all(g.count() == 84 for g in gains) and first.gain_block == 10_000 and strict.gain_block is None
