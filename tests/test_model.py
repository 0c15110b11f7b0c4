"""Forest invariants at small scale and quality floors at the larger scale."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsentry.operators import forest as FR
from flowsentry.operators.assembly import FeatureEncoder
from flowsentry.operators.encoding import Vocabulary
from flowsentry.operators.scaling import NumericStats
from flowsentry.plans import jobs as J
from flowsentry.plans import model as MD
from flowsentry.plans import splits as SP


@pytest.fixture(scope="module")
def sf_large():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_validation_rows_are_the_split(spark, sf_small):
    pred = MD.train_random_forest(spark, sf_small).collect()
    split = SP.stratified_split(spark, sf_small).where("split = 'val'").collect()
    assert Counter((r.record_id, r.actual) for r in pred) == Counter((r.record_id, r.family) for r in split)


def test_probabilities_sum_to_one(spark, sf_small):
    rows = MD.predict_probabilities(spark, sf_small).collect()
    classes = {tuple(r.classes) for r in rows}
    assert len(classes) == 1 and list(next(iter(classes))) == sorted(next(iter(classes)))
    for r in rows:
        assert all(0.0 <= p <= 1.0 for p in r.probs)
        assert abs(sum(r.probs) - 1.0) < 1e-9


def test_copies_get_equal_predictions(spark, sf_small):
    rows = MD.predict_class(spark, sf_small).collect()
    seen = {}
    for r in rows:
        assert seen.setdefault(r.record_id, r.predicted) == r.predicted


def test_reloaded_model_predicts_identically(spark, sf_small):
    rows = MD.save_load_model(spark, sf_small).collect()
    assert rows and all(r.predicted_saved == r.predicted_reloaded for r in rows)


def test_rows_sorted_for_training_do_not_widen_with_the_vocabulary(spark, monkeypatch):
    """Made-up prepared rows with 300 services, one missing value and one service that the vocabulary lacks."""
    services = [f"s{i:03}" for i in range(300)]
    stats = NumericStats(["x"], [300], [0.0], [1.0], [0.0], [300.0])
    encoder = FeatureEncoder(["x"], stats, Vocabulary(["flag", "service"], {"flag": ["SF", None], "service": services}), {"x": 1.0})
    rows = [(i, "DoS" if i % 2 else "Normal", [None if i == 5 else float(i), i / 300, 1.0, 0.0, *(float(k == i and i != 7) for k in range(300))], None) for i in range(300)]
    train = spark.createDataFrame(rows, "record_id long, family string, features array<double>, training_range array<double>")
    back = train.select("record_id", encoder.packed(F.col("features")).alias("p")).select("record_id", encoder.unpacked(F.col("p")).alias("features"))
    assert {r.record_id: r.features for r in back.collect()} == {r[0]: r[2] for r in rows}
    sorted_rows, spread = [], FR.spread
    monkeypatch.setattr(FR, "spread", lambda df, *ids: sorted_rows.append(df) or spread(df, *ids))
    model = J.fit_prepared(train, encoder, FR.ForestParams(num_trees=1, max_depth=2))
    assert model.forest.numFeatures == 304
    assert sorted_rows[0].select(F.max(F.length(F.to_json(F.struct("features"))))).first()[0] < 100


def test_importances(spark, sf_small):
    rows = MD.forest_feature_importance(spark, sf_small).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 21))
    imp = [r.importance for r in rows]
    assert all(v >= 0 for v in imp) and imp == sorted(imp, reverse=True) and sum(imp) <= 1 + 1e-9
    assert len({r.feature for r in rows}) == 20


def test_out_of_bag(spark, sf_small):
    r = MD.out_of_bag_accuracy(spark, sf_small).first()
    train = SP.stratified_split(spark, sf_small).where("split = 'train'").count()
    assert r.train_rows == train and r.voted_rows >= 0.95 * train


def test_quality_floors(spark, sf_large):
    val = MD.train_random_forest(spark, sf_large).collect()
    assert sum(r.actual == r.predicted for r in val) / len(val) >= 0.9
    normal = [r for r in val if r.actual == "normal"]
    assert sum(r.predicted == "normal" for r in normal) / len(normal) >= 0.9
    test = MD.predict_class(spark, sf_large)
    acc = test.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.85
    rep = {r["class"]: r for r in J.evaluate_model(spark, sf_large).collect()}
    assert rep["normal"].detection_rate >= 0.9
    total = sum(r.support for r in rep.values())
    assert total == J.prepare_dataset(spark, sf_large).where("split = 'test'").count()


def test_staged_jobs_rerun_and_skip(spark, sf_small):
    first = sorted(map(tuple, J.detect_intrusions(spark, sf_small).collect()))
    again = sorted(map(tuple, J.detect_intrusions(spark, sf_small).collect()))
    assert first == again
    prepared = J.prepare_dataset(spark, sf_small)
    counts = Counter((r.split, r.family) for r in prepared.select("split", "family").collect())
    split = Counter((r.split, r.family) for r in SP.stratified_split(spark, sf_small).collect())
    for key, n in split.items():
        assert counts[key] == n
    report = J.train_and_validate(spark, sf_small).collect()
    val_support = Counter(r.family for r in SP.stratified_split(spark, sf_small).where("split = 'val'").collect())
    for r in report:
        assert r.support == val_support.get(r["class"], 0)


def test_all_importances_sum_to_one(spark, sf_small):
    imp = MD.trained_detector(spark, sf_small).importances()
    assert abs(sum(v for _, v in imp) - 1.0) < 1e-9
    assert len(imp) == len({n for n, _ in imp})


def test_encoding_runs_in_methods_that_get_compiled(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    for chosen, expected in ((None, "8000"), ("20000", "20000")):
        session = spark.newSession()
        if chosen:
            session.conf.set(limit, chosen)
        rows = session.createDataFrame([(1.0, "tcp"), (3.0, "udp")], "duration double, protocol_type string")
        encoder = FeatureEncoder.fit(rows, ["duration"], ["protocol_type"])
        assert sorted(r.features for r in rows.select(encoder.array(rows).alias("features")).collect()) == [[-1.0, 0.0, 1.0, 0.0], [1.0, 1.0, 0.0, 1.0]]
        assert session.conf.get(limit) == expected
