"""Scalers, encoder, assembly and information gain against their SQL statements."""

from __future__ import annotations

import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsentry.operators import encoding
from flowsentry.operators import gain as G
from flowsentry.operators import scaling as SC
from flowsentry.operators.selector import FeatureSelector
from flowsentry.plans import features as FT
from flowsentry.plans import jobs as J

from conftest import assert_same_rows

CASES = [
    ("zscore_fit", FT.ZSCORE_FIT_SQL),
    ("zscore_scale", FT.ZSCORE_SCALE_SQL),
    ("zscore_apply", FT.ZSCORE_APPLY_SQL),
    ("minmax_scale", FT.MINMAX_SCALE_SQL),
    ("minmax_scale_per_dataset", FT.MINMAX_SCALE_PER_DATASET_SQL),
    ("impute_median", FT.IMPUTE_MEDIAN_SQL),
    ("one_hot_vocabulary", FT.ONE_HOT_VOCABULARY_SQL),
    ("one_hot_apply", FT.ONE_HOT_APPLY_SQL),
    ("unseen_categories_in_test", FT.UNSEEN_CATEGORIES_IN_TEST_SQL),
    ("label_entropy", FT.LABEL_ENTROPY_SQL),
    ("weighted_entropy", FT.WEIGHTED_ENTROPY_SQL),
    ("conditional_entropy", FT.CONDITIONAL_ENTROPY_SQL),
    ("information_gain", FT.INFORMATION_GAIN_SQL),
    ("information_gain_blocked", FT.INFORMATION_GAIN_BLOCKED_SQL),
    ("one_vs_rest_gain", FT.ONE_VS_REST_GAIN_SQL),
    ("combined_feature_score", FT.COMBINED_FEATURE_SCORE_SQL),
    ("top_k_features", FT.TOP_K_FEATURES_SQL),
    ("select_k_best", FT.SELECT_K_BEST_SQL),
    ("feature_score_report", FT.FEATURE_SCORE_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_small, name, sql):
    assert_same_rows(getattr(FT, name)(spark, sf_small), sql, sf_small)


def test_selector_works_from_its_saved_state(spark, sf_small):
    kept = [r.feature for r in FT.select_k_best(spark, sf_small).orderBy("position").collect()]
    selector = FeatureSelector.load(FT._selector_folder(spark, sf_small))
    assert selector.getOrDefault("names") == kept and len(kept) == 25
    train = FT.assemble_features(spark, sf_small).select("features").collect()
    positions, fills = selector.getOrDefault("positions"), selector.getOrDefault("fills")
    for position, fill in zip(positions, fills):
        assert fill == pytest.approx(statistics.median(r.features[position - 1] for r in train if r.features[position - 1] is not None))
    prepared = J.prepare_dataset(spark, sf_small).where("split = 'test'")
    want = Counter((r.record_id, r.family, tuple(fill if r.features[p - 1] is None else r.features[p - 1] for p, fill in zip(positions, fills))) for r in prepared.collect())
    found = FT.apply_feature_selector(spark, sf_small)
    assert Counter((r.record_id, r.family, tuple(r.selected)) for r in found.collect()) == want


def test_selector_fills_nan_and_keeps_unknown(spark):
    df = spark.createDataFrame([([1.0, None, float("nan")],)], "features array<double>")
    stage = FeatureSelector(names=["a", "b", "c"], positions=[1, 2, 3], fills=[9.0, float("nan"), 5.0])
    assert stage.transform(df).first().selected == [1.0, None, 5.0]


def test_stage_commit_protocol(spark):
    import tempfile
    import flowsentry.session as W
    stage = tempfile.mkdtemp(prefix="flowsentry-stage-") + "/stage"
    assert W.committed_run(spark, stage) is None
    run = W.new_run_folder(stage)
    spark.range(3).write.parquet(run)
    # Data written but no manifest: the stage still counts as not done.
    assert W.committed_run(spark, stage) is None
    W.commit(spark, stage, run)
    assert W.committed_run(spark, stage) == run


def test_top_k_writes_reduced_tables(spark, sf_small):
    import flowsentry.session as W
    top = FT.top_k_features(spark, sf_small).orderBy("rank").collect()
    reduced = spark.read.parquet(W.workspace_for(spark, sf_small) + "/selection/reduced")
    assert reduced.columns[:2] == ["record_id", "family"] and reduced.columns[-1] == "split"
    assert [c for c in reduced.columns if c not in ("record_id", "family", "split")] == [r.feature for r in top]
    assert {r.split for r in reduced.select("split").distinct().collect()} == {"train", "val"}
    assert reduced.count() == FT.fit_rows(spark, sf_small).count()


def test_gain_laws(spark, sf_small):
    scores = {r.feature: r for r in FT.feature_scores(spark, sf_small).collect()}
    h = FT.label_entropy(spark, sf_small).first().entropy
    for f in FT.NUM:
        z, m = scores[f"z_{f}"], scores[f"mm_{f}"]
        assert z.information_gain == m.information_gain and z.dos_importance == m.dos_importance
        assert -1e-9 <= z.information_gain <= h + 1e-9
        assert z.conditional_entropy <= h + 1e-9
    blocked = {r.feature: r.information_gain_blocked for r in FT.information_gain_blocked(spark, sf_small).collect()}
    for name, r in scores.items():
        assert blocked[name] >= r.information_gain - 1e-9


def test_one_hot_of_known_unknown_and_missing_values(spark):
    rows = spark.createDataFrame([(1, "b"), (2, "c"), (3, None), (4, "B")], "id int, x string").orderBy("id")
    encoded = lambda *categories: [r[0] for r in rows.select(encoding.one_hot_array(encoding.Vocabulary(["x"], {"x": list(categories)}))).collect()]
    assert encoded("a", "b", None) == [[0.0, 1.0, 0.0], [0.0] * 3, [0.0, 0.0, 1.0], [0.0] * 3]
    assert encoded("b") == [[1.0], [0.0], [0.0], [0.0]]
