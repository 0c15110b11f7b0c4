"""Detector evaluation: threshold rule, pairs and metrics."""

from __future__ import annotations

import pytest

from flowsentry.operators import metrics as M
from flowsentry.plans import detector as D

from conftest import assert_same_rows

CASES = [
    ("threshold_cascade", D.THRESHOLD_CASCADE_SQL),
    ("class_domain", D.CLASS_DOMAIN_SQL),
    ("accuracy", D.ACCURACY_SQL),
    ("confusion_matrix", D.CONFUSION_MATRIX_SQL),
    ("classification_report", D.CLASSIFICATION_REPORT_SQL),
    ("report_averages", D.REPORT_AVERAGES_SQL),
    ("detection_rate", D.DETECTION_RATE_SQL),
    ("false_alarm_rate", D.FALSE_ALARM_RATE_SQL),
    ("detection_report", D.DETECTION_REPORT_SQL),
    ("accuracy_by_model_version", D.ACCURACY_BY_MODEL_VERSION_SQL),
    ("detection_rate_by_site", D.DETECTION_RATE_BY_SITE_SQL),
    ("cascade_vs_argmax", D.CASCADE_VS_ARGMAX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_small, name, sql):
    assert_same_rows(getattr(D, name)(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(D, name)(spark, odd_dir), sql, odd_dir)


@pytest.fixture(scope="module")
def golden_cells(spark):
    pairs = ([("normal", "normal")] * 5 + [("normal", "DoS")] + [("DoS", "DoS")] * 2
             + [("DoS", "normal"), ("Probe", "DoS"), ("R2L", "R2L"), ("R2L", "U2R")])
    df = spark.createDataFrame(pairs, "actual string, predicted string")
    return df, M.cells(df)


def test_golden_report(golden_cells):
    pairs, cells = golden_cells
    acc = M.accuracy(pairs).first()
    assert acc.pairs == 12 and acc.correct == 8 and abs(acc.accuracy - 0.666667) < 1e-6
    rep = {r["class"]: r for r in M.classification_report(cells).collect()}
    want = {"DoS": (0.5, 0.666667, 0.571429, 3), "Probe": (0, 0, 0, 1), "R2L": (1, 0.5, 0.666667, 2),
            "U2R": (0, 0, 0, 0), "normal": (0.833333, 0.833333, 0.833333, 6)}
    for c, (p, r, f, s) in want.items():
        got = rep[c]
        assert abs(got.precision - p) < 1e-6 and abs(got.recall - r) < 1e-6
        assert abs(got.f1 - f) < 1e-6 and got.support == s
    avg = {r.average: r for r in M.report_averages(M.classification_report(cells)).collect()}
    assert abs(avg["macro"].precision - 0.466667) < 1e-6 and abs(avg["macro"].f1 - 0.414286) < 1e-6
    assert abs(avg["weighted"].precision - 0.708333) < 1e-6 and abs(avg["weighted"].f1 - 0.670635) < 1e-6
    fa = {r["class"]: r.false_alarm_rate for r in M.false_alarm_rate(cells).collect()}
    assert abs(fa["DoS"] - 0.222222) < 1e-6 and abs(fa["U2R"] - 0.083333) < 1e-6 and fa["Probe"] == 0


def test_confusion_cells_sum_to_pairs(golden_cells):
    _, cells = golden_cells
    cm = M.confusion_matrix(cells).collect()
    assert len(cm) == 25
    assert sum(r.n for r in cm) == 12
    assert sum(r.n for r in cm if r.actual == r.predicted) == 8


def test_detection_rate_equals_recall(golden_cells):
    _, cells = golden_cells
    rec = {r["class"]: r.recall for r in M.classification_report(cells).collect()}
    det = {r["class"]: r.detection_rate for r in M.detection_rate(cells).collect()}
    assert rec == det


def test_metrics_agree_with_mllib_evaluator(spark, sf_small):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.sql import functions as F

    pairs = D.evaluation_pairs(spark, sf_small)
    cells = M.cells(pairs)
    classes = [r["class"] for r in M.class_domain_of(cells).orderBy("class").collect()]
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    scored = pairs.select(index[F.col("actual")].alias("label"), index[F.col("predicted")].alias("prediction"))
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    acc = M.accuracy(pairs).first().accuracy
    assert abs(ev.evaluate(scored, {ev.metricName: "accuracy"}) - acc) < 1e-9
    report = {r["class"]: r for r in M.classification_report(cells).collect()}
    fa = {r["class"]: r.false_alarm_rate for r in M.false_alarm_rate(cells).collect()}
    for i, c in enumerate(classes):
        p = ev.evaluate(scored, {ev.metricName: "precisionByLabel", ev.metricLabel: float(i)})
        r = ev.evaluate(scored, {ev.metricName: "recallByLabel", ev.metricLabel: float(i)})
        f = ev.evaluate(scored, {ev.metricName: "falsePositiveRateByLabel", ev.metricLabel: float(i)})
        assert abs(report[c].precision - p) < 1e-9 and abs(report[c].recall - r) < 1e-9
        assert abs(fa[c] - f) < 1e-9
    weighted = {r.average: r for r in M.report_averages(M.classification_report(cells)).collect()}["weighted"]
    assert abs(weighted.recall - ev.evaluate(scored, {ev.metricName: "weightedRecall"})) < 1e-9
