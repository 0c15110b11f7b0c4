"""Evaluation of a deployed detector from its stored class probabilities.

The detector writes six probabilities per scored record (class order DoS,
Probe, R2L, U2R, normal, other).  An evaluation pair is one distinct score
of a model version joined to the family of its valid test record; the
predicted class is the threshold rule over the probabilities.  All metric
jobs share the same pairs and one grouped count of confusion cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry import session as W
from flowsentry.functions import rules as R
from flowsentry.operators import families as FAM
from flowsentry.operators import filtering as FIL
from flowsentry.operators import metrics as M
from flowsentry.plans import sqltext as Q
from flowsentry.sources.tables import read_table

EVALUATED_VERSION = "rf-2026.03.1"


def distinct_scores(scores: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """One row per distinct score_id with probabilities, its threshold-rule and its most probable class.

    Resent copies are exact duplicates.  Classes replace the probabilities
    before the copies collapse, so that the aggregation hashes short rows.
    """
    classes = S.CLASS_ORDER if classes is None else classes
    return (scores.where(F.col("probs").isNotNull())
            .select("score_id", "record_id", "model_version", "scored_at", R.threshold_class(F.col("probs"), classes).alias("predicted"),
                    R.argmax_class(F.col("probs"), classes).alias("argmax_class")).distinct())


def valid_records(conn: DataFrame) -> DataFrame:
    """Distinct valid records with their family and sensor (copies collapse map-side)."""
    valid = FAM.map_attack_family(FIL.filter_valid_connections(conn))
    return valid.select("record_id", "sensor_id", "family").distinct()


def evaluation_pairs(spark: SparkSession, root: str, version: str | None = EVALUATED_VERSION) -> DataFrame:
    """(score_id, record_id, model_version, sensor_id, actual, predicted, argmax_class) per evaluation pair."""
    scores = read_table(spark, root, "detector_scores")
    if version is not None:
        scores = scores.where(F.col("model_version") == version)
    s = distinct_scores(scores)
    r = valid_records(read_table(spark, root, "conn_test"))
    return (s.join(r, "record_id")
            .select("score_id", "record_id", "model_version", "sensor_id",
                    F.col("family").alias("actual"), "predicted", "argmax_class"))


def _cells(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells of the evaluation pairs, materialised once (at most K x K rows).

    Every report of a job derives from this small table, so the join of
    scores and records runs once per job however many outputs it writes.
    """
    return W.lineage_cut(M.cells(evaluation_pairs(spark, root)))


def threshold_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Threshold-rule class of every distinct stored score."""
    s = distinct_scores(read_table(spark, root, "detector_scores"))
    return s.select("score_id", "record_id", "model_version", "predicted")


THRESHOLD_CASCADE_SQL = f"""
SELECT DISTINCT score_id, record_id, model_version, {Q.cascade_case()} AS predicted
FROM detector_scores WHERE probs IS NOT NULL
"""

PAIRS_SQL = f"""
WITH s AS (SELECT DISTINCT score_id, record_id, model_version, probs FROM detector_scores
           WHERE model_version = '{EVALUATED_VERSION}' AND probs IS NOT NULL),
     r AS (SELECT DISTINCT record_id, sensor_id, {Q.family_case()} AS family FROM conn_test WHERE {Q.VALID}),
     pairs AS (SELECT s.score_id, s.record_id, r.sensor_id, r.family AS actual,
                      {Q.cascade_case('s.probs')} AS predicted,
                      {Q.argmax_case('s.probs')} AS argmax_class
               FROM s JOIN r ON s.record_id = r.record_id),
     cells AS (SELECT actual, predicted, count(*) AS n FROM pairs GROUP BY actual, predicted),
     dom AS (SELECT actual AS class FROM cells UNION SELECT predicted FROM cells),
     per AS (SELECT d.class,
                    coalesce((SELECT sum(n) FROM cells WHERE actual = d.class AND predicted = d.class), 0) AS tp,
                    coalesce((SELECT sum(n) FROM cells WHERE actual = d.class), 0) AS row_n,
                    coalesce((SELECT sum(n) FROM cells WHERE predicted = d.class), 0) AS col_n,
                    (SELECT sum(n) FROM cells) AS total
             FROM dom d),
     cnt AS (SELECT class, tp, col_n - tp AS fp, row_n - tp AS fn, total - row_n - col_n + tp AS tn FROM per),
     rep AS (SELECT class,
                    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
                    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
                    (tp + fn)::BIGINT AS support
             FROM cnt),
     rep_f1 AS (SELECT class, precision, recall,
                       CASE WHEN precision + recall = 0 THEN 0.0
                            ELSE 2 * precision * recall / (precision + recall) END AS f1, support
                FROM rep)
"""


def class_domain(spark: SparkSession, root: str) -> DataFrame:
    """Sorted classes seen as actual or predicted among the evaluation pairs."""
    return M.class_domain_of(_cells(spark, root))


CLASS_DOMAIN_SQL = PAIRS_SQL + "SELECT class, CAST(row_number() OVER (ORDER BY class) AS INTEGER) AS position FROM dom"


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Pairs, correct pairs and threshold-rule accuracy."""
    return M.accuracy(evaluation_pairs(spark, root))


ACCURACY_SQL = PAIRS_SQL + """
SELECT count(*)::BIGINT AS pairs, count(*) FILTER (WHERE actual = predicted)::BIGINT AS correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE actual = predicted))::DOUBLE / count(*) END AS accuracy
FROM pairs
"""


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts per (actual, predicted) over the class domain, zero cells included; wide form is written too."""
    cell_table = _cells(spark, root)
    out = M.confusion_matrix(cell_table)
    classes = [r["class"] for r in M.class_domain_of(cell_table).orderBy("class").collect()]
    W.write_csv_report(M.confusion_matrix_wide(cell_table, classes).orderBy("actual"),
                       W.workspace_for(spark, root) + "/reports/detector_confusion_matrix")
    return out


CONFUSION_MATRIX_SQL = PAIRS_SQL + """
SELECT a.class AS actual, p.class AS predicted, coalesce(c.n, 0)::BIGINT AS n
FROM dom a CROSS JOIN dom p LEFT JOIN cells c ON c.actual = a.class AND c.predicted = p.class
"""


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, f1 and support; the text report with row count and accuracy is written too."""
    cell_table = _cells(spark, root)
    report = M.classification_report(cell_table)
    acc = M.accuracy_from_cells(cell_table)
    folder = W.workspace_for(spark, root) + "/reports"
    W.write_csv_report(report.orderBy("class"), f"{folder}/detector_classification_report")
    W.write_csv_report(acc, f"{folder}/detector_accuracy")
    return report


CLASSIFICATION_REPORT_SQL = PAIRS_SQL + "SELECT class, precision, recall, f1, support FROM rep_f1"


def report_averages(spark: SparkSession, root: str) -> DataFrame:
    """Macro and support-weighted means of the per-class report."""
    return M.report_averages(M.classification_report(_cells(spark, root)))


REPORT_AVERAGES_SQL = PAIRS_SQL + """
SELECT 'macro' AS average, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1,
       sum(support)::BIGINT AS support FROM rep_f1
UNION ALL
SELECT 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT FROM rep_f1
"""


def detection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per class: tp, fn and detection rate TP / (TP + FN)."""
    return M.detection_rate(_cells(spark, root))


DETECTION_RATE_SQL = PAIRS_SQL + """
SELECT class, tp::BIGINT AS tp, fn::BIGINT AS fn,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS detection_rate FROM cnt
"""


def false_alarm_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per class: fp, tn and false-alarm rate FP / (FP + TN)."""
    return M.false_alarm_rate(_cells(spark, root))


FALSE_ALARM_RATE_SQL = PAIRS_SQL + """
SELECT class, fp::BIGINT AS fp, tn::BIGINT AS tn,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp::DOUBLE / (fp + tn) END AS false_alarm_rate FROM cnt
"""


def detection_report(spark: SparkSession, root: str) -> DataFrame:
    """Detection and false-alarm rate per class; written as a CSV with the evaluation's headers."""
    rep = M.detection_report(_cells(spark, root)).select("class", "detection_rate", "false_alarm_rate")
    W.write_csv_report(rep, W.workspace_for(spark, root) + "/reports/detector_detection_rates",
                       ["Class", "Detection Rate", "False Alarm Rate"])
    return rep


DETECTION_REPORT_SQL = PAIRS_SQL + """
SELECT class, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS detection_rate,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp::DOUBLE / (fp + tn) END AS false_alarm_rate
FROM cnt ORDER BY class
"""


def accuracy_by_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Threshold-rule accuracy of each model version, and pairs on records every version scored."""
    scores = read_table(spark, root, "detector_scores")
    pairs = evaluation_pairs(spark, root, version=None)
    n_versions = scores.agg(F.countDistinct("model_version").alias("v"))
    per_record = (scores.where(F.col("probs").isNotNull())
                  .groupBy("record_id").agg(F.countDistinct("model_version").alias("_nv")))
    everywhere = (per_record.join(F.broadcast(n_versions), F.col("_nv") == F.col("v"))
                  .select("record_id").withColumn("_common", F.lit(1)))
    return (pairs.join(everywhere, "record_id", "left")
            .groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if(F.col("actual") == F.col("predicted")).alias("correct"),
                 F.count("_common").alias("common_pairs"))
            .select("model_version", "pairs", "correct",
                    (F.col("correct") / F.col("pairs")).alias("accuracy"), "common_pairs"))


ACCURACY_BY_MODEL_VERSION_SQL = f"""
WITH s AS (SELECT DISTINCT score_id, record_id, model_version, probs FROM detector_scores WHERE probs IS NOT NULL),
     r AS (SELECT DISTINCT record_id, {Q.family_case()} AS family FROM conn_test WHERE {Q.VALID}),
     pairs AS (SELECT s.record_id, s.model_version, r.family AS actual, {Q.cascade_case('s.probs')} AS predicted
               FROM s JOIN r ON s.record_id = r.record_id),
     nv AS (SELECT count(DISTINCT model_version) AS v FROM detector_scores),
     common AS (SELECT record_id FROM detector_scores WHERE probs IS NOT NULL GROUP BY record_id
                HAVING count(DISTINCT model_version) = (SELECT v FROM nv))
SELECT model_version, count(*)::BIGINT AS pairs,
       count(*) FILTER (WHERE actual = predicted)::BIGINT AS correct,
       (count(*) FILTER (WHERE actual = predicted))::DOUBLE / count(*) AS accuracy,
       count(*) FILTER (WHERE record_id IN (SELECT record_id FROM common))::BIGINT AS common_pairs
FROM pairs GROUP BY model_version
"""


def detection_rate_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Detection rate per capture site (trimmed, lower-cased) and actual family.

    The sensor table is a small dimension; it is broadcast after a size check.
    """
    pairs = evaluation_pairs(spark, root)
    sensors = read_table(spark, root, "sensors").select(
        F.col("sensor_id").alias("_sid"), F.lower(F.trim(F.col("site"))).alias("site"))
    joined = pairs.join(W.broadcast_if_small(sensors), pairs["sensor_id"] == sensors["_sid"], "left")
    return (joined.groupBy("site", "actual")
            .agg(F.count(F.lit(1)).alias("support"),
                 F.count_if(F.col("predicted") == F.col("actual")).alias("detected"))
            .withColumn("detection_rate", F.col("detected") / F.col("support")))


DETECTION_RATE_BY_SITE_SQL = PAIRS_SQL + """
SELECT lower(trim(se.site)) AS site, p.actual, count(*)::BIGINT AS support,
       count(*) FILTER (WHERE p.predicted = p.actual)::BIGINT AS detected,
       (count(*) FILTER (WHERE p.predicted = p.actual))::DOUBLE / count(*) AS detection_rate
FROM pairs p LEFT JOIN sensors se ON p.sensor_id = se.sensor_id
GROUP BY lower(trim(se.site)), p.actual
"""


def cascade_vs_argmax(spark: SparkSession, root: str) -> DataFrame:
    """How the thresholds change verdicts against the plain most-probable-class rule."""
    return (evaluation_pairs(spark, root).groupBy("argmax_class", "predicted")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if(F.col("argmax_class") == F.col("actual")).alias("argmax_correct"),
                 F.count_if(F.col("predicted") == F.col("actual")).alias("cascade_correct")))


CASCADE_VS_ARGMAX_SQL = PAIRS_SQL + """
SELECT argmax_class, predicted, count(*)::BIGINT AS pairs,
       count(*) FILTER (WHERE argmax_class = actual)::BIGINT AS argmax_correct,
       count(*) FILTER (WHERE predicted = actual)::BIGINT AS cascade_correct
FROM pairs GROUP BY argmax_class, predicted
"""
