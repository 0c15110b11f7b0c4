"""Forest jobs: training, prediction, importances, persistence and out-of-bag accuracy.

All jobs share the forest that the training stage commits, so "the model" means
the same trees everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry import session as W
from flowsentry.functions import rules as R
from flowsentry.operators import forest as FR
from flowsentry.operators.assembly import FeatureEncoder
from flowsentry.plans import jobs as J
from flowsentry.plans.traffic import valid_with_flags

TOP_IMPORTANCES = 20
DEFAULT_PARAMS = FR.ForestParams()


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """The prepared train and validation rows."""
    return spark.read.parquet(f"{J.training_stage(spark, root)}/features").where(F.col("split").isin("train", "val"))


def trained_detector(spark: SparkSession, root: str, params: FR.ForestParams | None = None) -> FR.DetectorModel:
    """The committed detector for ``root``; trained and committed on first use."""
    return FR.DetectorModel.load(spark, f"{J.train_stage(spark, root, params)}/model")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fit the weighted forest on the train split and predict each validation row."""
    model = trained_detector(spark, root)
    scored = J.score_prepared(model, split_rows(spark, root).where(F.col("split") == "val"))
    return scored.select("record_id", F.col("family").alias("actual"), R.argmax_class(F.col("probs"), model.classes).alias("predicted"))


def _test_predictions(spark: SparkSession, root: str) -> DataFrame:
    model = trained_detector(spark, root)
    return model.predict(valid_with_flags(spark, root, "conn_test"))


def predict_class(spark: SparkSession, root: str) -> DataFrame:
    """Most probable class of each valid test row under the trained forest."""
    return _test_predictions(spark, root).select("record_id", F.col("family").alias("actual"), "predicted")


def predict_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities (model class order) of each valid test row."""
    return _test_predictions(spark, root).select("record_id", "classes", "probs")


def forest_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 features by impurity importance; the table is also written to the workspace."""
    model = trained_detector(spark, root)
    ranked = sorted(model.importances(), key=lambda t: -t[1])[:TOP_IMPORTANCES]
    rows = [dict(rank=i + 1, feature=n, importance=v) for i, (n, v) in enumerate(ranked)]
    out = spark.createDataFrame(rows, "rank int, feature string, importance double")
    W.write_csv_report(out, W.workspace_for(spark, root) + "/reports/forest_feature_importance")
    return out


def save_load_model(spark: SparkSession, root: str) -> DataFrame:
    """Predictions before saving and after reloading the model in a new session, side by side."""
    encoder = FeatureEncoder.load(spark, f"{J.training_stage(spark, root)}/encoder")
    model = J.fit_prepared(split_rows(spark, root).where(F.col("split") == "train"), encoder, DEFAULT_PARAMS)
    folder = W.new_run_folder(W.workspace_for(spark, root) + "/saved_models")
    model.save(spark, folder)
    reloaded = FR.DetectorModel.load(spark.newSession(), folder)
    test = valid_with_flags(spark, root, "conn_test")
    first = model.predict(test, suffix="_saved")
    both = reloaded.predict(first, suffix="_reloaded")
    return both.select("record_id", "predicted_saved", "predicted_reloaded")


def out_of_bag_accuracy(spark: SparkSession, root: str, params: FR.ForestParams | None = None) -> DataFrame:
    """Accuracy of each train row voted on by the bagged trees that did not draw it."""
    encoder = FeatureEncoder.load(spark, f"{J.training_stage(spark, root)}/encoder")
    train = split_rows(spark, root).where(F.col("split") == "train")
    # Copies of a record are equal: they are counted and numbered, which doesn't depend on files or partitions.
    copies = train.groupBy("record_id", "family").agg(F.first("features").alias("features"), F.first("training_range").alias("training_range"), F.count(F.lit(1)).alias("_n"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    return FR.out_of_bag_accuracy(J.with_vectors(numbered, encoder), params or DEFAULT_PARAMS, ["record_id", "_copy"])
