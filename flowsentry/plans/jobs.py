"""End-to-end jobs: prepare feature tables, select features, train, evaluate, detect.

Each stage writes its outputs into a fresh run folder and then commits a
manifest; the next stage reads only committed outputs.  A stage whose
output is committed is skipped on rerun, and a stage stopped midway left
no manifest, so it is simply redone.  Stage folders live in the workspace
of the input folder (see ``flowsentry.session``).
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry import session as W
from flowsentry.functions import rules as R
from flowsentry.operators import families as FAM
from flowsentry.operators import filtering as FIL
from flowsentry.operators import forest as FR
from flowsentry.operators import gain as G
from flowsentry.operators import metrics as M
from flowsentry.operators import ordering as ORD
from flowsentry.operators import sampling as SMP
from flowsentry.operators import scaling as SC
from flowsentry.operators.assembly import FeatureEncoder
from flowsentry.plans.traffic import valid_with_flags, write_run_metadata
from flowsentry.sources import capture_text as CT
from flowsentry.sources.feature_csv import read_feature_csv, write_feature_csv
from flowsentry.sources.tables import captures_workspace, read_table, table_path

NUM = S.NUMERIC_FEATURES
TRAINING_SPLITS = ("train", "val")
TOP_K = 25
#: The first capture day of the test log.
TEST_LOG_FROM = "2026-03-16"


@dataclass(frozen=True)
class Preset:
    """The choices in preparation that decide whether later results leak into earlier ones.

    ``fit_on_train`` fits scalers and vocabulary on the train split alone, not
    on all valid training rows.  ``own_range`` min-max scales test rows by their
    own range, and ``scored_by_own_range`` lets the model see them so.
    ``gain_block`` takes feature gains within blocks of so many rows.
    """

    name: str
    fit_on_train: bool = False
    own_range: bool = True
    scored_by_own_range: bool = False
    gain_block: int | None = None


PREPARED = Preset("prepared")
#: The original preprocessing, and one in which nothing is fitted on rows that are scored later.
PRESETS = (Preset("reference", scored_by_own_range=True, gain_block=10_000), Preset("strict", fit_on_train=True, own_range=False))


def _stage(spark: SparkSession, root: str, name: str, preset: Preset) -> str:
    """Where a stage of this input commits: changed tables start anew."""
    return captures_workspace(spark, root) + f"/stages/{name}" + ("" if preset == PREPARED else f"-{preset.name}")


def _run_stage(spark: SparkSession, stage: str, build) -> str:
    done = W.committed_run(spark, stage)
    if done is not None:
        return done
    run = W.new_run_folder(stage)
    build(run)
    W.commit(spark, stage, run)
    return run


# ---------------------------------------------------------------- prepare

def prepare_training(spark: SparkSession, train: DataFrame, run: str, key: str = "record_id", preset: Preset = PREPARED) -> FeatureEncoder:
    """Write train and validation feature tables, encoder state and metadata below ``run``.

    ``train`` holds valid rows with flags and family.  They are read once and
    written down, as everything is fitted on them.  Each split is written by
    itself, so that Spark needn't sort the wide feature rows by split.
    """
    train.select(key, *S.CATEGORICAL_FIELDS, *NUM, "family").write.parquet(f"{run}/valid_training_rows")
    rows = spark.read.parquet(f"{run}/valid_training_rows")
    SMP.stratified_split(rows, id_col=key).write.parquet(f"{run}/split_rows")
    split = spark.read.parquet(f"{run}/split_rows")
    encoder = FeatureEncoder.fit(split.where(F.col("split") == "train") if preset.fit_on_train else rows)
    encoder.save(spark, f"{run}/encoder")
    write_run_metadata(spark, f"{run}/metadata")
    for name in TRAINING_SPLITS:
        features = split.where(F.col("split") == name).select(key, "family", encoder.array(split).alias("features"), F.lit(None).cast("array<double>").alias("training_range"))
        features.write.parquet(f"{run}/features/split={name}")
    return encoder


def prepare_test(test: DataFrame, encoder: FeatureEncoder, run: str, key: str = "record_id", preset: Preset = PREPARED) -> None:
    """Write the feature table of the valid rows ``test`` below ``run``; they are read once for their range and once to be written."""
    own_range = SC.fit_numeric_stats(test, NUM) if preset.own_range else None
    by_training = F.array(*SC.minmax_columns(test, NUM, encoder.stats.min, encoder.stats.max)) if preset.own_range and not preset.scored_by_own_range else F.lit(None)
    tested = test.select(key, "family", encoder.array(test, minmax=own_range).alias("features"), by_training.cast("array<double>").alias("training_range"))
    tested.write.parquet(f"{run}/features/split=test")


def training_stage(spark: SparkSession, root: str, preset: Preset = PREPARED) -> str:
    """Feature tables for train and val with the fitted encoder state: all that a forest is trained on."""
    return _run_stage(spark, _stage(spark, root, "prepare-training", preset),
                      lambda run: prepare_training(spark, valid_with_flags(spark, root, "conn_train"), run, preset=preset))


def prepare_stage(spark: SparkSession, root: str, preset: Preset = PREPARED) -> str:
    """Feature tables for train, val and test, fitted encoder state and run metadata."""

    def build(run: str) -> None:
        training = training_stage(spark, root, preset)
        encoder = FeatureEncoder.load(spark, f"{training}/encoder")
        encoder.save(spark, f"{run}/encoder")
        write_run_metadata(spark, f"{run}/metadata")
        for name in TRAINING_SPLITS:
            spark.read.parquet(f"{training}/features/split={name}").write.parquet(f"{run}/features/split={name}")
        prepare_test(valid_with_flags(spark, root, "conn_test"), encoder, run, preset=preset)

    return _run_stage(spark, _stage(spark, root, "prepare", preset), build)


def prepare_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Committed train, val and test feature tables (record_id, split, family, features)."""
    run = prepare_stage(spark, root)
    return spark.read.parquet(f"{run}/features").select("record_id", "split", "family", "features")


def export_feature_csv(spark: SparkSession, root: str) -> DataFrame:
    """The prepared tables as gzipped CSV files, one folder a split, read back from those files."""
    prepared = prepare_stage(spark, root)
    names = FeatureEncoder.load(spark, f"{prepared}/encoder").feature_names()
    splits = ("train", "val", "test")

    def build(run: str) -> None:
        for split in splits:
            write_feature_csv(spark, f"{prepared}/features", names, split, f"{run}/{split}", compression="gzip")

    run = _run_stage(spark, _stage(spark, root, "feature_csv", PREPARED), build)
    parts = [read_feature_csv(spark, f"{run}/{split}", len(names)).withColumn("split", F.lit(split)) for split in splits]
    return parts[0].union(parts[1]).union(parts[2]).select("record_id", "split", "attack", "features")


def valid_log_records(lines: DataFrame) -> DataFrame:
    """Valid connections of capture lines, with flags and family."""
    return FAM.map_attack_family(FIL.derive_flags(FIL.filter_valid_connections(CT.parse_capture_lines(lines))))


def prepare_logs(spark: SparkSession, lines: DataFrame, run: str, test_from: str = TEST_LOG_FROM) -> DataFrame:
    """Feature tables (line_id, split, family, features) from raw log lines, written below ``run``.

    ``lines`` is a capture table or comes from ``sources.log_files``.  The third
    part of a line's file name is its day: files of earlier days than
    ``test_from`` are for training, all others are the test log.  Lines that
    can't be parsed go to ``quarantine`` with the reason.
    """
    CT.quarantine_bad_lines(lines).write.parquet(f"{run}/quarantine")
    for_training = F.coalesce(F.try_element_at(F.split("file_name", "/"), F.lit(3)) < test_from, F.lit(False))
    encoder = prepare_training(spark, valid_log_records(lines.where(for_training)), run, key="line_id")
    prepare_test(valid_log_records(lines.where(~for_training)), encoder, run, key="line_id")
    return spark.read.parquet(f"{run}/features").select("line_id", "split", "family", "features")


def prepare_raw_logs(spark: SparkSession, root: str) -> DataFrame:
    """Feature tables straight from the captured log lines, with malformed lines in quarantine."""
    stage = W.workspace_for(spark, root, W.input_version(spark, table_path(root, "capture_lines"))) + "/stages/prepare-logs"
    run = _run_stage(spark, stage, lambda run: prepare_logs(spark, read_table(spark, root, "capture_lines"), run))
    return spark.read.parquet(f"{run}/features").select("line_id", "split", "family", "features")


# ---------------------------------------------------------------- select features

def _scores_from_prepared(rows: DataFrame, block_size: int | None = None) -> DataFrame:
    """Gain scores of the 84 scaled features of prepared rows (z and mm of a field score alike)."""
    z = rows.select("record_id", "family", *[F.col("features")[i].alias(f) for i, f in enumerate(NUM)])
    keys = None
    if block_size is not None:
        z = ORD.row_positions(z, ["record_id"], position_col="_pos").withColumn("_block", F.floor(F.col("_pos") / F.lit(block_size)))
        keys = ["_block"]
    table, _ = G.filled_contingency(z, NUM, keys)
    return G.with_combined(G.scored_features(G.feature_gains(table, NUM), len(NUM)))


def select_stage(spark: SparkSession, root: str) -> str:
    prep = training_stage(spark, root)

    def build(run: str) -> None:
        rows = spark.read.parquet(f"{prep}/features")
        ranked = G.rank_by(_scores_from_prepared(rows.where(F.col("split") == "train")), "combined_score")
        report = ranked.select("feature", "information_gain", "dos_importance", "probe_importance",
                               "combined_score", "rank", "position")
        report.coalesce(1).write.mode("overwrite").parquet(f"{run}/feature_scores")
        chosen = [(r["feature"], r["position"]) for r in
                  spark.read.parquet(f"{run}/feature_scores").where(F.col("rank") <= TOP_K)
                  .orderBy("rank").collect()]
        spark.createDataFrame([dict(rank=i + 1, feature=n) for i, (n, _) in enumerate(chosen)],
                              "rank int, feature string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{run}/selected_features")
        reduced = rows.where(F.col("split").isin("train", "val")).select(
            "record_id", "split", "family",
            F.array(*[F.col("features")[p - 1] for _, p in chosen]).alias("features"))
        reduced.write.mode("overwrite").partitionBy("split").parquet(f"{run}/reduced")

    return _run_stage(spark, _stage(spark, root, "select", PREPARED), build)


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """Ranked gain scores of the prepared training features; names and reduced tables are committed."""
    run = select_stage(spark, root)
    return spark.read.parquet(f"{run}/feature_scores").drop("position")


def sampled_feature_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Feature ranking on a stratified 100,000-row resample, gain taken in blocks of 10,000 rows."""
    rows = valid_with_flags(spark, root, "conn_train")
    sample = SMP.stratified_resample(rows, 100_000)
    ordered = ORD.row_positions(sample.select("received_at", "record_id", "family",
                                              *[F.col(f"`{f}`") for f in NUM]),
                                ["received_at", "record_id"], position_col="_pos") \
        .withColumn("_block", F.floor(F.col("_pos") / F.lit(10_000)))
    table, _ = G.filled_contingency(ordered, NUM, ["_block"])
    scores = G.with_combined(G.scored_features(G.feature_gains(table, NUM), len(NUM)))
    return G.rank_by(scores, "combined_score").select(
        "rank", "feature", "information_gain", "dos_importance", "probe_importance", "combined_score")


# ---------------------------------------------------------------- train

def with_vectors(rows: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Prepared rows with ``_vec``, the vector that the forest takes."""
    W.split_long_methods(rows.sparkSession)
    return rows.withColumn("_vec", array_to_vector(encoder.model_features(F.col("features"), F.col("training_range"))))


def fit_prepared(train: DataFrame, encoder: FeatureEncoder, params: FR.ForestParams) -> FR.DetectorModel:
    """The weighted forest of prepared training rows.

    Rows are sorted in packed form, as a task holds those that it sorts.
    """
    classes = sorted(r["family"] for r in train.select("family").distinct().collect())
    ordered = FR.spread(FR.training_weights(train.withColumn("features", encoder.packed(F.col("features")))))
    data = with_vectors(ordered.withColumn("features", encoder.unpacked(F.col("features"))), encoder).select("_vec", FR.label_index(classes).alias("_label"), "_weight")
    return FR.DetectorModel(encoder, classes, params.estimator().fit(data))


def train_stage(spark: SparkSession, root: str, params: FR.ForestParams | None = None, preset: Preset = PREPARED) -> str:
    """The forest that all jobs share, with its validation report and importances."""
    params = params or FR.ForestParams()
    prep = training_stage(spark, root, preset)

    def build(run: str) -> None:
        encoder = FeatureEncoder.load(spark, f"{prep}/encoder")
        rows = spark.read.parquet(f"{prep}/features")
        model = fit_prepared(rows.where(F.col("split") == "train"), encoder, params)
        model.save(spark, f"{run}/model")
        spark.createDataFrame([dict(cls=k, weight=v) for k, v in S.COST_WEIGHTS.items()],
                              "cls string, weight double").withColumnRenamed("cls", "class") \
            .coalesce(1).write.mode("overwrite").option("header", True).csv(f"{run}/class_weights")
        scored = score_prepared(model, rows.where(F.col("split") == "val"))
        cells = M.cells(scored.withColumn("predicted", R.argmax_class(F.col("probs"), model.classes))
                        .select(F.col("family").alias("actual"), "predicted"))
        report = M.classification_report(cells)
        report.coalesce(1).write.mode("overwrite").parquet(f"{run}/validation_report")
        ranked = sorted(model.importances(), key=lambda t: -t[1])[:20]
        spark.createDataFrame([dict(rank=i + 1, feature=n, importance=v) for i, (n, v) in enumerate(ranked)],
                              "rank int, feature string, importance double").coalesce(1) \
            .write.mode("overwrite").parquet(f"{run}/feature_importance")

    return _run_stage(spark, _stage(spark, root, f"train-{params.key()}", preset), build)


def score_prepared(model: FR.DetectorModel, rows: DataFrame) -> DataFrame:
    """Apply the forest to prepared rows; adds ``probs``."""
    forest = model.forest.copy()
    forest.setFeaturesCol("_vec").setProbabilityCol("_prob").setRawPredictionCol("_raw") \
        .setPredictionCol("_pred")
    out = forest.transform(with_vectors(rows, model.encoder))
    return out.withColumn("probs", vector_to_array("_prob")).drop("_vec", "_prob", "_raw", "_pred")


def train_and_validate(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, f1 and support of the forest on the validation split."""
    run = train_stage(spark, root)
    return spark.read.parquet(f"{run}/validation_report")


# ---------------------------------------------------------------- evaluate

def evaluate_stage(spark: SparkSession, root: str, params: FR.ForestParams | None = None, preset: Preset = PREPARED) -> str:
    params = params or FR.ForestParams()
    prep = prepare_stage(spark, root, preset)
    trained = train_stage(spark, root, params, preset)

    def build(run: str) -> None:
        started = time.time()
        model = FR.DetectorModel.load(spark, f"{trained}/model")
        test = spark.read.parquet(f"{prep}/features").where(F.col("split") == "test")
        scored = score_prepared(model, test).withColumn(
            "predicted", R.threshold_class(F.col("probs"), model.classes))
        cells = M.cells(scored.select(F.col("family").alias("actual"), "predicted"))
        cells = W.lineage_cut(cells)
        cells.coalesce(1).write.mode("overwrite").parquet(f"{run}/confusion_matrix")
        rep = M.detection_report(cells)
        rep.coalesce(1).write.mode("overwrite").parquet(f"{run}/detection")
        W.write_csv_report(rep.select("class", "detection_rate", "false_alarm_rate"), f"{run}/detection_rates",
                           ["Class", "Detection Rate", "False Alarm Rate"])
        W.write_csv_report(M.classification_report(cells).orderBy("class"), f"{run}/test_classification_report")
        acc = cells.agg(F.sum("n").alias("rows"),
                        (F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0))
                         / F.sum("n")).alias("accuracy"))
        W.write_csv_report(acc, f"{run}/test_accuracy")
        thresholds = dict(S.DEFAULT_THRESHOLDS)
        W.write_json_rows(spark, [dict(dos_threshold=thresholds["DoS"], probe_threshold=thresholds["Probe"],
                                       evaluation_time=time.time() - started,
                                       evaluated_at=time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()))],
                          f"{run}/threshold_info")

    return _run_stage(spark, _stage(spark, root, f"evaluate-{params.key()}", preset), build)


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    """Per-class support, detection rate and false-alarm rate of the saved forest on the test capture."""
    run = evaluate_stage(spark, root)
    return spark.read.parquet(f"{run}/detection")


def forest_test_confusion(spark: SparkSession, root: str) -> DataFrame:
    """How many test connections of each family the saved forest put into each class, empty cells included."""
    return M.confusion_matrix(spark.read.parquet(f"{evaluate_stage(spark, root)}/confusion_matrix"))


def detect_intrusions(spark: SparkSession, root: str) -> DataFrame:
    """Raw captures to prepared tables, trained model and test detection rates, stage by stage."""
    prepare_stage(spark, root)
    train_stage(spark, root)
    return evaluate_model(spark, root)


def compare_presets(spark: SparkSession, root: str, params: FR.ForestParams | None = None) -> DataFrame:
    """Detection rates under the original preprocessing and under one without leaks.

    Feature gains of each preset are committed beside its tables.
    """

    def evaluated(preset: Preset) -> DataFrame:
        prep = training_stage(spark, root, preset)
        train = spark.read.parquet(f"{prep}/features").where(F.col("split") == "train")
        _run_stage(spark, _stage(spark, root, "gains", preset), lambda run: _scores_from_prepared(train, preset.gain_block).coalesce(1).write.parquet(f"{run}/feature_gains"))
        report = spark.read.parquet(f"{evaluate_stage(spark, root, params, preset)}/detection")
        return report.select(F.lit(preset.name).alias("preset"), *report.columns)

    first, second = map(evaluated, PRESETS)
    return first.unionByName(second)


# ---------------------------------------------------------------- score logs

def score_log_lines(lines: DataFrame, model: FR.DetectorModel) -> DataFrame:
    """(line_id, actual, predicted) of every valid connection in raw log lines, by the threshold rule."""
    scored = model.predict(valid_log_records(lines))
    return scored.select("line_id", F.col("family").alias("actual"), R.threshold_class(F.col("probs"), model.classes).alias("predicted"))


def score_raw_logs(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of the saved forest on captured log lines; malformed lines go to quarantine."""
    trained = train_stage(spark, root)
    lines = read_table(spark, root, "capture_lines")
    stage = W.workspace_for(spark, trained, W.input_version(spark, table_path(root, "capture_lines"))) + "/stages/score-logs"

    def build(run: str) -> None:
        CT.quarantine_bad_lines(lines).write.parquet(f"{run}/quarantine")
        score_log_lines(lines, FR.DetectorModel.load(spark, f"{trained}/model")).write.parquet(f"{run}/verdicts")

    return spark.read.parquet(f"{_run_stage(spark, stage, build)}/verdicts")
