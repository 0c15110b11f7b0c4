"""Structured Streaming jobs over the capture tables read as streams.

Every job reads its table as a file stream (a folder of part files, or a
single file), writes to a file sink or an idempotent per-batch table with a
checkpoint in the workspace, and runs with ``availableNow`` so that all
data present is processed and the query stops.  Because progress lives in
the checkpoint and the file sink commits each micro-batch once, a job
stopped midway resumes where it left off: no row is lost or repeated.
The returned DataFrame is a batch read of the job's output table.

Redelivered copies are removed with streaming de-duplication: on
(record_id, captured_at) under a 72-hour watermark for the hourly counts
(copies are exact, so they share captured_at), and on the id alone, with
no expiry, where a copy must never add a row however late it comes (the
state store keeps one entry per distinct id, spread over the shuffle
partitions; a RocksDB state store keeps it on disk).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry import schema as S
from flowsentry import session as W
from flowsentry.functions import rules as R
from flowsentry.operators import families as FAM
from flowsentry.sources import capture_text as CT
from flowsentry.sources.tables import TABLE_SCHEMAS, table_path

LATENESS = "72 hours"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A capture table as a file stream with its declared schema."""
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, leaf = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", leaf).parquet(parent)


def _stream_dir(spark: SparkSession, root: str, job: str) -> str:
    return W.workspace_for(spark, root) + f"/streams/{job}"


def _run_to_table(query_df: DataFrame, out: str, checkpoint: str, mode: str = "append") -> None:
    q = (query_df.writeStream.format("parquet").outputMode(mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    q.awaitTermination()


def _empty_or_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; empty if nothing was ever written there.  Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- audit

def filter_audit_stream(stream: DataFrame) -> DataFrame:
    """Running per-sensor counts of arriving rows and valid rows."""
    return stream.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(R.valid_connection(stream)).alias("valid_rows"))


def stream_filter_audit(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per sensor: all arriving rows (copies included) and valid ones, over conn_test read as a stream."""
    base = _stream_dir(spark, root, "filter_audit")
    out = f"{base}/result"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole (small, one row per sensor) result every batch.
        batch.write.mode("overwrite").parquet(out)

    stream = read_stream(spark, root, "conn_test", max_files_per_trigger)
    q = (filter_audit_stream(stream).writeStream.outputMode("complete")
         .option("checkpointLocation", f"{base}/checkpoint").foreachBatch(write_batch)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return _empty_or_read(spark, out, T.StructType([
        T.StructField("sensor_id", T.LongType()), T.StructField("rows", T.LongType()),
        T.StructField("valid_rows", T.LongType())]))


# ---------------------------------------------------------------- hourly counts

def distinct_valid_records(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Valid records once each, with their family and capture hour; late copies are dropped."""
    valid = FAM.map_attack_family(stream.where(R.valid_condition(stream)))
    return (valid.withWatermark("captured_at", lateness)
            .dropDuplicates(["record_id", "captured_at"])
            .select("record_id", "family",
                    F.window("captured_at", "1 hour").start.alias("window_start")))


def stream_family_counts_by_window(spark: SparkSession, root: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct valid records per capture hour and family, over conn_test read as a stream."""
    base = _stream_dir(spark, root, "family_counts_by_window")
    stream = read_stream(spark, root, "conn_test", max_files_per_trigger)
    _run_to_table(distinct_valid_records(stream), f"{base}/records", f"{base}/checkpoint")
    records = _empty_or_read(spark, f"{base}/records", T.StructType([
        T.StructField("record_id", T.LongType()), T.StructField("family", T.StringType()),
        T.StructField("window_start", T.TimestampType())]))
    return records.groupBy("window_start", "family").agg(F.countDistinct("record_id").alias("records"))


# ---------------------------------------------------------------- alerts

def threshold_alerts(stream: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """Distinct scores whose threshold-rule class is not normal."""
    classes = S.CLASS_ORDER if classes is None else classes
    scored = stream.where(F.col("probs").isNotNull())
    # Alerts alone are de-duplicated, so the state holds no score of normal traffic.
    return (scored.withColumn("predicted", R.threshold_class(F.col("probs"), classes))
            .where(F.col("predicted") != "normal").dropDuplicates(["score_id"])
            .select("score_id", "record_id", "model_version", "scored_at", "predicted"))


def stream_threshold_alerts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts (non-normal threshold-rule class) for stored detector scores read as a stream."""
    base = _stream_dir(spark, root, "threshold_alerts")
    stream = read_stream(spark, root, "detector_scores", max_files_per_trigger)
    _run_to_table(threshold_alerts(stream), f"{base}/alerts", f"{base}/checkpoint")
    return _empty_or_read(spark, f"{base}/alerts", T.StructType([
        T.StructField("score_id", T.LongType()), T.StructField("record_id", T.LongType()),
        T.StructField("model_version", T.StringType()), T.StructField("scored_at", T.TimestampType()),
        T.StructField("predicted", T.StringType())]))


# ---------------------------------------------------------------- accuracy

#: A score counts if it was made within this time after the connection ended.
SCORED_WITHIN = "168 hours"


def scored_pairs(scores: DataFrame, connections: DataFrame, lateness: str = LATENESS, within: str = SCORED_WITHIN) -> DataFrame:
    """(model_version, scored_day, correct) for every score that meets its valid connection.

    Either side may come first.  Copies are dropped, and rows wait for their
    partner only until the watermark shows that none can come any more:
    connections for ``within`` after capture, scores until older connections
    are no longer expected.
    """
    verdicts = (scores.where(F.col("probs").isNotNull()).withWatermark("scored_at", lateness).dropDuplicates(["score_id", "scored_at"])
                .select(F.col("record_id").alias("scored_record"), "model_version", "scored_at", R.threshold_class(F.col("probs"), S.CLASS_ORDER).alias("predicted")))
    labelled = (FAM.map_attack_family(connections.where(R.valid_condition(connections))).withWatermark("captured_at", lateness)
                .dropDuplicates(["record_id", "captured_at"]).select("record_id", "captured_at", "family"))
    in_time = (F.col("scored_at") >= F.col("captured_at")) & (F.col("scored_at") <= F.col("captured_at") + F.expr(f"INTERVAL '{within}'"))
    return (verdicts.join(labelled, (F.col("scored_record") == F.col("record_id")) & in_time)
            .select("model_version", F.to_date("scored_at").alias("scored_day"), (F.col("predicted") == F.col("family")).alias("correct")))


def stream_detector_accuracy(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Accuracy per detector version and day of scoring, over scores and connections read as streams.

    Each micro-batch writes its new pairs as counts, a few rows per version and
    day, into a folder of its own.  A batch that is run again after a stop
    replaces its folder, so no pair is lost or counted twice, and the result is
    a sum over small tables.
    """
    base = _stream_dir(spark, root, "detector_accuracy")
    counts = T.StructType([T.StructField("model_version", T.StringType()), T.StructField("scored_day", T.DateType()),
                           T.StructField("pairs", T.LongType()), T.StructField("correct", T.LongType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("model_version", "scored_day").agg(F.count(F.lit(1)).alias("pairs"), F.count_if("correct").alias("correct"))
         .write.mode("overwrite").parquet(f"{base}/counts/batch={batch_id}"))

    scores, connections = (read_stream(spark, root, name, max_files_per_trigger) for name in ("detector_scores", "conn_test"))
    (scored_pairs(scores, connections).writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(write_batch)
     .trigger(availableNow=True).start().awaitTermination())
    return (_empty_or_read(spark, f"{base}/counts", counts).groupBy("model_version", "scored_day")
            .agg(F.sum("pairs").alias("pairs"), F.sum("correct").alias("correct")).withColumn("accuracy", F.col("correct") / F.col("pairs")))


# ---------------------------------------------------------------- scoring

def score_stream(stream: DataFrame, model) -> DataFrame:
    """One verdict per distinct valid record: the threshold rule over the model's probabilities."""
    flagged = stream.where(R.valid_condition(stream)).dropDuplicates(["record_id"])
    flagged = flagged.select("*", *R.flag_columns(flagged))
    scored = model.predict(flagged)
    return scored.select("record_id", "captured_at",
                         R.threshold_class(F.col("probs"), model.classes).alias("predicted"))


def stream_score_connections(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Verdicts for conn_test read as a stream, scored by the committed forest of the training job."""
    from flowsentry.operators.forest import DetectorModel
    from flowsentry.plans.jobs import train_stage
    trained = train_stage(spark, root)
    model = DetectorModel.load(spark, f"{trained}/model")
    # Verdicts of another model stay apart: a new one scores the stream from its beginning.
    base = _stream_dir(spark, root, "score_connections/" + trained.rsplit("/", 1)[1])
    stream = read_stream(spark, root, "conn_test", max_files_per_trigger)
    _run_to_table(score_stream(stream, model), f"{base}/verdicts", f"{base}/checkpoint")
    return _empty_or_read(spark, f"{base}/verdicts", T.StructType([
        T.StructField("record_id", T.LongType()), T.StructField("captured_at", T.TimestampType()),
        T.StructField("predicted", T.StringType())]))


# ---------------------------------------------------------------- ingest

def stream_ingest_capture_lines(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse capture lines as they arrive: good records to one table, bad lines to a quarantine table."""
    base = _stream_dir(spark, root, "ingest_capture_lines")
    lines = read_stream(spark, root, "capture_lines", max_files_per_trigger)
    _run_to_table(CT.parse_capture_lines(lines), f"{base}/records", f"{base}/checkpoint_records")
    lines = read_stream(spark, root, "capture_lines", max_files_per_trigger)
    _run_to_table(CT.quarantine_bad_lines(lines), f"{base}/quarantine", f"{base}/checkpoint_quarantine")
    fields = [T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
              T.StructField("line_no", T.LongType())] + list(S.RECORD_SCHEMA.fields)
    return _empty_or_read(spark, f"{base}/records", T.StructType(fields))


# Plain-SQL statements of the final results (the streams process every row, so
# the final tables equal these batch statements over the whole tables).
STREAM_FILTER_AUDIT_SQL = """
SELECT sensor_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE protocol_type IN ('tcp', 'udp') AND src_bytes > 0 AND dst_bytes > 0)::BIGINT AS valid_rows
FROM conn_test GROUP BY sensor_id
"""


def _family_sql() -> str:
    from flowsentry.plans.sqltext import family_case
    return family_case()


STREAM_FAMILY_COUNTS_BY_WINDOW_SQL = f"""
SELECT to_timestamp(floor(epoch(captured_at) / 3600) * 3600) AS window_start, {_family_sql()} AS family,
       count(DISTINCT record_id)::BIGINT AS records
FROM conn_test
WHERE protocol_type IN ('tcp', 'udp') AND src_bytes > 0 AND dst_bytes > 0
GROUP BY ALL
"""


def _alerts_sql() -> str:
    from flowsentry.plans.sqltext import cascade_case
    return f"""
SELECT * FROM (SELECT DISTINCT score_id, record_id, model_version, scored_at, {cascade_case()} AS predicted
               FROM detector_scores WHERE probs IS NOT NULL) a
WHERE predicted <> 'normal'
"""


STREAM_THRESHOLD_ALERTS_SQL = _alerts_sql()


def _accuracy_sql() -> str:
    from flowsentry.plans import sqltext as Q
    return f"""
WITH s AS (SELECT DISTINCT score_id, record_id, model_version, scored_at, {Q.cascade_case()} AS predicted FROM detector_scores WHERE probs IS NOT NULL),
     r AS (SELECT DISTINCT record_id, captured_at, {Q.family_case()} AS family FROM conn_test WHERE {Q.VALID})
SELECT model_version, CAST(scored_at AS DATE) AS scored_day, count(*)::BIGINT AS pairs, count(*) FILTER (WHERE predicted = family)::BIGINT AS correct,
       (count(*) FILTER (WHERE predicted = family))::DOUBLE / count(*) AS accuracy
FROM s JOIN r USING (record_id) WHERE scored_at BETWEEN captured_at AND captured_at + INTERVAL 168 HOUR GROUP BY ALL
"""


STREAM_DETECTOR_ACCURACY_SQL = _accuracy_sql()


def _ingest_sql() -> str:
    from flowsentry.plans.ingest import PARSE_CAPTURE_LINES_SQL
    return PARSE_CAPTURE_LINES_SQL


STREAM_INGEST_CAPTURE_LINES_SQL = _ingest_sql()
