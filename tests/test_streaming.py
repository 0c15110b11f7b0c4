"""Streaming jobs: several micro-batches, restarts, and agreement with batch results."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowsentry.streaming import jobs as SJ
from flowsentry.plans import detector as D
from flowsentry.plans import jobs as J
from flowsentry.sources.tables import TABLE_SCHEMAS

from conftest import assert_same_rows


def _chunked_copy(spark, src_root, table, order_col, parts, dest_root, upto=None, start=1):
    """Write ``table`` as ``parts`` files in arrival order; chunks ``start`` to ``upto`` are written."""
    df = spark.read.parquet(f"{src_root}/{table}.parquet")
    ranked = df.withColumn("_chunk", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(start, (upto or parts) + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1) \
            .write.mode("overwrite").parquet(f"{dest_root}/{table}.parquet/chunk={i:03d}")


@pytest.fixture()
def stream_root(spark):
    root = tempfile.mkdtemp(prefix="flowsentry-stream-")
    spark.conf.set("spark.flowsentry.workspace", f"{root}/ws")
    yield root
    spark.conf.unset("spark.flowsentry.workspace")
    shutil.rmtree(root, ignore_errors=True)


def _copy_all(spark, src, root):
    _chunked_copy(spark, src, "conn_test", "received_at", 4, root)
    _chunked_copy(spark, src, "detector_scores", "scored_at", 3, root)
    _chunked_copy(spark, src, "capture_lines", "line_id", 3, root)
    for t in ["conn_train", "sensors"]:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")


def test_streams_match_batch_over_micro_batches(spark, sf_small, stream_root):
    _copy_all(spark, sf_small, stream_root)
    cases = [
        (SJ.stream_filter_audit, SJ.STREAM_FILTER_AUDIT_SQL),
        (SJ.stream_family_counts_by_window, SJ.STREAM_FAMILY_COUNTS_BY_WINDOW_SQL),
        (SJ.stream_threshold_alerts, SJ.STREAM_THRESHOLD_ALERTS_SQL),
        (SJ.stream_ingest_capture_lines, SJ.STREAM_INGEST_CAPTURE_LINES_SQL),
        (SJ.stream_detector_accuracy, SJ.STREAM_DETECTOR_ACCURACY_SQL),
    ]
    for job, sql in cases:
        out = job(spark, stream_root, max_files_per_trigger=1)
        assert_same_rows(out, sql, sf_small)


def test_restart_neither_loses_nor_repeats(spark, sf_small, stream_root):
    _chunked_copy(spark, sf_small, "conn_test", "received_at", 4, stream_root, upto=2)
    _chunked_copy(spark, sf_small, "detector_scores", "scored_at", 3, stream_root, upto=1)
    SJ.stream_filter_audit(spark, stream_root).collect()
    SJ.stream_family_counts_by_window(spark, stream_root).collect()
    SJ.stream_threshold_alerts(spark, stream_root).collect()
    # More files arrive; the same jobs resume from their checkpoints.
    _chunked_copy(spark, sf_small, "conn_test", "received_at", 4, stream_root, start=3)
    _chunked_copy(spark, sf_small, "detector_scores", "scored_at", 3, stream_root, start=2)
    assert_same_rows(SJ.stream_filter_audit(spark, stream_root), SJ.STREAM_FILTER_AUDIT_SQL, sf_small)
    assert_same_rows(SJ.stream_family_counts_by_window(spark, stream_root),
                     SJ.STREAM_FAMILY_COUNTS_BY_WINDOW_SQL, sf_small)
    alerts = SJ.stream_threshold_alerts(spark, stream_root)
    assert alerts.count() == alerts.select("score_id").distinct().count()
    assert_same_rows(alerts, SJ.STREAM_THRESHOLD_ALERTS_SQL, sf_small)


def test_stream_scoring_equals_batch(spark, sf_small, stream_root):
    _copy_all(spark, sf_small, stream_root)
    verdicts = SJ.stream_score_connections(spark, stream_root, max_files_per_trigger=2)
    rows = verdicts.collect()
    assert len(rows) == len({r.record_id for r in rows})
    valid = D.valid_records(spark.read.parquet(f"{stream_root}/conn_test.parquet")).select("record_id").distinct()
    assert len(rows) == valid.count()
    from flowsentry.operators.forest import DetectorModel
    from flowsentry.functions import rules as R
    from flowsentry.plans.traffic import valid_with_flags
    model = DetectorModel.load(spark, f"{J.train_stage(spark, stream_root)}/model")
    batch = model.predict(valid_with_flags(spark, stream_root, "conn_test")) \
        .select("record_id", R.threshold_class(F.col("probs"), model.classes).alias("p")).distinct()
    want = {r.record_id: r.p for r in batch.collect()}
    assert all(want[r.record_id] == r.predicted for r in rows)


def test_accuracy_after_a_stop(spark, sf_small, stream_root, monkeypatch):
    """Files arrive between runs, and a run dies after writing a batch but before the batch is committed."""
    _chunked_copy(spark, sf_small, "conn_test", "received_at", 3, stream_root, upto=1)
    _chunked_copy(spark, sf_small, "detector_scores", "scored_at", 3, stream_root, upto=2)
    first = SJ.stream_detector_accuracy(spark, stream_root).collect()
    assert first and first == SJ.stream_detector_accuracy(spark, stream_root).collect()
    _chunked_copy(spark, sf_small, "conn_test", "received_at", 3, stream_root, start=2)
    _chunked_copy(spark, sf_small, "detector_scores", "scored_at", 3, stream_root, start=3)
    start = DataStreamWriter.foreachBatch

    def dies_after_writing(self, write):
        def once(batch, batch_id):
            write(batch, batch_id)
            raise RuntimeError("stopped")
        return start(self, once)

    with monkeypatch.context() as patched:
        patched.setattr(DataStreamWriter, "foreachBatch", dies_after_writing)
        with pytest.raises(StreamingQueryException):
            SJ.stream_detector_accuracy(spark, stream_root)
    assert_same_rows(SJ.stream_detector_accuracy(spark, stream_root), SJ.STREAM_DETECTOR_ACCURACY_SQL, sf_small)


def test_old_rows_leave_the_state(spark, tmp_path):
    """Made-up records a week apart: once later ones have come, the earlier ones no longer wait for scores."""
    base = dt.datetime(2026, 3, 1)
    for day in range(0, 60, 10):
        at = base + dt.timedelta(days=day)
        conn = {"record_id": day, "captured_at": at, "received_at": at, "protocol_type": "tcp", "src_bytes": 1, "dst_bytes": 1, "label": "normal."}
        score = {"score_id": day, "record_id": day, "model_version": "m", "scored_at": at + dt.timedelta(hours=1), "probs": [0.0, 0.0, 0.0, 0.0, 1.0, 0.0]}
        for name, row in (("conn_test", conn), ("detector_scores", score)):
            fields = TABLE_SCHEMAS[name]
            spark.createDataFrame([tuple(row.get(f.name) for f in fields)], fields).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet/day={day:02d}")
    streams = [SJ.read_stream(spark, str(tmp_path), name, 1) for name in ("detector_scores", "conn_test")]
    query = SJ.scored_pairs(*streams).writeStream.format("memory").queryName("pairs_seen").option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("pairs_seen").count() == 6
    held = [sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress]
    assert held[-1] <= 8 < 4 * 6
