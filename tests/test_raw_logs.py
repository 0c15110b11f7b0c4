"""Raw logs, as a table and as plain and gzipped files, to feature tables and verdicts."""

from __future__ import annotations

import gzip
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry.operators import forest as FR
from flowsentry.operators.assembly import FeatureEncoder
from flowsentry.plans import ingest as IN
from flowsentry.plans import jobs as J
from flowsentry.sources import capture_text as CT
from flowsentry.sources.log_files import read_connection_log, read_log_lines
from flowsentry.sources.tables import read_table


@pytest.fixture(scope="module")
def logs(spark, sf_tiny, tmp_path_factory):
    """The captured lines as files, every other one gzipped, and the table they come from."""
    folder = tmp_path_factory.mktemp("logs of a+b%20c")
    files = {}
    for r in read_table(spark, sf_tiny, "capture_lines").orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r)
    names = {}
    for k, (name, rows) in enumerate(sorted(files.items())):
        base = name.removesuffix(".gz")
        names[name] = f"{base}.gz" if k % 2 else base
        path = folder / names[name]
        path.parent.mkdir(parents=True, exist_ok=True)
        with (gzip.open if k % 2 else open)(path, "wb") as out:
            out.write("".join(r.line + "\n" for r in rows).encode())
    want = Counter((names[r.file_name], n, r.line) for rows in files.values() for n, r in enumerate(rows, 1))
    return str(folder), want


def test_log_files_keep_file_and_line(spark, logs):
    folder, want = logs
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for part in (size, "1500"):
        # The smaller setting cuts plain files into several blocks.
        spark.conf.set("spark.sql.files.maxPartitionBytes", part)
        try:
            rows = read_log_lines(spark, folder).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert Counter((r.file_name, r.line_no, r.line) for r in rows) == want
        assert len({r.line_id for r in rows}) == len(rows)


def test_connection_log_has_the_well_formed_lines(spark, sf_tiny, logs):
    back = read_connection_log(spark, logs[0])
    assert back.schema.names == S.RECORD_FIELDS
    rows = lambda df: Counter(map(tuple, df.select(*S.RECORD_FIELDS).collect()))
    assert rows(back) == rows(CT.parse_capture_lines(read_table(spark, sf_tiny, "capture_lines")))


def test_prepared_logs(spark, sf_small):
    found = J.prepare_raw_logs(spark, sf_small)
    rows = {r.line_id: r for r in found.collect()}
    assert found.count() == len(rows) == IN.capture_ingest_audit(spark, sf_small).agg(F.sum("valid")).first()[0]
    lines = read_table(spark, sf_small, "capture_lines")
    records = {r.line_id: r for r in J.valid_log_records(lines).join(lines.select("line_id", "file_name").withColumnRenamed("file_name", "_f"), "line_id").collect()}
    assert {k: (r.family, r.split == "test") for k, r in rows.items()} == {k: (r.family, r._f.split("/")[2] >= "2026-03-16") for k, r in records.items()}
    # z-scores of one field worked out from the training lines, and the test lines' own range.
    at = S.NUMERIC_FEATURES.index("dst_bytes")
    values = [float(r.dst_bytes) for k, r in records.items() if rows[k].split != "test"]
    mean = sum(values) / len(values)
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
    tested = [float(r.dst_bytes) for k, r in records.items() if rows[k].split == "test"]
    for k, r in records.items():
        low, high = (min(tested), max(tested)) if rows[k].split == "test" else (min(values), max(values))
        assert rows[k].features[at] == pytest.approx((r.dst_bytes - mean) / sd)
        assert rows[k].features[len(S.NUMERIC_FEATURES) + at] == pytest.approx((r.dst_bytes - low) / (high - low))
    val = sum(r.split == "val" for r in rows.values())
    assert val == math.ceil(0.2 * len(values))


def test_files_and_table_give_the_same_features(spark, sf_tiny, logs, tmp_path):
    from_files = J.prepare_logs(spark, read_log_lines(spark, logs[0]), f"{tmp_path}/files")
    from_table = J.prepare_logs(spark, read_table(spark, sf_tiny, "capture_lines"), f"{tmp_path}/table")
    rows = lambda df: Counter((r.split == "test", r.family, tuple(None if v is None else round(v, 9) for v in r.features)) for r in df.collect())
    assert rows(from_files) == rows(from_table)
    bad = [spark.read.parquet(f"{tmp_path}/{source}/quarantine").groupBy("reason").count().collect() for source in ("files", "table")]
    assert Counter(map(tuple, bad[0])) == Counter(map(tuple, bad[1])) and bad[0]
    encoder = FeatureEncoder.load(spark, f"{tmp_path}/files/encoder")
    assert len(encoder.feature_names()) == len(from_files.first().features)
    assert spark.read.json(f"{tmp_path}/files/metadata/attack_mapping").count() == len(S.LABEL_TO_FAMILY)


def test_scored_logs(spark, sf_small):
    rows = J.score_raw_logs(spark, sf_small).collect()
    records = {r.line_id: r.family for r in J.valid_log_records(read_table(spark, sf_small, "capture_lines")).select("line_id", "family").collect()}
    assert {r.line_id: r.actual for r in rows} == records and len(rows) == len(records)
    model = FR.DetectorModel.load(spark, f"{J.train_stage(spark, sf_small)}/model")
    few = {r.line_id: r.predicted for r in J.score_log_lines(read_table(spark, sf_small, "capture_lines").limit(50), model).collect()}
    assert few and all({r.line_id: r.predicted for r in rows}[k] == v for k, v in few.items())
