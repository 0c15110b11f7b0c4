"""Capture-line parsing, quarantine and per-file audit."""

from __future__ import annotations

import pytest

from flowsentry import schema as S
from flowsentry.plans import ingest as IN
from flowsentry.sources import capture_text as CT

from conftest import assert_same_rows

CASES = [
    ("parse_capture_lines", IN.PARSE_CAPTURE_LINES_SQL),
    ("quarantine_bad_lines", IN.QUARANTINE_BAD_LINES_SQL),
    ("capture_ingest_audit", IN.CAPTURE_INGEST_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_small, name, sql):
    assert_same_rows(getattr(IN, name)(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(IN, name)(spark, odd_dir), sql, odd_dir)


def _line(**over):
    vals = {f: "0" for f in S.RECORD_FIELDS}
    vals.update(protocol_type="tcp", service="http", flag="SF", label="normal.", src_bytes="10", dst_bytes="20")
    for f in S.RATE_FIELDS:
        vals[f] = "0.5"
    vals.update(over)
    return ",".join(vals[f] for f in S.RECORD_FIELDS)


def test_line_rules(spark):
    # Made-up capture lines covering each rule.
    good = _line()
    lines = [
        (1, good), (2, good + "\r"), (3, ""), (4, "\r"), (5, good + ","), (6, ",".join(good.split(",")[:-1])),
        (7, _line(src_bytes="12k")), (8, _line(duration="9" * 20)), (9, _line(same_srv_rate="5%")),
        (10, _line(same_srv_rate="nan")), (11, _line(same_srv_rate="NaN")), (12, _line(same_srv_rate=".5")),
        (13, _line(same_srv_rate="-0.2")), (14, _line(same_srv_rate="0.5.0")), (15, _line(src_bytes=" 12")),
        (16, _line(protocol_type=" tcp")), (17, _line(service="")), (18, ",".join(S.RECORD_FIELDS)),
        (19, _line(duration="-3")), (20, _line(same_srv_rate="1.")),
    ]
    df = spark.createDataFrame([(i, "f", i, t) for i, t in lines], "line_id long, file_name string, line_no long, line string")
    reasons = {r.line_id: r.reason for r in CT.classify_lines(df).collect()}
    assert reasons[1] is None and reasons[2] is None and reasons[3] == "blank" and reasons[4] == "blank"
    assert reasons[5] == "field_count" and reasons[6] == "field_count"
    assert reasons[7] == "bad_integer" and reasons[8] == "bad_integer" and reasons[15] == "bad_integer"
    assert reasons[9] == "bad_rate" and reasons[10] == "bad_rate" and reasons[14] == "bad_rate"
    assert reasons[20] == "bad_rate"
    assert reasons[11] is None and reasons[12] is None and reasons[13] is None and reasons[16] is None
    assert reasons[18] == "bad_integer" and reasons[19] is None
    parsed = {r.line_id: r for r in CT.parse_capture_lines(df).collect()}
    assert parsed[11].same_srv_rate is None and parsed[12].same_srv_rate == 0.5
    assert parsed[13].same_srv_rate == -0.2 and parsed[16].protocol_type == " tcp"
    assert parsed[17].service is None and parsed[19].duration == -3 and parsed[2].label == "normal."
    bad = CT.quarantine_bad_lines(df).count()
    assert len(parsed) + bad + 2 == len(lines)
