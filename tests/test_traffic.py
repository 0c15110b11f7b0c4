"""Filtering, flags, families, weights and profiles against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry.functions import rules as R
from flowsentry.operators import families as FAM
from flowsentry.operators import filtering as FIL
from flowsentry.plans import traffic as T

from conftest import assert_same_rows

CASES = [
    ("filter_valid_connections", T.FILTER_VALID_CONNECTIONS_SQL),
    ("filter_audit", T.FILTER_AUDIT_SQL),
    ("flag_high_traffic", T.FLAG_HIGH_TRAFFIC_SQL),
    ("flag_port_scan", T.FLAG_PORT_SCAN_SQL),
    ("flag_short_connection", T.FLAG_SHORT_CONNECTION_SQL),
    ("flag_service_diversity", T.FLAG_SERVICE_DIVERSITY_SQL),
    ("derive_flags", T.DERIVE_FLAGS_SQL),
    ("flag_counts_by_family", T.FLAG_COUNTS_BY_FAMILY_SQL),
    ("map_attack_family", T.MAP_ATTACK_FAMILY_SQL),
    ("unmapped_label_count", T.UNMAPPED_LABEL_COUNT_SQL),
    ("class_distribution", T.CLASS_DISTRIBUTION_SQL),
    ("attach_class_weights", T.ATTACH_CLASS_WEIGHTS_SQL),
    ("balanced_class_weights", T.BALANCED_CLASS_WEIGHTS_SQL),
    ("effective_sample_weights", T.EFFECTIVE_SAMPLE_WEIGHTS_SQL),
    ("one_vs_rest_labels", T.ONE_VS_REST_LABELS_SQL),
    ("missing_value_count", T.MISSING_VALUE_COUNT_SQL),
    ("family_counts_by_sensor", T.FAMILY_COUNTS_BY_SENSOR_SQL),
    ("train_test_overlap", T.TRAIN_TEST_OVERLAP_SQL),
    ("novel_test_labels", T.NOVEL_TEST_LABELS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_small, name, sql):
    assert_same_rows(getattr(T, name)(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("name,sql", CASES[:12], ids=[c[0] for c in CASES[:12]])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(T, name)(spark, odd_dir), sql, odd_dir)


def _records(spark, rows):
    base = {f.name: None for f in S.CONNECTION_SCHEMA.fields}
    data = []
    for r in rows:
        d = dict(base)
        d.update(r)
        data.append(Row(**d))
    return spark.createDataFrame(data, S.CONNECTION_SCHEMA)


def test_flag_boundaries(spark):
    df = _records(spark, [
        dict(record_id=1, protocol_type="tcp", src_bytes=1_000_000, dst_bytes=1_000_000,
             srv_count=50, same_srv_rate=0.05, duration=1, service="ftp_data"),
        dict(record_id=2, protocol_type="tcp", src_bytes=1_000_001, dst_bytes=1000,
             srv_count=51, same_srv_rate=0.1, duration=0, service="http"),
        dict(record_id=3, protocol_type="tcp", src_bytes=5, dst_bytes=1001,
             srv_count=51, same_srv_rate=0.09, duration=-3, service="smtp"),
        dict(record_id=4, protocol_type="udp", src_bytes=5, dst_bytes=None,
             srv_count=None, same_srv_rate=float("nan"), duration=None, service=None),
    ])
    got = {r.record_id: r for r in FIL.derive_flags(df).collect()}
    assert [got[1][f] for f in S.FLAG_FIELDS] == [0, 0, 0, 0]
    assert [got[2][f] for f in S.FLAG_FIELDS] == [1, 0, 0, 1]
    assert [got[3][f] for f in S.FLAG_FIELDS] == [0, 1, 1, 1]
    assert [got[4][f] for f in S.FLAG_FIELDS] == [0, 0, 0, 0]


def test_validity_rules(spark):
    df = _records(spark, [
        dict(record_id=1, protocol_type="tcp", src_bytes=1, dst_bytes=1),
        dict(record_id=2, protocol_type="TCP", src_bytes=1, dst_bytes=1),
        dict(record_id=3, protocol_type=" tcp", src_bytes=1, dst_bytes=1),
        dict(record_id=4, protocol_type="udp", src_bytes=0, dst_bytes=1),
        dict(record_id=5, protocol_type="icmp", src_bytes=1, dst_bytes=1),
        dict(record_id=6, protocol_type=None, src_bytes=1, dst_bytes=1),
        dict(record_id=7, protocol_type="udp", src_bytes=None, dst_bytes=1),
        dict(record_id=7, protocol_type="udp", src_bytes=2, dst_bytes=3),
        dict(record_id=7, protocol_type="udp", src_bytes=2, dst_bytes=3),
    ])
    kept = sorted(r.record_id for r in FIL.filter_valid_connections(df).collect())
    assert kept == [1, 7, 7]
    twice = FIL.filter_valid_connections(FIL.filter_valid_connections(df))
    assert twice.count() == 3
    audit = FIL.filter_audit(df).first()
    assert (audit.raw_rows, audit.after_protocol, audit.valid_rows) == (9, 5, 3)


def test_family_lookup_is_exact(spark):
    labels = ["smurf.", "smurf", " smurf.", "Normal.", "normal.", None, "ｓｍｕｒｆ.", "xterm."]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r.family for r in FAM.map_attack_family(df).collect()]
    assert got == ["DoS", "other", "other", "other", "normal", "other", "other", "U2R"]


def test_balanced_weights_balance_mass(spark):
    df = spark.createDataFrame([("normal",)] * 7 + [("DoS",)] * 2 + [("Probe",)], "family string")
    out = {r.family: r for r in FAM.balanced_class_weights(df).collect()}
    assert abs(sum(r.rows * r.weight for r in out.values()) - 10) < 1e-9
    eff = FAM.effective_sample_weights(df)
    mass = {r.family: r.m for r in eff.groupBy("family").agg(F.sum("sample_weight").alias("m")).collect()}
    for fam, m in mass.items():
        assert abs(m - S.COST_WEIGHTS[fam] * 10 / 3) < 1e-9


def test_threshold_rule_golden(spark):
    rows = [([0.30, 0.60, 0.0, 0.0, 0.10, 0.0], "DoS"),
            ([0.10, 0.30, 0.0, 0.0, 0.60, 0.0], "Probe"),
            ([0.29, 0.29, 0.0, 0.0, 0.42, 0.0], "normal"),
            ([0.28, 0.20, 0.20, 0.12, 0.20, 0.0], "DoS"),
            ([0.0, 0.0, 0.5, 0.0, 0.5, 0.0], "R2L")]
    df = spark.createDataFrame(rows, "probs array<double>, want string")
    got = df.select(R.threshold_class(F.col("probs"), S.CLASS_ORDER).alias("p"), "want").collect()
    assert [r.p for r in got] == [r.want for r in got]


def test_hot_group_of_copies(spark):
    # Made-up records: one record redelivered 2,000 times beside 300 single records.
    hot = dict(record_id=1, sensor_id=10, protocol_type="tcp", src_bytes=5, dst_bytes=7, label="smurf.")
    rows = [hot] * 2000 + [dict(record_id=100 + i, sensor_id=10 + i % 3, protocol_type="udp",
                                src_bytes=1, dst_bytes=1, label="normal.") for i in range(300)]
    df = FAM.map_attack_family(_records(spark, rows).repartition(7))
    from flowsentry.operators import profiling as PROF
    got = {(r.sensor_id, r.family): (r.records, r.valid_records)
           for r in PROF.family_counts_by_sensor(df).collect()}
    assert got[(10, "DoS")] == (1, 1)
    assert sum(v[0] for v in got.values()) == 301
    counts = {r.family: r.rows for r in FAM.class_distribution(df).collect()}
    assert counts == {"DoS": 2000, "normal": 300}
