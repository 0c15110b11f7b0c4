"""Jobs over the typed captures: filtering, flags, families, class weights and profiles.

Each job takes the session and the folder holding the capture tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry import session as W
from flowsentry.operators import families as FAM
from flowsentry.operators import filtering as FIL
from flowsentry.operators import profiling as PROF
from flowsentry.plans import sqltext as Q
from flowsentry.sources.tables import read_table


def valid_with_family(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Valid rows of a capture table with their attack family."""
    df = read_table(spark, root, table)
    return FAM.map_attack_family(FIL.filter_valid_connections(df))


def valid_with_flags(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Valid rows of a capture table with the four flags and their family."""
    df = FIL.derive_flags(FIL.filter_valid_connections(read_table(spark, root, table)))
    return FAM.map_attack_family(df)


def write_run_metadata(spark: SparkSession, folder: str) -> None:
    """Flag descriptions and the label map, as small JSON tables."""
    W.write_json_rows(spark, [{"flag": k, "description": v} for k, v in S.FLAG_DESCRIPTIONS.items()],
                      f"{folder}/new_features")
    W.write_json_rows(spark, [{"label": k, "family": v} for k, v in S.LABEL_TO_FAMILY.items()],
                      f"{folder}/attack_mapping")


def filter_valid_connections(spark: SparkSession, root: str) -> DataFrame:
    """Valid test-capture rows: tcp/udp with positive bytes both ways, all columns unchanged."""
    return FIL.filter_valid_connections(read_table(spark, root, "conn_test"))


FILTER_VALID_CONNECTIONS_SQL = f"SELECT * FROM conn_test WHERE {Q.VALID}"


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the test capture before filtering, after the protocol test and after the byte test."""
    return FIL.filter_audit(read_table(spark, root, "conn_test"))


FILTER_AUDIT_SQL = f"""
SELECT count(*)::BIGINT AS raw_rows,
       count(*) FILTER (WHERE {Q.PROTOCOL_OK})::BIGINT AS after_protocol,
       count(*) FILTER (WHERE {Q.VALID})::BIGINT AS valid_rows
FROM conn_test
"""


def _flag_query(spark: SparkSession, root: str, flag: str) -> DataFrame:
    df = FIL.filter_valid_connections(read_table(spark, root, "conn_test"))
    return FIL.flag_only(df, flag)


def flag_high_traffic(spark: SparkSession, root: str) -> DataFrame:
    """record_id and high_traffic of each valid test row."""
    return _flag_query(spark, root, "high_traffic")


def flag_port_scan(spark: SparkSession, root: str) -> DataFrame:
    """record_id and port_scan of each valid test row."""
    return _flag_query(spark, root, "port_scan")


def flag_short_connection(spark: SparkSession, root: str) -> DataFrame:
    """record_id and short_connection of each valid test row."""
    return _flag_query(spark, root, "short_connection")


def flag_service_diversity(spark: SparkSession, root: str) -> DataFrame:
    """record_id and service_diversity of each valid test row."""
    return _flag_query(spark, root, "service_diversity")


FLAG_HIGH_TRAFFIC_SQL = f"SELECT record_id, CAST({Q.HIGH_TRAFFIC} AS INTEGER) AS high_traffic FROM conn_test WHERE {Q.VALID}"
FLAG_PORT_SCAN_SQL = f"SELECT record_id, CAST({Q.PORT_SCAN} AS INTEGER) AS port_scan FROM conn_test WHERE {Q.VALID}"
FLAG_SHORT_CONNECTION_SQL = (f"SELECT record_id, CAST({Q.SHORT_CONNECTION} AS INTEGER) AS short_connection "
                             f"FROM conn_test WHERE {Q.VALID}")
FLAG_SERVICE_DIVERSITY_SQL = (f"SELECT record_id, CAST({Q.SERVICE_DIVERSITY} AS INTEGER) AS service_diversity "
                              f"FROM conn_test WHERE {Q.VALID}")


def derive_flags(spark: SparkSession, root: str) -> DataFrame:
    """Valid test rows with the four rule flags appended; flag descriptions go to run metadata."""
    write_run_metadata(spark, W.workspace_for(spark, root) + "/metadata")
    return FIL.derive_flags(FIL.filter_valid_connections(read_table(spark, root, "conn_test")))


DERIVE_FLAGS_SQL = f"SELECT *, {Q.FLAGS} FROM conn_test WHERE {Q.VALID}"


def flag_counts_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Per attack family of the valid test rows: rows and how many trip each flag."""
    return FIL.flag_counts_by_family(valid_with_family(spark, root, "conn_test"))


FLAG_COUNTS_BY_FAMILY_SQL = f"""
SELECT family, count(*)::BIGINT AS rows,
       sum(high_traffic)::BIGINT AS high_traffic, sum(port_scan)::BIGINT AS port_scan,
       sum(short_connection)::BIGINT AS short_connection,
       sum(service_diversity)::BIGINT AS service_diversity
FROM ({Q.valid_rows('conn_test')}) v
GROUP BY family
"""


def map_attack_family(spark: SparkSession, root: str) -> DataFrame:
    """record_id, raw label and family of every test row; the label map goes to run metadata."""
    write_run_metadata(spark, W.workspace_for(spark, root) + "/metadata")
    df = FAM.map_attack_family(read_table(spark, root, "conn_test"))
    return df.select("record_id", "label", "family")


MAP_ATTACK_FAMILY_SQL = f"SELECT record_id, label, {Q.family_case()} AS family FROM conn_test"


def unmapped_label_count(spark: SparkSession, root: str) -> DataFrame:
    """Valid test rows per raw label value that the family map does not know."""
    return FAM.unmapped_label_count(FIL.filter_valid_connections(read_table(spark, root, "conn_test")))


UNMAPPED_LABEL_COUNT_SQL = f"""
SELECT label, count(*)::BIGINT AS rows FROM conn_test
WHERE {Q.VALID} AND {Q.family_case()} = 'other'
GROUP BY label
"""


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Valid training rows per attack family, largest first."""
    return FAM.class_distribution(valid_with_family(spark, root, "conn_train"))


CLASS_DISTRIBUTION_SQL = f"""
SELECT family, count(*)::BIGINT AS rows FROM ({Q.valid_rows('conn_train')}) v GROUP BY family
"""


def attach_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """record_id, family and cost weight of each valid training row."""
    df = FAM.attach_class_weights(valid_with_family(spark, root, "conn_train"))
    return df.select("record_id", "family", "cost_weight")


ATTACH_CLASS_WEIGHTS_SQL = f"""
SELECT record_id, family, {Q.COST_CASE} AS cost_weight FROM ({Q.valid_rows('conn_train')}) v
"""


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced weight N / (K n_c) per family of the valid training rows; also written as a table."""
    out = FAM.balanced_class_weights(valid_with_family(spark, root, "conn_train"))
    W.write_csv_report(out.select(F.col("family").alias("class"), "weight"),
                       W.workspace_for(spark, root) + "/reports/class_weights")
    return out


BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT family, count(*) AS n FROM ({Q.valid_rows('conn_train')}) v GROUP BY family)
SELECT family, n::BIGINT AS rows,
       (SELECT sum(n) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * n) AS weight
FROM c
"""


def effective_sample_weights(spark: SparkSession, root: str) -> DataFrame:
    """record_id, family and fitting weight (cost weight x balanced weight) of each valid training row."""
    df = FAM.effective_sample_weights(valid_with_family(spark, root, "conn_train"))
    return df.select("record_id", "family", "sample_weight")


EFFECTIVE_SAMPLE_WEIGHTS_SQL = f"""
WITH v AS ({Q.valid_rows('conn_train')}),
     c AS (SELECT family, count(*) AS n FROM v GROUP BY family),
     b AS (SELECT family, (SELECT sum(n) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * n) AS w FROM c)
SELECT v.record_id, v.family, ({Q.COST_CASE.replace('family', 'v.family')}) * b.w AS sample_weight
FROM v JOIN b ON v.family = b.family
"""


def one_vs_rest_labels(spark: SparkSession, root: str) -> DataFrame:
    """Binary DoS and Probe targets of each valid training row."""
    df = FAM.one_vs_rest_labels(valid_with_family(spark, root, "conn_train"))
    return df.select("record_id", "family", "is_dos", "is_probe")


ONE_VS_REST_LABELS_SQL = f"""
SELECT record_id, family, CAST(family = 'DoS' AS INTEGER) AS is_dos,
       CAST(family = 'Probe' AS INTEGER) AS is_probe
FROM ({Q.valid_rows('conn_train')}) v
"""


def missing_value_count(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells per record field over all test rows."""
    return PROF.missing_value_count(read_table(spark, root, "conn_test"))


MISSING_VALUE_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS \"column\", count(*) FILTER (WHERE {f} IS NULL"
    + (f" OR isnan({f})" if f in S.RATE_FIELDS else "")
    + f")::BIGINT AS missing FROM conn_test"
    for f in S.RECORD_FIELDS)


def family_counts_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records and distinct valid records per sensor and attack family of the test capture."""
    df = FAM.map_attack_family(read_table(spark, root, "conn_test"))
    return PROF.family_counts_by_sensor(df)


FAMILY_COUNTS_BY_SENSOR_SQL = f"""
WITH r AS (SELECT DISTINCT record_id, sensor_id, {Q.family_case()} AS family,
                  CAST(coalesce({Q.VALID}, false) AS INTEGER) AS ok FROM conn_test)
SELECT sensor_id, family, count(*)::BIGINT AS records, sum(ok)::BIGINT AS valid_records
FROM r GROUP BY sensor_id, family
"""


def train_test_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per family: distinct valid training records and how many of them occur in the test capture."""
    return PROF.train_test_overlap(valid_with_family(spark, root, "conn_train"),
                                   read_table(spark, root, "conn_test"))


TRAIN_TEST_OVERLAP_SQL = f"""
WITH t AS (SELECT DISTINCT record_id, family FROM ({Q.valid_rows('conn_train')}) v)
SELECT family, count(*)::BIGINT AS train_records,
       count(*) FILTER (WHERE record_id IN (SELECT record_id FROM conn_test))::BIGINT AS in_test
FROM t GROUP BY family
"""


def novel_test_labels(spark: SparkSession, root: str) -> DataFrame:
    """Raw labels of valid test rows never seen in valid training rows, with family, rows and first capture."""
    return PROF.novel_test_labels(valid_with_family(spark, root, "conn_test"),
                                  valid_with_family(spark, root, "conn_train"))


NOVEL_TEST_LABELS_SQL = f"""
SELECT label, {Q.family_case()} AS family, count(*)::BIGINT AS rows, min(captured_at) AS first_captured_at
FROM conn_test t
WHERE {Q.VALID}
  AND NOT EXISTS (SELECT 1 FROM conn_train r WHERE {Q.VALID.replace('protocol_type', 'r.protocol_type').replace('src_bytes', 'r.src_bytes').replace('dst_bytes', 'r.dst_bytes')}
                  AND r.label IS NOT DISTINCT FROM t.label)
GROUP BY label
"""
