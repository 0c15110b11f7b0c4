"""SQL fragments shared by the plain-SQL statements of the queries.

The statements are plain SQL over the capture tables (registered as views
under their table names) and state what each query returns; the tests
run them in DuckDB and compare with the Spark results.
"""

from __future__ import annotations

from flowsentry import schema as S


def family_case(label: str = "label") -> str:
    arms = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in S.LABEL_TO_FAMILY.items())
    return f"CASE {label} {arms} ELSE '{S.OTHER_FAMILY}' END"


VALID = "(protocol_type IN ('tcp', 'udp') AND src_bytes > 0 AND dst_bytes > 0)"
PROTOCOL_OK = "(protocol_type IN ('tcp', 'udp'))"

HIGH_TRAFFIC = "CASE WHEN src_bytes > 1000000 OR dst_bytes > 1000000 THEN 1 ELSE 0 END"
PORT_SCAN = ("CASE WHEN srv_count > 50 AND NOT isnan(same_srv_rate) AND same_srv_rate < 0.1 "
             "THEN 1 ELSE 0 END")
SHORT_CONNECTION = "CASE WHEN duration < 1 AND dst_bytes > 1000 THEN 1 ELSE 0 END"
SERVICE_DIVERSITY = "CASE WHEN service IN ('http', 'ftp', 'smtp') THEN 1 ELSE 0 END"
FLAGS = (f"CAST({HIGH_TRAFFIC} AS INTEGER) AS high_traffic, "
         f"CAST({PORT_SCAN} AS INTEGER) AS port_scan, "
         f"CAST({SHORT_CONNECTION} AS INTEGER) AS short_connection, "
         f"CAST({SERVICE_DIVERSITY} AS INTEGER) AS service_diversity")

COST_CASE = ("CASE family " + " ".join(f"WHEN '{k}' THEN {float(v)}" for k, v in S.COST_WEIGHTS.items())
             + f" ELSE {float(S.DEFAULT_COST_WEIGHT)} END")


def valid_rows(table: str) -> str:
    """Valid rows of a capture table with their family and flags."""
    return (f"SELECT *, {family_case()} AS family, {FLAGS} FROM {table} WHERE {VALID}")


def numeric_value(name: str) -> str:
    """A numeric field as DOUBLE with NaN read as missing."""
    if name in S.RATE_FIELDS:
        # Text comparison: isnan() inside a projection is unreliable over Parquet views in DuckDB.
        return f"CASE WHEN lower(CAST({name} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {name} END"
    return f"CAST({name} AS DOUBLE)"


def cascade_case(probs: str = "probs") -> str:
    """Threshold rule over a six-class probability list in class order."""
    classes = S.CLASS_ORDER
    argmax = ("CASE " + " ".join(
        f"WHEN {probs}[{i + 1}] = list_max({probs}) THEN '{c}'" for i, c in enumerate(classes))
        + " END")
    return (f"CASE WHEN {probs}[1] >= 0.3 THEN 'DoS' WHEN {probs}[2] >= 0.3 THEN 'Probe' "
            f"ELSE {argmax} END")


def argmax_case(probs: str = "probs") -> str:
    classes = S.CLASS_ORDER
    return ("CASE " + " ".join(
        f"WHEN {probs}[{i + 1}] = list_max({probs}) THEN '{c}'" for i, c in enumerate(classes))
        + " END")
