"""Connection-record schema and the fixed vocabularies of the detector.

Everything here is data, not logic: field names in record order, the
declared Spark types, the attack-label families, the cost weights and the
textual descriptions of the rule flags.  Operators take these as default
parameters so that they can be reused on other schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 42 fields of a connection record, in the order they appear in a
# capture line.  The last one is the ground-truth label.
RECORD_FIELDS: list[str] = [
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes",
    "land", "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in",
    "num_compromised", "root_shell", "su_attempted", "num_root",
    "num_file_creations", "num_shells", "num_access_files", "num_outbound_cmds",
    "is_host_login", "is_guest_login", "count", "srv_count",
    "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
    "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate",
    "dst_host_count", "dst_host_srv_count",
    "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate", "dst_host_srv_serror_rate",
    "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
    "label",
]

TEXT_FIELDS: list[str] = ["protocol_type", "service", "flag"]
LABEL_FIELD = "label"
CATEGORICAL_FIELDS: list[str] = list(TEXT_FIELDS)
RATE_FIELDS: list[str] = [f for f in RECORD_FIELDS if f.endswith("_rate")]
INTEGER_FIELDS: list[str] = [
    f for f in RECORD_FIELDS if f not in TEXT_FIELDS and f != LABEL_FIELD and f not in RATE_FIELDS
]
# Numeric record fields: everything that is not text, in record order.
NUMERIC_RECORD_FIELDS: list[str] = [
    f for f in RECORD_FIELDS if f not in TEXT_FIELDS and f != LABEL_FIELD
]

# The four rule flags derived from each record, in the order they are added.
FLAG_FIELDS: list[str] = ["high_traffic", "port_scan", "short_connection", "service_diversity"]

# Human-readable meaning of each flag, written out as run metadata.
FLAG_DESCRIPTIONS: dict[str, str] = {
    "high_traffic": "src_bytes or dst_bytes above 1,000,000 (volume floods)",
    "port_scan": "srv_count above 50 with same_srv_rate below 0.1 (scanning many services)",
    "short_connection": "duration below 1 second with dst_bytes above 1,000 (short bursts)",
    "service_diversity": "service is http, ftp or smtp",
}

# The 42 numeric features that are scaled: numeric record fields, then flags.
NUMERIC_FEATURES: list[str] = NUMERIC_RECORD_FIELDS + FLAG_FIELDS


def _field_type(name: str) -> T.DataType:
    if name in TEXT_FIELDS or name == LABEL_FIELD:
        return T.StringType()
    if name in RATE_FIELDS:
        return T.DoubleType()
    return T.LongType()


RECORD_SCHEMA = T.StructType([T.StructField(f, _field_type(f), True) for f in RECORD_FIELDS])

# Typed capture tables: collector envelope, then the 42 record fields.
ENVELOPE_FIELDS: list[T.StructField] = [
    T.StructField("record_id", T.LongType(), True),
    T.StructField("sensor_id", T.LongType(), True),
    T.StructField("captured_at", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
]
CONNECTION_SCHEMA = T.StructType(ENVELOPE_FIELDS + list(RECORD_SCHEMA.fields))
CONNECTION_COLUMNS: list[str] = [f.name for f in CONNECTION_SCHEMA.fields]

CAPTURE_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

DETECTOR_SCORE_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType(), True),
    T.StructField("record_id", T.LongType(), True),
    T.StructField("model_version", T.StringType(), True),
    T.StructField("scored_at", T.TimestampType(), True),
    T.StructField("probs", T.ArrayType(T.DoubleType(), True), True),
])

SENSOR_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.LongType(), True),
    T.StructField("sensor_code", T.StringType(), True),
    T.StructField("site", T.StringType(), True),
    T.StructField("segment", T.StringType(), True),
    T.StructField("time_zone", T.StringType(), True),
    T.StructField("installed_at", T.TimestampType(), True),
    T.StructField("retired_at", T.TimestampType(), True),
])

# Attack families and the raw labels (trailing dot included) that belong to them.
ATTACK_FAMILIES: dict[str, list[str]] = {
    "normal": ["normal."],
    "DoS": ["apache2.", "back.", "land.", "mailbomb.", "neptune.", "pod.",
            "processtable.", "smurf.", "teardrop.", "udpstorm.", "worm."],
    "Probe": ["ipsweep.", "mscan.", "nmap.", "portsweep.", "saint.", "satan."],
    "R2L": ["ftp_write.", "guess_passwd.", "httptunnel.", "imap.", "multihop.", "phf.",
            "sendmail.", "snmpgetattack.", "snmpguess.", "spy.", "warezclient.",
            "warezmaster.", "xlock.", "xsnoop."],
    "U2R": ["buffer_overflow.", "loadmodule.", "perl.", "ps.", "rootkit.", "sqlattack.", "xterm."],
}
OTHER_FAMILY = "other"
LABEL_TO_FAMILY: dict[str, str] = {
    label: family for family, labels in ATTACK_FAMILIES.items() for label in labels
}

# All classes in code-point order (upper case sorts before lower case).
CLASS_ORDER: list[str] = sorted(list(ATTACK_FAMILIES) + [OTHER_FAMILY])

# Misclassification cost per family used to weight training rows.  The
# unlisted family gets the default weight.
COST_WEIGHTS: dict[str, float] = {"DoS": 25.0, "Probe": 20.0, "R2L": 3.0, "U2R": 5.0, "normal": 1.0}
DEFAULT_COST_WEIGHT = 1.0

# Threshold rule of the detector: these classes win when their probability
# reaches the threshold, checked in this order.
DEFAULT_THRESHOLDS: list[tuple[str, float]] = [("DoS", 0.3), ("Probe", 0.3)]

# Entropy smoothing term: H = -sum p * log2(p + ENTROPY_EPSILON).
ENTROPY_EPSILON = 1e-10

DEFAULT_SEED = 42
