"""Capture-text ingest jobs: parse lines, quarantine bad ones, audit per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentry import schema as S
from flowsentry import session as W
from flowsentry.plans import sqltext as Q
from flowsentry.sources import capture_text as CT
from flowsentry.sources.tables import read_table


def parse_capture_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of the well-formed capture lines; bad lines are written to the quarantine table."""
    lines = read_table(spark, root, "capture_lines")
    folder = W.workspace_for(spark, root) + "/ingest"
    CT.quarantine_bad_lines(lines).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return CT.parse_capture_lines(lines)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Capture lines that fail parsing with their reason; also written to their own table."""
    lines = read_table(spark, root, "capture_lines")
    path = W.workspace_for(spark, root) + "/ingest/quarantine"
    CT.quarantine_bad_lines(lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def capture_ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per capture file: lines, blank, parsed, quarantined and valid connections."""
    return CT.capture_ingest_audit(read_table(spark, root, "capture_lines"))


def _checks_sql() -> str:
    conds_int, conds_rate, typed = [], [], []
    for i, name in enumerate(S.RECORD_FIELDS):
        f = f"f[{i + 1}]"
        if name in S.INTEGER_FIELDS:
            conds_int.append(f"({f} = '' OR (regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL))")
            typed.append(f"CASE WHEN {f} = '' THEN NULL ELSE TRY_CAST({f} AS BIGINT) END AS {name}")
        elif name in S.RATE_FIELDS:
            conds_rate.append(f"({f} = '' OR {f} = 'NaN' OR regexp_full_match({f}, '-?([0-9]+([.][0-9]+)?|[.][0-9]+)'))")
            typed.append(f"CASE WHEN {f} = '' OR {f} = 'NaN' THEN NULL ELSE TRY_CAST({f} AS DOUBLE) END AS {name}")
        else:
            typed.append(f"CASE WHEN {f} = '' THEN NULL ELSE {f} END AS {name}")
    return f"""
WITH l AS (SELECT line_id, file_name, line_no, line,
                  CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
           FROM capture_lines),
     s AS (SELECT *, string_split(t, ',') AS f FROM l),
     c AS (SELECT *, CASE WHEN t = '' THEN 'blank'
                          WHEN len(f) <> {len(S.RECORD_FIELDS)} THEN 'field_count'
                          WHEN NOT ({' AND '.join(conds_int)}) THEN 'bad_integer'
                          WHEN NOT ({' AND '.join(conds_rate)}) THEN 'bad_rate' END AS reason
           FROM s),
     p AS (SELECT line_id, file_name, line_no, {', '.join(typed)} FROM c WHERE reason IS NULL)
"""


PARSE_CAPTURE_LINES_SQL = _checks_sql() + "SELECT * FROM p"
QUARANTINE_BAD_LINES_SQL = _checks_sql() + \
    "SELECT line_id, file_name, line_no, reason, line FROM c WHERE reason IS NOT NULL AND reason <> 'blank'"
CAPTURE_INGEST_AUDIT_SQL = _checks_sql() + f"""
SELECT c.file_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE reason = 'blank')::BIGINT AS blank,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS parsed,
       count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'blank')::BIGINT AS rejected,
       count(p.line_id) FILTER (WHERE {Q.VALID.replace('protocol_type', 'p.protocol_type').replace('src_bytes', 'p.src_bytes').replace('dst_bytes', 'p.dst_bytes')})::BIGINT AS valid
FROM c LEFT JOIN p ON c.line_id = p.line_id
GROUP BY c.file_name
"""
