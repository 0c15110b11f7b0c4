"""Record filters, the filter audit and the four rule flags.

These are narrow transformations: a predicate or a projection over each
row, pushed into the Parquet scan where possible, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry.functions import rules as R


def filter_valid_connections(df: DataFrame, protocols=("tcp", "udp")) -> DataFrame:
    """Keep records over tcp or udp (exact match) with positive bytes in both directions.

    NULL or NaN in any of the three tested fields drops the row.  Every row
    counts on its own, so a record delivered twice is kept twice.
    """
    return df.where(R.valid_condition(df, protocols))


def filter_audit(df: DataFrame, protocols=("tcp", "udp")) -> DataFrame:
    """One row: rows before filtering, after the protocol test and after the byte test."""
    proto = R.protocol_ok(df, protocols)
    return df.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(proto).alias("after_protocol"),
        F.count_if(proto & R.bytes_ok(df)).alias("valid_rows"),
    )


def derive_flags(df: DataFrame) -> DataFrame:
    """Append high_traffic, port_scan, short_connection and service_diversity (0/1 ints)."""
    return df.select("*", *R.flag_columns(df))


def flag_only(df: DataFrame, flag: str, key: str = "record_id") -> DataFrame:
    """The key column and one rule flag of each row."""
    cols = dict(zip(S.FLAG_FIELDS, R.flag_columns(df)))
    return df.select(F.col(key), cols[flag])


def flag_counts_by_family(df: DataFrame) -> DataFrame:
    """Rows per attack family and how many of them trip each flag.

    Expects a ``family`` column.  One hash aggregation with map-side
    partial sums; the output has one row per family present.
    """
    flags = R.flag_columns(df)
    return (df.select("family", *flags)
            .groupBy("family")
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[F.sum(f).cast("long").alias(f) for f in S.FLAG_FIELDS]))
