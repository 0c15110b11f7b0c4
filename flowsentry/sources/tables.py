"""Readers for the capture tables, always with a declared schema.

A table lives in ``<folder>/<name>.parquet`` (a file or a folder of part
files).  Declaring the schema means no inference pass over the data and a
stable set of types even when a file was written by another tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowsentry import schema as S
from flowsentry.session import input_version, workspace_for

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "conn_test": S.CONNECTION_SCHEMA,
    "conn_train": S.CONNECTION_SCHEMA,
    "capture_lines": S.CAPTURE_LINE_SCHEMA,
    "detector_scores": S.DETECTOR_SCORE_SCHEMA,
    "sensors": S.SENSOR_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the capture tables from ``folder`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def captures_workspace(spark: SparkSession, folder: str, *more: str) -> str:
    """The workspace of the training and test captures as they are now."""
    return workspace_for(spark, folder, input_version(spark, table_path(folder, "conn_train"), table_path(folder, "conn_test")), *more)
