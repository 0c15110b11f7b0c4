"""Column-level operators: roles, schema alignment, selection and batch union.

All of these are single projections or unions resolved at planning time;
none moves data.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry import schema as S


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Columns that are not text or label, by exclusion, in table order."""
    skip = set(S.TEXT_FIELDS) | {S.LABEL_FIELD} | set(exclude)
    return [f.name for f in df.schema.fields
            if f.name not in skip and isinstance(f.dataType, T.NumericType)]


def select_by_role(df: DataFrame, prefix: str) -> DataFrame:
    """The columns whose name starts with ``prefix`` (e.g. ``z_`` or ``mm_``), in table order."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.startswith(prefix)])


def align_schema(df: DataFrame, columns: list[str], fill=0) -> DataFrame:
    """Exactly ``columns`` in that order: absent ones are added as ``fill``, extra ones dropped.

    Used to give a new capture the training table's layout before scaling.
    """
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") if c in present else F.lit(fill).alias(c) for c in columns])


def split_features_label(df: DataFrame, label_col: str = "family", key: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """(features without the label, key with the label as text); both keep the key column."""
    feats = df.drop(label_col)
    labels = df.select(key, F.col(label_col).cast("string").alias(label_col))
    return feats, labels


def project_selected(df: DataFrame, selected: list[str], keep: Iterable[str] = ()) -> DataFrame:
    """Key columns, then the selected feature columns in the given order."""
    return df.select(*[F.col(f"`{c}`") for c in list(keep) + list(selected)])


def selected_from_array(df: DataFrame, feature_names: list[str], selected: list[str],
                        array_col: str = "features", keep: Iterable[str] = ()) -> DataFrame:
    """Selected elements of a feature array as named columns, in the given order."""
    index = {n: i for i, n in enumerate(feature_names)}
    return df.select(*keep, *[F.col(array_col)[index[n]].alias(n) for n in selected])


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Append batches by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def read_feature_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """One split of a feature table written partitioned by ``split`` (the filter prunes partitions)."""
    return spark.read.parquet(path).where(F.col("split") == split)
