"""Attack families, class counts and class weights.

The family lookup is a literal map expression, so it is evaluated inside
the scan's projection with no join.  Class counts are one grouped count
whose output has at most one row per family (six at most), which is what
makes the later broadcasts of weight tables safe at any input size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry.functions import rules as R


def map_attack_family(df: DataFrame, label_col: str = "label",
                      mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``family``: exact lookup of the raw label, ``other`` for anything unknown or NULL."""
    return df.withColumn("family", R.family_of(F.col(label_col), mapping))


def unmapped_label_count(df: DataFrame, label_col: str = "label",
                         mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rows per raw label value that the family map does not know (NULL is one group)."""
    mapping = S.LABEL_TO_FAMILY if mapping is None else mapping
    known = F.col(label_col).isin(list(mapping))
    return (df.where(~R.truth(known))
            .groupBy(F.col(label_col).alias("label"))
            .agg(F.count(F.lit(1)).alias("rows")))


def class_distribution(df: DataFrame, family_col: str = "family") -> DataFrame:
    """Rows per family present, largest first."""
    return (df.groupBy(F.col(family_col).alias("family"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), "family"))


def attach_class_weights(df: DataFrame, family_col: str = "family",
                         weights: Mapping[str, float] | None = None) -> DataFrame:
    """Add ``cost_weight``, the misclassification cost of the row's family."""
    return df.withColumn("cost_weight", R.cost_weight_of(F.col(family_col), weights))


def balanced_class_weights(df: DataFrame, family_col: str = "family") -> DataFrame:
    """Per family present: rows n_c and the balanced weight N / (K * n_c).

    The grouped count has at most one row per family; N and K come from a
    window over that small result, not over the rows.
    """
    counts = df.groupBy(F.col(family_col).alias("family")).agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(F.lit(0))
    return (counts
            .withColumn("_n", F.sum("rows").over(whole))
            .withColumn("_k", F.count(F.lit(1)).over(whole))
            .select("family", "rows",
                    (F.col("_n").cast("double") / (F.col("_k") * F.col("rows"))).alias("weight")))


def effective_sample_weights(df: DataFrame, family_col: str = "family",
                             weights: Mapping[str, float] | None = None) -> DataFrame:
    """Add ``sample_weight`` = cost weight x balanced weight of the row's family.

    The balanced weights table holds one row per family, so it is broadcast.
    """
    balanced = F.broadcast(balanced_class_weights(df, family_col)
                           .select(F.col("family").alias("_bf"), F.col("weight").alias("_bw")))
    out = attach_class_weights(df, family_col, weights)
    return (out.join(balanced, out[family_col] == balanced["_bf"], "left")
            .withColumn("sample_weight", F.col("cost_weight") * F.col("_bw"))
            .drop("_bf", "_bw"))


def one_vs_rest_labels(df: DataFrame, family_col: str = "family") -> DataFrame:
    """Add binary ``is_dos`` and ``is_probe`` targets."""
    fam = F.col(family_col)
    return df.select("*",
                     R.as_flag(fam == "DoS").alias("is_dos"),
                     R.as_flag(fam == "Probe").alias("is_probe"))
