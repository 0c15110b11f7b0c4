"""Information gain of features against the attack family, computed in one pass.

Every feature value is its own group (no binning).  The rows are unpivoted
to (feature, value) and immediately reduced to a contingency table with
one count per class, with map-side partial aggregation, so the shuffle
carries at most one row per distinct (feature, value) per task.  The plain
gain, the DoS-against-rest and Probe-against-rest gains, and the label
entropy all come from that one table: the binary targets are sums of
class counts, so no second scan is needed.

Entropy is H = -sum p * log2(p + 1e-10) over the classes present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry.operators import scaling as SC
from flowsentry.session import lineage_cut

EPS = S.ENTROPY_EPSILON


def _log2(x: Column) -> Column:
    return F.log2(x + F.lit(EPS))


def contingency(df: DataFrame, features: list[str], medians: dict[str, float | None],
                family_col: str = "family", classes: list[str] | None = None,
                extra_keys: list[str] | None = None) -> DataFrame:
    """(position, value, *extra_keys, n_<class>...) counts, one row per distinct group."""
    classes = S.CLASS_ORDER if classes is None else classes
    extra_keys = extra_keys or []
    vals = SC.fill_missing(df, features, medians)
    long = df.select(*[F.col(k) for k in extra_keys], F.col(family_col).alias("_fam"),
                     F.inline(F.array(*[F.struct(F.lit(i + 1).alias("position"), v.cast("double").alias("value"))
                                        for i, v in enumerate(vals)])))
    return long.groupBy("position", "value", *extra_keys).agg(
        *[F.count_if(F.col("_fam") == c).alias(f"n_{i}") for i, c in enumerate(classes)])


def filled_contingency(df: DataFrame, features: list[str], extra_keys: list[str] | None = None) -> tuple[DataFrame, dict[str, float | None]]:
    """The contingency table with missing values counted at the feature's median, and the medians.

    The rows are read once: missing values are a group of their own at first,
    the medians come from the table's counts, and the group then joins that of
    the median.
    """
    extra_keys = extra_keys or []
    table = lineage_cut(contingency(df, features, {}, extra_keys=extra_keys))
    counts = [c for c in table.columns if c.startswith("n_")]
    per_value = table.groupBy("position", "value").agg(F.sum(sum((F.col(c) for c in counts[1:]), F.col(counts[0]))).alias("rows"))
    medians = {r["feature"]: r["median"] for r in SC.medians_of_counts(per_value, features).collect()}
    fill = F.try_element_at(F.array(*[F.lit(medians.get(f)).cast("double") for f in features]), F.col("position"))
    filled = (table.withColumn("value", F.coalesce("value", fill)).groupBy("position", "value", *extra_keys)
              .agg(*[F.sum(c).alias(c) for c in counts]))
    return filled, medians


def _entropy_terms(counts: list[Column], total: Column) -> Column:
    """sum n * log2(n / total + eps) over the given counts (0 for an empty count)."""
    expr = F.lit(0.0)
    for n in counts:
        expr = expr + F.when(n > 0, n * _log2(n / total)).otherwise(F.lit(0.0))
    return expr


def _entropy_from_totals(totals: list[Column], n: Column) -> Column:
    expr = F.lit(0.0)
    for t in totals:
        p = t / n
        expr = expr - F.when(t > 0, p * _log2(p)).otherwise(F.lit(0.0))
    return expr


def feature_gains(table: DataFrame, features: list[str], classes: list[str] | None = None,
                  targets: tuple[str, str] = ("DoS", "Probe")) -> DataFrame:
    """Per source feature: label entropy, conditional entropy and the three gains."""
    classes = S.CLASS_ORDER if classes is None else classes
    k = len(classes)
    n_c = [F.col(f"n_{i}") for i in range(k)]
    n_v = sum(n_c[1:], n_c[0])
    t_idx = [classes.index(t) if t in classes else None for t in targets]

    def binary(i):
        if i is None:
            return F.lit(0.0)
        return _entropy_terms([n_c[i], n_v - n_c[i]], n_v)

    terms = table.select("position", *n_c,
                         _entropy_terms(n_c, n_v).alias("_t"),
                         binary(t_idx[0]).alias("_td"), binary(t_idx[1]).alias("_tp"))
    per = terms.groupBy("position").agg(*[F.sum(c).alias(f"T_{i}") for i, c in enumerate(n_c)],
                                        F.sum("_t").alias("_st"), F.sum("_td").alias("_sd"),
                                        F.sum("_tp").alias("_sp"))
    totals = [F.col(f"T_{i}") for i in range(k)]
    n = sum(totals[1:], totals[0]).cast("double")

    def binary_entropy(i):
        if i is None:
            return F.lit(0.0)
        return _entropy_from_totals([totals[i], n - totals[i]], n)

    names = F.array(*[F.lit(f) for f in features])
    return per.select(
        "position",
        F.element_at(names, F.col("position")).alias("source_feature"),
        n.cast("long").alias("rows"),
        _entropy_from_totals(totals, n).alias("label_entropy"),
        (-F.col("_st") / n).alias("conditional_entropy"),
        (_entropy_from_totals(totals, n) + F.col("_st") / n).alias("information_gain"),
        (binary_entropy(t_idx[0]) + F.col("_sd") / n).alias("dos_importance"),
        (binary_entropy(t_idx[1]) + F.col("_sp") / n).alias("probe_importance"),
    )


def scored_features(gains: DataFrame, n_features: int) -> DataFrame:
    """Report each source feature under both scaled names: z_<f> at i, mm_<f> at n + i."""
    return gains.select(F.explode(F.array(
        F.struct(F.concat(F.lit("z_"), F.col("source_feature")).alias("feature"),
                 F.col("position").cast("int").alias("position")),
        F.struct(F.concat(F.lit("mm_"), F.col("source_feature")).alias("feature"),
                 (F.col("position") + F.lit(n_features)).cast("int").alias("position")),
    )).alias("s"), "*").select("s.*", "rows", "label_entropy", "conditional_entropy", "information_gain",
                               "dos_importance", "probe_importance")


def combined_score(ig: Column, dos: Column, probe: Column) -> Column:
    """sqrt(max(ig, 0) * (dos + 0.001) * (probe + 0.001)); gain is clamped so the score is never NaN."""
    return F.sqrt(F.greatest(ig, F.lit(0.0)) * (dos + F.lit(0.001)) * (probe + F.lit(0.001)))


def with_combined(scores: DataFrame) -> DataFrame:
    return scores.withColumn("combined_score", combined_score(
        F.col("information_gain"), F.col("dos_importance"), F.col("probe_importance")))


def rank_by(scores: DataFrame, score_col: str, rank_col: str = "rank") -> DataFrame:
    """Rank rows by score rounded to 9 decimals, descending; larger position first on ties.

    The score table has one row per scored feature, so a global window is fine.
    """
    from pyspark.sql import Window
    order = Window.orderBy(F.desc(F.round(F.col(score_col), 9)), F.desc("position"))
    return scores.withColumn(rank_col, F.row_number().over(order).cast("int"))


def top_k(scores: DataFrame, score_col: str, k: int) -> DataFrame:
    return rank_by(scores, score_col).where(F.col("rank") <= k)
