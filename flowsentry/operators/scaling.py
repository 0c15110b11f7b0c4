"""Fitted numeric transforms: z-score, min-max and median fill.

Fitting is one aggregation that returns a single row of statistics per
feature; applying is a projection with those statistics as literals, so
scoring needs no join and stays in generated code.  NULL and NaN are both
missing: they never enter a statistic and a missing input gives NULL.

Conventions (kept deliberately, they differ from MLlib's scalers):
z uses the population standard deviation and treats sd 0 as 1; a
constant feature min-max scales to 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions import rules as R
from flowsentry.operators.distributions import values_at_ranks


@dataclass
class NumericStats:
    """Per-feature statistics fitted on a table of rows."""

    features: list[str]
    n: list[int] = field(default_factory=list)
    mean: list[float | None] = field(default_factory=list)
    sd: list[float | None] = field(default_factory=list)
    min: list[float | None] = field(default_factory=list)
    max: list[float | None] = field(default_factory=list)

    def rows(self) -> list[dict]:
        return [dict(feature=f, position=i + 1, n=self.n[i], mean=self.mean[i], sd=self.sd[i],
                     min=self.min[i], max=self.max[i]) for i, f in enumerate(self.features)]

    @staticmethod
    def from_rows(rows: list[dict]) -> "NumericStats":
        rows = sorted(rows, key=lambda r: r["position"])
        return NumericStats([r["feature"] for r in rows], [r["n"] for r in rows],
                            [r["mean"] for r in rows], [r["sd"] for r in rows],
                            [r["min"] for r in rows], [r["max"] for r in rows])


def numeric_values(df: DataFrame, features: list[str]) -> list[Column]:
    """Each feature as DOUBLE with NaN read as missing."""
    return [R.present(df, f).cast("double") for f in features]


def _long_values(df: DataFrame, features: list[str]) -> DataFrame:
    """(position, value) rows: each row's features unpivoted, NaN read as missing."""
    vals = numeric_values(df, features)
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), v.alias("value")) for i, v in enumerate(vals)])))


def stats_table(df: DataFrame, features: list[str]) -> DataFrame:
    """Long table (feature, position, n, mean, sd, min, max) from one pass over ``df``.

    The features are unpivoted and aggregated by position straight away, so
    every task sends one partial row per feature to the final aggregation
    and the generated code stays small however many features there are.
    """
    per = _long_values(df, features).groupBy("position").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("_sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    names = F.array(*[F.lit(f) for f in features])
    # A constant feature has sd exactly 0, whatever rounding the moment updates left.
    sd = F.when(F.col("min") == F.col("max"), F.lit(0.0)).otherwise(F.col("_sd"))
    return per.select(F.element_at(names, F.col("position")).alias("feature"), F.col("position").cast("int"),
                      "n", "mean", sd.alias("sd"), "min", "max")


def fit_numeric_stats(df: DataFrame, features: list[str]) -> NumericStats:
    """Fit statistics; only the per-feature summary (one row per feature) reaches the driver."""
    rows = [r.asDict() for r in stats_table(df, features).collect()]
    return NumericStats.from_rows(rows)


def zscore_columns(df: DataFrame, stats: NumericStats, prefix: str = "z_",
                   values: list[Column] | None = None) -> list[Column]:
    values = numeric_values(df, stats.features) if values is None else values
    out = []
    for f, v, mean, sd in zip(stats.features, values, stats.mean, stats.sd):
        if mean is None:
            out.append(F.lit(None).cast("double").alias(prefix + f))
            continue
        scale = 1.0 if (sd is None or sd == 0.0) else sd
        out.append(((v - F.lit(mean)) / F.lit(scale)).alias(prefix + f))
    return out


def minmax_columns(df: DataFrame, features: list[str], mins: list, maxs: list,
                   prefix: str = "mm_", values: list[Column] | None = None) -> list[Column]:
    values = numeric_values(df, features) if values is None else values
    out = []
    for f, v, lo, hi in zip(features, values, mins, maxs):
        if lo is None or hi is None:
            out.append(F.lit(None).cast("double").alias(prefix + f))
        elif lo == hi:
            out.append(F.when(v.isNotNull(), F.lit(0.0)).alias(prefix + f))
        else:
            out.append(((v - F.lit(lo)) / F.lit(hi - lo)).alias(prefix + f))
    return out


def minmax_by_own_range(df: DataFrame, features: list[str], prefix: str = "mm_") -> list[Column]:
    """Min-max columns of ``df`` scaled by its own range (one aggregate pass to fit)."""
    stats = fit_numeric_stats(df, features)
    return minmax_columns(df, features, stats.min, stats.max, prefix)


def exact_medians(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: missing count and exact median (mean of the two middle values for even n).

    One pass counts how often each value occurs, combined before the shuffle.
    """
    counts = _long_values(df, features).groupBy("position", "value").agg(F.count(F.lit(1)).alias("rows"))
    return medians_of_counts(counts, features)


def medians_of_counts(counts: DataFrame, features: list[str]) -> DataFrame:
    """(feature, position, missing, median) from counts (position, value, rows), where a null value is a missing one."""
    known = F.when(F.col("value").isNull(), 0).otherwise(F.col("rows"))
    counts = counts.select("position", "value", known.alias("n"), (F.col("rows") - known).alias("missing"))
    # The ranks of the two middle values, which are the same for odd n.
    ranks = {"lower": lambda n: F.floor((n + 1) / 2), "upper": lambda n: F.floor(n / 2) + 1}
    names = F.array(*[F.lit(f) for f in features])
    return values_at_ranks(counts, ["position"], "value", ranks, also=["missing"]).select(
        F.element_at(names, F.col("position")).alias("feature"), "position", F.col("missing").cast("long"),
        ((F.col("lower") + F.col("upper")) / 2).alias("median"))


def approx_medians(df: DataFrame, features: list[str], accuracy: int = 10000) -> DataFrame:
    """Per feature: exact missing count and an approximate median (rank error <= n / accuracy).

    The quantile sketch is merged per feature, so its memory is bounded by
    the accuracy, not by the number of rows or distinct values.
    """
    per = _long_values(df, features).groupBy("position").agg(
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.percentile_approx("value", 0.5, accuracy).cast("double").alias("median"))
    names = F.array(*[F.lit(f) for f in features])
    return per.select(F.element_at(names, F.col("position")).alias("feature"), "position", "missing", "median")


def fill_missing(df: DataFrame, features: list[str], medians: dict[str, float | None]) -> list[Column]:
    """Each feature as DOUBLE with missing values replaced by its median."""
    out = []
    for f, v in zip(features, numeric_values(df, features)):
        m = medians.get(f)
        out.append((F.coalesce(v, F.lit(m)) if m is not None else v).alias(f))
    return out


def stats_as_dataframe(spark: SparkSession, stats: NumericStats) -> DataFrame:
    schema = "feature string, position int, n long, mean double, sd double, min double, max double"
    return spark.createDataFrame(stats.rows(), schema)
