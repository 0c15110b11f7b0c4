"""Feature assembly: z-score, min-max and one-hot blocks in one array.

``FeatureEncoder`` holds every piece of fitted state needed to turn a
record into the model's feature vector: scaler statistics, the one-hot
vocabulary, median fill values and the ordered feature names.  It is
fitted with three aggregation passes over the training rows and applied
as a single projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry.operators import encoding as ENC
from flowsentry.operators import scaling as SC
from flowsentry.session import split_long_methods


@dataclass
class FeatureEncoder:
    numeric: list[str]
    stats: SC.NumericStats
    vocab: ENC.Vocabulary
    medians: dict[str, float | None]

    @staticmethod
    def fit(df: DataFrame, numeric: list[str] | None = None,
            categorical: list[str] | None = None, with_medians: bool = True) -> "FeatureEncoder":
        numeric = S.NUMERIC_FEATURES if numeric is None else numeric
        categorical = S.CATEGORICAL_FIELDS if categorical is None else categorical
        stats = SC.fit_numeric_stats(df, numeric)
        vocab = ENC.fit_vocabulary(df, categorical)
        medians: dict[str, float | None] = {}
        if with_medians:
            medians = {r["feature"]: r["median"] for r in SC.exact_medians(df, numeric).collect()}
        return FeatureEncoder(list(numeric), stats, vocab, medians)

    def feature_names(self) -> list[str]:
        return ([f"z_{f}" for f in self.numeric] + [f"mm_{f}" for f in self.numeric]
                + self.vocab.feature_names())

    def values(self, df: DataFrame, fill: bool = False) -> list[Column]:
        """Numeric inputs as DOUBLE, NaN read as missing, optionally filled with the median."""
        vals = SC.numeric_values(df, self.numeric)
        if not fill:
            return vals
        return [F.coalesce(v, F.lit(self.medians[f])) if self.medians.get(f) is not None else v
                for f, v in zip(self.numeric, vals)]

    def array(self, df: DataFrame, minmax: SC.NumericStats | None = None, fill: bool = False) -> Column:
        """The feature array: z block, min-max block, then one-hot block.

        ``minmax`` replaces the training range for the min-max block (used to
        scale a test set by its own range); ``fill`` replaces missing numeric
        inputs by the training median first.
        """
        split_long_methods(df.sparkSession)
        vals = self.values(df, fill)
        mm = self.stats if minmax is None else minmax
        z = SC.zscore_columns(df, self.stats, values=vals)
        m = SC.minmax_columns(df, self.numeric, mm.min, mm.max, values=vals)
        return F.concat(F.array(*z), F.array(*m), ENC.one_hot_array(self.vocab))

    def features(self, df: DataFrame, minmax: SC.NumericStats | None = None,
                 fill: bool = False) -> tuple[DataFrame, Column]:
        """``df`` and its feature array column (see ``array``)."""
        return df, self.array(df, minmax, fill)

    def fill_values(self) -> list[float | None]:
        """What the median of each numeric input becomes in the z-score and the min-max block."""
        st = self.stats
        medians = [self.medians.get(f) for f in self.numeric]
        z = [None if m is None else (m - mean) / (sd or 1.0) for m, mean, sd in zip(medians, st.mean, st.sd)]
        mm = [None if m is None else 0.0 if lo == hi else (m - lo) / (hi - lo) for m, lo, hi in zip(medians, st.min, st.max)]
        return z + mm

    def model_features(self, features: Column, training_range: Column | None = None) -> Column:
        """A stored feature array as the model takes it: missing values filled with the training median.

        ``training_range``, where not null, replaces the min-max block of rows
        that were scaled by a range of their own.
        """
        n = len(self.numeric)
        scaled = [F.get(features, F.lit(i)) for i in range(2 * n)]
        if training_range is not None:
            scaled[n:] = [F.when(training_range.isNull(), v).otherwise(F.get(training_range, F.lit(i))) for i, v in enumerate(scaled[n:])]
        filled = [v if m is None else F.coalesce(v, F.lit(m)) for v, m in zip(scaled, self.fill_values())]
        return F.concat(F.array(*filled), F.slice(features, 2 * n + 1, self.vocab.size()))

    def packed(self, features: Column) -> Column:
        """A stored feature array with the place of the 1.0 for each one-hot block, so that its size doesn't grow with the vocabulary."""
        start, places = 2 * len(self.numeric) + 1, []
        for size in self._block_sizes():
            places.append(F.array_position(F.slice(features, start, size), 1.0))
            start += size
        return F.struct(F.slice(features, 1, 2 * len(self.numeric)).alias("scaled"), F.array(*places).cast("array<int>").alias("places"))

    def unpacked(self, packed: Column) -> Column:
        """The feature array that ``packed`` was made from."""
        return F.concat(packed["scaled"], *(ENC.one_at(packed["places"][i], size) for i, size in enumerate(self._block_sizes())))

    def _block_sizes(self) -> list[int]:
        return [len(self.vocab.categories[c]) for c in self.vocab.columns if self.vocab.categories[c]]

    # Persistence: small tables written next to the model, read back with Spark.
    def save(self, spark: SparkSession, path: str) -> None:
        SC.stats_as_dataframe(spark, self.stats).coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
        ENC.vocabulary_as_dataframe(spark, self.vocab).coalesce(1).write.mode("overwrite").parquet(f"{path}/vocabulary")
        med = [dict(feature=f, position=i + 1, median=self.medians.get(f)) for i, f in enumerate(self.numeric)]
        spark.createDataFrame(med, "feature string, position int, median double").coalesce(1) \
            .write.mode("overwrite").parquet(f"{path}/medians")
        names = [dict(position=i + 1, feature=n) for i, n in enumerate(self.feature_names())]
        spark.createDataFrame(names, "position int, feature string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{path}/feature_order")
        cats = [dict(position=i + 1, column=c) for i, c in enumerate(self.vocab.columns)]
        spark.createDataFrame(cats, "position int, column string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{path}/categorical_columns")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureEncoder":
        stats = SC.NumericStats.from_rows([r.asDict() for r in spark.read.parquet(f"{path}/scaler").collect()])
        cols = [r["column"] for r in spark.read.parquet(f"{path}/categorical_columns").orderBy("position").collect()]
        vocab = ENC.Vocabulary.from_rows([r.asDict() for r in spark.read.parquet(f"{path}/vocabulary").collect()], cols)
        medians = {r["feature"]: r["median"] for r in spark.read.parquet(f"{path}/medians").collect()}
        return FeatureEncoder(stats.features, stats, vocab, medians)
