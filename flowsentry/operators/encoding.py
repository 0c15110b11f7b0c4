"""One-hot encoding with a vocabulary fitted on training rows.

The vocabulary holds every distinct value of each categorical column in
code-point order (exact values: case, blanks and Unicode form count), then
one category for missing values when the fit rows had any.  No category is
dropped.  Encoding is a projection over literal arrays, one expression per
column, so the plan stays narrow however large the vocabulary is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.operators import ordering as ORD


@dataclass
class Vocabulary:
    """Ordered categories per source column; ``None`` is the missing category."""

    columns: list[str]
    categories: dict[str, list[str | None]]

    def feature_names(self) -> list[str]:
        names = []
        for c in self.columns:
            for v in self.categories[c]:
                names.append(f"{c}_nan" if v is None else f"{c}_{v}")
        return names

    def size(self) -> int:
        return sum(len(self.categories[c]) for c in self.columns)

    def rows(self) -> list[dict]:
        out, pos = [], 0
        for c in self.columns:
            for v in self.categories[c]:
                pos += 1
                out.append(dict(feature_name=f"{c}_nan" if v is None else f"{c}_{v}",
                                source_column=c, category=v, position=pos))
        return out

    @staticmethod
    def from_rows(rows: list[dict], columns: list[str]) -> "Vocabulary":
        rows = sorted(rows, key=lambda r: r["position"])
        cats: dict[str, list[str | None]] = {c: [] for c in columns}
        for r in rows:
            cats[r["source_column"]].append(r["category"])
        return Vocabulary(list(columns), cats)


def vocabulary_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature_name, source_column, category, position) for every category of ``columns``.

    Distinct (column, value) pairs are found with one aggregation and
    numbered with exact distributed row positions.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_ci"), F.lit(c).alias("source_column"), F.col(c).cast("string").alias("category"))
        for i, c in enumerate(columns)]))).distinct() \
        .withColumn("_missing", F.col("category").isNull())
    # Positions in (column, missing last, value) order without sorting all categories in one task.
    ranked = ORD.row_positions(pairs, ["_ci", "_missing", "category"], position_col="_pos")
    name = F.when(F.col("category").isNull(), F.concat(F.col("source_column"), F.lit("_nan"))) \
        .otherwise(F.concat(F.col("source_column"), F.lit("_"), F.col("category")))
    return ranked.select(name.alias("feature_name"), "source_column", "category",
                         (F.col("_pos") + 1).cast("int").alias("position"))


def fit_vocabulary(df: DataFrame, columns: list[str]) -> Vocabulary:
    """Fit the vocabulary; the category list (fitted state) is brought to the driver."""
    rows = [r.asDict() for r in vocabulary_table(df, columns).collect()]
    return Vocabulary.from_rows(rows, columns)


def one_at(place: Column, n: int) -> Column:
    """An array of ``n`` zeros with 1.0 at ``place``, counted from 1; zeros alone for place 0.

    It is cut out of a constant array whose only 1.0 is in the middle, which
    stays in generated code, unlike a function applied to every category.
    """
    zeros = lambda k: F.array_repeat(F.lit(0.0), k)
    return F.slice(F.concat(zeros(n - 1), F.array(F.lit(1.0)), zeros(n)), F.lit(n + 1) - place.cast("int"), F.lit(n))


def _one_hot(value: Column, categories: list[str | None]) -> Column:
    """One category's 1.0 among 0.0s; 0.0s alone for a value that ``categories`` lacks."""
    missing = categories.index(None) + 1 if None in categories else 0
    place = F.coalesce(F.array_position(F.array(*[F.lit(v).cast("string") for v in categories]), value), F.lit(missing))
    return one_at(place, len(categories))


def one_hot_array(vocab: Vocabulary) -> Column:
    """Array of 0.0/1.0, one element per category in position order."""
    parts = [_one_hot(F.col(c).cast("string"), vocab.categories[c]) for c in vocab.columns if vocab.categories[c]]
    if not parts:
        return F.array().cast("array<double>")
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def active_features(vocab: Vocabulary) -> Column:
    """Names of the categories whose one-hot value is 1, in position order (0 to one per column)."""
    picks = []
    for c in vocab.columns:
        cats = vocab.categories[c]
        known = [v for v in cats if v is not None]
        value = F.col(c).cast("string")
        hit = F.when(value.isNotNull() & F.array_contains(F.array(*[F.lit(v) for v in known]) if known
                                                           else F.array().cast("array<string>"), value),
                     F.concat(F.lit(f"{c}_"), value))
        if None in cats:
            hit = F.when(value.isNull(), F.lit(f"{c}_nan")).otherwise(hit)
        picks.append(hit)
    return F.filter(F.array(*picks), lambda x: x.isNotNull())


def unseen_categories(df: DataFrame, vocab_table: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (source_column, value) of ``df`` that the vocabulary lacks.

    NULL is unseen only when the column has no missing category.  The
    vocabulary side is small and is joined with a NULL-safe anti join.
    """
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("source_column"), F.col(c).cast("string").alias("value")) for c in columns])))
    counts = values.groupBy("source_column", "value").agg(F.count(F.lit(1)).alias("rows"))
    vocab = vocab_table.select(F.col("source_column").alias("_sc"), F.col("category").alias("_cat"))
    cond = (counts["source_column"] == vocab["_sc"]) & counts["value"].eqNullSafe(vocab["_cat"])
    return counts.join(vocab, cond, "left_anti")


def vocabulary_as_dataframe(spark: SparkSession, vocab: Vocabulary) -> DataFrame:
    schema = "feature_name string, source_column string, category string, position int"
    return spark.createDataFrame(vocab.rows(), schema)
