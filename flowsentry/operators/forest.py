"""The class-weighted random forest detector on MLlib.

``DetectorModel`` bundles the fitted ``FeatureEncoder`` (scalers, vocabulary,
median fill, feature order), the class order and an MLlib
``RandomForestClassificationModel``.  Training and scoring are MLlib jobs,
data-parallel over partitions; only fitted state (statistics, vocabulary,
trees) is ever held on the driver.

Row weights are the family cost weight times the balanced class weight
N / (K n_c) over the training rows, so the total weight of family c is
cost_c * N / K whatever its frequency.

Out-of-bag accuracy needs to know which rows each tree drew, which MLlib
does not expose, so ``out_of_bag_accuracy`` grows its own bagged ensemble:
each tree gets a Poisson(1) draw count per row from a seeded hash and is
fitted without further bootstrapping on the drawn rows, weighted by the
count; each row is then voted on by the trees that did not draw it.
"""

from __future__ import annotations

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry.functions import rules as R
from flowsentry.operators import families as FAM
from flowsentry.operators.assembly import FeatureEncoder
from flowsentry.operators.scaling import NumericStats


@dataclass
class ForestParams:
    num_trees: int = 20
    max_depth: int = 16
    min_instances_per_node: int = 5
    feature_subset: str = "sqrt"
    impurity: str = "gini"
    max_bins: int = 64
    seed: int = S.DEFAULT_SEED
    bootstrap: bool = True
    subsampling_rate: float = 1.0
    concurrent_fits: int = 4
    extra: dict = field(default_factory=dict)

    def key(self) -> str:
        """Names these parameters: any change gives another key."""
        return hashlib.sha1(repr(self).encode()).hexdigest()[:12]

    def estimator(self, **over) -> RandomForestClassifier:
        p = dict(numTrees=self.num_trees, maxDepth=self.max_depth,
                 minInstancesPerNode=self.min_instances_per_node,
                 featureSubsetStrategy=self.feature_subset, impurity=self.impurity,
                 maxBins=self.max_bins, seed=self.seed, bootstrap=self.bootstrap,
                 subsamplingRate=self.subsampling_rate, labelCol="_label",
                 featuresCol="_vec", weightCol="_weight")
        p.update(self.extra)
        p.update(over)
        return RandomForestClassifier(**p)


#: Rows per partition of a forest's training table, and its fewest partitions.
#: Bootstrap samples are drawn per partition, so the number of partitions must
#: depend on the data alone and not on the cluster.
PARTITION_ROWS, LEAST_PARTITIONS = 100_000, 8


def spread(df: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Deal a training table into partitions by its rows' ids, each in a fixed order.

    The same rows and seed then give the same trees whatever the cores or files.
    """
    ids = ids or ["record_id"]
    partitions = max(LEAST_PARTITIONS, -(-df.count() // PARTITION_ROWS))
    return df.repartition(partitions, *ids).sortWithinPartitions(*ids)


def training_weights(df: DataFrame, family_col: str = "family") -> DataFrame:
    """Add ``_weight`` = cost weight x balanced class weight over ``df``'s own rows."""
    return FAM.effective_sample_weights(df, family_col).withColumnRenamed("sample_weight", "_weight") \
        .drop("cost_weight")


def label_index(classes: list[str], family_col: str = "family") -> Column:
    """The family's place in ``classes``, as MLlib takes labels."""
    names = F.array(*[F.lit(c) for c in classes])
    return (F.array_position(names, F.col(family_col)) - 1).cast("double")


@dataclass
class DetectorModel:
    encoder: FeatureEncoder
    classes: list[str]
    forest: RandomForestClassificationModel

    def feature_names(self) -> list[str]:
        return self.encoder.feature_names()

    def vectors(self, df: DataFrame, minmax: NumericStats | None = None) -> DataFrame:
        """``df`` with ``_vec``: the median-filled, scaled and encoded feature vector."""
        base, arr = self.encoder.features(df, minmax=minmax, fill=True)
        return base.withColumn("_vec", array_to_vector(arr))

    def predict(self, df: DataFrame, minmax: NumericStats | None = None, suffix: str = "") -> DataFrame:
        """Add ``classes``, ``probs`` (model class order) and ``predicted`` (most probable class)."""
        vec = self.vectors(df, minmax)
        model = self.forest.copy()
        model.setFeaturesCol("_vec").setProbabilityCol(f"_prob{suffix}") \
            .setRawPredictionCol(f"_raw{suffix}").setPredictionCol(f"_pred{suffix}")
        out = model.transform(vec)
        probs = vector_to_array(F.col(f"_prob{suffix}"))
        return out.withColumn(f"probs{suffix}", probs) \
            .withColumn(f"classes{suffix}", F.array(*[F.lit(c) for c in self.classes])) \
            .withColumn(f"predicted{suffix}", R.argmax_class(F.col(f"probs{suffix}"), self.classes)) \
            .drop(f"_prob{suffix}", f"_raw{suffix}", f"_pred{suffix}", "_vec")

    def importances(self) -> list[tuple[str, float]]:
        names = self.feature_names()
        imp = self.forest.featureImportances.toArray()
        return [(names[i], float(imp[i])) for i in range(len(names))]

    def save(self, spark: SparkSession, path: str) -> None:
        self.forest.write().overwrite().save(f"{path}/forest")
        self.encoder.save(spark, f"{path}/encoder")
        spark.createDataFrame([dict(position=i + 1, cls=c) for i, c in enumerate(self.classes)],
                              "position int, cls string").coalesce(1).write.mode("overwrite").parquet(f"{path}/classes")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "DetectorModel":
        forest = RandomForestClassificationModel.load(f"{path}/forest")
        encoder = FeatureEncoder.load(spark, f"{path}/encoder")
        classes = [r["cls"] for r in spark.read.parquet(f"{path}/classes").orderBy("position").collect()]
        return DetectorModel(encoder, classes, forest)


def poisson_count(u: Column, max_k: int = 12) -> Column:
    """Poisson(1) draw from a uniform u in [0, 1) by inverting the CDF."""
    cdf, term = 0.0, math.exp(-1.0)
    expr = F.lit(max_k)
    bounds = []
    for k in range(max_k):
        cdf += term
        bounds.append((k, cdf))
        term /= (k + 1)
    for k, c in reversed(bounds):
        expr = F.when(u < F.lit(c), F.lit(k)).otherwise(expr)
    return expr


def _scaled_by(w: Column):
    def f(x: Column) -> Column:
        return x * w
    return f


def _uniform(seed: int, tree: int, ids: list[str]) -> Column:
    h = F.xxhash64(F.lit(seed), F.lit(tree), *ids)
    return (F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53)))


def out_of_bag_accuracy(train_rows: DataFrame, params: ForestParams, ids: list[str]) -> DataFrame:
    """One row: train_rows, voted_rows and oob_accuracy of a bagged ensemble of ``num_trees`` trees.

    ``train_rows`` has ``_vec`` and family; the columns ``ids`` tell its rows
    apart, copies of a record included.
    """
    spark = train_rows.sparkSession
    classes = sorted(r["family"] for r in train_rows.select("family").distinct().collect())
    data = training_weights(train_rows).select(
        *ids, "family", "_vec", label_index(classes).alias("_label"), "_weight",
        *[poisson_count(_uniform(params.seed, t, ids)).alias(f"_c{t}") for t in range(params.num_trees)])
    data = spread(data, ids).persist(StorageLevel.MEMORY_AND_DISK)

    def fit_bag(t: int) -> RandomForestClassificationModel:
        bag = data.where(F.col(f"_c{t}") > 0).withColumn("_weight", F.col("_weight") * F.col(f"_c{t}"))
        est = params.estimator(numTrees=1, bootstrap=False, subsamplingRate=1.0, seed=params.seed + t)
        return est.fit(bag)

    # The bags are independent, so their trees are fitted as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(params.num_trees, params.concurrent_fits))) as pool:
        trees = list(pool.map(fit_bag, range(params.num_trees)))
    scored = data
    for t, tree in enumerate(trees):
        tree.setFeaturesCol("_vec").setProbabilityCol(f"_p{t}").setRawPredictionCol(f"_r{t}") \
            .setPredictionCol(f"_y{t}")
        scored = tree.transform(scored).drop(f"_r{t}", f"_y{t}")
    k = len(classes)
    zero = F.array(*[F.lit(0.0) for _ in range(k)])
    total = zero
    for t in range(params.num_trees):
        keep = F.when(F.col(f"_c{t}") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
        masked = F.transform(vector_to_array(F.col(f"_p{t}")), _scaled_by(keep))
        total = F.zip_with(total, masked, lambda a, b: a + b)
    out_of_bag = F.lit(False)
    for t in range(params.num_trees):
        out_of_bag = out_of_bag | (F.col(f"_c{t}") == 0)
    votes = scored.select("family", out_of_bag.alias("_voted"), total.alias("_sum"))
    votes = votes.withColumn("_vote", R.argmax_class(F.col("_sum"), classes))
    result = votes.agg(F.count(F.lit(1)).alias("train_rows"),
                       F.count_if("_voted").alias("voted_rows"),
                       F.count_if(F.col("_voted") & (F.col("_vote") == F.col("family"))).alias("_right"))
    out = result.select("train_rows", "voted_rows",
                        F.try_divide(F.col("_right").cast("double"), F.col("voted_rows").cast("double"))
                        .alias("oob_accuracy"))
    # One row, fetched here so that the bags can leave the executors' memory.
    row = out.first()
    data.unpersist()
    return spark.createDataFrame([row], out.schema)
