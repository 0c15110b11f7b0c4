"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors are extended by one component that turns the largest inner product
into the smallest distance, rotated at random, and grouped into lists around
centroids.  A query scans the lists nearest to it.  Within a list, distances
add up column block by column block; after each block a test rejects the
candidates whose partial distance, scaled to all dimensions, is too large to
end among the nearest.  Only what remains is compared in full precision.

Centroids and the number of lists to scan are set on a bounded sample, the
latter so that the sample's true neighbours are found; every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsentry.llm.store import read, stored

NEAREST = 20
#: Vectors that centroids are fitted on, and sample queries that set how many lists are scanned.
SAMPLE_VECTORS, SAMPLE_QUERIES = 4096, 256
LIST_ROWS, MOST_LISTS = 2048, 1024
#: Vectors of a list that one task scans at a time.
BLOCK_ROWS = 4096
COLUMN_BLOCK = 16
#: Share of the sample's true neighbours that the scanned lists hold.
TARGET_RECALL = 0.97
#: Margin of the test; a larger one rejects fewer true neighbours.
TEST_MARGIN = 2.1


@dataclass
class VectorIndex:
    """What every task needs to index vectors and queries."""

    longest: float
    rotation: np.ndarray
    centroids: np.ndarray
    probes: int
    sample: np.ndarray
    sample_ids: np.ndarray

    def extend(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors with the component that makes distance follow the inner product."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def lists(self, points: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest lists of each point, nearest first."""
        apart = _squared(points, self.centroids)
        return np.argsort(apart, axis=1, kind="stable")[:, :n]


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def fit_index(ids: np.ndarray, sample: np.ndarray, longest: float, rows: int, seed: int = 4) -> VectorIndex:
    """Fit centroids on the sample and measure how many lists hold its queries' neighbours."""
    draw = np.random.Generator(np.random.PCG64(seed))
    rotation = np.linalg.qr(draw.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = VectorIndex(longest, rotation, np.empty((0, 0)), 1, sample, ids)
    points = index.extend(sample)
    centroids = points[draw.permutation(len(points))[:int(np.clip(rows // LIST_ROWS, 1, min(MOST_LISTS, len(points))))]]
    for _ in range(10):
        own = _squared(points, centroids).argmin(1)
        sizes = np.bincount(own, minlength=len(centroids))
        sums = np.stack([np.bincount(own, weights=c, minlength=len(centroids)) for c in points.T], axis=1)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    index.centroids = centroids
    queries = sample[draw.permutation(len(sample))[:SAMPLE_QUERIES]]
    near = np.argsort(-(queries @ sample.T), axis=1)[:, 1:NEAREST + 1]
    own = index.lists(points, 1)[:, 0]
    order = np.argsort(index.lists(index.extend(queries, query=True), len(centroids)), axis=1)  # list -> place in the query's order
    places = np.take_along_axis(order, own[near], axis=1)
    if places.size:
        index.probes = int(np.quantile(places, TARGET_RECALL, method="higher")) + 1
    return index


def scan_list(queries: np.ndarray, reach: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) that may lie within each query's squared ``reach``.

    Distances grow by blocks of columns.  After d of D columns a pair goes if
    its partial distance exceeds ``reach * d / D * (1 + margin / sqrt(d)) ** 2``.
    """
    width = points.shape[1]
    apart = _squared(queries[:, :COLUMN_BLOCK], points[:, :COLUMN_BLOCK])
    bound = lambda d: d / width * (1 + TEST_MARGIN / np.sqrt(d)) ** 2 if d < width else 1 + 1e-9
    q, p = np.nonzero(apart <= (reach * bound(min(COLUMN_BLOCK, width)))[:, None])
    sums = apart[q, p]
    for at in range(COLUMN_BLOCK, width, COLUMN_BLOCK):
        end = min(at + COLUMN_BLOCK, width)
        for k in range(0, len(q), 1 << 16):
            part = slice(k, k + (1 << 16))
            sums[part] += ((queries[q[part], at:end] - points[p[part], at:end]) ** 2).sum(1)
        keep = sums <= reach[q] * bound(end)
        q, p, sums = q[keep], p[keep], sums[keep]
    return q, p


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def _best(frame: pd.DataFrame, k: int) -> pd.DataFrame:
    frame = frame.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return frame[frame.groupby("query_id").cumcount() < k]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product with each query.

    Both tables have vec_id and embedding; a query never finds its own vec_id.
    Ties go to the smaller vec_id.  Null or zero vectors, those with null or
    non-finite components and those of another length than most take no part.
    Repeated vec_ids count once.  With ``k`` candidates or fewer all are found.
    """
    spark = vectors.sparkSession
    whole = lambda df: (df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
                        .where("vec_id is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(v, x -> x != 0)")
                        .groupBy("vec_id").agg(F.min("v").alias("v")))
    usable = stored(whole(vectors), "vectors")
    schema = "query_id long, rank int, vec_id long, score double"
    common = usable.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")).orderBy(F.desc("rows"), "n").first()
    if common is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("v") == common["n"])
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas().sort_values("vec_id")
    index = spark.sparkContext.broadcast(fit_index(sample["vec_id"].to_numpy(), _matrix(sample["v"]), float(np.sqrt(common["longest"])), common["rows"]))

    def place_vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(list=index.value.lists(index.value.extend(_matrix(frame["v"])), 1)[:, 0])

    placed = stored(usable.mapInPandas(place_vectors, "vec_id long, v array<double>, list int"), "placed-vectors")
    blocks = placed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))

    def place_queries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = index.value
        probes = own.probes if len(own.sample) > k + 1 else len(own.centroids)
        for frame in frames:
            for at in range(0, len(frame), 512):
                part = frame[at:at + 512]
                q, ids = _matrix(part["v"]), part["vec_id"].to_numpy()
                scores = np.where(ids[:, None] == own.sample_ids, -np.inf, q @ own.sample.T)
                first = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                # Multiplied and summed as in the scan, so that equal vectors tie exactly.
                scores = np.where(np.take_along_axis(scores, first, axis=1) == -np.inf, -np.inf, (q[:, None] * own.sample[first]).sum(2))
                # The k nearest of all vectors are at least as near as the k nearest of the sample.
                kth = scores.min(1) if scores.shape[1] == k else np.full(len(q), -np.inf)
                yield part.assign(reach=(q * q).sum(1) + own.longest ** 2 - 2 * kth, lists=own.lists(own.extend(q, query=True), probes).tolist(), first=own.sample_ids[first].tolist(), scores=scores.tolist())

    ready = stored(whole(queries).where(F.size("v") == common["n"]).mapInPandas(
        place_queries, "vec_id long, v array<double>, reach double, lists array<int>, first array<long>, scores array<double>"), "placed-queries")
    asked = (ready.select("vec_id", "v", "reach", F.explode("lists").alias("list")).join(blocks, "list")
             .withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).drop("blocks"))
    in_sample = (ready.select(F.col("vec_id").alias("query_id"), F.explode(F.arrays_zip("first", "scores")).alias("x"))
                 .select("query_id", F.col("x.first").alias("vec_id"), F.col("x.scores").alias("score")).where(F.col("score") > float("-inf")))
    held = stored(placed.join(blocks, "list").withColumn("block", F.expr("cast(pmod(xxhash64(vec_id), blocks) as int)")).drop("blocks"), "vector-blocks")

    def scan(asking: pd.DataFrame, having: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(having):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, v, found = _matrix(asking["v"]), _matrix(having["v"]), []
        points, turned = index.value.extend(v), index.value.extend(q, query=True)
        for at in range(0, len(q), 256):
            a, b = scan_list(turned[at:at + 256], asking["reach"].to_numpy()[at:at + 256], points)
            pairs = pd.DataFrame({"query_id": asking["vec_id"].to_numpy()[at + a], "vec_id": having["vec_id"].to_numpy()[b], "score": (q[at + a] * v[b]).sum(1)})
            found.append(_best(pairs[pairs["query_id"] != pairs["vec_id"]], k))
        return pd.concat(found)

    found = asked.groupBy("list", "block").cogroup(held.groupBy("list", "block")).applyInPandas(scan, "query_id long, vec_id long, score double")
    found = found.union(in_sample).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
