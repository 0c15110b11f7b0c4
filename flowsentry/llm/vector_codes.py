"""Compress vectors to one small code per part, with distance bounds from fixed pivots.

Components become integers, and a vector is cut into equal parts.  Each part
position has a codebook; rounds of assigning parts to their nearest entry and
moving the entries to the floor of their parts' mean fit it.  All arithmetic is
on integers, so results don't depend on the partitions.

Distances from every part to a few fixed pivots are computed once and stored.
A round needs only the distances from pivots to entries: by the triangle
inequality, their difference bounds a part's distance to an entry from below.
Entries are tried in the order of that bound, and a part is done as soon as the
bound exceeds its best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.store import read, stored
from flowsentry.session import broadcast_if_small

PARTS, ENTRIES, ROUNDS, PIVOTS = 8, 16, 6, 4
SCALE = 4096
#: Distances to pivots are stored in single precision; bounds give way by this share of them.
SLACK = 1e-6


def far_apart(entries: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the entries at most, each the farthest from those before it."""
    chosen = [0]
    apart = ((entries - entries[0]) ** 2).sum(1)
    while len(chosen) < min(n, len(entries)):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((entries - entries[chosen[-1]]) ** 2).sum(1))
    return entries[chosen]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None] - b) ** 2).sum(2).astype(np.float64))


def nearest_entries(parts: np.ndarray, near: np.ndarray, pivots: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of equally near ones, and its squared distance.

    ``near`` has the parts' distances to the pivots.
    """
    reach = distances(pivots, entries)
    bound = np.zeros((len(parts), len(entries)))
    for own, other in zip(near.T.astype(np.float64), reach):
        np.maximum(bound, np.abs(own[:, None] - other) - SLACK * (own[:, None] + other + 1), out=bound)
    order = np.argsort(bound, axis=1, kind="stable")
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.zeros(len(parts), dtype=np.int64)
    rows = np.arange(len(parts))
    for entry in order.T:
        rows = rows[bound[rows, entry[rows]] ** 2 <= best[rows]]
        if not len(rows):
            break
        tried = entry[rows]
        exact = ((parts[rows] - entries[tried]) ** 2).sum(1)
        better = (exact < best[rows]) | (exact == best[rows]) & (tried < found[rows])
        best[rows[better]], found[rows[better]] = exact[better], tried[better]
    return found, best


def _lists(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _as_lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every vector, and the codebooks as an array (part, entry, component).

    ``code`` has two hexadecimal digits per part, ``error`` is the squared
    distance to the coded vector in integer components.  Codebooks start as the
    parts of the vectors with the smallest vec_ids.

    Vectors that are null or hold null or non-finite components take no part,
    nor do those of another length than most, or with a component so large that
    squared distances leave 64 bits (32,768 at 64 components).  Rows without
    vec_id and repeated ones are vectors of their own.  A length that ``parts``
    doesn't divide is filled up with zeros.  An empty table gives no rows and
    empty codebooks.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label"), F.col("embedding").cast("array<double>").alias("v"))
            .where("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"))
    out = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code string, error long"
    common = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").first()
    if common is None:
        return spark.createDataFrame([], out), np.empty((parts, 0, 0), np.int64)
    length, width = common["n"], -(-common["n"] // parts)
    most = 2.0 ** 18 / np.sqrt(length)
    rows = rows.where((F.size("v") == length) & F.forall("v", lambda x: F.abs(x) < most))

    def whole_numbers(column: pa.Array) -> np.ndarray:
        values = np.floor(_lists(column, length) * SCALE).astype(np.int64)
        return np.pad(values, ((0, 0), (0, parts * width - length)))

    first = stored(rows.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries), "first-vectors").orderBy(F.col("vec_id").asc_nulls_last(), "v").select("v").toArrow()["v"].combine_chunks()
    if not len(first):
        return spark.createDataFrame([], out), np.empty((parts, 0, 0), np.int64)
    books = whole_numbers(first).reshape(-1, parts, width).swapaxes(0, 1).copy()
    pivots = [far_apart(book, PIVOTS) for book in books]
    held = len(pivots[0])

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = whole_numbers(batch["v"])
                near = [distances(values[:, p * width:(p + 1) * width], pivots[p]) for p in range(parts)]
                yield pa.record_batch([batch["vec_id"], batch["label"], _as_lists(values.astype(np.int32)), _as_lists(np.hstack(near).astype(np.float32))], names=["vec_id", "label", "parts", "near"])

    prepared = stored(rows.mapInArrow(prepare, out.replace("code string, error long", "parts array<int>, near array<float>")), "vector-parts")

    def assigned(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part position: the parts, their entries and squared distances."""
        values, near = _lists(batch["parts"], parts * width).astype(np.int64), _lists(batch["near"], parts * held)
        for p in range(parts):
            own = values[:, p * width:(p + 1) * width]
            yield own, *nearest_entries(own, near[:, p * held:(p + 1) * held], pivots[p], books[p])

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            # The last column counts an entry's parts.
            total = np.zeros((parts, books.shape[1], width + 1), dtype=np.int64)
            for batch in batches:
                if batch.num_rows:
                    for p, (own, entry, _) in enumerate(assigned(batch, books)):
                        order = np.argsort(entry, kind="stable")
                        used, starts = np.unique(entry[order], return_index=True)
                        total[p, used, :-1] += np.add.reduceat(own[order], starts)
                        total[p, used, -1] += np.diff(np.append(starts, len(entry)))
            at = np.flatnonzero(total)
            yield pa.record_batch({"at": at, "total": total.ravel()[at]})

        total = np.zeros(parts * books.shape[1] * (width + 1), dtype=np.int64)
        for row in prepared.select("parts", "near").mapInArrow(sums, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).collect():
            total[row["at"]] = row["total"]
        total = total.reshape(parts, books.shape[1], width + 1)
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = list(assigned(batch, books))
                digits = np.stack([entry for _, entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                codes = [digits[at:at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
                yield pa.record_batch([batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(sum(error for _, _, error in found))], names=["vec_id", "label", "code", "error"])

    return prepared.mapInArrow(encode, out), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error and that of its label, and a checksum of the codebooks."""
    codes, books = compress_vectors(read(spark, folder, "embeddings"))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
