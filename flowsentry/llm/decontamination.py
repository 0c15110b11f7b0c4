"""Documents that contain benchmark passages, found by greedy string tiling.

Runs of five words that a document shares with a benchmark item are joined as
seeds.  For each such document and item, the longest common run of words is
marked, then the next longest among unmarked words, and so on; rolling hashes
of five-word windows find the runs.  The share of the item's words that the
tiles cover does not depend on their order, so reordered passages count too.

A fixed-size filter of the benchmark's seeds goes to every task and keeps
unrelated windows out of the shuffle.  As a benchmark grows the filter lets
more windows through, but the join behind it stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.store import read, stored
from flowsentry.llm.text_words import hash_words, pieces, shingles

TILE_WORDS = 5
COVERAGE = 0.5
_FILTER_BITS = 24


def greedy_tiles(item: np.ndarray, at: np.ndarray, windows: np.ndarray, size: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Tiles (start in the document, start in the item, words), longest first.

    ``item`` holds the hashes of the item's windows of ``size`` words;
    ``windows`` those of the document that occur in the benchmark, at the
    word positions ``at``.  Of equally long runs the first in the document,
    then in the item, is marked.
    """
    places: dict[int, list[int]] = {}
    for i, h in enumerate(item := item.tolist()):
        places.setdefault(h, []).append(i)
    seeds = dict(zip(at.tolist(), windows.tolist()))
    used_item, used_doc = set(), set()  # starts of windows that touch a marked word
    tiles: list[tuple[int, int, int]] = []
    while True:
        longest, begin = 0, (0, 0)
        seen: dict[int, int] = {}  # by diagonal (item start - document start): where its last run ended
        for d, h in seeds.items():
            if d in used_doc:
                continue
            for i in places.get(h, ()):
                if i in used_item or seen.get(i - d, -1) > d:
                    continue
                n = 1
                while i + n < len(item) and seeds.get(d + n) == item[i + n] and i + n not in used_item and d + n not in used_doc:
                    n += 1
                seen[i - d] = d + n
                if n > longest:
                    longest, begin = n, (d, i)
        if not longest:
            return tiles
        d, i = begin
        words = longest + size - 1
        used_doc.update(range(d - size + 1, d + words))
        used_item.update(range(i - size + 1, i + words))
        tiles.append((d, i, words))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, offsets in pieces(batch.column("text"), fold_case=True):
            words = hash_words(data, offsets)
            sizes = np.diff(words.first)
            keep = [d for d in range(len(words)) if sizes[d] >= TILE_WORDS]
            yield pa.record_batch([batch.column("item_id").slice(at, len(words)).take(pa.array(keep, pa.int64())), pa.array(sizes[keep], pa.int64()),
                                   pa.array([shingles(words.of(d), TILE_WORDS).view(np.int64) for d in keep], pa.list_(pa.int64()))],
                                  names=["item_id", "item_words", "windows"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Rows (doc_id, item_id, covered_words, item_words, coverage, tiles) of contaminated documents.

    A pair is returned if tiles of at least five words cover at least
    ``coverage`` of the item's words.  Items of fewer than five words can't
    hold a tile and match nothing, as do null and empty texts.  Rows that
    repeat a doc_id or item_id give one row; rows without an id take no part.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    items = stored(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                   .where("item_id is not null").dropDuplicates(["item_id", "text"])
                   .mapInArrow(_item_windows, "item_id long, item_words long, windows array<long>"), "benchmark-windows")
    seeds = items.select("item_id", F.explode("windows").alias("seed")).groupBy("item_id", "seed").agg(F.count("*").alias("places"))
    # Which of 2**24 slots hold a seed: 64 slots in each of at most 2**18 words.
    slot = F.shiftrightunsigned("seed", 64 - _FILTER_BITS)
    filled = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.int64)
    bits = seeds.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - _FILTER_BITS}) & 63 as int))")).alias("bits")).toPandas()
    filled[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast(filled.view(np.uint64))

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.unpackbits(shared.value.view(np.uint8), bitorder="little").view(bool)
        for batch in batches:
            for first, data, offsets in pieces(batch.column("text"), fold_case=True):
                words = hash_words(data, offsets)
                rows = []
                for d in range(len(words)):
                    if words.first[d + 1] - words.first[d] >= TILE_WORDS:
                        found = shingles(words.of(d), TILE_WORDS)
                        at = np.flatnonzero(held[(found >> np.uint64(64 - _FILTER_BITS)).view(np.int64)])
                        if len(at):
                            rows.append((first + d, at.astype(np.int32), found[at].view(np.int64)))
                if rows:
                    yield pa.record_batch([batch.column("doc_id").take(pa.array([r[0] for r in rows])), pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                                           pa.array([r[2] for r in rows], pa.list_(pa.int64()))], names=["doc_id", "at", "seeds"])

    found = stored(docs.mapInArrow(seeded, "doc_id long, at array<int>, seeds array<long>"), "seeded-documents")
    # A tile of n words begins n - 4 of the item's windows, so k shared windows cover 5 k words at most.
    pairs = (found.select("doc_id", F.explode(F.array_distinct("seeds")).alias("seed")).join(seeds, "seed")
             .groupBy("doc_id", "item_id").agg(F.sum("places").alias("shared")))

    @F.pandas_udf("array<int>")
    def tile_lengths(item: pd.Series, at: pd.Series, windows: pd.Series) -> pd.Series:
        return pd.Series([[n for _, _, n in greedy_tiles(np.asarray(i), np.asarray(a), np.asarray(w))] for i, a, w in zip(item, at, windows)])

    return (pairs.join(items, "item_id").where(F.col("shared") * TILE_WORDS >= F.col("item_words") * coverage)
            .join(found, "doc_id").withColumn("lengths", tile_lengths("windows", "at", "seeds"))
            .select("doc_id", "item_id", F.aggregate("lengths", F.lit(0), lambda s, n: s + n).cast("long").alias("covered_words"), "item_words", F.size("lengths").alias("tiles"))
            .withColumn("coverage", F.col("covered_words") / F.col("item_words")).where(F.col("coverage") >= coverage)
            .groupBy("doc_id", "item_id").agg(F.max("covered_words").alias("covered_words"), F.max("item_words").alias("item_words"), F.max("coverage").alias("coverage"), F.max("tiles").alias("tiles")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item.

    Texts are told apart by a 64-bit hash, so every row is judged by its own
    text, whether it has a doc_id, shares one or repeats another row.  Null and
    empty texts stay.
    """
    own = F.xxhash64(F.col("text").cast("string"))
    found = benchmark_overlap(docs.select(own.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("hash")).distinct()
    return docs.select(F.struct("*").alias("record"), own.alias("hash")).join(found, "hash", "left_anti").select("record.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus contain which benchmark items, and how much of them."""
    return benchmark_overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
