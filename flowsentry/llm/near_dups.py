"""Near-duplicate documents by weighted Jaccard similarity of their TF-IDF word shingles.

1. Statistics over every document find the shingles that at least one in
   twenty distinct texts hold; they count less, all others count in full.
2. Improved consistent weighted sampling turns each text into 56 samples,
   dealt into 14 bands of 4.  Texts at similarity 0.8 share a band with
   probability 0.999.
3. In each of two rounds one text leads each band, and every text is checked
   against the leader that it shares most bands with, by exact weighted Jaccard
   similarity.  Links join texts into classes, so a large group of near copies
   takes a few comparisons per text.
4. Bands whose members still lie in different classes are compared in full:
   members outside the band's largest class meet all others, in cells of a
   bounded size.  Samples first show which members have a likely partner; only
   their shingles are fetched.  A cell returns only links that join classes, so
   a loose group of copies yields no more links than texts.

Exact copies are folded into one text before step 3, so a text repeated a
million times costs one comparison.  Whole texts are read; nothing is capped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from flowsentry.llm.components import components
from flowsentry.llm.store import Tables, read, stored
from flowsentry.llm.text_words import hash_words, mix, pieces, shingles
from flowsentry.llm.weighted_sampling import WeightedSampler
from flowsentry.session import lineage_cut

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 14, 4
#: Rounds that link each text to one other, before the rest of a band is compared.
STAR_ROUNDS = 2
#: Three standard deviations of the similarity that 56 samples estimate; pairs further below aren't compared.
SAMPLING_ERROR = 0.16
#: Shingles on each side of a cell in which the members of a band are compared.
CELL_SHINGLES = 1 << 20
#: A shingle weighs less from this share of the distinct texts on, and from this many at least.
COMMON_SHARE, COMMON_TEXTS = 0.05, 20
_COUNTERS = 1 << 17
#: Slots of the bitmap that marks documents.
ID_SLOTS = 1 << 24
#: What names a cell.
CELL = ("band", "key", "i", "j")


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Document ids and shingle hashes, piece by piece."""
    for batch in batches:
        ids = batch.column("doc_id")
        for at, data, offsets in pieces(batch.column("text"), fold_case=True):
            words = hash_words(data, offsets)
            yield ids[at:at + len(words)], [shingles(words.of(d), SHINGLE_WORDS) for d in range(len(words))]


def _shingle_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (kind, key, n): shingles per counter (kind 0) and the smallest shingle of each text (kind 1)."""
    counters = np.zeros(_COUNTERS, dtype=np.int64)
    for _, texts in _texts(batches):
        if full := [t for t in texts if len(t)]:
            counters += np.bincount((np.concatenate(full) >> np.uint64(47)).view(np.int64), minlength=_COUNTERS)
            lows = np.unique(np.array([t.min() for t in full], dtype=np.uint64))
            yield pa.record_batch({"kind": pa.array(np.ones(len(lows), np.int32)), "key": _signed(lows), "n": np.ones(len(lows), np.int64)})
    used = np.flatnonzero(counters)
    yield pa.record_batch({"kind": pa.array(np.zeros(len(used), np.int32)), "key": used, "n": counters[used]})


def _distinct_pairs(lows: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of the two columns, in order."""
    order = np.lexsort((held, lows))
    lows, held = lows[order], held[order]
    new = np.ones(len(lows), dtype=bool)
    new[1:] = (lows[1:] != lows[:-1]) | (held[1:] != held[:-1])
    return lows[new], held[new]


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (shingle, n): for how many values of ``low`` rows (low, shingles), sorted by ``low``, hold a shingle."""
    open_lows, open_held = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in chain(batches, [None]):
        if batch is None:
            done = open_held
        elif batch.num_rows:
            column = batch.column("shingles")
            lows = np.repeat(batch.column("low").to_numpy(), column.value_lengths().to_numpy())
            lows, held = _distinct_pairs(np.append(open_lows, lows), np.append(open_held, column.flatten().to_numpy()))
            # Later rows may go on with the last value.
            last = np.searchsorted(lows, lows[-1])
            done, open_lows, open_held = held[:last], lows[last:], held[last:]
        else:
            continue
        shingle, n = np.unique(done, return_counts=True)
        yield pa.record_batch({"shingle": shingle, "n": n})


def common_shingles(docs: DataFrame, tables: Tables) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of common shingles and their weights between 0.05 and 1.

    Near copies mostly share their smallest shingle, so texts are told apart
    by it: a large group of copies counts about once and keeps its weight.
    Fixed counters first show which shingles can be common at all; only those
    are then counted exactly.  At most (shingles of a mean text) / 0.05 hashes
    can be common, whatever the size of the corpus.
    """
    counted = tables.stored(docs.mapInArrow(_shingle_counters, "kind int, key long, n long")
                     .groupBy("kind", "key").agg(F.sum("n").alias("n")), "shingle-counters")
    texts = counted.where("kind = 1").count()
    least = max(COMMON_TEXTS, COMMON_SHARE * texts)
    heavy = np.zeros(_COUNTERS, dtype=bool)
    heavy[[r["key"] for r in counted.where("kind = 0").where(F.col("n") >= least).select("key").collect()]] = True
    if not heavy.any():
        return np.empty(0, np.uint64), np.empty(0)
    shared = docs.sparkSession.sparkContext.broadcast(heavy)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in _texts(batches):
            kept = [(t.min(), t[shared.value[(t >> np.uint64(47)).view(np.int64)]]) for t in parts if len(t)]
            if any(len(t) for _, t in kept):
                lows, held = _distinct_pairs(np.repeat(np.array([low for low, _ in kept], np.uint64), [len(t) for _, t in kept]), np.concatenate([t for _, t in kept]))
                first = np.flatnonzero(np.append(True, lows[1:] != lows[:-1]))
                yield pa.record_batch({"low": _signed(lows[first]), "shingles": pa.ListArray.from_arrays(np.append(first, len(lows)).astype(np.int32), _signed(held))})

    texts_by_low = docs.mapInArrow(candidates, "low long, shingles array<long>").repartition("low").sortWithinPartitions("low")
    found = tables.stored(texts_by_low.mapInArrow(_count_shingles, "shingle long, n long")
                          .groupBy("shingle").agg(F.sum("n").alias("count")).where(F.col("count") >= least), "common-shingles").toPandas()
    hashes = found["shingle"].to_numpy(np.int64).view(np.uint64)
    weights = np.log(texts / found["count"].to_numpy(float)) / max(math.log(1 / COMMON_SHARE), 1e-9)
    order = np.argsort(hashes)
    return hashes[order], np.clip(weights[order], 0.05, 1.0)


def _weigh(text: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text with (1 + ln count) times their weight."""
    elements, counts = np.unique(text, return_counts=True)
    weights = 1 + np.log(counts)
    hashes, lower = common
    if len(hashes):
        at = np.minimum(np.searchsorted(hashes, elements), len(hashes) - 1)
        weights = np.where(hashes[at] == elements, weights * lower[at], weights)
    return elements, weights


def _signatures(docs: DataFrame, common) -> DataFrame:
    """(doc_id, copy, size, samples, keys) of each document; equal texts have the same ``copy``.

    ``samples`` holds the lowest byte of each sample, ``keys`` a hash of each band of whole samples.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(BANDS * ROWS)
        order = np.uint64(0x9E3779B97F4A7C13)
        powers = np.multiply.accumulate(np.full(ROWS, order))
        for ids, texts in _texts(batches):
            copies, samples, keys = [], [], []
            for text in texts:
                if not len(text):
                    copies.append(None)
                    samples.append(None)
                    keys.append(None)
                    continue
                places = np.arange(1, len(text) + 1, dtype=np.uint64) * order
                copies.append(f"{int((text * places).sum()):016x}{int((text ^ places).sum()):016x}")
                drawn = sampler.sample(*_weigh(text, common.value))
                samples.append(drawn.astype(np.uint8).tobytes())
                keys.append(_signed(mix((drawn.reshape(BANDS, ROWS) * powers).sum(axis=1, dtype=np.uint64))))
            yield pa.record_batch([ids, pa.array(copies, pa.string()), pa.array([len(t) for t in texts], pa.int64()), pa.array(samples, pa.binary()),
                                   pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "copy", "size", "samples", "keys"])

    return docs.mapInArrow(run, "doc_id long, copy string, size long, samples binary, keys array<long>")


def _vectors(docs: DataFrame, ids: DataFrame, common) -> DataFrame:
    """(doc_id, vector) with the sorted shingles, 32 bits each, and their weights, of the documents in ``ids``.

    A bitmap of fixed size, two megabytes, tells most other documents apart
    where the texts are read, so texts aren't shuffled.  The few others that
    pass fall out when the result is joined by doc_id.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    words = (ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(ID_SLOTS // 32, dtype=np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.astype(np.uint32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def asked() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots = batch.column("slot").to_numpy()
                yield batch.filter(pa.array((shared.value[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1 == 1))

        for found, texts in _texts(asked()):
            out = []
            for text in texts:
                elements, weights = _weigh(text, common.value)
                out.append((elements >> np.uint64(32)).astype(np.uint32).tobytes() + weights.astype(np.float32).tobytes())
            yield pa.record_batch([found, pa.array(out, pa.binary())], names=["doc_id", "vector"])

    return docs.select("doc_id", "text", slot.alias("slot")).mapInArrow(run, "doc_id long, vector binary")


def weighted_jaccard(a: bytes, b: bytes) -> float:
    """Sum of the smaller weights over the sum of the larger ones."""
    parts = []
    for x in (a, b):
        half = len(x) // 2
        parts.append((np.frombuffer(x, np.uint32, half // 4), np.frombuffer(x, np.float32, half // 4, half)))
    (ea, wa), (eb, wb) = parts
    if not len(ea) or not len(eb):
        return 0.0
    at = np.minimum(np.searchsorted(eb, ea), len(eb) - 1)
    both = np.minimum(wa, wb[at])[eb[at] == ea].sum(dtype=float)
    return float(both / (wa.sum(dtype=float) + wb.sum(dtype=float) - both))


@F.pandas_udf(DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal samples, which estimates the similarity."""
    both = [np.frombuffer(b"".join(x), np.uint8).reshape(-1, BANDS * ROWS) for x in (a, b)]
    return pd.Series((both[0] == both[1]).mean(axis=1), dtype=float)


@F.pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([weighted_jaccard(x, y) for x, y in zip(a, b)], dtype=float)


def _both_sides(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with ``column`` of both documents as ``left`` and ``right``."""
    return (pairs.join(table.select(F.col("doc_id").alias("a"), F.col(column).alias("left")), "a")
            .join(table.select(F.col("doc_id").alias("b"), F.col(column).alias("right")), "b"))


def _leader_links(placed: DataFrame, signed: DataFrame, docs: DataFrame, common, similarity: float, turn: int, tables: Tables) -> DataFrame:
    """Links (a, b) of texts to the leader of another class that they share most bands with."""
    heads = placed.groupBy("band", "key").agg(F.min_by(F.struct("doc_id", "component"), F.xxhash64("doc_id", F.lit(turn))).alias("head"))
    met = (placed.join(heads, ["band", "key"]).where("component != head.component")
           .groupBy(F.col("doc_id").alias("a"), F.col("head.doc_id").alias("b")).count()
           .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))
    with Tables(docs.sparkSession) as passing:
        pairs = passing.stored(_both_sides(met, signed, "samples").where(_agreement("left", "right") >= similarity - SAMPLING_ERROR).select("a", "b"), "pairs")
        named = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
        vectors = passing.stored(_vectors(docs, named, common), "vectors")
        return tables.stored(_both_sides(pairs, vectors, "vector").where(_similarity("left", "right") >= similarity).select("a", "b"), "near")


def _cells(placed: DataFrame) -> DataFrame:
    """Members of bands that hold several classes, dealt into cells (band, key, i, j).

    Members outside the band's largest class are strays.  Each pair of a stray
    and another member meets in one cell, where the stray asks and the other
    answers.  A band of ordinary size is one cell, and each member is sent once.
    """
    classes = placed.groupBy("band", "key", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    bands = (classes.groupBy("band", "key").agg(F.max(F.struct("n", "component", "size")).alias("main"), F.sum("size").alias("total"), F.count("*").alias("classes"))
             .where("classes > 1")
             .select("band", "key", F.col("main.component").alias("main"), F.ceil((F.col("total") - F.col("main.size")) / CELL_SHINGLES).alias("rows"),
                     F.ceil(F.col("total") / CELL_SHINGLES).alias("columns")))
    member = (placed.join(bands, ["band", "key"]).withColumn("stray", F.col("component") != F.col("main"))
              .withColumn("row", F.pmod(F.xxhash64("doc_id"), "rows")).withColumn("column", F.pmod(F.xxhash64("doc_id", F.lit(1)), "columns")))
    cell = lambda i, j, asks, answers: F.struct(i.alias("i"), j.alias("j"), asks.alias("asks"), answers.alias("answers"))
    answering = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1),
                            lambda i: cell(i, F.col("column"), F.col("stray") & (i == F.col("row")), F.lit(True)))
    asking = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda j: F.col("stray") & (j != F.col("column"))),
                         lambda j: cell(F.col("row"), j, F.lit(True), F.lit(False)))
    return member.select("band", "key", "doc_id", "component", "stray", F.explode(F.concat(answering, asking)).alias("cell")).select(
        "band", "key", "cell.*", "doc_id", "component", "stray")


def _likely_partners(ids, classes, answers, stray, samples, band: int, a: int, similarity: float) -> np.ndarray:
    """The members that member ``a`` of a cell has to be compared with.

    A pair of strays is compared once, and any pair only in the first band that it shares.
    """
    others = np.flatnonzero(answers & (classes != classes[a]) & (~stray | (ids > ids[a])))
    same = samples[others] == samples[a]
    first = same.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
    return others[(first == band) & (same.mean(axis=1) >= similarity - SAMPLING_ERROR)]


def _members(cell: pa.Table) -> tuple:
    """Columns of a cell as ``_likely_partners`` takes them; the classes may be changed."""
    ids, classes, answers, stray = (cell.column(c).to_numpy() for c in ("doc_id", "component", "answers", "stray"))
    samples = np.frombuffer(b"".join(cell.column("samples").to_pylist()), np.uint8).reshape(len(ids), BANDS * ROWS)
    return ids, classes.copy(), answers, stray, samples, int(cell.column("band")[0].as_py())


def likely_members(cell: pa.Table, similarity: float) -> pa.Table:
    """The rows of a cell that have a likely partner in it, told by samples alone."""
    members = _members(cell)
    wanted = np.zeros(cell.num_rows, dtype=bool)
    for a in np.flatnonzero(cell.column("asks").to_numpy()):
        partners = _likely_partners(*members, a, similarity)
        wanted[partners] = True
        wanted[a] |= len(partners) > 0
    return cell.filter(pa.array(wanted))


def cell_links(cell: pa.Table, similarity: float) -> pa.Table:
    """Links (a, b) between classes of one cell; texts that links join count as one class from then on."""
    members = _members(cell)
    ids, classes = members[:2]
    vectors = cell.column("vector").to_pylist()
    elements = [np.frombuffer(v, np.uint32, len(v) // 8) for v in vectors]
    weights = [np.frombuffer(v, np.float32, len(v) // 8, len(v) // 2) for v in vectors]
    totals = np.array([w.sum(dtype=float) for w in weights])
    places, links = None, []
    for a in np.flatnonzero(cell.column("asks").to_numpy()):
        others = _likely_partners(*members, a, similarity)
        if not len(others):
            continue
        if places is None:
            known, inverse = np.unique(np.concatenate(elements), return_inverse=True)
            places = np.split(inverse, np.cumsum([len(e) for e in elements])[:-1])
            own = np.zeros(len(known), np.float32)
        own[places[a]] = weights[a]
        starts = np.cumsum([0] + [len(places[b]) for b in others[:-1]])
        smaller = np.minimum(own[np.concatenate([places[b] for b in others])], np.concatenate([weights[b] for b in others]))
        shared = np.add.reduceat(smaller, starts, dtype=float)
        own[places[a]] = 0
        for b in others[shared >= similarity * (totals[a] + totals[others] - shared)]:
            if classes[b] != classes[a]:
                links.append((int(ids[a]), int(ids[b])))
                classes[classes == classes[b]] = classes[a]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _each_cell(cells: DataFrame, work: Callable[[pa.Table, float], pa.Table], similarity: float, schema: StructType | str) -> DataFrame:
    """The rows that ``work`` returns for each whole cell of ``cells``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in CELL])
            edges = [0, *(np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            done = []
            for start, end in zip(edges, edges[1:]):
                if held and tuple(cell[:, start]) != current:
                    done.append(work(pa.Table.from_batches(held), similarity))
                    held = []
                current = tuple(cell[:, start])
                held.append(batch.slice(start, end - start))
            if done:
                yield from pa.concat_tables(done).combine_chunks().to_batches()
        if held:
            yield from work(pa.Table.from_batches(held), similarity).combine_chunks().to_batches()

    return cells.repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row (doc_id, class_id) per document; class_id is the smallest doc_id of its class.

    Documents are in one class if links of weighted Jaccard similarity of at
    least ``similarity`` connect them.  A text of fewer than five words is one
    shingle.  Null, empty and blank texts are alike to nothing and stay alone.
    Rows that repeat a doc_id count once; rows without doc_id can't be named
    and take no part.  An empty table gives an empty result.

    The result is a table in the session's shared folder; all other tables
    written on the way are deleted.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    with Tables(docs.sparkSession) as tables:
        common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, tables))
        signed = tables.stored(_signatures(docs, common), "signatures")
        copies = tables.stored(signed.where("copy is not null").groupBy("copy").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "copies")
        firsts = tables.stored(signed.join(copies.select(F.col("first").alias("doc_id"), "copy"), ["doc_id", "copy"]).dropDuplicates(["doc_id", "copy"]), "firsts")
        banded = firsts.select("doc_id", "size", F.posexplode("keys").alias("band", "key"))
        shared = banded.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        members = tables.stored(banded.join(shared, ["band", "key"]), "bands")

        near, placed = None, members.withColumn("component", F.col("doc_id"))
        for turn in range(STAR_ROUNDS):
            found = _leader_links(placed, firsts, docs, common, similarity, turn, tables)
            near = found if near is None else near.union(found)
            classes = components(near, tables)
            placed = tables.stored(members.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                                   .withColumn("component", F.coalesce("component", "doc_id")), "placed")
        sampled = _cells(placed).join(firsts.select("doc_id", "samples"), "doc_id")
        cells = tables.stored(_each_cell(sampled, likely_members, similarity, sampled.schema), "cells")
        rest = tables.stored(_each_cell(cells.join(_vectors(docs, cells, common), "doc_id"), cell_links, similarity, "a long, b long"), "rest")
        if not rest.isEmpty():
            classes = components(near.union(rest), tables)

        class_of_copy = (copies.join(classes.withColumnRenamed("node", "first"), "first", "left")
                         .select("copy", F.coalesce("component", "first").alias("class_id"), "n", (F.coalesce("component", "first") != F.col("first")).alias("linked"))
                         .where("n > 1 or linked"))
        return stored(signed.select("doc_id", "copy").join(class_of_copy, "copy", "left")
                      .groupBy("doc_id").agg(F.min(F.coalesce("class_id", "doc_id")).alias("class_id")), "near-duplicates")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each class of near copies, the one with the smallest doc_id.

    Rows are compared each by itself, so of rows that repeat a text one is
    kept, whether they share a doc_id, differ in it or have none.  Null, empty
    and blank texts are alike to nothing and all stay.
    """
    # Spark can delete a checkpoint once nothing refers to it, so these texts needn't outlive the result.
    numbered = lineage_cut(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    classes = near_duplicates(numbered.select(F.col("number").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("number"), "class_id")
    ids = numbered.select("number", F.col("row.doc_id").cast("long").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "number")).alias("first")
    kept = classes.join(ids, "number").groupBy("class_id").agg(first).select("first.number")
    return numbered.join(kept, "number", "left_semi").select("row.*")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus."""
    return near_duplicates(read(spark, folder, "documents"))
