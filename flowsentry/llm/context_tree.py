"""Language-model scores of texts: context-tree weighting over bytes, beside word frequencies.

A byte is eight binary decisions.  For each decision the model mixes
Krichevsky-Trofimov estimates of all context depths, from none to the five
bytes before; the weight of a depth is how well it explained the training
texts.  Every context that a decision was seen in at least twice is in the tree,
so the tree grows with the corpus; single sightings are merged into their shorter
context, where they tell how decisions in unknown contexts turn out.  A text ends
with a symbol of its own.

Counts are dealt into cells by the two bytes before the predicted one, so that a
cell has whole subtrees and weighs all their depths at once.  Only contexts of
one byte and of none span cells; there are 256 of them, merged in between.
Texts are dealt into chunks; each chunk sends the distinct byte sequences that
occur in it to their cells and gets their probabilities back.

Word counts come from all training texts too.  Frequent words, of which there
can only be 2**20, are looked up in every task; counts of the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from flowsentry.llm.store import read, stored
from flowsentry.llm.text_words import Words, hash_words, pieces

DEPTH = 5
#: A decision's context is in the tree if it was seen this often.
LEAST_SEEN = 2
#: Training text per cell of the tree, and the number of cells at least and at most.
CELL_BYTES, LEAST_CELLS, MOST_CELLS = 1 << 21, 64, 1 << 16
#: Bytes of text that are scored together.
CHUNK_BYTES = 1 << 25
#: A word is frequent from this share of all tokens on.
FREQUENT_SHARE = 1 / (1 << 20)
#: Never occurs in UTF-8: it precedes and ends every text.
EDGE = 255
END_OF_TEXT = np.uint64(0xE0D)
_SMALL = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MERGE_AT = 2_000_000


class Tally:
    """Counts of 64-bit keys, merged whenever many parts have gathered."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.held += len(self.parts[-1][0])
        if self.held > _MERGE_AT:
            self.parts = [self.merged()]
            self.held = len(self.parts[0][0]) // 2  # what stays counts half, so that merging stays rare

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        keys, counts = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        return keys[first], np.add.reduceat(counts, first)


def spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Small-letter bytes with DEPTH edges around each text, and the position of each text's first byte."""
    small = np.frombuffer(data.tobytes().translate(_SMALL), dtype=np.uint8)
    out = np.full(len(small) + DEPTH * len(offsets), EDGE, dtype=np.uint8)
    begins = offsets[:-1] + DEPTH * np.arange(1, len(offsets))
    for begin, a, b in zip(begins.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        out[begin:begin + b - a] = small[a:b]
    return out, begins


def byte_grams(text: np.ndarray) -> np.ndarray:
    """Each byte of ``text`` (see ``spaced``) after the first DEPTH, with the DEPTH bytes before it, as one number."""
    grams = np.zeros(len(text) - DEPTH, dtype=np.uint64)
    for k in range(DEPTH + 1):
        np.left_shift(grams, np.uint64(8), out=grams)
        np.bitwise_or(grams, text[k:len(text) - DEPTH + k], out=grams)
    return grams


def scored_grams(text: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The grams of all texts and their ends, without those of edges that only separate texts."""
    grams = byte_grams(text)
    scored = np.ones(len(grams), dtype=bool)
    for k in range(1, DEPTH):
        scored[begins[1:] - DEPTH - k] = False
    return grams[scored]


def _with_end(words: Words, d: int) -> np.ndarray:
    return np.append(words.of(d), END_OF_TEXT)


def by_cell(keys: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the grams that puts those of a cell together, the cells, and where each begins in that order."""
    cell = ((keys >> np.uint64(8) & np.uint64(0xFFFF)) * np.uint64(0x9E3779B97F4A7C13) >> np.uint64(40)) % np.uint64(cells)
    order = np.argsort(cell, kind="stable")
    found, starts = np.unique(cell[order], return_index=True)
    return order, found.astype(np.int32), np.append(starts, len(keys))


def pack(ascending: np.ndarray) -> bytes:
    """Ascending whole numbers in few bytes: their differences, compressed."""
    return zstandard.compress(np.diff(ascending, prepend=ascending.dtype.type(0)).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), np.uint64), dtype=np.uint64)


def packed_cells(keys: np.ndarray, cells: int) -> tuple[np.ndarray, list[bytes], list[np.ndarray]]:
    """The cells of ascending grams, the packed grams of each, and their places among all."""
    order, found, bounds = by_cell(keys, cells)
    places = np.split(order, bounds[1:-1])
    return found, [pack(keys[p]) for p in places] if len(keys) else [], places


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, n): how often a task's texts hold each word."""
    seen = Tally()
    for batch in batches:
        for _, data, offsets in pieces(batch.column("text")):
            words = hash_words(data, offsets)
            seen.add(np.concatenate([words.hashes, np.full(len(words), END_OF_TEXT)]))
    keys, counts = seen.merged()
    for at in range(0, len(keys), 100_000):
        yield pa.record_batch({"key": keys[at:at + 100_000].view(np.int64), "n": counts[at:at + 100_000].astype(np.int64)})


def _count_grams(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    """Rows (cell, grams, counts): bytes with the DEPTH bytes before them in a task's texts."""
    seen = Tally()
    for batch in batches:
        for _, data, offsets in pieces(batch.column("text")):
            seen.add(scored_grams(*spaced(data, offsets)))
    keys, counts = seen.merged()
    found, grams, places = packed_cells(keys, cells)
    if len(keys):
        yield pa.record_batch([pa.array(found), pa.array(grams, pa.binary()), pa.array([_pack_counts(counts[p]) for p in places], pa.binary())], names=["cell", "grams", "counts"])


def _pack_counts(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.astype(np.int64).tobytes(), 1)


def _merge_cell(key: tuple, table: pa.Table) -> pa.Table:
    """The grams of a cell with their counts over all tasks, in one row."""
    keys, places = np.unique(np.concatenate([unpack(g) for g in table["grams"].to_pylist()]), return_inverse=True)
    each = np.concatenate([np.frombuffer(zstandard.decompress(c), np.int64) for c in table["counts"].to_pylist()])
    return pa.table({"cell": pa.array([key[0].as_py()], pa.int32()), "grams": pa.array([pack(keys)], pa.binary()), "counts": pa.array([_pack_counts(np.bincount(places, weights=each))], pa.binary())})


def _ln_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series at x + 8."""
    low = x.copy()
    for k in range(1, 8):
        low *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(low)


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _ln_gamma(zeros + 0.5) + _ln_gamma(ones + 0.5) - 1.1447298858494002 - _ln_gamma(zeros + ones + 1)


class Level:
    """The binary decisions of all contexts of one length.

    ``sums`` has five rows: zeros and ones, those of longer contexts that were
    seen too rarely to be in the tree, and the evidence of those that are.
    ``own`` is the estimate of a one times the weight of this depth, ``open``
    the weight of longer contexts, and ``unknown`` the estimate if the longer
    context isn't in the tree.
    """

    def __init__(self, sums: np.ndarray, deepest: bool = False):
        zeros, ones, rest_zeros, rest_ones, below = self.sums = sums
        self.kept = zeros + ones >= LEAST_SEEN
        alone = _evidence(zeros, ones)
        estimate = (ones + 0.5) / (zeros + ones + 1)
        if deepest:
            self.evidence, self.own = alone, estimate
            self.open, self.unknown = np.zeros(len(zeros)), np.full(len(zeros), 0.5)
        else:
            deeper = _evidence(rest_zeros, rest_ones) + below
            self.evidence = np.logaddexp(alone, deeper) - np.log(2)
            self.open = np.exp(deeper - self.evidence) / 2
            self.own = (1 - self.open) * estimate
            self.unknown = (rest_ones + estimate) / (rest_zeros + rest_ones + 1)

    def shorter(self, up: np.ndarray, n: int) -> np.ndarray:
        """The sums of the next shorter contexts; ``up`` has the place of each decision's among ``n``."""
        zeros, ones = self.sums[:2]
        rows = (zeros, ones, np.where(self.kept, 0, zeros), np.where(self.kept, 0, ones), np.where(self.kept, self.evidence, 0))
        return np.stack([np.bincount(up, weights=row, minlength=n) for row in rows])

    def found(self, before: np.ndarray) -> np.ndarray:
        """What depths up to this one predict, the weight left to longer contexts, and the whole prediction, given the same of the shorter contexts."""
        mixed, left, one = before
        mixed, left = mixed + left * self.own, left * self.open
        return np.stack([mixed, left, np.where(self.kept, mixed + left * self.unknown, one)])


def cell_levels(keys: np.ndarray, counts: np.ndarray) -> tuple[list[tuple[Level, np.ndarray]], np.ndarray, np.ndarray]:
    """The levels of a cell from contexts of DEPTH bytes down to two, each with the places of its decisions in the next.

    The last places are those among the 65,536 decisions of one-byte contexts.
    Also returns the place and the bit of each gram's eight decisions.
    """
    byte, k = (keys & np.uint64(255)).astype(np.int64)[:, None], np.arange(8)
    bits = byte >> 7 - k & 1
    decisions, places = np.unique((keys[:, None] & ~np.uint64(255) | (1 << k | byte >> 8 - k).astype(np.uint64)).ravel(), return_inverse=True)
    places = places.reshape(-1, 8)
    sums = np.zeros((5, len(decisions)))
    for bit in (0, 1):
        sums[bit] = np.bincount(places.ravel(), weights=((bits == bit) * counts[:, None]).ravel(), minlength=len(decisions))
    levels = []
    for depth in range(DEPTH, 1, -1):
        level = Level(sums, deepest=depth == DEPTH)
        decisions = decisions & np.uint64((1 << 8 * depth) - 1)
        if depth > 2:
            decisions, up = np.unique(decisions, return_inverse=True)
            sums = level.shorter(up, len(decisions))
        else:
            up = decisions.astype(np.int64)
        levels.append((level, up))
    return levels, places, bits


def _training(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A cell's grams and their counts; it may have none."""
    if not table.num_rows:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return unpack(table["grams"][0].as_py()), np.frombuffer(zstandard.decompress(table["counts"][0].as_py()), np.int64)


def _cell_sums(table: pa.Table) -> pa.Table:
    """What a cell adds to the decisions of one-byte contexts."""
    levels, _, _ = cell_levels(*_training(table))
    sums = levels[-1][0].shorter(levels[-1][1], 1 << 16)
    used = np.flatnonzero(sums[0] + sums[1])
    return pa.table({"decision": used, "sums": pa.array(sums[:, used].T.tolist(), pa.list_(pa.float64()))})


def gram_scores(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """(chunk, cell, logs): the log10 probability of the last byte of each gram that a chunk asks for.

    ``counts`` (cell, grams, counts) has a row per cell with the training
    counts, ``asked`` (chunk, cell, grams) the distinct grams of the chunks.
    ``logs`` follows the order of the grams, as single-precision numbers.
    Asked grams join the tree with a count of 0, so that each finds its own
    place at every depth.
    """
    # One row per decision of a one-byte context: 65,536 at most.
    sums = np.zeros((5, 1 << 16))
    merged = counts.groupBy("cell").applyInArrow(_cell_sums, "decision long, sums array<double>").groupBy("decision").agg(*(F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(5)))
    for row in merged.collect():
        sums[:, row["decision"]] = row[1:]
    one_byte = Level(sums)
    up = np.arange(1 << 16) & 255
    whole = Level(one_byte.shorter(up, 256))
    start = whole.found(np.stack([np.zeros(256), np.ones(256), np.full(256, 0.5)]))
    shared = asked.sparkSession.sparkContext.broadcast(one_byte.found(start[:, up]))

    def score(training: pa.Table, asking: pa.Table) -> pa.Table:
        grams = [unpack(g) for g in asking["grams"].to_pylist()]
        if not grams:
            return asking.select(["chunk", "cell"]).append_column("logs", pa.array([], pa.binary()))
        wanted = np.unique(np.concatenate(grams))
        keys, seen = _training(training)
        every = np.union1d(keys, wanted)
        n = np.zeros(len(every))
        n[np.searchsorted(every, keys)] = seen
        levels, places, bits = cell_levels(every, n)
        found = shared.value
        for level, up in reversed(levels):
            found = level.found(found[:, up])
        at = np.searchsorted(every, wanted)
        one = np.clip(found[2], 1e-12, 1 - 1e-12)[places[at]]
        logs = np.log10(np.where(bits[at] == 1, one, 1 - one)).sum(1).astype(np.float32)
        return asking.select(["chunk", "cell"]).append_column("logs", pa.array([logs[np.searchsorted(wanted, g)].tobytes() for g in grams], pa.binary()))

    return counts.groupBy("cell").cogroup(asked.groupBy("cell")).applyInArrow(score, "chunk long, cell int, logs binary")


def _score_chunk(texts: pa.Table, scores: pa.Table, cells: int) -> pa.Table:
    """log10 probability of each text of a chunk, its end included."""
    seen, parts = Tally(), []
    for packed, bounds in zip(texts["packed"].to_pylist(), texts["bounds"].to_pylist()):
        offsets = np.frombuffer(bounds, np.int64)
        text, begins = spaced(np.frombuffer(zstandard.decompress(packed), np.uint8), offsets)
        seen.add(scored_grams(text, begins))
        parts.append((text, begins, np.diff(offsets)))
    keys = seen.merged()[0]
    by = dict(zip(scores["cell"].to_pylist(), scores["logs"].to_pylist()))
    order, found, _ = by_cell(keys, cells)
    logs = np.empty(len(keys))
    logs[order] = np.frombuffer(b"".join(map(by.__getitem__, found.tolist())), np.float32)
    out = []
    for text, begins, sizes in parts:
        each = logs[np.minimum(np.searchsorted(keys, byte_grams(text)), len(keys) - 1)]
        total = np.concatenate(([0.0], np.cumsum(each)))
        out.append(total[begins - DEPTH + sizes + 1] - total[begins - DEPTH])
    return pa.table({"_row": np.frombuffer(b"".join(texts["numbers"].to_pylist()), np.int64), "score": np.concatenate(out)})


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` under models of the ``training`` texts.

    Columns: the input's other columns, n_tokens (words and one end),
    n_known (those that occur in training), train_tokens, base_score (log10
    under smoothed word frequencies), score (log10 under the context tree) and
    bits_per_byte (the code length that score stands for, the end being a byte).
    Null and empty texts consist of their end.  Without training texts all
    bytes are equally likely.  Repeated rows are scored each.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string").alias("text")
    size = training.agg(F.sum(F.octet_length(text))).first()[0] or 0
    cells = min(max(LEAST_CELLS, size // CELL_BYTES), MOST_CELLS)
    trained = training.select(text)
    words = stored(trained.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "word-counts")
    packed = "cell int, grams binary, counts binary"
    counts = stored(trained.mapInArrow(lambda batches: _count_grams(batches, cells), packed).groupBy("cell").applyInArrow(_merge_cell, packed), "gram-counts")
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("n") >= max(train_tokens * FREQUENT_SHARE, 1)).toArrow()
    keys, seen = frequent["key"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((keys[order], np.log10(seen[order] + 1.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = shared.value
        chunk, held, grams = TaskContext.get().partitionId() << 32, 0, Tally()

        def filled(n: int, **columns: object) -> pa.RecordBatch:
            """``n`` rows with these columns, the others null."""
            return pa.record_batch([pa.nulls(n, f.type) if f.name not in columns else columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

        def chunk_grams() -> Iterator[pa.RecordBatch]:
            found, packed, _ = packed_cells(grams.merged()[0], cells)
            yield filled(len(found), chunk=np.full(len(found), chunk), cell=found, grams=packed)

        for batch in batches:
            for at, data, offsets in pieces(batch.column("text")):
                hashed = hash_words(data, offsets)
                grams.add(scored_grams(*spaced(data, offsets)))
                held += len(data)
                rows = []
                for d in range(len(hashed)):
                    own = _with_end(hashed, d)
                    place = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
                    hit = known[place] == own if len(known) else np.zeros(len(own), dtype=bool)
                    rare, times = np.unique(own[~hit], return_counts=True)
                    rows.append((len(own), int(hit.sum()), float(logs[place[hit]].sum()), rare.view(np.int64), times))
                n, hits, found, rare, times = zip(*rows)
                own = batch.column("row").slice(at, len(n))
                yield filled(len(n), row=own, size=np.diff(offsets) + 1, n_tokens=n, hits=hits, found=found, rare=rare, times=times)
                # The texts themselves travel in packed pieces.
                yield filled(1, chunk=[chunk], packed=[zstandard.compress(data.tobytes())], bounds=[offsets.tobytes()], numbers=[pc.struct_field(own, "_row").to_numpy().tobytes()])
                if held >= CHUNK_BYTES:
                    yield from chunk_grams()
                    chunk, held, grams = chunk + 1, 0, Tally()
        yield from chunk_grams()

    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others, F.monotonically_increasing_id().alias("_row")).alias("row"), text)
    schema = T.StructType([T.StructField("row", rows.schema["row"].dataType), *T.StructType.fromDDL("chunk long, cell int, grams binary, packed binary, bounds binary, numbers binary, size long, n_tokens long, hits long, found double, rare array<long>, times array<long>")])
    arrow = to_arrow_schema(schema)
    scored = stored(rows.mapInArrow(score, schema), "scored")
    numbered = scored.where("row is not null").select("row", F.col("row._row").alias("_row"), "size", "n_tokens", "hits", "found", "rare", "times")
    logs = gram_scores(counts, scored.where("cell is not null").select("chunk", "cell", "grams"))
    texts = scored.where("packed is not null").select("chunk", "packed", "bounds", "numbers")
    scores = texts.groupBy("chunk").cogroup(logs.groupBy("chunk")).applyInArrow(lambda chunk, logs: _score_chunk(chunk, logs, cells), "_row long, score double")
    rare = (numbered.select("_row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("_row", F.col("w.rare").alias("key"), F.col("w.times").alias("times"))
            .join(words, "key").groupBy("_row").agg(F.sum("times").alias("more_hits"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    smooth = F.log10(F.lit(float(train_tokens + distinct + 1)))
    return (numbered.drop("rare", "times").join(scores, "_row").join(rare, "_row", "left")
            .select(*[F.col("row")[c].alias(c) for c in others], "n_tokens", (F.col("hits") + F.coalesce("more_hits", F.lit(0))).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
                    (F.col("found") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * smooth).alias("base_score"), "score",
                    (-F.col("score") / np.log10(2) / F.col("size")).alias("bits_per_byte")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document; a seventh of them, by checksum of the id, is kept out of training."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, docs.where("not held_out"))
