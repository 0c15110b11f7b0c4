"""Pack documents into training sequences of one capacity, leaving no room unused.

Full windows are cut from each document first.  What remains of it is shorter
than a window, and these remainders are packed by minimum bin slack: the longest
one opens a window, and a subset-sum over the lengths at hand finds those that
fill the rest of it best.  Sums are bits of one integer; the counts of each
length are traced back through the integers of the earlier steps, and a mix of
lengths is used for as many windows as their counts allow.  If no mix fills a
window, one more document is cut to close it.

Every task packs its own documents, some million ids at a time, so nothing is
shuffled and memory is bounded.  The few ids left at its end go to sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.byte_pairs import byte_pair_encoder
from flowsentry.llm.store import read

CAPACITY = 1024
END_ID = 0
#: A task packs documents of so many ids at a time, and encodes so many characters of text.
IDS_HELD, CHARACTERS_ENCODED = 1 << 21, 1 << 20

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def best_fill(counts: list[int], room: int) -> tuple[int, dict[int, int]]:
    """The largest sum up to ``room`` of lengths l, each used at most ``counts[l]`` times, and how often each is used."""
    reached, steps, wanted = 1, [], (1 << room + 1) - 1
    for length in range(min(room, len(counts) - 1), 0, -1):
        left, step = min(counts[length], room // length), 1
        if not left:
            continue
        steps.append((length, reached))
        while left:
            step = min(step, left)
            reached |= reached << length * step
            left, step = left - step, step * 2
        reached &= wanted
        if reached >> room:
            break
    total = at = reached.bit_length() - 1
    used: dict[int, int] = {}
    for length, before in reversed(steps):
        while not before >> at & 1:
            at -= length
            used[length] = used.get(length, 0) + 1
    return total, used


@dataclass
class Document:
    doc_id: int | None
    ids: np.ndarray


@dataclass
class Packer:
    """Places pieces (document, start, length) in sequences of ``capacity`` ids."""

    capacity: int
    sequence: int
    rows: list[tuple[Document, int, int, int, int]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.held: list[list[tuple[Document, int]]] = [[] for _ in range(self.capacity)]
        self.counts = [0] * self.capacity
        self.waiting = 0

    def add(self, doc: Document) -> None:
        """Cut full windows from ``doc`` and hold its remainder."""
        rest = len(doc.ids) // self.capacity * self.capacity
        for start in range(0, rest, self.capacity):
            self._close([(doc, start, self.capacity)])
        self._hold(doc, rest, len(doc.ids) - rest)

    def _hold(self, doc: Document, start: int, length: int) -> None:
        if length:
            self.held[length].append((doc, start))
            self.counts[length] += 1
            self.waiting += length

    def _take(self, length: int) -> tuple[Document, int, int]:
        self.counts[length] -= 1
        self.waiting -= length
        return *self.held[length].pop(), length

    def _close(self, pieces: list[tuple[Document, int, int]]) -> None:
        offset = 0
        for doc, start, length in pieces:
            self.rows.append((doc, start, length, self.sequence, offset))
            offset += length
        self.sequence += 1

    def fill(self) -> None:
        """Fill windows while the remainders at hand suffice for one."""
        longest = self.capacity - 1
        while self.waiting >= self.capacity:
            while not self.counts[longest]:
                longest -= 1
            first = self._take(longest)
            room = self.capacity - longest
            total, used = best_fill(self.counts, room)
            pieces = [first, *(self._take(length) for length, n in used.items() for _ in range(n))]
            if total < room:
                # What is still held is longer than the gap: a piece that fitted would be in the mix.
                doc, start, length = self._take(max(length for length in range(longest + 1) if self.counts[length]))
                pieces.append((doc, start, room - total))
                self._hold(doc, start + room - total, length - room + total)
            self._close(pieces)
            if total == room:
                again = min([self.counts[longest] // (1 + used.get(longest, 0)), *(self.counts[length] // n for length, n in used.items())])
                for _ in range(again):
                    self._close([self._take(longest), *(self._take(length) for length, n in used.items() for _ in range(n))])

    def finish(self) -> None:
        """Close what remains in sequences whose lengths are powers of two."""
        self.fill()
        size, pieces, room = self.waiting, [], 0
        for length in range(self.capacity - 1, 0, -1):
            while self.counts[length]:
                doc, start, left = self._take(length)
                while left:
                    room = room or 1 << size.bit_length() - 1
                    part = min(left, room)
                    pieces.append((doc, start, part))
                    start, left, room, size = start + part, left - part, room - part, size - part
                    if not room:
                        self._close(pieces)
                        pieces = []

    def placed(self) -> pa.RecordBatch:
        """The pieces placed since the last call."""
        rows, self.rows = self.rows, []
        ids = [doc.ids[start:start + length].astype("<u4").tobytes() for doc, start, length, _, _ in rows]
        columns = zip(*((doc.doc_id, start, length, len(doc.ids), sequence, offset) for doc, start, length, sequence, offset in rows))
        return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def _some_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Documents in groups of about CHARACTERS_ENCODED characters."""
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            doc_ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= CHARACTERS_ENCODED:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts


def pack_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents in their sequences; ``definition`` is a byte-level tokenizer file.

    A row has doc_id, start (ids of the document before the piece), length,
    doc_tokens, sequence_id, offset in the sequence, and the piece's ids as
    little-endian unsigned 32-bit integers.  Sequences hold ``capacity`` ids or
    a power of two below it, without gaps.  Every document ends with
    ``end_id``; null and empty texts have only that.  Rows without doc_id and
    rows that repeat one are documents of their own.  Sequence ids are unique,
    not consecutive.  An empty table gives no rows.
    """
    if capacity < 2 or capacity & capacity - 1:
        raise ValueError("the capacity must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(shared.value)
        end = np.array([end_id], dtype=encoder.dtype)
        packer, held = Packer(capacity, TaskContext.get().partitionId() << 33), 0
        for doc_ids, texts in _some_texts(batches):
            for doc_id, ids in zip(doc_ids, encoder.encode(texts)):
                packer.add(Document(doc_id, np.concatenate([ids, end])))
                held += len(ids)
            if held >= IDS_HELD:
                packer.fill()
                yield packer.placed()
                held = 0
        packer.finish()
        if packer.rows:
            yield packer.placed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of the corpus lies in its sequence, with a checksum of its ids."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        pieces = pack_documents(read(spark, folder, "documents"), f.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
