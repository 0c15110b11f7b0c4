"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents are encoded in ascending doc_id order, each followed by an end id,
and the ids are packed into sequences of a fixed length.  A file holds record
batches of three fixed-size lists: ``ids``, ``mask`` (false where the last
sequence is padded) and ``ends`` (true at the last id of a document).  As all
sequences have one length, sequence k lies at a known place and can be read
from a memory map without a copy.  A second small file has the document ids.

Every attempt of a task writes files of its own, and the manifest names those
of the attempt that succeeded, so lost executors leave no half-read file.
"""

from __future__ import annotations

import os
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsentry.llm.store import new_folder, read, stored

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
END_ID = 1
#: A task remembers the ids of so many words at most.
WORDS_KEPT = 1_000_000
#: Texts whose new words are encoded together.
TEXTS_ENCODED = 64
#: Marks that often follow a word.  An apostrophe isn't one, as it can begin a part such as 's.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


@lru_cache(maxsize=1 << 16)
def _stays_letter(letter: str) -> bool:
    """Whether a letter ends in a letter after normalizing; some become a letter and an accent, which joins the marks after it."""
    return unicodedata.normalize("NFC", letter.lower())[-1].isalpha()


class WordEncoder:
    """Encodes texts word by word and remembers the words' ids.

    Right for tokenizers whose split pattern never joins characters across
    white space: then a text's ids are those of its blank-separated parts.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[n for token, n in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        parts = self.tokenizer.pre_tokenizer
        self.marks = MARKS if parts and len(parts.pre_tokenize_str("a.")) == 2 else ""
        self.known: dict[str, bytes] = {}

    def _learn(self, new: set[str]) -> None:
        """Remember new words; where the tokenizer parts letters from the marks after them, each is encoded by itself."""
        stems = {word: stem for word in new if (stem := word.rstrip(self.marks)) != word and stem.isalpha() and _stays_letter(stem[-1])}
        marks = {word[len(stem):] for word, stem in stems.items()}
        self._encode_new(new.difference(stems).union(stems.values(), marks).difference(self.known))
        self.known.update((word, self.known[stem] + self.known[word[len(stem):]]) for word, stem in stems.items())

    def _encode_new(self, new: set[str]) -> None:
        """Encode words one by one, but those of letters alone as one text, as each ends with one marked id."""
        letters = [word for word in new if word.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, dtype=self.dtype)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(letters):
            data, bounds = ids.tobytes(), [0, *(ends * self.dtype.itemsize).tolist()]
            self.known.update(zip(letters, map(data.__getitem__, map(slice, bounds, bounds[1:]))))
            new = new.difference(letters)
        for word, found in zip(new, self.tokenizer.encode_batch_fast(list(new), add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype=self.dtype).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes of ``dtype``."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(set(chain.from_iterable(split)).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this process, shared by the tasks that it runs one after the other."""
    return WordEncoder(definition)


def _schema(dtype: np.dtype, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length)), ("ends", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Packs documents' ids into one file of fixed-length sequences."""

    def __init__(self, folder: str, dtype: np.dtype, length: int = SEQUENCE_LENGTH):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.files.create_dir(root, recursive=True)
        self.path = f"{root}/{uuid.uuid4().hex}.arrow"
        self.schema, self.dtype, self.length = _schema(dtype, length), dtype, length
        self.out = self.files.open_output_stream(self.path)
        self.writer = ipc.new_file(self.out, self.schema)
        self.waiting: list[bytes] = []
        self.sizes: list[int] = []
        self.held = self.tokens = 0
        self.doc_ids: list[int | None] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.waiting.append(ids)
        n = len(ids) // self.dtype.itemsize
        self.sizes.append(n)
        self.held += n
        self.tokens += n
        if self.held >= self.length * BATCH_SEQUENCES:
            self._write(self.held // self.length)

    def _write(self, sequences: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), dtype=self.dtype)
        ends = np.zeros(len(ids), dtype=bool)
        stops = np.cumsum(self.sizes) - 1
        ends[stops[stops >= 0]] = True
        n = sequences * self.length
        padded = max(0, n - len(ids))
        columns = [np.pad(c[:n], (0, padded)) for c in (ids, np.ones(len(ids), dtype=bool), ends)]
        self.writer.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns], schema=self.schema))
        rest = ids[n:]
        # The open document's remaining ids still end where it ends.
        self.waiting, self.sizes, self.held = [rest.tobytes()], [], len(rest)
        later = stops[stops >= n] - n
        self.sizes = np.diff(np.concatenate(([-1], later))).tolist()

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.writer.close()
        self.out.close()
        with self.files.open_output_stream(self.path + ".docs") as out, ipc.new_file(out, pa.schema([("doc_id", pa.int64())])) as docs:
            docs.write_batch(pa.record_batch({"doc_id": pa.array(self.doc_ids, pa.int64())}))


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` into files below ``folder``; the manifest has a row per file.

    Manifest: folder, file, first_id, documents, tokens.  Null and empty texts
    give just the end id.  Rows without doc_id come first; rows that repeat a
    doc_id follow each other.  An empty table writes no file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = writer = None
        first = None
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_ENCODED):
                part = batch.slice(at, TEXTS_ENCODED)
                doc_ids = part.column("doc_id").to_pylist()
                if writer is None:
                    encoder = word_encoder(shared.value)
                    writer, first = SequenceWriter(folder, encoder.dtype), doc_ids[0]
                    end = np.array([end_id], dtype=encoder.dtype).tobytes()
                for doc_id, ids in zip(doc_ids, encoder.encode([text or "" for text in part.column("text").to_pylist()])):
                    writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            encoder.known.clear()  # The worker goes on to other tasks, which need the memory.
            yield pa.record_batch([pa.array([writer.path.rsplit("/", 1)[1]]), pa.array([first], pa.int64()), pa.array([len(writer.doc_ids)], pa.int64()), pa.array([writer.tokens], pa.int64())],
                                  names=["file", "first_id", "documents", "tokens"])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    return stored(ordered.mapInArrow(write, "file string, first_id long, documents long, tokens long"), "token-manifest").withColumn("folder", F.lit(folder))


def open_tokens(folder: str, file: str) -> tuple[ipc.RecordBatchFileReader, np.ndarray]:
    """The sequences of one file, memory-mapped where the folder is local, and its document ids."""
    files, root = fs.FileSystem.from_uri(folder)
    source = pa.memory_map(f"{root}/{file}") if isinstance(files, fs.LocalFileSystem) else files.open_input_file(f"{root}/{file}")
    with files.open_input_file(f"{root}/{file}.docs") as docs:
        return ipc.open_file(source), ipc.open_file(docs).read_all()["doc_id"].combine_chunks()


def read_documents(reader: ipc.RecordBatchFileReader) -> Iterator[np.ndarray]:
    """The ids of one document after the other, end id included."""
    open_parts: list[np.ndarray] = []
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        ids, mask, ends = (batch.column(c).values.to_numpy(zero_copy_only=c == "ids") for c in ("ids", "mask", "ends"))
        begin = 0
        for stop in (np.flatnonzero(ends) + 1).tolist():
            part = ids[begin:stop]
            yield np.concatenate([*open_parts, part]) if open_parts else part
            open_parts, begin = [], stop
        if mask[begin:].any():
            open_parts.append(ids[begin:][mask[begin:]])


def token_index(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the token files.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                reader, doc_ids = open_tokens(row.folder, row.file)
                found = [(len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for ids in read_documents(reader)]
                sizes = np.array([n for n, _ in found], dtype=np.int64)
                yield pd.DataFrame({"doc_id": doc_ids.to_pandas().astype("Int64"), "start": row.base + np.cumsum(sizes) - sizes, "n_tokens": sizes, "ids_crc32": [c for _, c in found]})

    files = manifest.count()
    based = manifest.withColumn("base", F.sum("tokens").over(Window.orderBy(F.col("first_id").asc_nulls_first())) - F.col("tokens"))
    return based.repartition(max(files, 1)).mapInPandas(scan, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to the session's shared folder and index them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    return token_index(write_token_files(docs, definition, new_folder(docs.sparkSession, "tokens")))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document of the corpus lies in the token files, with a checksum of its ids."""
    return tokenize(read(spark, folder, "documents"))
