"""Packed sequences against the tokenizer and against all sums of the lengths at hand."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowsentry.llm.byte_pairs import BytePairEncoder
from flowsentry.llm.packing import best_fill, pack_documents


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_equal_the_tokenizer(definition):
    draw = random.Random(1)
    parts = ["a", "be", "'s", "'", " ", "  ", "\n", "\t", "\x1c", "é", "23", "!", "...", "<|endoftext|>", "don't", "\r\n", "日本", "😀", "\x85", "　"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(3000)] + [" ".join(draw.choices(parts, k=9)) for _ in range(1000)]
    plain = Tokenizer.from_str(definition)
    for text, ids in zip(texts, BytePairEncoder(definition).encode(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_best_fill_against_all_choices():
    draw = random.Random(2)
    for _ in range(200):
        lengths = [draw.randint(1, 30) for _ in range(draw.randint(0, 9))]
        room = draw.randint(1, 64)
        counts = [lengths.count(n) for n in range(64)]
        total, used = best_fill(counts, room)
        assert total == max(s for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k) if (s := sum(c)) <= room)
        assert total == sum(n * k for n, k in used.items()) and all(k <= counts[n] for n, k in used.items())


@pytest.mark.parametrize("capacity", [64, 1024])
def test_every_id_lies_in_one_gapless_sequence(spark, definition, capacity):
    draw = random.Random(3)
    texts = [(i, " ".join(draw.choices(["one", "two", "three,", "Überfluss", "42"], k=draw.choice([1, 7, 40, 40, 40, 900])))) for i in range(300)]
    texts += [(1000, None), (1001, ""), (7, "again"), (None, "unnamed"), (1002, "word " * 9000)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, start int, ids string").repartition(3)
    plain, pieces, filled = Tokenizer.from_str(definition), {}, {}
    for r in sorted(pack_documents(docs, definition, capacity).collect(), key=lambda r: (r.sequence_id, r.offset)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
        pieces.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, ids))
    for doc_id, text in texts:
        want = plain.encode(text or "", add_special_tokens=False).ids + [0]
        found = sorted(pieces[doc_id, len(want)])
        assert [start for start, _ in found] == list(itertools.accumulate([0, *(len(ids) for _, ids in found)]))[:-1]
        assert [n for _, ids in found for n in ids] == want
    short = [n for n in filled.values() if n != capacity]
    assert all(n < capacity and n & n - 1 == 0 for n in short) and len(short) <= 3 * capacity.bit_length()
    assert pack_documents(docs.limit(0), definition).count() == 0
