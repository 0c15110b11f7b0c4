"""The prefix trie against nodes enumerated one by one, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from flowsentry.llm.conversation_trie import conversation_turns, prefix_trie, with_shared_beginnings

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = {}, {}
    for c, turns in sorted(conversations.items()):
        ends.setdefault(tuple(turns), []).append(str(c))
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        under = [m for m in members if m[:len(node)] == node]
        childless = [m for m in under if not any(len(x) == len(m) + 1 and x[:len(m)] == m for x in under)]
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(m) == len(node) + 1 for m in under), len(childless),
                    sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in under if m), hashlib.sha256(",".join(ends.get(node, [])).encode()).hexdigest()))
    return sorted(out, key=str)


def rebuilt(conversations):
    out = {}
    for c, turns in conversations.items():
        h = zlib.crc32(str(c).encode()) % 9
        out[c] = conversations.get(c - c % 5, [])[:h] + turns[h:]
    return out


@pytest.mark.parametrize("seed", range(3))
def test_trie(spark, seed):
    draw = random.Random(seed)
    says = [("user", "hi"), ("user", "how is it?"), ("assistant", "grüß dich"), ("assistant", ""), ("", "well"), ("userh", "i")]
    conversations = {c: draw.choices(says, weights=[9, 2, 2, 1, 1, 1], k=draw.choice([1, 2, 3, 5, 8, 12])) for c in draw.sample(range(20_000), 120)}
    copied = draw.sample(sorted(conversations), 60)
    for c in copied:
        conversations[c] = conversations[copied[0]]
    rows = [(c, None if t == 0 else t, role or None, text or None, "x", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = conversation_turns(spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", 1)], "conv_id long, turn int, role string, text string, key string, depth int").repartition(4))
    for table, want in ((turns, conversations), (with_shared_beginnings(turns), rebuilt(conversations))):
        found = prefix_trie(table)
        assert found.columns == COLUMNS
        assert sorted(map(tuple, found.collect()), key=str) == plain_trie(want)


def test_few_conversations(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefix_trie(conversation_turns(spark.createDataFrame([], schema))).count() == 0
    one = prefix_trie(with_shared_beginnings(conversation_turns(spark.createDataFrame([(1, 0, "user", "gone")], schema))))
    assert [tuple(r) for r in one.collect()] == plain_trie(rebuilt({1: [("user", "gone")]}))


def test_repeated_turns_stay(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")]
    found = prefix_trie(conversation_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in found.collect()) == [(0, 2, 1), (1, 2, 1), (2, 1, 0)]
