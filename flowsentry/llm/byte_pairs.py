"""Ids of texts under a byte-level pair encoding, each distinct word encoded once.

The split pattern of such tokenizers starts a new part at every blank that
stands between two other characters.  A text's ids are therefore those of its
words, each with the blank before it, and words that were met before are looked
up.  Texts with runs of white space are encoded as a whole.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np

#: The split pattern of byte-level tokenizers that use their built-in expression.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker remembers the ids of so many words at most.
WORDS_KEPT = 1_000_000


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes are
    numbered from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairEncoder:
    """Encodes texts by the vocabulary of a ``tokenizers`` file with a byte-level model."""

    def __init__(self, definition: str):
        import tiktoken

        parsed = json.loads(definition)
        split = parsed["pre_tokenizer"]
        if parsed["normalizer"] or split["type"] != "ByteLevel" or not split["use_regex"] or split["add_prefix_space"]:
            raise ValueError("the tokenizer isn't a plain byte-level one")
        letters = byte_of_letter()
        added = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): n for token, n in parsed["model"]["vocab"].items() if token not in added}
        self.tokenizer = tiktoken.Encoding("byte pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.added = list(added)
        size = max([*ranks.values(), *added.values()]) + 1
        self.dtype = np.dtype(np.uint16 if size <= 1 << 16 else np.uint32)
        self.begins_word = np.zeros(size, dtype=bool)
        self.begins_word[[n for token, n in ranks.items() if token.startswith(b" ")]] = True
        self.known: dict[str, bytes | None] = {}

    def _learn(self, words: set[str]) -> None:
        """Remember new words; None marks those that need their neighbours."""
        plain = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        self.known.update(dict.fromkeys(words))
        if plain:
            ids = self.tokenizer.encode_to_numpy(" " + " ".join(plain), disallowed_special=())
            starts = np.flatnonzero(self.begins_word[ids])
            data, bounds = ids.astype(self.dtype).tobytes(), (np.append(starts, len(ids)) * self.dtype.itemsize).tolist()
            self.known.update(zip(plain, map(data.__getitem__, map(slice, bounds, bounds[1:]))))

    def _whole(self, text: str) -> bytes:
        return self.tokenizer.encode_to_numpy(text, allowed_special="all").astype(self.dtype).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them without special tokens around it."""
        split = [text.split(" ") for text in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        self._learn(set(chain.from_iterable(words[1:] for words in split)).difference(self.known))
        return [np.frombuffer(self._joined(text, words), dtype=self.dtype) for text, words in zip(texts, split)]

    def _joined(self, text: str, words: list[str]) -> bytes:
        first = words[0]
        if first and not first[-1].isspace() and not any(token in text for token in self.added):
            try:
                return self._whole(first) + b"".join(map(self.known.__getitem__, words[1:]))
            except TypeError:  # a word that needs its neighbours
                pass
        return self._whole(text)


@lru_cache(maxsize=1)
def byte_pair_encoder(definition: str) -> BytePairEncoder:
    """The encoder of this process, shared by the tasks that it runs one after the other."""
    return BytePairEncoder(definition)
