"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  The functions work on
the UTF-8 buffer of an Arrow column with numpy, so no Python object is made
per word.  Long columns are handled in pieces of a quarter megabyte of whole
texts, which bounds memory whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STEP = np.uint64(0x9E3779B97F4A7C13)
_UNSTEP = np.uint64(pow(int(_STEP), -1, 1 << 64))

SPACES = b" \t\n\v\f\r"
#: Small letters for capital ones, and 0 for white space.
_FOLD = bytes(0 if c in SPACES else c + 32 if 65 <= c <= 90 else c for c in range(256))

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if len(_powers.get(name, ())) < n:
        table = np.full(max(n, PIECE_BYTES), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n > 4 * PIECE_BYTES:
            return table
        _powers[name] = table
    return _powers[name][:n]


_kept: dict[str, np.ndarray] = {}


def workspace(name: str, n: int, dtype: type = np.uint64) -> np.ndarray:
    """An array that the next call with the same name overwrites.

    Fresh large arrays cost more than the arithmetic on them, as the system
    has to supply their pages each time.
    """
    if len(_kept.get(name, ())) < n:
        array = np.empty(max(n, PIECE_BYTES + 1), dtype=dtype)
        if n > 4 * PIECE_BYTES:
            return array[:n]
        _kept[name] = array
    return _kept[name][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, in place."""
    spare = workspace("mix", len(h))
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, None):
        np.right_shift(h, np.uint64(33), out=spare)
        np.bitwise_xor(h, spare, out=h)
        if factor:
            np.multiply(h, np.uint64(factor), out=h)
    return h


@dataclass
class Words:
    """Word hashes of consecutive texts; text d owns words first[d] to first[d + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def of(self, d: int) -> np.ndarray:
        return self.hashes[self.first[d]:self.first[d + 1]]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the len + 1 offsets of its texts; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)), offsets


def pieces(column: pa.Array, fold_case: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bytes, offsets) for pieces of whole texts.

    With ``fold_case`` all letters become small, not only A-Z.  Nulls and
    letters are changed piece by piece, so that a large column isn't held twice.
    """
    if not len(column):
        return
    column = column.cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + PIECE_BYTES, side="right")) - 1)
        piece = column.slice(at, end - at)
        data, offsets = utf8(pc.utf8_lower(piece) if fold_case else piece)
        yield at, data[offsets[0]:offsets[-1]], offsets - offsets[0]
        at = end


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash every word of the texts that lie at ``offsets`` in ``data``."""
    n = len(data)
    if not n:
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    letters = np.frombuffer(data.tobytes().translate(_FOLD), dtype=np.uint8)
    word = letters != 0
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = word[edges]
    ends[edges - 1] = word[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    terms, sums = workspace("terms", n), workspace("sums", n + 1)
    np.multiply(letters, _power_table("up", _STEP, n), out=terms)
    sums[0] = 0
    np.cumsum(terms, out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * _power_table("down", _UNSTEP, n)[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text, in order.

    A text of fewer words is one shingle; one without words has none.
    """
    size = min(size, len(words))
    if not size:
        return words[:0]
    n = len(words) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        np.multiply(total, _STEP, out=total)
        np.add(total, words[k:k + n], out=total)
    return mix(total)
