"""Improved consistent weighted sampling of weighted sets.

One sample of a set picks the element that minimises ``ln a = ln c - r (t - b + 1)``
with ``t = floor(ln w / r + b)``, where r and c are Gamma(2, 1) and b is uniform,
all three fixed per element.  Two sets give the same (element, t) with the
probability of their weighted Jaccard similarity.  The random values come
from two tables that hash bits of the element choose, so that all tasks agree.
"""

from __future__ import annotations

import numpy as np

from flowsentry.llm.text_words import mix

_TABLE = 1 << 16
_BLOCK = 2048


class WeightedSampler:
    """Draws ``samples`` consistent samples of each weighted set."""

    def __init__(self, samples: int, seed: int = 5):
        draw = np.random.Generator(np.random.PCG64(seed))
        uniform = lambda: 1.0 - draw.random(_TABLE)
        self.r = (-np.log(uniform() * uniform())).astype(np.float32)
        self.b = draw.random(_TABLE).astype(np.float32)
        self.ln_c = np.log(-np.log(uniform() * uniform())).astype(np.float32)
        self.unit = self.r * (1 - self.b)  # r (t - b + 1) at weight 1, where t is 0
        self.keys = (draw.integers(0, 1 << 63, (samples, 1), dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
        self.samples = samples
        shape = (samples, _BLOCK)
        self._hash, self._part = np.empty(shape, np.uint64), np.empty(shape, np.uint64)
        self._value, self._less = np.empty(shape, np.float32), np.empty(shape, np.float32)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit value per sample for the set of distinct hashed ``elements``."""
        best = np.full(self.samples, np.inf, dtype=np.float32)
        picked = np.zeros(self.samples, dtype=np.uint64)
        order = np.argsort(weights == 1, kind="stable")  # the elements of other weights first
        elements, weights = elements[order], weights[order]
        other = int((weights != 1).sum())
        rows = np.arange(self.samples)
        for at in range(0, len(elements), _BLOCK):
            part = elements[at:at + _BLOCK]
            n, m = len(part), min(max(other - at, 0), _BLOCK)
            h, index = self._hash.reshape(-1)[:self.samples * n].reshape(self.samples, n), self._part.reshape(-1)[:self.samples * n].reshape(self.samples, n)
            value, less = self._value.reshape(-1)[:self.samples * n].reshape(self.samples, n), self._less.reshape(-1)[:self.samples * n].reshape(self.samples, n)
            np.multiply(part, self.keys, out=h)
            np.right_shift(h, np.uint64(48), out=index)
            np.take(self.ln_c, index.view(np.int64), out=value, mode="clip")
            np.right_shift(h, np.uint64(32), out=index)
            np.bitwise_and(index, np.uint64(_TABLE - 1), out=index)
            index = index.view(np.int64)
            np.take(self.unit, index, out=less, mode="clip")
            step = None
            if m:
                r, b = self.r[index[:, :m]], self.b[index[:, :m]]
                step = np.floor(np.log(weights[at:at + m]).astype(np.float32) / r + b)
                less[:, :m] = r * (step - b + 1)
            np.subtract(value, less, out=value)
            low = value.argmin(axis=1)
            found = value[rows, low]
            chosen = part[low]
            if m:
                chosen = chosen + np.where(low < m, step[rows, np.minimum(low, m - 1)], 0).astype(np.int64).view(np.uint64)
            better = found < best
            best[better], picked[better] = found[better], chosen[better]
        return mix(picked)
