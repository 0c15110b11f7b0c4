"""Text quality by positive-unlabelled learning.

Trusted good documents are the positives; the corpus at large is unlabelled,
a mixture of good and bad.  A small network minimises the non-negative
unbiased risk: the risk of the unlabelled texts as negatives, less the share
that the positives among them explain, which is never let below zero.  The
share of good texts in the corpus (the class prior) is estimated first, from
the score at which the fewest unlabelled texts remain per positive.

Only features of a text itself enter a score.  The network is fitted on a
bounded sample of the feature rows; all documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.store import read, stored
from flowsentry.llm.text_words import hash_words, pieces

#: At most so many positive and so many unlabelled feature rows are used for fitting.
SAMPLE_ROWS = 20_000
KEEP_SCORE = 0.7

#: Byte classes of which a text's shares are features.
BYTE_CLASSES = {
    "small": bytes(range(97, 123)), "capital": bytes(range(65, 91)), "digit": b"0123456789", "beyond_ascii": bytes(range(128, 256)),
    "space": b" \t", "line": b"\n\r", "stop": b".", "comma": b",;:", "bar": b"|/\\", "mark": b"!?", "symbol": b"#$%&*+<=>@^_`{}~[]", "quote": b"\"'()-",
}
FEATURES = [*BYTE_CLASSES, "ln_words", "mean_word", "distinct_words", "commonest_word", "repeated_next", "repeated_shingles", "no_words"]
_CLASS_OF = np.full(256, len(BYTE_CLASSES), dtype=np.uint8)
for _k, _bytes in enumerate(BYTE_CLASSES.values()):
    _CLASS_OF[list(_bytes)] = _k
_TRANSLATE = _CLASS_OF.tobytes()


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    classes = np.frombuffer(data.tobytes().translate(_TRANSLATE), dtype=np.uint8)
    words = hash_words(data, offsets)
    out = np.zeros((len(words), len(FEATURES)), dtype=np.float32)
    n_classes = len(BYTE_CLASSES)
    for d in range(len(words)):
        own, size = words.of(d), offsets[d + 1] - offsets[d]
        if not len(own):
            out[d, -1] = 1
            continue
        out[d, :n_classes] = np.bincount(classes[offsets[d]:offsets[d + 1]], minlength=n_classes + 1)[:n_classes] / size
        ordered = np.sort(own)
        edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
        pairs = np.sort(own[1:] * np.uint64(3) + own[:-1])
        out[d, n_classes:-1] = (np.log(len(own)) / 10, size / len(own) / 10, (len(edges) - 1) / len(own), np.diff(edges).max() / len(own),
                                (own[1:] == own[:-1]).mean() if len(own) > 1 else 0, (pairs[1:] == pairs[:-1]).mean() if len(pairs) > 1 else 0)
    return out


def featurise(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, features) per document; rows whose crc32(doc_id) leaves 2 modulo 4 are held out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in pieces(batch.column("text")):
                rows = text_features(data, offsets)
                yield pa.record_batch([batch.column("doc_id").slice(at, len(rows)), pa.array(list(rows), pa.list_(pa.float32()))], names=["doc_id", "features"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, features array<float>")
            .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))))


@dataclass
class QualityModel:
    """A one-layer network over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    prior: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        x = np.clip((rows - self.mean) / self.scale, -6, 6)
        return np.tanh(x @ w1 + b1) @ w2 + b2[0]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows), -30, 30)))


def _train(positives: np.ndarray, unlabelled: np.ndarray, prior: float | None, seed: int, passes: int = 40) -> QualityModel:
    """Minimise the non-negative risk; without a prior, plainly tell positives from unlabelled rows."""
    draw = np.random.Generator(np.random.PCG64(seed))
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    hidden = 24
    layers = [draw.normal(0, 0.3, (len(mean), hidden)), np.zeros(hidden), draw.normal(0, 0.3, hidden), np.zeros(1)]
    model = QualityModel(mean, scale, layers, prior or 0.5)
    sides = [np.clip((rows - mean) / scale, -6, 6) for rows in (positives, unlabelled)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    step, size = 0, 512
    for _ in range(passes):
        orders = [draw.permutation(max(map(len, sides))) % len(side) for side in sides]
        for at in range(0, len(orders[0]), size):
            p, u = (side[order[at:at + size]] for side, order in zip(sides, orders))
            x = np.concatenate([p, u])
            h = np.tanh(x @ layers[0] + layers[1])
            z = h @ layers[2] + layers[3]
            zp, zu = z[:len(p)], z[len(p):]
            # Sigmoid loss: as a positive s(-z), as a negative s(z).
            slope_p, slope_u = (sigmoid(v) * (1 - sigmoid(v)) for v in (zp, zu))
            if prior is None:
                grad = np.concatenate([(sigmoid(zp) - 1) / len(p), sigmoid(zu) / len(u)])
            elif sigmoid(zu).mean() - prior * sigmoid(zp).mean() >= 0:
                grad = np.concatenate([-2 * prior * slope_p / len(p), slope_u / len(u)])
            else:  # the negatives' risk fell below zero: undo the overfitting
                grad = np.concatenate([prior * slope_p / len(p), -slope_u / len(u)])
            back = np.outer(grad, layers[2]) * (1 - h * h)
            grads = [x.T @ back, back.sum(0), h.T @ grad, np.array([grad.sum()])]
            step += 1
            for w, g, m, v in zip(layers, grads, first, second):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Share of positives among the unlabelled: the smallest ratio of upper tails, with a margin for chance."""
    at = np.quantile(positive_scores, np.linspace(0, 0.95, 100))
    tails = [1 - np.searchsorted(np.sort(s), at, side="left") / len(s) for s in (positive_scores, unlabelled_scores)]
    margin = np.sqrt(1 / len(positive_scores)) + np.sqrt(1 / len(unlabelled_scores))
    best = np.argmin((tails[1] + margin) / np.maximum(tails[0], 1e-9))
    return float(np.clip(tails[1][best] / max(tails[0][best], 1e-9), 0.05, 0.98))


def fit_quality(positives: np.ndarray, unlabelled: np.ndarray, seed: int = 2) -> QualityModel | None:
    """Fit on trusted positive and unlabelled feature rows; None if either is missing."""
    if not len(positives) or not len(unlabelled):
        return None
    half = lambda rows, k: rows[k::2] if len(rows) > 1 else rows
    rough = _train(half(positives, 0), half(unlabelled, 0), None, seed, passes=15)
    prior = estimate_prior(rough.margins(half(positives, 1)), rough.margins(half(unlabelled, 1)))
    return _train(positives, unlabelled, prior, seed)


def _sample(rows: DataFrame, size: int) -> np.ndarray:
    """Features of ``size`` rows, those whose hashed doc_id is smallest.

    Only rows below a threshold that leaves about twice as many are sorted, so
    what tasks send doesn't grow with the table.
    """
    share = min(1.0, (2 * size + 1000) / max(rows.count(), 1))
    order = F.xxhash64("doc_id", F.lit(7))
    few = rows.where(order <= int(share * (2 ** 64 - 2 ** 12)) - 2 ** 63).orderBy(order, "doc_id").limit(size).select("features").toPandas()["features"]
    return np.stack(few.to_list()).astype(float) if len(few) else np.empty((0, len(FEATURES)))


def learn_quality(rows: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit the model on featurised ``rows``, of which ``labels`` (doc_id, quality) names the trusted positives."""
    known = rows.where("not held_out and doc_id is not null")
    trusted = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    return fit_quality(_sample(known.join(trusted, "doc_id", "left_semi"), sample_rows), _sample(known, sample_rows))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``labels`` (doc_id, quality) names the trusted positives, of which only
    those outside the held-out quarter are read.  Null and empty texts get the
    score that the model gives a text without words.  If there is nothing to
    learn from, every score is 0.5.  Rows without doc_id are scored as well.
    """
    rows = stored(featurise(docs), "text-features")
    model = docs.sparkSession.sparkContext.broadcast(learn_quality(rows, labels, sample_rows))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        if model.value is None:
            return pd.Series(np.full(len(features), 0.5))
        return pd.Series(model.value.scores(np.stack(features.to_list()).astype(float)))

    return rows.select("doc_id", "held_out", score("features").alias("score")).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the model rejects.

    Every row is judged by its own text, whether it has a doc_id, shares one or
    repeats another row.  Null and empty texts are judged as texts without
    words.  If there is nothing to learn from, all rows stay.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_quality(stored(featurise(docs), "text-features"), labels))
    if model.value is None:
        return docs

    @F.arrow_udf("boolean")
    def good(text: pa.Array) -> pa.Array:
        found = [model.value.scores(text_features(data, offsets).astype(np.float32).astype(float)) for _, data, offsets in pieces(text)]
        return pa.array(np.concatenate(found) >= KEEP_SCORE if found else [], pa.bool_())

    return docs.where(good(F.col("text").cast("string")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the trusted labels."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
