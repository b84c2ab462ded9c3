"""Quality classifier: a support vector machine on naive Bayes features.

A document is the set of n-grams that occur in it: pairs of neighbouring
characters, and runs of one to three words of which only the look counts
(capitals, digits, last character, same as the word before). Such n-grams tell
prose from lists, shouting, repetition and symbol clutter in any language. Each
indicator is scaled by its log-count ratio between the classes, and a linear
hinge-loss model is fitted to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuppa.llm.labelled import fold_of, labelled_sample, logistic_fit, probability
from cuppa.llm.shared import text_steps
from cuppa.llm.text import Words

_PAIRS = 1 << 16
_SHAPES = 1 << 16
FEATURES = _PAIRS + _SHAPES

#: Value of the constant input. A large one lets the bias follow the class shares, which decide on very short texts.
_BIAS = 10.0

_LOOK = np.zeros(256, np.uint32)  # other ASCII characters look like themselves
_LOOK[:128] = np.arange(128)
_LOOK[128:] = 1
for _first, _last, _code in (("a", "z", 2), ("A", "Z", 3), ("0", "9", 4)):
    _LOOK[ord(_first):ord(_last) + 1] = _code


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the ascending numbers of the n-grams that occur in it."""
    words = Words(column)
    pairs = words.data[:-1].astype(np.uint32) << 8 | words.data[1:]
    same = np.zeros(words.starts.size, np.uint32)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    second = np.minimum(words.starts + 1, words.ends - 1)
    look = _LOOK[words.data[words.starts]] | _LOOK[words.data[second]] << 7
    look = (look | _LOOK[words.data[words.ends - 1]] << 14 | same << 21) + 1
    runs, grams = np.zeros(look.size, np.uint32), []
    for n in range(3):  # runs of one to three words that end at each word
        runs[n:] = (runs[n:] if n == 0 else previous[:-1]) * np.uint32(0x01000193) + look[n:]
        grams.append(_PAIRS + ((runs * np.uint32(0x9E3779B1)) >> np.uint32(16)))
        previous = runs[n:].copy()
    seen = np.zeros(FEATURES, bool)
    first_words = np.searchsorted(words.text, np.arange(len(column) + 1))
    for i, (start, end) in enumerate(zip(words.text_starts, words.text_starts[1:])):
        seen[pairs[start:max(start, end - 2)]] = True
        for n, gram in enumerate(grams):
            seen[gram[first_words[i] + n:first_words[i + 1]]] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found


@dataclass
class QualityModel:
    """Weight per n-gram, bias, and the logistic curve from margins to probabilities."""

    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def margins(self, column: pa.Array) -> np.ndarray:
        return np.array([self.weights[found].sum() + self.bias for found in features(column)], np.float64)

    def scores(self, column: pa.Array) -> np.ndarray:
        return probability(self.margins(column), self.slope, self.intercept)


def log_count_ratios(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """log of how much likelier an n-gram occurs in a document of class 1 than of class 0, smoothed by one."""
    counts = [np.bincount(np.concatenate([r for r, label in zip(rows, y) if label == c]), minlength=FEATURES) + 1.0
              for c in (0, 1)]
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def dual_coordinate_descent(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, cost: float = 0.1,
                            passes: int = 20, seed: int = 1) -> tuple[np.ndarray, float]:
    """Fit w and b of the hinge-loss model over indicators times ``scale``; each step solves one dual variable."""
    sign = np.where(y == 1, 1.0, -1.0)
    values = [scale[r] for r in rows]
    norms = np.array([v @ v + _BIAS**2 for v in values])
    alpha, w, b = np.zeros(len(rows)), np.zeros(scale.size), 0.0
    order = np.random.Generator(np.random.PCG64(seed))
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (w[rows[i]] @ values[i] + b) - 1.0
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            step = (new - alpha[i]) * sign[i]
            if step:
                w[rows[i]] += step * values[i]
                b += step * _BIAS**2
                alpha[i] = new
                largest = max(largest, abs(step) * norms[i])
        if largest < 1e-2:
            break
    return w * scale, b


def fit(rows: list[np.ndarray], y: np.ndarray) -> QualityModel:
    """Fit on documents given as n-gram numbers.

    A fifth of them is kept back to fit the logistic curve. With one class only
    (or no rows), every score is the smoothed share of label 1.
    """
    if not 0 < y.sum() < y.size:
        share = (y.sum() + 1) / (y.size + 2)
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    test = np.arange(y.size) % 5 == 0
    if len(set(y[~test])) < 2 or len(set(y[test])) < 2:
        test = np.zeros(y.size, bool)
    used = [r for r, held in zip(rows, test) if not held]
    w, b = dual_coordinate_descent(used, y[~test], log_count_ratios(used, y[~test]))
    margins = np.array([w[r].sum() + b for r in rows])
    curve = test if test.any() else ~test
    return QualityModel(w, b, *logistic_fit(margins[curve], y[curve]))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 4, held_out: int = 2,
          max_rows: int = 12_000) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            found = pa.array([f.astype(np.int32).tobytes() for f in features(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["y"], found], ["y", "found"])

    sample = labelled_sample(docs, labels, label, folds, held_out, max_rows)
    table = sample.select("text", "y").mapInArrow(extract, "y int, found binary").toArrow()
    rows = sorted(zip(table["found"].to_pylist(), table["y"].to_pylist()))  # the same order in every run
    return fit([np.frombuffer(f, np.int32) for f, _ in rows], np.array([y for _, y in rows], np.int64))


def accepted(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, folds: int = 4, held_out: int = 2,
             max_rows: int = 12_000) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns, in one pass over the texts."""
    model = train(docs, labels, "quality", folds, held_out, max_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            yield batch.filter(pa.array(model.scores(batch["text"]) >= threshold))

    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(keep, docs.schema)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, folds: int = 4, held_out: int = 2,
                   max_rows: int = 12_000) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` to every document, from its whole text alone.

    Takes ``doc_id`` and ``text`` and returns ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from ``threshold`` on), one row per document.
    Null texts count as empty; an empty text has no n-grams and gets the score
    of the bias. An empty table gives an empty result.
    """
    model = train(docs, labels, "quality", folds, held_out, max_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(batch["text"]))],
                                             ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")
    return scored.select("doc_id", (fold_of(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
