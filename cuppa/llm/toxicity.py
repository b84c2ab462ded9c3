"""Toxic passages by maximum-scoring segments over token log-odds.

Every token has a score: the log-odds of finding it in a toxic rather than an
ordinary document, shrunk by a Dirichlet prior that follows the token's overall
frequency. Tokens without significant evidence pull a passage down a little. A
linear-time scan finds all maximal segments of the token scores. How surprising a
segment is follows from the extreme-value law of such segments in ordinary text
(expected number = K * tokens * exp(-lambda * score)), and a document adds up
the surprise of its passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuppa.llm.labelled import fold_of, labelled_sample, logistic_fit, probability
from cuppa.llm.shared import staged, text_steps
from cuppa.llm.text import NOT_ALPHANUMERIC, Words

#: A token is looked up as a whole and by its first bytes, which inflected and compound forms share.
_PREFIXES = (4, 5, 6, 7, 8)
#: What a token without evidence takes from a passage: about a dozen of them end it.
_DROP = 0.3
#: A token counts if its log-odds are above this with 95 % confidence.
_EVIDENCE = 1.0


def token_forms(words: Words) -> np.ndarray:
    """Hashes of each token and of its prefixes, one row per token; too short ones repeat the whole token."""
    forms = [words.hashes]
    for n in _PREFIXES:
        part = words.spans(words.starts, np.minimum(words.starts + n, words.ends)) + np.uint64(n)
        forms.append(np.where(words.ends - words.starts > n, part, words.hashes))
    return np.stack(forms, axis=1)


def log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int,
             prior: float = 100.0) -> np.ndarray:
    """Lower 95 % bounds of the log-odds of tokens seen in so many toxic and clean documents.

    The prior is worth ``prior`` documents in which every token has its overall
    frequency, so rare tokens stay near zero.
    """
    expected = prior * (toxic + clean) / (n_toxic + n_clean)
    a, b = toxic + expected, clean + expected
    ratio = np.log(a / (n_toxic + prior - a + 1)) - np.log(b / (n_clean + prior - b + 1))
    return ratio - 1.645 * np.sqrt(1 / a + 1 / b)


def maximal_segments(at: np.ndarray, scores: np.ndarray, drop: float = _DROP) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a token sequence, as (first token, last token, score).

    ``at`` holds the ascending positions of tokens with positive ``scores``; every
    other token scores minus ``drop``. Each segment remembers the last one that
    began at a lower running total, so the scan takes time in proportion to ``at``.
    """
    first: list[int] = []
    last: list[int] = []
    left: list[float] = []
    right: list[float] = []
    link: list[int] = []
    total, previous = 0.0, -1
    for position, score in zip(at.tolist(), scores.tolist()):
        total -= drop * (position - previous - 1)
        begin, low = position, total
        total += score
        previous = position
        while True:
            j = len(first) - 1
            while j >= 0 and left[j] >= low:
                j = link[j]
            if j < 0 or right[j] >= total:
                break
            begin, low = first[j], left[j]
            for column in (first, last, left, right, link):
                del column[j:]
        first.append(begin)
        last.append(position)
        left.append(low)
        right.append(total)
        link.append(j)
    return [(a, b, r - lo) for a, b, lo, r in zip(first, last, left, right)]


@dataclass
class ToxicityModel:
    """Scores of significant token forms, the extreme-value law of clean text, and the final logistic curve."""

    forms: np.ndarray
    weights: np.ndarray
    decay: float = 1.0  # lambda
    start_rate: float = 1.0  # K
    slope: float = 0.0
    intercept: float = 0.0

    def __post_init__(self) -> None:
        self._maybe = np.zeros(1 << 20, bool)  # spares most tokens the search
        self._maybe[(self.forms >> np.uint64(44)).astype(np.int64)] = True

    def token_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the tokens with evidence; the strongest form of a token counts."""
        forms = token_forms(words)
        row, column = np.nonzero(self._maybe[(forms >> np.uint64(44)).astype(np.int64)])
        found = forms[row, column]
        at = np.minimum(np.searchsorted(self.forms, found), max(0, self.forms.size - 1))
        hit = self.forms[at] == found if self.forms.size else np.zeros(0, bool)
        best = np.zeros(words.starts.size)
        np.maximum.at(best, row[hit], self.weights[at[hit]])
        positions = np.flatnonzero(best)
        return positions, best[positions]

    def surprise(self, scores: np.ndarray, tokens: int) -> np.ndarray:
        """How unlikely segments of these scores are in a clean text of so many tokens, as natural logarithms."""
        return self.decay * scores - np.log(max(self.start_rate * tokens, 1e-12))

    def segments(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, list[str]]]:
        """For each text, its number of tokens and the scores and texts of its maximal segments."""
        words = Words(column, NOT_ALPHANUMERIC)
        positions, scores = self.token_scores(words)
        bounds = np.searchsorted(words.text, np.arange(len(column) + 1))
        cuts = np.searchsorted(positions, bounds)
        for i in range(len(column)):
            found = maximal_segments(positions[cuts[i]:cuts[i + 1]], scores[cuts[i]:cuts[i + 1]])
            spans = [words.data[words.starts[a]:words.ends[b]].tobytes().decode("utf-8", "replace") for a, b, _ in found]
            yield int(bounds[i + 1] - bounds[i]), np.array([s for _, _, s in found], np.float64), spans

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        return probability(evidence, self.slope, self.intercept)


def evidence_of(surprise: np.ndarray) -> float:
    """The summed surprise, on a log scale, of passages rarer than one in a clean text of this length."""
    return float(np.log1p(np.maximum(surprise, 0).sum()))


def calibrate(model: ToxicityModel, lengths: np.ndarray, segments: list[np.ndarray], y: np.ndarray) -> ToxicityModel:
    """Fit the extreme-value law on clean texts and the logistic curve on all.

    Each text comes as its number of tokens and the scores of its segments; the
    texts are others than those that the token scores were learned from.
    """
    clean = y == 0
    ordinary = np.concatenate([np.zeros(0), *(s for s, c in zip(segments, clean) if c)])
    steps = np.append(ordinary, model.weights.mean() if model.weights.size else 1.0)
    rate = (ordinary.size + 0.5) / (lengths[clean].sum() + 1)
    low, high = 1e-6, 50.0
    for _ in range(60):  # the decay solves: mean of exp(decay * score of a token) = 1
        middle = (low + high) / 2
        gain = rate * np.exp(np.minimum(middle * steps, 600)).mean() + (1 - rate) * np.exp(-middle * _DROP)
        low, high = (middle, high) if gain < 1 else (low, middle)
    fitted = ToxicityModel(model.forms, model.weights, low, rate * float(np.exp(low * steps.min())))
    evidence = np.array([evidence_of(fitted.surprise(s, int(n))) for s, n in zip(segments, lengths)])
    fitted.slope, fitted.intercept = logistic_fit(evidence, y)
    return fitted


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 5, held_out: int = 0,
          max_rows: int = 20_000) -> ToxicityModel:
    """Learn token scores from three quarters of a bounded labelled sample and calibrate on the rest."""
    sample = staged(labelled_sample(docs, labels, label, folds, held_out, max_rows), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            words = Words(batch["text"], NOT_ALPHANUMERIC)
            forms = token_forms(words)
            y = batch["y"].to_numpy()
            for i, (a, b) in enumerate(zip(*(np.searchsorted(words.text, np.arange(len(y)) + k) for k in (0, 1)))):
                found = np.unique(forms[a:b]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(found.size, y[i], np.int32))],
                                                 ["form", "y"])

    sizes = {row["y"]: row["count"] for row in sample.where("NOT calibration").groupBy("y").count().collect()}
    counts = sample.where("NOT calibration").select("text", "y").mapInArrow(count, "form long, y int").groupBy("form").agg(
        F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean"))
    table = counts.where("toxic >= 3 AND toxic * {} > clean * {}".format(sizes.get(0, 0), sizes.get(1, 0))).toArrow()
    toxic, clean = (table[c].to_numpy().astype(float) for c in ("toxic", "clean"))
    weights = log_odds(toxic, clean, sizes.get(1, 0), sizes.get(0, 0))
    keep = weights > _EVIDENCE
    forms = table["form"].to_numpy().view(np.uint64)[keep]
    order = np.argsort(forms)
    model = ToxicityModel(forms[order], weights[keep][order])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            lengths, scores, _ = zip(*model.segments(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["y"], pa.array(lengths, pa.int64()), pa.array(scores, pa.list_(pa.float64()))],
                ["y", "tokens", "scores"])

    rest = sample.where("calibration").select("text", "y").mapInArrow(
        measure, "y int, tokens long, scores array<double>").toArrow()
    y = rest["y"].to_numpy()
    if not 0 < y.sum() < y.size:  # nothing to learn from: the smoothed share of toxic documents
        share = (y.sum() + 1) / (y.size + 2)
        model.intercept = float(np.log(share / (1 - share)))
        return model
    return calibrate(model, rest["tokens"].to_numpy(), [np.array(s) for s in rest["scores"].to_pylist()], y)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, folds: int = 5, held_out: int = 0,
                    max_rows: int = 20_000) -> DataFrame:
    """Score every document for toxicity and list its toxic passages.

    Takes ``doc_id`` and ``text`` and returns one row per document: ``doc_id``,
    ``held_out``, ``score``, ``predicted`` (1 from ``threshold`` on) and
    ``passages``, each with its ``text`` and ``surprise``. Null texts count as
    empty, and texts without evidence get the lowest score. An empty table gives
    an empty result.
    """
    model = train(docs, labels, "toxic", folds, held_out, max_rows)
    kind = pa.list_(pa.struct([("text", pa.string()), ("surprise", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            found = [(model.surprise(scores, n), spans) for n, scores, spans in model.segments(batch["text"])]
            scores = model.scores(np.array([evidence_of(surprise) for surprise, _ in found]))
            spans = [[{"text": t, "surprise": s} for t, s in zip(texts, surprise.tolist()) if s > 0]
                     for surprise, texts in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), pa.array(spans, kind)],
                                             ["doc_id", "score", "passages"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, passages array<struct<text string, surprise double>>")
    return scored.select("doc_id", (fold_of(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")
