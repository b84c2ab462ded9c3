"""Classifiers and the language model: held-out accuracy and exact counts on made-up documents."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from cuppa.llm import language_model, quality, toxicity
from tests.llm.rows import documents, empty, sentence

LABELS = "doc_id long, quality int, toxic int"


def _labelled(spark):
    """Made-up documents: low quality shouts or repeats, and toxic ones hold made-up insults."""
    rng, docs, labels = random.Random(4), [], []
    for i in range(900):
        text, low, toxic = sentence(rng, rng.randint(20, 120)) + ".", i % 5 == 0, i % 6 == 0
        if low:
            text = text.upper().replace(" ", "!! ") if i % 2 else " ".join(w + " " + w + " " + w for w in text.split())
        if toxic:
            words = text.split()
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["grumbo", "zwackel", "zwackelig"]))
            text = " ".join(words)
        docs.append((i, text))
        labels.append((i, int(not low), int(toxic)))
    docs += [(1000, None), (1001, ""), (1002, " "), (1003, sentence(rng, 30_000))]
    labels += [(1000, None, None), (5000, 1, 0)]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, LABELS), labels


def _check(scored, labels, column, folds, held_out, threshold):
    rows = {r.doc_id: r for r in scored.collect()}
    assert len(rows) == 904
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= threshold) for r in rows.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % folds == held_out) for i, r in rows.items())
    held = [(rows[x[0]].predicted, x[column]) for x in labels[:900] if rows[x[0]].held_out]
    assert np.mean([p == y for p, y in held]) > 0.95


def test_quality_on_held_out_documents(spark):
    docs, labels, known = _labelled(spark)
    _check(quality.quality_scores(docs, labels), known, 1, 4, 2, 0.7)
    assert quality.accepted(docs, labels).columns == docs.columns


def test_toxicity_on_held_out_documents(spark):
    docs, labels, known = _labelled(spark)
    scored = toxicity.toxicity_scores(docs, labels)
    _check(scored, known, 2, 5, 0, 0.5)
    assert any("zwackel" in p.text for r in scored.where("predicted = 1").limit(20).collect() for p in r.passages)


def test_models_without_documents_or_labels(spark):
    none = spark.createDataFrame([], LABELS)
    for score in (quality.quality_scores, toxicity.toxicity_scores):
        assert score(empty(spark), none).count() == 0
        assert all(0 <= r.score <= 1 for r in score(documents(spark), none).collect())


def test_maximal_segments_equal_their_definition():
    """Split at the best segment again and again, as the definition of maximal segments goes."""
    def split(scores, start=0):
        best, at = 0, None
        for i in range(len(scores)):
            for j in range(i, len(scores)):
                total = sum(scores[i:j + 1])
                if total > best:
                    best, at = total, (i, j)
        if at is None:
            return []
        i, j = at
        return split(scores[:i], start) + [(start + i, start + j, best)] + split(scores[j + 1:], start + j + 1)

    rng = random.Random(2)
    for _ in range(60):
        scores = [-4.0 if rng.random() < 0.6 else rng.uniform(1, 9) for _ in range(16)]
        at = np.array([i for i, s in enumerate(scores) if s > 0], np.int64)
        found = toxicity.maximal_segments(at, np.array([scores[i] for i in at], float), 4)
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in split(scores)]
        assert np.allclose([s for *_, s in found], [s for *_, s in split(scores)])


def _pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_language_model_counts_every_token(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_TELLING_WORDS", 10)
    docs = documents(spark).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "de").otherwise("en"))
    scores = []
    words = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({i: i + 32 for i in range(65, 91)})), ""]
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = collections.Counter(w for i, t in texts.items() if not held[i] for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for kept in (300_000, 1):  # with all words in every task, and with most looked up by a join
        got = {r.doc_id: r for r in language_model.likelihoods(docs, _pieces(), frequent_words=kept).collect()}
        assert len(got) == len(texts)
        scores.append([got[i].score for i in sorted(got)])
        for i, tokens in texts.items():
            base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
            r = got[i]
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
                held[i], len(tokens), sum(counts[w] > 0 for w in tokens), total)
            assert math.isclose(r.base_score, base, rel_tol=1e-9)
            assert math.isfinite(r.score) and r.score < 0
    assert np.allclose(*scores, rtol=1e-9)  # how many words are kept changes no score
    assert language_model.likelihoods(empty(spark), _pieces()).count() == 0


def test_lattice_adds_up_all_segmentations():
    lattice = language_model.PieceLattice(_pieces())
    weights = np.log(np.random.default_rng(1).dirichlet(np.ones(lattice.size))).tolist()
    pieces = {lattice._model.id_to_piece(i): w for i, w in enumerate(weights) if i > 2 and not lattice._model.is_byte(i)}

    def total(rest):
        return 1.0 if not rest else sum(math.exp(pieces[rest[:n]]) * total(rest[n:])
                                        for n in range(1, len(rest) + 1) if rest[:n] in pieces)

    for word in ("the", "nation", "schön"):
        assert math.isclose(lattice.log_probability(word, weights), math.log(total("▁" + word)), rel_tol=1e-9)
    assert math.isfinite(lattice.log_probability("\U0001F9FF" * 2000, weights))
