"""Log-likelihood of documents under a unigram model over words and subwords.

A text is a sequence of tokens: its words and one end. The model has an
existing vocabulary of subword pieces and, for each language, weights learned
from the training documents. A token is either a known word or spelled with
pieces. Its probability is the sum over all ways to get it: the word as a whole,
and every segmentation into pieces, added up by a forward recursion in log space
over the lattice of pieces.

Word counts are learned from all training documents. The most frequent words are
kept in every task; the others are looked up by a join, so the vocabulary may
grow with the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuppa.llm.labelled import fold_of
from cuppa.llm.shared import staged, text_steps

_END = b""
_NEVER = -1e300
#: What each word's count gives up for words never seen, as in absolute discounting.
_DISCOUNT = 0.75
#: Share of a language's unseen words that are spelled; other languages know the rest.
_SPELLED = 0.7
#: Languages with weights of their own; documents of all others share one set.
_LANGUAGES = 8
#: A text's language is told by about this many of the most frequent words, however many are kept in every task.
_TELLING_WORDS = 100_000


def words_of_text(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class PieceLattice:
    """All segmentations of a word into pieces of an existing vocabulary."""

    def __init__(self, model_file: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._matches = ahocorasick.Automaton()
        self.size, self._bytes, self._chars = self._model.get_piece_size(), {}, set()
        for i in range(self.size):
            piece = self._model.id_to_piece(i)
            if self._model.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
            elif not self._model.is_control(i) and not self._model.is_unknown(i):
                self._matches.add_word(piece, (len(piece), i))
                if len(piece) == 1:
                    self._chars.add(piece)
        self._matches.make_automaton()

    def count(self, words: list[str]) -> np.ndarray:
        """How often each piece occurs in the vocabulary's own segmentation of the words."""
        ids = [np.array(i, np.int64) for i in self._model.encode(words, out_type=int, num_threads=1)]
        return np.bincount(np.concatenate([np.zeros(0, np.int64), *ids]), minlength=self.size)

    def log_probability(self, word: str, weights: list[float]) -> float:
        """Natural logarithm of the summed probability of all segmentations of ``word``."""
        marked = "\u2581" + word
        arcs = self._matches.iter(marked)
        if not self._chars.issuperset(marked):  # characters outside the vocabulary are spelled byte by byte
            odd = {c: len(weights) + i for i, c in enumerate(set(marked) - self._chars)}
            weights = weights + [sum(weights[self._bytes[b]] for b in c.encode("utf-8", "replace")) for c in odd]
            arcs = sorted([*arcs, *((i, (1, odd[c])) for i, c in enumerate(marked) if c in odd)])
        total = [_NEVER] * (len(marked) + 1)
        total[0] = 0.0
        for last, (length, piece) in arcs:
            value = total[last + 1 - length] + weights[piece]
            known = total[last + 1]
            if value > known:
                value, known = known, value
            total[last + 1] = known + math.log1p(math.exp(value - known)) if known - value < 40 else known
        return total[-1]


@dataclass
class UnigramModel:
    """Totals, piece weights and frequent words; ``table`` has the counts of every training word."""

    vocabulary_file: str
    languages: list[str]
    table: DataFrame = field(repr=False)
    tokens: int  # all training tokens
    distinct: int
    by_language: np.ndarray  # training tokens and distinct ones of each language
    documents: np.ndarray  # training documents of each language
    piece_weights: np.ndarray
    telling_count: float  # words at least this frequent tell a text's language
    frequent: pa.Table | None = None

    def for_tasks(self) -> UnigramModel:
        """The model without its table, which only the driver can use."""
        return replace(self, table=None)


def _language(docs: DataFrame, languages: list[str]) -> Column:
    """The number of a document's language; the last one stands for all others."""
    if "lang" not in docs.columns:
        return F.lit(len(languages))
    number = F.lit(len(languages))
    for i, name in enumerate(languages):
        number = F.when(F.col("lang") == name, i).otherwise(number)
    return number


def word_counts(docs: DataFrame, languages: list[str], flush: int = 400_000) -> DataFrame:
    """``word`` (bytes), ``count`` and ``own`` (count in each language) of all tokens; the end is the empty word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [Counter() for _ in range(len(languages) + 1)]

        def rows() -> pa.RecordBatch:
            sizes = [len(c) for c in counters]
            batch = pa.RecordBatch.from_arrays(
                [pa.array([w for c in counters for w in c], pa.binary()),
                 pa.array(np.repeat(np.arange(len(counters)), sizes), pa.int32()),
                 pa.array([n for c in counters for n in c.values()], pa.int64())], ["word", "language", "n"])
            for counter in counters:
                counter.clear()
            return batch

        for batch in text_steps(batches):
            for text, language in zip(batch["text"].to_pylist(), batch["language"].to_pylist()):
                counters[language].update(words_of_text(text))
                counters[language][_END] += 1
            if sum(map(len, counters)) > flush:
                yield rows()
        yield rows()

    parts = docs.select("text", _language(docs, languages).alias("language")).mapInArrow(
        count, "word binary, language int, n long")
    own = F.array(*(F.sum(F.when(F.col("language") == i, F.col("n")).otherwise(0)) for i in range(len(languages) + 1)))
    return parts.groupBy("word").agg(F.sum("n").alias("count"), own.alias("own"))


def train(docs: DataFrame, vocabulary_file: str, frequent_words: int = 300_000) -> UnigramModel:
    """Learn word counts and piece weights from all ``docs`` (``text``, and ``lang`` if there is one).

    Pieces are weighted by the distinct words they occur in, since spelling is
    for rare and new words. ``frequent_words`` bounds the words kept in every
    task beside those that tell languages apart; it changes no score.
    """
    names = []
    if "lang" in docs.columns:
        common = docs.where("lang IS NOT NULL").groupBy("lang").count().orderBy(F.desc("count"), "lang")
        names = [row["lang"] for row in common.limit(_LANGUAGES).collect()]
    many = len(names) + 1
    table = staged(word_counts(docs, names), "words")
    own = [F.col("own")[i] for i in range(many)]
    end = F.col("word") == F.lit(_END)
    totals = table.agg(F.sum("count"), F.count("*"), *(F.sum(o) for o in own), *(F.count_if(o > 0) for o in own),
                       *(F.sum(F.when(end, o)) for o in own)).first()
    numbers = [float(x or 0) for x in totals]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(vocabulary_file)
        found = np.zeros((many, lattice.size), np.int64)
        for batch in batches:
            words = [w.decode("utf-8", "replace") for w in batch["word"].to_pylist()]
            counts = np.array(batch["own"].to_pylist()).reshape(-1, many)
            for i in range(many):
                found[i] += lattice.count([w for w, n in zip(words, counts[:, i].tolist()) if n and w])
        language, piece = np.nonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language, pa.int32()), pa.array(piece, pa.int32()), pa.array(found[language, piece])],
            ["language", "piece", "n"])

    seen = table.select("word", "own").mapInArrow(pieces, "language int, piece int, n long").groupBy(
        "language", "piece").agg(F.sum("n").alias("n")).toArrow()
    weights = np.full((many, PieceLattice(vocabulary_file).size), 1e-3)
    np.add.at(weights, (seen["language"].to_numpy(), seen["piece"].to_numpy()), seen["n"].to_numpy())
    level = F.floor(F.log2("count") * 8).cast("int")
    sizes = sorted(((r["level"], r["n"]) for r in table.groupBy(level.alias("level")).agg(
        F.count("*").alias("n")).collect()), reverse=True)  # a few hundred rows at most
    telling = _least_level(sizes, _TELLING_WORDS)
    least = min(telling, _least_level(sizes, frequent_words))
    model = UnigramModel(vocabulary_file, names, table, int(numbers[0]), int(numbers[1]),
                         np.array([numbers[2:2 + many], numbers[2 + many:2 + 2 * many]]),
                         np.array(numbers[2 + 2 * many:]), np.log(weights / weights.sum(axis=1, keepdims=True)),
                         telling_count=0 if telling <= 0 else 2 ** (telling / 8) + 1e-6)
    frequent = table.where(level >= least).repartition(table.sparkSession.sparkContext.defaultParallelism * 2)
    model.frequent = _with_probabilities(frequent, model).toArrow()
    return model


def _least_level(sizes: list[tuple[int, int]], bound: int) -> int:
    """The lowest frequency level down to which there are at most ``bound`` words; ``sizes`` goes from high to low."""
    kept, least = 0, 1 << 10
    for level, n in sizes:
        kept += n
        if kept > bound:
            break
        least = level
    return least


def _log10_token(model: UnigramModel, count, own, language: int, spelled: np.ndarray) -> np.ndarray:
    """log10 of the probability of tokens with these counts; ``spelled`` is log10 of their piece lattice."""
    tokens, distinct = np.maximum(model.by_language[:, language], 1)
    new = _DISCOUNT * distinct / tokens
    known = np.maximum(own - _DISCOUNT, 0) / tokens + new * (1 - _SPELLED) * count / max(model.tokens, 1)
    other = np.log10(new * _SPELLED) + spelled
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(known), other * math.log(10)) / math.log(10)


def _with_probabilities(words: DataFrame, model: UnigramModel) -> DataFrame:
    """``word``, ``count`` and ``scores``: log10 of the word's probability in each language, spelling included."""
    m = model.for_tasks()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, weights = PieceLattice(m.vocabulary_file), m.piece_weights.tolist()
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch["word"].to_pylist()]
            counts = batch["count"].to_numpy()
            own = np.array(batch["own"].to_pylist(), np.float64).reshape(-1, len(weights))
            scores = [_log10_token(m, counts, own[:, i], i, np.array(
                [lattice.log_probability(t, w) / math.log(10) if t else -np.inf for t in texts]))
                for i, w in enumerate(weights)]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["count"], pa.array(list(np.stack(scores, axis=1)))],
                                             ["word", "count", "scores"])

    return words.mapInArrow(score, "word binary, count long, scores array<double>")


def _token_column(model: UnigramModel) -> Column:
    """:func:`_log10_token` as a column over ``count``, ``own``, ``language`` and ``spelled``."""
    tokens, distinct = np.maximum(model.by_language, 1)
    of = lambda values: F.element_at(F.array(*(F.lit(float(v)) for v in values)), F.col("language") + 1)
    new = of(_DISCOUNT * distinct / tokens)
    own = F.coalesce(F.get("own", F.col("language")), F.lit(0))
    known = F.greatest(own - _DISCOUNT, F.lit(0.0)) / of(tokens) + new * (1 - _SPELLED) * F.coalesce(
        "count", F.lit(0)) / max(model.tokens, 1)
    other = F.log10(new * _SPELLED) + F.col("spelled")
    return F.when(known > 0, F.log10(known + F.pow(F.lit(10.0), other))).otherwise(other)


_PARTS = ("row long, doc_id long, n_tokens long, language int, n_known long, base double, score double, "
          "rare array<struct<word: binary, n: int, spelled: double>>")


def _document_parts(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Per document, the sums over its frequent tokens, and its rare words with their spelled probability."""
    m = model.for_tasks()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, weights = PieceLattice(m.vocabulary_file), m.piece_weights.tolist()
        number = {w: i for i, w in enumerate(m.frequent["word"].to_pylist())}
        base = np.log10(m.frequent["count"].to_numpy() + 0.5)
        scores = m.frequent["scores"].combine_chunks().flatten().to_numpy().reshape(-1, len(weights))
        tells = m.frequent["count"].to_numpy() >= m.telling_count
        share = np.log10((m.documents + 0.5) / (m.documents.sum() + 0.5 * len(weights)))
        spelled: list[dict[bytes, float]] = [{} for _ in weights]

        def spell(word: bytes, language: int) -> float:
            known = spelled[language]
            if word not in known:
                if len(known) > 300_000:
                    known.clear()
                known[word] = lattice.log_probability(word.decode("utf-8", "replace"), weights[language]) / math.log(10)
            return known[word]

        row = TaskContext.get().partitionId() << 40
        for batch in text_steps(batches):
            out: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                tokens = Counter(words_of_text(text))
                tokens[_END] = 1
                at = np.fromiter(map(number.get, tokens, repeat(-1)), np.int64, len(tokens))
                times = np.fromiter(tokens.values(), np.int64, len(tokens))
                known, words = at >= 0, list(tokens)
                telling = known & tells[at] if len(tells) else known
                language = int(np.argmax(times[telling] @ scores[at[telling]] + share))
                frequent = float(times[known] @ scores[at[known], language] + share[language])
                rare = [{"word": words[i], "n": n, "spelled": spell(words[i], language)}
                        for i, n in zip(np.flatnonzero(~known).tolist(), times[~known].tolist())]
                out.append((row, doc_id, int(times.sum()), language, int(times[known].sum()),
                            float(times[known] @ base[at[known]]), frequent, rare))
                row += 1
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.list_(
                pa.struct([("word", pa.binary()), ("n", pa.int32()), ("spelled", pa.float64())]))]
            names = [part.split()[0] for part in _PARTS.split(", ", 7)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, _PARTS)


def likelihoods(docs: DataFrame, vocabulary_file: str, folds: int = 5, held_out: int = 1,
                frequent_words: int = 300_000) -> DataFrame:
    """Score every document with a model of those outside the held-out fold.

    Takes ``doc_id``, ``text`` and, if there is one, ``lang``, which groups the
    training documents only: a scored text gets the language that its most
    frequent words fit best. Returns one row per document: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 likelihood under word counts plus one half) and
    ``score`` (log10 probability under the model). Null and empty texts are one
    end token. With no training documents every token is new. An empty table
    gives an empty result.
    """
    fold = fold_of(F.col("doc_id").cast("long"), folds)
    model = train(docs.where(F.coalesce(fold, F.lit(-1)) != held_out), vocabulary_file, frequent_words)
    parts = staged(_document_parts(docs, model), "likelihoods")
    rare = parts.select("row", "language", F.explode("rare").alias("r")).select("row", "language", "r.*")
    looked_up = rare.join(model.table, "word", "left")
    sums = looked_up.groupBy("row").agg(
        F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_base"),
        F.sum(F.col("n") * _token_column(model)).alias("rare_score"))
    share = math.log10(model.tokens + 0.5 * (model.distinct + 1))
    none = F.lit(0)
    return parts.join(sums, "row", "left").select(
        "doc_id", (fold_of(F.col("doc_id"), folds) == held_out).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", none) - F.col("n_tokens") * share).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", none)).alias("score"))
