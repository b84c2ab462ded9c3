"""Align two tokenizers over a corpus and count which of their tokens end together.

Both vocabularies cut the same bytes, so a text falls into groups at the bytes
where tokens of both end; the two tokens that end there are linked. How often two
ids are linked in the whole corpus is counted by external sorting:

* Tasks collect their links as records (pair, document, times). When enough are
  held they are sorted and written as a run: one part per radix of the second id,
  compressed. Within a part, pairs stand in the order of the second id first.
* Runs are merged by a heap over their next second ids, at most ``_FAN_IN`` runs
  at a time, until each part has one list. As all pairs of a second id come
  together, the largest count of the id is known when it has passed.
* The list of a part is sent ahead of its runs, and each run gives its documents
  what their links count for.

Only totals of pairs are merged, never their documents. A pair that stands in
every document is one entry per run, and its runs are read back by many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heapreplace
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuppa.llm.byte_bpe import ByteBpe, TokenBytes, byte_bpe
from cuppa.llm.merging import PieceMemory, cut_bytes
from cuppa.llm.shared import staged, text_steps

#: Parts that the second vocabulary is dealt to. Pairs are bounded by the vocabularies, and so is the list of a part.
_PARTS = 16
#: Links that a task holds before it writes a run.
_RUN_LINKS = 2_000_000
#: Runs merged at once, and runs of a part that one task reads back.
_FAN_IN = 64

_SPILLED = ("row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
            "part int, run long, totals binary, records binary")


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of longs as one compressed value; differences of neighbours take the least room."""
    sizes = np.array([len(arrays), *(a.size for a in arrays)], np.int64)
    return zstandard.compress(b"".join([sizes.tobytes(), *(np.diff(a, prepend=0).astype(np.int64).tobytes()
                                                           for a in arrays)]), 1)


def _unpack(packed: bytes) -> list[np.ndarray]:
    values = np.frombuffer(zstandard.decompress(packed), np.int64)
    count = int(values[0])
    cuts = np.cumsum(values[:count + 1]) - values[0] + count + 1
    return [np.cumsum(values[a:b]) for a, b in zip(cuts, cuts[1:])]


class Pieces(PieceMemory):
    """The second tokenizer, whose pieces show spaces as U+2581 and single bytes as <0xHH>.

    None of its pieces has a space after another character, so every word is encoded for itself, with the spaces
    before it, and remembered.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"{path} has pieces that span words")
        self.tokens = TokenBytes({
            i: bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)})

    def learn(self, pieces: list[str]) -> list[bytes]:
        """New words; the model puts back the first space of each, but gives nothing for one that is no more."""
        ids = [found or [self._model.piece_to_id("▁")]
               for found in self._model.encode([piece[1:] for piece in pieces], num_threads=1)]
        return cut_bytes(np.array(list(chain.from_iterable(ids)), np.int64), np.array([len(i) for i in ids]))

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text with a space before it."""
        words = [_WORD.findall(" " + text) if text else [] for text in texts]
        found = iter(self.ids_of(list(chain.from_iterable(words))))
        return [np.frombuffer(b"".join(islice(found, len(w))), "<u4") for w in words]


_WORD = re.compile(" +[^ ]*")


@lru_cache(maxsize=1)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


@lru_cache(maxsize=1)
def _written_ids(a_size: int, b_size: int) -> list[str]:
    """Every id in decimal with what follows it: twice the A ids, within and at the end of a group, then the B ids."""
    return [f"{i}{end}" for size, ends in ((a_size, ",|"), (b_size, ",;")) for end in ends for i in range(size)]


class Alignment:
    """Tokens of several texts, one after the other, cut into groups at the bytes where tokens of both sides end.

    ``a_last`` and ``b_last`` are the last tokens of every group.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> None:
        self.a, self.b, self._sizes = a, b, (a_sizes.size, b_sizes.size)
        a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
        place = np.searchsorted(b_ends, a_ends)
        self.a_last = np.flatnonzero(b_ends[place] == a_ends)
        self.b_last = place[self.a_last]

    def texts(self, tokens: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2`` for each text: the ids of both sides of every group. ``tokens`` counts both sides."""
        a_size, b_size = self._sizes
        order = np.empty(self.a.size + self.b.size, np.int64)
        sides = ((self.a, self.a_last, self.b_last, 0, a_size, 0), (self.b, self.b_last, self.a_last, 2 * a_size, b_size, 1))
        for ids, last, other_last, base, size, second in sides:
            written = ids.astype(np.int64) + base
            written[last] += size
            own = np.diff(last, prepend=-1)  # tokens of each group
            before = np.concatenate([[0], other_last + 1])[second:last.size + second]  # tokens of the other side so far
            order[np.arange(ids.size) + np.repeat(before, own)] = written
        names, codes, out = _written_ids(a_size, b_size), order.tolist(), []
        for end, size in zip(np.cumsum(tokens).tolist(), tokens.tolist()):
            out.append("".join([names[code] for code in codes[end - size:end]])[:-1])
        return out


class _Runs:
    """Links of one task, written as sorted runs."""

    def __init__(self, a_size: int, b_size: int) -> None:
        self._a_size, self._per_part = a_size, -(-b_size // _PARTS)
        self._pairs: list[np.ndarray] = []
        self._rows: list[np.ndarray] = []
        self.held = self._written = 0

    def add(self, rows: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        """Links and the document of each. Neighbouring ids go to different parts, so that parts are of equal size."""
        self._pairs.append((b % _PARTS * self._per_part + b // _PARTS) * self._a_size + a)
        self._rows.append(rows)
        self.held += a.size

    def write(self, task: int) -> pa.RecordBatch:
        """A row for every part of the run."""
        pairs, rows = np.concatenate(self._pairs), np.concatenate(self._rows)
        self._pairs, self._rows, self.held = [], [], 0
        order = np.lexsort((rows, pairs))
        pairs, rows = pairs[order], rows[order]
        first = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
        times = np.diff(first, append=pairs.size)
        pairs, rows = pairs[first], rows[first]
        out = []
        cuts = np.searchsorted(pairs, np.arange(_PARTS + 1) * self._per_part * self._a_size)
        for part, (start, end) in enumerate(zip(cuts, cuts[1:])):
            if start < end:
                new = np.flatnonzero(np.diff(pairs[start:end], prepend=-1))
                totals = np.add.reduceat(times[start:end], new)
                records = np.diff(new, append=end - start)
                out.append((part, task << 20 | self._written, _pack(pairs[start:end][new], totals),
                            _pack(records, rows[start:end], times[start:end])))
        self._written += 1
        return _rows_of(part=[o[0] for o in out], run=[o[1] for o in out], totals=[o[2] for o in out],
                        records=[o[3] for o in out])


def _rows_of(**columns: list | np.ndarray | pa.Array) -> pa.RecordBatch:
    """A batch with the spilled columns; those not given are null."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    size = len(next(iter(columns.values())))
    fields = [field.split() for field in _SPILLED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns.get(name, [None] * size), kinds[kind]) for name, kind in fields],
                                      [name for name, _ in fields])


def _tokens(bpe: ByteBpe, pieces: Pieces, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The ids of both tokenizers for a space and the text; none where their bytes are not exactly that.

    The byte-level vocabulary always gives back what it was given.
    """
    given = [t or "" for t in texts]
    a, b = bpe.encode_batch([" " + t if t else "" for t in given]), pieces.encode_batch(given)
    for i, text in enumerate(given):
        if text and pieces.tokens.decode(b[i], pieces.tokens.offsets(b[i])) != b" " + text.encode():
            a[i], b[i] = a[i][:0], b[i][:0]
    return a, b


def _spilled(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """One row per document with its numbers, and rows with the parts of runs."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, pieces, task = byte_bpe(a_file), _pieces(b_file), TaskContext.get().partitionId()
        a_sizes, b_sizes = bpe.tokens.lengths, pieces.tokens.lengths
        runs, row = _Runs(a_sizes.size, b_sizes.size), task << 36
        for batch in text_steps(batches):
            a_texts, b_texts = _tokens(bpe, pieces, batch["text"].to_pylist())
            n_a, n_b = (np.array([ids.size for ids in side], np.int64) for side in (a_texts, b_texts))
            a, b = (np.concatenate(side).astype(np.int64) for side in (a_texts, b_texts))
            groups = Alignment(a, b, a_sizes, b_sizes)
            n_groups = np.diff(np.searchsorted(groups.a_last, np.cumsum(n_a)), prepend=0)
            rows = np.arange(row, row + batch.num_rows)
            digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in groups.texts(n_a + n_b)]
            yield _rows_of(row=rows, doc_id=batch["doc_id"], n_a=n_a, n_b=n_b, n_groups=n_groups, groups_sha256=digests)
            runs.add(np.repeat(rows, n_groups), a[groups.a_last], b[groups.b_last])
            row += batch.num_rows
            if runs.held >= _RUN_LINKS:
                yield runs.write(task)
        if runs.held:
            yield runs.write(task)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, _SPILLED)


def merged_totals(runs: list[tuple[np.ndarray, np.ndarray]], a_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted (pairs, totals): the pairs, the sum of each, and the largest sum of each pair's second id."""
    cuts = []
    for pairs, _ in runs:
        first = np.flatnonzero(np.diff(pairs // a_size, prepend=-1))
        cuts.append([*first.tolist(), pairs.size])
    heap = [(int(pairs[0]) // a_size, i, 0) for i, (pairs, _) in enumerate(runs) if pairs.size]
    heapify(heap)
    out: list[list[np.ndarray]] = [[], [], []]
    while heap:
        side, found = heap[0][0], []
        while heap and heap[0][0] == side:
            _, i, at = heap[0]
            pairs, totals = runs[i]
            start, end = cuts[i][at], cuts[i][at + 1]
            found.append((pairs[start:end], totals[start:end]))
            if end < pairs.size:
                heapreplace(heap, (int(pairs[end]) // a_size, i, at + 1))
            else:
                heappop(heap)
        pairs, totals = map(np.concatenate, zip(*found))
        if len(found) > 1:
            order = np.argsort(pairs, kind="stable")
            pairs, totals = pairs[order], totals[order]
            first = np.flatnonzero(np.diff(pairs, prepend=-1))
            pairs, totals = pairs[first], np.add.reduceat(totals, first)
        for column, values in zip(out, (pairs, totals, np.full(pairs.size, totals.max()))):
            column.append(values)
    return tuple(np.concatenate(column) for column in out)


def _pair_counts(runs: DataFrame, a_file: str) -> DataFrame:
    """``part`` and ``counts``: all pairs of the part, how often each occurs, and the most its second id has."""
    def merge(found: pa.Table) -> pa.Table:
        a_size = byte_bpe(a_file).tokens.lengths.size
        packed = _pack(*merged_totals([tuple(_unpack(t)[:2]) for t in found["totals"].to_pylist()], a_size))
        return pa.table({"part": found["part"][:1], "run": found["run"][:1], "totals": pa.array([packed], pa.binary())})

    left = runs.select("part", "run", "totals")
    widest = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    while True:
        groups = -(-widest // _FAN_IN)
        group = F.pmod(F.xxhash64("run"), F.lit(groups)).alias("group")
        left = left.groupBy("part", group).applyInArrow(merge, "part int, run long, totals binary")
        if groups == 1:
            return left.select("part", F.col("totals").alias("counts"))
        left, widest = staged(left, "merged-runs"), groups


def _contributions(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """``row``, ``n_best`` and ``count_sum`` of every document within every part."""
    slices = 1 + runs.count() // (_PARTS * _FAN_IN)
    every = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    none = F.lit(None).cast("binary")
    ahead = counts.select("part", every, "counts", none.alias("totals"), none.alias("records"))
    after = runs.select("part", F.pmod(F.xxhash64("run"), F.lit(slices)).cast("int").alias("slice"),
                        none.alias("counts"), "totals", "records")
    dealt = ahead.unionAll(after).repartition(_PARTS * slices, "part", "slice").sortWithinPartitions(
        "part", "slice", F.col("counts").isNull())

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = totals = most = np.zeros(0, np.int64)
        for batch in batches:
            for counts_, run, records in zip(*(batch[name].to_pylist() for name in ("counts", "totals", "records"))):
                if counts_ is not None:
                    pairs, totals, most = _unpack(counts_)
                    continue
                per_pair, rows, times = _unpack(records)
                at = np.repeat(np.searchsorted(pairs, _unpack(run)[0]), per_pair)
                order = np.argsort(rows, kind="stable")
                at, rows, times = at[order], rows[order], times[order]
                first = np.flatnonzero(np.diff(rows, prepend=-1))
                best = np.add.reduceat(times * (totals[at] == most[at]), first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[first]), pa.array(best), pa.array(np.add.reduceat(times * totals[at], first))],
                    ["row", "n_best", "count_sum"])

    return dealt.select("counts", "totals", "records").mapInArrow(read_back, "row long, n_best long, count_sum long")


def aligned(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a vocabulary of pieces (B) in every document.

    Takes ``doc_id`` and ``text``; both tokenizers see the text with a space
    before it. Returns one row per document: ``doc_id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links`` (A and B tokens that end together),
    ``n_best`` (links whose pair is the most frequent one of its B id in the
    corpus, ties included), ``count_sum`` (over the links, how often their pair is
    linked in the corpus) and ``groups_sha256`` (of the ids of all groups, written
    ``a1,a2|b1;a3|b2``). Null and empty texts, and texts that a tokenizer changes,
    have no tokens, zeros and an empty ``groups_sha256``. Repeated rows count as
    often as they stand there, and null doc_ids are kept. Both files must be
    readable on every executor.
    """
    spilled = staged(_spilled(docs, a_file, b_file), "links")
    texts = spilled.where("part IS NULL")
    runs = spilled.where("part IS NOT NULL").select("part", "run", "totals", "records")
    counts = staged(_pair_counts(runs, a_file), "pair-counts")
    sums = _contributions(runs, counts).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256")
