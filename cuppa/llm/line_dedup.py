"""Remove lines that repeat an earlier line of the corpus exactly or nearly.

Lines are compared as sets of five-word shingles by an exact set-similarity join:
two lines match if the Jaccard similarity of their sets reaches the threshold. A
line of fewer words is one shingle as a whole, so it matches only its equals.
Shingles are ordered by rarity over all documents. Sets that match must share a
token among the first few of each (the prefix filter), so only lines with a
common prefix token are candidates. Candidates fall out if their sizes differ too
much or if the rest of their sets after the common token is too short; the others
are compared in full.

Equal lines meet first and count once, so a line that a third of all documents
carry is one entry of the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuppa.llm.shared import KeyFilter, staged, text_steps
from cuppa.llm.text import Words, run_hashes, sequence_hashes

_BUCKETS = 1 << 16
#: Set entries compared at once in one task; candidate lists beyond it are cut into blocks.
_BLOCK_ENTRIES = 1 << 18

#: Up to so many line numbers (a few bytes each) are sent to every executor; beyond, texts are shuffled to them.
BROADCAST_ENTRIES = 4_000_000

#: What tells a line from all others, in order: texts may share a doc_id, so a hash of the text stands beside it.
_PLACE = ["doc_id", "text_id", "line_no"]


@dataclass
class Lines:
    """Lines with at least one word, their identity, and their shingles in order of rarity.

    Arrays ``tokens`` from ``cuts[i]`` to ``cuts[i + 1]`` are the set of line i.
    """

    text: np.ndarray
    line_no: np.ndarray
    identity: np.ndarray
    tokens: np.ndarray
    cuts: np.ndarray


def _shingles(column: pa.Array, n: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts, the line each is in, where shingles of ``n`` words start, and their hashes.

    All words of a shorter line are one shingle.
    """
    words = Words(column)
    breaks = np.flatnonzero(words.data == 0x0A)
    line = np.searchsorted(breaks, words.starts)
    whole = np.flatnonzero(line[:max(0, line.size - n + 1)] == line[n - 1:])
    first = np.flatnonzero(np.diff(line, prepend=-1))
    last = np.append(first, line.size)[1:]
    short = last - first < n
    return words, line, np.concatenate([whole, first[short]]), np.concatenate(
        [sequence_hashes(words.hashes, n)[whole], run_hashes(words.hashes, first[short], last[short])])


def lines_of(column: pa.Array, rarity: np.ndarray, n: int = 5) -> Lines:
    """All lines but blank ones. ``rarity`` has the rank of each bucket of hashes, rarest first.

    The rank replaces the first 16 bits of a hash, which name its bucket, so that
    tokens in ascending order are in order of rarity. They are 63 bits long, which
    keeps that order in Spark's signed numbers.
    """
    words, line, starts, hashes = _shingles(column, n)
    tokens = rarity[(hashes >> np.uint64(48)).astype(np.int64)] << np.uint64(47) | hashes & np.uint64((1 << 47) - 1)
    owner = line[starts]
    order = np.lexsort((tokens, owner))
    tokens, owner = tokens[order], owner[order]
    new = np.ones(tokens.size, bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    tokens, owner = tokens[new], owner[new]
    kept, cuts = np.unique(owner, return_index=True)
    first, last = np.searchsorted(line, kept), np.searchsorted(line, kept, side="right")
    text = words.text[first] if kept.size else kept
    breaks = np.flatnonzero(words.data == 0x0A)
    return Lines(text, (kept - np.searchsorted(breaks, words.text_starts[text])).astype(np.int32),
                 run_hashes(words.hashes, first, last), tokens, np.append(cuts, tokens.size))


def prefix_size(n: np.ndarray, threshold: float) -> np.ndarray:
    """How many of the rarest tokens two sets of similarity ``threshold`` cannot both miss."""
    return n - np.ceil(threshold * n - 1e-9).astype(np.int64) + 1


def shingle_rarity(docs: DataFrame, n: int = 5) -> np.ndarray:
    """Rank of each bucket of shingle hashes by the number of shingles in all documents.

    The number of buckets is fixed, so the driver receives the same few rows
    whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, np.int64)
        for batch in text_steps(batches):
            total += np.bincount((_shingles(batch["text"], n)[3] >> np.uint64(48)).astype(np.int64), minlength=_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "seen"])

    found = docs.select("text").mapInArrow(count, "bucket long, seen long").groupBy("bucket").agg(
        F.sum("seen").alias("seen")).toArrow()
    seen = np.zeros(_BUCKETS, np.int64)
    seen[found["bucket"].to_numpy()] = found["seen"].to_numpy()
    ranks = np.empty(_BUCKETS, np.uint64)
    ranks[np.argsort(seen, kind="stable")] = np.arange(_BUCKETS, dtype=np.uint64)
    return ranks


def _with_prefixes(docs: DataFrame, rarity: np.ndarray, threshold: float, n: int) -> DataFrame:
    """One row per line: its identity, where it stands, the size of its set, and its prefix tokens."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            lines = lines_of(batch["text"], rarity, n)
            sizes = np.diff(lines.cuts)
            prefix = prefix_size(sizes, threshold)
            inside = np.arange(lines.tokens.size) - np.repeat(lines.cuts[:-1], sizes) < np.repeat(prefix, sizes)
            offsets = np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines.identity.view(np.int64)), batch["doc_id"].take(pa.array(lines.text)),
                 batch["text_id"].take(pa.array(lines.text)), pa.array(lines.line_no), pa.array(sizes.astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(lines.tokens[inside].view(np.int64)))],
                ["line", *_PLACE, "size", "prefix"])

    return docs.mapInArrow(extract, "line long, doc_id long, text_id long, line_no int, size int, prefix array<long>")


def _line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Place and ``line_text`` of at least the ``wanted`` lines; few others pass the filters."""
    key = F.col("doc_id").bitwiseXOR(F.shiftleft(F.col("line_no").cast("long"), 40))
    in_docs, places = KeyFilter.of(wanted.select("doc_id")), KeyFilter.of(wanted.select(key.alias("key")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.filter(pa.array(in_docs.may_hold(batch["doc_id"].to_numpy())))
            for part in text_steps(iter([some])):
                split = [(t or "").split("\n") for t in part["text"].to_pylist()]
                sizes = [len(lines) for lines in split]
                doc_id, text_id = (np.repeat(part[name].to_numpy(), sizes) for name in ("doc_id", "text_id"))
                line_no = np.concatenate([np.arange(n) for n in sizes])
                keep = np.flatnonzero(places.may_hold(doc_id ^ (line_no << 40)))
                texts = [line for lines in split for line in lines]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id[keep]), pa.array(text_id[keep]), pa.array(line_no[keep].astype(np.int32)),
                     pa.array([texts[i] for i in keep.tolist()], pa.string())], [*_PLACE, "line_text"])

    return docs.mapInArrow(extract, "doc_id long, text_id long, line_no int, line_text string")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common tokens of every two sets."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), [s.size for s in sets])
    codes = (np.cumsum(np.bincount(codes) > 1) - 1)[codes] * (np.bincount(codes) > 1)[codes] - (
        np.bincount(codes) < 2)[codes]  # tokens of one set only become -1
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(codes.max(initial=-1)) + 1, 4096):
        here = (codes >= start) & (codes < start + 4096)
        block = np.zeros((len(sets), 4096), np.float32)
        block[owner[here], codes[here] - start] = 1
        common += block @ block.T
    return common


def later_matches(token: int, sets: list[np.ndarray], order: list[tuple], threshold: float) -> np.ndarray:
    """Which lines of one candidate list match an earlier one. All ``sets`` hold ``token`` in their prefix."""
    n = np.array([s.size for s in sets], np.float64)
    after = n - np.array([np.searchsorted(s, np.uint64(token)) for s in sets])
    needed = threshold / (1 + threshold) * (n[:, None] + n[None, :]) - 1e-6
    places = {place: i for i, place in enumerate(sorted(set(order)))}
    ranks = np.array([places[place] for place in order])
    candidate = (ranks[:, None] > ranks[None, :]) & (
        np.minimum(n[:, None], n[None, :]) >= threshold * np.maximum(n[:, None], n[None, :]) - 1e-6) & (
        np.minimum(after[:, None], after[None, :]) >= needed)
    if not candidate.any():
        return np.zeros(len(sets), bool)
    if len(sets) == 2:
        overlap = np.intersect1d(sets[0], sets[1], assume_unique=True).size
        return candidate.any(axis=1) & (overlap >= needed[0, 1])
    return (candidate & (_overlaps(sets) >= needed)).any(axis=1)


def _candidate_lists(postings: DataFrame, threshold: float) -> DataFrame:
    """The postings (``token``, ``line``) of tokens that several lines have in their prefix.

    A line whose set has ``at`` tokens before the common one can share no more
    than the rest, which bounds the size of its partner; it leaves the list if
    even the smallest other line is larger. Near copies share many prefix tokens
    and so the same list of lines; each list is kept once, under its rarest token.
    A line that the table holds in several equal rows is in a list once, as the
    lists are told apart by a sum in which pairs would cancel out.
    """
    by_size = Window.partitionBy("token").orderBy("size", "line")
    previous = F.lag("line").over(by_size)
    smallest = F.when(previous.isNull(), F.lead("size").over(by_size)).otherwise(
        F.first("size").over(by_size))
    largest = (F.col("size") - F.col("at")) * ((1 + threshold) / threshold) - F.col("size") + 1e-6
    bounded = postings.select("*", smallest.alias("smallest"), previous.eqNullSafe(F.col("line")).alias("again"))
    live = staged(bounded.where((F.col("smallest") <= largest) & ~F.col("again")).select("token", "line"), "postings")
    lists = live.groupBy("token").agg(F.bit_xor(F.xxhash64("line")).alias("all"), F.count("*").alias("n"),
                                      F.min("line").alias("least")).where("n > 1")
    return live.join(lists.groupBy("all", "n", "least").agg(F.min("token").alias("token")).select("token"), "token")


def _near_repeats(entries: DataFrame, rarity: np.ndarray, threshold: float, n: int) -> DataFrame:
    """Lines (``line``) that nearly repeat an earlier one of a list.

    ``entries`` has a row for each ``token`` and line of its list, with the
    line's place and text.
    """
    by_token = Window.partitionBy("token")
    size = F.greatest(F.length("line_text") / 6, F.lit(256))
    place = F.sum(size).over(by_token.orderBy(*_PLACE).rowsBetween(Window.unboundedPreceding, -1))
    blocked = entries.withColumn("block", F.coalesce(F.floor(place / _BLOCK_ENTRIES), F.lit(0)).cast("int"))
    blocked = blocked.withColumn("last", F.max("block").over(by_token))
    # A list of one block is compared within itself; of a longer one, every two blocks meet in a task of their own.
    other = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")
    entry = F.struct(*_PLACE, "line", "line_text").alias("entry")
    met = blocked.select("token", "block", entry, other).groupBy(
        "token", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    lists = met.agg(F.collect_list("entry").alias("entries"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["entries"].flatten()
            lines = values.field("line").to_numpy(zero_copy_only=False)
            order = list(zip(*(values.field(name).to_pylist() for name in _PLACE)))
            texts = pa.RecordBatch.from_arrays([values.field("line_text")], ["text"])
            sets: list[np.ndarray] = []
            for part in text_steps(iter([texts])):
                found = lines_of(part["text"], rarity, n)
                sets += np.split(found.tokens, found.cuts[1:-1])
            ends = np.cumsum(pc.list_value_length(batch["entries"]).to_numpy()).tolist()
            later = [lines[a:b][later_matches(token, sets[a:b], order[a:b], threshold)]
                     for token, a, b in zip(batch["token"].to_pylist(), [0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(later)))], ["line"])

    return lists.select("token", "entries").mapInArrow(match, "line long").distinct()


def _text_id() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def repeated_lines(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """The lines to remove: ``doc_id``, ``text_id`` and ``removed``, the numbers of the text's lines, from 0.

    A line goes if an earlier line (by doc_id, then line number) equals it in all
    words or reaches the similarity ``threshold``. Different texts of one doc_id
    follow each other in the order of ``text_id``, a hash of the text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), _text_id().alias("text_id"),
                        F.col("text").cast("string")).where("doc_id IS NOT NULL")
    rarity = shingle_rarity(texts, shingle_words)
    lines = staged(_with_prefixes(texts, rarity, threshold, shingle_words), "lines")
    place = F.struct(*_PLACE)
    firsts = staged(lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("copies")), "firsts")
    repeated = firsts.where("copies > 1")
    may_repeat = KeyFilter.of(repeated.select("line")).column("line")
    single = lines.where(~may_repeat)
    several = lines.where(may_repeat).join(firsts.where(may_repeat).select("line", "first.*"),
                                           ["line", *_PLACE], "left_semi")
    prefixes = single.select("line", "size", "prefix").unionAll(several.select("line", "size", "prefix"))
    postings = prefixes.select("line", "size", F.posexplode("prefix").alias("at", "token"))
    lists = staged(_candidate_lists(postings, threshold), "lists")
    wanted = staged(lists.select("line").distinct().join(firsts, "line").select("line", "first.*"), "wanted")
    entries = lists.join(wanted, "line").join(_line_texts(texts, wanted), _PLACE)
    near = staged(_near_repeats(entries, rarity, threshold, shingle_words), "near")
    changed = repeated.select("line", "first").join(near.withColumn("near", F.lit(True)), "line", "full")
    removed = lines.select("line", *_PLACE).join(changed, "line").where(
        F.col("near").isNotNull() | (place != F.col("first")))
    return removed.groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed"))


def without_repeated_lines(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and ``removed_lines`` with their number.

    All rows and other columns stay as they are. Lines of fewer than
    ``shingle_words`` words go if an earlier line has the same words; blank lines
    stay. Null and empty texts stay as they are, as do rows without doc_id; rows
    that share doc_id and text are one document. An empty table gives an empty
    result.
    """
    repeats = staged(repeated_lines(docs, threshold, shingle_words), "removed")
    cuts = repeats.select(F.col("doc_id").alias("_repeat_doc"), F.col("text_id").alias("_repeat_text"),
                          F.col("removed").alias("_repeat_lines"))
    doc_id = F.col("doc_id").cast("long")
    same_text = (doc_id == F.col("_repeat_doc")) & (_text_id() == F.col("_repeat_text"))

    @F.pandas_udf("string")
    def cut(text, removed):
        import pandas as pd
        return pd.Series([t if t is None or r is None else
                          "\n".join(line for i, line in enumerate(t.split("\n")) if i not in set_of)
                          for t, r in zip(text, removed) for set_of in [set(() if r is None else r.tolist())]],
                         dtype=object)

    cut = cut.asNondeterministic()  # else a filter on the new text would run it a second time
    # Every Python function of a task is a process with its own memory, so where tasks cut lines nothing else needs one.
    if (repeats.agg(F.sum(F.size("removed") + 10)).first()[0] or 0) <= BROADCAST_ENTRIES:
        cuts = F.broadcast(cuts)  # spares the texts a shuffle
        untouched, joined = docs.join(cuts, same_text, "left_anti"), docs.join(cuts, same_text)
    else:
        may_change = KeyFilter.of(repeats.select("doc_id")).column(doc_id)
        untouched, joined = docs.where(~may_change), docs.where(may_change).join(cuts, same_text, "left")
    others = [c for c in docs.columns if c != "text"]
    same = untouched.select(*others, F.col("text").cast("string").alias("text"), F.lit(0).alias("removed_lines"))
    changed = joined.select(*others, cut(F.col("text").cast("string"), "_repeat_lines").alias("text"),
                            F.coalesce(F.size("_repeat_lines"), F.lit(0)).alias("removed_lines"))
    return same.unionAll(changed).select(*docs.columns, "removed_lines")
