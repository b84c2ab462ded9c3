"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Two fingerprints that differ in at most ``d`` bits differ in at most ``d`` of
their eight bytes, so they share the guaranteed minimum of ``8 - d`` bytes at
equal positions. The inverted index therefore has one posting list per choice of
``8 - d`` byte positions and their values. A list of single bytes would hold a
256th of all fingerprints; these hold only fingerprints that already agree in
the minimum number of positional bytes, and at most 256**d distinct ones
whatever the size of the corpus. Within a list the shared positional bytes of a
pair are tallied, pairs below the minimum fall out, and the bit distance of the
rest is verified.

Copies meet before that: the index holds each distinct fingerprint once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuppa.llm.components import smallest_reachable
from cuppa.llm.shared import KeyFilter, staged

_SEED = 42
#: Shingles whose bits are added up at once.
_BLOCK = 1 << 16
#: Posting lists up to this length are compared pair by pair, longer ones for two bits by looking up flipped bits.
_PAIRWISE = 48


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingle hashes.

    Shingles are runs of words, repeats included; a text with fewer words is one
    shingle, and one without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    span = min(shingle_words, len(words))
    firsts, lasts = starts[:len(words) - span + 1].tolist(), (starts[span:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(firsts), _BLOCK):
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(firsts[at:at + _BLOCK], lasts[at:at + _BLOCK])],
                          dtype=np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return sum(1 << i for i in np.flatnonzero(ones * 2 > len(firsts)).tolist())


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``simhash`` (a long holding the 64 bits) of every document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))],
                                             ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, simhash long")


def _list_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b), a > b, of positions in one posting list whose fingerprints are close enough."""
    if prints.size <= _PAIRWISE or max_bits != 2:
        found = []
        for at in range(0, prints.size, 1024):  # a block of rows against the whole list
            differ = prints[at:at + 1024, None] ^ prints[None, :]
            shared = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2)
            a, b = np.nonzero(shared >= 8 - max_bits)
            keep = (np.bitwise_count(differ[a, b]) <= max_bits) & (a + at > b)
            found.append(np.stack([a[keep] + at, b[keep]]))
        return tuple(np.concatenate(found, axis=1))
    # Fingerprints at most two bits apart meet at a value one flipped bit away from each;
    # the first one there stands for the others, which are all within two bits of it.
    free = int(np.bitwise_or.reduce(prints ^ prints[0]))
    flips = np.array([0, *(1 << i for i in range(64) if free >> i & 1)], np.uint64)
    near = (prints[:, None] ^ flips[None, :]).ravel()
    owner = np.repeat(np.arange(prints.size), flips.size)
    order = np.lexsort((owner, near))
    near, owner = near[order], owner[order]
    new = np.concatenate([[True], near[1:] != near[:-1]])
    first = owner[np.maximum.accumulate(np.where(new, np.arange(near.size), 0))]
    keep = (first != owner) & (np.bitwise_count(prints[owner] ^ prints[first]) <= max_bits)
    pairs = np.unique(np.stack([owner[keep], first[keep]]), axis=1)
    return pairs[0], pairs[1]


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``node``, ``root``) between the ids of distinct fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one row per distinct ``simhash`` with an ``id``. The links
    connect exactly what all close pairs would connect, without naming every
    pair of a dense group.
    """
    masks = []
    for positions in combinations(range(8), 8 - max_bits):
        mask = sum(0xFF << (8 * p) for p in positions)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("positions"), F.col("simhash").bitwiseAND(F.lit(m)).alias("bytes"))
                               for i, m in enumerate(masks))))
    postings = prints.select(keys.alias("key"), F.struct("simhash", "id").alias("entry"))
    lists = (postings.groupBy("key.positions", "key.bytes").agg(F.collect_list("entry").alias("entries"))
             .where(F.size("entries") > 1).select("entries"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["entries"]
            values = entries.flatten()
            simhash = values.field("simhash").to_numpy(zero_copy_only=False).view(np.uint64)
            ids = values.field("id").to_numpy(zero_copy_only=False)
            ends = np.cumsum(pc.list_value_length(entries).to_numpy(zero_copy_only=False))
            nodes, roots = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            two = np.diff(np.concatenate([[0], ends])) == 2  # nearly all lists: one vectorised comparison
            a = ends[two] - 1
            close = np.bitwise_count(simhash[a] ^ simhash[a - 1]) <= max_bits
            nodes.append(ids[a[close]])
            roots.append(ids[a[close] - 1])
            for end, start in zip(ends[~two].tolist(), np.concatenate([[0], ends[:-1]])[~two].tolist()):
                later, earlier = _list_links(simhash[start:end], max_bits)
                nodes.append(ids[start:end][later])
                roots.append(ids[start:end][earlier])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(roots))],
                                             ["node", "root"])

    return lists.mapInArrow(link, "node long, root long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row
    per document: ``doc_id``, ``fingerprint`` as 16 hexadecimal digits, and
    ``component_id``, the smallest doc_id of its group. Null texts count as
    empty; texts without words have fingerprint 0 and are grouped like any
    other. Rows with a repeated doc_id each keep their row. An empty table gives
    an empty result.
    """
    scored = staged(with_fingerprints(docs, shingle_words), "simhash")
    distinct = staged(scored.groupBy("simhash").agg(F.min("doc_id").alias("id")), "fingerprints")
    linked = smallest_reachable(close_fingerprints(distinct, max_bits))
    groups = distinct.join(linked, F.col("id") == F.col("node"), "left").select(
        "simhash", F.coalesce("root", "id").alias("component_id"))
    return scored.join(groups, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for every group of near-duplicates, with all its columns: the one with the smallest doc_id.

    Texts are told apart by a hash of their own, so rows that share a doc_id but
    not their text are judged each for itself, and of equal rows one stays. Null
    doc_ids come after all others. Null and empty texts are one group.
    """
    texts = docs.withColumn("_text_id", F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    keys = ["doc_id", "_text_id"]
    groups = near_duplicate_groups(texts.select(F.col("_text_id").alias("doc_id"), "text"), shingle_words, max_bits)
    members = staged(texts.groupBy(*keys).count().join(
        groups.select(F.col("doc_id").alias("_text_id"), "component_id").distinct(), "_text_id"), "members")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), *keys)
    firsts = members.groupBy("component_id").agg(F.min(place).alias("first"))
    judged = members.join(firsts, "component_id").withColumn("leaves", place != F.col("first"))
    touched = staged(judged.where("leaves OR count > 1").select(*keys, "leaves"), "touched")
    # Most texts stay as they are and where they are; only those that may leave or stand twice are shuffled.
    key = F.xxhash64(*keys)
    may_change = KeyFilter.of(touched.select(key.alias("key"))).column(key)
    leaving = touched.where("leaves").select(F.col("doc_id").alias("_id"), F.col("_text_id").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_id") == F.col("_hash"))
    checked = texts.where(may_change).dropDuplicates(keys).join(leaving, same, "left_anti")
    return texts.where(~may_change).unionAll(checked).select(*docs.columns)
