"""Pack documents into as few fixed-length token sequences as possible.

The packing rule is minimum bin slack: fill one sequence at a time with the
fullest feasible combination of the lengths still available, found by a
subset-sum dynamic program over a bitset, then remove that combination. The rule
looks at lengths alone, and there are at most ``max_tokens`` of them. So the
documents stay distributed: the driver sees how many pieces have each length,
plans combinations with the number of times each is used, and every piece finds
its place from its rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuppa.llm.shared import staged, text_steps
from cuppa.llm.tokenize import word_tokenizer

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces whose ranks are counted in one task.
_RANK_ROWS = 500_000
#: Text bytes tokenised at once. Each different word in them is merged once, so more bytes are less work a text.
_STEP_BYTES = 1 << 20


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and cut those over ``max_tokens`` into pieces.

    ``with_ids`` adds the ids themselves as an array, for writing training files.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_file), end_id.to_bytes(4, "little")
        for batch in text_steps(batches, step_bytes=_STEP_BYTES):
            rows: list[tuple] = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokenizer.encode_batch(batch["text"].to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            columns = list(zip(*rows))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays.append(pa.array([np.frombuffer(p, "<u4").astype(np.int32) for p in columns[5]],
                                       pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, _PIECES + (", ids array<int>" if with_ids else ""))


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The lengths, with how often each is taken, whose sum comes closest to ``capacity`` from below.

    The longest available length always takes part, so that long pieces are
    placed while short ones are left to fill their sequence. Bit s of the
    bitset says that sum s can be reached.
    """
    lengths = sorted(counts, reverse=True)
    first = lengths[0]
    room = capacity - first
    reach, steps = 1, []
    full = (1 << (room + 1)) - 1
    for length in lengths:
        if length > room or reach >> room & 1:
            continue
        left, times = min(counts[length] - (length == first), room // length), 1
        while left > 0:  # 1, 2, 4, ... copies at once reach every number of copies
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << (length * times) & full
            left -= times
            times *= 2
    total = reach.bit_length() - 1
    taken = {first: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + times
            total -= length * times
    return taken


@dataclass
class PackingPlan:
    """Where the r-th piece of each length goes; one entry per length within a combination."""

    keys: np.ndarray  # length * 2**48 + first rank, ascending
    first_rank: np.ndarray
    times: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Plan sequences for so many pieces of each length.

    A combination stays the fullest one as long as its lengths last, so it is
    used for as many sequences as they allow before the next is looked for.
    """
    left, used = dict(counts), dict.fromkeys(counts, 0)
    entries, sequences = [], 0
    while left:
        taken = fullest_combination(left, capacity)
        repeats = min(left[length] // times for length, times in taken.items())
        offset = 0
        for length, times in taken.items():
            entries.append((length << 48 | used[length], used[length], times, sequences, offset))
            offset += length * times
            used[length] += times * repeats
            left[length] -= times * repeats
            if not left[length]:
                del left[length]
        sequences += repeats
    table = np.array(sorted(entries), np.int64).reshape(-1, 5)
    return PackingPlan(*table.T, sequences)


def pack(pieces: DataFrame, max_tokens: int = 4096) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; all columns of ``pieces`` stay.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``max_tokens``)
    and should be a written table, as it is read three times. Ranks within a
    length are counted in blocks, so a length that most pieces share is spread
    over many tasks.
    """
    by_length = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most max_tokens rows
    counts = {row["length"]: row["n"] for row in by_length}
    plan = plan_packing(counts, max_tokens)
    blocks = 1 + sum(counts.values()) // _RANK_ROWS + 16
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).cast("int"))
    sizes = blocked.groupBy("length", "_block").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    ranked = blocked.withColumn("_row", F.row_number().over(within) - 1).join(bases, ["length", "_block"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd
        sizes_, ranks = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(plan.keys, sizes_ << 48 | ranks, side="right") - 1
        nth = ranks - plan.first_rank[at]
        return pd.DataFrame({"sequence_id": plan.first_sequence[at] + nth // plan.times[at],
                             "offset": plan.offset[at] + nth % plan.times[at] * sizes_})

    placed = ranked.withColumn("_place", place("length", F.col("_base") + F.col("_row")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them into sequences of ``max_tokens`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens of its
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Only documents over ``max_tokens`` are cut. Null and empty texts
    are documents of one end token. Repeated doc_ids are packed as separate
    documents; an empty table gives an empty result; other columns are ignored.
    ``tokenizer_file`` must be readable on every executor.
    """
    pieces = staged(token_pieces(docs, tokenizer_file, max_tokens, end_id, with_ids), "pieces")
    return pack(pieces, max_tokens)
