"""Byte-level BPE: whole texts to token ids and back.

Texts are cut into pieces by :mod:`cuppa.llm.pretokens`. The ids of a piece are
remembered, so only pieces that a worker has not met lately are merged. Token
offsets are kept beside the ids: decoding writes the bytes of every token at its
offset, all tokens at once.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuppa.llm.merging import PairTable, PieceMemory, cut_bytes
from cuppa.llm.pretokens import split
from cuppa.llm.shared import small_batches, text_steps


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for their own byte; those from U+0100 on for the other bytes, in order.
    """
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file: lines of base64 and id, or JSON with byte-level characters."""
    with open(path, "rb") as file:
        if not path.endswith(".json"):
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        vocabulary = json.load(file)["model"]["vocab"]
    byte_of = byte_characters()
    return {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items()}


class TokenBytes:
    """The bytes of every token id, side by side in one array."""

    def __init__(self, tokens: dict[int, bytes]) -> None:
        self.lengths = np.zeros(max(tokens, default=-1) + 1, np.int64)
        self.lengths[list(tokens)] = [len(token) for token in tokens.values()]
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._data = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token begins in the decoded bytes."""
        sizes = self.lengths[ids]
        return np.cumsum(sizes) - sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The tokens' bytes, each token's written at its offset."""
        sizes = self.lengths[ids]
        source = np.arange(sizes.sum()) + np.repeat(self._starts[ids] - offsets, sizes)
        return self._data[source].tobytes()


class ByteBpe(PieceMemory):
    """Encodes by always merging the neighbours whose union has the smallest id, the first of equals."""

    def __init__(self, ranks: dict[bytes, int], remember: int = 250_000) -> None:
        super().__init__(remember)
        self._ranks = ranks
        self._of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self._pairs = PairTable(*np.array(pairs, np.int64).T)
        self.tokens = TokenBytes({rank: token for token, rank in ranks.items()})

    def learn(self, pieces: list[bytes]) -> list[bytes]:
        """Merge new pieces; one that is a token as a whole is that token."""
        whole = [self._ranks.get(piece) for piece in pieces]
        parts = [piece for piece, rank in zip(pieces, whole) if rank is None]
        symbols = self._of_byte[np.frombuffer(b"".join(parts), np.uint8)]
        merged = iter(cut_bytes(*self._pairs.merge(symbols, np.array([len(p) for p in parts], np.int64))))
        return [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of every text (null: none)."""
        data, starts, text_ends = split([t or "" for t in texts])
        bounds = starts.tolist()
        found = self.ids_of([data[a:b] for a, b in zip(bounds, bounds[1:])])
        cuts = [-1, *np.searchsorted(starts, text_ends).tolist()]  # the end of a text is a piece that is left out
        return [np.frombuffer(b"".join(found[a + 1:b]), "<u4") for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of this process; a worker that runs several tasks keeps what it has learned."""
    return ByteBpe(read_ranks(path))


def encoded(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode whole texts; strings that look like special tokens are ordinary text.

    Takes ``doc_id`` and ``text`` and returns one row per document: ``doc_id``,
    ``ids`` (little-endian unsigned 32-bit numbers) and ``offsets`` (the same
    way: the byte of the text at which each token begins). Null and empty texts
    have no tokens; rows with repeated or null doc_ids are encoded like any
    other; other columns are ignored. ``vocabulary_file`` must be readable on
    every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(vocabulary_file)
        for batch in text_steps(batches):
            ids = bpe.encode_batch(batch["text"].to_pylist())
            offsets = [bpe.tokens.offsets(i).astype("<u4").tobytes() for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(offsets, pa.binary())],
                ["doc_id", "ids", "offsets"])

    small_batches(docs.sparkSession)
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, offsets binary")


def with_decoded(tokens: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to rows made by :func:`encoded`.

    Ids and offsets of a part of a text are decoded as well, if the offsets are
    counted from its first token. Null ids give null.
    """
    @F.udf("binary", useArrow=True)
    def decode(ids: bytes | None, offsets: bytes | None) -> bytes | None:
        if ids is None or offsets is None:
            return None
        return byte_bpe(vocabulary_file).tokens.decode(np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<u4"))

    return tokens.withColumn("decoded", decode("ids", "offsets"))
