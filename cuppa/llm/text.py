"""Vectorised words, lines and shingles of many texts at once.

The texts of an Arrow batch are one byte array; words, their 64-bit hashes and
the hashes of word sequences come from a few NumPy operations over it instead of
a Python loop over words. White space is the ASCII white space, A-Z count as
a-z, and other letters keep their case.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_FACTOR = 0x9E3779B97F4A7C15
_codes = np.random.Generator(np.random.PCG64(20240701)).integers(1, 2**64, 256, np.uint64, endpoint=False)
_codes[ord("A"):ord("Z") + 1] = _codes[ord("a"):ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64."""
    inverse = pow(_FACTOR, -1, 2**64)
    out = []
    for base in (_FACTOR, inverse):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by one newline, and the start of every text (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    parts = b"\n".join([*(v.as_buffer() for v in column), b""])
    lengths = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    return np.frombuffer(parts, np.uint8), starts


class Words:
    """Words of several texts: their bounds in ``data``, the text each belongs to, and hashes.

    ``between`` marks the bytes that separate words; white space by default.
    """

    def __init__(self, column: pa.Array, between: np.ndarray = SPACE) -> None:
        self.data, self.text_starts = text_bytes(column)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], between[self.data], [True]])))
        self.starts, self.ends = edges[0::2], edges[1::2]
        powers, self._inverse = _powers(1 << max(19, int(self.data.size).bit_length()))
        sums = np.cumsum(_codes[self.data] * powers[:self.data.size])
        self._sums = np.concatenate([np.zeros(1, np.uint64), sums])
        self.text = np.searchsorted(self.text_starts, self.starts, side="right") - 1
        self.hashes = self.spans(self.starts, self.ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes; equal spans have equal hashes wherever they stand."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all sequences of ``n`` consecutive words; entry i starts at word i."""
    count = max(0, hashes.size - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_FACTOR) + hashes[i:i + count]
    return mixed(out)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of words from ``starts`` to before ``ends`` (word numbers)."""
    powers, inverse = _powers(1 << max(19, int(hashes.size).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:hashes.size])])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])
