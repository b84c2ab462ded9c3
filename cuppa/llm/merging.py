"""Byte-pair merging of many pieces of text side by side, with a memory of recent ones."""

from __future__ import annotations

from abc import ABC, abstractmethod
from heapq import heapify, heappop, heappush

import numpy as np

_NO_MERGE = np.int32(2**31 - 1)
#: Pieces of more symbols are merged one by one, as the rounds of the others grow with the longest.
_SIDE_BY_SIDE = 48


class PairTable:
    """Which two neighbouring tokens merge, and into which. Of several, the smallest new id merges first."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self._lookup: dict[int, int] | None = None
        keys = np.asarray(left, np.int64) << 32 | np.asarray(right, np.int64)
        order = np.argsort(keys)
        self._bits = int(4 * keys.size).bit_length()
        self._keys = np.full((1 << self._bits) + 64, -1, np.int64)
        self._merged = np.full(self._keys.size, _NO_MERGE, np.int32)
        keys, merged = keys[order], np.asarray(merged, np.int32)[order]
        at, self._probes = self._slot(keys), 0
        while keys.size:  # all that find a free slot settle there; the others try the next one
            free = self._keys[at] == -1
            winner = np.zeros(at.size, bool)
            winner[np.unique(at, return_index=True)[1]] = True
            settled = free & winner
            self._keys[at[settled]], self._merged[at[settled]] = keys[settled], merged[settled]
            keys, merged, at = keys[~settled], merged[~settled], at[~settled] + 1
            self._probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into; a large number where it doesn't merge."""
        keys = left.astype(np.int64) << 32 | right
        at = self._slot(keys)
        found = np.where(self._keys[at] == keys, self._merged[at], _NO_MERGE)
        open_ = np.flatnonzero((found == _NO_MERGE) & (self._keys[at] != -1))
        for _ in range(self._probes):
            if not open_.size:
                break
            at[open_] += 1
            here = self._keys[at[open_]]
            hit = here == keys[open_]
            found[open_[hit]] = self._merged[at[open_[hit]]]
            open_ = open_[~hit & (here != -1)]
        return found

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces that stand one after the other in ``symbols``; returns their ids and how many each has."""
        ids, left = symbols.astype(np.int32), np.ones(symbols.size, bool)
        starts, after, before = np.cumsum(sizes) - sizes, np.arange(1, ids.size + 1), np.arange(-1, ids.size - 1)
        least = 2
        for width in (8, 16, _SIDE_BY_SIDE):
            rows = np.flatnonzero((sizes >= least) & (sizes <= width))
            self._merge_rows(ids, left, after, before, starts[rows], starts[rows] + sizes[rows], width)
            least = width + 1
        for row in np.flatnonzero(sizes >= least).tolist():
            start, end = starts[row], starts[row] + sizes[row]
            merged = self._merge_long(ids[start:end])
            ids[start:start + len(merged)], left[start + len(merged):end] = merged, False
        return ids[left], np.diff(np.concatenate([[0], np.cumsum(left)])[np.append(starts, ids.size)])

    def _merge_rows(self, ids: np.ndarray, left: np.ndarray, after: np.ndarray, before: np.ndarray, first: np.ndarray,
                    end: np.ndarray, width: int) -> None:
        """Merge pieces of up to ``width`` symbols in place: every round merges one pair of each.

        ``left`` tells which symbols still stand, ``after`` and ``before`` where their neighbours are.
        """
        columns = np.arange(width)
        row, column = np.nonzero(columns < (end - first)[:, None] - 1)
        new = np.full((first.size, width), _NO_MERGE, np.int32)  # what each symbol and the next merge into
        at = first[row] + column
        new[row, column] = self.find(ids[at], ids[at + 1])
        while first.size:
            column = new.argmin(axis=1)
            best = new[np.arange(first.size), column]
            going = best < _NO_MERGE
            if not going.all():
                new, first, end, column, best = new[going], first[going], end[going], column[going], best[going]
            at, row = first + column, np.arange(first.size)
            gone = after[at]
            next_ = after[gone]
            ids[at], left[gone], after[at] = best, False, next_
            new[row, gone - first] = new[row, column] = _NO_MERGE
            some = np.flatnonzero(next_ < end)
            before[next_[some]] = at[some]
            new[some, column[some]] = self.find(best[some], ids[next_[some]])
            some = np.flatnonzero(column > 0)
            previous = before[at[some]]
            new[some, previous - first[some]] = self.find(ids[previous], best[some])

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        """Merge one long piece in time n log n."""
        if self._lookup is None:
            used = self._keys >= 0
            self._lookup = dict(zip(self._keys[used].tolist(), self._merged[used].tolist()))
        ids, size = symbols.tolist(), symbols.size
        ends = list(range(1, size + 1))  # where the token that starts here ends; 0 inside a token
        before = list(range(-1, size))  # where the token to the left starts
        new = self.find(symbols[:-1], symbols[1:])
        pairs = [(int(new[i]), i, i + 2) for i in np.flatnonzero(new < _NO_MERGE).tolist()]
        heapify(pairs)
        while pairs:
            merged, start, end = heappop(pairs)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end or self._lookup.get(ids[start] << 32 | ids[middle]) != merged:
                continue  # one of the two has merged with another token
            ids[start], ends[start], ends[middle], before[end] = merged, end, 0, start
            for left, right in ((before[start], start), (start, end)):
                if left >= 0 and right < size:
                    new_id = self._lookup.get(ids[left] << 32 | ids[right])
                    if new_id is not None:
                        heappush(pairs, (new_id, left, ends[right]))
        return [token for token, end in zip(ids, ends) if end]


class PieceMemory(ABC):
    """Ids of the pieces met lately, as little-endian unsigned 32-bit numbers.

    Once ``remember`` pieces are held they become the older half of the memory:
    what is asked for again moves back, the rest is forgotten with the next turn.
    That bounds the memory and changes no result.
    """

    def __init__(self, remember: int = 250_000) -> None:
        self._remember = remember
        self._known: dict = {}
        self._older: dict = {}

    @abstractmethod
    def learn(self, pieces: list) -> list[bytes]:
        """The ids of pieces that are not in the memory."""

    def ids_of(self, pieces: list) -> list[bytes]:
        if len(self._known) > self._remember:
            self._known, self._older = {}, self._known
        return self.recall(pieces)

    def recall(self, pieces: list) -> list[bytes]:
        """:meth:`ids_of` without forgetting anything."""
        known, older = self._known, self._older
        found = list(map(known.get, pieces))
        if None in found:
            new = {piece for piece, ids in zip(pieces, found) if ids is None}
            again = [piece for piece in new if piece in older]
            known.update((piece, older[piece]) for piece in again)
            if unknown := list(new.difference(again)):
                known.update(zip(unknown, self.learn(unknown)))
            found = [known[piece] if ids is None else ids for piece, ids in zip(pieces, found)]
        return found


def cut_bytes(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Ids of several pieces, one after the other, as one value per piece."""
    raw, cuts = ids.astype("<u4").tobytes(), (np.concatenate([[0], np.cumsum(counts)]) * 4).tolist()
    return [raw[a:b] for a, b in zip(cuts, cuts[1:])]
