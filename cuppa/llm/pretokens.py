"""Where byte-level vocabularies split text before merging, found for whole batches at once.

The split rule, tried in this order at every place where a piece ends:

* an apostrophe with s, t, m, d, re, ve or ll;
* letters, or numbers, or other visible characters, each with one space before them;
* white space, but for its last character if a visible one follows;
* white space.

Every character has a class that also tells what follows it. A small automaton
reads the classes; its state says what the current piece holds. Each class is a
function from states to states, and such functions can be composed in any
grouping. So the text is cut into equal blocks, the functions of all blocks are
composed side by side, a scan over the blocks gives the state that each starts
in, and a second sweep marks where pieces begin.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

#: Letters and numbers of Unicode 16, which Python's own tables may not know yet: first and last code point.
_NEW_LETTERS = [(0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
                (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E),
                (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0),
                (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED),
                (0x1E5F0, 0x1E5F0)]
_NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
                (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
#: The characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Classes of characters.
LETTER, NUMBER, OTHER, GAP, LAST_SPACE, LAST_WHITE, SHORT_ENDING, LONG_ENDING, TEXT_END = range(9)
# What the piece that the automaton is in holds. After NOTHING, a new piece always begins.
NOTHING, LETTERS, NUMBERS, OTHERS, WHITE, SPACE, ONE_LEFT, TWO_LEFT = range(8)

#: Code points in a block; the sweeps take as many steps.
_BLOCK = 256


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.full(0x110000, OTHER, np.uint8)  # no letters or numbers from plane 4 on
    table[:0x40000] = [kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x40000)]
    for kind, ranges in ((LETTER, _NEW_LETTERS), (NUMBER, _NEW_NUMBERS)):
        for first, last in ranges:
            table[first:last + 1] = kind
    table[WHITE_SPACE] = GAP
    return table


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """For class c and state s, at ``8 * c + s``: the next state, and whether a piece begins at the character."""
    to, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS)):
        to[kind], begins[kind, [run, SPACE]] = run, False
    for kind, rest in ((SHORT_ENDING, ONE_LEFT), (LONG_ENDING, TWO_LEFT)):  # an ending only where a piece begins
        to[kind] = rest
        to[kind, [OTHERS, SPACE]], begins[kind, [OTHERS, SPACE]] = OTHERS, False
    to[GAP], begins[GAP, WHITE] = WHITE, False
    to[LAST_SPACE], to[LAST_WHITE], to[TEXT_END] = SPACE, NOTHING, NOTHING
    to[:, ONE_LEFT], to[:, TWO_LEFT], begins[:, [ONE_LEFT, TWO_LEFT]] = NOTHING, ONE_LEFT, False
    return to.ravel(), begins.ravel()


_NEXT, _BEGINS = _automaton()


def character_classes(points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """The class of every code point; ``text_ends`` are the places of the characters that separate texts."""
    classes = code_point_classes()[points]
    classes[text_ends] = TEXT_END
    white = np.flatnonzero(classes == GAP)
    after = classes[white + 1]  # the last character of all ends a text, so there is always a next one
    last = white[(after != GAP) & (after != TEXT_END)]
    classes[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_WHITE)
    quote = np.flatnonzero((points == ord("'")) & (classes == OTHER))
    one, two = points[quote + 1], points[np.minimum(quote + 2, points.size - 1)]
    classes[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_ENDING
    long = np.zeros(quote.size, bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    classes[quote[long]] = LONG_ENDING
    return classes


def piece_starts(classes: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each character."""
    size = classes.size
    rows = -(-size // _BLOCK)
    padded = np.full(rows * _BLOCK, TEXT_END, np.uint8)
    padded[:size] = classes
    steps = np.ascontiguousarray(padded.reshape(rows, _BLOCK).T) * np.uint8(8)
    composed = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for step in steps:  # the function of every block
        composed = _NEXT[step[:, None] + composed]
    reach = 1
    while reach < rows:  # the function of everything up to the end of every block
        composed[reach:] = np.take_along_axis(composed[reach:], composed[:-reach], axis=1)
        reach *= 2
    state = np.concatenate([[np.uint8(NOTHING)], composed[:-1, NOTHING]])
    begins = np.empty((_BLOCK, rows), bool)
    for i, step in enumerate(steps):
        at = step + state
        begins[i], state = _BEGINS[at], _NEXT[at]
    return begins.T.ravel()[:size]


def split(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts' bytes, each text ended by one more byte; where pieces begin in them; and where texts end.

    The byte that ends a text counts as a piece of its own.
    """
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    text_ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1
    begins = np.flatnonzero(piece_starts(character_classes(points, text_ends)))
    widths = 1 + (points >= 0x80) + (points >= 0x800).astype(np.int64) + (points >= 0x10000)
    at = np.cumsum(widths) - widths
    return joined.encode(), at[begins], at[text_ends]
