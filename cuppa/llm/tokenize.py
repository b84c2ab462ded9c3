"""Token ids of whole texts with a public tokenizer whose words end at white space and punctuation.

The vocabulary splits text into words, tried in this order at every place where a word ends:

* an apostrophe with s, t, m, d, re, ve or ll;
* letters, or one number, or other visible characters.

Ids never span two words. So the words of many texts are found at once, and each
different one is merged once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cuppa.llm.byte_bpe import byte_characters
from cuppa.llm.merging import PairTable
from cuppa.llm.pretokens import GAP, NUMBER, code_point_classes


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one after the other, and how many there are up to the end of each text."""
    joined = "\n".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    classes = code_point_classes()[points]
    visible = classes != GAP
    begins = classes == NUMBER
    begins[:1] = True
    begins[1:] |= classes[1:] != classes[:-1]
    quote = np.flatnonzero((points == ord("'")) & begins)  # an ending only where a word begins
    one, two = points[quote + 1], points[np.minimum(quote + 2, points.size - 1)]  # a line break ends the last text
    size = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    for a, b in ("re", "ve", "ll"):
        size[(one == ord(a)) & (two == ord(b))] = 2
    quote, size = quote[size > 0], size[size > 0]
    begins[quote + 1], begins[quote + size + 1] = False, True
    starts = np.flatnonzero(begins & visible)
    widths = visible.astype(np.uint8)  # bytes of each character in UTF-8, none for white space
    for wider in (0x80, 0x800, 0x10000):
        widths += visible & (points >= wider)
    ends = np.cumsum(widths, dtype=np.int64)
    offsets = np.append(ends[starts] - widths[starts], ends[-1:])
    data = points[visible].tobytes().decode("utf-32-le").encode()
    words = pa.Array.from_buffers(pa.large_string(), starts.size, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words, np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts], dtype=np.int64))


class WordTokenizer:
    """Ids as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them, several times faster.

    The few texts that hold the name of a special token are left to the library.
    """

    def __init__(self, path: str) -> None:
        self._path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, merges = content["model"]["vocab"], content["model"]["merges"]
        self._special = re.compile("|".join(re.escape(token["content"]) for token in content["added_tokens"]) or "(?!)")
        self._pairs = PairTable(*np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).T)
        self._symbols = np.zeros((2, 256), np.int32)  # of bytes within and at the end of a word
        for character, byte in byte_characters().items():
            self._symbols[:, byte] = ids[character], ids[character + "</w>"]

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)

    def _normal(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        if "Σ" in text or "İ" in text:  # Python lower-cases these by their neighbours
            return self._library.normalizer.normalize_str(text)
        return unicodedata.normalize("NFC", text).lower()

    def _merged(self, words: pa.Array) -> pa.Array:
        """The ids of every word, as little-endian unsigned 32-bit numbers."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
        at_end = np.zeros(data.size, np.int64)
        at_end[offsets[1:] - offsets[0] - 1] = 1
        ids, counts = self._pairs.merge(self._symbols[at_end, data], np.diff(offsets))
        ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]) * 4
        return pa.Array.from_buffers(pa.large_binary(), len(words),
                                     [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """For each text, its ids as little-endian unsigned 32-bit numbers (null: none)."""
        special = {i: np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                   for i, text in enumerate(texts) if text and self._special.search(text)}
        words, ends = split_words(["" if i in special or not text else self._normal(text) for i, text in enumerate(texts)])
        if not len(words):
            return [special.get(i, b"") for i in range(len(texts))]
        different = words.dictionary_encode()
        _, offsets, data = self._merged(different.dictionary).take(different.indices).buffers()
        cuts = np.frombuffer(offsets, np.int64)[np.append(0, ends)].tolist()
        ids = memoryview(data)
        return [special.get(i) or bytes(ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process; a worker that runs several tasks reads the vocabulary once."""
    return WordTokenizer(path)
