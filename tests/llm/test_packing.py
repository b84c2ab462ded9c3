"""Packing: tokens as the tokenizer gives them, gapless sequences, and few of them."""

import os
import sys
import zlib

import numpy as np
from tokenizers import Tokenizer

from cuppa.llm.jobs import word_vocabulary
from cuppa.llm.packing import fullest_combination, pack_documents, plan_packing
from cuppa.llm.tokenize import WordTokenizer
from tests.llm.rows import documents, empty


def test_pieces_are_whole_texts_and_fill_sequences(spark):
    docs = documents(spark)
    odd = ["It's <|endoftext|> HERE", "<|startoftext|>", "we'LL 12ab34 don't--stop", "ΣΑΣ\x1dİx", "x" * 300, "a\u0301é ½Ⅷ"]
    docs = docs.unionAll(spark.createDataFrame([(1000 + i, t, None, 1, None, None) for i, t in enumerate(odd)], docs.schema))
    tokenizer = Tokenizer.from_file(word_vocabulary())
    expected = {}
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, ids.size, 4096)):
            part = ids[start:start + 4096]
            expected[row.doc_id, piece] = (start, part.size, zlib.crc32(part.tobytes()), part.tolist())
    got = pack_documents(docs, word_vocabulary(), with_ids=True).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32, r.ids) for r in got} == expected
    places = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 4096
    assert len(places) == -(-sum(places.values()) // 4096)
    assert os.path.basename(word_vocabulary()) == "word_bpe_49k.json"


def test_word_endings_and_white_space_as_the_library_has_them():
    parts = ["'", "'s", "'re", "'ll", "'v", "'S", "s", "e", "l", "ab", "1", "23", "½", "é", "a\u0301", "漢", "😀", " ", "\n",
             "\x1d", "\x85", "\u3000", "\u200b", "-", "--", ".", "Σ", "\0", "x" * 60]
    rng = np.random.default_rng(7)
    texts = [None, "", " ", *("".join(rng.choice(parts, n)) for n in rng.integers(1, 25, 2000))]  # made up for this test
    library = Tokenizer.from_file(word_vocabulary())
    got = [np.frombuffer(ids, "<u4").tolist() for ids in WordTokenizer(word_vocabulary()).encode_batch(texts)]
    assert got == [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_tokenising_makes_no_python_calls_per_word():
    tokenizer, rng = WordTokenizer(word_vocabulary()), np.random.default_rng(11)

    def calls(words: int) -> int:
        text = " ".join("".join(word) for word in rng.choice(list("aeinorst"), (words, 9)))  # made up for this test
        seen = []
        sys.setprofile(lambda frame, event, arg: seen.append(event))
        try:
            tokenizer.encode_batch([text])
        finally:
            sys.setprofile(None)
        return len(seen)

    calls(10)
    assert calls(20_000) < 2 * calls(1_000)


def test_fullest_combination_finds_the_best_sum():
    rng = np.random.default_rng(5)
    for _ in range(50):
        lengths = rng.integers(1, 60, 12).tolist()
        counts = {n: lengths.count(n) for n in lengths}
        taken = fullest_combination(counts, 60)
        sums = {max(lengths)}
        rest = sorted(lengths)[:-1]
        for n in rest:
            sums |= {s + n for s in sums if s + n <= 60}
        assert sum(n * k for n, k in taken.items()) == max(sums)
        assert all(k <= counts[n] for n, k in taken.items())


def test_plan_places_every_piece():
    counts = {4096: 3, 4000: 10, 96: 4, 50: 11, 1: 7}
    plan = plan_packing(counts, 4096)
    assert plan.sequences == 14  # three full ones, ten around the pieces of 4,000, and one for what is left
    assert plan.keys.size == plan.times.size >= len(counts)


def test_no_documents(spark):
    assert pack_documents(empty(spark), word_vocabulary()).count() == 0
