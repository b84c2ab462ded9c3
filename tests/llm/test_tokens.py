"""Token ids equal to those of the public libraries, exact round trips, and alignment against a plain count."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from cuppa.llm import alignment
from cuppa.llm.alignment import aligned, merged_totals
from cuppa.llm.byte_bpe import ByteBpe, encoded, read_ranks, with_decoded
from tests.llm.rows import documents, empty

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, LEVELS, PIECES = (os.path.join(FOLDER, name) for name in
                         ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts(count: int) -> list[str]:
    """Made-up texts of characters at which the split rules meet."""
    rng = random.Random(3)
    parts = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", "a", "B", "é", "漢字", "1", "२", "!", "?!",
             "　", "😀", "\x1c", "\0", " \n ", "'S", "ʼ", "𖵀", "<|endoftext|>", "▁", "<0x41>"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 50))) for _ in range(count)] + [
        "a" * 3000, " " * 1000, "'", "x'", "'r"]


def test_ids_equal_those_of_the_library(spark):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    texts = odd_texts(3000)
    bpe = ByteBpe(read_ranks(RANKS), remember=50)  # forgets most of what it meets
    for at in range(0, len(texts), 300):
        part = texts[at:at + 300]
        assert [ids.tolist() for ids in bpe.encode_batch(part)] == [library.encode_ordinary(t) for t in part]
    docs = documents(spark)
    rows = with_decoded(encoded(docs.unionAll(docs.limit(3)), RANKS), RANKS).collect()
    given = Counter((r.doc_id, r.text or "") for r in docs.unionAll(docs.limit(3)).collect())
    assert Counter((r.doc_id, r.decoded.decode()) for r in rows) == given
    text_of = {doc_id: text for doc_id, text in given}
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text_of[r.doc_id])


def test_any_part_of_a_text_decodes_by_its_offsets():
    bpe, text = ByteBpe(read_ranks(RANKS)), "Übung macht den Meister, 漢字 too"
    ids = bpe.encode_batch([text])[0]
    offsets = bpe.tokens.offsets(ids)
    assert bpe.tokens.decode(ids[3:6], offsets[3:6] - offsets[3]) == text.encode()[offsets[3]:offsets[6]]


def test_json_vocabulary_gives_the_same_ids_as_its_library():
    library = Tokenizer.from_file(LEVELS)
    library.encode_special_tokens = True
    texts = odd_texts(2000)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in ByteBpe(read_ranks(LEVELS)).encode_batch(texts)] == expected


def _plain_alignment(texts: list[str | None]) -> list[tuple]:
    first = Tokenizer.from_file(LEVELS)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    token_of = {i: token for token, i in read_ranks(LEVELS).items()}
    groups_of = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [token_of[i] for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups, left, right = [], [], []
        if text and b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            ends, at = set(np.cumsum([len(x) for x in b_bytes]).tolist()), 0
            b_left, b_at = list(zip(b, b_bytes)), 0
            for i, token in zip(a, a_bytes):
                left.append(i)
                at += len(token)
                if at in ends:
                    while b_at < at:
                        i, token = b_left.pop(0)
                        right.append(i)
                        b_at += len(token)
                    groups.append((left, right))
                    left, right = [], []
        groups_of.append(groups)
    counts = Counter((left[-1], right[-1]) for groups in groups_of for left, right in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = []
    for groups in groups_of:
        links = [(left[-1], right[-1]) for left, right in groups]
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        rows.append((sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups), len(groups),
                     len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[x] for x in links),
                     hashlib.sha256(written.encode()).hexdigest() if written else ""))
    return rows


def test_alignment_equals_a_plain_count(spark):
    docs = documents(spark)
    made_up = [(10_000 + i, t, None, 1, None, None) for i, t in enumerate(odd_texts(200))]
    docs = docs.unionAll(spark.createDataFrame([*made_up, made_up[0], (None, "a b", None, 1, None, None)], docs.schema))
    docs = docs.repartition(3).cache()
    given = docs.select("doc_id", "text").collect()
    expected = Counter((r.doc_id, *numbers) for r, numbers in zip(given, _plain_alignment([r.text for r in given])))
    assert Counter(map(tuple, aligned(docs, LEVELS, PIECES).collect())) == expected


def test_runs_are_merged_in_several_rounds():
    rng = np.random.default_rng(2)
    runs, plain = [], Counter()
    for _ in range(9):
        pairs = np.unique(rng.integers(0, 400, 60))
        totals = rng.integers(1, 9, pairs.size)
        runs.append((pairs, totals))
        plain.update(dict(zip(pairs.tolist(), totals.tolist())))
    halves = [merged_totals(runs[:4], 20)[:2], merged_totals(runs[4:], 20)[:2]]
    pairs, totals, most = merged_totals(halves, 20)
    assert dict(zip(pairs.tolist(), totals.tolist())) == plain
    assert all(m == max(n for p, n in plain.items() if p // 20 == pair // 20) for pair, m in zip(pairs.tolist(), most))


def test_many_small_runs(spark, monkeypatch):
    docs = documents(spark).repartition(2)
    whole = Counter(map(tuple, aligned(docs, LEVELS, PIECES).collect()))
    packed = [alignment._pack(np.array([3, 5]), np.array([2, 2])), alignment._pack(np.zeros(0, np.int64))]
    assert [a.tolist() for a in alignment._unpack(packed[0])] == [[3, 5], [2, 2]]
    assert [a.tolist() for a in alignment._unpack(packed[1])] == [[]]
    monkeypatch.setattr(alignment, "_FAN_IN", 2)
    assert Counter(map(tuple, aligned(docs.repartition(5), LEVELS, PIECES).collect())) == whole


def test_no_documents(spark):
    assert with_decoded(encoded(empty(spark), RANKS), RANKS).count() == 0
    assert aligned(empty(spark), LEVELS, PIECES).count() == 0
