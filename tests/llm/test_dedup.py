"""SimHash groups and repeated lines against brute force over all pairs."""

import re

import numpy as np
import xxhash

import corpus_pipeline
from cuppa.llm import components, line_dedup, simhash
from tests.llm.rows import documents, empty, texts

LOWER = {i: i + 32 for i in range(65, 91)}


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(ids, prints, bits):
    root = dict(zip(ids, ids))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in zip(ids, prints):
        for j, b in zip(ids, prints):
            if i < j and (a ^ b).bit_count() <= bits:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in ids}


def test_groups_equal_all_pairs(spark):
    docs = documents(spark)
    expected = {row.doc_id: _fingerprint(row.text) for row in docs.collect()}
    groups = _components(list(expected), list(expected.values()), 2)
    got = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{f:016x}", groups[i]) for i, f in expected.items()}
    assert len(got) == len(expected)


def test_dense_groups_of_fingerprints_keep_every_connection(spark):
    rng = np.random.default_rng(3)
    prints = sorted({int(rng.integers(1 << 12)) << 20 for _ in range(300)} | {1 << 63, (1 << 63) + 3, 1 << 62})
    ids = list(range(len(prints)))
    rows = [(p - (1 << 64) if p >> 63 else p, i) for p, i in zip(prints, ids)]
    links = simhash.close_fingerprints(spark.createDataFrame(rows, "simhash long, id long"))
    found = {r.node: r.root for r in components.smallest_reachable(links).collect()}
    assert {i: found.get(i, i) for i in ids} == _components(ids, prints, 2)


def test_long_lists_keep_links_of_a_single_bit():
    chain = [0b0000, 0b0111, 0b0001, 0b0011]  # linked one after another, but not in this order
    apart = [x << 4 for x in range(1, 16) if x.bit_count() % 2 == 0]
    prints = np.array([*chain, *(x | y for x in apart for y in (0b1001, 0b1010, 0b1100, 0b1111, 0, 0b0011, 0b0101))],
                      np.uint64)
    assert prints.size > simhash._PAIRWISE
    later, earlier = simhash._list_links(prints, 1)
    assert set(zip(later.tolist(), earlier.tolist())) == {
        (i, j) for i in range(prints.size) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= 1}


def test_components_of_a_chain_a_star_and_odd_links(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199), (None, 5)]
    found = components.smallest_reachable(spark.createDataFrame(pairs, "node long, root long")).collect()
    assert {r.node: r.root for r in found} == {
        **{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}, 200: 199}


def _without_repeats(rows):
    seen, out = [], {}
    for doc_id, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = line.translate(LOWER).encode().split()
            tokens = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
            if tokens:
                hit = any(words == other or len(tokens & s) >= 0.8 * len(tokens | s) for other, s in seen)
                seen.append((words, tokens))
                if hit:
                    continue
            kept.append(line)
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


def test_repeated_lines_equal_brute_force(spark):
    docs = documents(spark)
    got = line_dedup.without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "removed_lines"]
    expected = _without_repeats([(r.doc_id, r.text) for r in docs.orderBy("doc_id").collect()])
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_short_lines_go_with_the_copy_of_their_document(spark):
    text = "Our beans\n\none two three four five six\n \nAll rights reserved."
    rows = [(1, text), (2, text), (3, "all  rights RESERVED.\nAll rights"), (4, "\n"), (5, "reserved. rights All")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == _without_repeats(rows)
    assert got == {1: text, 2: "\n ", 3: "All rights", 4: "\n", 5: "reserved. rights All"}
    assert {r.doc_id for r in corpus_pipeline.cut_repeated_lines(spark, docs, "").collect()} == {1, 3, 4, 5}


def test_near_repeats_are_found_in_a_table_of_doubled_rows(spark):
    lists = [(7, 1), (7, 2), (8, 1), (8, 3)]  # token and line: two lists that share their first line
    postings = spark.createDataFrame([(line, 10, 0, token) for token, line in lists * 2],
                                     "line long, size int, at int, token long")
    assert sorted((r.token, r.line) for r in line_dedup._candidate_lists(postings, 0.8).collect()) == lists
    base = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(base)), (2, " ".join([*base[:-1], "end"])), (3, " ".join(["start", *base[1:]]))]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted([*_without_repeats(rows).items()] * 2)


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    words = [f"w{i}" for i in range(40)]
    line, near = " ".join(words), " ".join([*words[:-1], "end"])
    rows = [(1, line), (2, f"first text of its own here\n{near}"), (2, "short\nsecond text with a line of its own")]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [
        (1, line), (2, "first text of its own here"), (2, "short\nsecond text with a line of its own")]


def test_tasks_that_cut_lines_run_one_python_function(spark):
    rows = [(i, f"a line that stands in every text\nand one of its own {i}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.cut_repeated_lines(spark, docs, "")  # looks at the new texts once more
    assert got._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1
    assert {r.doc_id: r.text for r in got.collect()} == _without_repeats(rows)


def test_many_repeats_are_cut_without_a_broadcast(spark, monkeypatch):
    docs = documents(spark)
    expected = _without_repeats([(r.doc_id, r.text) for r in docs.orderBy("doc_id").collect()])
    monkeypatch.setattr(line_dedup, "BROADCAST_ENTRIES", 0)
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()} == expected


def test_long_candidate_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BLOCK_ENTRIES", 1024)
    base = texts()[34].split("\n")[1].split()
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1:]])) for i in range(len(base))]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == _without_repeats(rows)


def test_empty_tables_and_rows_without_id(spark):
    assert simhash.near_duplicate_groups(empty(spark)).count() == 0
    assert line_dedup.without_repeated_lines(empty(spark)).count() == 0
    line = "one two three four five six"
    rows = [(None, line), (1, line), (2, line), (2, line)]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, line), (1, line), (2, ""), (2, "")]
