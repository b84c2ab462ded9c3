"""Benchmark passages, vector neighbours, archives and page texts."""

import base64
import hashlib
import io
import random
import re
import zipfile

import numpy as np

from cuppa.llm import decontamination, neighbours, warc
from cuppa.llm.html_text import visible_text, with_text
from tests.llm.rows import documents, empty, texts

LOWER = {i: i + 32 for i in range(65, 91)}


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_passages_equal_brute_force(spark, monkeypatch):
    source = texts()
    items = [(1, " ".join(source[2].split()[:14]).upper() + "!"), (20, "a, b"), (3, source[3]), (4, None), (5, "..."),
             (6, "É ÇA"), (7, "é ça"), (3, "a")]
    docs = documents(spark).collect()
    for limit in (100_000, 3):  # all windows at once, and in several passes
        monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", limit)
        found = decontamination.contamination(documents(spark), spark.createDataFrame(items, "item_id long, text string"))
        got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
        for doc in docs:
            words, hit, ids = _words(doc.text), set(), set()
            for item, text in items:
                tokens = _words(text)
                windows = [tokens[i:i + 10] for i in range(max(1, len(tokens) - 9))] if tokens else []
                for w in windows:
                    for i in range(len(words) - len(w) + 1):
                        if words[i:i + len(w)] == w:
                            hit |= set(range(i, i + len(w)))
                            ids.add(item)
            digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
            assert got[doc.doc_id] == (len(words), len(hit), len(ids), digest, bool(hit))


def test_passages_of_empty_tables_and_null_ids(spark):
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert decontamination.contamination(empty(spark), items).count() == 0
    assert not decontamination.contamination(documents(spark), items.where("false")).where("contaminated").count()
    docs = spark.createDataFrame([(None, "one two"), (1, "two one")], "doc_id long, text string")
    assert [r.doc_id for r in decontamination.without_contaminated(docs, items).collect()] == [1]


def test_neighbours_find_nearly_all_and_rank_ties_by_id(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.2, 3, (3000, 1))
    vectors[100:400] = vectors[0]  # one vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] + [1.0] * 15), (9020, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table).collect()
    found = recall = 0
    for q in range(0, 3000, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, *_ in mine] == list(range(1, 21))
        assert np.allclose([s for *_, s in mine], scores[[v for _, v, _ in mine]])
        recall += len({v for _, v, _ in mine} & set(order))
        found += 20
    assert recall / found > 0.9
    assert {r.query_id for r in got} == set(range(0, 3000, 20))
    assert neighbours.nearest_neighbours(table.where("false")).count() == 0


def test_archives_give_back_every_page(spark, scratch):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é" * 100_000, "<p>b</p>", "<p>a</p>"]
    rows = [(i + 1, None if i == 1 else f"http://example.com/{i}\r\nX: y", h, 1) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    got = {r.page_id: r for r in warc.archived(pages, str(scratch / "archives")).collect()}
    first = {}
    for page_id, _, text, _ in rows:
        payload, r = (text or "").encode(), got[page_id]
        response = first.setdefault(payload, page_id)
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if response == page_id else ("revisit", response))
        assert bytes(r.payload) == (payload if response == page_id else b"")
    assert warc.archived(pages.where("false")).count() == 0


def test_archives_keep_pages_with_shared_or_missing_ids(spark):
    rows = [(1, None, "a"), (2, None, "a"), (2, None, "b"), (None, None, "a"), (None, None, "c"), (3, None, "b")]
    got = warc.archived(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, bytes(r.payload)) for r in got) == [
        (0, "response", 0, b"a"), (0, "response", 0, b"c"), (1, "response", 0, b"a"), (2, "response", 0, b"b"),
        (2, "revisit", 1, b""), (3, "revisit", 2, b"")]


def test_archives_are_zip_files_with_and_without_64_bit_fields():
    for limit in (0xFFFFFFFF, 10):
        out = io.BytesIO()
        writer = warc.ArchiveWriter(out, zip64_from=limit)
        writer.member("archive/a", [b"hello ", b"world, hello"])
        writer.member("indexes/b", [b"1 2 3\n"])
        writer.close()
        reader = warc.ArchiveReader(io.BytesIO(out.getvalue()), len(out.getvalue()))
        assert reader.read("archive/a", 6, 5) == b"world"
        assert reader.read("indexes/b") == b"1 2 3\n"
        if limit == 0xFFFFFFFF:
            assert zipfile.ZipFile(out).read("archive/a") == b"hello world, hello"


def test_page_text_layout():
    assert visible_text("<title>t</title><h1>A  b</h1><p>One<br>two<p>Three<ul><li>x<li>y<ol><li>z</ol></ul>"
                        "<div hidden>no</div><p style='display: none'>no</p><script>var t='</p>'</script>end") == (
        "A b\n\nOne\ntwo\n\nThree\n\n- x\n- y\n  1. z\n\nend")
    assert visible_text("<table><tr><th>Name<th>Qty<tr><td>Beans &amp; milk<td>2</table>") == (
        "Name          Qty\nBeans & milk  2")
    assert visible_text("<pre>a\n  b</pre>") == "a\n  b"


def test_parts_of_hidden_elements_can_be_visible():
    assert visible_text("<div style='visibility:hidden'>no<br><b>no</b><p style='color: red; visibility: visible'>yes"
                        "<i>too</i></p></div><p style='backface-visibility: hidden'>and this") == "yestoo\n\nand this"
    assert visible_text("<div style='display:none'><p style='visibility:visible'>no</p></div>ok") == "ok"


def test_lists_and_tables_within_each_other():
    assert visible_text("<ul><li>a<table><tr><td><li>in a cell<td>b</table><li>c</ul>").split() == (
        "- a - in a cell b - c".split())
    assert visible_text("<ul><li>x<table><tr><td>1<td>2<tr><td><li>3</td><td>4</table></ul>").splitlines()[-2:] == [
        "  1    2", "  - 3  4"]


def test_cells_over_several_rows_and_wide_characters_keep_columns_aligned():
    assert visible_text("<table><tr><td rowspan=2>Kenya<td>AA<td>10<tr><td>AB<td>8<tr><td>Peru<td>A<td>7</table>") == (
        "Kenya  AA  10\n       AB  8\nPeru   A   7")
    assert visible_text("<table><tr><td>珈琲<td>1<tr><td>tea<td>2</table>") == "珈琲  1\ntea   2"


def test_archive_paths_may_use_the_names_of_hadoop():
    system, path = warc.open_path("s3a://bucket/archives/a.zip?region=us-east-1")
    assert (system.type_name, path) == ("s3", "bucket/archives/a.zip")


def test_text_after_an_open_head_is_visible():
    assert visible_text("<head><title>T</title>Hello <b>world</b>") == "Hello world"
    assert visible_text("<head>\n<meta charset=utf-8><title>T</title>\n<a href=x>Link</a> and text") == "Link and text"
    assert visible_text("<head><noscript><p>no</p></noscript><style>p {}</style><title>a <b>b</b></title><p>yes") == "yes"


def test_formulas_and_labels_of_drawings_are_visible():
    assert visible_text("<p>If <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> then") == (
        "If x=1 then")
    assert visible_text("<svg><title>no</title><desc/><metadata>no</metadata><path d='M0'/><text>North</text>"
                        "<text>South</text></svg> <desc>pole</desc>") == "North South pole"


def test_page_text_of_odd_pages(spark):
    deep = "<div>" * 20_000 + "deep" + "<table><tr><td>" * 200 + "cell"
    random_tags = "".join(random.Random(3).choices(["<p>", "</p>", "<td>", "</table>", "<li", "&#x;", ">", "t "], k=3000))
    rows = list(enumerate([None, "", "plain", deep, random_tags, "<!-- open"]))
    got = {r.page_id: r.text for r in with_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert (got[0], got[1], got[2]) == ("", "", "plain")
    assert "deep" in got[3] and "cell" in got[3]


def test_very_large_and_very_small_vectors():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 8))
    for scale in (1e160, 1e-170):
        index = neighbours.CollisionIndex(vectors * scale, least=200, share=0.1)
        plain = neighbours.CollisionIndex(vectors, least=200, share=0.1)
        for query in vectors[:5]:
            assert set(index.candidates(query * scale, 5)) == set(plain.candidates(query, 5))
