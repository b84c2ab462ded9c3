"""The stages of the corpus pipeline one after another."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from cuppa.llm.decontamination import without_contaminated
from cuppa.llm.simhash import fingerprint, without_near_duplicates
from tests.llm.rows import documents, empty, sentence


def test_every_stage_works_on_what_the_last_one_kept(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left


def test_one_row_of_every_group_of_near_duplicates_stays(spark):
    """Made-up rows: texts that stand twice, ids shared by different texts, and rows without an id."""
    docs = documents(spark)
    rng = random.Random(8)
    unique, copied = sentence(rng, 40), docs.where("doc_id = 1").first().text
    odd = [(1, unique), (2, copied), (2, sentence(rng, 50)), (None, copied), (None, sentence(rng, 30))]
    docs = docs.unionAll(spark.createDataFrame([(i, t, None, 1, None, None) for i, t in odd], docs.schema))
    docs = docs.unionAll(docs.limit(9)).unionAll(docs.where("doc_id IS NULL"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    group = {text: text for _, text in rows}
    prints = {text: fingerprint(text) for text in group}
    for a in group:
        for b in group:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {text: new if of == old else of for text, of in group.items()}
    members = defaultdict(set)
    for doc_id, text in rows:
        members[group[text]].add((doc_id is None, doc_id))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(kept) == len(members) and {group[t] for _, t in kept} == set(members)
    assert all((i is None, i) == min(members[group[t]], key=lambda m: (m[0], m[1] or 0)) for i, t in kept)
    assert (1, unique) in kept
    assert without_near_duplicates(empty(spark)).count() == 0


def test_texts_without_near_duplicates_are_not_shuffled(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 40)) for i in range(60)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows + [(90, rows[0][1])] + rows[1:2], 6), "doc_id long, text string")
    place = F.spark_partition_id().alias("place")
    before = {r.doc_id: r.place for r in docs.select("doc_id", place).collect()}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large for it
    try:
        after = without_near_duplicates(docs).select("doc_id", place).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r.doc_id for r in after) == list(range(60))
    assert all(r.place == before[r.doc_id] for r in after if r.doc_id > 1)


def test_a_clean_text_is_kept_whatever_its_id(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, "x " + passage, None, 1, None, None), (1, "clean", None, 1, None, None), (None, passage, None, 1, None, None),
            (None, None, None, 1, None, None), (2, "clean", None, 1, None, None)]
    docs = spark.createDataFrame(rows, documents(spark).schema)
    kept = without_contaminated(docs, spark.createDataFrame([("b", passage)], "item_id string, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(1, "clean"), (2, "clean")]
    assert kept.count() == 3
