"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. ``run`` writes the
result of every stage to the shared folder and reads it again for the next, so a
lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuppa.llm import decontamination, line_dedup, packing, quality, simhash
from cuppa.llm.jobs import word_vocabulary
from cuppa.llm.shared import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; every row is judged by its own text."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return quality.accepted(docs, labels)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier one; a document that loses its whole text this way goes."""
    cleaned = line_dedup.without_repeated_lines(docs)
    left = cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every SimHash group, and one of equal rows."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return decontamination.without_contaminated(docs, benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, word_vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of one data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
