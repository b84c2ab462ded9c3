"""The corpus operations applied to the tables of one data folder.

Every job takes a session and the folder, reads whole tables and returns one
DataFrame with ids, counts and scores.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuppa.llm import (alignment, byte_bpe, decontamination, html_text, language_model, line_dedup, neighbours, packing,
                       quality, simhash, toxicity, warc, whitening)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A file in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_vocabulary() -> str:
    """The tokenizer file that training sequences are made with."""
    return vocabulary("word_bpe_49k.json")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 4,096 tokens as possible."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), word_vocabulary())


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents by SimHash fingerprints of three-word shingles at most two bits apart."""
    return simhash.near_duplicate_groups(_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure how much of every document stands in benchmark items, by windows of ten words."""
    return decontamination.contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for quality, learning from three quarters of the labelled ones."""
    return quality.quality_scores(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for toxicity, learning from four fifths of the labelled ones."""
    return toxicity.toxicity_scores(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut from every document the lines that an earlier line of any document equals or nearly equals."""
    texts = _table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(texts)


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents by a subword language model learned from four fifths of them."""
    return language_model.likelihoods(_table(spark, base_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to ZIP-packaged WARC archives and list the records that are read back from them."""
    return warc.archived(_table(spark, base_dir, "pages")).drop("payload")


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the twenty nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, base_dir, "embeddings"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract the visible text of all pages."""
    return html_text.with_text(_table(spark, base_dir, "pages"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project all vectors on their first four principal components, each scaled to variance one.

    ``deviation`` is null where it exceeds the range of a long.
    """
    found = whitening.whitened(_table(spark, base_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents with a multilingual byte-level vocabulary, decode the ids, and give digests of both."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.with_decoded(byte_bpe.encoded(_table(spark, base_dir, "documents"), ranks), ranks)
    return tokens.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align the tokens of two vocabularies in all documents and weigh their links by corpus-wide counts."""
    return alignment.aligned(_table(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.json"),
                             vocabulary("piece_bpe_32k.model"))
