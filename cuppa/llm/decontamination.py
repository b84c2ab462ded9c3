"""Find passages of benchmark items in documents, with Spark's own functions throughout.

An item is a set of windows of consecutive words. A window occurs in a document
only if all of its words do, so a necessary prefix of one word is enough: the
window's rarest word over all documents. Document words are joined with these
prefix words; the window's length and the word's place in it say where the
window would lie, and only there are the words compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuppa.llm.shared import staged

#: Everything between words: ASCII characters other than letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Windows sent to every executor at once (a few hundred bytes each); more are searched for in several passes.
BROADCAST_WINDOWS = 100_000


def _plain(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, _UPPER, _UPPER.lower())


def _words(text: Column) -> Column:
    """Words of a text; an empty string may stand at either end."""
    return F.split(text, _BETWEEN)


def benchmark_windows(benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """All windows of the items: ``item_id``, ``words`` (array) and ``n``.

    An item with fewer words is one window; one without words has none.
    """
    words = F.filter(_words(_plain(F.col("text").cast("string"))), lambda w: w != "")
    items = benchmark.select("item_id", words.alias("all")).where(F.size("all") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - window_words + 1, F.lit(1))))
    windows = items.select("item_id", "all", starts.alias("start"))
    return windows.select("item_id", F.slice("all", F.col("start"), window_words).alias("words")).distinct().withColumn(
        "n", F.size("words"))


def _with_prefix_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each window's rarest word over all documents (``prefix``) and its place in the window (``at``)."""
    vocabulary = windows.select(F.explode("words").alias("word")).select(F.lower("word").alias("word")).distinct()
    vocabulary = staged(vocabulary, "vocabulary")
    texts = docs.select(F.explode(_words(F.col("text"))).alias("word")).select(F.lower("word").alias("word"))
    size = vocabulary.count()
    small = F.broadcast(vocabulary) if size <= BROADCAST_WINDOWS * 10 else vocabulary
    counts = texts.join(small, "word").groupBy("word").agg(F.count("*").alias("seen"))
    places = windows.select("item_id", "words", "n", F.posexplode("words").alias("at", "word"))
    rated = places.withColumn("word", F.lower("word")).join(counts, "word", "left")
    order = F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "word", "at")
    best = rated.groupBy("item_id", "words", "n").agg(F.min(order).alias("first"))
    return best.select("item_id", F.concat_ws(" ", "words").alias("window"), "n",
                       F.col("first.word").alias("prefix"), F.col("first.at").alias("at"))


def passage_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Every occurrence of a benchmark window: ``doc_id``, ``start`` (word position), ``n`` and ``item_id``."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    parts = 1 + benchmark_windows(benchmark, window_words).count() // BROADCAST_WINDOWS
    windows = staged(_with_prefix_word(benchmark_windows(benchmark, window_words), texts), "windows")
    exploded = texts.select("doc_id", _words(F.col("text")).alias("all")).select(
        "doc_id", "all", F.posexplode("all").alias("position", "word"))
    start = F.col("position") - F.col("at")
    there = (F.lower("word") == F.col("prefix")) & (start >= 0) & (start + F.col("n") <= F.size("all")) & (
        _plain(F.concat_ws(" ", F.slice("all", start + 1, F.col("n")))) == F.col("window"))
    found = []
    for part in range(parts):  # each pass holds a bounded share of the windows in memory
        share = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part) if parts > 1 else windows
        found.append(exploded.join(F.broadcast(share), there).select("doc_id", start.alias("start"), "n", "item_id"))
    return reduce(DataFrame.unionAll, found)


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """How much of each document stands in benchmark items.

    Takes ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text``
    of the benchmark; other columns are ignored. Returns one row per document:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``n_items``, ``items_sha256`` (of the item ids, sorted as strings
    and joined by commas) and ``contaminated``. Null and empty texts have no
    words and no hits. Rows that share a doc_id, null included, share their
    hits. An empty benchmark leaves every document clean.
    """
    hits = staged(passage_hits(docs, benchmark, window_words), "hits")
    longest = hits.groupBy("doc_id", "start").agg((F.col("start") + F.max("n")).alias("end"))
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = longest.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
    words = covered.groupBy("doc_id").agg(
        F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))).alias("n_hit"))
    items = hits.select("doc_id", F.col("item_id").cast("string").alias("item")).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item")).alias("items"))
    per_doc = words.alias("w").join(items.alias("i"), F.col("w.doc_id").eqNullSafe(F.col("i.doc_id"))).select(
        F.col("w.doc_id").alias("hit_doc"), "n_hit", "items")
    sizes = docs.select("doc_id", F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(_WORD)), F.lit(0))
                        .cast("long").alias("n_words"))
    joined = sizes.join(per_doc, F.col("doc_id").eqNullSafe(F.col("hit_doc")), "left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns.

    Every text is judged for itself, whatever doc_id it has. Null and empty texts stay.
    """
    text_id = F.xxhash64(F.col("text").cast("string"))
    texts = docs.select(text_id.alias("doc_id"), "text")
    touched = passage_hits(texts, benchmark, window_words).select(F.col("doc_id").alias("hit_text")).distinct()
    return docs.join(touched, text_id == F.col("hit_text"), "left_anti")
