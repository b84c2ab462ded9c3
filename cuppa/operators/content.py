"""Content and search: page scores, search-term value, source SEO, top pages.

Per-section and global top-k use ``row_number`` with a rank filter; Spark
plans these with a group limit before the shuffle, so each task forwards at
most k rows per section however many pages there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuppa.functions.exprs import MONEY, contains_any_ci, filter_range, ranked, ratio, zero_money
from cuppa.operators.traffic import merged_page_means

NOT_SET = "(not set)"

# Page sections scored separately; a path can belong to both.
PAGE_SECTIONS = ["product", "blog"]


def page_scores(web_page: DataFrame, start=None, end=None) -> DataFrame:
    """Per (section, page_path): summed sessions, mean duration and bounce, content score.

    score = 0.4 sessions + 0.4 mean_duration + 0.2 (100 - mean_bounce), a NULL part 0.
    """
    p = filter_range(web_page, "date", start, end)
    marks = F.array_compact(F.array(*[F.when(contains_any_ci("page_path", [s]), F.lit(s))
                                      for s in PAGE_SECTIONS]))
    tagged = p.select(F.explode(marks).alias("section"), "page_path", "sessions",
                      "average_session_duration", "bounce_rate")
    per = tagged.groupBy("section", "page_path").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.avg("average_session_duration").alias("mean_duration"),
        F.avg("bounce_rate").alias("mean_bounce"))
    score = (0.4 * F.col("sessions") + 0.4 * F.coalesce(F.col("mean_duration"), F.lit(0.0))
             + 0.2 * F.coalesce(100 - F.col("mean_bounce"), F.lit(0.0)))
    return per.withColumn("score", score)


def page_performance(web_page: DataFrame, start=None, end=None, k: int = 10) -> DataFrame:
    """Top k product pages and top k blog pages by content score."""
    top = ranked(page_scores(web_page, start, end), [F.col("score").desc(), F.col("page_path").asc()],
                 k=k, partition=["section"])
    return top.select("section", F.col("rank").cast("int"), "page_path", "sessions", "mean_duration",
                      "mean_bounce", "score")


def _terms(web_search: DataFrame, start=None, end=None) -> DataFrame:
    s = filter_range(web_search, "date", start, end).filter(
        F.col("search_term").isNotNull() & (F.col("search_term") != NOT_SET))
    return s.groupBy("search_term").agg(F.sum("sessions").cast("long").alias("sessions"),
                                        F.coalesce(F.sum("total_revenue"), zero_money()).cast(MONEY).alias("revenue"))


def search_term_value(web_search: DataFrame, start=None, end=None, k: int = 15) -> DataFrame:
    """Top k search terms by revenue per session (0 without sessions, unrounded)."""
    t = _terms(web_search, start, end).withColumn(
        "rps", F.when(F.col("sessions") > 0, ratio("revenue", "sessions")).otherwise(F.lit(0.0)))
    top = ranked(t, [F.col("rps").desc(), F.col("search_term").asc()], k=k)
    return top.select(F.col("rank").cast("int"), "search_term", "sessions", "revenue", "rps")


def search_term_volume(web_search: DataFrame, start=None, end=None, k: int = 5) -> DataFrame:
    """Top k search terms by sessions, with their revenue."""
    top = ranked(_terms(web_search, start, end), [F.col("sessions").desc(), F.col("search_term").asc()], k=k)
    return top.select(F.col("rank").cast("int"), "search_term", "sessions", "revenue")


def top_pages(web_page: DataFrame, start=None, end=None, k: int = 5) -> DataFrame:
    """Top k page paths by summed sessions ('(other)' counts as a page)."""
    per = (filter_range(web_page, "date", start, end).groupBy("page_path")
           .agg(F.sum("sessions").cast("long").alias("sessions")))
    top = ranked(per, [F.col("sessions").desc(), F.col("page_path").asc()], k=k)
    return top.select(F.col("rank").cast("int"), "page_path", "sessions")


def source_seo(web_source: DataFrame, web_page: DataFrame, web_search: DataFrame,
               start=None, end=None, k: int = 10) -> DataFrame:
    """Top k sources by revenue per session, with sessions, revenue and mean bounce."""
    per = (filter_range(web_source, "date", start, end).groupBy("source")
           .agg(F.sum("sessions").cast("long").alias("sessions"),
                F.coalesce(F.sum("total_revenue"), zero_money()).cast(MONEY).alias("revenue")))
    per = per.withColumn("rps", F.when(F.col("sessions") > 0, ratio("revenue", "sessions"))
                         .otherwise(F.lit(0.0)))
    means = merged_page_means(web_source, web_page, web_search, start, end)
    top = ranked(per, [F.col("rps").desc(), F.col("source").asc_nulls_last()], k=k)
    out = top.join(means, top["source"].eqNullSafe(means["source"]), "left")
    return out.select(F.col("rank").cast("int"), top["source"], "sessions", "revenue", "mean_bounce", "rps")
