"""Rule-based recommendations: marketing triggers, product actions, content advice.

Rules are data (small lists below) evaluated with column expressions over
already-aggregated inputs, so they cost one pass over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuppa.functions.exprs import contains_any_ci

# Marketing rules on session totals of source patterns:
# (rule, patterns, fires when no source matches, threshold test on the matched sum).
STRATEGY_RULES = [
    ("expand_search_ads", ["google"], True, ("<", 20)),
    ("retention", ["direct"], False, (">", 10)),
    ("social", ["instagram"], True, ("<", 5)),
    ("seo", ["google", "yahoo", "bing"], True, ("<", 15)),
    ("email", [], None, None),
]

# Keyword suggestion suffixes for top products: long-tail ("recommended",
# "review", "comparison") and related ("similar products", "alternatives").
LONG_TAIL_SUFFIXES = ["おすすめ", "レビュー", "比較"]
RELATED_SUFFIXES = ["類似商品", "代替品"]


def strategy_triggers(source_revenue_df: DataFrame) -> DataFrame:
    """Which marketing strategies fire on the session totals of source patterns.

    Always one row per rule; nothing fires when there is no traffic at all.
    """
    aggs = [F.count("*").alias("_n")]
    for rule, patterns, _, _ in STRATEGY_RULES:
        if patterns:
            aggs.append(F.sum(F.when(contains_any_ci("source", patterns), F.col("sessions")))
                        .cast("long").alias(rule))
        else:
            aggs.append(F.lit(None).cast("long").alias(rule))
    t = source_revenue_df.agg(*aggs)
    stack = "stack({}, {}) as (rule, matched_sessions)".format(
        len(STRATEGY_RULES), ", ".join(f"'{r}', `{r}`" for r, *_ in STRATEGY_RULES))
    long = t.selectExpr(stack, "_n")
    fired = F.lit(False)
    for rule, patterns, when_none, test in STRATEGY_RULES:
        m = F.col("matched_sessions")
        if not patterns:
            cond = F.lit(True)
        else:
            op, limit = test
            cmp = (m < limit) if op == "<" else (m > limit)
            cond = (m.isNull() | cmp) if when_none else F.coalesce(cmp, F.lit(False))
        fired = F.when(F.col("rule") == rule, cond).otherwise(fired)
    return long.select("rule", "matched_sessions", ((F.col("_n") > 0) & fired).alias("fired"))


def product_actions(top_products_df: DataFrame) -> DataFrame:
    """Ad and page actions for ranked top products: keyword suggestions for every
    product, a page review for ranks 1-3, a 20% budget rise for rank 1 and more
    keywords for rank 2."""
    t = F.col("product_title")

    def kw(suffix):
        return F.concat(t, F.lit(" " + suffix))

    actions = F.array(
        F.struct(F.lit("main_keyword").alias("action"), t.alias("detail")),
        *[F.struct(F.lit("long_tail_keyword").alias("action"), kw(s).alias("detail")) for s in LONG_TAIL_SUFFIXES],
        *[F.struct(F.lit("related_keyword").alias("action"), kw(s).alias("detail")) for s in RELATED_SUFFIXES],
        F.when(F.col("rank") <= 3, F.struct(F.lit("page_review").alias("action"),
                                            F.lit(None).cast("string").alias("detail"))),
        F.when(F.col("rank") == 1, F.struct(F.lit("budget_increase").alias("action"), F.lit("20%").alias("detail"))),
        F.when(F.col("rank") == 2, F.struct(F.lit("add_keywords").alias("action"),
                                            F.lit(None).cast("string").alias("detail"))))
    return top_products_df.select(F.col("rank").cast("int"), "product_title",
                                  F.explode(F.array_compact(actions)).alias("a")) \
        .select("rank", "product_title", "a.action", "a.detail")


def content_recommendations(page_performance_df: DataFrame, search_term_value_df: DataFrame,
                            strong: int = 3, weak: int = 3, opportunities: int = 5) -> DataFrame:
    """Strong and needs-work product pages (first and last three of the top list),
    rewrite priority by score, and the best search terms as opportunities.

    The page input is a top list (at most ten rows per section), so its
    length is taken with a whole-table window over those few rows.
    """
    pages = page_performance_df.filter(F.col("section") == "product") \
        .withColumn("_n", F.max("rank").over(Window.partitionBy()))
    n = F.col("_n")
    priority = F.when(F.col("score") < 50, "high").when(F.col("score") < 70, "medium")
    kinds = F.array_compact(F.array(F.when(F.col("rank") <= strong, F.lit("strong")),
                                    F.when(F.col("rank") > n - weak, F.lit("needs_work"))))
    page_rows = pages.select(F.explode(kinds).alias("kind"), F.col("rank").cast("int"),
                             F.col("page_path").alias("item"), "score", priority.alias("priority"))
    terms = search_term_value_df.filter(F.col("rank") <= opportunities).select(
        F.lit("search_opportunity").alias("kind"), F.col("rank").cast("int"), F.col("search_term").alias("item"),
        F.col("rps").alias("score"), F.lit(None).cast("string").alias("priority"))
    return page_rows.unionByName(terms)
