"""Web traffic: sources, revenue per session, funnel stages, engagement, correlation.

Inputs are the decoded web tables of :mod:`cuppa.sources.web` (one row per
property, date and source / page / search term). Figures relative to all
sources (the best source's sessions, all sessions) are plain aggregates, whose
single row is attached to every source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuppa.functions.exprs import MONEY, contains_any_ci, filter_range, ranked, ratio, round_even, zero_money

NOT_SET = "(not set)"

# Source families reported on by the cross analysis, matched by substring in any case.
SOURCE_FAMILIES = ["direct", "instagram", "google"]


def with_overall(per_source: DataFrame, **figures: Column) -> DataFrame:
    """Attach figures over all sources, such as the best one's sessions, to each row, as a scalar subquery."""
    overall = per_source.select(F.struct(*(c.alias(name) for name, c in figures.items()))).scalar()
    return per_source.withColumns({name: overall[name] for name in figures})


def _money_sum(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), zero_money()).cast(MONEY)


# ---------------------------------------------------------------- sources

def distinct_sources(web_source: DataFrame) -> DataFrame:
    """Distinct exact source values without NULL and '(not set)', ranked in binary order."""
    src = web_source.select("source").filter(F.col("source").isNotNull() & (F.col("source") != NOT_SET)) \
        .distinct()
    return ranked(src, [F.col("source").asc()]).select(F.col("rank").cast("int"), "source")


def daily_traffic(web_source: DataFrame, start=None, end=None, sources: list[str] | None = None) -> DataFrame:
    """Sessions and revenue per day for a date range and a set of exact sources.

    ``sources=None`` keeps the first five distinct sources (a semi-join against
    that five-row list, so nothing is collected); an empty list keeps all.
    """
    w = filter_range(web_source, "date", start, end)
    if sources is None:
        first5 = distinct_sources(web_source).filter(F.col("rank") <= 5).select("source")
        w = w.join(F.broadcast(first5), "source", "left_semi")
    elif sources:
        w = w.filter(F.col("source").isin(list(sources)))
    return (w.filter(F.col("date").isNotNull()).groupBy("date")
            .agg(F.sum("sessions").cast("long").alias("sessions"),
                 _money_sum("total_revenue").alias("revenue")))


def source_revenue(web_source: DataFrame, start=None, end=None) -> DataFrame:
    """Per exact source: sessions, revenue and revenue per session (2 places, NULL
    without sessions)."""
    per = (filter_range(web_source, "date", start, end).groupBy("source")
           .agg(F.sum("sessions").cast("long").alias("sessions"),
                _money_sum("total_revenue").alias("revenue")))
    return per.withColumn("rps", round_even(ratio("revenue", "sessions"), 2))


def source_conversion(source_revenue_df: DataFrame) -> DataFrame:
    """Per source: sessions, revenue and a 0/1 flag for having earned any revenue."""
    return source_revenue_df.select("source", "sessions", "revenue",
                                    (F.col("revenue") > 0).cast("int").alias("conversion_flag"))


def source_efficiency(source_revenue_df: DataFrame, high: float = 1000.0, low: float = 500.0,
                      min_sessions: int = 2) -> DataFrame:
    """High tier above ``high`` rps (raise budget); low tier below ``low`` rps with at
    least ``min_sessions`` sessions (fix the landing page); else normal."""
    tier = (F.when(F.col("rps") > high, "high")
            .when((F.col("sessions") >= min_sessions) & (F.col("rps") < low), "low")
            .otherwise("normal"))
    action = F.when(F.col("tier") == "high", "raise_budget").when(F.col("tier") == "low", "fix_landing_page")
    return (source_revenue_df.select("source", "sessions", "revenue", "rps", tier.alias("tier"))
            .withColumn("action", action))


def conversion_funnel(source_revenue_df: DataFrame) -> DataFrame:
    """Funnel stage of each source from sessions and rps, with an efficiency score.

    awareness: sessions >= 3 and rps < 1000; consideration: sessions >= 2 and
    1000 <= rps < 3000; purchase: rps >= 3000 (first rule that holds).
    """
    conv = source_revenue_df.withColumn("conversion_flag", (F.col("revenue") > 0).cast("int"))
    rps, s = F.col("rps"), F.col("sessions")
    stage = (F.when((s >= 3) & (rps < 1000), "awareness")
             .when((s >= 2) & (rps >= 1000) & (rps < 3000), "consideration")
             .when(rps >= 3000, "purchase"))
    return conv.select("source", "sessions", "revenue", "rps", "conversion_flag",
                       F.coalesce(rps * F.col("conversion_flag"), F.lit(0.0)).alias("efficiency_score"),
                       stage.alias("stage"))


def source_family_revenue(source_revenue_df: DataFrame, families=SOURCE_FAMILIES) -> DataFrame:
    """Revenue, sessions and member count of each source family (families may overlap)."""
    low = F.lower(F.col("source"))
    marks = F.array_compact(F.array(*[F.when(low.contains(f), F.lit(f)) for f in families]))
    members = source_revenue_df.select(F.explode(marks).alias("family"), "revenue", "sessions")
    return members.groupBy("family").agg(_money_sum("revenue").alias("revenue"),
                                         F.sum("sessions").cast("long").alias("sessions"),
                                         F.count("*").alias("sources"))


def top_efficient_sources(source_revenue_df: DataFrame, k: int = 3, min_sessions: int = 2) -> DataFrame:
    """Top k sources by (rounded) rps among those with at least ``min_sessions`` sessions."""
    q = source_revenue_df.filter((F.col("sessions") >= min_sessions) & F.col("rps").isNotNull())
    top = ranked(q, [F.col("rps").desc(), F.col("source").asc()], k=k)
    return top.select(F.col("rank").cast("int"), "source", "sessions", "revenue", "rps")


def top_source_share(source_revenue_df: DataFrame, k: int = 5) -> DataFrame:
    """Top k sources by sessions with each one's share of all sessions."""
    with_total = with_overall(source_revenue_df, _total=F.sum("sessions"))
    top = ranked(with_total, [F.col("sessions").desc(), F.col("source").asc()], k=k)
    return top.select(F.col("rank").cast("int"), "source", "sessions",
                      F.when(F.col("_total") != 0, ratio(F.col("sessions") * 100, "_total")).alias("share_pct"))


# ---------------------------------------------------------------- daily

def daily_web(web_source: DataFrame, start=None, end=None) -> DataFrame:
    """Sessions and web-reported revenue per day over all sources and properties."""
    return (filter_range(web_source, "date", start, end).filter(F.col("date").isNotNull())
            .groupBy("date").agg(F.sum("sessions").cast("long").alias("sessions"),
                                 _money_sum("total_revenue").alias("web_revenue")))


def daily_sales_traffic(daily_sales_df: DataFrame, web_source: DataFrame, start=None, end=None) -> DataFrame:
    """Daily online revenue and orders beside web sessions and revenue, for every day
    present on either side (missing side 0).

    The two daily inputs are stacked and regrouped by date: a full outer join
    without the join.
    """
    sales = filter_range(daily_sales_df, "date", start, end).select(
        "date", F.col("revenue").cast(MONEY).alias("revenue"), F.col("orders").cast("long").alias("orders"),
        F.lit(0).cast("long").alias("sessions"), zero_money().alias("web_revenue"))
    web = filter_range(web_source, "date", start, end).filter(F.col("date").isNotNull()).select(
        "date", zero_money().alias("revenue"), F.lit(0).cast("long").alias("orders"),
        F.col("sessions").cast("long").alias("sessions"), F.col("total_revenue").cast(MONEY).alias("web_revenue"))
    return (sales.unionByName(web).groupBy("date")
            .agg(_money_sum("revenue").alias("revenue"), F.sum("orders").cast("long").alias("orders"),
                 F.sum("sessions").cast("long").alias("sessions"), _money_sum("web_revenue").alias("web_revenue")))


def correlation_label(r: Column) -> Column:
    return (F.when(r.isNull(), "undefined").when(r > 0.7, "strong").when(r > 0.3, "moderate")
            .when(r > -0.3, "weak").otherwise("negative"))


def sales_traffic_correlation(daily_sales_traffic_df: DataFrame) -> DataFrame:
    """Pearson r of daily online revenue and sessions, with a strength label.

    r = covar_samp / (stddev_samp * stddev_samp): NULL with fewer than two days
    or a constant column instead of an error.
    """
    rev, ses = F.col("revenue").cast("double"), F.col("sessions").cast("double")
    r = F.try_divide(F.covar_samp(rev, ses), F.stddev_samp(rev) * F.stddev_samp(ses))
    return (daily_sales_traffic_df.agg(F.count("*").alias("days"), r.alias("correlation"))
            .withColumn("label", correlation_label(F.col("correlation"))))


def period_window(web_source: DataFrame, start=None, end=None) -> DataFrame:
    """Reporting window of the web data: first and last day, length, the same days a
    year earlier and a label (monthly for 30 days, weekly for 7, else custom)."""
    w = filter_range(web_source, "date", start, end).filter(F.col("date").isNotNull())
    agg = w.agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("_n"))
    days = (F.datediff("end_date", "start_date") + 1).cast("int")
    return agg.filter(F.col("_n") > 0).select(
        "start_date", "end_date", days.alias("days"),
        F.add_months("start_date", -12).alias("prior_start"), F.add_months("end_date", -12).alias("prior_end"),
        F.when(days == 30, "monthly").when(days == 7, "weekly").otherwise("custom").alias("label"))


def web_summary(web_source: DataFrame, web_page: DataFrame, start=None, end=None) -> DataFrame:
    """Sessions and revenue (sums and means per source-day) per source, plus an overall
    row (source NULL) that also carries mean page duration and bounce rate."""
    w = filter_range(web_source, "date", start, end)
    aggs = [F.sum("sessions").cast("long").alias("sessions"), _money_sum("total_revenue").alias("revenue"),
            F.avg(F.col("sessions").cast("double")).alias("mean_sessions"),
            F.avg(F.col("total_revenue").cast("double")).alias("mean_revenue")]
    per = w.groupBy("source").agg(*aggs).select(
        "*", F.lit(None).cast("double").alias("mean_duration"), F.lit(None).cast("double").alias("mean_bounce"))
    p = filter_range(web_page, "date", start, end)
    page_means = p.select(F.struct(F.avg("average_session_duration").alias("d"),
                                   F.avg("bounce_rate").alias("b"))).scalar()
    overall = w.agg(*aggs).select(
        F.lit(None).cast("string").alias("source"), "*",
        page_means["d"].alias("mean_duration"), page_means["b"].alias("mean_bounce"))
    return per.unionByName(overall)


# ---------------------------------------------------------------- engagement

def merged_page_means(web_source: DataFrame, web_page: DataFrame, web_search: DataFrame,
                      start=None, end=None) -> DataFrame:
    """Per source, the mean page duration and bounce over the rows of the day-level merge
    of the source, page and search reports, computed without building the merge.

    The merge pairs each (date, source) row with every page and every search
    term of that date, so a source-day contributes each page's values
    max(terms, 1) times. Means over the merged rows therefore equal ratios of
    per-date sums weighted by the term count, which needs only per-date
    aggregates and one join on date.
    """
    pages = (filter_range(web_page, "date", start, end).groupBy("date", "page_path")
             .agg(F.avg("average_session_duration").alias("d"), F.avg("bounce_rate").alias("b")))
    per_date = pages.groupBy("date").agg(F.sum("d").alias("d_sum"), F.count("d").alias("d_n"),
                                         F.sum("b").alias("b_sum"), F.count("b").alias("b_n"))
    terms = (filter_range(web_search, "date", start, end).select("date", "search_term").distinct()
             .groupBy("date").agg(F.count("*").alias("t")))
    source_days = filter_range(web_source, "date", start, end).select("date", "source").distinct()
    joined = source_days.join(per_date, "date", "left").join(terms, "date", "left")
    wt = F.greatest(F.coalesce(F.col("t"), F.lit(0)), F.lit(1))
    return joined.groupBy("source").agg(
        F.try_divide(F.sum(F.col("d_sum") * wt), F.sum(F.col("d_n") * wt)).alias("mean_duration"),
        F.try_divide(F.sum(F.col("b_sum") * wt), F.sum(F.col("b_n") * wt)).alias("mean_bounce"))


def source_engagement(web_source: DataFrame, web_page: DataFrame, web_search: DataFrame,
                      start=None, end=None) -> DataFrame:
    """Engagement score per source relative to the best source.

    score = 0.4 s/S + 0.4 d/D + 0.2 (100 - b)/(100 - B) with s summed sessions,
    d and b the mean duration and bounce over the merged day rows, S = max s,
    D = max d, B = min b; any undefined part makes the whole score 0.
    """
    s = (filter_range(web_source, "date", start, end).groupBy("source")
         .agg(F.sum("sessions").cast("long").alias("sessions")))
    means = merged_page_means(web_source, web_page, web_search, start, end)
    per = s.join(means, s["source"].eqNullSafe(means["source"]), "left").select(
        s["source"], "sessions", "mean_duration", "mean_bounce")
    best = {"_s": F.max("sessions"), "_d": F.max("mean_duration"), "_b": F.min("mean_bounce")}
    score = (0.4 * ratio("sessions", "_s") + 0.4 * ratio("mean_duration", "_d")
             + 0.2 * ratio(100 - F.col("mean_bounce"), 100 - F.col("_b")))
    return with_overall(per, **best).withColumn("score", F.coalesce(score, F.lit(0.0))).drop(*best)


def traffic_type(source: Column) -> Column:
    """direct (exactly 'direct'), search (contains google), social (instagram, facebook
    or twitter), else other."""
    return (F.when(source == "direct", "direct")
            .when(contains_any_ci(source, ["google"]), "search")
            .when(contains_any_ci(source, ["instagram", "facebook", "twitter"]), "social")
            .otherwise("other"))


def traffic_type_summary(engagement: DataFrame) -> DataFrame:
    """Sessions, mean score and source count per traffic type, plus an overall row
    (type NULL) that also carries the sources' mean duration and bounce."""
    typed = engagement.withColumn("traffic_type", traffic_type(F.col("source")))
    aggs = [F.sum("sessions").cast("long").alias("sessions"), F.avg("score").alias("mean_score"),
            F.count("*").alias("sources")]
    per = typed.groupBy("traffic_type").agg(*aggs, F.lit(None).cast("double").alias("mean_duration"),
                                            F.lit(None).cast("double").alias("mean_bounce"))
    overall = typed.agg(F.lit(None).cast("string").alias("traffic_type"), *aggs,
                        F.avg("mean_duration").alias("mean_duration"), F.avg("mean_bounce").alias("mean_bounce"))
    return per.unionByName(overall)


def top_engaged_sources(engagement: DataFrame, k: int = 3) -> DataFrame:
    """Two ranked lists in one result: top k by sessions and top k by score."""
    by_sessions = ranked(engagement, [F.col("sessions").desc(), F.col("source").asc()], k=k).select(
        F.lit("sessions").alias("list"), F.col("rank").cast("int"), "source",
        F.col("sessions").cast("double").alias("value"))
    by_score = ranked(engagement, [F.col("score").desc(), F.col("source").asc()], k=k).select(
        F.lit("score").alias("list"), F.col("rank").cast("int"), "source", F.col("score").alias("value"))
    return by_sessions.unionByName(by_score)
