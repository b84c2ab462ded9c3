"""Advertising: campaign and keyword summaries, targets, alerts, ranges.

Inputs are the typed level tables of :mod:`cuppa.sources.ads` (one row per
date and key with derived metrics) and the campaign rollup of
:mod:`cuppa.operators.attribution`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuppa.functions.exprs import MONEY, QUANTITY, filter_range, ranked, ratio, round_even, zero_money


# Performance targets and alert thresholds from the ad metrics guide (defaults,
# overridable per call): ROAS at least 2.0, CPA at most 5,000, CPC at most 500,
# CTR at least 1 %.
TARGETS = {"roas_min": 2.0, "cpa_max": 5000.0, "cpc_max": 500.0, "ctr_min": 0.01}
ALERTS = {"low_roas": 1.5, "low_roas_min_cost": 10000.0, "high_cpc": 1000.0, "high_cpa": 10000.0,
          "low_ctr": 0.005}


def _summed(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of the five additive measures with cpc, ctr and roas as ratios of sums."""
    per = df.groupBy(*keys).agg(
        F.coalesce(F.sum("cost"), zero_money()).cast(MONEY).alias("cost"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("conversions").cast(QUANTITY).alias("conversions"),
        F.coalesce(F.sum("conversion_value"), zero_money()).cast(MONEY).alias("conversion_value"))
    return per.select("*", ratio("cost", "clicks").alias("cpc"), ratio("clicks", "impressions").alias("ctr"),
                      ratio("conversion_value", "cost").alias("roas"))


def campaign_summary(ads_campaign: DataFrame, start=None, end=None) -> DataFrame:
    """Per trimmed campaign name (ids sharing a name combined): spend, clicks,
    impressions, conversions, value; cpc, ctr and roas NULL when undefined."""
    c = filter_range(ads_campaign, "date", start, end).withColumn("campaign_name", F.trim("campaign_name"))
    return _summed(c, ["campaign_name"])


def keyword_summary(ads_keyword: DataFrame, start=None, end=None) -> DataFrame:
    """Per exact keyword text across campaigns and match types."""
    return _summed(filter_range(ads_keyword, "date", start, end), ["keyword"])


def campaign_spend(ads_campaign: DataFrame) -> DataFrame:
    """Per trimmed campaign name: spend from micros (6 places), clicks, impressions,
    ctr in percent."""
    per = ads_campaign.groupBy(F.trim("campaign_name").alias("campaign_name")).agg(
        (F.sum(F.col("cost_micros").cast("decimal(24,0)")) / F.lit(1000000)).cast("decimal(18,6)").alias("spend"),
        F.sum("clicks").cast("long").alias("clicks"), F.sum("impressions").cast("long").alias("impressions"))
    return per.withColumn("ctr_percent", ratio(F.col("clicks") * 100, "impressions"))


def high_roas_keywords(keyword_summary_df: DataFrame, min_roas: float = 2.0, k: int = 10) -> DataFrame:
    """The k keywords with the highest roas among those above ``min_roas``."""
    q = keyword_summary_df.filter(F.col("roas") > min_roas)
    top = ranked(q, [F.col("roas").desc(), F.col("keyword").asc()], k=k)
    return top.select(F.col("rank").cast("int"), "keyword", "cost", "clicks", "impressions", "conversions",
                      "conversion_value", "cpc", "ctr", "roas")


def ads_cvr(campaign_summary_df: DataFrame) -> DataFrame:
    """Conversion rate (conversions / clicks) per campaign name, NULL without clicks."""
    return campaign_summary_df.select("campaign_name", "clicks", "conversions",
                                      ratio("conversions", "clicks").alias("cvr"))


def ads_target_check(campaign_summary_df: DataFrame, roas_min: float = TARGETS["roas_min"],
                     cpa_max: float = TARGETS["cpa_max"], cpc_max: float = TARGETS["cpc_max"],
                     ctr_min: float = TARGETS["ctr_min"]) -> DataFrame:
    """Whether each campaign meets the roas, cpa, cpc and ctr targets (boundaries met,
    an undefined value never)."""
    c = campaign_summary_df.withColumn("cpa", ratio("cost", "conversions"))
    checks = {
        "roas_ok": F.col("roas") >= roas_min, "cpa_ok": F.col("cpa") <= cpa_max,
        "cpc_ok": F.col("cpc") <= cpc_max, "ctr_ok": F.col("ctr") >= ctr_min,
    }
    out = c.select("campaign_name", "roas", "cpa", "cpc", "ctr",
                   *[F.coalesce(v, F.lit(False)).alias(k) for k, v in checks.items()])
    return out.withColumn("all_ok", F.col("roas_ok") & F.col("cpa_ok") & F.col("cpc_ok") & F.col("ctr_ok"))


def ads_alerts(ads_campaign: DataFrame, low_roas: float = ALERTS["low_roas"],
               low_roas_min_cost: float = ALERTS["low_roas_min_cost"], high_cpc: float = ALERTS["high_cpc"],
               high_cpa: float = ALERTS["high_cpa"], low_ctr: float = ALERTS["low_ctr"]) -> DataFrame:
    """Zero to three alert rows per campaign day on the stored (rounded) values."""
    rules = F.array_compact(F.array(
        F.when((F.col("roas") < low_roas) & (F.col("cost") > low_roas_min_cost), F.lit("low_performance")),
        F.when(((F.col("clicks") > 0) & (F.col("cpc") > high_cpc))
               | ((F.col("conversions") > 0) & (F.col("cpa") > high_cpa)), F.lit("high_cost")),
        F.when((F.col("impressions") > 0) & (F.col("ctr") < low_ctr), F.lit("low_engagement"))))
    return ads_campaign.select("date", "campaign_id", "campaign_name", F.explode(rules).alias("alert"),
                               "cost", "roas", "cpc", "cpa", "ctr")


def ads_metric_ranges(levels: dict[str, DataFrame]) -> DataFrame:
    """Per level with rows: row count and least/greatest date, cost, roas and cpc."""
    stacked = None
    for level, df in levels.items():
        part = df.select(F.lit(level).alias("level"), "date", "cost", "roas", "cpc")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("level").agg(
        F.count("*").alias("row_count"), F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.min("cost").alias("min_cost"), F.max("cost").alias("max_cost"),
        F.min("roas").alias("min_roas"), F.max("roas").alias("max_roas"),
        F.min("cpc").alias("min_cpc"), F.max("cpc").alias("max_cpc"))


def bridge_summary(web_campaign: DataFrame) -> DataFrame:
    """Per exact campaign name in the web bridge: sessions, purchases, bridge revenue."""
    return web_campaign.groupBy("campaign_name").agg(
        F.sum("sessions").cast("long").alias("sessions"), F.sum("purchases").cast("long").alias("purchases"),
        F.coalesce(F.sum("bridge_revenue"), zero_money()).cast(MONEY).alias("bridge_revenue"))


def daily_ad_performance(rollup: DataFrame) -> DataFrame:
    """Per day over the rollup: cost, attributed store revenue and the mean row roas."""
    return rollup.groupBy("date").agg(
        F.coalesce(F.sum("cost"), zero_money()).cast(MONEY).alias("cost"),
        F.coalesce(F.sum("store_revenue"), zero_money()).cast(MONEY).alias("store_revenue"),
        F.avg("roas").alias("roas_mean"))


def blended_roas(rollup: DataFrame, start=None, end=None) -> DataFrame:
    """One row: total store revenue over total ad cost (2 places; 0 without cost)."""
    r = filter_range(rollup, "date", start, end)
    t = r.agg(F.coalesce(F.sum("cost"), zero_money()).cast(MONEY).alias("total_cost"),
              F.coalesce(F.sum("store_revenue"), zero_money()).cast(MONEY).alias("total_store_revenue"))
    return t.withColumn("blended_roas", F.when(F.col("total_cost") > 0,
                                               round_even(ratio("total_store_revenue", "total_cost"), 2))
                        .otherwise(F.lit(0.0)))


def search_term(text: str | Column) -> Column:
    """Search text in lower case, without outer white space and with one blank for each inner run of it."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\s\p{Z}]+", " "))


def search_term_actions(segments: DataFrame, ads_keyword: DataFrame, max_cpa: float = TARGETS["cpa_max"]) -> DataFrame:
    """What to do with each search term of an ad group: exclude it, add it as a keyword, or keep things as they are.

    A term that cost more than ``max_cpa`` without a conversion is to be excluded. One
    that converts within that cost and isn't a keyword of its ad group yet is to be added.
    """
    group = ["campaign_id", "ad_group_id", "term"]
    terms = segments.where(F.col("report") == "search_term").groupBy(
        "campaign_id", "ad_group_id", search_term("segment").alias("term")).agg(
        F.sum("clicks").cast("long").alias("clicks"), F.sum("cost").cast(MONEY).alias("cost"),
        F.sum("conversions").cast(QUANTITY).alias("conversions"), F.sum("conversion_value").cast(MONEY).alias("conversion_value"))
    keywords = ads_keyword.select("campaign_id", "ad_group_id", search_term("keyword").alias("term"),
                                  F.lit(True).alias("found")).distinct()
    sells = F.col("conversions") > 0
    limit = F.lit(max_cpa).cast(MONEY)
    action = (F.when((F.col("conversions") == 0) & (F.col("cost") > limit), "exclude")
              .when(~F.col("is_keyword") & sells & (F.col("cost") <= limit * F.col("conversions")), "add").otherwise("keep"))
    return terms.join(keywords, group, "left").withColumn("is_keyword", F.coalesce("found", F.lit(False))).drop(
        "found").withColumn("action", action)
