"""Order attribution to ad campaigns and the daily campaign rollup.

An order is credited to a campaign when its landing page carries
``utm_source=google&utm_medium=cpc`` and a ``utm_campaign`` code naming a known
campaign (directly or through the hand-kept alias list), else when its
``gclid`` matches an ad click made 0 to 30 days before the order. Everything
else is '(unattributed)'.

Scale notes: the campaign-name lookup is one row per code, so adaptive
execution broadcasts it; the click match is an equi-join on ``gclid`` (a
uniformly spread key). Orders without a code or click id carry a key of their
own into these joins, so they never pile up in one task as NULL keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuppa.functions.exprs import MONEY, guarded_ratio, iso_date, ratio, round_even, zero_money
from cuppa.functions.text import normalized_title

UNATTRIBUTED = "(unattributed)"

ROLLUP_COLUMNS = ["date", "campaign_id", "campaign_name", "cost", "clicks", "impressions", "conversions",
                  "conversion_value", "sessions", "purchases", "bridge_revenue", "store_orders", "store_revenue",
                  "cpc", "cpa", "roas"]


def query_param(url: str | Column, name: str) -> Column:
    """URL-decoded value ('+' is a blank) of the first ``name`` parameter of a query string."""
    c = F.col(url) if isinstance(url, str) else url
    raw = F.regexp_extract(c, r"[?&]" + name + r"=([^&#]*)", 1)
    return F.when(c.rlike(r"[?&]" + name + r"="), F.try_url_decode(raw))


def campaign_lookup(campaign_aliases: DataFrame, ads_campaign: DataFrame) -> DataFrame:
    """Code -> campaign name: every trimmed alias and every known (trimmed) campaign
    name, keyed case-insensitively; the least name wins when a code has several."""
    aliases = campaign_aliases.select(F.lower(F.trim("alias")).alias("code"),
                                      F.trim("campaign_name").alias("name"))
    known = ads_campaign.select(F.trim("campaign_name").alias("name")).distinct() \
        .select(F.lower("name").alias("code"), "name")
    return aliases.unionByName(known).filter(F.col("code").isNotNull()) \
        .groupBy("code").agg(F.min("name").alias("name"))


def latest_campaign_names(ads_campaign: DataFrame) -> DataFrame:
    """campaign_id -> its trimmed name on its latest day."""
    return ads_campaign.groupBy("campaign_id").agg(
        F.max(F.struct("date", F.trim("campaign_name").alias("name")))["name"].alias("name"))


def attributed_orders(orders: DataFrame, ad_clicks: DataFrame, campaign_aliases: DataFrame,
                      ads_campaign: DataFrame, windows: tuple[int, ...] = (30,)) -> DataFrame:
    """One row per current order and window: id, date (business day), total_price,
    window_days, campaign_name and whether a click decided (``by_click``).

    ``orders`` needs id, business_date, total_price and landing_site. Most orders
    have no campaign code or no click id; in the joins they carry a key of
    their own that matches nothing, so that they spread over all tasks.
    """
    param = lambda name: query_param("landing_site", name)
    paid = (F.lower(param("utm_source")) == "google") & (F.lower(param("utm_medium")) == "cpc")
    none = F.concat(F.lit("\n"), F.col("id").cast("string"))
    coded = orders.select("id", F.col("business_date").alias("date"), "total_price",
                          F.when(paid, F.lower(F.trim(param("utm_campaign")))).alias("_code"),
                          F.nullif(param("gclid"), F.lit("")).alias("_gclid"))
    lookup = campaign_lookup(campaign_aliases, ads_campaign)
    by_code = coded.withColumn("_code", F.coalesce("_code", none)).join(
        lookup.select(F.col("code").alias("_code"), F.col("name").alias("_code_name")), "_code", "left")
    click_key = F.coalesce(F.when(F.col("_code_name").isNull(), F.col("_gclid")), none)
    clicks = ad_clicks.select(F.col("gclid").alias("_click"), iso_date("click_date").alias("click_date"), "campaign_id",
                              "fetched_at").join(latest_campaign_names(ads_campaign), "campaign_id").where(
        F.col("name").isNotNull())
    age = F.datediff("date", "click_date")
    matched = by_code.withColumn("_click", click_key).join(clicks, "_click", "left")
    # Of several clicks with one id, the one fetched latest decides, then the latest click and the least name.
    best = lambda days: F.min(F.when(age.between(0, days), F.struct(
        (-F.unix_micros("fetched_at")).alias("fetched"), age.alias("age"), F.col("name"))))["name"]
    found = matched.groupBy("id", "date", "total_price", "_code_name").agg(
        *(best(days).alias(f"_within_{days}") for days in windows))
    each = F.explode(F.array(*(F.struct(F.lit(days).alias("window_days"), F.col(f"_within_{days}").alias("click_name"))
                               for days in windows))).alias("w")
    return found.select("id", "date", "total_price", "_code_name", each).select(
        "id", "date", "total_price", "w.window_days",
        F.coalesce("_code_name", "w.click_name", F.lit(UNATTRIBUTED)).alias("campaign_name"),
        (F.col("_code_name").isNull() & F.col("w.click_name").isNotNull()).alias("by_click"))


def window_sensitivity(orders: DataFrame, ad_clicks: DataFrame, campaign_aliases: DataFrame, ads_campaign: DataFrame,
                       windows: tuple[int, ...] = (7, 14, 30)) -> DataFrame:
    """Store orders and revenue per campaign for each click window, and the part that clicks brought."""
    a = attributed_orders(orders, ad_clicks, campaign_aliases, ads_campaign, windows)
    # Each campaign has a column per window first, so that a window without orders still gives a row.
    sums = [F.struct(F.lit(days).alias("window_days"),
                     F.count_if(here).alias("store_orders"),
                     F.coalesce(F.sum(F.when(here, F.col("total_price"))), zero_money()).cast(MONEY).alias("store_revenue"),
                     F.count_if(here & F.col("by_click")).alias("click_orders"),
                     F.coalesce(F.sum(F.when(here & F.col("by_click"), F.col("total_price"))), zero_money())
                     .cast(MONEY).alias("click_revenue"))
            for days in windows for here in [F.col("window_days") == days]]
    return a.groupBy("campaign_name").agg(F.array(*sums).alias("w")).select(
        "campaign_name", F.inline("w"))


def keyword_store_roas(orders: DataFrame, ad_clicks: DataFrame, ads_keyword: DataFrame, window_days: int = 30) -> DataFrame:
    """Ad cost per keyword beside the store revenue of the orders that its clicks brought.

    An order belongs to the keyword of the click whose id its landing page names, if
    the click was made at most ``window_days`` before; of several such clicks the one
    fetched latest decides. Keywords found on one side only have zeros for the other.
    """
    clicked = orders.select("id", "business_date", "total_price",
                            F.nullif(query_param("landing_site", "gclid"), F.lit("")).alias("gclid")).where("gclid IS NOT NULL")
    key = ["campaign_id", "ad_group_id", "keyword"]
    clicks = ad_clicks.select("gclid", "fetched_at", iso_date("click_date").alias("click_date"), "campaign_id",
                              "ad_group_id", F.col("keyword_text").alias("keyword"))
    matched = clicked.join(clicks, "gclid").where(F.datediff("business_date", "click_date").between(0, window_days))
    credited = matched.groupBy("id").agg(F.max(F.struct("fetched_at", "click_date", *key)).alias("click"),
                                         F.first("total_price").alias("total_price"))
    store = credited.select(*(F.col(f"click.{c}") for c in key), F.lit(None).cast(MONEY).alias("cost"),
                            F.lit(0).cast("long").alias("clicks"), F.lit(1).alias("store_orders"), "total_price")
    spent = ads_keyword.select(*key, "cost", "clicks", F.lit(0).alias("store_orders"), F.lit(None).cast(MONEY).alias("total_price"))
    total = lambda c: F.coalesce(F.sum(c), zero_money()).cast(MONEY)
    return store.unionAll(spent).groupBy(*key).agg(
        total("cost").alias("cost"), F.sum("clicks").alias("clicks"), F.sum("store_orders").alias("store_orders"),
        total("total_price").alias("store_revenue")).withColumn("store_roas", ratio("store_revenue", "cost"))


def campaign_top_products(attributed: DataFrame, lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most sold titles per day and campaign, from attributed orders and their lines."""
    sold = lines.select("id", "product_title", "quantity").where(F.col("product_title").isNotNull())
    named = attributed.where(F.col("campaign_name") != UNATTRIBUTED).select("id", "date", "campaign_name")
    by_title = sold.join(named, "id").groupBy("date", "campaign_name", "product_title").agg(
        F.sum("quantity").alias("quantity"))  # normalising sees each title once a day
    sums = by_title.withColumn("product_title", normalized_title("product_title")).groupBy(
        "date", "campaign_name", "product_title").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"))
    order = Window.partitionBy("date", "campaign_name").orderBy(F.desc("quantity"), "product_title")
    return sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "date", "campaign_name", "rank", "product_title", "quantity")


def attribute_orders(orders: DataFrame, ad_clicks: DataFrame, campaign_aliases: DataFrame,
                     ads_campaign: DataFrame, window_days: int = 30) -> DataFrame:
    """Daily store sales per campaign: order count and summed face-value totals."""
    a = attributed_orders(orders, ad_clicks, campaign_aliases, ads_campaign, (window_days,))
    return a.groupBy("date", "campaign_name").agg(
        F.count("*").alias("store_orders"),
        F.coalesce(F.sum("total_price"), zero_money()).cast(MONEY).alias("store_revenue"))


def resolve_names(names: Column, lookup: DataFrame, df: DataFrame) -> DataFrame:
    """Replace ``campaign_name`` by its lookup name where the code is known."""
    j = df.join(lookup, F.lower(F.trim(names)) == F.col("code"), "left")
    return j.withColumn("campaign_name", F.coalesce(F.col("name"), F.col("campaign_name"))).drop("code", "name")


def campaign_rollup(ads_campaign: DataFrame, web_campaign: DataFrame, store_sales: DataFrame,
                    campaign_aliases: DataFrame) -> DataFrame:
    """Daily campaign rollup: ad spend joined with paid-search web sessions and
    attributed store sales on (date, campaign name); cpc, cpa and store roas.

    Both right sides are aggregated to one row per (date, name) before the
    joins, so a join can never multiply ad spend.
    """
    left = ads_campaign.groupBy("date", "campaign_id", "campaign_name").agg(
        F.coalesce(F.sum("cost"), zero_money()).cast(MONEY).alias("cost"),
        F.sum("clicks").cast("long").alias("clicks"), F.sum("impressions").cast("long").alias("impressions"),
        F.sum("conversions").cast("decimal(18,4)").alias("conversions"),
        F.coalesce(F.sum("conversion_value"), zero_money()).cast(MONEY).alias("conversion_value"))
    lookup = campaign_lookup(campaign_aliases, ads_campaign)
    paid = web_campaign.filter((F.col("source") == "google") & (F.col("medium") == "cpc"))
    bridge = resolve_names(F.col("campaign_name"), lookup, paid).groupBy("date", "campaign_name").agg(
        F.sum("sessions").cast("long").alias("sessions"), F.sum("purchases").cast("long").alias("purchases"),
        F.coalesce(F.sum("bridge_revenue"), zero_money()).cast(MONEY).alias("bridge_revenue"))
    store = store_sales.groupBy("date", "campaign_name").agg(
        F.sum("store_orders").cast("long").alias("store_orders"),
        F.coalesce(F.sum("store_revenue"), zero_money()).cast(MONEY).alias("store_revenue"))
    j = left.join(bridge, ["date", "campaign_name"], "left").join(store, ["date", "campaign_name"], "left")
    cost = F.col("cost").cast("double")
    return j.select(
        "date", "campaign_id", "campaign_name", "cost", "clicks", "impressions", "conversions",
        "conversion_value",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("bridge_revenue", zero_money()).cast(MONEY).alias("bridge_revenue"),
        F.coalesce("store_orders", F.lit(0)).cast("long").alias("store_orders"),
        F.coalesce("store_revenue", zero_money()).cast(MONEY).alias("store_revenue"),
        round_even(guarded_ratio(cost, "clicks"), 2).alias("cpc"),
        round_even(guarded_ratio(cost, "conversions"), 2).alias("cpa"),
        round_even(F.when(cost > 0, F.coalesce(F.col("store_revenue"), zero_money()).cast("double") / cost)
                   .otherwise(F.lit(0.0)), 2).alias("roas"))
