"""Named jobs over one landing folder: ``job(spark, base_dir, **params) -> DataFrame``.

Each job reads ``base_dir`` through a catalog -- the raw feeds of a landing
folder, or the day-partitioned typed tables written there by
:func:`cuppa.plans.loads.load_tables` -- applies the operator of the same name
and returns the result as a lazy DataFrame. Date parameters are inclusive ``yyyy-MM-dd`` bounds; omitted
bounds mean the whole data unless a job documents another default.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuppa.functions.exprs import DEFAULT_ZONE, business_date, filter_range, instant, money
from cuppa.operators import ads as ads_ops
from cuppa.operators import anomalies, attribution, content, customers, forecast, monthly, quality, recommend, sales, stock, traffic
from cuppa.plans.catalog import Catalog, open_catalog
from cuppa.sources import orders as orders_src
from cuppa.sources.ads import ads_segments
from cuppa.sources.schemas import ORDER_SNAPSHOT
from cuppa.sources.sinks import read_newest_csv_snapshot


def _cat(spark: SparkSession, base_dir: str) -> Catalog:
    return open_catalog(spark, base_dir)


# ---------------------------------------------------------------- loaders

def load_product_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fetched version of each product with variant count, price range and stock."""
    return _cat(spark, base_dir).product_history


def product_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price, stock and status change of each product between consecutive fetches."""
    from cuppa.sources.products import product_changes as changes
    return changes(_cat(spark, base_dir).product_history)


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and date span of every typed dataset."""
    c = _cat(spark, base_dir)
    return quality.dataset_profile({
        "order_lines": (c.order_lines, "business_date"),
        "product_variants": (c.product_variants, None),
        "payments": (c.payments, "business_date"),
        "web_source": (c.web_source, "date"),
        "web_page": (c.web_page, "date"),
        "web_search": (c.web_search, "date"),
        "web_campaign": (c.web_campaign, "date"),
        "ads_campaign": (c.ads_campaign, "date"),
        "ads_ad_group": (c.ads_ad_group, "date"),
        "ads_keyword": (c.ads_keyword, "date"),
    })


# ---------------------------------------------------------------- sales

def kpi_summary(spark, base_dir, start=None, end=None) -> DataFrame:
    """Headline KPIs for a date range: online, in-store and total revenue, sessions,
    online revenue per session, order count."""
    c = _cat(spark, base_dir)
    return sales.kpi_summary(c.order_totals, c.payment_amounts, c.web_source, start, end)


def yoy_comparison(spark, base_dir, start=None, end=None) -> DataFrame:
    """Year-on-year change of five KPIs; the default range is the 30 days ending at
    the last order day."""
    c = _cat(spark, base_dir)
    if end is None:
        end = c.last_order_date()
    if start is None:
        start = F.date_sub(F.lit(end).cast("date"), 29)
    return sales.yoy_comparison(c.order_totals, c.payment_amounts, c.web_source, start, end)


def order_summary(spark, base_dir) -> DataFrame:
    """Count, total and mean order value, first and last business day of current orders."""
    return sales.order_summary(_cat(spark, base_dir).order_totals)


def daily_sales(spark, base_dir, start=None, end=None) -> DataFrame:
    """Online revenue and order count per business day."""
    return sales.daily_sales(_cat(spark, base_dir).order_totals, start, end)


def product_sales(spark, base_dir) -> DataFrame:
    """Revenue, units and lines per (normalised) product title."""
    return sales.product_sales(_cat(spark, base_dir).sale_lines)


def top_products(spark, base_dir, k: int = 10) -> DataFrame:
    """Top k products by revenue with the leader and the top-k revenue."""
    return sales.top_products(product_sales(spark, base_dir), k)


def line_item_sales(spark, base_dir, k: int = 5) -> DataFrame:
    """Top line-item titles by revenue from the nested line items, with defaults."""
    return sales.line_item_sales(_cat(spark, base_dir).sale_lines, k)


def category_sales(spark, base_dir) -> DataFrame:
    """Revenue and share per coffee origin category of the product title."""
    return sales.category_sales(_cat(spark, base_dir).sale_lines)


def top_days(spark, base_dir, k: int = 5) -> DataFrame:
    """The k business days with the highest online revenue."""
    return sales.top_days(daily_sales(spark, base_dir), k)


def daily_payments(spark, base_dir, start=None, end=None) -> DataFrame:
    """In-store amount and payment count per business day."""
    return sales.daily_payments(_cat(spark, base_dir).payment_amounts, start, end)


def payment_summary(spark, base_dir) -> DataFrame:
    """Count, total, mean, main currency and top card brand of in-store payments."""
    return sales.payment_summary(_cat(spark, base_dir).payment_amounts)


def payment_frequencies(spark, base_dir) -> DataFrame:
    """Payment counts by status and by method."""
    return sales.payment_frequencies(_cat(spark, base_dir).payment_amounts)


def payment_method_stats(spark, base_dir) -> DataFrame:
    """Total, mean and count of payment amounts per method."""
    return sales.payment_method_stats(_cat(spark, base_dir).payment_amounts)


def omnichannel_daily(spark, base_dir, start=None, end=None) -> DataFrame:
    """Daily online and in-store totals stacked and tagged by channel."""
    c = _cat(spark, base_dir)
    return sales.omnichannel_daily(sales.daily_sales(c.order_totals, start, end),
                                   sales.daily_payments(c.payment_amounts, start, end))


def omnichannel_totals(spark, base_dir, start=None, end=None) -> DataFrame:
    """Revenue, transactions and revenue per transaction per channel and overall."""
    return sales.omnichannel_totals(omnichannel_daily(spark, base_dir, start, end))


def channel_daily_stats(spark, base_dir, start=None, end=None) -> DataFrame:
    """Sum, mean and count of each channel's daily totals."""
    return sales.channel_daily_stats(omnichannel_daily(spark, base_dir, start, end))


def channel_ledger(spark, base_dir, start=None, end=None) -> DataFrame:
    """Revenue ledger with web-reported revenue and ad spend, and shares."""
    c = _cat(spark, base_dir)
    return sales.channel_ledger(c.order_totals, c.payment_amounts, c.web_source, c.ads_campaign, start, end)


def daily_channel_matrix(spark, base_dir) -> DataFrame:
    """Online, in-store and web-reported revenue side by side per date."""
    c = _cat(spark, base_dir)
    return sales.daily_channel_matrix(sales.daily_sales(c.order_totals),
                                      sales.daily_payments(c.payment_amounts), c.web_source)


def channel_revenue_share(spark, base_dir, start=None, end=None) -> DataFrame:
    """Online and in-store revenue as percentages of their total."""
    c = _cat(spark, base_dir)
    return sales.channel_revenue_share(c.order_totals, c.payment_amounts, start, end)


# ---------------------------------------------------------------- traffic

def distinct_sources(spark, base_dir) -> DataFrame:
    """Sorted distinct traffic sources without NULL and '(not set)'."""
    return traffic.distinct_sources(_cat(spark, base_dir).web_source)


def daily_traffic(spark, base_dir, start=None, end=None, sources=None) -> DataFrame:
    """Daily sessions and revenue for a date range and set of sources."""
    return traffic.daily_traffic(_cat(spark, base_dir).web_source, start, end, sources)


def web_summary(spark, base_dir, start=None, end=None) -> DataFrame:
    """Traffic summary per source and overall."""
    c = _cat(spark, base_dir)
    return traffic.web_summary(c.web_source, c.web_page, start, end)


def source_revenue(spark, base_dir, start=None, end=None) -> DataFrame:
    """Sessions, revenue and revenue per session per traffic source."""
    return traffic.source_revenue(_cat(spark, base_dir).web_source, start, end)


def source_conversion(spark, base_dir, start=None, end=None) -> DataFrame:
    """Sessions, revenue and a has-revenue flag per source."""
    return traffic.source_conversion(source_revenue(spark, base_dir, start, end))


def source_efficiency(spark, base_dir, start=None, end=None) -> DataFrame:
    """High/low efficiency tier and action per source."""
    return traffic.source_efficiency(source_revenue(spark, base_dir, start, end))


def conversion_funnel(spark, base_dir, start=None, end=None) -> DataFrame:
    """Funnel stage and efficiency score per source."""
    return traffic.conversion_funnel(source_revenue(spark, base_dir, start, end))


def source_family_revenue(spark, base_dir, start=None, end=None) -> DataFrame:
    """Revenue and sessions of the direct, instagram and google source families."""
    return traffic.source_family_revenue(source_revenue(spark, base_dir, start, end))


def daily_sales_traffic(spark, base_dir, start=None, end=None) -> DataFrame:
    """Daily online sales beside daily web sessions and revenue."""
    c = _cat(spark, base_dir)
    return traffic.daily_sales_traffic(sales.daily_sales(c.order_totals), c.web_source, start, end)


def sales_traffic_correlation(spark, base_dir, start=None, end=None) -> DataFrame:
    """Pearson correlation of daily revenue and sessions with a label."""
    return traffic.sales_traffic_correlation(daily_sales_traffic(spark, base_dir, start, end))


def source_engagement(spark, base_dir, start=None, end=None) -> DataFrame:
    """Engagement score per source relative to the best source."""
    c = _cat(spark, base_dir)
    return traffic.source_engagement(c.web_source, c.web_page, c.web_search, start, end)


def traffic_type_summary(spark, base_dir, start=None, end=None) -> DataFrame:
    """Sessions and mean engagement per traffic type, with an overall row."""
    return traffic.traffic_type_summary(source_engagement(spark, base_dir, start, end))


def top_efficient_sources(spark, base_dir, start=None, end=None) -> DataFrame:
    """Top three sources by revenue per session among those with two or more sessions."""
    return traffic.top_efficient_sources(source_revenue(spark, base_dir, start, end))


def top_engaged_sources(spark, base_dir, start=None, end=None) -> DataFrame:
    """Top three sources by sessions and by engagement score."""
    return traffic.top_engaged_sources(source_engagement(spark, base_dir, start, end))


def top_source_share(spark, base_dir, start=None, end=None) -> DataFrame:
    """Top five sources by sessions with their share of all sessions."""
    return traffic.top_source_share(source_revenue(spark, base_dir, start, end))


def period_window(spark, base_dir, start=None, end=None) -> DataFrame:
    """First and last day of the web data, its length, prior-year dates and label."""
    return traffic.period_window(_cat(spark, base_dir).web_source, start, end)


# ---------------------------------------------------------------- content

def page_performance(spark, base_dir, start=None, end=None) -> DataFrame:
    """Top ten product pages and blog pages by content score."""
    return content.page_performance(_cat(spark, base_dir).web_page, start, end)


def search_term_value(spark, base_dir, start=None, end=None) -> DataFrame:
    """Top fifteen search terms by revenue per session."""
    return content.search_term_value(_cat(spark, base_dir).web_search, start, end)


def search_term_volume(spark, base_dir, start=None, end=None) -> DataFrame:
    """Top five search terms by sessions."""
    return content.search_term_volume(_cat(spark, base_dir).web_search, start, end)


def source_seo(spark, base_dir, start=None, end=None) -> DataFrame:
    """Top ten sources by revenue per session with mean bounce rate."""
    c = _cat(spark, base_dir)
    return content.source_seo(c.web_source, c.web_page, c.web_search, start, end)


def top_pages(spark, base_dir, start=None, end=None) -> DataFrame:
    """Top five pages by sessions."""
    return content.top_pages(_cat(spark, base_dir).web_page, start, end)


def content_recommendations(spark, base_dir, start=None, end=None) -> DataFrame:
    """Strong and weak product pages, rewrite priority and search opportunities."""
    c = _cat(spark, base_dir)
    return recommend.content_recommendations(content.page_performance(c.web_page, start, end),
                                             content.search_term_value(c.web_search, start, end))


def strategy_triggers(spark, base_dir, start=None, end=None) -> DataFrame:
    """Marketing rules evaluated on session totals of source patterns."""
    return recommend.strategy_triggers(source_revenue(spark, base_dir, start, end))


def product_actions(spark, base_dir) -> DataFrame:
    """Keyword, page and budget actions for the top five products."""
    return recommend.product_actions(top_products(spark, base_dir, 5))


# ---------------------------------------------------------------- ads

def campaign_summary(spark, base_dir, start=None, end=None) -> DataFrame:
    """Spend, clicks, impressions, conversions and ratios per campaign name."""
    return ads_ops.campaign_summary(_cat(spark, base_dir).ads_campaign, start, end)


def campaign_spend(spark, base_dir) -> DataFrame:
    """Spend from micros, clicks, impressions and ctr percent per campaign."""
    return ads_ops.campaign_spend(_cat(spark, base_dir).ads_campaign)


def keyword_summary(spark, base_dir, start=None, end=None) -> DataFrame:
    """Spend, clicks, impressions, conversions and ratios per keyword text."""
    return ads_ops.keyword_summary(_cat(spark, base_dir).ads_keyword, start, end)


def high_roas_keywords(spark, base_dir) -> DataFrame:
    """Ten keywords with the highest roas above 2.0."""
    return ads_ops.high_roas_keywords(keyword_summary(spark, base_dir))


def ads_cvr(spark, base_dir) -> DataFrame:
    """Conversion rate per campaign name."""
    return ads_ops.ads_cvr(campaign_summary(spark, base_dir))


def ads_target_check(spark, base_dir) -> DataFrame:
    """Whether each campaign meets the roas, cpa, cpc and ctr targets."""
    return ads_ops.ads_target_check(campaign_summary(spark, base_dir))


def ads_alerts(spark, base_dir) -> DataFrame:
    """Daily campaign alert rows by the documented thresholds."""
    return ads_ops.ads_alerts(_cat(spark, base_dir).ads_campaign)


def ads_metric_ranges(spark, base_dir) -> DataFrame:
    """Row count and ranges of date, cost, roas and cpc per ad level."""
    c = _cat(spark, base_dir)
    return ads_ops.ads_metric_ranges({"campaign": c.ads_campaign, "ad_group": c.ads_ad_group,
                                      "keyword": c.ads_keyword})


def ads_quality_rules(spark, base_dir, start=None, end=None) -> DataFrame:
    """Violations of the ad data-quality rules per level and rule."""
    return quality.ads_quality_rules(_cat(spark, base_dir).raw.ad_report_rows, start, end)


def ads_segment_report(spark, base_dir, start=None, end=None) -> DataFrame:
    """Daily ad metrics by conversion action and by search term."""
    return filter_range(ads_segments(_cat(spark, base_dir).raw.ad_segment_rows), "date", start, end)


def keyword_store_roas(spark, base_dir) -> DataFrame:
    """Which keywords really sell: ad cost beside the store revenue of the orders their clicks brought."""
    c = _cat(spark, base_dir)
    return attribution.keyword_store_roas(c.orders_for_attribution, c.raw.ad_clicks, c.ads_keyword)


def bridge_summary(spark, base_dir) -> DataFrame:
    """Sessions, purchases and web revenue per campaign name in the web bridge."""
    return ads_ops.bridge_summary(_cat(spark, base_dir).web_campaign)


def daily_ad_performance(spark, base_dir) -> DataFrame:
    """Cost, store revenue and mean roas per day over the rollup."""
    return ads_ops.daily_ad_performance(_cat(spark, base_dir).campaign_rollup)


def blended_roas(spark, base_dir, start=None, end=None) -> DataFrame:
    """Total store revenue over total ad cost."""
    return ads_ops.blended_roas(_cat(spark, base_dir).campaign_rollup, start, end)


def net_online_revenue(spark, base_dir) -> DataFrame:
    """Online revenue per business day net of refunds and voided orders, beside the gross figure."""
    raw = _cat(spark, base_dir).raw
    current = orders_src.current_orders(raw.shop_orders, ["created_at", "total_price", "financial_status"])
    typed = current.select("id", business_date("created_at").alias("business_date"),
                           money("total_price").alias("total_price"), "financial_status")
    return sales.net_online_revenue(typed, orders_src.refund_amounts(raw.shop_refunds))


def attribution_window_sensitivity(spark, base_dir, windows: tuple[int, ...] = (7, 14, 30)) -> DataFrame:
    """Attributed store revenue per campaign for several click windows, to see how much the window decides."""
    c = _cat(spark, base_dir)
    return attribution.window_sensitivity(c.orders_for_attribution, c.raw.ad_clicks, c.raw.campaign_aliases,
                                          c.ads_campaign, windows)


# ---------------------------------------------------------------- customers, stock and feeds

def products_bought_together(spark, base_dir) -> DataFrame:
    """Product pairs that share orders, for related-product suggestions and bundles."""
    return customers.products_bought_together(_cat(spark, base_dir).sale_lines)


def customer_cohorts(spark, base_dir) -> DataFrame:
    """How many customers of each month of first order buy again later, and for how much."""
    return customers.customer_cohorts(_cat(spark, base_dir).customer_orders)


def stock_cover(spark, base_dir, as_of=None) -> DataFrame:
    """Days that the current stock of each variant lasts; ``as_of`` is the last order day unless given."""
    c = _cat(spark, base_dir)
    day = c.last_order_date() if as_of is None else F.lit(as_of).cast("date")
    return stock.stock_cover(c.product_variants, c.sale_lines, day)


def feed_quality_report(spark, base_dir) -> DataFrame:
    """Repeated rows, superseded versions, records and days without a fetch for every raw feed."""
    c = _cat(spark, base_dir)
    return reduce(DataFrame.unionAll, [quality.feed_quality(c.raw.read(name), name, key, c.zone)
                                       for name, key in quality.FEED_KEYS.items()])


def latest_order_snapshot(spark, folder) -> DataFrame:
    """The order lines of the newest snapshot in ``folder`` by the time in its name, with that time."""
    return read_newest_csv_snapshot(spark, folder, "order_lines", ORDER_SNAPSHOT, DEFAULT_ZONE)


# ---------------------------------------------------------------- reviews and plans

def monthly_result(spark, base_dir) -> DataFrame:
    """What the business keeps each month: sales after refunds, less card fees and ad cost."""
    c = _cat(spark, base_dir)
    return monthly.monthly_result(net_online_revenue(spark, base_dir), c.payments, c.ads_campaign)


def kpi_anomalies(spark, base_dir, k: float = 8) -> DataFrame:
    """Days on which online revenue, in-store amount, sessions or ad cost leave their usual range."""
    c = _cat(spark, base_dir)
    by_day = lambda rows, day, value: rows.groupBy(F.col(day).alias("date")).agg(F.sum(value).alias("value"))
    return anomalies.kpi_anomalies({
        "online_revenue": by_day(c.order_totals, "business_date", "total_price"),
        "in_store_amount": by_day(c.payment_amounts, "business_date", "amount_money_amount"),
        "sessions": by_day(c.web_source, "date", "sessions"),
        "ad_cost": by_day(c.ads_campaign, "date", "cost")}, k)


def sales_forecast(spark, base_dir, as_of=None, horizon: int = 28) -> DataFrame:
    """Expected units of every product for the days after ``as_of``.

    By default that is 28 days before the last order day, so that forecasts can be judged.
    """
    c = _cat(spark, base_dir)
    day = F.date_sub(c.last_order_date(), 28) if as_of is None else F.lit(as_of).cast("date")
    return forecast.sales_forecast(c.sale_lines, day, c.last_order_date(), horizon)


def search_term_actions(spark, base_dir, max_cpa: float = ads_ops.TARGETS["cpa_max"]) -> DataFrame:
    """Which search terms to exclude because they only cost money, and which to add as keywords."""
    return ads_ops.search_term_actions(ads_segment_report(spark, base_dir), _cat(spark, base_dir).ads_keyword, max_cpa)


def _orders_of_customers(c: Catalog) -> DataFrame:
    """Current orders with their customer, e-mail address and status."""
    feed = c.raw.shop_orders.select("id", "fetched_at", "created_at", "total_price", "financial_status",
                                    F.col("customer.id").alias("customer_id"), F.col("customer.email").alias("email"))
    return orders_src.current_orders(feed).select(
        "id", "customer_id", "email", "financial_status", instant("created_at").alias("created_at"),
        business_date("created_at", c.zone).alias("business_date"), money("total_price").alias("total_price"))


def campaign_new_customers(spark, base_dir) -> DataFrame:
    """First and repeat orders per month and campaign, with the ad cost of each new customer."""
    c = _cat(spark, base_dir)
    credited = attribution.attributed_orders(c.orders_for_attribution, c.raw.ad_clicks, c.raw.campaign_aliases, c.ads_campaign)
    return monthly.campaign_new_customers(credited, _orders_of_customers(c), c.ads_campaign)


def customer_value_scores(spark, base_dir) -> DataFrame:
    """Recency, frequency and value scores of every online customer, with an e-mail address."""
    c = _cat(spark, base_dir)
    return customers.customer_value_scores(_orders_of_customers(c), orders_src.refund_amounts(c.raw.shop_refunds))
