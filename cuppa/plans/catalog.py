"""Typed tables of one landing folder, built lazily from its raw feeds.

Each property is a DataFrame plan, not data: nothing runs until a job acts on
it, and Catalyst prunes every table to the columns the job really uses. The
narrow views (``order_totals``, ``payment_amounts``, ``sale_lines``) carry only
the columns the analytics need through the latest-version shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuppa.functions.exprs import DEFAULT_ZONE, instant, local_date, money
from cuppa.operators import attribution
from cuppa.sources import ads, files, orders, payments, products, web
from cuppa.sources.raw import RawFeeds


class Catalog:
    """Typed tables of a landing folder of raw feeds."""

    def __init__(self, spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE, fmt: str = "parquet"):
        self.spark = spark
        self.raw = RawFeeds(spark, base_dir, fmt)
        self.zone = zone

    # orders
    @cached_property
    def order_lines(self) -> DataFrame:
        return orders.order_lines(self.raw.shop_orders, self.zone)

    @cached_property
    def order_totals(self) -> DataFrame:
        return orders.current_order_totals(self.raw.shop_orders, self.zone)

    @cached_property
    def orders_for_attribution(self) -> DataFrame:
        cur = orders.current_orders(self.raw.shop_orders, ["created_at", "total_price", "landing_site"])
        return cur.select("id", local_date(instant("created_at"), self.zone).alias("business_date"),
                          money("total_price").alias("total_price"), "landing_site")

    @cached_property
    def sale_lines(self) -> DataFrame:
        return orders.current_lines(self.raw.shop_orders, self.zone)

    @cached_property
    def customer_orders(self) -> DataFrame:
        return orders.customer_orders(self.raw.shop_orders, self.zone)

    def last_order_date(self) -> Column:
        """Greatest business day of current orders, as a scalar subquery."""
        return self.order_totals.select(F.max("business_date")).scalar()

    # products
    @cached_property
    def product_variants(self) -> DataFrame:
        return products.product_variants(self.raw.shop_products)

    @cached_property
    def product_history(self) -> DataFrame:
        return products.product_snapshot_history(self.raw.shop_products)

    # payments
    @cached_property
    def payments(self) -> DataFrame:
        return payments.payments(self.raw.pos_payments, self.zone)

    @cached_property
    def payment_amounts(self) -> DataFrame:
        return payments.payment_amounts(self.raw.pos_payments, self.zone)

    # web
    @cached_property
    def web_source(self) -> DataFrame:
        return web.web_source(self.raw.web_reports)

    @cached_property
    def web_page(self) -> DataFrame:
        return web.web_page(self.raw.web_reports)

    @cached_property
    def web_search(self) -> DataFrame:
        return web.web_search(self.raw.web_reports)

    @cached_property
    def web_campaign(self) -> DataFrame:
        return web.web_campaign(self.raw.web_reports)

    # ads
    @cached_property
    def ads_campaign(self) -> DataFrame:
        return ads.ads_campaign(self.raw.ad_report_rows)

    @cached_property
    def ads_ad_group(self) -> DataFrame:
        return ads.ads_ad_group(self.raw.ad_report_rows)

    @cached_property
    def ads_keyword(self) -> DataFrame:
        return ads.ads_keyword(self.raw.ad_report_rows)

    @cached_property
    def ads_rejects(self) -> DataFrame:
        return ads.ads_rejects(self.raw.ad_report_rows)

    @cached_property
    def store_sales(self) -> DataFrame:
        return attribution.attribute_orders(self.orders_for_attribution, self.raw.ad_clicks,
                                            self.raw.campaign_aliases, self.ads_campaign)

    @cached_property
    def campaign_rollup(self) -> DataFrame:
        return attribution.campaign_rollup(self.ads_campaign, self.web_campaign, self.store_sales,
                                           self.raw.campaign_aliases)


# Tables written by :func:`cuppa.plans.loads.load_tables`, partitioned by day.
TABLES = ["order_lines", "payments", "web_source", "web_page", "web_search", "web_campaign", "ads_campaign",
          "ads_ad_group", "ads_keyword", "ads_rejects", "store_sales", "campaign_rollup", "product_variants",
          "product_history"]


class TableCatalog(Catalog):
    """The same typed tables, read from a folder written by the daily load.

    Reading stored day-partitioned tables instead of re-deriving them from the
    raw feeds turns every date-range filter into partition pruning, and the
    newest-version and decoding shuffles have already been paid by the load.
    Jobs that need raw rows (data-quality rules over every fetch) take them
    from ``landing_dir`` when given.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, landing_dir: str | None = None,
                 zone: str = DEFAULT_ZONE):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.zone = zone
        self._landing = landing_dir

    @cached_property
    def raw(self) -> RawFeeds:
        if not self._landing:
            raise ValueError("this job needs the raw feeds: pass landing_dir to TableCatalog")
        return RawFeeds(self.spark, self._landing)

    def table(self, name: str) -> DataFrame:
        """A written table; one that a load left without any row has no files to read a schema from."""
        try:
            return self.spark.read.parquet(f"{self.tables_dir}/{name}")
        except AnalysisException:
            if not files.exists(self.spark, f"{self.tables_dir}/{name}"):
                raise
        empty = getattr(Catalog(self.spark, self.tables_dir), name)  # as for feeds that have not landed
        return empty.withColumn("load_stamp", F.lit("")) if name == "ads_rejects" else empty

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines").select(*orders.ORDER_LINE_COLUMNS)

    @cached_property
    def order_totals(self) -> DataFrame:
        first = self.order_lines.filter(F.coalesce(F.col("line_number"), F.lit(1)) == 1)
        return first.select("id", "created_at", "business_date", "total_price")

    @cached_property
    def orders_for_attribution(self) -> DataFrame:
        first = self.order_lines.filter(F.coalesce(F.col("line_number"), F.lit(1)) == 1)
        return first.select("id", "business_date", "total_price", "landing_site")

    @cached_property
    def sale_lines(self) -> DataFrame:
        return self.order_lines.filter(F.col("line_number").isNotNull()).select(
            "id", "line_number", "business_date", "product_id", "variant_id", "product_title", "quantity", "price")

    @cached_property
    def customer_orders(self) -> DataFrame:
        first = self.order_lines.filter(F.coalesce(F.col("line_number"), F.lit(1)) == 1)
        return first.select("id", "business_date", "total_price", "customer_id")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments").drop("fetched_at").select(*payments.PAYMENT_COLUMNS)

    @cached_property
    def payment_amounts(self) -> DataFrame:
        return self.payments.select("id", "business_date", "amount_money_amount", "amount_money_currency",
                                    "status", "payment_method", "card_brand", "refunded_money_amount")

    def _dated(self, name: str, columns: list[str]) -> DataFrame:
        return self.table(name).select(*columns)

    @cached_property
    def web_source(self) -> DataFrame:
        return self._dated("web_source", ["property_id", "date", "source", "sessions", "total_revenue"])

    @cached_property
    def web_page(self) -> DataFrame:
        return self._dated("web_page", ["property_id", "date", "page_path", "sessions",
                                        "average_session_duration", "bounce_rate"])

    @cached_property
    def web_search(self) -> DataFrame:
        return self._dated("web_search", ["property_id", "date", "search_term", "sessions", "total_revenue"])

    @cached_property
    def web_campaign(self) -> DataFrame:
        return self._dated("web_campaign", ["property_id", "date", "campaign_name", "source", "medium",
                                            "sessions", "engaged_sessions", "pdp_views", "add_to_cart",
                                            "purchases", "bridge_revenue"])

    def _ads(self, name: str, level: str) -> DataFrame:
        cols = ads.table_columns(level)
        return self.table(name).select(*cols)

    @cached_property
    def ads_campaign(self) -> DataFrame:
        return self._ads("ads_campaign", "campaign")

    @cached_property
    def ads_ad_group(self) -> DataFrame:
        return self._ads("ads_ad_group", "ad_group")

    @cached_property
    def ads_keyword(self) -> DataFrame:
        return self._ads("ads_keyword", "keyword")

    @cached_property
    def ads_rejects(self) -> DataFrame:
        rej = self.table("ads_rejects")
        newest = rej.agg(F.max("load_stamp").alias("load_stamp"))
        return rej.join(F.broadcast(newest), "load_stamp", "left_semi").select(*ads.REJECT_COLUMNS)

    @cached_property
    def store_sales(self) -> DataFrame:
        return self._dated("store_sales", ["date", "campaign_name", "store_orders", "store_revenue"])

    @cached_property
    def campaign_rollup(self) -> DataFrame:
        return self._dated("campaign_rollup", attribution.ROLLUP_COLUMNS)

    @cached_property
    def product_variants(self) -> DataFrame:
        return self.table("product_variants")

    @cached_property
    def product_history(self) -> DataFrame:
        return self.table("product_history")


def open_catalog(spark: SparkSession, path: str) -> Catalog:
    """A :class:`TableCatalog` when ``path`` holds tables written by the daily load
    (it has an ``order_lines`` table folder), else a :class:`Catalog` of raw feeds."""
    if files.is_folder(spark, f"{path.rstrip('/')}/order_lines"):
        return TableCatalog(spark, path)
    return Catalog(spark, path)
