"""Web-shop orders: current versions and the flat order-lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuppa.functions.exprs import DEFAULT_ZONE, business_date, instant, local_date, money
from cuppa.sources.latest import latest_by_key

ORDER_LINE_COLUMNS = [
    "id", "line_number", "order_number", "created_at", "business_date", "total_price",
    "subtotal_price", "total_tax", "currency", "financial_status", "fulfillment_status",
    "customer_id", "customer_email", "customer_first_name", "customer_last_name",
    "shipping_address_country", "billing_address_country", "product_id", "variant_id",
    "product_title", "variant_title", "quantity", "price", "total_discount", "landing_site",
    "fetched_at",
]


def current_orders(shop_orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per order id: its newest fetch (repeats of that fetch count once)."""
    return latest_by_key(shop_orders, ["id"], columns)


def current_order_totals(shop_orders: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per current order: id, business_date, created_at, total_price.

    Only the four columns needed by the sales jobs are carried through the
    shuffle, so the nested line items are never read for them.
    """
    parsed = shop_orders.select("id", "fetched_at", instant("created_at").alias("created_at"),
                                money("total_price").alias("total_price"))
    cur = latest_by_key(parsed, ["id"], ["created_at", "total_price"])
    return cur.select("id", "created_at", local_date("created_at", zone).alias("business_date"), "total_price")


def order_lines(shop_orders: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Flatten current orders into one typed row per line item.

    An order without lines keeps one row whose line columns (and line_number)
    are NULL. Order columns repeat on every line; they must not be summed per
    line. ``created_at`` keeps the instant of its text, ``business_date`` is its
    calendar day in ``zone``.
    """
    cur = current_orders(shop_orders)
    ts = instant("created_at")
    exploded = cur.select("*", F.posexplode_outer("line_items").alias("_pos", "_li"))
    return exploded.select(
        F.col("id"),
        (F.col("_pos") + 1).cast("int").alias("line_number"),
        F.col("order_number"),
        ts.alias("created_at"),
        local_date(ts, zone).alias("business_date"),
        money("total_price").alias("total_price"),
        money("subtotal_price").alias("subtotal_price"),
        money("total_tax").alias("total_tax"),
        F.col("currency"), F.col("financial_status"), F.col("fulfillment_status"),
        F.col("customer.id").alias("customer_id"),
        F.col("customer.email").alias("customer_email"),
        F.col("customer.first_name").alias("customer_first_name"),
        F.col("customer.last_name").alias("customer_last_name"),
        F.col("shipping_address.country").alias("shipping_address_country"),
        F.col("billing_address.country").alias("billing_address_country"),
        F.col("_li.product_id").alias("product_id"),
        F.col("_li.variant_id").alias("variant_id"),
        F.col("_li.title").alias("product_title"),
        F.col("_li.variant_title").alias("variant_title"),
        F.col("_li.quantity").alias("quantity"),
        money("_li.price").alias("price"),
        money("_li.total_discount").alias("total_discount"),
        F.col("landing_site"),
        F.col("fetched_at"),
    )


def current_lines(shop_orders: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Line items of current orders (orders without lines dropped), for product sales.

    Only the columns the product jobs use pass through the shuffle.
    """
    cur = current_orders(shop_orders, ["created_at", "line_items"])
    exploded = cur.select("id", business_date("created_at", zone).alias("business_date"),
                          F.posexplode("line_items").alias("_pos", "_li"))
    return exploded.select(
        "id", (F.col("_pos") + 1).cast("int").alias("line_number"), "business_date",
        F.col("_li.product_id").alias("product_id"),
        F.col("_li.variant_id").alias("variant_id"),
        F.col("_li.title").alias("product_title"),
        F.col("_li.quantity").alias("quantity"),
        money("_li.price").alias("price"),
        F.col("_li.price").alias("price_text"),
    )


def customer_orders(shop_orders: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per current order: id, business_date, total_price and customer_id."""
    narrow = shop_orders.select("id", "fetched_at", F.col("customer.id").alias("customer_id"),
                                business_date("created_at", zone).alias("business_date"),
                                money("total_price").alias("total_price"))
    return latest_by_key(narrow, ["id"]).select("id", "business_date", "total_price", "customer_id")


def refund_amounts(shop_refunds: DataFrame) -> DataFrame:
    """``order_id`` and ``refunded`` of every refund in its newest version: the money that was really paid back."""
    current = latest_by_key(shop_refunds, ["id"], ["order_id", "transactions"])
    paid = F.filter("transactions", lambda t: (t["kind"] == "refund") & (t["status"] == "success"))
    amounts = F.transform(paid, lambda t: F.coalesce(money(t["amount"]), F.lit(0).cast("decimal(18,2)")))
    total = F.aggregate(amounts, F.lit(0).cast("decimal(28,2)"), lambda a, x: (a + x).cast("decimal(28,2)"))
    return current.select("order_id", total.alias("refunded"))
