"""Product catalogue: newest snapshot per variant, and the history of fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuppa.functions.exprs import instant, money
from cuppa.sources.latest import newest_snapshot


def product_variants(shop_products: DataFrame) -> DataFrame:
    """One typed row per variant of every product in the newest catalogue fetch.

    A product with an empty or NULL variant list keeps one row with NULL
    variant columns. ``variant_position`` is the 1-based list position.
    """
    snap = newest_snapshot(shop_products).select(
        "*", F.posexplode_outer("variants").alias("_pos", "_v"))
    return snap.select(
        "id", (F.col("_pos") + 1).cast("int").alias("variant_position"),
        "title", "body_html", "vendor", "product_type", "tags", "status",
        instant("created_at").alias("created_at"),
        instant("updated_at").alias("updated_at"),
        instant("published_at").alias("published_at"),
        "template_suffix", "admin_graphql_api_id",
        F.col("_v.id").alias("variant_id"),
        F.col("_v.title").alias("variant_title"),
        money("_v.price").alias("variant_price"),
        F.col("_v.sku").alias("variant_sku"),
        F.col("_v.barcode").alias("variant_barcode"),
        F.col("_v.weight").alias("variant_weight"),
        F.col("_v.weight_unit").alias("variant_weight_unit"),
        F.col("_v.inventory_quantity").alias("variant_inventory_quantity"),
        F.col("_v.inventory_policy").alias("variant_inventory_policy"),
        F.col("_v.fulfillment_service").alias("variant_fulfillment_service"),
    )


def product_snapshot_history(shop_products: DataFrame) -> DataFrame:
    """Every fetched version of each product, summarised for change tracking.

    Per (id, fetched_at): variant count, least and greatest variant price, total
    inventory (negative stock included) and whether the row is in the newest
    fetch. Array summaries run per row with higher-order functions, so no
    variant list is exploded or shuffled.
    """
    versions = shop_products.dropDuplicates(["id", "fetched_at"])
    prices = F.transform("variants", lambda v: v["price"].try_cast("decimal(18,2)"))
    stock = F.aggregate(
        "variants", F.lit(None).cast("long"),
        lambda acc, v: F.when(v["inventory_quantity"].isNull(), acc)
        .otherwise(F.coalesce(acc, F.lit(0).cast("long")) + v["inventory_quantity"]))
    newest = shop_products.agg(F.max("fetched_at").alias("_newest"))
    flagged = versions.join(F.broadcast(newest), F.col("fetched_at") == F.col("_newest"), "left")
    return flagged.select(
        "id", "fetched_at", "title", "status",
        F.coalesce(F.size("variants"), F.lit(0)).cast("int").alias("variant_count"),
        F.array_min(prices).alias("min_variant_price"),
        F.array_max(prices).alias("max_variant_price"),
        stock.alias("total_inventory"),
        F.col("_newest").isNotNull().alias("is_newest"),
    )


def product_changes(history: DataFrame) -> DataFrame:
    """Price, stock and status change of each product between consecutive fetches.

    ``history`` is :func:`product_snapshot_history`. Each version is compared
    with the same product's previous fetch (NULL previous values for the first
    one). The window is per product id, and a product has only as many rows as
    there were catalogue fetches.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("id").orderBy("fetched_at")

    def prev(c):
        return F.lag(c).over(w)

    return history.select(
        "id", "fetched_at", prev("fetched_at").alias("previous_fetched_at"), "title", "status",
        prev("status").alias("previous_status"),
        "min_variant_price", prev("min_variant_price").alias("previous_min_variant_price"),
        (F.col("min_variant_price") - prev("min_variant_price")).cast("decimal(18,2)").alias("min_price_change"),
        "max_variant_price", prev("max_variant_price").alias("previous_max_variant_price"),
        (F.col("max_variant_price") - prev("max_variant_price")).cast("decimal(18,2)").alias("max_price_change"),
        "total_inventory", prev("total_inventory").alias("previous_inventory"),
        (F.col("total_inventory") - prev("total_inventory")).alias("inventory_change"),
        "variant_count", prev("variant_count").alias("previous_variant_count"))
