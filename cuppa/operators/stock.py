"""Stock against sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stock_cover(variants: DataFrame, lines: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """How many days the stock of each variant lasts at the sales rate of the ``days`` up to ``as_of``.

    Variants of the newest catalogue only, matched by id. ``days_left`` is 0 without
    stock, and null if the stock is unknown or nothing was sold.
    """
    stock = variants.where(F.col("variant_id").isNotNull()).groupBy("variant_id").agg(
        F.max("title").alias("product_title"), F.sum("variant_inventory_quantity").alias("inventory"))
    recent = F.col("business_date").between(F.date_sub(as_of, days - 1), as_of)
    sold = lines.where(recent & F.col("variant_id").isNotNull()).groupBy("variant_id").agg(
        F.sum("quantity").alias("units_sold"))
    units = F.coalesce("units_sold", F.lit(0)).cast("long")
    return stock.join(sold, "variant_id", "left").select(
        "variant_id", "product_title", "inventory", units.alias("units_sold"),
        F.when(F.col("inventory") <= 0, F.lit(0.0)).when(units > 0, F.col("inventory") / (units / days)).alias("days_left"))
