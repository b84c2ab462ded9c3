"""Expected sales of the coming days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sales_forecast(lines: DataFrame, as_of: Column, last: Column, horizon: int = 28, level_days: int = 28,
                   share_days: int = 182) -> DataFrame:
    """Expected units of every product for each of the ``horizon`` days after ``as_of``, beside the units really sold.

    A forecast is the product of three figures up to ``as_of``: how many units the shop
    sold a day lately (``level_days``), the product's share of all units over a longer
    time (``share_days``, since single products sell too rarely to judge by a month),
    and how the weekday compares with others. A returned quantity never makes a forecast
    negative. ``actual`` is null for days after ``last``, the day of the last order.
    """
    sold = lines.where(F.col("product_id").isNotNull() & F.col("business_date").isNotNull()).groupBy(
        "product_id", F.col("business_date").alias("date")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    ahead = F.datediff("date", as_of)
    past = sold.where(ahead <= 0)
    recent = lambda days: F.when(ahead > -days, F.col("units")).otherwise(0)
    products = past.groupBy("product_id").agg(F.greatest(F.sum(recent(share_days)), F.lit(0)).alias("units"))
    # One row: units a day lately, units over the longer time, and how many of its days were really on sale.
    shop = past.agg(F.sum(recent(level_days)).alias("lately"), F.sum(recent(share_days)).alias("long"),
                    F.least(F.datediff(F.max(as_of), F.min("date")) + 1, F.lit(share_days)).alias("days"))
    by_weekday = past.where(ahead > -share_days).groupBy(F.dayofweek("date").alias("weekday")).agg(F.sum("units").alias("of_weekday"))
    calendar = shop.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("n")).select(
        "*", F.date_add(as_of, F.col("n")).alias("date"), F.dayofweek(F.date_add(as_of, F.col("n"))).alias("weekday"))
    # The weekday's mean units a day over those of all days; a weekday comes up days / 7 times.
    factor = F.coalesce(F.try_divide(F.col("of_weekday") * 7, F.col("long")), F.lit(0.0))
    level = F.col("lately") / F.least(F.lit(level_days), F.col("days"))
    days = calendar.join(by_weekday, "weekday", "left").select(
        "date", F.greatest(F.coalesce(F.try_divide(level * factor, F.col("long")), F.lit(0.0)), F.lit(0.0)).alias("per_unit"))
    grid = products.crossJoin(F.broadcast(days))  # one row a day of the horizon
    actual = F.when(F.col("date") <= last, F.coalesce("actual", F.lit(0))).cast("long")
    future = sold.where(ahead.between(1, horizon)).select("product_id", "date", F.col("units").alias("actual"))
    return grid.join(future, ["product_id", "date"], "left").select(
        "product_id", "date", (F.col("units") * F.col("per_unit")).cast("double").alias("forecast"), actual.alias("actual"))
