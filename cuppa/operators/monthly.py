"""Monthly review: what the business keeps, and whether ads win new customers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuppa.functions.exprs import MONEY, ratio, zero_money


def _sum_money(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), zero_money()).cast(MONEY)


def _tagged(rows: DataFrame, keys: dict[str, Column], amounts: dict[str, Column], all_amounts: dict[str, str]) -> DataFrame:
    """``rows`` with the key columns and every amount column, null where this input has none."""
    return rows.select(*(c.alias(name) for name, c in keys.items()),
                       *(amounts.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in all_amounts.items()))


def monthly_result(net_revenue: DataFrame, payments: DataFrame, ads_campaign: DataFrame) -> DataFrame:
    """Online and in-store sales after refunds, less card fees and ad cost, per calendar month.

    ``net_revenue`` has ``date`` and ``net_revenue``. Only completed payments moved
    money; a refund lowers the month of its payment. Months appear if any input has a
    dated row in them.
    """
    parts = {"online_net": MONEY, "in_store_net": MONEY, "card_fees": MONEY, "ad_cost": MONEY}
    month = lambda day: {"month": F.trunc(day, "month")}
    amount = lambda c: F.coalesce(F.col(c), F.lit(0))
    stacked = reduce(DataFrame.unionAll, [
        _tagged(net_revenue, month("date"), {"online_net": F.col("net_revenue")}, parts),
        _tagged(payments.where(F.col("status") == "COMPLETED"), month("business_date"), {
            "in_store_net": amount("amount_money_amount") - amount("refunded_money_amount"),
            "card_fees": F.col("processing_fee_amount")}, parts),
        _tagged(ads_campaign, month("date"), {"ad_cost": F.col("cost")}, parts)])
    sums = stacked.where(F.col("month").isNotNull()).groupBy("month").agg(*(_sum_money(c).alias(c) for c in parts))
    return sums.withColumn("result", (F.col("online_net") + F.col("in_store_net") - F.col("card_fees")
                                      - F.col("ad_cost")).cast(MONEY))


def campaign_new_customers(attributed: DataFrame, customer_orders: DataFrame, ads_campaign: DataFrame) -> DataFrame:
    """First and repeat orders per month and campaign, with the ad cost of each new customer.

    ``attributed`` names the campaign of every order; ``customer_orders`` has ``id``,
    ``customer_id``, ``business_date`` and ``created_at``. A customer's first order is
    their earliest over all campaigns (of equally early ones the least id). First
    orders are found by an aggregate and marked by order id, so a customer with very
    many orders is never gathered in one task.
    """
    known = customer_orders.where(F.col("customer_id").isNotNull() & F.col("business_date").isNotNull())
    firsts = known.groupBy("customer_id").agg(F.min(F.struct("created_at", "id")).alias("f")).select(
        F.col("f.id").alias("id"), F.lit(True).alias("is_first"))
    marked = attributed.join(known.select("id"), "id").join(firsts, "id", "left")
    first = F.coalesce("is_first", F.lit(False))
    sides = {"new_customers": "long", "new_revenue": MONEY, "repeat_orders": "long", "repeat_revenue": MONEY, "cost": MONEY}
    keys = {"month": F.trunc("date", "month"), "campaign_name": F.col("campaign_name")}
    stacked = _tagged(marked, keys, {
        "new_customers": F.when(first, 1), "new_revenue": F.when(first, F.col("total_price")),
        "repeat_orders": F.when(~first, 1), "repeat_revenue": F.when(~first, F.col("total_price"))}, sides).unionAll(
        _tagged(ads_campaign, keys, {"cost": F.col("cost")}, sides))
    total = lambda c, kind: _sum_money(c) if kind == MONEY else F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return stacked.groupBy(*keys).agg(*(total(c, kind).alias(c) for c, kind in sides.items())).withColumn(
        "cost_per_new_customer", ratio("cost", "new_customers"))
