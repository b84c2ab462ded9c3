"""What customers buy together, and how many of them come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuppa.functions.exprs import MONEY, ratio, zero_money

#: Products of one order that meet in one task; larger orders are cut into blocks of about this size.
_BLOCK_PRODUCTS = 200


def products_bought_together(lines: DataFrame, block: int = _BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products that share an order, with how often they do and their lift.

    A product counts once per order, and lines without a product id don't count.
    ``lift`` compares the orders that hold both with what two unrelated products
    of the same popularity would share; above 1 they are bought together on
    purpose. The products of a large order are dealt to blocks, each of which meets
    the whole order in a task of its own.
    """
    items = lines.where(F.col("product_id").isNotNull()).select("id", "product_id").distinct()
    popular = items.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = items.select("id").distinct().select(F.count("*")).scalar()
    sizes = items.groupBy("id").agg(F.count("*").alias("products")).where("products > 1").select(
        "id", (F.lit(1) + F.floor(F.col("products") / block)).cast("int").alias("blocks"))
    sized = items.join(sizes, "id")
    left = sized.select("id", F.pmod(F.hash("product_id"), "blocks").alias("block"), F.col("product_id").alias("product_a"))
    right = sized.select("id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                         F.col("product_id").alias("product_b"))
    pairs = left.join(right, ["id", "block"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"))
    of = lambda side: popular.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b")))
        .alias("lift"))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers, orders and revenue by month of the first order and months since then.

    ``retention`` is the share of the cohort that ordered in that month. Orders are
    added up per customer and month first, so a customer who places many orders is
    a few rows when their first month is looked up.
    """
    month = F.trunc("business_date", "month")
    monthly = orders.where(F.col("customer_id").isNotNull() & F.col("business_date").isNotNull()).groupBy(
        "customer_id", month.alias("month")).agg(F.count("*").alias("orders"), F.sum("total_price").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cells = monthly.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("revenue"), zero_money()).cast(MONEY).alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).withColumn("retention", ratio("customers", "cohort_size"))


def _coarse(whole: Column) -> Column:
    """A number that never falls as ``whole`` rises, with at most some 40,000 values: sign, length and three leading digits."""
    digits = F.abs(whole).cast("string")
    return F.signum(whole).cast("int") * (F.length(digits) * 1000 + F.substring(digits, 1, 3).cast("int"))


def with_fifths(rows: DataFrame, figures: dict[str, Column]) -> DataFrame:
    """Score rows from 1 (lowest fifth) to 5 by each figure, given as whole numbers; equal figures score alike.

    A score depends on how many rows lie strictly below. Rows are counted per value;
    values are added up within coarse ranges first and then over those ranges, so no
    task ever orders the whole table.
    """
    total = rows.select(F.count("*")).scalar()
    for name, figure in figures.items():
        values = rows.groupBy(figure.cast("decimal(38,0)").alias("_value")).agg(F.count("*").alias("_rows")).withColumn(
            "_range", _coarse(F.col("_value")))
        before = lambda window: F.coalesce(F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ranges = values.groupBy("_range").agg(F.sum("_rows").alias("_rows")).select(
            "_range", before(Window.partitionBy().orderBy("_range")).alias("_below_range"))
        inside = before(Window.partitionBy("_range").orderBy("_value"))
        below = values.withColumn("_inside", inside).join(F.broadcast(ranges), "_range")
        score = F.lit(1) + F.floor((F.col("_inside") + F.col("_below_range")) * 5 / total)
        scores = below.select(F.col("_value"), score.cast("int").alias(name))
        rows = rows.withColumn("_value", figure.cast("decimal(38,0)")).join(scores, "_value").drop("_value")
    return rows


def customer_value_scores(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Recency, frequency and value of every customer, each scored from 1 to 5, with the newest e-mail address.

    ``orders`` has one row per order: ``id``, ``customer_id``, ``email``, ``created_at``,
    ``business_date``, ``total_price`` and ``financial_status``. Revenue is net of
    refunds; a voided order counts as an order without revenue.
    """
    known = orders.where(F.col("customer_id").isNotNull() & F.col("business_date").isNotNull())
    paid_back = refunds.groupBy("order_id").agg(F.sum("refunded").alias("refunded"))
    voided = F.coalesce(F.col("financial_status") == "voided", F.lit(False))
    left = F.coalesce("total_price", F.lit(0)) - F.coalesce("refunded", F.lit(0))
    email = F.lower(F.regexp_replace("email", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    mailed = F.when(email != "", F.struct("created_at", "id", email.alias("email")))
    customers = known.join(paid_back, F.col("id") == F.col("order_id"), "left").groupBy("customer_id").agg(
        F.max(mailed)["email"].alias("email"), F.max("business_date").alias("last_order"), F.count("*").alias("orders"),
        F.sum(F.when(voided, 0).otherwise(left)).cast(MONEY).alias("revenue"))
    return with_fifths(customers, {"recency": F.unix_date("last_order"), "frequency": F.col("orders"),
                                   "value": F.col("revenue") * 100})
