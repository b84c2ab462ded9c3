"""Online and in-store sales: daily totals, KPIs, products, categories, payments.

Inputs are the typed tables of :mod:`cuppa.sources`:

* ``orders`` -- one row per current order with ``business_date`` and
  ``total_price`` (:func:`cuppa.sources.orders.current_order_totals`). Order
  totals are counted once per order, never once per line.
* ``lines`` -- line items of current orders (:func:`cuppa.sources.orders.current_lines`).
* ``payments`` -- one row per current payment (:func:`cuppa.sources.payments.payments`).
* ``web_source`` -- daily sessions and revenue per source (:func:`cuppa.sources.web.web_source`).

Multi-source KPIs tag the rows of each input, stack them, and reduce them in a
single global aggregate: one scan per input, partial aggregation in every task,
and no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuppa.functions.exprs import MONEY, filter_range, in_range, ranked, ratio, round_even, zero_money
from cuppa.functions.text import nfc, normalized_title


# Origin keywords of the coffee categories, in priority order: a title with two
# keywords takes the one earlier in this list. Titles with none are "その他" (other).
CATEGORY_KEYWORDS = ["ニカラグア", "グアテマラ", "ボタリズム", "デカフェ", "ケニア",
                     "インドネシア", "ブラジル", "コロンビア", "エチオピア"]
OTHER_CATEGORY = "その他"


def _money_sum(c: str):
    return F.coalesce(F.sum(c), zero_money()).cast(MONEY)


# ---------------------------------------------------------------- orders

def daily_sales(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Online revenue and order count per business day (days without orders absent)."""
    o = filter_range(orders, "business_date", start, end).filter(F.col("business_date").isNotNull())
    return (o.groupBy(F.col("business_date").alias("date"))
            .agg(_money_sum("total_price").alias("revenue"), F.count("*").alias("orders")))


def order_summary(orders: DataFrame) -> DataFrame:
    """One row: order count, revenue sum and mean, first and last business day."""
    return orders.agg(
        F.count("*").alias("order_count"),
        _money_sum("total_price").alias("revenue_sum"),
        ratio(F.sum("total_price"), F.count("*")).alias("revenue_mean"),
        F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
    )


def top_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k business days with the highest online revenue (ties by date)."""
    top = ranked(daily, [F.col("revenue").desc(), F.col("date").asc()], k=k)
    return top.select(F.col("rank").cast("int"), "date", "revenue", "orders")


# ---------------------------------------------------------------- KPIs

def _tagged(orders: DataFrame, payments: DataFrame, web_source: DataFrame,
            periods: dict[str, tuple]) -> DataFrame:
    """Stack the three inputs as (period, kind, amount, sessions) rows.

    A row is emitted once for every period (e.g. current and prior) holding its day.
    """
    def tag(df, date_col, kind, amount, sessions):
        marks = [F.when(in_range(date_col, s, e), F.lit(p)) for p, (s, e) in periods.items()]
        return df.select(F.explode(F.array_compact(F.array(*marks))).alias("period"),
                         F.lit(kind).alias("kind"), amount.cast(MONEY).alias("amount"),
                         sessions.cast("long").alias("sessions"))

    return (tag(orders, "business_date", "online", F.col("total_price"), F.lit(0))
            .unionByName(tag(payments, "business_date", "in_store",
                             F.col("amount_money_amount"), F.lit(0)))
            .unionByName(tag(web_source, "date", "web", F.lit(0), F.col("sessions"))))


def _kpi_columns(suffix: str = "", period: str | None = None):
    """The four additive KPIs as aggregate expressions, optionally for one period."""
    def when(kind):
        cond = F.col("kind") == kind
        if period is not None:
            cond = cond & (F.col("period") == period)
        return cond

    return [
        F.coalesce(F.sum(F.when(when("online"), F.col("amount"))), zero_money()).cast(MONEY)
        .alias("online_revenue" + suffix),
        F.coalesce(F.sum(F.when(when("in_store"), F.col("amount"))), zero_money()).cast(MONEY)
        .alias("instore_revenue" + suffix),
        F.coalesce(F.sum(F.when(when("web"), F.col("sessions"))), F.lit(0)).cast("long")
        .alias("sessions" + suffix),
        F.count(F.when(when("online"), 1)).cast("long").alias("order_count" + suffix),
    ]


def kpi_summary(orders: DataFrame, payments: DataFrame, web_source: DataFrame,
                start=None, end=None) -> DataFrame:
    """One row of headline KPIs over an inclusive date range applied to every input.

    online_revenue counts each order once; revenue_per_session is online
    revenue over web sessions (0 without sessions). Sums over nothing are 0.
    """
    k = _tagged(orders, payments, web_source, {"current": (start, end)}).agg(*_kpi_columns())
    return k.select(
        "online_revenue", "instore_revenue",
        (F.col("online_revenue") + F.col("instore_revenue")).cast(MONEY).alias("total_revenue"),
        "sessions",
        F.when(F.col("sessions") > 0, ratio("online_revenue", "sessions")).otherwise(F.lit(0.0))
        .alias("revenue_per_session"),
        "order_count")


def prior_year(day) -> Column:
    """The same day a year earlier; 29 February becomes 28 February.

    ``day`` may be a date, ISO text or a date Column (e.g. a scalar subquery).
    """
    return F.add_months(F.lit(day).cast("date"), -12)


YOY_KPIS = ["online_revenue", "instore_revenue", "total_revenue", "sessions", "order_count"]


def yoy_comparison(orders: DataFrame, payments: DataFrame, web_source: DataFrame,
                   start, end) -> DataFrame:
    """Five KPIs for [start, end] against the same dates a year earlier.

    Both periods are reduced in one pass over the inputs, then turned into one
    row per KPI with change, percent change and direction.
    """
    periods = {"current": (start, end), "prior": (prior_year(start), prior_year(end))}
    wide = _tagged(orders, payments, web_source, periods).agg(
        *_kpi_columns("__current", "current"), *_kpi_columns("__prior", "prior"))
    for p in periods:
        wide = wide.withColumn(f"total_revenue__{p}",
                               (F.col(f"online_revenue__{p}") + F.col(f"instore_revenue__{p}")))
    stack = "stack(5, " + ", ".join(
        f"'{n}', cast(`{n}__current` as decimal(18,2)), cast(`{n}__prior` as decimal(18,2))"
        for n in YOY_KPIS) + ") as (kpi, current, prior)"
    long = wide.selectExpr(stack)
    delta = (F.col("current") - F.col("prior")).cast(MONEY)
    return long.select(
        "kpi", "current", "prior", delta.alias("delta"),
        F.when(F.col("prior") != 0, ratio(delta * 100, "prior")).alias("pct_change"),
        F.when(delta > 0, "up").when(delta < 0, "down").otherwise("flat").alias("direction"))


def channel_revenue_share(orders: DataFrame, payments: DataFrame, start=None, end=None) -> DataFrame:
    """Online and in-store revenue with their percentages of the combined total."""
    o = filter_range(orders, "business_date", start, end) \
        .select(F.lit("online").alias("channel"), F.col("total_price").cast(MONEY).alias("amount"))
    p = filter_range(payments, "business_date", start, end) \
        .select(F.lit("in_store").alias("channel"), F.col("amount_money_amount").cast(MONEY).alias("amount"))
    t = o.unionByName(p).agg(
        F.coalesce(F.sum(F.when(F.col("channel") == "online", F.col("amount"))), zero_money()).alias("online"),
        F.coalesce(F.sum(F.when(F.col("channel") == "in_store", F.col("amount"))), zero_money()).alias("in_store"))
    total = F.col("online") + F.col("in_store")
    rows = t.selectExpr("stack(2, 'online', online, 'in_store', in_store) as (channel, revenue)",
                        "online + in_store as _total")
    return rows.select("channel", F.col("revenue").cast(MONEY).alias("revenue"),
                       F.when(F.col("_total") != 0, ratio(F.col("revenue") * 100, "_total")).alias("share_pct"))


def net_online_revenue(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Online revenue per day: gross, of voided orders, refunded, and what is left.

    ``orders`` has one row per order with ``id``, ``business_date``,
    ``total_price`` and ``financial_status``; ``refunds`` has ``order_id`` and
    ``refunded``. A refund lowers the day of its order. The orders' own status
    counts only for voided ones, since their refund entries paid nothing back.
    """
    per_order = refunds.groupBy("order_id").agg(F.sum("refunded").alias("refunded"))
    voided = F.coalesce(F.col("financial_status") == "voided", F.lit(False))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
    days = orders.where(F.col("business_date").isNotNull()).join(
        per_order, F.col("id") == F.col("order_id"), "left").groupBy(F.col("business_date").alias("date")).agg(
        total("total_price").alias("gross_revenue"),
        total(F.when(voided, F.col("total_price"))).alias("voided_revenue"),
        total(F.when(~voided, F.col("refunded"))).alias("refunded"))
    net = F.col("gross_revenue") - F.col("voided_revenue") - F.col("refunded")
    return days.withColumn("net_revenue", net.cast(MONEY))


# ---------------------------------------------------------------- products

def product_sales(lines: DataFrame) -> DataFrame:
    """Per product title (NFC-normalised, outer blanks trimmed, case kept): revenue
    from quantity x price rounded to whole units, units sold and lines with a product id.

    Lines are first reduced per raw title, so the normalisation UDF only sees
    each distinct title once per task before the final regrouping.
    """
    first = (lines.groupBy("product_title")
             .agg(F.sum(F.col("quantity") * F.col("price")).alias("rev"),
                  F.sum("quantity").alias("qty"), F.count("product_id").alias("n")))
    norm = first.withColumn("product_title", normalized_title("product_title"))
    return (norm.groupBy("product_title")
            .agg(F.bround(F.coalesce(F.sum("rev"), F.lit(0)), 0).cast("decimal(18,0)").alias("revenue"),
                 F.sum("qty").cast("long").alias("quantity"),
                 F.sum("n").cast("long").alias("lines_with_product")))


def top_products(product_sales_df: DataFrame, k: int = 10) -> DataFrame:
    """Top k products by revenue with the leader's title and the top-k revenue."""
    top = ranked(product_sales_df, [F.col("revenue").desc(), F.col("product_title").asc_nulls_last()], k=k)
    w = Window.partitionBy()
    return top.select(
        F.col("rank").cast("int"), "product_title", "revenue", "quantity",
        F.sum("revenue").over(w).cast("decimal(18,0)").alias("top_k_revenue"),
        F.first(F.when(F.col("rank") == 1, F.col("product_title")), ignorenulls=True).over(w)
        .alias("leader_title"))


def category_of(title: Column) -> Column:
    """First category keyword (in list order) contained in the title, else other."""
    expr = F.lit(OTHER_CATEGORY)
    for kw in reversed(CATEGORY_KEYWORDS):
        expr = F.when(F.coalesce(title.contains(kw), F.lit(False)), F.lit(kw)).otherwise(expr)
    return expr


def category_sales(lines: DataFrame) -> DataFrame:
    """Revenue per coffee origin category of the (NFC-normalised) title, with shares."""
    first = lines.groupBy("product_title").agg(F.sum(F.col("quantity") * F.col("price")).alias("rev"))
    cat = first.select(category_of(nfc(F.col("product_title"))).alias("category"), "rev")
    per = cat.groupBy("category").agg(F.coalesce(F.sum("rev"), zero_money()).cast(MONEY).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select("category", "revenue",
                      F.when(total != 0, ratio(F.col("revenue") * 100, total)).alias("share_pct"))


def line_item_sales(lines: DataFrame, k: int = 5) -> DataFrame:
    """Top k line-item titles by revenue over every line item of current orders.

    ``lines`` holds one row per line item (product_title, quantity, and price
    parsed to decimal, NULL when unparseable). Missing title becomes 'Unknown',
    missing quantity 0, missing price 0; titles are grouped exactly as given.
    """
    items = lines.select(
        F.coalesce(F.col("product_title"), F.lit("Unknown")).alias("title"),
        F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity"),
        F.coalesce(F.col("price"), zero_money()).alias("price"))
    per = items.groupBy("title").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.coalesce(F.sum(F.col("quantity") * F.col("price")), zero_money()).cast(MONEY).alias("revenue"))
    top = ranked(per, [F.col("revenue").desc(), F.col("title").asc()], k=k)
    return top.select(F.col("rank").cast("int"), "title", "quantity", "revenue")


# ---------------------------------------------------------------- payments

def daily_payments(payments: DataFrame, start=None, end=None) -> DataFrame:
    """In-store amount (yen) and payment count per business day, all statuses."""
    p = filter_range(payments, "business_date", start, end).filter(F.col("business_date").isNotNull())
    return (p.groupBy(F.col("business_date").alias("date"))
            .agg(F.coalesce(F.sum("amount_money_amount"), F.lit(0)).cast("long").alias("amount"),
                 F.count("*").alias("payments")))


def payment_summary(payments: DataFrame) -> DataFrame:
    """One row: count, total, mean, most frequent currency and card brand (ties: least)."""
    return payments.agg(
        F.count("*").alias("payment_count"),
        F.coalesce(F.sum("amount_money_amount"), F.lit(0)).cast("long").alias("total_amount"),
        ratio(F.sum("amount_money_amount"), F.count("*")).alias("mean_amount"),
        F.mode("amount_money_currency", True).alias("currency"),
        F.mode("card_brand", True).alias("top_card_brand"))


def payment_frequencies(payments: DataFrame) -> DataFrame:
    """Payment counts by status and by method (values exact, NULL its own row)."""
    long = payments.selectExpr(
        "stack(2, 'status', status, 'method', payment_method) as (dimension, value)")
    return long.groupBy("dimension", "value").agg(F.count("*").alias("payments"))


def payment_method_stats(payments: DataFrame) -> DataFrame:
    """Per payment method: total, mean (whole yen, half to even) and count."""
    return (payments.groupBy("payment_method")
            .agg(F.coalesce(F.sum("amount_money_amount"), F.lit(0)).cast("long").alias("total"),
                 round_even(ratio(F.sum("amount_money_amount"), F.count("*")), 0).alias("mean"),
                 F.count("*").alias("payments")))


# ---------------------------------------------------------------- channels

def omnichannel_daily(daily_sales_df: DataFrame, daily_payments_df: DataFrame) -> DataFrame:
    """Daily online and in-store totals stacked and tagged by channel."""
    online = daily_sales_df.select("date", F.lit("online").alias("channel"),
                                   F.col("revenue").cast(MONEY).alias("amount"),
                                   F.col("orders").cast("long").alias("transactions"))
    store = daily_payments_df.select("date", F.lit("in_store").alias("channel"),
                                     F.col("amount").cast(MONEY).alias("amount"),
                                     F.col("payments").cast("long").alias("transactions"))
    return online.unionByName(store)


def omnichannel_totals(daily: DataFrame) -> DataFrame:
    """Revenue and transactions per channel present plus an always-present total row."""
    per = daily.groupBy("channel").agg(F.sum("amount").alias("revenue"),
                                       F.sum("transactions").alias("transactions"))
    total = daily.agg(F.lit("total").alias("channel"), F.sum("amount").alias("revenue"),
                      F.sum("transactions").alias("transactions"))
    both = per.unionByName(total)
    return both.select(
        "channel", F.coalesce(F.col("revenue"), zero_money()).cast(MONEY).alias("revenue"),
        F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"),
        ratio("revenue", "transactions").alias("revenue_per_transaction"))


def channel_daily_stats(daily: DataFrame) -> DataFrame:
    """Per channel: sum and mean of its daily totals (whole units) and active days."""
    return daily.groupBy("channel").agg(
        F.bround(F.sum("amount"), 0).cast("decimal(18,0)").alias("total"),
        round_even(F.avg(F.col("amount").cast("double")), 0).alias("daily_mean"),
        F.count("*").alias("days"))


def daily_channel_matrix(daily_sales_df: DataFrame, daily_payments_df: DataFrame,
                         web_source: DataFrame) -> DataFrame:
    """One row per date seen in any channel: online, in-store and web-reported revenue.

    sales_total adds the two sales channels; total_with_web also adds
    web-reported revenue (which may double count online sales).
    """
    stacked = (daily_sales_df.select("date", F.col("revenue").cast(MONEY).alias("online"),
                                     zero_money().alias("in_store"), zero_money().alias("web_reported"))
               .unionByName(daily_payments_df.select("date", zero_money().alias("online"),
                                                     F.col("amount").cast(MONEY).alias("in_store"),
                                                     zero_money().alias("web_reported")))
               .unionByName(web_source.filter(F.col("date").isNotNull())
                            .select("date", zero_money().alias("online"), zero_money().alias("in_store"),
                                    F.col("total_revenue").cast(MONEY).alias("web_reported"))))
    per = stacked.groupBy("date").agg(*[F.coalesce(F.sum(c), zero_money()).cast(MONEY).alias(c)
                                        for c in ["online", "in_store", "web_reported"]])
    return per.select("date", "online", "in_store", "web_reported",
                      (F.col("online") + F.col("in_store")).cast(MONEY).alias("sales_total"),
                      (F.col("online") + F.col("in_store") + F.col("web_reported")).cast(MONEY)
                      .alias("total_with_web"))


def channel_ledger(orders: DataFrame, payments: DataFrame, web_source: DataFrame,
                   ads_campaign: DataFrame, start=None, end=None) -> DataFrame:
    """Five-line revenue ledger: online, in_store, web_reported, ad_spend (negative), total.

    Shares are of the total of the three revenue lines; NULL for ad_spend, total,
    and when the total is 0.
    """
    def tagged(df, date_col, line, amount):
        return filter_range(df, date_col, start, end).select(
            F.lit(line).alias("line"), amount.cast(MONEY).alias("amount"))

    stacked = (tagged(orders, "business_date", "online", F.col("total_price"))
               .unionByName(tagged(payments, "business_date", "in_store", F.col("amount_money_amount")))
               .unionByName(tagged(web_source, "date", "web_reported", F.col("total_revenue")))
               .unionByName(tagged(ads_campaign, "date", "ad_spend", F.col("cost"))))

    def s(line):
        return F.coalesce(F.sum(F.when(F.col("line") == line, F.col("amount"))), zero_money())

    t = stacked.agg(s("online").alias("online"), s("in_store").alias("in_store"),
                    s("web_reported").alias("web_reported"), (-s("ad_spend")).alias("ad_spend"))
    t = t.withColumn("total", F.col("online") + F.col("in_store") + F.col("web_reported"))
    lines = ["online", "in_store", "web_reported", "ad_spend", "total"]
    rows = t.selectExpr(
        "stack(5, " + ", ".join(f"'{n}', cast({n} as decimal(18,2))" for n in lines) + ") as (line, amount)",
        "total as _total")
    share = F.when(F.col("line").isin("online", "in_store", "web_reported") & (F.col("_total") != 0),
                   ratio(F.col("amount") * 100, "_total"))
    return rows.select("line", F.col("amount").cast(MONEY).alias("amount"), share.alias("share_pct"))
