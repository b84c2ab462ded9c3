"""Streaming jobs: order lines, daily payments, web sessions and keyword ads.

Every job takes ``(spark, base_dir, out_dir=None)``: it streams the feed in
``base_dir`` into state tables under ``out_dir`` (a new folder in the shared
folder when omitted) and returns the maintained result read back from them. A
micro-batch is read from its files again by every step that needs it, with that
step's columns and rows only: whole landed pages would not fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuppa.functions.exprs import DEFAULT_ZONE, MONEY, business_date, long_or_zero, money, money_or_zero
from cuppa.sources import ads as ads_src
from cuppa.sources.latest import latest_by_key
from cuppa.sources.schemas import RAW_SCHEMAS
from cuppa.sources.sinks import latest_rows, read_table, upsert_partitions, write_days
from cuppa.sources.web import latest_report_pages, report_rows
from cuppa.streaming.runner import output_dir, run_available, stream_feed

ORDER_STREAM_COLUMNS = ["id", "line_number", "business_date", "financial_status", "total_price",
                        "product_id", "variant_id", "quantity", "price", "fetched_at"]


# ---------------------------------------------------------------- orders

def order_line_rows(raw_orders: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every fetched order version as line rows (an order without lines: one row)."""
    ex = raw_orders.select("*", F.posexplode_outer("line_items").alias("_pos", "_li"))
    return ex.select(
        "id", (F.col("_pos") + 1).cast("int").alias("line_number"),
        business_date("created_at", zone).alias("business_date"), "financial_status",
        money("total_price").alias("total_price"),
        F.col("_li.product_id").alias("product_id"), F.col("_li.variant_id").alias("variant_id"),
        F.col("_li.quantity").alias("quantity"), money("_li.price").alias("price"), "fetched_at")


def order_lines_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Keep the order-lines table current: a newer fetch of an order replaces all its lines.

    The table is partitioned by business day; an order fetched weeks after it
    was placed lands in (and rewrites) its creation day only.
    """
    out = output_dir(spark, "order_lines", out_dir)
    table = out + "/order_lines"
    reduce = latest_rows(["id"], "fetched_at", distinct_on=["id", "line_number"])

    def process(batch: DataFrame, epoch: int) -> None:
        upsert_partitions(spark, table, order_line_rows(batch, zone), "business_date", reduce, ["id"])

    run_available(stream_feed(spark, base_dir, "shop_orders", max_files_per_trigger),
                  process, out + "/_checkpoint")
    schema = order_line_rows(spark.createDataFrame([], RAW_SCHEMAS["shop_orders"]), zone).schema
    return _read_or_empty(spark, table, schema).select(*ORDER_STREAM_COLUMNS)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    df = read_table(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- payments

def payment_rows(raw_payments: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    return raw_payments.select(
        "id", business_date("created_at", zone).alias("business_date"),
        F.col("amount_money.amount").alias("amount"), F.col("refunded_money.amount").alias("refunded"),
        "fetched_at")


def payments_stream_daily(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily in-store totals kept current: each payment counts once, in its newest
    version, on its creation day; a late row or refund rewrites that day."""
    out = output_dir(spark, "payments_daily", out_dir)
    state, daily = out + "/payments", out + "/daily"
    reduce = latest_rows(["id"], "fetched_at", distinct_on=["id"])

    def process(batch: DataFrame, epoch: int) -> None:
        rows = payment_rows(batch, zone)
        days = upsert_partitions(spark, state, rows, "business_date", reduce, ["id"])
        day = F.col("business_date")
        current = read_table(spark, state, rows.schema).where(day.isin([d for d in days if d is not None]))
        per_day = current.groupBy(F.col("business_date").alias("date")).agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount"),
            F.coalesce(F.sum("refunded"), F.lit(0)).cast("long").alias("refunded"),
            F.count("*").alias("payments"))
        write_days(per_day, daily, "date", days - {None})

    run_available(stream_feed(spark, base_dir, "pos_payments", max_files_per_trigger),
                  process, out + "/_checkpoint")
    schema = "date date, amount bigint, refunded bigint, payments bigint"
    return _read_or_empty(spark, daily, spark.createDataFrame([], schema).schema) \
        .select("date", "amount", "refunded", "payments")


# ---------------------------------------------------------------- web

def web_source_rows(raw_reports: DataFrame) -> DataFrame:
    """Decoded source-report rows with their page id, position and fetch time."""
    pages = raw_reports.filter(F.col("report_kind") == "source")
    rows = report_rows(pages, {"source": "sessionSource"},
                       {"sessions": "sessions", "total_revenue": "totalRevenue"},
                       keep=("id", "property_id", "start_date", "end_date", "fetched_at"))
    return rows.select("id", "pos", "property_id", "start_date", "end_date", "fetched_at", "date", "source",
                       long_or_zero("sessions").alias("sessions"),
                       money_or_zero("total_revenue").alias("total_revenue"))


def web_sessions_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily sessions and revenue per source kept current: for every requested range
    only the pages of its newest fetch count, even when an older fetch arrives later."""
    out = output_dir(spark, "web_sessions", out_dir)
    table = out + "/source_rows"
    reduce = latest_rows(["property_id", "start_date", "end_date"], "fetched_at", distinct_on=["id", "pos"])

    def process(batch: DataFrame, epoch: int) -> None:
        rows = web_source_rows(latest_report_pages(batch, "source"))
        upsert_partitions(spark, table, rows, "start_date", reduce, reduced=True)

    run_available(stream_feed(spark, base_dir, "web_reports", max_files_per_trigger),
                  process, out + "/_checkpoint")
    schema = web_source_rows(spark.createDataFrame([], RAW_SCHEMAS["web_reports"])).schema
    rows = _read_or_empty(spark, table, schema).where("pos IS NOT NULL")  # without: a fetch that came back empty
    return rows.groupBy("date", "source").agg(F.sum("sessions").cast("long").alias("sessions"),
                                              F.sum("total_revenue").cast(MONEY).alias("total_revenue"))


# ---------------------------------------------------------------- ads

ADS_STREAM_COLUMNS = ["date", "campaign_id", "ad_group_id", "keyword", "match_type", "clicks", "cost",
                      "conversions", "conversion_value", "roas"]


def ads_stream_latest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keyword-level ad table kept current: late restatements replace earlier values
    whatever order they arrive in; rejected rows are quarantined per batch."""
    out = output_dir(spark, "ads_keyword", out_dir)
    table, quarantine = out + "/ads_keyword_valid", out + "/rejects"
    keys = ads_src.KEYS["keyword"]

    def reduce(df: DataFrame) -> DataFrame:
        keep = [c for c in df.columns if c not in keys and c != "fetched_at"]
        return latest_by_key(df, keys, keep, deterministic=True)

    def process(batch: DataFrame, epoch: int) -> None:
        rejects = ads_src.ads_rejects(batch, ["keyword"])
        rejects.write.mode("overwrite").parquet(f"{quarantine}/batch={epoch}")
        upsert_partitions(spark, table, ads_src.valid_rows(batch, "keyword"), "date", reduce)

    run_available(stream_feed(spark, base_dir, "ad_report_rows", max_files_per_trigger),
                  process, out + "/_checkpoint")
    schema = ads_src.valid_rows(spark.createDataFrame([], RAW_SCHEMAS["ad_report_rows"]), "keyword").schema
    state = _read_or_empty(spark, table, schema)
    return ads_src.derive_metrics(state, "keyword").select(*ADS_STREAM_COLUMNS)
