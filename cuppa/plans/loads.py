"""Loads: build typed tables from the raw feeds, write them by day, and return what is stored.

Loaded alone, order lines and payments are upserted by id into business-day
partitions, where a newer fetch replaces every row of its id, on whichever day it
stands. All other tables, and those two in a load of all tables, replace exactly
the requested days. Rejected ad rows go to a
quarantine table with the rule they break. Running a load again changes nothing.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuppa.functions.exprs import filter_range
from cuppa.operators import attribution
from cuppa.plans.catalog import Catalog, TableCatalog
from cuppa.sources import ad_files
from cuppa.sources import payments as payments_src
from cuppa.sources.sinks import (latest_rows, read_table, replace_days, run_side_by_side, run_stamp, upsert_partitions,
                                 write_table)
from cuppa.streaming.runner import output_dir

#: Tables kept current by id, with what tells the rows of one version apart.
_UPSERTED = {"order_lines": ["id", "line_number"], "payments": ["id"]}
#: Tables whose days are replaced, and so hold what the feed holds now.
_REPLACED = ("web_source", "web_page", "web_search", "web_campaign", "ads_campaign", "ads_ad_group", "ads_keyword",
             "store_sales", "campaign_rollup")


def write_typed_table(spark: SparkSession, base_dir: str, name: str, out: str, start=None, end=None,
                      replace: bool = False, catalog: Catalog | None = None) -> None:
    """Write one typed table of the landing folder ``base_dir`` under ``out``.

    With ``replace``, orders and payments take over the requested days as the other tables do, instead of by id.
    A ``catalog`` of the same folder lets several writes share its persisted tables.
    """
    c, path = catalog or Catalog(spark, base_dir), f"{out}/{name}"
    if name in _UPSERTED:
        rows = c.order_lines if name == "order_lines" else payments_src.payments(c.raw.pos_payments, c.zone, with_fetch=True)
        rows = filter_range(rows, "business_date", start, end)
        if replace:
            replace_days(rows, path, "business_date", start, end)
        else:
            newest = latest_rows(["id"], "fetched_at", _UPSERTED[name])
            upsert_partitions(spark, path, rows, "business_date", newest, ["id"], reduced=True)
    elif name in _REPLACED:
        replace_days(filter_range(getattr(c, name), "date", start, end), path, "date", start, end)
    elif name == "ads_rejects":
        load = f"{run_stamp()}_{uuid.uuid4().hex}"
        c.ads_rejects.withColumn("load_stamp", F.lit(load)).write.mode("append").partitionBy("load_stamp").parquet(path)
    else:
        write_table(getattr(c, name), path)


def _load(spark: SparkSession, base_dir: str, name: str, out_dir: str | None) -> DataFrame:
    out = output_dir(spark, name, out_dir)
    write_typed_table(spark, base_dir, name, out)
    return getattr(TableCatalog(spark, out), name)


def load_order_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current version of every order as one typed row per line item."""
    return _load(spark, base_dir, "order_lines", out_dir)


def load_product_variants(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the newest catalogue fetch as one typed row per product variant."""
    return _load(spark, base_dir, "product_variants", out_dir)


def load_payments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current version of every in-store payment as 31 typed columns."""
    return _load(spark, base_dir, "payments", out_dir)


def load_web_source(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write daily sessions and revenue per traffic source."""
    return _load(spark, base_dir, "web_source", out_dir)


def load_web_page(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write daily sessions, mean duration and bounce rate per page path."""
    return _load(spark, base_dir, "web_page", out_dir)


def load_web_search(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write daily sessions and revenue per site-search term."""
    return _load(spark, base_dir, "web_search", out_dir)


def load_web_campaign(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily web bridge per campaign, source and medium."""
    return _load(spark, base_dir, "web_campaign", out_dir)


def _load_ads(spark: SparkSession, base_dir: str, name: str, out_dir: str | None) -> DataFrame:
    out = output_dir(spark, name, out_dir)
    write_typed_table(spark, base_dir, "ads_rejects", out)
    return _load(spark, base_dir, name, out)


def load_ads_campaign(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write validated campaign-level ad rows, and quarantine the rejected ones."""
    return _load_ads(spark, base_dir, "ads_campaign", out_dir)


def load_ads_ad_group(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write validated ad-group-level ad rows, and quarantine the rejected ones."""
    return _load_ads(spark, base_dir, "ads_ad_group", out_dir)


def load_ads_keyword(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write validated keyword-level ad rows, and quarantine the rejected ones."""
    return _load_ads(spark, base_dir, "ads_keyword", out_dir)


def ads_rejects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine every ad report row that fails validation, with the first rule it breaks."""
    return _load(spark, base_dir, "ads_rejects", out_dir)


def attribute_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write daily store sales per campaign from utm codes and ad click ids."""
    return _load(spark, base_dir, "store_sales", out_dir)


def campaign_rollup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily campaign rollup of spend, web sessions and attributed store sales."""
    return _load(spark, base_dir, "campaign_rollup", out_dir)


def campaign_top_products(spark: SparkSession, base_dir: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """Write the ``k`` most sold products of every campaign day, from the orders attributed to it."""
    c, out = Catalog(spark, base_dir), output_dir(spark, "campaign_top_products", out_dir)
    orders = attribution.attributed_orders(c.orders_for_attribution, c.raw.ad_clicks, c.raw.campaign_aliases,
                                           c.ads_campaign)
    replace_days(attribution.campaign_top_products(orders, c.sale_lines, k), f"{out}/top_products", "date")
    return spark.read.parquet(f"{out}/top_products").select("date", "campaign_name", "rank", "product_title", "quantity")


def load_ads_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows of all ad reports that landed as CSV files in ``folder``, by day, and quarantine malformed lines.

    Returns both: a malformed line has its text in ``bad_line`` and no other value.
    """
    out, rows = output_dir(spark, "ads_csv", out_dir), ad_files.ad_csv_rows(spark, folder)
    bad = F.col("bad_line").isNotNull()
    replace_days(rows.where(~bad).drop("bad_line"), f"{out}/ads_csv", "date")
    write_table(rows.where(bad).select("path", "line_number", "bad_line"), f"{out}/ads_csv_quarantine")
    stored = [read_table(spark, f"{out}/{name}", rows.select(*columns).schema) for name, columns in {
        "ads_csv": [c for c in rows.columns if c != "bad_line"],
        "ads_csv_quarantine": ["path", "line_number", "bad_line"]}.items()]
    return stored[0].unionByName(stored[1], allowMissingColumns=True).select(*rows.columns)


#: Tables of a full load, with the name of the load that writes each alone.
LOADED = {"order_lines": "load_order_lines", "product_variants": "load_product_variants", "payments": "load_payments",
          "web_source": "load_web_source", "web_page": "load_web_page", "web_search": "load_web_search",
          "web_campaign": "load_web_campaign", "ads_campaign": "load_ads_campaign", "ads_ad_group": "load_ads_ad_group",
          "ads_keyword": "load_ads_keyword", "store_sales": "attribute_orders", "campaign_rollup": "campaign_rollup"}


def load_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None, start=None, end=None) -> DataFrame:
    """Write every typed table of a landing folder for a range of days (the daily load).

    Returns ``table_name``, ``row_count`` and ``days`` stored for the range. Other
    jobs accept ``out_dir`` in place of a landing folder.
    """
    out = output_dir(spark, "tables", out_dir)
    c = Catalog(spark, base_dir)
    shared = [c.ads_campaign.persist(), c.web_campaign.persist(), c.store_sales.persist()]  # the rollup needs them again
    try:
        run_side_by_side(spark, (partial(write_typed_table, spark, base_dir, name, out, start, end, replace=True, catalog=c)
                                 for name in (*LOADED, "ads_rejects", "product_history")))
    finally:
        for df in shared:
            df.unpersist()
    tables = TableCatalog(spark, out)
    counts = []
    for name, load in LOADED.items():
        day = {"product_variants": None, "order_lines": "business_date", "payments": "business_date"}.get(name, "date")
        rows = getattr(tables, name)
        rows = filter_range(rows, day, start, end) if day else rows
        days = F.count_distinct(day) if day else F.lit(None)
        counts.append(rows.agg(F.lit(load).alias("table_name"), F.count("*").alias("row_count"),
                               days.cast("long").alias("days")))
    return reduce(DataFrame.unionByName, counts)
