"""Batch runs that compute several outputs at once and write them with a report.

Each run returns its headline table as a DataFrame and writes its other
outputs as Parquet tables (plus a short Markdown report named by the run
time) into ``out_dir``, by default a new folder in the session's shared folder.
Typed inputs shared by several outputs are persisted for the run, so the
newest-version shuffles run once per run instead of once per output.
"""

from __future__ import annotations

from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuppa.functions.exprs import filter_range
from cuppa.operators import ads as ads_ops
from cuppa.operators import content, recommend, sales, traffic
from cuppa.plans.catalog import open_catalog
from cuppa.sources import files
from cuppa.sources.schemas import ORDER_SNAPSHOT
from cuppa.sources.sinks import run_side_by_side, run_stamp, write_csv_snapshot, write_table
from cuppa.streaming.runner import output_dir


def _persist(*dfs: DataFrame) -> list[DataFrame]:
    return [df.persist(StorageLevel.MEMORY_AND_DISK) for df in dfs]


def _release(*dfs: DataFrame) -> None:
    for df in dfs:
        df.unpersist()


def _report(spark: SparkSession, path: str, title: str, lines: list[str]) -> str:
    return files.write_text(spark, path, f"# {title}\n\n" + "\n".join(f"- {line}" for line in lines) + "\n")


def _window_text(df: DataFrame, start_col: str = "s", end_col: str = "e") -> str:
    row = df.first()
    return f"{row[start_col]} to {row[end_col]}"


def thirty_day_cross_analysis(spark: SparkSession, base_dir: str, as_of=None, out_dir: str | None = None,
                              days: int = 30) -> DataFrame:
    """Cross analysis of the ``days`` days ending at ``as_of`` (default: last order day).

    Returns daily sales beside traffic for the window; writes source
    efficiency, conversion funnel, source family revenue and the sales/traffic
    correlation for the same window, and a dated report naming them.
    """
    c = open_catalog(spark, base_dir)
    out = output_dir(spark, "cross_analysis", out_dir)
    end = F.lit(as_of).cast("date") if as_of is not None else c.last_order_date()
    start = F.date_sub(end, days - 1)
    orders, web_source = _persist(c.order_totals, c.web_source)
    daily = traffic.daily_sales_traffic(sales.daily_sales(orders, start, end), web_source, start, end)
    revenue = traffic.source_revenue(web_source, start, end)
    outputs = {
        "source_efficiency": traffic.source_efficiency(revenue),
        "conversion_funnel": traffic.conversion_funnel(revenue),
        "source_family_revenue": traffic.source_family_revenue(revenue),
        "sales_traffic_correlation": traffic.sales_traffic_correlation(daily),
    }
    write_table(daily, f"{out}/daily_sales_traffic")
    for name, df in outputs.items():
        write_table(df, f"{out}/{name}")
    _release(orders, web_source)
    corr = spark.read.parquet(f"{out}/sales_traffic_correlation").first()
    window = _window_text(spark.range(1).select(start.alias("s"), end.alias("e")))
    stamp = run_stamp()
    _report(spark, f"{out}/cross_analysis_{days}days_{stamp}.md", f"Cross analysis, {days} days",
            [f"window: {window}", f"correlation of daily revenue and sessions: {corr['correlation']} "
             f"({corr['label']}, {corr['days']} days)"] + [f"{n}: {out}/{n}" for n in outputs])
    return spark.read.parquet(f"{out}/daily_sales_traffic")


def omnichannel_report(spark: SparkSession, base_dir: str, start=None, end=None,
                       out_dir: str | None = None, best_days: int = 10) -> DataFrame:
    """Omnichannel analysis of a date range (default: the calendar month of the last
    order day). Returns channel totals; writes the stacked daily totals, per-channel
    daily statistics, payment-method statistics, the best combined days and a report."""
    c = open_catalog(spark, base_dir)
    out = output_dir(spark, "omnichannel", out_dir)
    last = c.last_order_date()
    start = F.lit(start).cast("date") if start is not None else F.trunc(last, "month")
    end = F.lit(end).cast("date") if end is not None else F.last_day(last)
    orders, pays = _persist(c.order_totals, c.payment_amounts)
    daily = sales.omnichannel_daily(sales.daily_sales(orders, start, end), sales.daily_payments(pays, start, end))
    daily_t = f"{out}/omnichannel_daily"
    write_table(daily, daily_t)
    daily = spark.read.parquet(daily_t)
    combined = daily.groupBy("date").agg(F.sum("amount").cast("decimal(18,2)").alias("amount"),
                                         F.sum("transactions").alias("transactions"))
    outputs = {
        "channel_daily_stats": sales.channel_daily_stats(daily),
        "payment_method_stats": sales.payment_method_stats(
            pays.filter((F.col("business_date") >= start) & (F.col("business_date") <= end))),
        "best_days": combined.orderBy(F.col("amount").desc(), F.col("date").asc()).limit(best_days),
    }
    for name, df in outputs.items():
        write_table(df, f"{out}/{name}")
    window = _window_text(spark.range(1).select(start.alias("s"), end.alias("e")))
    _report(spark, f"{out}/omnichannel_{run_stamp()}.md", "Omnichannel report",
            [f"window: {window}", f"omnichannel_daily: {daily_t}"] + [f"{n}: {out}/{n}" for n in outputs])
    _release(orders, pays)
    return sales.omnichannel_totals(daily)


def dashboard_refresh(spark: SparkSession, base_dir: str, start=None, end=None, sources=None,
                      out_dir: str | None = None) -> DataFrame:
    """Recompute every dashboard panel for a date range and source choice in one run.

    Panels are written as tables under ``out_dir``; the result lists each
    panel with its row count and location. The range applies to every input;
    the source choice applies to the traffic panels.
    """
    c = open_catalog(spark, base_dir)
    out = output_dir(spark, "dashboard", out_dir)
    inputs = orders, pays, ws, wp, wq, wc, camp, kw, lines = _persist(
        c.order_totals, c.payment_amounts, c.web_source, c.web_page, c.web_search, c.web_campaign, c.ads_campaign,
        c.ads_keyword, c.sale_lines)
    run_side_by_side(spark, (df.count for df in inputs))  # computed once, before panels ask for them at the same time
    ws_sel = ws.filter(F.col("source").isin(list(sources))) if sources else ws
    yoy_end = F.lit(end).cast("date") if end is not None else c.last_order_date()
    yoy_start = F.lit(start).cast("date") if start is not None else F.date_sub(yoy_end, 29)
    rollup, = _persist(filter_range(c.campaign_rollup, "date", start, end))
    revenue = traffic.source_revenue(ws_sel, start, end)
    engagement, = _persist(traffic.source_engagement(ws_sel, wp, wq, start, end))
    run_side_by_side(spark, [rollup.count, engagement.count])
    pages = content.page_performance(wp, start, end)
    terms = content.search_term_value(wq, start, end)
    products = sales.product_sales(filter_range(lines, "business_date", start, end))
    panels = {
        "kpi_summary": sales.kpi_summary(orders, pays, ws_sel, start, end),
        "yoy_comparison": sales.yoy_comparison(orders, pays, ws_sel, yoy_start, yoy_end),
        "channel_revenue_share": sales.channel_revenue_share(orders, pays, start, end),
        "top_products": sales.top_products(products, 10),
        "category_sales": sales.category_sales(filter_range(lines, "business_date", start, end)),
        "daily_payments": sales.daily_payments(pays, start, end),
        "daily_traffic": traffic.daily_traffic(ws_sel, start, end, []),
        "source_revenue": revenue,
        "source_engagement": engagement,
        "traffic_type_summary": traffic.traffic_type_summary(engagement),
        "top_engaged_sources": traffic.top_engaged_sources(engagement),
        "top_source_share": traffic.top_source_share(revenue),
        "page_performance": pages,
        "search_term_value": terms,
        "content_recommendations": recommend.content_recommendations(pages, terms),
        "campaign_summary": ads_ops.campaign_summary(camp, start, end),
        "keyword_summary": ads_ops.keyword_summary(kw, start, end),
        "high_roas_keywords": ads_ops.high_roas_keywords(ads_ops.keyword_summary(kw, start, end)),
        "bridge_summary": ads_ops.bridge_summary(filter_range(wc, "date", start, end)),
        "daily_ad_performance": ads_ops.daily_ad_performance(rollup),
        "blended_roas": ads_ops.blended_roas(rollup, start, end),
    }
    written = [(name, f"{out}/{name}") for name in panels]
    run_side_by_side(spark, (partial(write_table, panels[name], path) for name, path in written))
    _release(*inputs, rollup, engagement)
    listing = [spark.read.parquet(p).select(F.lit(n).alias("panel"), F.count("*").alias("rows"),
                                            F.lit(p).alias("path")) for n, p in written]
    result = listing[0]
    for part in listing[1:]:
        result = result.unionByName(part)
    return result


def snapshot_lines(lines: DataFrame, last: Column, start=None, end=None) -> DataFrame:
    """The order lines that a snapshot holds: a range of business days, by default the 30 days up to ``last``."""
    end_c = F.lit(end).cast("date") if end is not None else last
    start_c = F.lit(start).cast("date") if start is not None else F.date_sub(end_c, 29)
    return lines.filter(F.col("business_date").between(start_c, end_c)).select(*ORDER_SNAPSHOT.names)


def export_order_snapshot(spark: SparkSession, base_dir: str, start=None, end=None,
                          out_dir: str | None = None) -> DataFrame:
    """Export current order lines of a business-day range (default: the 30 days ending
    at the last order day) as one header CSV with a byte-order mark named by the run
    time; returns the exported rows."""
    c = open_catalog(spark, base_dir)
    rows = snapshot_lines(c.order_lines, c.last_order_date(), start, end)
    write_csv_snapshot(rows, output_dir(spark, "exports", out_dir), "order_lines")
    return rows
