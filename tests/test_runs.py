"""Batch runs: returned table, written outputs and report agree with the single jobs."""

import os

from pyspark.sql import functions as F

from cuppa.operators import sales, traffic
from cuppa.plans import jobs, runs
from cuppa.plans.catalog import Catalog
from cuppa.testing import normalised_rows


def _same(a, b):
    return normalised_rows(a.collect()) == normalised_rows(b.select(*a.columns).collect())


def test_thirty_day_cross_analysis_writes_window_outputs(spark, scratch, data_dir):
    base = str(data_dir / "sf0.001")
    out = str(scratch / "cross")
    daily = runs.thirty_day_cross_analysis(spark, base, as_of="2025-08-31", out_dir=out)
    assert _same(daily, jobs.daily_sales_traffic(spark, base, "2025-08-02", "2025-08-31"))
    assert _same(spark.read.parquet(out + "/conversion_funnel"),
                 jobs.conversion_funnel(spark, base, "2025-08-02", "2025-08-31"))
    assert _same(spark.read.parquet(out + "/sales_traffic_correlation"),
                 traffic.sales_traffic_correlation(jobs.daily_sales_traffic(spark, base, "2025-08-02", "2025-08-31")))
    reports = [f for f in os.listdir(out) if f.startswith("cross_analysis_30days_") and f.endswith(".md")]
    assert len(reports) == 1 and "2025-08-02 to 2025-08-31" in open(os.path.join(out, reports[0])).read()


def test_omnichannel_report_defaults_to_last_month(spark, scratch, data_dir):
    base = str(data_dir / "sf0.001")
    out = str(scratch / "omni")
    c = Catalog(spark, base)
    last = c.order_totals.agg(F.max("business_date")).first()[0]
    start = last.replace(day=1)
    totals = runs.omnichannel_report(spark, base, out_dir=out)
    month_end = spark.range(1).select(F.last_day(F.lit(last))).first()[0]
    assert _same(totals, jobs.omnichannel_totals(spark, base, start, month_end))
    best = spark.read.parquet(out + "/best_days").collect()
    assert len(best) <= 10 and best == sorted(best, key=lambda r: (-r.amount, r.date))
    stats = spark.read.parquet(out + "/payment_method_stats")
    in_range = c.payment_amounts.filter(F.col("business_date").between(start, month_end))
    assert _same(stats, sales.payment_method_stats(in_range))


def test_dashboard_refresh_lists_every_panel(spark, scratch, data_dir):
    base = str(data_dir / "sf0.001")
    listing = runs.dashboard_refresh(spark, base, "2025-07-01", "2025-08-31", out_dir=str(scratch / "dash")).collect()
    panels = {r.panel: r.rows for r in listing}
    assert panels["kpi_summary"] == 1 and panels["blended_roas"] == 1 and len(panels) == 21
