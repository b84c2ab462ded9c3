"""Baskets, cohorts, stock cover, feed quality, keyword returns and ad segments on small made-up rows."""

from datetime import date
from decimal import Decimal

import pytest

from cuppa.operators import quality
from cuppa.operators.attribution import keyword_store_roas
from cuppa.operators.customers import customer_cohorts, products_bought_together
from cuppa.operators.stock import stock_cover
from cuppa.plans import jobs
from cuppa.sources.ads import ads_segments
from cuppa.sources.schemas import ORDER_SNAPSHOT
from cuppa.sources.sinks import write_csv_snapshot
from pyspark.sql import functions as F
from tests.rows import frame, ts


def day(n, month=1):
    return date(2025, month, n)


def test_products_bought_together(spark):
    lines = spark.createDataFrame([(1, 10), (1, 10), (1, 20), (1, 30), (2, 10), (2, 20), (3, 10), (4, None), (4, 30)],
                                  "id long, product_id long")
    found = {(r.product_a, r.product_b): r[2:] for r in products_bought_together(lines).collect()}
    assert found == {(10, 20): (2, 3, 2, 2 * 4 / 6), (10, 30): (1, 3, 2, 4 / 6), (20, 30): (1, 2, 2, 1.0)}
    cut = {(r.product_a, r.product_b): r[2:] for r in products_bought_together(lines, block=1).collect()}
    assert cut == found  # however an order is cut into blocks
    assert products_bought_together(lines.limit(0)).count() == 0


def test_customer_cohorts(spark):
    orders = spark.createDataFrame(
        [(1, day(31), "10.00", 7), (2, day(1, 2), "5.00", 7), (3, day(2, 2), None, 7), (4, day(3), "1.00", 8),
         (5, day(9, 3), "2.00", 9), (6, day(9, 3), "9.00", None), (7, None, "9.00", 8)],
        "id long, business_date date, total_price string, customer_id long").withColumn(
            "total_price", F.col("total_price").cast("decimal(18,2)"))
    found = sorted(map(tuple, customer_cohorts(orders).collect()))
    assert found == [(day(1), 0, 2, 2, Decimal("11.00"), 2, 1.0), (day(1), 1, 1, 2, Decimal("5.00"), 2, 0.5),
                     (day(1, 3), 0, 1, 1, Decimal("2.00"), 1, 1.0)]


def test_stock_cover(spark):
    variants = spark.createDataFrame([(1, "a", 60), (1, "a", None), (2, "b", None), (3, "c", -2), (4, "d", 9), (None, "e", 1)],
                                     "variant_id long, title string, variant_inventory_quantity long")
    lines = spark.createDataFrame([(1, day(31), 20), (1, day(2), 10), (1, day(1), 500), (2, day(9), 3), (3, day(9), 3),
                                   (9, day(9), 3), (4, day(9), None)], "variant_id long, business_date date, quantity long")
    found = {r.variant_id: tuple(r)[1:] for r in stock_cover(variants, lines, F.lit(day(31))).collect()}
    assert found == {1: ("a", 60, 30, 60.0), 2: ("b", None, 3, None), 3: ("c", -2, 3, 0.0), 4: ("d", 9, 0, None)}


def test_feed_quality(spark):
    rows = [(1, ts("2025-01-01T16:00:00")), (1, ts("2025-01-01T16:00:00")), (1, ts("2025-01-05T01:00:00")),
            (2, ts("2025-01-05T01:00:00"))]
    feed = spark.createDataFrame(rows, "id long, fetched_at timestamp")
    found = quality.feed_quality(feed, "orders", ["id"]).first()
    assert tuple(found)[:5] == ("orders", 4, 1, 1, 2) and found.missing_days == 2  # the third and fourth in Tokyo
    assert tuple(quality.feed_quality(feed.limit(0), "orders", ["id"]).first()) == ("orders", 0, 0, 0, 0, None, None, None)


def test_orders_are_credited_to_the_keyword_of_their_latest_click(spark):
    orders = spark.createDataFrame([(1, day(20), "/?gclid=A", "10.00"), (2, day(20), "/?x=1&gclid=B", "4.00"),
                                    (3, day(20), "/", "9.00"), (4, day(20), "/?gclid=A", None)],
                                   "id long, business_date date, landing_site string, price string").withColumn(
                                       "total_price", F.col("price").cast("decimal(18,2)"))
    clicks = frame(spark, "ad_clicks", [
        {"gclid": g, "click_date": d, "campaign_id": "C", "ad_group_id": "G", "keyword_text": k, "fetched_at": ts(f)}
        for g, d, k, f in [("A", "2025-01-19", "old", "2025-01-19T00:00:00"), ("A", "2025-01-18", "beans", "2025-01-20T00:00:00"),
                           ("A", "2025-01-21", "later", "2025-01-22T00:00:00"), ("B", "2025-01-20", None, "2025-01-20T00:00:00")]])
    spent = spark.sql("SELECT 'C' campaign_id, 'G' ad_group_id, k keyword, CAST(c AS DECIMAL(18,2)) cost, n clicks "
                      "FROM VALUES ('beans', 2, 5L), ('beans', 3, 1L), ('idle', 0, 0L) AS t(k, c, n)")
    found = {r.keyword: tuple(r)[3:] for r in keyword_store_roas(orders, clicks, spent).collect()}
    assert found == {"beans": (Decimal("5.00"), 6, 2, Decimal("10.00"), 2.0), "idle": (Decimal("0.00"), 0, 0, Decimal("0.00"), None),
                     None: (Decimal("0.00"), 0, 1, Decimal("4.00"), None)}


def _segment(id, report, segment, fetched, campaign="C", group="G", clicks="10", day_="2025-01-02"):
    by_term = report == "search_term"
    return {"id": id, "report": report, "segments": {"date": day_}, "campaign": {"id": campaign, "name": " Brand "},
            "ad_group": {"id": group, "name": " One "} if by_term else None,
            "metrics": {"impressions": "100", "clicks": clicks, "ctr": None, "cost_micros": "5000000", "average_cpc": None,
                        "conversions": 2.0, "conversions_value": 10.0},
            "conversion_action": None if by_term else {"name": segment},
            "search_term_view": {"search_term": segment} if by_term else None, "fetched_at": ts(fetched)}


def test_ad_segments(spark):
    early, late = "2025-01-03T00:00:00", "2025-01-04T00:00:00"
    rows = [_segment(1, "search_term", "Kenya ", early, clicks="1"), _segment(3, "search_term", "Kenya ", late, clicks="3"),
            _segment(2, "search_term", "Kenya ", late, clicks="2"), _segment(4, "search_term", "kenya ", early),
            _segment(5, "search_term", " ", early), _segment(6, "search_term", "x", early, group=None),
            _segment(7, "conversion_action", "Purchase", early, group=None), _segment(8, "conversion_action", "Call", early),
            _segment(9, "conversion_action", "Call", early, campaign=""), _segment(10, "search_term", "x", early, day_="2025-02-30"),
            _segment(11, "search_term", "x", early, clicks="n/a"), _segment(12, "search_term", None, early)]
    found = {(r.report, r.segment): r for r in ads_segments(frame(spark, "ad_segment_rows", rows)).collect()}
    assert {k: r.clicks for k, r in found.items()} == {
        ("search_term", "Kenya "): 3, ("search_term", "kenya "): 10, ("conversion_action", "Purchase"): 10,
        ("conversion_action", "Call"): 10}
    call, term = found["conversion_action", "Call"], found["search_term", "kenya "]
    assert call.ad_group_id is None and call.ad_group_name is None and term.ad_group_name == "One"
    assert term.campaign_name == "Brand" and term.cpc == 0.5 and term.roas == 2.0 and term.ctr == pytest.approx(0.1)


def test_the_newest_snapshot_names_its_time(spark, scratch):
    folder = str(scratch / "order-snapshots")
    row = lambda id, title: spark.createDataFrame(
        [(id, 1, ts("2025-01-01T00:00:00"), Decimal("1.00"), "JPY", "paid", None, 5, title, 1, None, 1)], ORDER_SNAPSHOT)
    for id, stamp in ((2, "20250228_235959"), (1, "20250131_235959")):
        write_csv_snapshot(row(id, ' "a"\n, b '), folder, "order_lines", stamp)
    found = jobs.latest_order_snapshot(spark, folder).collect()
    assert [(r.id, r.product_title, r.price, r.created_at.month) for r in found] == [(2, ' "a"\n, b ', None, 1)]
    micros = jobs.latest_order_snapshot(spark, folder).select(F.unix_seconds("snapshot_ts")).first()[0]
    assert micros == ts("2025-02-28T14:59:59").timestamp()
