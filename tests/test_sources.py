"""Loaders: newest versions, flattening, business days, web decoding, ad validation."""

from datetime import date
from decimal import Decimal

from cuppa.sources import ads, orders, payments, web
from tests.rows import ad, frame, line, order, payment, report, ts


def test_order_lines_keep_newest_fetch_and_empty_orders(spark):
    raw = frame(spark, "shop_orders", [
        order(1, "2024-07-01T10:00:00+09:00", "3000.00", [line(quantity=1), line(quantity=2)], "2024-07-01T12:00:00"),
        # a later fetch of order 1 drops a line: all old lines must go
        order(1, "2024-07-01T10:00:00+09:00", "1000.00", [line(quantity=1)], "2024-07-03T12:00:00", status="partially_refunded"),
        order(1, "2024-07-01T10:00:00+09:00", "1000.00", [line(quantity=1)], "2024-07-03T12:00:00", status="partially_refunded"),
        order(2, "2024-07-02T00:04:14+09:00", "500.00", [], "2024-07-02T12:00:00"),
        order(3, "2024-07-01T15:30:00Z", "bad", None, "2024-07-02T12:00:00"),
    ])
    rows = {(r.id, r.line_number): r for r in orders.order_lines(raw).collect()}
    assert set(rows) == {(1, 1), (2, None), (3, None)}
    assert rows[(1, 1)].total_price == Decimal("1000.00")
    assert rows[(1, 1)].financial_status == "partially_refunded"
    assert rows[(2, None)].business_date == date(2024, 7, 2)
    assert rows[(3, None)].business_date == date(2024, 7, 2)  # 15:30 UTC is 00:30 next day in Tokyo
    assert rows[(3, None)].total_price is None


def test_current_order_totals_count_each_order_once(spark):
    raw = frame(spark, "shop_orders", [
        order(1, "2024-07-01T10:00:00+09:00", "3000.00", [line(), line(), line()], "2024-07-01T12:00:00")])
    tot = orders.current_order_totals(raw).collect()
    assert len(tot) == 1 and tot[0].total_price == Decimal("3000.00")


def test_payments_flatten_and_newest(spark):
    raw = frame(spark, "pos_payments", [
        payment("a", "2024-07-01T14:59:59.000Z", 1000, "2024-07-01T20:00:00"),
        payment("a", "2024-07-01T14:59:59.000Z", 1000, "2024-07-05T20:00:00", refunded=1000, status="COMPLETED"),
        payment("b", "2024-07-01T15:00:00.000Z", 500, "2024-07-02T20:00:00", method="CASH", brand=None),
    ])
    rows = {r.id: r for r in payments.payments(raw).collect()}
    assert len(rows) == 2 and len(next(iter(rows.values()))) == 32
    assert rows["a"].refunded_money_amount == 1000 and rows["a"].business_date == date(2024, 7, 1)
    assert rows["b"].business_date == date(2024, 7, 2)
    assert rows["b"].card_brand is None and rows["b"].payment_method == "CASH"


def test_web_source_decodes_by_header_name_and_latest_fetch(spark):
    raw = frame(spark, "web_reports", [
        report(1, "source", "2024-07-01", "2024-07-02", "2024-07-02T19:00:00", ["date", "sessionSource"],
               ["sessions", "totalRevenue"], [(["20240701", "google"], ["3", "100"])]),
        # re-fetch of the same range, headers in another order: replaces the first fetch
        report(2, "source", "2024-07-01", "2024-07-02", "2024-07-04T19:00:00", ["sessionSource", "date"],
               ["totalRevenue", "sessions"], [(["google", "20240701"], ["150.5", "5"]),
                                              (["Google", "2024-07-02"], ["", "2"]),
                                              (["(direct)", "bad-date"], ["x", "1"])]),
        report(2, "source", "2024-07-01", "2024-07-02", "2024-07-04T19:00:00", ["sessionSource", "date"],
               ["totalRevenue", "sessions"], [(["google", "20240701"], ["150.5", "5"]),
                                              (["Google", "2024-07-02"], ["", "2"]),
                                              (["(direct)", "bad-date"], ["x", "1"])]),
    ])
    got = {(r.date, r.source): (r.sessions, r.total_revenue) for r in web.web_source(raw).collect()}
    assert got == {(date(2024, 7, 1), "google"): (5, Decimal("150.50")),
                   (date(2024, 7, 2), "Google"): (2, Decimal("0.00")),
                   (date(2024, 7, 1), "(direct)"): (1, Decimal("0.00"))}


def test_web_page_percent_bounce_and_weighted_merge(spark):
    raw = frame(spark, "web_reports", [
        report(1, "page", "2024-07-01", "2024-07-01", "2024-07-02T19:00:00", ["date", "pagePath"],
               ["sessions", "averageSessionDuration", "bounceRate"],
               [(["20240701", "/a"], ["1", "10", "0.5"]), (["20240701", "/a"], ["3", "30", "0.1"]),
                (["20240701", ""], ["0", "", "0.2"])]),
    ])
    got = {r.page_path: r for r in web.web_page(raw).collect()}
    assert got["/a"].sessions == 4
    assert abs(got["/a"].average_session_duration - 25.0) < 1e-9
    assert abs(got["/a"].bounce_rate - 20.0) < 1e-9
    assert got["/"].average_session_duration is None and abs(got["/"].bounce_rate - 20.0) < 1e-9


def test_ads_worked_example_and_validation(spark):
    rows = [
        # cost 50,000; 1,000 clicks; 10,000 impressions; 25 conversions; value 200,000
        ad("campaign", "2025-01-01", "1", "2025-01-02T00:00:00", impressions="10000", clicks="1000",
           cost_micros="50000000000", conversions=25.0, value=200000.0),
        ad("campaign", "2025-01-01", "1", "2025-01-01T00:00:00", clicks="1"),  # older fetch, replaced
        ad("campaign", "2025-01-02", "1", "2025-01-02T00:00:00", cost_micros="-5", clicks=None),
        ad("campaign", "2025-02-30", "1", "2025-01-02T00:00:00"),
        ad("campaign", "2025-01-03", " ", "2025-01-02T00:00:00"),
        ad("campaign", "2025-01-04", "1", "2025-01-02T00:00:00", cost_micros="n/a"),
        ad("campaign", "2025-01-05", "1", "2025-01-02T00:00:00", cost_micros=""),
    ]
    raw = frame(spark, "ad_report_rows", rows)
    table = {r.date: r for r in ads.ads_campaign(raw).collect()}
    ex = table[date(2025, 1, 1)]
    assert (ex.cost, ex.cpc, ex.cpa, ex.roas, ex.ctr) == (Decimal("50000.00"), 50.0, 2000.0, 4.0, 0.1)
    assert ex.campaign_name == "Search | Kenya | 001"
    clipped = table[date(2025, 1, 2)]
    assert (clipped.cost_micros, clipped.clicks, clipped.cpc, clipped.roas) == (0, 0, 0.0, 0.0)
    rejects = {r.date_text: r.reason for r in ads.ads_rejects(raw).collect()}
    assert rejects == {"2025-02-30": "bad_date", "2025-01-03": "missing_key", "2025-01-04": "bad_measure",
                       "2025-01-05": "bad_measure"}
    valid = ads.valid_rows(raw, "campaign").count()
    assert valid + len(rejects) == raw.count()


def test_ads_keyword_latest_restatement(spark):
    raw = frame(spark, "ad_report_rows", [
        ad("keyword", "2025-03-01", "1", "2025-03-05T00:00:00", conversions=2.0),
        ad("keyword", "2025-03-01", "1", "2025-03-02T00:00:00", conversions=1.0),
        ad("keyword", "2025-03-01", "1", "2025-03-02T00:00:00", keyword=" "),
    ])
    got = ads.ads_keyword(raw).collect()
    assert len(got) == 1 and got[0].conversions == Decimal("2.0000") and got[0].ad_group_name == "Group 1"
    assert ads.ads_rejects(raw).select("reason").first().reason == "missing_key"


def test_report_date_formats(spark):
    from cuppa.functions.exprs import report_date
    df = spark.createDataFrame([("20240229", "2024-01-01"), ("2024-02-29", "2024-01-01"), ("20250229", "2024-01-01"),
                                (None, "2024-01-05")], "v string, s string")
    got = [r.d for r in df.select(report_date("v", "s").alias("d")).collect()]
    assert got == [date(2024, 2, 29), date(2024, 2, 29), date(2024, 1, 1), date(2024, 1, 5)]


def test_product_changes_between_fetches(spark):
    from cuppa.sources.products import product_changes, product_snapshot_history

    def product(fetched, price, stock, status="active"):
        # made-up catalogue rows for the test
        return {"id": 7, "title": "ケニア", "body_html": None, "vendor": "v", "product_type": "beans", "tags": "",
                "status": status, "created_at": "2024-01-01T00:00:00+09:00", "updated_at": "2024-01-01T00:00:00+09:00",
                "published_at": None, "template_suffix": None, "admin_graphql_api_id": "gid://7",
                "variants": [{"id": 1, "title": "200g", "price": price, "sku": None, "barcode": None, "weight": 0.2,
                              "weight_unit": "kg", "inventory_quantity": stock, "inventory_policy": "deny",
                              "fulfillment_service": "manual"}],
                "fetched_at": ts(fetched)}

    raw = frame(spark, "shop_products", [product("2024-07-01T00:00:00", "1000.00", 5),
                                         product("2024-07-08T00:00:00", "1200.00", -2, "archived")])
    got = sorted(product_changes(product_snapshot_history(raw)).collect(), key=lambda r: r.fetched_at)
    assert got[0].previous_fetched_at is None and got[0].min_price_change is None
    assert got[1].min_price_change == Decimal("200.00") and got[1].inventory_change == -7
    assert got[1].previous_status == "active"


def test_json_landing_reads_like_parquet(spark, scratch, data_dir):
    from cuppa.plans.catalog import Catalog
    base = str(data_dir / "sf0.001")
    landing = scratch / "json_landing"
    for feed in ["shop_orders", "ad_report_rows", "pos_payments"]:
        spark.read.parquet(f"{base}/{feed}.parquet").write.mode("overwrite").json(str(landing / f"{feed}.json"))
    from_json, from_parquet = Catalog(spark, str(landing), fmt="json"), Catalog(spark, base)
    for name in ["order_lines", "ads_keyword", "payments"]:
        a, b = getattr(from_json, name), getattr(from_parquet, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_missing_feed_reads_as_empty_table(spark, scratch, data_dir):
    import shutil
    from cuppa.plans import jobs, loads
    landing = scratch / "partial_landing"
    landing.mkdir(exist_ok=True)
    for feed in ["shop_orders", "ad_report_rows", "campaign_aliases"]:
        shutil.copy(data_dir / "sf0.001" / f"{feed}.parquet", landing / f"{feed}.parquet")
    # no clicks, payments or web reports landed yet
    assert jobs.daily_payments(spark, str(landing)).count() == 0
    kpi = jobs.kpi_summary(spark, str(landing)).first()
    assert kpi.instore_revenue == 0 and kpi.sessions == 0 and kpi.order_count > 0
    assert loads.attribute_orders(spark, str(landing), out_dir=str(scratch / "partial_sales")).count() > 0
