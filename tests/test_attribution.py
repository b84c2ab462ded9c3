"""Order attribution by utm code (aliases, case, '+' and %-encoding) and by click id window."""

from datetime import date
from decimal import Decimal

from cuppa.operators import attribution
from tests.rows import frame, ts


def _orders(spark, rows):
    return spark.createDataFrame(rows, "id bigint, business_date date, total_price decimal(18,2), landing_site string")


def test_attribution_rules(spark):
    d = date(2025, 3, 31)
    orders = _orders(spark, [
        (1, d, Decimal("100"), "/p?utm_source=Google&utm_medium=CPC&utm_campaign=Search+%7C+Kenya+%7C+001"),
        (2, d, Decimal("200"), "/p?utm_source=google&utm_medium=cpc&utm_campaign=%20KENYA_ALIAS%20"),
        (3, d, Decimal("300"), "/p?utm_source=newsletter&utm_medium=email&utm_campaign=Search+|+Kenya+|+001&gclid=G1"),
        (4, d, Decimal("400"), "/p?gclid=G2"),          # click 31 days earlier: outside the window
        (5, d, Decimal("500"), None),
        (6, d, Decimal("600"), "/p?utm_source=google&utm_medium=cpc&utm_campaign=unknown&gclid=G1"),
        (7, d, Decimal("700"), "/p?gclid=G3"),          # click id not in the click table
    ])
    # made-up clicks, aliases and campaign rows for the test
    clicks = frame(spark, "ad_clicks", [
        {"gclid": "G1", "click_date": "2025-03-01", "campaign_id": "2", "ad_group_id": "a", "keyword_text": None,
         "fetched_at": ts("2025-03-02T00:00:00")},
        {"gclid": "G1", "click_date": "2025-03-01", "campaign_id": "2", "ad_group_id": "a", "keyword_text": None,
         "fetched_at": ts("2025-03-03T00:00:00")},
        {"gclid": "G2", "click_date": "2025-02-28", "campaign_id": "2", "ad_group_id": "a", "keyword_text": None,
         "fetched_at": ts("2025-03-01T00:00:00")}])
    aliases = frame(spark, "campaign_aliases", [
        {"alias": "kenya_alias", "campaign_name": "Search | Kenya | 001", "added_on": "2025-01-01"},
        {"alias": "KENYA_ALIAS ", "campaign_name": "Search | Kenya | 001", "added_on": "2025-01-02"}])
    camp = spark.createDataFrame(
        [(date(2025, 3, 1), "1", "Search | Kenya | 001"), (date(2025, 2, 1), "2", "Old Name"),
         (date(2025, 3, 2), "2", "Brand | All Products ")],
        "date date, campaign_id string, campaign_name string")
    got = {r.id: r.campaign_name for r in
           attribution.attributed_orders(orders, clicks, aliases, camp).collect()}
    assert got == {1: "Search | Kenya | 001", 2: "Search | Kenya | 001", 3: "Brand | All Products",
                   4: "(unattributed)", 5: "(unattributed)", 6: "Brand | All Products", 7: "(unattributed)"}
    daily = {(r.date, r.campaign_name): (r.store_orders, r.store_revenue)
             for r in attribution.attribute_orders(orders, clicks, aliases, camp).collect()}
    assert daily[(d, "Search | Kenya | 001")] == (2, Decimal("300.00"))
    assert sum(v[0] for v in daily.values()) == 7
    windows = {(r.window_days, r.campaign_name): tuple(r)[2:] for r in
               attribution.window_sensitivity(orders, clicks, aliases, camp, (3, 31)).collect()}
    assert windows[3, "Brand | All Products"] == (0, Decimal("0.00"), 0, Decimal("0.00"))
    assert windows[31, "Brand | All Products"] == (3, Decimal("1300.00"), 3, Decimal("1300.00"))
    assert windows[3, "(unattributed)"][0] == 5 and windows[31, "(unattributed)"][0] == 2
    lines = spark.createDataFrame([(3, "b", 2), (3, "a", 2), (6, " a ", 1), (5, "c", 9), (3, None, 5), (6, "d", 1)],
                                  "id int, product_title string, quantity int")
    best = attribution.campaign_top_products(attribution.attributed_orders(orders, clicks, aliases, camp), lines, 2)
    assert [(r.rank, r.product_title, r.quantity) for r in best.orderBy("rank").collect()] == [(1, "a", 3), (2, "b", 2)]


def test_net_revenue_counts_each_refund_once_and_voided_orders_never(spark):
    from cuppa.operators.sales import net_online_revenue
    from cuppa.sources.orders import refund_amounts
    refund = lambda i, order, at, *moves: {"id": i, "order_id": order, "fetched_at": ts(at), "transactions": [
        {"kind": k, "status": s, "amount": a, "currency": "JPY"} for k, s, a in moves]}
    # made-up refunds: a failed try, one fetched while pending, one void, one of an unknown order
    refunds = frame(spark, "shop_refunds", [
        refund(1, 1, "2025-03-02T00:00:00", ("refund", "pending", "30.00")),
        refund(1, 1, "2025-03-03T00:00:00", ("refund", "failure", "30.00"), ("refund", "success", "30.00")),
        refund(1, 1, "2025-03-03T00:00:00", ("refund", "failure", "30.00"), ("refund", "success", "30.00")),
        refund(2, 1, "2025-03-03T00:00:00", ("refund", "success", "5.00"), ("refund", "success", "bad")),
        refund(3, 2, "2025-03-03T00:00:00", ("void", "success", "200.00")), refund(4, 9, "2025-03-03T00:00:00")])
    orders = spark.createDataFrame([(1, date(2025, 3, 1), Decimal("100"), "paid"), (2, date(2025, 3, 1), Decimal("200"), "voided"),
                                    (3, date(2025, 3, 2), None, None)],
                                   "id bigint, business_date date, total_price decimal(18,2), financial_status string")
    got = {r.date.day: tuple(map(int, r[1:])) for r in net_online_revenue(orders, refund_amounts(refunds)).collect()}
    assert got == {1: (300, 200, 35, 65), 2: (0, 0, 0, 0)}


def test_rollup_keeps_spend_when_names_are_shared(spark):
    d = date(2025, 3, 1)
    camp = spark.createDataFrame(
        [(d, "1", "Shared", Decimal("100"), 10, 100, Decimal("1"), Decimal("50")),
         (d, "2", "Shared", Decimal("300"), 0, 100, Decimal("0"), Decimal("0"))],
        "date date, campaign_id string, campaign_name string, cost decimal(18,2), clicks bigint, "
        "impressions bigint, conversions decimal(18,4), conversion_value decimal(18,2)")
    web = spark.createDataFrame(
        [("p", d, "shared", "google", "cpc", 5, 1, Decimal("10")), ("p", d, "Shared", "google", "organic", 9, 9, Decimal("9"))],
        "property_id string, date date, campaign_name string, source string, medium string, sessions bigint, "
        "purchases bigint, bridge_revenue decimal(18,2)")
    store = spark.createDataFrame([(d, "Shared", 2, Decimal("600"))],
                                  "date date, campaign_name string, store_orders bigint, store_revenue decimal(18,2)")
    aliases = spark.createDataFrame([], "alias string, campaign_name string, added_on string")
    got = {r.campaign_id: r for r in attribution.campaign_rollup(camp, web, store, aliases).collect()}
    assert sum(r.cost for r in got.values()) == Decimal("400")
    assert got["1"].sessions == 5 and got["2"].sessions == 5
    assert got["1"].roas == 6.0 and got["2"].roas == 2.0 and got["2"].cpc == 0.0
    assert got["1"].store_revenue == Decimal("600.00")
