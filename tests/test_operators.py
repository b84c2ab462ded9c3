"""Operators on small hand-built typed tables: thresholds, boundaries, empty input."""

from datetime import date
from decimal import Decimal

import pytest

from cuppa.operators import ads as ads_ops
from cuppa.operators import content, recommend, sales, traffic


def _src(spark, rows):
    return spark.createDataFrame(rows, "source string, sessions bigint, revenue decimal(18,2), rps double")


def test_source_revenue_tie_and_rounding(spark):
    # google: 100 sessions, 1000.50; direct: 150 sessions, 1500.75 -> both 10.005 per session, a tie;
    # 1000.5 / 100 is just above 10.005 as a double, so half-to-even rounding gives 10.01
    ws = spark.createDataFrame([("p", date(2024, 7, 1), "google", 100, Decimal("1000.50")),
                                ("p", date(2024, 7, 1), "direct", 150, Decimal("1500.75")),
                                ("p", date(2024, 7, 1), "none", 0, Decimal("0.00"))],
                               "property_id string, date date, source string, sessions bigint, total_revenue decimal(18,2)")
    got = {r.source: r.rps for r in traffic.source_revenue(ws).collect()}
    assert got == {"google": 10.01, "direct": 10.01, "none": None}


def test_efficiency_and_funnel_boundaries(spark):
    rows = [("a", 2, Decimal("2000"), 1000.0), ("b", 2, Decimal("1000"), 500.0), ("c", 2, Decimal("998"), 499.0),
            ("d", 3, Decimal("0"), 0.0), ("e", 2, Decimal("6000"), 3000.0), ("f", 0, Decimal("0"), None),
            ("g", 1, Decimal("1001"), 1001.0)]
    sr = _src(spark, rows)
    eff = {r.source: (r.tier, r.action) for r in traffic.source_efficiency(sr).collect()}
    assert eff == {"a": ("normal", None), "b": ("normal", None), "c": ("low", "fix_landing_page"),
                   "d": ("low", "fix_landing_page"), "e": ("high", "raise_budget"), "f": ("normal", None),
                   "g": ("high", "raise_budget")}
    fun = {r.source: (r.stage, r.efficiency_score) for r in traffic.conversion_funnel(sr).collect()}
    assert fun["a"] == ("consideration", 1000.0)
    assert fun["d"] == ("awareness", 0.0)
    assert fun["e"] == ("purchase", 3000.0)
    assert fun["f"] == (None, 0.0)
    assert fun["g"] == (None, 1001.0)


def test_correlation_labels(spark):
    def corr(rows):
        df = spark.createDataFrame(rows, "date date, revenue decimal(18,2), orders bigint, sessions bigint, "
                                         "web_revenue decimal(18,2)")
        return traffic.sales_traffic_correlation(df).first()

    d = date(2024, 7, 1)
    assert corr([]).label == "undefined" and corr([]).days == 0
    assert corr([(d, Decimal(1), 1, 5, Decimal(0))]).correlation is None
    const = corr([(d, Decimal(1), 1, 5, Decimal(0)), (date(2024, 7, 2), Decimal(2), 1, 5, Decimal(0))])
    assert const.correlation is None and const.label == "undefined"
    up = corr([(d, Decimal(1), 1, 1, Decimal(0)), (date(2024, 7, 2), Decimal(2), 1, 2, Decimal(0)),
               (date(2024, 7, 3), Decimal(3), 1, 3, Decimal(0))])
    assert up.label == "strong" and abs(up.correlation - 1.0) < 1e-12


def test_strategy_triggers_rules_and_empty_input(spark):
    sr = _src(spark, [("google", 10, Decimal(0), 0.0), ("(direct)", 11, Decimal(0), 0.0),
                      ("bing", 4, Decimal(0), 0.0)])
    got = {r.rule: (r.matched_sessions, r.fired) for r in recommend.strategy_triggers(sr).collect()}
    assert got == {"expand_search_ads": (10, True), "retention": (11, True), "social": (None, True),
                   "seo": (14, True), "email": (None, True)}
    empty = recommend.strategy_triggers(_src(spark, [])).collect()
    assert len(empty) == 5 and not any(r.fired for r in empty)


def test_source_family_overlap(spark):
    sr = _src(spark, [("(direct)", 1, Decimal(5), 5.0), ("l.instagram.com", 2, Decimal(1), 0.5),
                      ("Google", 3, Decimal(2), 0.67), ("other", 9, Decimal(9), 1.0)])
    got = {r.family: (r.sessions, r.sources) for r in traffic.source_family_revenue(sr).collect()}
    assert got == {"direct": (1, 1), "instagram": (2, 1), "google": (3, 1)}


def test_category_first_keyword_in_list_order_and_nfc(spark):
    import unicodedata
    nfd = unicodedata.normalize("NFD", "グアテマラ ブレンド")
    lines = spark.createDataFrame(
        [("ケニア と ニカラグア", 1, Decimal("100")), (nfd, 2, Decimal("10")), (None, 1, Decimal("5")),
         ("ハウスブレンド", 1, Decimal("0"))],
        "product_title string, quantity bigint, price decimal(18,2)")
    got = {r.category: (r.revenue, r.share_pct) for r in sales.category_sales(lines).collect()}
    assert got["ニカラグア"][0] == Decimal("100.00")
    assert got["グアテマラ"][0] == Decimal("20.00")
    assert got["その他"][0] == Decimal("5.00")
    assert abs(sum(v[1] for v in got.values()) - 100.0) < 1e-9


def test_product_sales_groups_normalised_titles(spark):
    import unicodedata
    lines = spark.createDataFrame(
        [(unicodedata.normalize("NFD", "ブラジル 200g "), 1, Decimal("1.50"), 1),
         ("ブラジル 200g", 1, Decimal("1.50"), None)],
        "product_title string, quantity bigint, price decimal(18,2), product_id bigint")
    got = sales.product_sales(lines).collect()
    assert len(got) == 1 and got[0].revenue == Decimal("3") and got[0].lines_with_product == 1


def test_yoy_prior_period_on_leap_day(spark):
    orders = spark.createDataFrame([(1, date(2024, 2, 29), Decimal("10")), (2, date(2023, 2, 28), Decimal("4"))],
                                   "id bigint, business_date date, total_price decimal(18,2)")
    pays = spark.createDataFrame([], "business_date date, amount_money_amount bigint")
    web = spark.createDataFrame([], "date date, sessions bigint")
    got = {r.kpi: r for r in sales.yoy_comparison(orders, pays, web, "2024-02-29", "2024-02-29").collect()}
    assert got["online_revenue"].prior == Decimal("4.00") and got["online_revenue"].direction == "up"
    assert got["online_revenue"].pct_change == pytest.approx(150.0)
    assert got["sessions"].pct_change is None and got["sessions"].direction == "flat"


def test_kpi_summary_empty_inputs(spark):
    orders = spark.createDataFrame([], "id bigint, business_date date, total_price decimal(18,2)")
    pays = spark.createDataFrame([], "business_date date, amount_money_amount bigint")
    web = spark.createDataFrame([], "date date, sessions bigint")
    r = sales.kpi_summary(orders, pays, web).collect()
    assert len(r) == 1 and r[0].online_revenue == 0 and r[0].revenue_per_session == 0.0 and r[0].order_count == 0


def test_blended_roas_worked_example(spark):
    rollup = spark.createDataFrame([(date(2025, 1, 1), Decimal("30000"), Decimal("100000"))],
                                   "date date, cost decimal(18,2), store_revenue decimal(18,2)")
    assert ads_ops.blended_roas(rollup).first().blended_roas == 3.33
    empty = ads_ops.blended_roas(rollup.filter("false")).collect()
    assert len(empty) == 1 and empty[0].blended_roas == 0.0


def test_campaign_targets_cvr_and_alerts(spark):
    summary = spark.createDataFrame(
        [("A", Decimal("50000"), 1000, 10000, Decimal("25"), Decimal("200000"), 50.0, 0.1, 4.0),
         ("B", Decimal("0"), 0, 0, Decimal("0"), Decimal("0"), None, None, None)],
        "campaign_name string, cost decimal(18,2), clicks bigint, impressions bigint, conversions decimal(18,4), "
        "conversion_value decimal(18,2), cpc double, ctr double, roas double")
    cvr = {r.campaign_name: r.cvr for r in ads_ops.ads_cvr(summary).collect()}
    assert cvr == {"A": 0.025, "B": None}
    chk = {r.campaign_name: r for r in ads_ops.ads_target_check(summary).collect()}
    assert chk["A"].cpa == 2000.0 and chk["A"].roas_ok and chk["A"].cpc_ok and chk["A"].ctr_ok and chk["A"].cpa_ok
    assert chk["A"].all_ok and not chk["B"].all_ok and not chk["B"].roas_ok
    camp = spark.createDataFrame(
        [(date(2025, 1, 1), "1", "A", Decimal("20000"), 1.0, 1500.0, 0.0, 0.001, 100, 10, Decimal("0"))],
        "date date, campaign_id string, campaign_name string, cost decimal(18,2), roas double, cpc double, "
        "cpa double, ctr double, impressions bigint, clicks bigint, conversions decimal(18,4)")
    alerts = sorted(r.alert for r in ads_ops.ads_alerts(camp).collect())
    assert alerts == ["high_cost", "low_engagement", "low_performance"]


def test_content_recommendations_overlap_below_six_pages(spark):
    pages = spark.createDataFrame(
        [("product", i, f"/products/{i}", 100.0 - 20 * i) for i in range(1, 5)],
        "section string, rank int, page_path string, score double")
    terms = spark.createDataFrame([(1, "kenya", 5.0)], "rank int, search_term string, rps double")
    got = recommend.content_recommendations(pages, terms).collect()
    kinds = sorted((r.kind, r.rank, r.priority) for r in got)
    assert kinds == [("needs_work", 2, "medium"), ("needs_work", 3, "high"), ("needs_work", 4, "high"),
                     ("search_opportunity", 1, None), ("strong", 1, None), ("strong", 2, "medium"),
                     ("strong", 3, "high")]


def test_product_actions_per_rank(spark):
    top = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "D")], "rank int, product_title string")
    got = recommend.product_actions(top).collect()
    per_rank = {}
    for r in got:
        per_rank.setdefault(r.rank, []).append((r.action, r.detail))
    assert len(per_rank[1]) == 8 and ("budget_increase", "20%") in per_rank[1]
    assert len(per_rank[2]) == 8 and ("add_keywords", None) in per_rank[2]
    assert len(per_rank[3]) == 7 and all(d is None for _, d in per_rank[3])
    assert len(per_rank[4]) == 6 and ("long_tail_keyword", "D おすすめ") in per_rank[4]


def test_page_sections_and_top_k(spark):
    wp = spark.createDataFrame(
        [("p", date(2024, 7, 1), f"/Products/{i}", i, 10.0, None) for i in range(15)]
        + [("p", date(2024, 7, 1), "/blog/product-news", 5, None, 50.0)],
        "property_id string, date date, page_path string, sessions bigint, average_session_duration double, "
        "bounce_rate double")
    got = content.page_performance(wp).collect()
    sections = [r.section for r in got]
    assert sections.count("product") == 10 and sections.count("blog") == 1
    blog = [r for r in got if r.section == "blog"][0]
    assert blog.score == pytest.approx(0.4 * 5 + 0.2 * 50)


def test_display_labels(spark):
    from cuppa.functions.labels import dollar, signed, yen, yoy_labels
    df = spark.createDataFrame([(1234567.8, -3.456, None)], "a double, b double, c double")
    r = df.select(yen("a").alias("y"), dollar("a").alias("d"), signed("b", 2).alias("s"),
                  signed("c").alias("n")).first()
    assert (r.y, r.d, r.s, r.n) == ("¥1,234,568", "$1,234,567.80", "-3.46", None)
    yoy = spark.createDataFrame([("online_revenue", Decimal("1200"), Decimal("1000"), Decimal("200"), 20.0, "up"),
                                 ("sessions", Decimal("5"), Decimal("0"), Decimal("5"), None, "up")],
                                "kpi string, current decimal(18,2), prior decimal(18,2), delta decimal(18,2), "
                                "pct_change double, direction string")
    got = {r.kpi: (r.current_label, r.delta_label, r.pct_label) for r in yoy_labels(yoy).collect()}
    assert got == {"online_revenue": ("¥1,200", "+¥200", "+20.0%"), "sessions": ("5", "+5", "N/A")}
