"""Monthly result, anomalies, forecast, search terms, new customers, value scores and CSV ad reports on made-up rows."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuppa.operators.ads import search_term_actions
from cuppa.operators.anomalies import kpi_anomalies
from cuppa.operators.customers import customer_value_scores, with_fifths
from cuppa.operators.forecast import sales_forecast
from cuppa.operators.monthly import campaign_new_customers, monthly_result
from cuppa.plans import loads
from cuppa.sources.ad_files import ad_csv_rows
from tests.rows import ts


def day(n, month=1):
    return date(2025, month, n)


def test_monthly_result(spark):
    net = spark.createDataFrame([(day(1), Decimal("100.50")), (day(31), Decimal("-0.50"))], "date date, net_revenue decimal(18,2)")
    paid = spark.createDataFrame(
        [("COMPLETED", day(5), 1000, 200, 30), ("COMPLETED", day(5, 2), None, None, None), ("COMPLETED", None, 9, 9, 9),
         ("FAILED", day(5, 3), 500, None, 5)],
        "status string, business_date date, amount_money_amount long, refunded_money_amount long, processing_fee_amount long")
    ads = spark.createDataFrame([(day(9), Decimal("1000.00"))], "date date, cost decimal(18,2)")
    found = {r.month: tuple(map(float, r[1:])) for r in monthly_result(net, paid, ads).collect()}
    assert found == {day(1): (100.0, 800.0, 30.0, 1000.0, -130.0), day(1, 2): (0, 0, 0, 0, 0)}
    assert monthly_result(net.limit(0), paid.limit(0), ads.limit(0)).count() == 0


def test_an_anomaly_is_measured_against_the_same_weekday(spark):
    # Mondays: 10, 20, ... 80, then 200. Expected is 45, the usual distance from it 20; other days are 0.
    values = [(day(6) + timedelta(weeks=n), Decimal(10 * (n + 1))) for n in range(8)] + [(day(6) + timedelta(weeks=8), Decimal(200))]
    series = {"sales": spark.createDataFrame(values + [(None, Decimal(1))], "date date, value decimal(18,2)")}
    (row,) = kpi_anomalies(series, k=7.7).collect()
    assert tuple(row) == ("sales", day(3, 3), Decimal("200.00"), Decimal("45.0000"), Decimal("20.0000"), "high")
    assert kpi_anomalies(series, k=7.75).count() == 0  # 155 is not more than 7.75 times 20


def test_sales_forecast(spark):
    past = [(1, day(1) + timedelta(days=n), 2) for n in range(28)] + [(2, day(3), 28), (3, day(20), -5), (None, day(3), 7)]
    later = [(1, day(29), 9), (4, day(30), 1), (1, day(30), None)]
    as_of, last = F.lit(day(28)), F.lit(day(30))
    forecast = lambda rows, until=last: {(r.product_id, r.date): (r.forecast, r.actual) for r in sales_forecast(
        spark.createDataFrame(rows, "product_id long, business_date date, quantity long"), as_of, until, horizon=7).collect()}
    found = forecast(past + later)
    assert {p for p, _ in found} == {1, 2, 3} and len(found) == 21
    assert found[1, day(29)][1] == 9 and found[1, day(30)][1] == 0 and found[1, day(31)][1] is None
    assert all(f >= 0 for f, _ in found.values())
    assert sum(f for (p, _), (f, _) in found.items() if p == 1) == pytest.approx(14, rel=0.1)
    assert {k: v[0] for k, v in forecast(past).items()} == {k: v[0] for k, v in found.items()}  # later orders teach nothing
    assert forecast(later) == {}


def test_search_term_actions(spark):
    rows = [("search_term", "C", "G", " Kenya  Beans ", 2, "3000", "0"), ("search_term", "C", "G", "kenya　beans", 1, "3000", "0"),
            ("search_term", "C", "G", "mocha", 1, "5000", "1"), ("search_term", "C", "G", "latte", 1, "5000", "1"),
            ("search_term", "C", "H", "latte", 1, "5000.01", "1"), ("search_term", "C", "G", "tea", 1, "5000", "0"),
            ("conversion_action", "C", "G", "call", 1, "9000", "0")]
    segments = spark.createDataFrame(rows, "report string, campaign_id string, ad_group_id string, segment string, clicks long, "
                                     "c string, n string").selectExpr(
        "*", "CAST(c AS DECIMAL(18,2)) cost", "CAST(n AS DECIMAL(18,4)) conversions", "CAST(0 AS DECIMAL(18,2)) conversion_value")
    keywords = spark.createDataFrame([("C", "G", "LATTE"), ("C", "G", "latte ")], "campaign_id string, ad_group_id string, keyword string")
    found = {(r.ad_group_id, r.term): (r.clicks, r.is_keyword, r.action) for r in search_term_actions(segments, keywords).collect()}
    assert found == {("G", "kenya beans"): (3, False, "exclude"), ("G", "mocha"): (1, False, "add"), ("G", "latte"): (1, True, "keep"),
                     ("H", "latte"): (1, False, "keep"), ("G", "tea"): (1, False, "keep")}


def test_campaign_new_customers(spark):
    orders = [(1, 7, day(2)), (2, 7, day(2)), (3, 8, day(3, 2)), (4, None, day(3))]
    known = spark.createDataFrame([(i, c, d, ts(f"{d}T00:00:00")) for i, c, d in orders],
                                  "id long, customer_id long, business_date date, created_at timestamp")
    credited = spark.createDataFrame([(i, d, Decimal(i), None if i == 3 else "Brand") for i, _, d in orders],
                                     "id long, date date, total_price decimal(18,2), campaign_name string")
    ads = spark.createDataFrame([(day(5), "Brand", Decimal(40)), (day(5, 3), "Idle", Decimal(5))],
                                "date date, campaign_name string, cost decimal(18,2)")
    found = {(r.month, r.campaign_name): tuple(None if v is None else float(v) for v in r[2:])
             for r in campaign_new_customers(credited, known, ads).collect()}
    assert found == {(day(1), "Brand"): (1, 1, 1, 2, 40, 40), (day(1, 2), None): (1, 3, 0, 0, 0, 0), (day(1, 3), "Idle"): (0, 0, 0, 0, 5, None)}


def test_value_scores(spark):
    row = lambda i, c, mail, d, price, status="paid": (i, c, mail, ts(f"{d}T00:00:00"), d, Decimal(price), status)
    orders = spark.createDataFrame(
        [row(1, 7, "A@x.example", day(1), 10), row(2, 7, " B@x.example　", day(2), 10), row(3, 7, "  ", day(3), 10, "voided"),
         row(4, 8, None, day(3), 50), row(5, None, "c@x.example", day(3), 50)],
        "id long, customer_id long, email string, created_at timestamp, business_date date, total_price decimal(18,2), financial_status string")
    refunds = spark.createDataFrame([(1, Decimal(4)), (1, Decimal(1)), (3, Decimal(9))], "order_id long, refunded decimal(18,2)")
    found = {r.customer_id: tuple(r)[1:] for r in customer_value_scores(orders, refunds).collect()}
    assert found == {7: ("b@x.example", day(3), 3, Decimal("15.00"), 1, 3, 1), 8: (None, day(3), 1, Decimal("50.00"), 1, 1, 3)}


def test_fifths_equal_a_plain_count(spark):
    figures = [0, 0, -1, -99, -100, -12345, 5, 9, 10, 99, 100, 101, 999, 1000, 1001, 10010, 10011, 10**12, 10**12, 7, 7, 7]
    rows = spark.createDataFrame(list(enumerate(figures)), "id int, figure long")
    found = {r.id: r.score for r in with_fifths(rows, {"score": F.col("figure")}).collect()}
    assert found == {i: 1 + 5 * sum(o < f for o in figures) // len(figures) for i, f in enumerate(figures)}


def test_csv_ad_reports(spark, scratch):
    folder = scratch / "ad-csv" / "ACCOUNT 1+2"
    folder.mkdir(parents=True)
    lines = ['clicks,date,"campaign_id",campaign_name,currency,ctr', '5,2025-01-02,C1,"a ""b"", c",JPY,0.5', "",
             '"6",2025-01-03,C1, as given ,JPY,""', '7,2025-01-02,C1,"open,JPY,0.5', "8,2025-01-02,C1,short,JPY",
             "9,2025-02-30,C1,x,JPY,1", "1,2025-01-02, ,x,JPY,1", "1.0,2025-01-02,C1,x,JPY,1", '"1,000",2025-01-02,C1,x,JPY,1',
             "1,2025-01-02,C1," + "," * 50_000, '2,2025-01-02,C1,"' + '""' * 50_000 + '",JPY,1']
    (folder / "campaign.csv").write_bytes(b"\xef\xbb\xbf" + "\r\n".join(lines).encode())
    (folder / "notes.txt").write_text("not a report")
    stored = loads.load_ads_csv(spark, str(scratch / "ad-csv"), str(scratch / "ad-csv-out")).collect()
    assert {r.path for r in stored} == {"ACCOUNT 1+2/campaign.csv"}
    found = {r.line_number: r for r in stored}
    assert {n: r.clicks for n, r in found.items() if r.bad_line is None} == {2: 5, 4: 6, 12: 2}
    assert {n: r.bad_line for n, r in found.items() if r.bad_line} == {n: lines[n - 1] for n in range(5, 12)}
    assert found[2].campaign_name == 'a "b", c' and found[4].campaign_name == " as given " and found[12].campaign_name == '"' * 50_000
    assert found[2].ctr == 0.5 and found[4].ctr is None and found[2].keyword is None and found[5].campaign_id is None
    assert loads.load_ads_csv(spark, str(scratch / "nowhere"), str(scratch / "ad-csv-none")).count() == 0


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark, scratch):
    folder = scratch / "ad-csv-large"
    folder.mkdir()
    body = "".join(f"2025-01-02,C{n},{'x' * (n % 90)}\n" for n in range(2, 3000))
    (folder / "a.csv").write_text("date,campaign_id,campaign_name\n" + body)
    (folder / "b.csv").write_text("date,campaign_id\n2025-01-02,C2\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = ad_csv_rows(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 2999 and all(r.campaign_id == f"C{r.line_number}" for r in rows)
