"""Writers and streaming jobs: CSV round trip, upserts, arrival order, resume."""

import os
import shutil
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from cuppa.sources import sinks
from cuppa.streaming import jobs as streams
from tests.rows import ad, frame, line, order, payment, report


def test_csv_snapshot_round_trip_with_bom(spark, scratch):
    # made-up rows with a comma, a quote, a newline and Japanese text
    df = spark.createDataFrame(
        [(1, 'a, "quoted"\nline', Decimal("1.50"), None), (2, "ケニア", None, 3), (3, " outer blanks ", None, 1),
         (4, "", None, 1), (5, None, None, 1)],
        "id bigint, title string, price decimal(18,2), n bigint")
    out = str(scratch / "csv")
    path = sinks.write_csv_snapshot(df, out, "order_lines", stamp="20250101_000000")
    assert os.path.basename(path) == "order_lines_20250101_000000.csv"
    with open(path, "rb") as f:
        assert f.read(3) == b"\xef\xbb\xbf"
    back = sinks.read_csv_snapshot(spark, path, df.schema)
    assert back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect())
    assert not [p for p in os.listdir(out) if p.startswith("_work")]


def test_upsert_partitions_is_idempotent_and_local_to_touched_days(spark, scratch):
    path = str(scratch / "upsert")
    schema = "id bigint, day date, v bigint, fetched_at bigint"
    reduce = sinks.latest_rows(["id"], "fetched_at", ["id"])
    first = spark.createDataFrame([(1, date(2025, 1, 1), 10, 1), (2, date(2025, 1, 2), 20, 1)], schema)
    sinks.upsert_partitions(spark, path, first, "day", reduce)
    update = spark.createDataFrame([(1, date(2025, 1, 1), 11, 2), (1, date(2025, 1, 1), 9, 0)], schema)
    sinks.upsert_partitions(spark, path, update, "day", reduce)
    sinks.upsert_partitions(spark, path, update, "day", reduce)
    got = sorted((r.id, r.v) for r in spark.read.schema(schema).parquet(path).collect())
    assert got == [(1, 11), (2, 20)]


def _split_feed(spark, scratch, name, parts):
    """Land ``parts`` (lists of rows) as separate files of one feed folder, in order."""
    folder = scratch / f"feed_{name}_{len(os.listdir(scratch))}"
    target = folder / f"{name}.parquet"
    for i, rows in enumerate(parts):
        tmp = folder / f"_part{i}"
        frame(spark, name, rows).coalesce(1).write.parquet(str(tmp))
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                os.makedirs(target, exist_ok=True)
                shutil.copy(tmp / f, target / f"{i:03d}-{f}")
                os.utime(target / f"{i:03d}-{f}", (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


def test_order_stream_newer_fetch_wins_whatever_arrives_first(spark, scratch):
    newer = [order(1, "2024-07-01T10:00:00+09:00", "100.00", [line()], "2024-07-05T00:00:00")]
    older = [order(1, "2024-07-01T10:00:00+09:00", "300.00", [line(), line()], "2024-07-01T00:00:00"),
             order(2, "2024-08-01T10:00:00+09:00", "50.00", [], "2024-08-01T00:00:00")]
    base = _split_feed(spark, scratch, "shop_orders", [newer, older, newer])
    out = str(scratch / "orders_stream")
    got = streams.order_lines_stream(spark, base, out, max_files_per_trigger=1).collect()
    assert sorted((r.id, r.line_number, r.total_price) for r in got) == [(1, 1, Decimal("100.00")), (2, None, Decimal("50.00"))]
    again = streams.order_lines_stream(spark, base, out, max_files_per_trigger=1).collect()
    assert sorted(again) == sorted(got)


def test_payment_stream_refund_updates_its_day(spark, scratch):
    base = _split_feed(spark, scratch, "pos_payments", [
        [payment("a", "2024-07-01T01:00:00.000Z", 1000, "2024-07-01T20:00:00"),
         payment("b", "2024-07-01T02:00:00.000Z", 500, "2024-07-01T20:00:00")],
        [payment("a", "2024-07-01T01:00:00.000Z", 1000, "2024-07-09T20:00:00", refunded=1000),
         payment("b", "2024-07-01T02:00:00.000Z", 500, "2024-07-01T20:00:00")]])
    got = streams.payments_stream_daily(spark, base, str(scratch / "pay_stream"), max_files_per_trigger=1).collect()
    assert [(r.date, r.amount, r.refunded, r.payments) for r in got] == [(date(2024, 7, 1), 1500, 1000, 2)]


def test_ads_stream_restatement_and_quarantine(spark, scratch):
    late = [ad("keyword", "2025-03-01", "1", "2025-03-10T00:00:00", conversions=3.0)]
    early = [ad("keyword", "2025-03-01", "1", "2025-03-02T00:00:00", conversions=1.0),
             ad("keyword", "bad", "1", "2025-03-02T00:00:00")]
    base = _split_feed(spark, scratch, "ad_report_rows", [late, early])
    out = str(scratch / "ads_stream")
    got = streams.ads_stream_latest(spark, base, out, max_files_per_trigger=1).collect()
    assert len(got) == 1 and got[0].conversions == Decimal("3.0000")
    rejects = spark.read.parquet(out + "/rejects")
    assert rejects.count() == 1 and rejects.first().reason == "bad_date"


def test_an_empty_newer_web_fetch_clears_the_older_one_in_either_order(spark, scratch):
    def fetch(page_id, at, rows):
        return [report(page_id, "source", "2024-07-01", "2024-07-01", at, ["date", "sessionSource"],
                       ["sessions", "totalRevenue"], rows)]

    older, newer = fetch(1, "2024-07-02T00:00:00", [(["20240701", "google"], ["3", "100"])]), fetch(
        2, "2024-07-03T00:00:00", [])
    for i, parts in enumerate(([older, newer], [newer, older], [older])):
        base = _split_feed(spark, scratch, "web_reports", parts)
        got = streams.web_sessions_stream(spark, base, str(scratch / f"web{i}"), max_files_per_trigger=1)
        assert got.count() == (1 if len(parts) == 1 else 0)


def test_streams_keep_no_whole_batch_in_memory(spark, scratch, monkeypatch):
    cached, held = spark.sparkContext._jsc.getPersistentRDDs, []

    def upsert(*args, **kwargs):
        days = sinks.upsert_partitions(*args, **kwargs)
        held.append(set(cached()) - before)
        return days

    before = set(cached())
    monkeypatch.setattr(streams, "upsert_partitions", upsert)
    pages = [report(i, "source", "2024-07-01", "2024-07-01", "2024-07-02T00:00:00", ["date", "sessionSource"],
                    ["sessions", "totalRevenue"], [(["20240701", "google"], ["3", "100"])]) for i in (1, 1, 2)]
    base = _split_feed(spark, scratch, "web_reports", [pages])
    assert [r.sessions for r in streams.web_sessions_stream(spark, base, str(scratch / "web_uncached")).collect()] == [6]
    base = _split_feed(spark, scratch, "pos_payments", [[payment("a", "2024-07-01T01:00:00.000Z", 1000, "2024-07-01T20:00:00")]])
    assert streams.payments_stream_daily(spark, base, str(scratch / "pay_uncached")).count() == 1
    assert held == [set(), set()]


def test_writes_run_at_the_same_time_and_their_errors_are_raised(spark):
    import threading
    import pytest
    meet, done = threading.Barrier(2, timeout=20), []
    sinks.run_side_by_side(spark, [lambda: done.append(meet.wait())] * 2)
    assert sorted(done) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        sinks.run_side_by_side(spark, [lambda: 1 / 0, lambda: done.append(2)])
    assert done[-1] == 2


def test_newest_csv_snapshot_is_read(spark, scratch):
    out = str(scratch / "snapshots")
    schema = "id bigint, v string"
    sinks.write_csv_snapshot(spark.createDataFrame([(1, "old")], schema), out, "order_lines", stamp="20250101_000000")
    sinks.write_csv_snapshot(spark.createDataFrame([(2, "new"), (3, "new")], schema), out, "order_lines",
                             stamp="20250102_000000")
    sinks.write_csv_snapshot(spark.createDataFrame([(4, "written last")], schema), out, "order_lines", stamp="20241231_235959")
    got = sinks.read_newest_csv_snapshot(spark, out, "order_lines", spark.createDataFrame([], schema).schema)
    assert sorted(r.id for r in got.collect()) == [2, 3]


def test_daily_load_writes_every_table_and_reruns_identically(spark, scratch, data_dir):
    from cuppa.plans import loads
    base, out, week = str(data_dir / "sf0.001"), str(scratch / "load"), ("2025-08-01", "2025-08-07")
    first = loads.load_tables(spark, base, out, *week).collect()
    assert loads.load_tables(spark, base, out, *week).collect() == first
    rows = {r.table_name: r for r in first}
    assert len(rows) == 12 and rows["load_product_variants"].days is None
    for name, day in (("load_order_lines", "business_date"), ("load_ads_keyword", "date")):
        whole = getattr(loads, name)(spark, base, str(scratch / name)).filter(F.col(day).between(*week))
        assert rows[name].row_count == whole.count() and rows[name].days == whole.select(day).distinct().count()


def test_days_that_became_empty_disappear_and_others_stay(spark, scratch):
    path, schema = str(scratch / "days"), "v int, date date"
    day = lambda n: date(2025, 1, n)
    sinks.replace_days(spark.createDataFrame([(1, day(1)), (2, day(2)), (3, day(3))], schema), path, "date")
    sinks.replace_days(spark.createDataFrame([(4, day(3))], schema), path, "date", day(2), day(3))
    assert sorted(r.v for r in spark.read.schema(schema).parquet(path).collect()) == [1, 4]
    sinks.replace_days(spark.createDataFrame([(5, day(9))], schema), path, "date")
    assert [r.v for r in spark.read.schema(schema).parquet(path).collect()] == [5]


def test_a_newer_version_on_another_day_replaces_the_older_one(spark, scratch):
    path, schema = str(scratch / "moved"), "id int, fetched_at int, v string, day date"
    newest, day = sinks.latest_rows(["id"]), lambda n: date(2025, 1, n)
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    sinks.upsert_partitions(spark, path, rows((1, 1, "a", day(1)), (2, 1, "b", day(1)), (3, 1, "c", day(2))), "day", newest, ["id"])
    sinks.upsert_partitions(spark, path, rows((1, 2, "A", day(3)), (3, 2, "C", None)), "day", newest, ["id"])
    found = sorted((r.id, r.v, r.day) for r in spark.read.schema(schema).parquet(path).collect())
    assert found == [(1, "A", day(3)), (2, "b", day(1)), (3, "C", None)]
    sinks.upsert_partitions(spark, path, rows((1, 1, "a", day(1)), (3, 3, "c", day(2))), "day", newest, ["id"])
    found = sorted((r.id, r.v, r.day) for r in spark.read.schema(schema).parquet(path).collect())
    assert found == [(1, "A", day(3)), (2, "b", day(1)), (3, "c", day(2))]


def test_orders_that_left_a_reloaded_day_are_gone(spark, scratch):
    """Made-up orders: one moves to the next day with its newer fetch, one vanishes from the feed."""
    from cuppa.plans import loads
    week, out = ("2025-01-01", "2025-01-07"), str(scratch / "emptied-tables")
    feeds = [[order(1, "2025-01-02T12:00:00+09:00", "10.00", [line()], "2025-01-02T12:00:00"),
              order(2, "2025-01-04T12:00:00+09:00", "20.00", [line(), line()], "2025-01-04T12:00:00")],
             [order(1, "2025-01-03T12:00:00+09:00", "10.00", [line()], "2025-01-05T12:00:00")]]
    for i, feed in enumerate(feeds):
        landing = str(scratch / f"emptied-feed-{i}")
        frame(spark, "shop_orders", feed).write.parquet(f"{landing}/shop_orders.parquet")
        found = {r.table_name: r for r in loads.load_tables(spark, landing, out, *week).collect()}
        assert (found["load_order_lines"].row_count, found["load_order_lines"].days) == ((3, 2), (1, 1))[i]
        alone = loads.load_order_lines(spark, landing, str(scratch / "upserted-orders"))
        assert sorted((r.id, r.business_date.day) for r in alone.collect()) == ([(1, 2), (2, 4), (2, 4)], [(1, 3), (2, 4), (2, 4)])[i]


def test_undated_rows_survive_the_next_upsert(spark, scratch):
    path, schema = str(scratch / "undated"), "id int, fetched_at int, day date"
    keep = sinks.latest_rows(["id"])
    for row in ((1, 1, None), (2, 1, None), (3, 1, date(2025, 1, 1)), (1, 2, None)):
        sinks.upsert_partitions(spark, path, spark.createDataFrame([row], schema), "day", keep)
    assert sorted((r.id, r.fetched_at) for r in spark.read.schema(schema).parquet(path).collect()) == [
        (1, 2), (2, 1), (3, 1)]


def test_the_form_of_a_path_does_not_matter(spark, scratch, data_dir):
    import pytest
    from cuppa.plans import jobs, loads
    from cuppa.streaming import jobs as streams
    base, out = str(data_dir / "sf0.001"), str(scratch / "by_uri")
    loads.write_typed_table(spark, base, "order_lines", out)
    for folder in (base, out):
        assert jobs.order_summary(spark, folder).collect() == jobs.order_summary(spark, f"file://{folder}").collect()
        assert jobs.order_summary(spark, f"file://{folder}").first()[0] > 0
    counts = {streams.payments_stream_daily(spark, p, str(scratch / f"uri{i}")).count()
              for i, p in enumerate((base, f"file://{base}"))}
    assert len(counts) == 1 and counts != {0}
    for read in (jobs.kpi_summary, streams.payments_stream_daily):
        with pytest.raises(FileNotFoundError):
            read(spark, str(scratch / "no_such_folder"))


def test_jobs_read_written_tables_with_partition_pruning(spark, scratch, data_dir):
    from cuppa.plans import jobs, loads
    from cuppa.testing import normalised_rows
    base = str(data_dir / "sf0.001")
    out = str(scratch / "load_for_jobs")
    week = ("2025-08-01", "2025-08-07")
    loads.load_tables(spark, base, out, *week)
    for job in [jobs.daily_sales, jobs.kpi_summary, jobs.source_revenue, jobs.campaign_summary,
                jobs.page_performance, jobs.channel_ledger]:
        from_raw = job(spark, base, *week)
        from_tables = job(spark, out, *week)
        assert normalised_rows(from_raw.collect()) == normalised_rows(from_tables.collect()), job.__name__
    plan = jobs.daily_sales(spark, out, *week)._jdf.queryExecution().executedPlan().toString()
    import re
    assert re.search(r"PartitionFilters: \[[^\]]*business_date", plan)
