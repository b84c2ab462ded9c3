"""Web-analytics report responses decoded into typed daily tables.

A response page holds header lists and rows of positional text values. Only
the newest fetch of each requested range counts (a range re-fetched later
replaces the earlier one), and a page landed twice counts once. Values are
matched to columns by header name, so reports with reordered headers decode
the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuppa.functions.exprs import MONEY, double_or_null, long_or_zero, money_or_zero, report_date

RANGE_KEYS = ["property_id", "start_date", "end_date"]


def latest_report_pages(web_reports: DataFrame, kind: str) -> DataFrame:
    """Pages of one report kind in the newest fetch of their requested range.

    The newest fetch time per range is a small grouped aggregate; joining it
    back is left to adaptive execution, which broadcasts it when it is small
    and falls back to a sort-merge join when it is not. A page landed twice
    counts once (deduplicated by page id).
    """
    pages = web_reports.filter(F.col("report_kind") == kind)
    newest = pages.groupBy(*RANGE_KEYS).agg(F.max("fetched_at").alias("fetched_at"))
    return pages.join(newest, RANGE_KEYS + ["fetched_at"], "left_semi").dropDuplicates(["id"])


def _position(headers: str, name: str) -> Column:
    """0-based position of header ``name`` in a page's header list (-1 when absent)."""
    return (F.array_position(F.transform(headers, lambda h: h["name"]), F.lit(name)) - 1).cast("int")


def report_rows(pages: DataFrame, dimensions: dict[str, str], metrics: dict[str, str],
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode report rows and pick values by header name.

    ``dimensions`` and ``metrics`` map output column to header name; values stay
    text. ``date`` (from the ``date`` dimension, else the range start) is added,
    as are the page columns named in ``keep`` and, when ``keep`` is given, the
    row's position ``pos`` within its page; a page without rows then gives one
    row without position, so that an empty fetch leaves a trace. Header positions are resolved once
    per page, before the explode, so each row only does indexed lookups.
    """
    dims = {"date": "date", **dimensions}
    positions = [_position("dimension_headers", h).alias(f"_d_{c}") for c, h in dims.items()]
    positions += [_position("metric_headers", h).alias(f"_m_{c}") for c, h in metrics.items()]
    extra = [c for c in keep if c not in ("property_id", "start_date", "fetched_at")]
    exploded = F.posexplode_outer("rows").alias("pos", "_r") if keep else F.explode("rows").alias("_r")
    rows = pages.select("property_id", "start_date", "fetched_at", *extra, *positions, exploded)

    def value(kind: str, c: str) -> Column:
        values = "_r.dimension_values" if kind == "d" else "_r.metric_values"
        return F.get(F.col(values), F.col(f"_{kind}_{c}"))["value"]

    cols = [*[F.col(c) for c in keep if c not in ("property_id", "fetched_at")],
            *([F.col("pos")] if keep else [])]
    cols += [F.col("property_id"), F.col("fetched_at"),
             report_date(value("d", "date"), F.col("start_date")).alias("date")]
    cols += [value("d", c).alias(c) for c in dimensions]
    cols += [value("m", c).alias(c) for c in metrics]
    return rows.select(*cols)


def web_source(web_reports: DataFrame) -> DataFrame:
    """Sessions and revenue per (property, date, traffic source), sources exact."""
    rows = report_rows(latest_report_pages(web_reports, "source"),
                       {"source": "sessionSource"},
                       {"sessions": "sessions", "total_revenue": "totalRevenue"})
    return (rows.groupBy("property_id", "date", "source")
            .agg(F.sum(long_or_zero("sessions")).alias("sessions"),
                 F.sum(money_or_zero("total_revenue")).cast(MONEY).alias("total_revenue")))


def web_search(web_reports: DataFrame) -> DataFrame:
    """Sessions and revenue per (property, date, site-search term)."""
    rows = report_rows(latest_report_pages(web_reports, "search"),
                       {"search_term": "searchTerm"},
                       {"sessions": "sessions", "total_revenue": "totalRevenue"})
    term = F.when(F.coalesce(F.col("search_term"), F.lit("")) == "", F.lit("(not set)")) \
        .otherwise(F.col("search_term"))
    return (rows.withColumn("search_term", term)
            .groupBy("property_id", "date", "search_term")
            .agg(F.sum(long_or_zero("sessions")).alias("sessions"),
                 F.sum(money_or_zero("total_revenue")).cast(MONEY).alias("total_revenue")))


def web_page(web_reports: DataFrame) -> DataFrame:
    """Sessions, mean session duration (s) and bounce rate (percent) per page path.

    Repeats of a (property, date, path) within one fetch are merged: sessions
    summed, the two rates averaged weighted by sessions (plainly when all of
    them have no sessions).
    """
    rows = report_rows(latest_report_pages(web_reports, "page"),
                       {"page_path": "pagePath"},
                       {"sessions": "sessions", "duration": "averageSessionDuration",
                        "bounce": "bounceRate"})
    path = F.when(F.coalesce(F.col("page_path"), F.lit("")) == "", F.lit("/")) \
        .otherwise(F.col("page_path"))
    typed = rows.select("property_id", "date", path.alias("page_path"),
                        long_or_zero("sessions").alias("sessions"),
                        double_or_null("duration").alias("duration"),
                        (double_or_null("bounce") * 100.0).alias("bounce"))

    def weighted(c: str) -> Column:
        w = F.sum(F.when(F.col(c).isNotNull(), F.col("sessions")))
        return F.when(w > 0, F.sum(F.col(c) * F.col("sessions")) / w).otherwise(F.avg(c))

    return (typed.groupBy("property_id", "date", "page_path")
            .agg(F.sum("sessions").alias("sessions"),
                 weighted("duration").alias("average_session_duration"),
                 weighted("bounce").alias("bounce_rate")))


def web_campaign(web_reports: DataFrame) -> DataFrame:
    """Daily web bridge: sessions and shop funnel counts per campaign, source, medium."""
    rows = report_rows(latest_report_pages(web_reports, "campaign"),
                       {"campaign_name": "sessionCampaignName", "source": "sessionSource",
                        "medium": "sessionMedium"},
                       {"sessions": "sessions", "engaged_sessions": "engagedSessions",
                        "pdp_views": "itemViews", "add_to_cart": "addToCarts",
                        "purchases": "ecommercePurchases", "bridge_revenue": "purchaseRevenue"})
    counts = ["sessions", "engaged_sessions", "pdp_views", "add_to_cart", "purchases"]
    return (rows.groupBy("property_id", "date", "campaign_name", "source", "medium")
            .agg(*[F.sum(long_or_zero(c)).alias(c) for c in counts],
                 F.sum(money_or_zero("bridge_revenue")).cast(MONEY).alias("bridge_revenue")))
