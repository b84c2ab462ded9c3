"""Data-quality rules and dataset profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuppa.functions.exprs import DEFAULT_ZONE, iso_date, local_date

QUALITY_RULES = ["negative_measure", "ctr_out_of_range", "date_out_of_range"]


def ads_quality_rules(raw_ads: DataFrame, start=None, end=None) -> DataFrame:
    """Violations of the ad data-quality rules per level and rule over all raw rows.

    negative_measure: a count measure is integer text below 0, or conversions or
    value below 0; ctr_out_of_range: a reported ctr outside [0, 1];
    date_out_of_range: not a real yyyy-MM-dd date, or outside [start, end].
    Every level present gets all three rules, zero counts included.
    """
    m = "metrics."

    def neg_int(c):
        return F.coalesce(F.col(m + c).try_cast("long") < 0, F.lit(False))

    negative = (neg_int("impressions") | neg_int("clicks") | neg_int("cost_micros")
                | F.coalesce(F.col(m + "conversions") < 0, F.lit(False))
                | F.coalesce(F.col(m + "conversions_value") < 0, F.lit(False)))
    ctr = F.col(m + "ctr")
    bad_ctr = ctr.isNotNull() & ((ctr < 0) | (ctr > 1))
    d = iso_date(F.col("segments.date"))
    bad_date = d.isNull()
    if start is not None:
        bad_date = bad_date | (d < F.lit(start).cast("date"))
    if end is not None:
        bad_date = bad_date | (d > F.lit(end).cast("date"))
    per = raw_ads.groupBy("level").agg(
        F.count_if(negative).alias("negative_measure"), F.count_if(bad_ctr).alias("ctr_out_of_range"),
        F.count_if(bad_date).alias("date_out_of_range"), F.count("*").alias("rows"))
    stack = "stack(3, " + ", ".join(f"'{r}', `{r}`" for r in QUALITY_RULES) + ") as (rule, violations)"
    return per.selectExpr("level", stack, "rows").select("level", "rule", F.col("violations").cast("long"), "rows")


def dataset_profile(datasets: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Per dataset: row count and, where dated, first and last date and inclusive span.

    ``datasets`` maps a name to (table, date column or None).
    """
    out = None
    for name, (df, date_col) in datasets.items():
        if date_col:
            agg = df.agg(F.count("*").alias("row_count"), F.min(date_col).alias("first_date"),
                         F.max(date_col).alias("last_date"))
        else:
            agg = df.agg(F.count("*").alias("row_count"), F.lit(None).cast("date").alias("first_date"),
                         F.lit(None).cast("date").alias("last_date"))
        part = agg.select(F.lit(name).alias("dataset"), "row_count", "first_date", "last_date",
                          (F.datediff("last_date", "first_date") + 1).cast("int").alias("span_days"))
        out = part if out is None else out.unionByName(part)
    return out


#: What identifies a record of each feed.
FEED_KEYS = {"shop_orders": ["id"], "shop_products": ["id"], "pos_payments": ["id"],
             "web_reports": ["property_id", "report_kind", "start_date", "end_date", "row_offset"],
             "ad_clicks": ["gclid"], "shop_refunds": ["id"]}


def feed_quality(feed: DataFrame, name: str, key: list[str], zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row on the fetches of a feed: repeated rows, superseded versions, records, and days without a fetch.

    A version is a record with one ``fetched_at``. An empty feed gives zeros.
    """
    versions = feed.groupBy(*key, "fetched_at").agg(F.count("*").alias("rows"))
    records = versions.groupBy(*key).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("versions"), F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"))
    fetched = feed.select(local_date("fetched_at", zone).alias("day")).distinct().select(F.count("day")).scalar()
    sums = records.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("versions"), F.lit(0)).alias("versions"),
                       F.count("*").alias("records"), F.min("first").alias("first_fetch"), F.max("last").alias("last_fetch"))
    span = F.datediff(local_date("last_fetch", zone), local_date("first_fetch", zone)) + 1
    return sums.select(F.lit(name).alias("feed"), F.col("rows").alias("row_count"),
                       (F.col("rows") - F.col("versions")).alias("repeats"),
                       (F.col("versions") - F.col("records")).alias("superseded"), "records", "first_fetch", "last_fetch",
                       (span - fetched).cast("long").alias("missing_days"))
