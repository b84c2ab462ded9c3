"""Ad-platform report rows: validation, latest fetch per key and derived metrics.

Each level (campaign, ad group, keyword) is its own report. A row is rejected
for the first rule it breaks: a missing key, a date that is not a real
``yyyy-MM-dd`` day, or a count measure that is not integer text. Valid rows keep
the newest fetch per key (late restatements with more conversions replace
earlier values), then counts are clipped at 0 and the cost and ratio metrics
derived. Valid plus rejected rows always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuppa.functions.exprs import MONEY, QUANTITY, guarded_ratio, iso_date, round_even
from cuppa.sources.latest import latest_by_key

LEVELS = ("campaign", "ad_group", "keyword")

KEYS = {
    "campaign": ["date", "campaign_id"],
    "ad_group": ["date", "campaign_id", "ad_group_id"],
    "keyword": ["date", "campaign_id", "ad_group_id", "keyword", "match_type"],
    "segment": ["report", "date", "campaign_id", "ad_group_id", "segment"],
}

_ID_COLUMNS = {
    "campaign": ["campaign_id", "campaign_name"],
    "ad_group": ["campaign_id", "campaign_name", "ad_group_id", "ad_group_name"],
    "keyword": ["campaign_id", "campaign_name", "ad_group_id", "ad_group_name", "keyword",
                "match_type"],
    "segment": ["report", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name", "segment"],
}

_METRICS = ["impressions", "clicks", "ctr", "cost_micros", "cost", "avg_cpc", "conversions",
            "conversion_value", "cpc", "cpa", "roas"]

REJECT_COLUMNS = ["level", "date_text", "campaign_id", "ad_group_id", "keyword",
                  "impressions_text", "clicks_text", "cost_micros_text", "fetched_at", "reason"]


def _blank(c: Column) -> Column:
    return F.coalesce(F.trim(c) == "", F.lit(True))


def _not_integer(c: Column) -> Column:
    return c.isNotNull() & c.try_cast("long").isNull()


def reject_reason() -> Column:
    """First failing validation rule of a raw row for its own level, NULL when valid.

    The key check depends on the row's level: campaign id always, the ad group
    id below campaign level, the keyword text at keyword level.
    """
    level = F.col("level")
    missing = (_blank(F.col("campaign.id"))
               | (level.isin("ad_group", "keyword") & _blank(F.col("ad_group.id")))
               | ((level == "keyword") & _blank(F.col("ad_group_criterion.keyword.text"))))
    return _first_broken_rule(missing)


def _first_broken_rule(missing: Column) -> Column:
    """``missing`` tells whether a part of the key is missing; dates and measures are checked for all reports alike."""
    bad_measure = (_not_integer(F.col("metrics.impressions")) | _not_integer(F.col("metrics.clicks"))
                   | _not_integer(F.col("metrics.cost_micros")))
    return (F.when(missing, F.lit("missing_key"))
            .when(iso_date(F.col("segments.date")).isNull(), F.lit("bad_date"))
            .when(bad_measure, F.lit("bad_measure")))


def _flat(raw: DataFrame, levels) -> DataFrame:
    """Rows of ``levels`` with their reject reason and raw values pulled out of the structs."""
    rows = raw.filter(F.col("level").isin(list(levels))).withColumn("_reason", reject_reason())
    level = F.col("level")
    below_campaign = level.isin("ad_group", "keyword")
    keyword = level == "keyword"
    return rows.select(
        "level", "_reason", "fetched_at",
        F.col("segments.date").alias("date_text"),
        F.col("campaign.id").alias("campaign_id"),
        F.col("campaign.name").alias("campaign_name"),
        F.when(below_campaign, F.col("ad_group.id")).alias("ad_group_id"),
        F.when(below_campaign, F.col("ad_group.name")).alias("ad_group_name"),
        F.when(keyword, F.col("ad_group_criterion.keyword.text")).alias("keyword"),
        F.when(keyword, F.col("ad_group_criterion.keyword.match_type")).alias("match_type"),
        F.col("metrics.impressions").alias("impressions_text"),
        F.col("metrics.clicks").alias("clicks_text"),
        F.col("metrics.cost_micros").alias("cost_micros_text"),
        F.col("metrics.average_cpc").alias("average_cpc"),
        F.col("metrics.conversions").alias("conversions_raw"),
        F.col("metrics.conversions_value").alias("conversions_value_raw"),
    )


def ads_rejects(raw: DataFrame, levels=LEVELS) -> DataFrame:
    """Every raw row (repeats kept) failing validation for its level, with the reason.

    All levels are validated in one pass over the feed.
    """
    return (_flat(raw, levels).filter(F.col("_reason").isNotNull())
            .withColumnRenamed("_reason", "reason").select(*REJECT_COLUMNS))


def valid_rows(raw: DataFrame, level: str) -> DataFrame:
    """Rows of ``level`` passing validation, with typed key columns (not yet deduplicated)."""
    flat = _flat(raw, [level]).filter(F.col("_reason").isNull())
    return flat.select(
        iso_date("date_text").alias("date"), "campaign_id", "campaign_name", "ad_group_id",
        "ad_group_name", "keyword", "match_type", "impressions_text", "clicks_text",
        "cost_micros_text", "average_cpc", "conversions_raw", "conversions_value_raw", "fetched_at")


def _clip_long(c: str) -> Column:
    return F.greatest(F.coalesce(F.col(c).try_cast("long"), F.lit(0).cast("long")),
                      F.lit(0).cast("long"))


def _clip_double(c: str) -> Column:
    d = F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(0.0))
    return F.greatest(d, F.lit(0.0))


def derive_metrics(df: DataFrame, level: str) -> DataFrame:
    """Typed, clipped measures and derived cost and ratio metrics.

    cost = micros / 1e6; ctr = clicks / impressions; cpc = cost / clicks;
    cpa = cost / conversions; roas = value / cost; each 0 unless its divisor is
    > 0, computed from unrounded cost, then rounded half to even (ctr and
    conversions to 4 places, the rest to 2).
    """
    typed = df.select(
        "date", *_ID_COLUMNS[level],
        _clip_long("impressions_text").alias("impressions"),
        _clip_long("clicks_text").alias("clicks"),
        _clip_long("cost_micros_text").alias("cost_micros"),
        "average_cpc",
        _clip_double("conversions_raw").alias("conv"),
        _clip_double("conversions_value_raw").alias("value"),
    )
    cost_raw = F.col("cost_micros") / F.lit(1e6)
    cost_dec = F.bround(F.col("cost_micros").cast("decimal(20,0)") / F.lit(1000000), 2).cast(MONEY)
    return typed.select(
        "date",
        *[F.trim(c).alias(c) if c.endswith("_name") else F.col(c) for c in _ID_COLUMNS[level]],
        "impressions", "clicks",
        round_even(guarded_ratio("clicks", "impressions"), 4).alias("ctr"),
        "cost_micros",
        cost_dec.alias("cost"),
        (F.col("average_cpc") / F.lit(1e6)).alias("avg_cpc"),
        round_even("conv", 4).cast(QUANTITY).alias("conversions"),
        round_even("value", 2).cast(MONEY).alias("conversion_value"),
        round_even(F.when(F.col("clicks") > 0, cost_raw / F.col("clicks")).otherwise(0.0), 2).alias("cpc"),
        round_even(F.when(F.col("conv") > 0, cost_raw / F.col("conv")).otherwise(0.0), 2).alias("cpa"),
        round_even(F.when(cost_raw > 0, F.col("value") / cost_raw).otherwise(0.0), 2).alias("roas"),
    )


def table_columns(level: str) -> list[str]:
    """Columns of the typed table of ``level``, in order."""
    return ["date", *_ID_COLUMNS[level], *_METRICS]


def ads_level(raw: DataFrame, level: str) -> DataFrame:
    """The typed table of one level: valid rows, newest fetch per key, derived metrics."""
    valid = valid_rows(raw, level)
    keep = [c for c in valid.columns if c not in KEYS[level] and c != "fetched_at"]
    newest = latest_by_key(valid, KEYS[level], keep, deterministic=True)
    return derive_metrics(newest, level)


def ads_campaign(raw: DataFrame) -> DataFrame:
    return ads_level(raw, "campaign")


def ads_ad_group(raw: DataFrame) -> DataFrame:
    return ads_level(raw, "ad_group")


def ads_keyword(raw: DataFrame) -> DataFrame:
    return ads_level(raw, "keyword")


def ads_segments(raw_segments: DataFrame) -> DataFrame:
    """Daily metrics of two breakdowns of the ad reports, told apart by ``report``.

    A ``conversion_action`` row is keyed by campaign and action, a ``search_term``
    row by campaign, ad group and term; ``segment`` holds the action or the term
    exactly as given. Of several valid rows of one key the latest fetch counts, of
    equally late ones the greatest row id. A conversion action carries its
    campaign's whole traffic and cost, so these must not be added up over actions.
    """
    by_term = F.col("report") == "search_term"
    segment = F.when(by_term, F.col("search_term_view.search_term")).otherwise(F.col("conversion_action.name"))
    missing = _blank(F.col("campaign.id")) | _blank(segment) | (by_term & _blank(F.col("ad_group.id")))
    known = raw_segments.where(F.col("report").isin("conversion_action", "search_term"))
    valid = known.where(_first_broken_rule(missing).isNull()).select(
        "report", iso_date("segments.date").alias("date"), F.col("campaign.id").alias("campaign_id"),
        F.when(by_term, F.col("ad_group.id")).alias("ad_group_id"), segment.alias("segment"), "fetched_at", "id",
        F.col("campaign.name").alias("campaign_name"), F.when(by_term, F.col("ad_group.name")).alias("ad_group_name"),
        F.col("metrics.impressions").alias("impressions_text"), F.col("metrics.clicks").alias("clicks_text"),
        F.col("metrics.cost_micros").alias("cost_micros_text"), F.col("metrics.average_cpc").alias("average_cpc"),
        F.col("metrics.conversions").alias("conversions_raw"),
        F.col("metrics.conversions_value").alias("conversions_value_raw"))
    keep = [c for c in valid.columns if c not in KEYS["segment"] and c != "fetched_at"]  # the id comes first
    newest = latest_by_key(valid, KEYS["segment"], keep, deterministic=True)
    return derive_metrics(newest, "segment").select("report", "date", *_ID_COLUMNS["segment"][1:], *_METRICS)
