"""Explicit schemas of the landed raw payloads.

Reading with a declared schema (instead of inferring one) keeps every file of a
feed on the same types, lets Parquet prune nested fields, and makes JSON
landings read the same way as Parquet ones.
"""

from pyspark.sql.types import (ArrayType, DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L = StringType(), LongType()

LINE_ITEM = _struct(("product_id", L), ("variant_id", L), ("title", S), ("variant_title", S),
                    ("quantity", L), ("price", S), ("total_discount", S))

SHOP_ORDERS = _struct(
    ("id", L), ("order_number", L), ("created_at", S), ("updated_at", S),
    ("total_price", S), ("subtotal_price", S), ("total_tax", S), ("currency", S),
    ("financial_status", S), ("fulfillment_status", S),
    ("customer", _struct(("id", L), ("email", S), ("first_name", S), ("last_name", S))),
    ("shipping_address", _struct(("country", S))),
    ("billing_address", _struct(("country", S))),
    ("line_items", ArrayType(LINE_ITEM, True)),
    ("landing_site", S), ("referring_site", S), ("source_name", S),
    ("fetched_at", TimestampType()),
)

SHOP_REFUNDS = _struct(
    ("id", L), ("order_id", L), ("created_at", S), ("note", S),
    ("transactions", ArrayType(_struct(("kind", S), ("status", S), ("amount", S), ("currency", S)), True)),
    ("fetched_at", TimestampType()),
)

VARIANT = _struct(("id", L), ("title", S), ("price", S), ("sku", S), ("barcode", S),
                  ("weight", DoubleType()), ("weight_unit", S), ("inventory_quantity", L),
                  ("inventory_policy", S), ("fulfillment_service", S))

SHOP_PRODUCTS = _struct(
    ("id", L), ("title", S), ("body_html", S), ("vendor", S), ("product_type", S), ("tags", S),
    ("status", S), ("created_at", S), ("updated_at", S), ("published_at", S),
    ("template_suffix", S), ("admin_graphql_api_id", S),
    ("variants", ArrayType(VARIANT, True)), ("fetched_at", TimestampType()),
)

MONEY_STRUCT = _struct(("amount", L), ("currency", S))

POS_PAYMENTS = _struct(
    ("id", S), ("created_at", S), ("updated_at", S),
    ("amount_money", MONEY_STRUCT), ("tip_money", MONEY_STRUCT), ("total_money", MONEY_STRUCT),
    ("approved_money", MONEY_STRUCT), ("processing_fee", MONEY_STRUCT),
    ("refunded_money", MONEY_STRUCT), ("status", S), ("source_type", S),
    ("card_details", _struct(("entry_method", S),
                             ("card", _struct(("card_brand", S), ("last_4", S),
                                              ("exp_month", IntegerType()),
                                              ("exp_year", IntegerType()),
                                              ("card_type", S))))),
    ("location_id", S), ("merchant_id", S), ("order_id", S), ("reference_id", S),
    ("customer_id", S), ("receipt_number", S), ("receipt_url", S), ("note", S),
    ("fetched_at", TimestampType()),
)

_VALUES = ArrayType(_struct(("value", S)), True)

WEB_REPORTS = _struct(
    ("id", L), ("property_id", S), ("report_kind", S), ("start_date", S), ("end_date", S),
    ("row_offset", L), ("row_count", L), ("fetched_at", TimestampType()),
    ("dimension_headers", ArrayType(_struct(("name", S)), True)),
    ("metric_headers", ArrayType(_struct(("name", S), ("type", S)), True)),
    ("rows", ArrayType(_struct(("dimension_values", _VALUES), ("metric_values", _VALUES)), True)),
)

AD_REPORT_ROWS = _struct(
    ("level", S),
    ("segments", _struct(("date", S))),
    ("campaign", _struct(("id", S), ("name", S))),
    ("ad_group", _struct(("id", S), ("name", S))),
    ("ad_group_criterion", _struct(("keyword", _struct(("text", S), ("match_type", S))))),
    ("metrics", _struct(("impressions", S), ("clicks", S), ("ctr", DoubleType()),
                        ("cost_micros", S), ("average_cpc", DoubleType()),
                        ("conversions", DoubleType()), ("conversions_value", DoubleType()))),
    ("fetched_at", TimestampType()),
)

AD_SEGMENT_ROWS = _struct(
    ("id", L), ("report", S), *((f.name, f.dataType) for f in AD_REPORT_ROWS if f.name in (
        "segments", "campaign", "ad_group", "metrics", "fetched_at")),
    ("conversion_action", _struct(("name", S))), ("search_term_view", _struct(("search_term", S))),
)

AD_CLICKS = _struct(("gclid", S), ("click_date", S), ("campaign_id", S), ("ad_group_id", S),
                    ("keyword_text", S), ("fetched_at", TimestampType()))

CAMPAIGN_ALIASES = _struct(("alias", S), ("campaign_name", S), ("added_on", S))

RAW_SCHEMAS = {
    "shop_orders": SHOP_ORDERS, "shop_refunds": SHOP_REFUNDS,
    "shop_products": SHOP_PRODUCTS,
    "pos_payments": POS_PAYMENTS,
    "web_reports": WEB_REPORTS,
    "ad_report_rows": AD_REPORT_ROWS,
    "ad_segment_rows": AD_SEGMENT_ROWS,
    "ad_clicks": AD_CLICKS,
    "campaign_aliases": CAMPAIGN_ALIASES,
}

#: Columns of an exported order snapshot.
ORDER_SNAPSHOT = _struct(
    ("id", L), ("order_number", L), ("created_at", TimestampType()), ("total_price", DecimalType(18, 2)), ("currency", S),
    ("financial_status", S), ("customer_id", L), ("product_id", L), ("product_title", S), ("quantity", L),
    ("price", DecimalType(18, 2)), ("line_number", IntegerType()),
)
