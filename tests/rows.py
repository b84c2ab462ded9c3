"""Builders of small raw feed rows for tests (all values are made up)."""

from datetime import datetime, timezone

from cuppa.sources.schemas import RAW_SCHEMAS


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def line(title="ケニア 農園 中煎り", quantity=1, price="1000.00", product_id=1, variant_id=10, discount="0.00"):
    return {"product_id": product_id, "variant_id": variant_id, "title": title, "variant_title": "200g",
            "quantity": quantity, "price": price, "total_discount": discount}


def order(id, created_at, total_price, lines, fetched_at, landing_site=None, status="paid"):
    return {"id": id, "order_number": 1000 + id, "created_at": created_at, "updated_at": created_at,
            "total_price": total_price, "subtotal_price": total_price, "total_tax": "0.00", "currency": "JPY",
            "financial_status": status, "fulfillment_status": None, "customer": None,
            "shipping_address": {"country": "JP"}, "billing_address": None, "line_items": lines,
            "landing_site": landing_site, "referring_site": None, "source_name": "web",
            "fetched_at": ts(fetched_at)}


def payment(id, created_at, amount, fetched_at, status="COMPLETED", method="CARD", brand="VISA", refunded=None):
    money = lambda a: None if a is None else {"amount": a, "currency": "JPY"}
    card = {"entry_method": "EMV", "card": {"card_brand": brand, "last_4": "0000", "exp_month": 1,
                                            "exp_year": 2030, "card_type": "CREDIT"}} if brand else None
    return {"id": id, "created_at": created_at, "updated_at": created_at, "amount_money": money(amount),
            "tip_money": None, "total_money": money(amount), "approved_money": money(amount),
            "processing_fee": None, "refunded_money": money(refunded), "status": status, "source_type": method,
            "card_details": card, "location_id": "L1", "merchant_id": "M1", "order_id": "O" + id,
            "reference_id": None, "customer_id": None, "receipt_number": "R" + id, "receipt_url": "https://r/" + id,
            "note": None, "fetched_at": ts(fetched_at)}


def report(id, kind, start, end, fetched_at, dims, metrics, rows, property_id="properties/1", offset=0):
    return {"id": id, "property_id": property_id, "report_kind": kind, "start_date": start, "end_date": end,
            "row_offset": offset, "row_count": len(rows), "fetched_at": ts(fetched_at),
            "dimension_headers": [{"name": d} for d in dims],
            "metric_headers": [{"name": m, "type": "TYPE_INTEGER"} for m in metrics],
            "rows": [{"dimension_values": [{"value": v} for v in dv],
                      "metric_values": [{"value": v} for v in mv]} for dv, mv in rows]}


def ad(level, date, campaign_id, fetched_at, impressions="100", clicks="10", cost_micros="5000000000",
       conversions=1.0, value=10000.0, campaign_name="Search | Kenya | 001", ad_group_id="AG1",
       keyword="kenya beans", match_type="EXACT", ctr=None):
    return {"level": level, "segments": {"date": date}, "campaign": {"id": campaign_id, "name": campaign_name},
            "ad_group": None if level == "campaign" else {"id": ad_group_id, "name": " Group 1 "},
            "ad_group_criterion": {"keyword": {"text": keyword, "match_type": match_type}} if level == "keyword" else None,
            "metrics": {"impressions": impressions, "clicks": clicks, "ctr": ctr, "cost_micros": cost_micros,
                        "average_cpc": None, "conversions": conversions, "conversions_value": value},
            "fetched_at": ts(fetched_at)}


def frame(spark, feed, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[feed])
