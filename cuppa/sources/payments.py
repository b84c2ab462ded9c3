"""In-store payments: current version per payment, flattened to 31 columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuppa.functions.exprs import DEFAULT_ZONE, instant, local_date
from cuppa.sources.latest import latest_by_key

PAYMENT_COLUMNS = [
    "id", "created_at", "updated_at", "business_date", "amount_money_amount", "amount_money_currency", "status",
    "receipt_number", "order_id", "reference_id", "payment_method", "location_id", "merchant_id", "customer_id",
    "total_money_amount", "total_money_currency", "approved_money_amount", "approved_money_currency",
    "processing_fee_amount", "processing_fee_currency", "refunded_money_amount", "refunded_money_currency",
    "tip_money_amount", "tip_money_currency", "card_brand", "card_last_4", "card_exp_month", "card_exp_year",
    "card_type", "entry_method", "receipt_url", "note"]

MONEY_FIELDS = ["amount_money", "total_money", "approved_money", "processing_fee",
                "refunded_money", "tip_money"]


def current_payments(pos_payments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per payment id: its newest fetch."""
    return latest_by_key(pos_payments, ["id"], columns)


def _money_cols(name: str):
    return [F.col(f"{name}.amount").alias(f"{name}_amount"),
            F.col(f"{name}.currency").alias(f"{name}_currency")]


def payments(pos_payments: DataFrame, zone: str = DEFAULT_ZONE, with_fetch: bool = False) -> DataFrame:
    """Flatten current payments: money structs to amount/currency pairs, card details
    to columns, ``source_type`` to ``payment_method``; business_date in ``zone``.

    ``with_fetch`` keeps the version's ``fetched_at`` (needed to upsert a stored table).
    """
    cur = current_payments(pos_payments)
    created = instant("created_at")
    card = "card_details.card"
    return cur.select(
        "id", created.alias("created_at"), instant("updated_at").alias("updated_at"),
        local_date(created, zone).alias("business_date"),
        *_money_cols("amount_money"),
        "status", "receipt_number", "order_id", "reference_id",
        F.col("source_type").alias("payment_method"),
        "location_id", "merchant_id", "customer_id",
        *_money_cols("total_money"), *_money_cols("approved_money"),
        *_money_cols("processing_fee"), *_money_cols("refunded_money"), *_money_cols("tip_money"),
        F.col(f"{card}.card_brand").alias("card_brand"),
        F.col(f"{card}.last_4").alias("card_last_4"),
        F.col(f"{card}.exp_month").alias("card_exp_month"),
        F.col(f"{card}.exp_year").alias("card_exp_year"),
        F.col(f"{card}.card_type").alias("card_type"),
        F.col("card_details.entry_method").alias("entry_method"),
        "receipt_url", "note", *(["fetched_at"] if with_fetch else []),
    )


def payment_amounts(pos_payments: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Narrow current payments for the sales jobs: id, business_date, amount,
    currency, status, method, card brand, refunded amount."""
    cur = current_payments(pos_payments, ["created_at", "amount_money", "status", "source_type",
                                          "card_details", "refunded_money"])
    return cur.select(
        "id", local_date(instant("created_at"), zone).alias("business_date"),
        F.col("amount_money.amount").alias("amount_money_amount"),
        F.col("amount_money.currency").alias("amount_money_currency"),
        "status", F.col("source_type").alias("payment_method"),
        F.col("card_details.card.card_brand").alias("card_brand"),
        F.col("refunded_money.amount").alias("refunded_money_amount"),
    )
