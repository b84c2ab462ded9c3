"""Readers for landed raw feeds.

A feed lives in a folder as ``<name>.parquet`` (a file or a folder of part
files) or as JSON lines (``<name>.json``). Either way it is read with its
declared schema, so the typed tables downstream never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuppa.sources import files
from cuppa.sources.schemas import RAW_SCHEMAS


def feed_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_feed(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet",
              missing_ok: bool = True) -> DataFrame:
    """Read one raw feed with its declared schema (``fmt`` is parquet or json).

    A feed that has not been landed yet reads as an empty table of its schema
    (unless ``missing_ok`` is false), so jobs over the other feeds still run. A
    landing folder that does not exist is an error.
    """
    schema = RAW_SCHEMAS[name]
    path = feed_path(base_dir, name, fmt)
    if not files.exists(spark, path):
        if not missing_ok or not files.exists(spark, base_dir):
            raise FileNotFoundError(path if files.exists(spark, base_dir) else base_dir)
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    return reader.option("mode", "PERMISSIVE").json(path) if fmt == "json" else reader.parquet(path)


class RawFeeds:
    """Lazy access to the raw feeds of one landing folder."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.base_dir, name, self.fmt)

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, feed_path(self.base_dir, name, self.fmt))

    shop_orders = property(lambda self: self.read("shop_orders"))
    shop_products = property(lambda self: self.read("shop_products"))
    pos_payments = property(lambda self: self.read("pos_payments"))
    web_reports = property(lambda self: self.read("web_reports"))
    ad_report_rows = property(lambda self: self.read("ad_report_rows"))
    ad_segment_rows = property(lambda self: self.read("ad_segment_rows"))
    ad_clicks = property(lambda self: self.read("ad_clicks"))
    campaign_aliases = property(lambda self: self.read("campaign_aliases"))
    shop_refunds = property(lambda self: self.read("shop_refunds"))
