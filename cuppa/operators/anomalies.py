"""Days on which a headline figure leaves its usual range."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuppa.functions.exprs import MONEY, zero_money

_EXACT = "decimal(20,4)"  # holds the mean of two amounts, and the mean of two distances from it


def every_day(series: DataFrame) -> DataFrame:
    """``metric``, ``date``, ``value`` for each calendar day from a metric's first to its last; absent days are 0."""
    days = series.groupBy("metric").agg(F.min("date").alias("a"), F.max("date").alias("b")).select(
        "metric", F.explode(F.sequence("a", "b")).alias("date"))
    return days.join(series, ["metric", "date"], "left").withColumn("value", F.coalesce("value", zero_money()))


def _middle(values: Column, count: int) -> Column:
    """Median of an array of ``count`` decimals, as the mean of its two middle values if ``count`` is even."""
    ordered = F.array_sort(values)
    return ((ordered[(count - 1) // 2] + ordered[count // 2]) / 2).cast(_EXACT)


def kpi_anomalies(series: dict[str, DataFrame], k: float = 8, weeks: int = 8) -> DataFrame:
    """Days whose figure is further from what is usual than ``k`` times the usual distance.

    Each item of ``series`` has one row per ``date`` with its ``value``. A day is
    compared with the same weekday of the ``weeks`` weeks before: their median is what
    to expect, and the median of their distances from it is the usual distance.
    """
    daily = every_day(reduce(DataFrame.unionAll, [
        s.where(F.col("date").isNotNull()).select(F.lit(name).alias("metric"), "date", F.col("value").cast(MONEY).alias("value"))
        for name, s in series.items()]))
    same_weekday = Window.partitionBy("metric", F.dayofweek("date")).orderBy("date")
    before = F.array(*(F.lag("value", n).over(same_weekday) for n in range(1, weeks + 1)))
    usual = daily.withColumn("_before", before).where(F.col("_before")[weeks - 1].isNotNull()).withColumn(
        "expected", _middle(F.col("_before"), weeks)).withColumn(
        "spread", _middle(F.transform("_before", lambda v: F.abs(v - F.col("expected"))), weeks))
    away = F.col("value") - F.col("expected")
    return usual.where(F.abs(away) > F.col("spread") * F.lit(Decimal(str(k)))).select(
        "metric", "date", "value", "expected", "spread", F.when(away > 0, "high").otherwise("low").alias("direction"))
