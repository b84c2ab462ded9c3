"""Display labels for report columns, as column expressions.

Yen amounts show no decimals and dollar amounts two, both with thousands
separators; a change is shown with an explicit sign. NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yen(c: str | Column) -> Column:
    """1234567.8 -> '¥1,234,568'."""
    return F.concat(F.lit("¥"), F.format_number(_col(c).cast("double"), 0))


def dollar(c: str | Column) -> Column:
    """1234.5 -> '$1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(_col(c).cast("double"), 2))


def signed(c: str | Column, places: int = 0, prefix: str = "", suffix: str = "") -> Column:
    """A change with its sign: 1200 -> '+1,200', -3.5 -> '-3.50' (two places)."""
    x = _col(c).cast("double")
    sign = F.when(x > 0, F.lit("+")).when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNotNull(), F.concat(sign, F.lit(prefix), F.format_number(F.abs(x), places), F.lit(suffix)))


def yoy_labels(yoy: DataFrame) -> DataFrame:
    """Year-on-year rows with display labels: current, change and percent change."""
    money = F.col("kpi").isin("online_revenue", "instore_revenue", "total_revenue")
    return yoy.select(
        "*",
        F.when(money, yen("current")).otherwise(F.format_number(F.col("current").cast("double"), 0))
        .alias("current_label"),
        F.when(money, signed("delta", prefix="¥")).otherwise(signed("delta")).alias("delta_label"),
        F.when(F.col("pct_change").isNull(), F.lit("N/A")).otherwise(signed("pct_change", 1, suffix="%"))
        .alias("pct_label"))
