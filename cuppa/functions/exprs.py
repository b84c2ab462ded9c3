"""Reusable column expressions.

Everything here composes built-in Spark functions, so the expressions stay on
the JVM inside whole-stage code generation. Divisions use ``try_divide`` (ANSI
mode raises on a zero divisor), text is parsed with the ``try_`` functions (bad
input becomes NULL instead of failing the job) and rounding is half to even.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Tokyo"
MONEY = "decimal(18,2)"
QUANTITY = "decimal(18,4)"


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def guarded_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; 0 unless den > 0."""
    return F.when(col(den) > 0, ratio(num, den)).otherwise(F.lit(0.0))


def round_even(x: str | Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals (x * 10^n, rint, / 10^n)."""
    scale = float(10 ** places)
    return F.rint(col(x).cast("double") * scale) / scale


def money(text: str | Column) -> Column:
    """Money text such as ``"1880.00"`` to decimal(18,2); NULL when unparseable."""
    return col(text).try_cast(MONEY)


def money_or_zero(text: str | Column) -> Column:
    return F.coalesce(money(text), F.lit(0).cast(MONEY))


def long_or_zero(text: str | Column) -> Column:
    """Integer text to long; empty, NULL or unparseable text gives 0."""
    return F.coalesce(col(text).try_cast("long"), F.lit(0).cast("long"))


def double_or_null(text: str | Column) -> Column:
    """Number text to double; NULL when unparseable, NaN treated as missing."""
    d = col(text).try_cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def instant(text: str | Column) -> Column:
    """ISO-8601 / RFC-3339 text with its own offset to a timestamp (an instant)."""
    return F.try_to_timestamp(col(text))


def local_date(ts: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar day of an instant in ``zone``, whatever the session time zone is."""
    return F.to_date(F.convert_timezone(None, F.lit(zone), col(ts)))


def business_date(text: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """Business day (in ``zone``) of timestamp text carrying its own offset."""
    return local_date(instant(text), zone)


def iso_date(text: str | Column) -> Column:
    """A real ``yyyy-MM-dd`` date, else NULL."""
    return F.try_to_date(col(text), "yyyy-MM-dd")


def report_date(text: str | Column, fallback: str | Column | None = None) -> Column:
    """Web-report date: ``yyyyMMdd`` or ``yyyy-MM-dd``, else the fallback date text."""
    parts = [F.try_to_date(col(text), "yyyyMMdd"), iso_date(text)]
    if fallback is not None:
        parts.append(iso_date(fallback))
    return F.coalesce(*parts)


def contains_any_ci(c: str | Column, needles: Iterable[str]) -> Column:
    """True when the lower-cased value contains any needle; NULL input is false."""
    low = F.lower(col(c))
    cond = F.lit(False)
    for needle in needles:
        cond = cond | F.coalesce(low.contains(needle.lower()), F.lit(False))
    return cond


def in_range(c: str | Column, start=None, end=None) -> Column:
    """Inclusive date range test; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col(c) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (col(c) <= F.lit(end).cast("date"))
    return cond


def filter_range(df, c: str, start=None, end=None):
    """Apply an inclusive date range; no-op when both bounds are open."""
    if start is None and end is None:
        return df
    return df.filter(in_range(c, start, end))


def ranked(df, order: list[Column], rank_col: str = "rank", k: int | None = None,
           partition: list[str] | None = None):
    """Number rows 1..n by ``order`` (optionally per partition), keeping the first k.

    Without a partition this is a global top-k; Spark plans it as a per-partition
    top-k followed by one small final sort, so only k rows per task are shuffled.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    out = df
    if k is not None and not partition:
        out = out.orderBy(*order).limit(k)
    out = out.withColumn(rank_col, F.row_number().over(w))
    if k is not None and partition:
        out = out.filter(F.col(rank_col) <= k)
    return out
