"""Keep the newest version of each entity in a feed of repeated fetches.

Every extract re-fetches entities, so a feed holds several versions of one id
(and exact repeats from overlapping pages). The current version is the one with
the greatest ``fetched_at``. It is picked with a grouped ``max_by`` aggregate:
Spark combines versions map-side before the shuffle, so each task sends at most
one row per id, and no window has to hold a whole key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType, FloatType,
                               IntegerType, LongType, ShortType, TimestampNTZType, TimestampType)


def _fixed_width(t: DataType) -> bool:
    if isinstance(t, DecimalType):
        return t.precision <= 18
    return isinstance(t, (BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType, ShortType,
                          TimestampType, TimestampNTZType))


def latest_by_key(df: DataFrame, keys: list[str], columns: list[str] | None = None,
                  ts: str = "fetched_at", deterministic: bool = False) -> DataFrame:
    """One row per key: the values of the row with the greatest ``ts``.

    ``columns`` limits what is carried through the shuffle (the key and ``ts``
    are always kept). With ``deterministic`` ties on ``ts`` between rows that
    differ are broken by the greatest remaining values, so reruns agree even
    when a feed does not promise that such rows are copies.
    """
    keep = [c for c in (columns or df.columns) if c not in keys and c != ts]
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    if not deterministic and all(_fixed_width(types[c]) for c in keep):
        # Fixed-width values keep the aggregation buffer in Spark's hash table
        # (no sort). Ties on ``ts`` are copies, so per-column picks agree.
        out = df.groupBy(*keys).agg(F.max(ts).alias(ts), *[F.max_by(c, ts).alias(c) for c in keep])
        return out.select(*keys, ts, *keep)
    if deterministic:
        best = F.max(F.struct(F.col(ts).alias(ts), *[F.col(c) for c in keep])).alias("_v")
    else:
        best = F.max_by(F.struct(F.col(ts).alias(ts), *[F.col(c) for c in keep]), F.col(ts)).alias("_v")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("_v")[c].alias(c) for c in [ts] + keep])


def newest_snapshot(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    """Rows of the newest fetch: those whose ``ts`` equals the table's greatest.

    The greatest value is a one-row aggregate, so the broadcast join is bounded.
    """
    newest = df.agg(F.max(ts).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(ts) == F.col("_newest"), "left_semi")
