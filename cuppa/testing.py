"""Helpers for comparing a job's DataFrame with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
from decimal import Decimal

FEEDS = ["shop_orders", "shop_products", "pos_payments", "web_reports", "ad_report_rows", "ad_clicks",
         "campaign_aliases", "shop_refunds", "ad_segment_rows"]


def duckdb_result(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every raw feed of ``base_dir`` registered as a view."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{base_dir}/{feed}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{places}g}")
    if hasattr(v, "tzinfo") and hasattr(v, "hour"):
        ts = v if v.tzinfo is None else v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return ts.isoformat()
    return v


def normalised_rows(rows, places: int = 9) -> list[tuple]:
    """Rows as tuples of comparable values, sorted (None sorts first)."""
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is not None, str(type(v)), v if v is not None else 0) for v in r))


def compare(spark_rows, spark_cols, duck_rows, duck_cols, places: int = 9) -> list[str]:
    """Differences between two results (empty when they agree)."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(duck_cols)}")
        return problems
    a, b = normalised_rows(spark_rows, places), normalised_rows(duck_rows, places)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    sa, sb = set(a), set(b)
    only_a, only_b = [r for r in a if r not in sb], [r for r in b if r not in sa]
    if only_a or only_b:
        problems.append(f"{len(only_a)} rows only in Spark, e.g. {only_a[:2]}; "
                        f"{len(only_b)} only in DuckDB, e.g. {only_b[:2]}")
    return problems
