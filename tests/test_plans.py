"""Physical plans: no Python on the loaders' hot path, no row pairing, partial aggregation."""

import pytest

from cuppa.plans import jobs
from cuppa.plans.catalog import Catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["order_lines", "payments", "web_source", "ads_keyword",
                                  "kpi_summary", "source_engagement", "campaign_rollup", "store_sales",
                                  "page_performance", "daily_sales_traffic"])
def test_plans_have_no_python_udf_or_pairing(spark, data_dir, name):
    base = str(data_dir / "sf0.001")
    df = getattr(jobs, name)(spark, base) if hasattr(jobs, name) else getattr(Catalog(spark, base), name)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_newest_version_is_combined_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.order_summary(spark, str(data_dir / "sf0.001")))
    assert "partial_max_by" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.daily_sales(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "line_items" not in scan and "customer" not in scan
