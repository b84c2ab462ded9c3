"""Every job against its reference SQL (DuckDB) on the small tables and the odd ones."""

import pytest

from cuppa.plans import jobs, loads
from cuppa.plans.oracle import jobs_with_sql, reference_sql
from cuppa.streaming import jobs as streams
from cuppa.testing import compare, duckdb_result

STREAMING = {"order_lines_stream", "payments_stream_daily", "web_sessions_stream", "ads_stream_latest"}


def _job(name):
    module = next(m for m in (streams, loads, jobs) if hasattr(m, name))
    return getattr(module, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", jobs_with_sql())
def test_job_matches_reference_sql(spark, data_dir, scratch, folder, name):
    base = data_dir / folder
    if not base.exists():
        base = data_dir.parent / folder
    if not base.exists():
        pytest.skip(f"no {folder} tables")
    job = _job(name)
    if name in STREAMING or hasattr(loads, name):
        df = job(spark, str(base), out_dir=str(scratch / "written" / folder / name))
    else:
        df = job(spark, str(base))
    rows = df.collect()
    cols, expected = duckdb_result(str(base), reference_sql(name))
    assert compare(rows, df.columns, expected, cols) == []
