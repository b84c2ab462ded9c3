"""Reference SQL for the jobs, for DuckDB over the raw feeds registered as views.

Each ``sql/<job>.sql`` file is a single SELECT computing what the job of that
name returns, written independently of the Spark code from the job's
definition. It may use the typed views of ``sql/typed_views.sql`` by name.
Tests run both and compare; the SQL is a check, never a code path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "typed_views.sql"


def reference_sql(job: str) -> str:
    """The complete DuckDB statement for ``job`` (typed views + its SELECT)."""
    prelude = (SQL_DIR / PRELUDE).read_text(encoding="utf-8")
    prelude = "\n".join(line for line in prelude.splitlines() if not line.startswith("--"))
    body = (SQL_DIR / f"{job}.sql").read_text(encoding="utf-8")
    return "WITH " + prelude.strip() + "\n" + body


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != PRELUDE)


def all_reference_sql() -> dict[str, str]:
    return {job: reference_sql(job) for job in jobs_with_sql()}
