"""Reference SQL (DuckDB dialect) that states what each job returns.

Each ``<name>.sql`` file in this folder holds the final SELECT of one job.
The shared CTE fragments below define the cleaned requests, the
polygon-imputed ZIPs, the reporting star and the feed winners over tables
registered under their own names; ``statement(name)`` joins them into one
runnable statement.  The tests run these statements in DuckDB and compare
them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

FRAGMENTS = ("cleaned_requests", "polygon_zones", "reporting_star", "request_feed_versions")


def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """Runnable DuckDB statement for job ``name``."""
    ctes = ",\n".join(_text(f).strip() for f in FRAGMENTS)
    return f"WITH {ctes}\n{_text(name)}"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in FRAGMENTS)
