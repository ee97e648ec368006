"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file is an independent statement of a job's result over
the raw tables registered as views under their own names.  The tests compare
the Spark jobs with these statements.  Placeholders stand for shared parts:
``{clean_series}`` opens a ``WITH clean AS (...)`` over ``_clean_series.sql``,
``{clean_series_body}`` is that SELECT alone, and ``{population}``, ``{events}`` and others open
the CTEs of the file of that name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def _part(name: str) -> str:
    return (_HERE / f"_{name}.sql").read_text().strip()


def load(name: str) -> str:
    """The statement for one job, with the shared parts filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    if "{clean_series_body}" in text:
        text = text.replace("{clean_series_body}", _part("clean_series"))
    if "{clean_series}" in text:
        text = text.replace("{clean_series}", "WITH clean AS (\n" + _part("clean_series") + "\n)")
    for part in ("population", "products", "events", "raw_files"):
        if "{" + part + "}" in text:
            text = text.replace("{" + part + "}", _part(part))
    return text
