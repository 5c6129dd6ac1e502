"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``sql/<name>.sql`` file computes one query's rows over views named after
the tables; tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources

# query name -> SQL file name (named for what it computes)
ORACLE_FILES: dict[str, str] = {
    "merge_partials": "partial_totals.sql",
    "decode_incidents_json": "incidents_from_json.sql",
}


def load_sql(file_name: str) -> str:
    return resources.files("tardy.plans").joinpath("sql", file_name).read_text(encoding="utf-8")


def oracle_sql() -> dict[str, str]:
    return {name: load_sql(f) for name, f in ORACLE_FILES.items()}
