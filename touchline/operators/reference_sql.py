"""Reference SQL for the queries, written for DuckDB over the raw landing tables.

Each query's SQL states what it returns independently of the Spark plan; tests run it
in DuckDB over the same Parquet tables and compare. `flat_tables.sql` holds the shared
common table expressions (current content, the six flat tables and the KPI views);
`<query>.sql` holds the final SELECT.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "touchline.operators.sql"

# Queries whose result is approximate or has no single right answer have SQL only as
# a bound to test against, not as an equality reference.
APPROXIMATE = {"approx_distinct_players"}


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    files = resources.files(_PACKAGE).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name != "flat_tables.sql")


def reference_sql(name: str) -> str:
    """The complete DuckDB query for `name`: shared CTEs followed by its final SELECT."""
    return _read("flat_tables") + "\n" + _read(name)


def exact_references() -> dict[str, str]:
    return {n: reference_sql(n) for n in names() if n not in APPROXIMATE}
