"""Reference SQL definitions of the jobs, used by the tests to cross-check results.

The queries use the DuckDB dialect and reference input tables by name. Each is stored in the ``sql``
directory of its job's package and may declare dependencies on other queries with ``-- uses: a, b``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"

# Jobs that persist or stream a result whose SQL definition has a different name.
_RESULT_DEFINITIONS = {
    "load_ods": "ods_ledger",
    "load_dds": "fact_table",
    "incremental_refresh": "fact_table",
    "publish_data_mart": "data_mart",
    "publish_mart_in_database": "data_mart",
    "resume_interrupted_build": "control_totals",
    "stamp_validity": "dim_products",
    "stream_product_history": "product_history",
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def has_sql_definition(job_name: str) -> bool:
    """Return whether the job has a SQL definition. Workbook, sketch and model jobs can't be expressed in SQL."""
    return _RESULT_DEFINITIONS.get(job_name, job_name) in _find_sql_files()


def build_sql_definition(job_name: str) -> str:
    """Build a single query for the job, with its dependencies inlined as CTEs."""
    name = _RESULT_DEFINITIONS.get(job_name, job_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    queries: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                queries |= _load_with_dependencies(dependency.strip())
    return queries | {name: sql}
