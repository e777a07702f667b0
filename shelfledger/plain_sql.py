"""Reference SQL queries for validating the reports with DuckDB on small datasets.

Each query is stored next to its report's module, in a file named after the report function. It may use the source
tables and the CTEs in `plans/typed_inputs.sql`. The queries are written for clarity and are not meant to scale.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_TYPED_INPUTS_PATH = Path(__file__).parent / "plans" / "typed_inputs.sql"


def get_report_sql(report: Callable) -> str | None:
    """Return the full reference query for a report, or None if the report has no SQL equivalent."""
    sql_path = Path(inspect.getfile(report)).with_name(f"{report.__name__}.sql")
    return (
        prepend_typed_input_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def prepend_typed_input_ctes(query: str) -> str:
    """Return the query with the CTEs from `typed_inputs.sql` prepended."""
    return f"{_TYPED_INPUTS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"
