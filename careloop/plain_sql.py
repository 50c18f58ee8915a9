"""Reference implementations of the jobs in plain DuckDB SQL.

The queries favour clarity over performance, using range joins, correlated subqueries and recursion.
They document the business rules and serve as an independent test oracle. They expect one view per
tracker table, and use the default uids and dates.
"""

from collections.abc import Callable
from inspect import getfile
from pathlib import Path

_DATE_PATTERN = r"'^\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$'"


def load_plain_sql(job: Callable) -> str | None:
    """Load the query from the ``.sql`` file next to a job's module, or return None if it has no exact SQL equivalent."""
    path = Path(getfile(job)).with_name(f"{job.__name__}.sql")
    return add_shared_definitions(path.read_text()) if path.exists() else None


def add_shared_definitions(query: str) -> str:
    """Prepend the shared definitions from ``terms.sql`` and substitute the date regex for ``:date_text``."""
    definitions = Path(__file__).with_name("terms.sql").read_text()
    return f"{definitions}SELECT * FROM (\n{query}\n)".replace(
        ":date_text", _DATE_PATTERN
    )
