"""Reference SQL implementations of the queries, for DuckDB over views of the same tables.

The SQL favours verifiable correctness over performance. Tests compare the queries against it.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_VIEWS = "_shared_views"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    names = (entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return sorted(name for name in names if name != _SHARED_VIEWS)


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to make a SQL statement self-contained."""
    return f"{_read(_SHARED_VIEWS)}SELECT * FROM (\n{statement})"


def load_sql_definition(query_name: str) -> str:
    """Load the SQL definition of a query, including the shared views."""
    return with_shared_views(_read(query_name))


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
