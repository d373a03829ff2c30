"""Plain DuckDB SQL reference implementations, used to document and verify the result of each query.

A query's SQL is in ``<function name>.sql`` next to its module. It reads the raw tables by name, assumes the
query's default parameters, and may use the relations defined in ``shared_relations.sql``.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_file(query: Callable) -> Traversable:
    return files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"


def has_plain_sql(query: Callable) -> bool:
    return _get_sql_file(query).is_file()


def with_shared_relations(sql: str) -> str:
    shared_sql = (files("shoplake") / "shared_relations.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{sql})"


def load_plain_sql(query: Callable) -> str:
    """Load a self-contained SQL statement that returns the same rows as ``query``."""
    return with_shared_relations(_get_sql_file(query).read_text(encoding="utf-8"))
