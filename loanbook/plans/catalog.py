"""Discover the named queries and load their reference SQL."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from loanbook import plans
from loanbook.plans.defaults import AS_OF

_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)(?:@(\w+))?\}")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every subpackage's ``queries`` module, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.ispkg:
            module = import_module(f"{module_info.name}.queries")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries


def discover_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(plans.__file__).parent.glob("*/*.sql")}


def load_query_sql(name: str) -> str:
    """Load a query's reference DuckDB SQL, which expects tables registered under their names."""
    return expand_sql(discover_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(template: str, as_of: str = f"DATE '{AS_OF}'") -> str:
    """Expand the placeholders in a SQL template.

    ``${as_of}`` is the reporting date, ``${name}`` inlines another SQL file as a subquery, and
    ``${name@day}`` inlines that subquery as of the date returned by the SQL file ``day``.
    """

    def render_subquery(name: str, as_of_sql: str) -> str:
        return f"({expand_sql(discover_sql_files()[name].read_text(encoding='utf-8'), as_of_sql)})"

    def resolve_placeholder(placeholder: re.Match) -> str:
        name, date_query = placeholder.groups()
        if name == "as_of":
            return as_of
        return render_subquery(
            name, render_subquery(date_query, as_of) if date_query else as_of
        )

    return _PLACEHOLDER_PATTERN.sub(resolve_placeholder, template)
