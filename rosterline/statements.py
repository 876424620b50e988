"""Reference implementations of the jobs, as plain DuckDB SQL over the input tables.

The statements are stored in ``sql`` folders next to the jobs. They favour readability over speed,
and the tests compare each job's output with that of its reference statement.
"""

import re
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("rosterline.plans", "rosterline.streaming")


def has_statement(name: str) -> bool:
    """Check whether ``<name>.sql`` exists."""
    return name in _get_sql_paths()


def load_statement(name: str) -> str:
    """Load the query in ``<name>.sql`` with its dependencies resolved."""
    return resolve_query(_read_sql(name))


def resolve_query(query: str) -> str:
    """Prepend CTEs for a query's ``-- uses:`` dependencies, including transitive ones."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _get_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _get_dependencies(query: str) -> list[str]:
    dependencies = []
    for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
        for name in line.split(", "):
            dependencies += [*_get_dependencies(_read_sql(name)), name]
    return list(dict.fromkeys(dependencies))


def _read_sql(name: str) -> str:
    return _get_sql_paths()[name].read_text(encoding="utf-8")


@cache
def _get_sql_paths() -> dict[str, Traversable]:
    return {
        path.name.removesuffix(".sql"): path
        for package in _PACKAGES
        for path in (files(package) / "sql").iterdir()
    }
