"""Reference SQL definitions of the job results, in the DuckDB dialect.

The ``sql`` directories next to the jobs define each job's expected output with default options.
The queries favor clarity over scalability, and the tests validate the jobs against them.

Files declare dependencies in a header like ``-- uses: model_rows, balanced_rows AS feature_rows``.
"""

import re
from importlib.resources import files

_SQL_DIRS = (files("gaugeflow.plans") / "sql", files("gaugeflow.streaming") / "sql")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return any((sql_dir / f"{name}.sql").is_file() for sql_dir in _SQL_DIRS)


def build_definition_query(name: str) -> str:
    """Build a self-contained query over the input tables for the named definition."""
    return expand_dependencies(_read_sql(name))


def expand_dependencies(query: str) -> str:
    """Prepend the query's transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for dep in (
            dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
        ):
            name, _, alias = dep.partition(" AS ")
            if (alias or name) not in ctes:
                add_dependencies(_read_sql(name))
                ctes[alias or name] = _read_sql(name)

    add_dependencies(query)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql(name: str) -> str:
    for path in (sql_dir / f"{name}.sql" for sql_dir in _SQL_DIRS):
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise LookupError(f"no SQL definition of {name}")
