"""DuckDB reference queries that define the plans' expected results over the same tables.

``sql/NAME.sql`` is the reference for the plan of that name, written for clarity rather than scale.
Tests compare each plan against it. A ``$name`` placeholder expands to that query in ``sql/shared``.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files("millrace.plans") / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of the plans that have a reference SQL statement."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a plan's SQL statement with its shared queries expanded."""
    return expand_shared_queries((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_shared_queries(sql: str) -> str:
    """Replace each ``$name`` placeholder with the matching shared query in parentheses."""
    template = Template(sql)
    return template.substitute(
        {
            name: f"(\n{load_statement(f'shared/{name}')})"
            for name in template.get_identifiers()
        }
    )
