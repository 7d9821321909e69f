"""Reference DuckDB SQL for the queries with exact results, written against views named after the tables.

The tests compare each query with its reference SQL. ``${name}`` expands to the statement in ``name.sql``.
"""

from importlib import resources
from string import Template


def expand_references(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the statement it references."""
    template = Template(sql)
    return template.safe_substitute(
        {name: load_statement(name) for name in template.get_identifiers()}
    )


def load_statement(name: str) -> str:
    """Load ``name.sql`` and expand its references."""
    return expand_references(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
