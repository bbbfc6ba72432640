"""Reference implementations of the jobs, written as DuckDB SQL queries over the source tables.

Each definition is stored in a ``sql`` folder next to its job. They favour clarity over scalability, and the
tests compare job output against them. ``${name}`` expands to another definition as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def list_definition_names() -> list[str]:
    return sorted(_find_sql_files())


def definition(name: str) -> str:
    """Return the SQL for ``name``, with references to other definitions expanded recursively."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{definition(match[1])})",
        _find_sql_files()[name].read_text(),
    )
