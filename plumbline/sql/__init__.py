"""Reference SQL queries for cross-checking job results in DuckDB.

A job whose result can be expressed exactly has a ``<job>.sql`` file next to its module. These
queries favor readability over performance. A ``{{name}}`` or ``{{name: argument}}`` placeholder
expands to the ``<name>.sql`` fragment in this package, with the argument substituted for ``$1``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{\{(\w+)(?::\s*([^{}]+))?\}\}")


def get_job_sql(job: Callable) -> str | None:
    """Return the job's DuckDB query over views named after the input tables, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        expand_placeholders(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def expand_placeholders(sql: str) -> str:
    """Recursively replace the placeholders in a query with their SQL fragments."""

    def render_fragment(match: re.Match) -> str:
        name, argument = match.groups("")
        template = Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
        return expand_placeholders(template.replace("$1", argument))

    return _PLACEHOLDER.sub(render_fragment, re.sub(r"(?m)^--.*\n", "", sql).strip())
