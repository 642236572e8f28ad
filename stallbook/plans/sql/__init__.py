"""Reference DuckDB SQL over the input tables, used by the tests to verify each dataset.

Each file is named after what it computes and can include another as a subquery with a `$name` placeholder.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Return a self-contained SQL statement, recursively expanding placeholders into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{render_statement(match[1])})", template
    )
