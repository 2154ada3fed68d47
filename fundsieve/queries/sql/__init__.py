"""Reference SQL that defines the expected results of the named queries, written for DuckDB.

The statements favour obvious correctness over speed, and the tests compare the queries against
them. In a file, ``${name}`` expands to the query in ``name.sql`` or the fragment in
``parts/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_expected_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def get_expected_sql(name: str) -> str:
    """Load the reference SQL for the named query, expanding placeholders recursively."""
    path = f"{name}.sql" if has_expected_sql(name) else f"parts/{name}.sql"
    template = files(__name__).joinpath(path).read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_expected_sql(match[1])})", template
    )
