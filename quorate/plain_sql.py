"""Reference SQL for the queries, in DuckDB's dialect.

Each ``sql/NAME.sql`` next to a ``queries`` module is a straightforward, unoptimized implementation that the
tests compare with the Spark job. A ``$other`` placeholder expands to ``other.sql`` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its placeholders, so it references only the input tables."""
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{load_statement(match[1])})",
        SQL_FILES[name].read_text(encoding="utf-8"),
    )
