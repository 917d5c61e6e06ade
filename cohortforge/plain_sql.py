"""Reference queries in plain DuckDB SQL, used to validate job results and not designed to scale.

Each statement is stored in ``sql/<name>.sql`` next to its job. It references source tables by name, and
``${other}`` expands to the statement of that name as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def list_statement_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its ``${other}`` references."""
    sql = list_statement_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
