"""Reference SQL (DuckDB dialect) that states what some queries return.

Each query's SQL lives in a `.sql` file beside the operator code and reads the
lake's tables as views named after them. Shared common table expressions are
kept in `*_cte.sql` files and spliced in where a query names them as
`{name_cte}`.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.endswith("_cte"))


def with_ctes(text: str) -> str:
    """Replace `{name_cte}` placeholders in SQL text with the shared fragments."""

    def splice(match: re.Match) -> str:
        body = (SQL_DIR / f"{match.group(1)}.sql").read_text()
        return "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))

    return re.sub(r"\{(\w+_cte)\}", splice, text)


def reference_sql(name: str) -> str:
    return with_ctes((SQL_DIR / f"{name}.sql").read_text())
