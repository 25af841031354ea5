"""Plain SQL statements of what the queries return, in DuckDB's dialect. The tests compare the two.

A query's twin is ``sql/{function name}.sql`` beside its module. A twin may begin with ``-- uses: a, b`` to
have other statements, from the same folder or from ``tillcast/sql``, put before it as common table expressions.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def _resolve_statement_dependencies(path: Path) -> dict[str, str]:
    """The statements that a file uses, directly or not, each after those that it needs itself."""
    statements = {}
    for names in re.findall(r"^-- uses: (.+)$", path.read_text(), re.MULTILINE):
        for name in names.split(", "):
            used = next(
                option
                for option in (_SHARED_SQL_DIR / f"{name}.sql", path.with_stem(name))
                if option.exists()
            )
            statements |= _resolve_statement_dependencies(used) | {
                name: used.read_text()
            }
    return statements


def build_equivalent_sql(query: Callable) -> str | None:
    """One self-contained statement that gives the rows of ``query``; None if it has no twin."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statements = _resolve_statement_dependencies(path) | {"result": path.read_text()}
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in statements.items())
        + "\nSELECT * FROM result"
    )
