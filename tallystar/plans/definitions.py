"""Reference SQL definitions of each job's output, in the DuckDB dialect.

Each definition is in the ``sql`` directory next to its job. They favor obvious correctness over scalability,
and the tests compare every job against them. They reference a dataset's tables by name.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_SHARED_CTES_PATH = _PACKAGE_DIR / "plans" / "sql" / "shared_terms.sql"

#: Jobs that are alternative implementations of another job and reuse its definition.
_DEFINITION_ALIASES = {"star_in_database": "star_build_from_staging"}


def _files() -> dict[str, Path]:
    paths = {
        path.stem: path
        for path in sorted(_PACKAGE_DIR.rglob("sql/*.sql"))
        if path != _SHARED_CTES_PATH
    }
    return paths | {
        alias: paths[target] for alias, target in _DEFINITION_ALIASES.items()
    }


def list_definition_names() -> list[str]:
    """Return the names accepted by :func:`load_sql_definition`."""
    return list(_files())


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to form a self-contained statement."""
    return f"{_SHARED_CTES_PATH.read_text('utf-8')}SELECT * FROM (\n{query}\n)"


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition, including the shared CTEs."""
    return with_shared_ctes(_files()[name].read_text("utf-8"))
