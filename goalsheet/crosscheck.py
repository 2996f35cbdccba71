"""DuckDB reference queries for cross-checking job results against a second engine."""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_PLANS = _PACKAGE / "plans"
_SHARED_VIEWS_FILE = "shared_views.sql"
# Directories whose queries use another directory's shared views.
_INHERITED_VIEW_DIRS = {_PLANS / "analysis": _PLANS / "ingest"}


def load_sql_statements() -> dict[str, str]:
    """Return a complete SQL statement per job name, over views named after the input tables.

    Each ``<job>.sql`` is prefixed with the shared views of ``plans`` and of its own directory.
    """
    statements = {}
    for path in sorted([*_PLANS.rglob("*.sql"), *_PACKAGE.glob("streaming/*.sql")]):
        if path.name == _SHARED_VIEWS_FILE:
            continue
        statement = path.read_text(encoding="utf-8")
        for directory in (_INHERITED_VIEW_DIRS.get(path.parent, path.parent), _PLANS):
            if (views_path := directory / _SHARED_VIEWS_FILE).exists():
                statement = f"{views_path.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
        statements[path.stem] = statement
    return statements
