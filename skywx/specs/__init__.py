"""Unoptimized reference SQL that specifies the expected output of the jobs.

Each statement is stored next to its job's code as ``<job>.sql``, uses the DuckDB dialect, and references the input
tables by name. A ``$name`` placeholder expands to the shared subquery ``<name>.sql`` in this directory.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def load_sql_statements() -> dict[str, str]:
    """Return the rendered SQL statement of every job that has one, keyed by job name."""
    files = sorted(
        path for path in _SQL_DIR.parent.rglob("*.sql") if path.parent != _SQL_DIR
    )
    return {path.stem: _render_sql_template(path) for path in files}


def _render_sql_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            name: f"({_render_sql_template(_SQL_DIR / f'{name}.sql')})"
            for name in template.get_identifiers()
        }
    )
