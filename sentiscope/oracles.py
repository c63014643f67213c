"""Independent DuckDB statements of what some jobs return.

Each ``<job>.sql`` file beside the batch jobs (``plans/sql``) states the
result of the job of the same name over the input tables registered as views
under their own names. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def _fragments() -> dict[str, str]:
    """Shared WITH-clause pieces (files starting with an underscore)."""
    return {p.stem[1:]: p.read_text() for p in SQL_DIR.glob("_*.sql")}


def render(sql: str, fragments: dict[str, str]) -> str:
    for name, body in fragments.items():
        sql = sql.replace("{{" + name + "}}", body.strip())
    return sql


def load_oracles() -> dict[str, str]:
    fragments = _fragments()
    return {p.stem: render(p.read_text(), fragments) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}


ORACLE_SQL = load_oracles()
