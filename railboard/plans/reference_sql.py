"""Reference SQL (DuckDB) for checking queries, built over the board's reference SQL.

Queries derived from the board state their logic as a template over a
``board`` relation; ``over_board`` supplies the board's own reference SQL
(``train_board.sql``), so each check stays independent of the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def sql_file(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def over_board(template: str) -> str:
    """``template`` with ``{board}`` replaced by the board's reference SQL as a subquery."""
    return template.replace("{board}", "(" + sql_file("train_board") + ")")
