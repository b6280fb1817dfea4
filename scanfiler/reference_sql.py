"""DuckDB SQL that states what some jobs return, used to test them.

Each ``scanfiler/sql/<job>.sql`` file computes the expected result of the job
of the same name over the archive's tables, registered as views under their
table names. Jobs whose results depend on reading PDF bytes have no such file;
they are tested against plain-Python computations instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
