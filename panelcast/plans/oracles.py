"""DuckDB SQL that states what a job returns, for the jobs where plain SQL can.

Each statement lives in ``sql/<job>.sql`` beside the jobs and runs over the
tables registered as views under their own names. Tests compare each job
with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
