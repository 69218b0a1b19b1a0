"""DuckDB SQL that states what a job returns, kept beside the jobs as tests of them.

Each ``sql/<name>.sql`` file reads the raw tables as views named
``train_users``, ``train_usage``, ``test_users`` and ``test_usage``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


INCLUDE = re.compile(r"@([a-z0-9_]+)@")


def reference_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql`` with ``@other@`` replaced by that file's SQL.

    Includes let a report's SQL start from the SQL of the predictions it
    reports on.
    """
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return INCLUDE.sub(lambda m: reference_sql(m.group(1)), body)


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
