"""Reference SQL of the jobs whose result plain SQL can state.

The statements sit beside the operators as ``operators/sql/<job>.sql``; they
read the tables as views named after them and are used to cross-check the
Spark jobs with DuckDB.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                       "operators", "sql")


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every reference statement."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
