"""Ready-to-run jobs: each reads the tables of a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir)`` and reads whole tables; the
parameters it fixes (dates, rates, caps) are the business defaults and are
arguments of the operators it calls. Some jobs have a DuckDB statement of the
same result beside them in ``sql/``, used by the tests as an independent check.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns, over views named after the tables."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
