"""Ready-made queries over a folder of tables.

Each query is a function ``(spark, folder, **parameters) -> DataFrame`` that
reads the tables it needs from ``folder`` (``<folder>/<table>.parquet``) and
returns its result lazily.  Where a query's result can also be stated in SQL,
the statement sits beside it as ``<query>.sql`` (DuckDB dialect, over views
named after the tables) and the tests compare the two.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(__file__)


def query_sql(name: str) -> str | None:
    """The SQL statement of query ``name``, or None when it has none."""
    path = os.path.join(SQL_DIR, "sql", f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as handle:
        return handle.read()
