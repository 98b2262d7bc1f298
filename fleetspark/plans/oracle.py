"""Reference SQL for the queries whose result SQL can state, run in DuckDB.

``reference_sql()`` maps a query name to its SQL text (``sql/<name>.sql``).
The SQL reads the tables as views named after them; ``duckdb_views`` creates
those views over a folder of Parquet tables. Used to test the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as fh:
                out[name[:-4]] = fh.read()
    return out


def duckdb_views(con, data_dir: str) -> None:
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            path = os.path.join(data_dir, name).replace("'", "''")
            con.execute(f"CREATE OR REPLACE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
