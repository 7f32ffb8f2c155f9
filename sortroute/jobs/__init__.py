"""Named jobs. Each takes ``(spark, root)``, where ``root`` is the folder
holding the tables as ``<name>.parquet``, and returns a DataFrame.

Jobs with a reference statement in SQL (for DuckDB, over views named like
the tables) keep it beside their code as ``<job name>.sql``; ``reference_sql``
loads it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    """The DuckDB statement of what job ``name`` returns, if one exists."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
