"""Ready-made queries.

Each query is a function ``(spark, base_dir, **params)`` that reads the input
tables from ``base_dir`` (``<base_dir>/<table>.parquet``) and returns a
DataFrame.  Parameters have defaults so that every query also runs as
``query(spark, base_dir)``, e.g. from a scheduler.

Where a query's result can be stated in plain SQL, a ``<query>.sql`` file
beside its module states it over the same tables (as views named after
them), for checking the Spark plan against an independent engine;
:func:`query_sql` returns it with the default parameters filled in.
"""

from __future__ import annotations

import os
from string import Template

# Default parameters of the parameterised queries.
DEFAULT_DAY = "2024-06-07"
DEFAULT_KEYWORD = "red"
DEFAULT_REBUILD_DAYS = ("2024-06-03", "2024-06-10")
DEFAULT_PAGE = 1
DEFAULT_PAGE_SIZE = 20

_HERE = os.path.dirname(__file__)


def query_sql(name: str) -> str | None:
    """The SQL statement of query ``name`` with default parameters, or None."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    days = ", ".join(f"'{d}'" for d in DEFAULT_REBUILD_DAYS)
    return Template(text).safe_substitute(day=DEFAULT_DAY, keyword=DEFAULT_KEYWORD, days=days)


def sql_names() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
