"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` file reads the raw-line tables as views named after
them (``corpus_lines``, ``flow_log``, ...).  The files are written
independently of the Spark plans and serve as executable specifications in
the test suite.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("skein.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files("skein.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
