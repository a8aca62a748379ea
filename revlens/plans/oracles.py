"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<name>.sql`` file computes the query of the same name over the raw
tables registered as views under their table names.  Some files refer to
others with ``{{name}}`` placeholders, expanded here into CTE-ready text.
"""

from __future__ import annotations

import re
from importlib import resources


def _raw(name: str) -> str:
    return resources.files("revlens.plans").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with every ``{{other}}`` replaced by ``(<other's SQL>)``."""
    sql = _strip_comments(_raw(name))
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + reference_sql(m.group(1)) + ")", sql)


def available() -> list[str]:
    folder = resources.files("revlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
