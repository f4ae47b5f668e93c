"""Independent SQL statements of what the pipelines return, for checking them with DuckDB.

Each ``<query>.sql`` file states one query's result over views named after
the input tables.  A statement may use another as a subquery by writing
``{{other_query}}``.  The SQL is written separately from the DataFrame code
so that a misreading shared by both is less likely.
"""

from __future__ import annotations

import re
from importlib import resources

_REF = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The SQL of ``name`` with every ``{{other}}`` replaced by that statement in parentheses."""
    text = _raw(name)
    return _REF.sub(lambda m: "(" + statement(m.group(1)) + ")", text).strip().rstrip(";")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
