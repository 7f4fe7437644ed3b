"""Expected SQL (DuckDB dialect): independent statements of what some jobs return, used by tests."""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"%%(\w+)%%")


def load(name: str) -> str:
    """The statement in ``<name>.sql``, with ``%%other%%`` includes expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: load(m.group(1)), body)


# Statements that are only building blocks of others.
_PARTS = {"api_orders_latest", "api_orders_by_load"}


def available() -> list[str]:
    """Names of the complete statements in this folder."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir()
             if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in _PARTS)
