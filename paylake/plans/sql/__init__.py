"""DuckDB statements of what queries return, one file per query, used by the tests.

``{fact}`` in a statement stands for the views of ``_fact.sql``, which build the money-in fact from the source tables.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    return _text(name).replace("{fact}", _text("_fact"))


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and p.name[0] != "_")
