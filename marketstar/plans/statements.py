"""Independently written SQL statements of the models and reports.

Each ``sql/<name>.sql`` file states in plain SQL what the DataFrame job of
the same name returns, reading the raw tables under their own names and the
models under theirs. ``statement`` prefixes the models a statement reads as
common table expressions, so the result runs on any SQL engine that has the
raw tables, for example DuckDB in the tests.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

from marketstar.plans.star import MODEL_ORDER

SQL_DIR = Path(__file__).with_name("sql")
# Statements of jobs outside the plans package live beside their own code.
SQL_DIRS = (SQL_DIR, Path(__file__).parent.parent / "streaming" / "sql")
MODEL_NAMES = tuple(name for name, _ in MODEL_ORDER)


@lru_cache(maxsize=None)
def body(name: str) -> str:
    for folder in SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text().strip().rstrip(";")
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.stem for folder in SQL_DIRS for p in folder.glob("*.sql"))


def _models_read(text: str) -> set[str]:
    return {m for m in MODEL_NAMES if re.search(rf"\b{m}\b", text)}


def statement(name: str) -> str:
    """The self-contained SQL of ``name`` over the raw tables."""
    main = body(name)
    needed: set[str] = set()
    pending = _models_read(main) - {name}
    while pending:
        model = pending.pop()
        if model in needed:
            continue
        needed.add(model)
        pending |= _models_read(body(model)) - needed - {model}
    ordered = [m for m in MODEL_NAMES if m in needed]
    if not ordered:
        return main
    ctes = ",\n".join(f"{m} AS (\n{body(m)}\n)" for m in ordered)
    own = main.removeprefix("WITH ")  # a statement may name parts of its own
    return f"WITH {ctes}{'' if own == main else ','}\n{own}"
