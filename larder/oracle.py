"""Independent DuckDB SQL for reports whose result plain SQL can state.

Each statement reads the raw input tables registered as views under their
own names and must return the same rows as the matching job in
:mod:`larder.jobs`.  The tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "plans"


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = _load()
