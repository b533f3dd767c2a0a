"""Expected-result SQL (DuckDB dialect) stating what some jobs return, for testing them.

Each file reads the tables as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
