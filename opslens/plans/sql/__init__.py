"""Independent SQL for the jobs whose result plain SQL can state, one file per job.

Each file is independent DuckDB SQL over the snapshot tables registered as
views under their table names; the test suite compares it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
