"""Reference SQL of the jobs whose results it can state: one ``<job>.sql`` file beside each job's module."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from ebbtide.plans import audits, balances, behaviour, experiments, features, models, outreach, profiling, sampling, scores, transactions

HERE = Path(__file__).parent
MODULES = (audits, balances, behaviour, experiments, features, models, outreach, profiling, sampling, scores, transactions)

JOBS: dict[str, Callable] = {
    path.stem: next(getattr(module, path.stem) for module in MODULES if hasattr(module, path.stem)) for path in sorted(HERE.glob("*.sql"))
}


def reference_sql(name: str) -> str | None:
    """DuckDB SQL over views named as the tables, or None when the result is not fixed."""
    return (HERE / f"{name}.sql").read_text() if name in JOBS else None
