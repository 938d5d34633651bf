"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the job modules is a DuckDB query over the input
tables registered as views under their own names.  Tests run it and compare
its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every reference query shipped with the package."""
    out = {}
    for entry in resources.files("muniflow.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
