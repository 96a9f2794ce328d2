"""Reference SQL for DuckDB stating what several jobs return, used to test them.

Each ``<name>.sql`` file beside the jobs reads the shop's tables as views named after them and
computes one job's result with its default parameters.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``shoplens/plans/<name>.sql``."""
    return resources.files("shoplens.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
