"""Reference SQL of the deterministic jobs, one file per job, for checking them.

Each file is plain SQL over the source tables registered under their own
names (``shop_orders``, ``order_lines`` …).  It states the result with
exact arithmetic: money in integer cents and quantile edges from integer
positions, so it can be compared value for value with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
