"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file reads the input tables as views named
``user_log``, ``user_info``, ``train_pairs``, ``test_pairs`` and
``pair_samples``.  The test suite runs them in DuckDB and compares the
results with the Spark queries of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
