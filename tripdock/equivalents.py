"""DuckDB reference queries that define the expected output of the data folder jobs."""

import inspect
from collections.abc import Callable
from pathlib import Path


def read_equivalent_sql(job: Callable) -> str:
    """Read the ``.sql`` file named after ``job`` from the directory of the job's module.

    The query expects the data folder's tables to be registered as views with the same names.
    """
    return (
        Path(inspect.getfile(job))
        .with_name(f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )
