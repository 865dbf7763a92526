"""How many tasks a shuffle is dealt to."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
# A small table is not spread over more tasks than this leaves rows for.
LEAST_ROWS = 50_000


def task_count(n_rows: int, cores: int, rows_per_task: int) -> int:
    """Tasks for ``n_rows`` rows: one for each ``rows_per_task``, and one a core if that leaves enough for each."""
    least = min(LEAST_ROWS, rows_per_task)
    return max(1, math.ceil(n_rows / rows_per_task), min(cores, math.ceil(n_rows / least)))


def deal(df: DataFrame, *keys: str, rows_per_task: int | None = None, n_rows: int | None = None) -> DataFrame:
    """The rows, hashed by ``keys`` to tasks of about ``rows_per_task`` (``ROWS_PER_TASK``) rows.

    What a task sorts and groups then takes the same memory however large the
    table is; shuffles sized in bytes put millions of narrow rows in one task.
    Without ``n_rows`` the rows are counted first."""
    n = df.count() if n_rows is None else n_rows
    return df.repartition(task_count(n, df.sparkSession.sparkContext.defaultParallelism, rows_per_task or ROWS_PER_TASK), *keys)
