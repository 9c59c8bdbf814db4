"""How many rows Spark sends to a Python worker at a time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows with whole texts are far larger than those that Spark's own default is made for.
TEXTS = 1000


def limit_batches(spark: SparkSession, rows: int = TEXTS) -> int:
    """From now on, jobs of the session send at most ``rows`` rows at a time; returns the limit before."""
    before = int(spark.conf.get(_ROWS))
    spark.conf.set(_ROWS, min(rows, before) if before > 0 else rows)
    return before


@contextmanager
def text_batches(spark: SparkSession, rows: int = TEXTS) -> Iterator[None]:
    """As ``limit_batches``, for jobs that run inside only; the session's setting comes back after."""
    before = limit_batches(spark, rows)
    try:
        yield
    finally:
        spark.conf.set(_ROWS, before)
