"""Dealing large tables over as many tasks as their rows need.

Spark merges small shuffle partitions at run time, by their compressed size, and never makes more
of them than ``spark.sql.shuffle.partitions`` says, so what one task holds grows with the table.
These helpers fix the number for tables that are too large for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task joins or groups at once.
ROWS_PER_TASK = 1 << 18


def tasks_for(spark: SparkSession, rows: int) -> int:
    """One task for each core, or more if ``rows`` need them."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df``, dealt by ``keys`` over as many tasks as its rows need, if one task can't hold them.

    A join or grouping on these keys (or on more) goes on with the same tasks.  ``rows`` is the
    size of ``df``; without it the rows are counted, which is quick for stored tables.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(tasks_for(df.sparkSession, rows), *keys) if rows > ROWS_PER_TASK else df
