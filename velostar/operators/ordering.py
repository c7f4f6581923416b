"""Ranking operators that stay distributed.

``top_k_per_group`` uses a ``row_number`` window followed by a ``<= k`` filter:
Spark plans this with a per-partition group limit below the shuffle, so each
map task forwards at most ``k`` rows per group and a large group never has to
be sorted whole in one task.

``cumulative_share`` is a running total over a global order, and
``dense_index`` numbers rows in a global order the same way.  A plain window
without ``partitionBy`` would move every row into one task; instead the rows
are range-partitioned on the order, each partition computes its local running
sum, and a per-partition offset (one row per partition) is added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.session import prepare_checkpoints


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order_cols`` order, numbered 1..k.

    ``order_cols`` should end in a unique column so that ties are repeatable.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def _running_sum(df: DataFrame, value: Column, order_cols: Sequence[Column], running: str,
                 num_partitions: int | None) -> DataFrame:
    """``df`` with the running sum of ``value`` in ``order_cols`` order, computed per range
    partition plus the total of all partitions before it."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: ranges come from a sample, so a second run could cut them elsewhere.
    ranged = df.repartitionByRange(n, *order_cols).withColumn(
        "_part", F.spark_partition_id()).withColumn("_value", value)
    prepare_checkpoints(spark)
    ranged = ranged.checkpoint()
    local = ranged.withColumn(
        "_local", F.sum("_value").over(
            Window.partitionBy("_part").orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # One row per partition: its total and the sum of all partitions before it.
    parts = ranged.groupBy("_part").agg(F.sum("_value").alias("_part_total"))
    offsets = parts.select(
        "_part",
        F.coalesce(F.sum("_part_total").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_part").withColumn(
        running, F.col("_offset") + F.col("_local"))
    return out.drop("_part", "_value", "_local", "_offset")


def cumulative_share(df: DataFrame, value: str, order_cols: Sequence[Column],
                     running: str = "running_total", share: str = "cumulative_share",
                     num_partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` in ``order_cols`` order, and its share of the grand total.

    ``order_cols`` must give a strict total order (end in a unique key).  The
    share is null when the grand total is not positive.
    """
    out = _running_sum(df, F.col(value), order_cols, running, num_partitions).withColumn(
        "_grand", df.agg(F.sum(value)).scalar())
    out = out.withColumn(share, F.when(F.col("_grand") > 0, F.col(running).cast("double")
                                       / F.col("_grand").cast("double")))
    return out.drop("_grand")


def dense_index(df: DataFrame, order_cols: Sequence[Column], index: str = "row_index",
                num_partitions: int | None = None) -> DataFrame:
    """``df`` with column ``index`` numbering its rows 0, 1, 2, ... in ``order_cols`` order.

    ``order_cols`` must give a strict total order.  Like ``cumulative_share``
    this never moves all rows into one task.
    """
    out = _running_sum(df, F.lit(1).cast("bigint"), order_cols, "_n", num_partitions)
    return out.withColumn(index, F.col("_n") - 1).drop("_n")
