"""Gap-free daily series with trailing sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.operators.joins import join_null_safe


def daily_series_with_trailing_sum(df: DataFrame, keys: Sequence[str], day: str, value: str,
                                   days: int = 28, day_out: str = "order_day",
                                   value_out: str = "day_value",
                                   trailing_out: str = "trailing_value") -> DataFrame:
    """Per key, one row per calendar day from its first to its last day, with the
    day's sum of ``value`` (0 when none) and the sum over the trailing ``days``
    days including the day itself.

    The daily sums are aggregated first (map-side combine), so the window only
    ever sees one row per key and day, bounded by the calendar.
    """
    daily = df.groupBy(*keys, F.col(day).alias(day_out)).agg(F.sum(value).alias("_v"))
    bounds = daily.groupBy(*keys).agg(F.min(day_out).alias("_lo"), F.max(day_out).alias("_hi"))
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(day_out))
    filled = join_null_safe(spine, daily, [*keys, day_out], "left").withColumn(
        value_out, F.coalesce(F.col("_v"), F.lit(0)).cast("decimal(38,4)"))
    w = (Window.partitionBy(*keys).orderBy(F.unix_date(F.col(day_out)))
         .rangeBetween(-(days - 1), 0))
    return filled.withColumn(trailing_out, F.sum(value_out).over(w).cast("decimal(38,4)")).select(
        *keys, day_out, value_out, trailing_out)
