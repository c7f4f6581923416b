"""Grouping operators: static pivots, shares of a parent, trailing windows and
period-over-period comparisons."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.rules import percent_text
from velostar.operators.joins import join_null_safe


def column_name_for(value: str) -> str:
    """Column name of a pivoted value: lower case, other characters as ``_``."""
    return re.sub(r"[^0-9a-z]+", "_", value.strip().lower()).strip("_") or "blank"


def category_pivot(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str],
                   measure: str) -> DataFrame:
    """One row per ``keys`` group with one zero-filled column per listed value.

    A static pivot: the values are given, so no discovery job runs, and it is
    planned as a single hash aggregate of conditional sums.  Values are matched
    exactly (case and spaces count); rows of unlisted or null values still make
    their group appear, with zeros.
    """
    aggs = [F.coalesce(F.sum(F.when(F.col(column) == F.lit(v), F.col(measure))), F.lit(0))
            .cast("bigint").alias(column_name_for(v)) for v in values]
    return df.groupBy(*keys).agg(*aggs)


def share_of_parent(df: DataFrame, parent: Sequence[str], measures: Sequence[str],
                    total: str = "territory_total_quantity",
                    parent_total: str = "country_region_total_quantity",
                    share: str = "territory_share_within_country") -> DataFrame:
    """Add the row total of ``measures``, its parent's total and the percentage text.

    The parent total is a window sum over ``parent`` without ordering, i.e. the
    whole partition; input here is already aggregated to one row per child.
    """
    row_total = None
    for m in measures:
        row_total = F.col(m) if row_total is None else row_total + F.col(m)
    out = df.withColumn(total, row_total.cast("bigint"))
    out = out.withColumn(parent_total,
                         F.sum(total).over(Window.partitionBy(*parent)).cast("bigint"))
    return out.withColumn(share, percent_text(F.col(total), F.col(parent_total)))


def trailing_period_totals(df: DataFrame, anchor: Column, keys: Sequence[str], date: str,
                           values: dict[str, Column], months: int = 12,
                           current: str = "current", prior: str = "prior") -> DataFrame:
    """Current and prior trailing-window sums of several values per ``keys``, in one pass.

    The current window is ``(anchor - months, anchor]`` and the prior one
    ``(anchor - 2*months, anchor - months]``, shifting by calendar months with
    the day clamped to the month end.  Output columns are ``{current}_{name}``
    and ``{prior}_{name}`` for each entry of ``values``, 0 when no row falls in
    the window; rows outside both windows still form their group.
    """
    d = F.col(date)
    lo1 = F.add_months(anchor, -months)
    lo2 = F.add_months(anchor, -2 * months)
    in_cur = (d > lo1) & (d <= anchor)
    in_pri = (d > lo2) & (d <= lo1)
    aggs = []
    for name, value in values.items():
        aggs.append(F.coalesce(F.sum(F.when(in_cur, value)), F.lit(0)).alias(f"{current}_{name}"))
        aggs.append(F.coalesce(F.sum(F.when(in_pri, value)), F.lit(0)).alias(f"{prior}_{name}"))
    return df.groupBy(*keys).agg(*aggs)


def previous_period(df: DataFrame, keys: Sequence[str], period: str, measures: Sequence[str],
                    prefix: str = "prior_") -> DataFrame:
    """Attach each measure of the same group's immediately preceding period.

    ``period`` is an integer (a year, a fiscal year, a quarter index).  The
    preceding period is ``period - 1`` exactly, so a gap gives null rather than
    an older value; this is an equi-join on the shifted key, not a window, so
    a large group never lands in one task.  Null group keys match each other.
    """
    prev = df.select(*[F.col(k) for k in keys], (F.col(period) + 1).alias(period),
                     *[F.col(m).alias(prefix + m) for m in measures])
    return join_null_safe(df, prev, [*keys, period], "left")
