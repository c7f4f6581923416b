"""Reusable DataFrame operators: each takes lazy DataFrames and returns one."""

from velostar.operators.aggregates import (
    category_pivot,
    column_name_for,
    previous_period,
    share_of_parent,
    trailing_period_totals,
)
from velostar.operators.joins import broadcast_if_small, join_null_safe
from velostar.operators.cooccurrence import cooccurrence_counts
from velostar.operators.ordering import cumulative_share, dense_index, top_k_per_group
from velostar.operators.spreading import spread, tasks_for
from velostar.operators.versions import distinct_rows, latest_per_key
from velostar.operators.series import daily_series_with_trailing_sum

__all__ = [
    "category_pivot", "column_name_for", "previous_period", "share_of_parent",
    "trailing_period_totals", "cumulative_share", "dense_index", "top_k_per_group",
    "cooccurrence_counts", "distinct_rows",
    "latest_per_key", "daily_series_with_trailing_sum", "join_null_safe", "broadcast_if_small",
    "spread", "tasks_for",
]
