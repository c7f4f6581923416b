"""Choosing one version of a row among re-sent copies and corrections.

Both operators are plain hash aggregations, so Spark combines map-side before
the shuffle: a key repeated across a third of the input collapses to one row
per map task instead of landing whole in a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column count once."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]
                   ) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order_cols`` (nulls lowest).

    Remaining ties are broken by the rest of the row, so the result does not
    depend on input order or on how often an identical row repeats.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          F.struct(*rest).alias("_row"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best._row.*").select(*df.columns)
