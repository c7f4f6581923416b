"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, BinaryType

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    Group keys such as a null category are real groups in the reports, so a
    plain ``=`` join would lose them.  The right side's key columns are dropped.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                       for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _threshold_bytes(text: str) -> int:
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", text)
    if not m or m.group(2).lower() not in _UNITS:
        return -1
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` hinted for broadcast when its counted size fits the broadcast threshold.

    Meant for stored (checkpointed) tables, whose size Spark cannot estimate
    from a file listing: the rows are counted, which is one cheap job over the
    stored copy, and multiplied by a conservative row width.  Above
    ``spark.sql.autoBroadcastJoinThreshold`` (or when it is disabled) ``df`` is
    returned unchanged and Spark picks a shuffle join.
    """
    limit = _threshold_bytes(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    if limit <= 0:
        return df
    width = 16 + sum(48 if isinstance(f.dataType, (StringType, BinaryType)) else 8
                     for f in df.schema.fields)
    return F.broadcast(df) if df.count() * width <= limit else df
