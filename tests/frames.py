"""Building small DataFrames with the declared schemas from partial rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from velostar.schemas import FACT_SALES, SOURCE_SCHEMAS


def frame(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; missing columns are null, numbers become decimals where declared."""
    out = []
    for r in rows:
        values = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is not None and isinstance(f.dataType, DecimalType) and not isinstance(v, Decimal):
                v = Decimal(str(v))
            values.append(v)
        out.append(tuple(values))
    return spark.createDataFrame(out, schema)


def source(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return frame(spark, SOURCE_SCHEMAS[name], rows)


def fact(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Fact rows; ``total_sales`` defaults to price times quantity."""
    full = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("sales_order_detail_id", i + 1)
        r.setdefault("sales_order_id", i + 1)
        if "total_sales" not in r and r.get("unit_price") is not None \
                and r.get("total_order_quantity") is not None:
            r["total_sales"] = Decimal(str(r["unit_price"])) * r["total_order_quantity"]
        full.append(r)
    return frame(spark, FACT_SALES, full)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
