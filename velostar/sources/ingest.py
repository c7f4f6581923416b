"""Ingestion of raw order lines and headers into staging, with a quarantine.

Each ingest reads its input once and writes it once: every row is tagged
``accepted`` or ``quarantined`` and the output is partitioned on that tag, so
the staging table is the ``accepted`` partition and the quarantine table the
``quarantined`` one (which also carries the rejection ``reason``).  Accepted
plus quarantined rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators.versions import latest_per_key
from velostar.schemas import SALES_ORDER_DETAIL, SALES_ORDER_HEADER
from velostar.sources.tables import enforce_schema, read_any

STATUS = "ingest_status"


def _first_missing(columns: list[str]) -> Column:
    expr = None
    for c in columns:
        cond = F.col(c).isNull()
        reason = F.lit(f"missing {c}")
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def _split_write(tagged: DataFrame, path: str) -> None:
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    tagged.withColumn(STATUS, status).write.mode("overwrite").partitionBy(STATUS).parquet(path)


def staged(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The accepted rows of an ingest written to ``path``."""
    return spark.read.parquet(path).where(F.col(STATUS) == "accepted").select(*columns)


def quarantined(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rejected rows of an ingest written to ``path``, with their reason."""
    return spark.read.parquet(path).where(F.col(STATUS) == "quarantined").select(
        *columns, "reason")


def ingest_order_lines(lines: DataFrame, path: str) -> DataFrame:
    """Stage usable order lines and quarantine lines missing product, price or quantity.

    The input must have the declared line schema.  Zero or negative quantities,
    unknown products and repeated lines are all accepted unchanged; the reason
    names the first missing field in the order product, price, quantity.
    """
    lines = enforce_schema(lines, SALES_ORDER_DETAIL, "order lines")
    cols = SALES_ORDER_DETAIL.fieldNames()
    _split_write(lines.withColumn("reason", _first_missing(
        ["product_id", "unit_price", "order_qty"])), path)
    return staged(lines.sparkSession, path, cols)


def ingest_order_headers(headers: DataFrame, calendar: DataFrame, path: str) -> DataFrame:
    """Stage distinct order headers and quarantine those without a usable order date.

    A header is rejected with ``missing order_date`` when the date is null and
    with ``order_date outside calendar`` when its day is not a calendar date.
    Everything else (unknown customers or territories, any status) is accepted
    unchanged; identical re-sent rows count once.
    """
    headers = enforce_schema(headers, SALES_ORDER_HEADER, "order headers")
    cols = SALES_ORDER_HEADER.fieldNames()
    days = calendar.select(F.col("date").alias("_day"), F.lit(True).alias("_known"))
    h = headers.dropDuplicates().join(days, F.to_date("order_date") == F.col("_day"), "left")
    reason = (F.when(F.col("order_date").isNull(), F.lit("missing order_date"))
              .when(F.col("_known").isNull(), F.lit("order_date outside calendar")))
    _split_write(h.select(*cols, reason.alias("reason")), path)
    return staged(headers.sparkSession, path, cols)


def integrate_orders(spark: SparkSession, exports: dict[str, tuple[str, str]], path: str) -> DataFrame:
    """Unite the order exports of several systems in one staging table.

    ``exports`` gives each system's name with the path and format of its export.  All are
    read under the declared header schema, and a value that doesn't fit ends the job.
    Identical rows of one system count once.
    """
    orders = None
    for name, (place, fmt) in exports.items():
        options = {"mode": "FAILFAST"} if fmt in ("csv", "json") else None
        rows = read_any(spark, place, fmt, SALES_ORDER_HEADER, options).select(F.lit(name).alias("source_name"), "*")
        orders = rows if orders is None else orders.unionByName(rows)
    orders.distinct().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedup_order_lines(lines: DataFrame) -> DataFrame:
    """One current version per line id: the latest ``modified_date``, then the larger
    quantity (nulls lowest); identical copies count once.

    Running it on its own output returns the same rows.
    """
    return latest_per_key(lines, ["sales_order_detail_id"], ["modified_date", "order_qty"])
