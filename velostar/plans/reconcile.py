"""Where order lines, units and revenue are lost or added between the source and the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.sources.ingest import dedup_order_lines

MEASURES = ("lines", "units", "revenue")


class ReconciliationError(ValueError):
    """The stored fact doesn't hold what the source says it should."""


def _measures() -> list[Column]:
    revenue = F.sum(F.col("unit_price") * F.col("order_qty"))
    return [F.count("*").alias("lines"), F.coalesce(F.sum("order_qty"), F.lit(0)).alias("units"),
            F.coalesce(revenue, F.lit(0)).cast("decimal(38,4)").alias("revenue")]


def reconcile_revenue(detail: DataFrame, header: DataFrame, customer: DataFrame, product: DataFrame,
                      territory: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per stage with the lines, units and revenue that it holds, loses or adds.

    ``source`` less ``no_header`` and ``no_customer`` plus ``repeated_header`` is ``fact``.
    ``superseded`` lines are in the fact although a later version exists; ``no_product``,
    ``no_territory`` and ``no_date`` are in the fact but miss in reports that join these tables.

    Orders learn what they lack first.  Then each line is tagged in one join and summed per
    product and tag, so the product table meets a few rows per product, not every line.
    """
    def known(table: DataFrame, column: str, flag: str) -> DataFrame:
        return table.select(F.col(column)).where(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))

    orders = header.groupBy("sales_order_id").agg(
        F.count("*").alias("copies"), F.max("customer_id").alias("customer_id"),
        F.to_date(F.max("order_date")).alias("date"))
    owners = customer.select("customer_id", "territory_id", F.lit(True).alias("customer")).join(
        known(territory, "territory_id", "territory"), "territory_id", "left")
    orders = orders.join(owners, "customer_id", "left").join(known(calendar, "date", "day"), "date", "left")
    tags = ["copies", "customer", "territory", "day"]
    sums = detail.select("sales_order_id", "product_id", "unit_price", "order_qty").join(
        orders.select("sales_order_id", *tags), "sales_order_id", "left").groupBy("product_id", *tags).agg(*_measures())
    sums = sums.join(known(product, "product_id", "product"), "product_id", "left")

    in_fact = F.when(F.col("customer"), F.col("copies")).otherwise(0)
    times = {
        "source": F.lit(1),
        "superseded": F.lit(1),  # less the current lines, below
        "no_header": F.col("copies").isNull().cast("int"),
        "no_customer": (F.col("copies").isNotNull() & F.col("customer").isNull()).cast("int"),
        "repeated_header": F.greatest(in_fact - 1, F.lit(0)),
        "fact": in_fact,
        "no_product": F.when(F.col("product").isNull(), in_fact).otherwise(0),
        "no_territory": F.when(F.col("territory").isNull(), in_fact).otherwise(0),
        "no_date": F.when(F.col("day").isNull(), in_fact).otherwise(0),
    }

    def stages(factors: dict[str, Column]) -> Column:
        return F.explode(F.array(*(F.struct(F.lit(stage).alias("stage"), factor.cast("bigint").alias("times"))
                                   for stage, factor in factors.items()))).alias("s")

    current = dedup_order_lines(detail).agg(*_measures())
    parts = sums.select(*MEASURES, stages(times)).unionByName(current.select(
        *MEASURES, stages({stage: F.lit(-1 if stage == "superseded" else 0) for stage in times})))
    return parts.groupBy("s.stage").agg(
        *(F.sum(F.col(m) * F.col("s.times")).cast("decimal(38,4)" if m == "revenue" else "bigint").alias(m)
          for m in MEASURES))


def check_against_fact(stages: DataFrame, fact: DataFrame) -> None:
    """Fail if the stored fact's units or revenue differ from the stage ``fact``."""
    expected = stages.where("stage = 'fact'").select("units", "revenue").first()
    found = fact.agg(F.coalesce(F.sum("total_order_quantity"), F.lit(0)).alias("units"),
                     F.coalesce(F.sum("total_sales"), F.lit(0)).alias("revenue")).first()
    if tuple(found) != tuple(expected):
        raise ReconciliationError(f"the fact has {found['units']} units and a revenue of {found['revenue']}; "
                                  f"its sources have {expected['units']} and {expected['revenue']}")
