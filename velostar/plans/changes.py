"""Which sales fact rows differ between two states of the order lines.

A state is stored once, in parts by ranges of order ids, with a fingerprint for each part.
All lines of an order are in one part, and so is all that makes up a fact row.  Comparing
two states reads their fingerprints, which are a few rows, and then only the parts whose
fingerprints differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.plans.warehouse import build_fact_sales
from velostar.schemas import FACT_KEY

#: The columns of a line that the fact depends on.
_LINE = ["sales_order_detail_id", "sales_order_id", "product_id", "unit_price", "order_qty"]


def store_state(lines: DataFrame, path: str, orders_per_part: int) -> None:
    """Store a state of the order lines with the fingerprints of its parts.

    States that are to be compared need the same ``orders_per_part``.  A fingerprint is the
    number of lines with two sums of line hashes: neither the order of rows nor the split
    into files matters, and repeated lines do.
    """
    part = F.floor(F.col("sales_order_id") / orders_per_part).alias("part")
    lines.select(*_LINE, part).hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy(
        "part").parquet(f"{path}/lines")
    stored = lines.sparkSession.read.parquet(f"{path}/lines")
    sums = [F.sum(F.xxhash64(F.lit(seed), *_LINE).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    stored.groupBy("part").agg(F.count("*").alias("lines"), *sums).coalesce(1).write.mode("overwrite").parquet(
        f"{path}/fingerprints")


def changed_parts(spark: SparkSession, old_path: str, new_path: str) -> list[int]:
    """The parts that differ between two stored states, or that only one has."""
    old, new = (spark.read.parquet(f"{path}/fingerprints") for path in (old_path, new_path))
    differ = old.exceptAll(new).unionAll(new.exceptAll(old)).where("part is not null")
    return [row["part"] for row in differ.select("part").distinct().collect()]  # numbers of parts, not of rows


def fact_changes(old_path: str, new_path: str, header: DataFrame, customer: DataFrame) -> DataFrame:
    """Fact rows that were added, removed or changed from one stored state to another."""
    spark = header.sparkSession
    parts = changed_parts(spark, old_path, new_path)
    facts = []
    for side, path in (("old", old_path), ("new", new_path)):
        lines = spark.read.parquet(f"{path}/lines").where(F.col("part").isin(parts))
        facts.append(build_fact_sales(lines, header, customer).withColumn("side", F.lit(side)))
    totals = F.struct("total_order_quantity", "total_sales")
    # Grouping, unlike a join, matches null keys too.
    pairs = facts[0].unionByName(facts[1]).groupBy(*FACT_KEY).agg(
        *(F.max(F.when(F.col("side") == side, totals)).alias(side) for side in ("old", "new")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .otherwise("changed"))
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *FACT_KEY, change.alias("change"),
        F.col("old.total_order_quantity").alias("old_quantity"), F.col("new.total_order_quantity").alias("new_quantity"),
        F.col("old.total_sales").alias("old_sales"), F.col("new.total_sales").alias("new_sales"))
