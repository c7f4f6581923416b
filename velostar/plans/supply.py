"""Where stock should go, when it ran out, and when demand moved to a new level."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.plans.product_updates import validate_updates
from velostar.plans.reports import latest_sales_date, product_quarterly_sales
from velostar.plans.warehouse import Warehouse
from velostar.session import prepare_checkpoints


def allocate_stock_by_territory(wh: Warehouse, months: int = 12) -> DataFrame:
    """Each product's stock divided over the territories in proportion to their recent demand.

    Demand is the units ordered in the last ``months`` months up to the latest sale.  Whole
    units are divided by largest remainder: exact shares are rounded down, and what is left
    goes to the largest fractions, ties to the smaller territory id.  The stock of a product
    without demand stays in one row without a territory.
    """
    sales = wh.fact_sales.withColumn("latest", latest_sales_date(wh).scalar()).where(
        (F.col("order_date") > F.add_months("latest", -months)) & (F.col("order_date") <= F.col("latest")))
    demand = (sales.groupBy("product_id", "territory_id").agg(F.sum("total_order_quantity").alias("demand_units"))
              .where("demand_units > 0").join(wh.dim_territory.select("territory_id"), "territory_id"))
    stock = wh.dim_product.where("inventory_quantity > 0").select(
        "product_id", F.col("inventory_quantity").cast("decimal(19,0)").alias("stock"))
    # The window holds one row per territory at most.
    product = Window.partitionBy("product_id")
    shares = stock.join(demand, "product_id", "left").withColumn("total", F.sum("demand_units").over(product))
    shares = shares.withColumn("whole", F.expr("stock * demand_units div total")).withColumn(
        "rest", F.expr("stock * demand_units % total"))
    left_over = F.col("stock") - F.sum("whole").over(product)
    place = F.row_number().over(product.orderBy(F.desc("rest"), "territory_id"))
    return shares.select(
        "product_id", "territory_id", F.coalesce("demand_units", F.lit(0)).cast("bigint").alias("demand_units"),
        F.when(F.col("total").isNull(), F.col("stock")).otherwise(
            F.col("whole") + (place <= left_over).cast("int")).cast("bigint").alias("allocated_units"))


def stock_run_outs(lines: DataFrame, header: DataFrame, products: DataFrame, updates: DataFrame,
                   calendar: DataFrame) -> DataFrame:
    """For each stock count, what was sold until the next one and when the stock ran out.

    ``lines`` has every order line once.  A sale belongs to its product's latest count before
    it.  ``sold_out_at`` is the first instant at which the units sold since the count reach the
    counted stock, and ``short_units`` what was ordered beyond it.

    A product may have a large share of all sales, so no window spans its whole history: sales
    are added up within each day, and windows over one row per product and day carry counts
    and totals on from day to day.
    """
    valid = validate_updates(products, updates).where("reason IS NULL AND inventory_quantity IS NOT NULL")
    counts = valid.groupBy("product_id", F.col("changed_at").alias("counted_at")).agg(
        F.max(F.struct("update_id", "inventory_quantity"))["inventory_quantity"].alias("counted_stock"))
    orders = header.select("sales_order_id", F.col("order_date").alias("at")).distinct()
    orders = orders.join(calendar.select("date"), F.to_date("at") == F.col("date"), "left_semi")
    sales = lines.join(orders, "sales_order_id").groupBy("product_id", "at").agg(
        F.coalesce(F.sum("order_qty"), F.lit(0)).alias("units"))
    prepare_checkpoints(lines.sparkSession)
    sales = sales.checkpoint()  # read several times below

    # The latest count before each sale: of the same day, or else of an earlier one.
    events = sales.unionByName(counts.select("product_id", F.col("counted_at").alias("at"), "counted_at"),
                               allowMissingColumns=True).withColumn("day", F.to_date("at"))
    by_day = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("product_id", "day").agg(F.max("counted_at").alias("newest")).select(
        "product_id", "day", F.max("newest").over(by_day).alias("carried"))
    # At one instant the sale comes first: a count holds for later sales only.
    in_day = Window.partitionBy("product_id", "day").orderBy("at", F.col("counted_at").asc_nulls_first())
    sold = events.withColumn("own", F.max("counted_at").over(in_day)).where("units IS NOT NULL").join(
        days, ["product_id", "day"]).select(
        "product_id", "day", "at", "units", F.coalesce("own", "carried").alias("counted_at"))

    # Units sold since the count, up to each sale.
    period = Window.partitionBy("product_id", "counted_at").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = sold.groupBy("product_id", "counted_at", "day").agg(F.sum("units").alias("in_day")).select(
        "product_id", "counted_at", "day", F.coalesce(F.sum("in_day").over(period), F.lit(0)).alias("before"))
    so_far = F.sum("units").over(Window.partitionBy("product_id", "counted_at", "day").orderBy("at"))
    sold = sold.withColumn("in_day", so_far).join(before, ["product_id", "counted_at", "day"]).join(
        counts, ["product_id", "counted_at"])
    results = sold.groupBy("product_id", "counted_at").agg(
        F.sum("units").alias("sold"),
        F.min(F.when(F.col("before") + F.col("in_day") >= F.col("counted_stock"), F.col("at"))).alias("empty_at"))
    units = F.coalesce("sold", F.lit(0)).cast("bigint")
    return counts.join(results, ["product_id", "counted_at"], "left").select(
        "product_id", "counted_at", "counted_stock", units.alias("units_sold"),
        F.when(F.col("counted_stock") <= 0, F.col("counted_at")).otherwise(F.col("empty_at")).alias("sold_out_at"),
        F.greatest(units - F.col("counted_stock"), F.lit(0)).cast("bigint").alias("short_units"))


def split_levels(units: list[int], penalty: int = 3) -> list[int]:
    """The lengths of the levels that a series of whole numbers is best split into.

    A split costs the squared differences from each level's mean, and for each further level
    ``penalty`` times the mean squared step between neighbours.  Of equal costs, fewer levels
    win, then the split whose first differing level is shorter.  Costs are compared as whole
    numbers: all are multiplied by what divides every level length and the number of steps.
    """
    n = len(units)
    scale = math.lcm(*range(1, n + 1)) * max(n - 1, 1)
    further = penalty * sum((a - b) ** 2 for a, b in zip(units, units[1:])) * scale // max(n - 1, 1)
    best: list[tuple[int, int, tuple[int, ...]]] = [(-further, 0, ())]  # of the series' ends, longest first
    for start in range(n - 1, -1, -1):
        total = squares = 0
        options = []
        for length in range(1, n - start + 1):
            value = units[start + length - 1]
            total, squares = total + value, squares + value * value
            cost, levels, lengths = best[start + length - n - 1]
            options.append((cost + further + squares * scale - total * total * (scale // length),
                            levels + 1, (length, *lengths)))
        best.insert(0, min(options))
    return list(best[0][2])


def demand_level_shifts(wh: Warehouse) -> DataFrame:
    """The levels of each product's quarterly units, from its first to its latest selling quarter.

    Quarters without sales count as 0.  A product's series has one entry per calendar
    quarter, so it is short however many orders there are, and one row per product is split
    in Python.
    """
    quarter = F.col("sales_year") * 4 + F.col("sales_quarter") - 1
    series = product_quarterly_sales(wh).groupBy("product_id").agg(
        F.min(quarter).alias("first"), F.max(quarter).alias("last"),
        F.map_from_entries(F.collect_list(F.struct(quarter, F.coalesce("quarterly_units", F.lit(0))))).alias("sold"))
    series = series.select("product_id", "first", F.transform(
        F.sequence("first", "last"), lambda q: F.coalesce(F.try_element_at("sold", q), F.lit(0))).alias("units"))
    split = F.udf(split_levels, "array<int>", useArrow=True)
    levels = series.withColumn("lengths", split("units")).select("*", F.posexplode("lengths").alias("at", "quarters"))
    before = F.aggregate(F.slice("lengths", F.lit(1), F.col("at")), F.lit(0), lambda n, x: n + x)
    levels = levels.withColumn("before", before).withColumn("start", F.col("first") + F.col("before"))
    total = F.aggregate(F.slice("units", F.col("before") + 1, F.col("quarters")), F.lit(0).cast("bigint"),
                        lambda n, x: n + x)
    return levels.select(
        "product_id", (F.col("at") + 1).alias("level"), F.floor(F.col("start") / 4).cast("int").alias("from_year"),
        (F.col("start") % 4 + 1).cast("int").alias("from_quarter"), "quarters",
        (total / F.col("quarters")).alias("mean_units"))
