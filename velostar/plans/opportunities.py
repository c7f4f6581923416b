"""Where to sell more, what a dropped product would cost, and subtotals for dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.functions.rules import line_margin
from velostar.operators.ordering import dense_index, top_k_per_group
from velostar.operators.spreading import spread, tasks_for
from velostar.plans.reports import high_cost_low_sales, latest_sales_date, product_revenue
from velostar.plans.warehouse import Warehouse
from velostar.session import prepare_checkpoints

#: Place, product and calendar, each from coarse to fine.
HIERARCHIES = {"place_level": ("country_region_code", "territory_id"),
               "product_level": ("product_category_name", "product_subcategory_name"),
               "time_level": ("year", "quarter")}


def _recent_sales(wh: Warehouse, months: int) -> DataFrame:
    """Fact rows of the last ``months`` months up to the latest sale."""
    latest = latest_sales_date(wh).scalar()
    return wh.fact_sales.withColumn("latest", latest).where(
        (F.col("order_date") > F.add_months("latest", -months)) & (F.col("order_date") <= F.col("latest")))


def _stored(df: DataFrame) -> DataFrame:
    prepare_checkpoints(df.sparkSession)
    return df.checkpoint()


def expansion_opportunities(wh: Warehouse, months: int = 12, top: int = 10) -> DataFrame:
    """Per territory, the products that sell furthest below what their demand elsewhere suggests.

    A product is expected to have the same share of every territory's units as of all units.
    Products that a territory never sold count too.  Among those the best sellers are furthest
    below, so a territory with ``n`` products on sale needs only the first ``n + top`` best
    sellers beside its own products, not the whole catalogue.
    """
    pairs = _recent_sales(wh, months).groupBy("territory_id", "product_id").agg(
        F.coalesce(F.sum("total_order_quantity"), F.lit(0)).alias("units"))
    pairs = _stored(pairs.join(wh.dim_product.select("product_id"), "product_id")
                    .join(wh.dim_territory.select("territory_id"), "territory_id"))
    products = pairs.groupBy("product_id").agg(F.sum("units").alias("product_units")).where("product_units > 0")
    territories = pairs.groupBy("territory_id").agg(
        F.sum("units").alias("territory_units"), F.count("*").alias("on_sale")).where("territory_units > 0")
    best = dense_index(products, [F.desc("product_units"), F.col("product_id")], "place").select("place", "product_id")
    possible = territories.select("territory_id", F.explode(
        F.sequence(F.lit(0), F.col("on_sale") + top - 1)).alias("place")).join(best, "place")
    units = possible.select("territory_id", "product_id", F.lit(0).cast("bigint").alias("units")).unionByName(
        pairs).groupBy("territory_id", "product_id").agg(F.sum("units").alias("units"))
    rows = units.join(products, "product_id").join(territories, "territory_id").withColumn(
        "total", pairs.agg(F.sum("units")).scalar())

    def times(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    # Both sides are multiplied by the total, so that whole numbers are compared.
    rows = rows.withColumn("expected", times("product_units", "territory_units"))
    rows = rows.withColumn("below", F.col("expected") - times("units", "total")).where("below > 0")
    return top_k_per_group(rows, ["territory_id"], [F.desc("below"), F.col("product_id")], top).select(
        "territory_id", "product_id", "units",
        (F.col("expected").cast("double") / F.col("total")).alias("expected_units"), "rank")


def _with_customers(sales: DataFrame, header: DataFrame) -> DataFrame:
    return sales.join(header.select("sales_order_id", "customer_id").distinct(), "sales_order_id")


def discontinuation_impact(wh: Warehouse, header: DataFrame, months: int = 12) -> DataFrame:
    """For each costly product with low revenue, what would be at risk without it.

    That is its own recent revenue, the revenue of whatever else stood in the same orders, and
    the customers who bought nothing else.
    """
    listed = _stored(high_cost_low_sales(product_revenue(wh)).select("product_id"))
    sales = _recent_sales(wh, months)
    revenue = F.coalesce(F.sum("total_sales"), F.lit(0))
    own = sales.join(listed, "product_id").groupBy("product_id", "sales_order_id").agg(revenue.alias("own"))
    whole = sales.groupBy("sales_order_id").agg(revenue.alias("whole"))
    orders = own.join(whole, "sales_order_id").groupBy("product_id").agg(
        F.count("*").alias("orders"), F.sum("own").alias("own"), F.sum(F.col("whole") - F.col("own")).alias("others"))
    loyal = _with_customers(sales, header).groupBy("customer_id").agg(
        F.min("product_id").alias("product_id"), F.max("product_id").alias("last"),
        F.count_if(F.col("product_id").isNull()).alias("unknown")).where("product_id = last AND unknown = 0")
    loyal = loyal.groupBy("product_id").agg(F.count("*").alias("customers"))

    def known(column: str, kind: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast(kind)

    return listed.join(orders, "product_id", "left").join(loyal, "product_id", "left").select(
        "product_id", known("orders", "bigint").alias("orders"), known("own", "decimal(38,4)").alias("own_revenue"),
        known("others", "decimal(38,4)").alias("companion_revenue"),
        known("customers", "bigint").alias("exclusive_customers"))


def _rolled_up(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Each row once for every level of the given hierarchies, with finer columns null."""
    for level in levels:
        rows = rows.withColumn(level, F.explode(F.array(*map(F.lit, range(3)))))
        for at, column in enumerate(HIERARCHIES[level]):
            rows = rows.withColumn(column, F.when(F.col(level) > at, F.col(column)))
    return rows


def sales_cube(wh: Warehouse, header: DataFrame) -> DataFrame:
    """Units, revenue, margin, orders and customers for every level of place, product and calendar.

    ``wh`` has the conformed product dimension.  A level of 0 stands for everything together, 1
    for a hierarchy's first column and 2 for both; finer columns are null.

    Sums are taken for the finest cells and then added up, so rows are never repeated for the
    27 levels.  An order has one place and one day, so counts of orders add up over places and
    quarters, but not over products.  A customer has one place, so theirs add up over places only.
    To be counted, the rows of an order or customer meet in one task before they are repeated for
    the levels that don't add up, so the repeated rows never travel.
    """
    finest = [c for columns in HIERARCHIES.values() for c in columns]
    size = wh.fact_sales.count()
    rows = _with_customers(spread(wh.fact_sales, "sales_order_id", rows=size), header)
    rows = rows.join(wh.dim_product.select("product_id", "product_category_name", "product_subcategory_name",
                                           "standard_cost"), "product_id")
    rows = rows.join(wh.dim_territory.select("territory_id", "country_region_code"), "territory_id")
    rows = rows.join(wh.dim_date.select(F.col("date").alias("order_date"), "year", "quarter"), "order_date")
    sums = rows.groupBy(*finest).agg(
        F.sum("total_order_quantity").alias("units"), F.sum("total_sales").alias("revenue"),
        F.sum(line_margin("unit_price", "standard_cost", "total_order_quantity")).alias("margin"))
    parts = _rolled_up(sums, list(HIERARCHIES))
    for key, name, apart in (("sales_order_id", "orders", ["product_level"]),
                             ("customer_id", "customers", ["product_level", "time_level"])):
        tasks = tasks_for(header.sparkSession, size * 3 ** len(apart))
        once = _rolled_up(rows.select(key, *finest).repartition(tasks, key), apart).distinct()
        counts = once.groupBy(*apart, *finest).agg(F.count("*").alias(name))
        parts = parts.unionByName(_rolled_up(counts, [x for x in HIERARCHIES if x not in apart]),
                                  allowMissingColumns=True)
    kinds = {"units": "bigint", "revenue": "decimal(38,4)", "margin": "decimal(38,4)", "orders": "bigint",
             "customers": "bigint"}
    return parts.groupBy(*HIERARCHIES, *finest).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()))
