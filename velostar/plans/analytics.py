"""Sales, customer, pricing and catalogue analytics over the warehouse and sources.

Conventions shared by the functions here:

* Order headers may be delivered twice as identical rows; where an order is
  counted, or a header is attached to its lines, the header rows are made
  distinct first.  The sales fact itself keeps the repeated-header behaviour
  of the fact build.
* Line-level measures are first reduced to one row per order (or per
  product) with a map-side-combined aggregation, and only then joined to
  headers, customers or dimensions.  The big join therefore moves one row per
  order instead of one per line, and a hot product or customer collapses
  before any shuffle.
* Period comparisons join each group to the same group one period earlier
  (an equi-join on the shifted period), never a window over a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.rules import line_margin as margin_of, margin_growth_rate
from velostar.operators.aggregates import previous_period
from velostar.operators.joins import broadcast_if_small, join_null_safe
from velostar.operators.cooccurrence import cooccurrence_counts
from velostar.operators.ordering import cumulative_share, dense_index, top_k_per_group
from velostar.operators.series import daily_series_with_trailing_sum
from velostar.operators.spreading import spread
from velostar.plans.reports import (
    _dated, _product_windows, _window_margin, latest_sales_date, product_quarterly_sales,
    product_revenue, territory_category_sales,
)
from velostar.plans.warehouse import Warehouse
from velostar.session import shared_dir


def _amount() -> Column:
    return F.col("unit_price") * F.col("order_qty")


def distinct_orders(header: DataFrame) -> DataFrame:
    """One row per order header, identical re-sent rows counted once."""
    return header.dropDuplicates()


def order_amounts(detail: DataFrame) -> DataFrame:
    """Per order id: gross amount and units of its lines (repeats added, null terms skipped)."""
    return detail.groupBy("sales_order_id").agg(
        F.sum(_amount()).alias("amount"), F.sum("order_qty").alias("units"),
        F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------------------
# Territories and countries


def category_share_by_country(wh: Warehouse) -> DataFrame:
    """Each category's share of units sold within its country (null category included)."""
    tcs = territory_category_sales(wh)
    per = tcs.groupBy("country_region_code", "product_category_name").agg(
        F.sum("total_sales_quantity").cast("bigint").alias("units"))
    per = per.withColumn("country_units", F.sum("units").over(
        Window.partitionBy("country_region_code")).cast("bigint"))
    return per.withColumn("unit_share", F.when(
        F.col("country_units") != 0, F.col("units").cast("double") / F.col("country_units")))


def territory_revenue_rank(wh: Warehouse) -> DataFrame:
    """Lifetime gross revenue per territory id and its rank within the country."""
    per = wh.fact_sales.groupBy("territory_id").agg(
        F.sum("total_sales").cast("decimal(38,4)").alias("revenue"))
    per = per.join(wh.dim_territory.select("territory_id", "territory_name",
                                           "country_region_code"), "territory_id")
    w = Window.partitionBy("country_region_code").orderBy(F.col("revenue").desc_nulls_last())
    return per.select("territory_id", "territory_name", "country_region_code", "revenue",
                      F.rank().over(w).cast("int").alias("revenue_rank"))


def monthly_country_sales(wh: Warehouse, header: DataFrame) -> DataFrame:
    """Revenue, units and distinct ordering customers per country and calendar month."""
    per_order = _dated(wh).groupBy("sales_order_id", "territory_id", "year", "month").agg(
        F.sum("total_sales").alias("rev"), F.sum("total_order_quantity").alias("units"))
    owners = header.select("sales_order_id", "customer_id").dropDuplicates()
    rows = (per_order.join(owners, "sales_order_id")
            .join(wh.dim_territory.select("territory_id", "country_region_code"),
                  "territory_id"))
    return rows.groupBy("country_region_code", "year", "month").agg(
        F.sum("rev").cast("decimal(38,4)").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.countDistinct("customer_id").alias("customers"))


def regional_demand_by_year(wh: Warehouse) -> DataFrame:
    """Units per country, territory, category and year with growth over the previous year."""
    per = _dated(wh).groupBy("product_id", "territory_id", "year").agg(
        F.sum("total_order_quantity").alias("q"))
    per = (per.join(wh.dim_product.select("product_id", "product_category_name"), "product_id")
           .join(wh.dim_territory.select("territory_id", "territory_name",
                                         "country_region_code"), "territory_id"))
    keys = ["country_region_code", "territory_name", "product_category_name"]
    units = per.groupBy(*keys, "year").agg(F.sum("q").cast("bigint").alias("units"))
    out = previous_period(units, keys, "year", ["units"], prefix="prior_year_")
    return out.select(*keys, "year", "units", "prior_year_units", F.when(
        F.col("prior_year_units") > 0,
        (F.col("units") - F.col("prior_year_units")).cast("double") / F.col("prior_year_units")
    ).alias("yoy_growth"))


def fiscal_year_group_revenue(wh: Warehouse) -> DataFrame:
    """Gross revenue per territory group and July-to-June fiscal year, with change
    against the previous fiscal year."""
    per = _dated(wh).groupBy("territory_id", "fiscal_year").agg(
        F.sum("total_sales").alias("r"))
    per = per.join(wh.dim_territory.select("territory_id", "territory_group"), "territory_id")
    rev = per.groupBy("territory_group", "fiscal_year").agg(
        F.sum("r").cast("decimal(38,4)").alias("revenue"))
    out = previous_period(rev, ["territory_group"], "fiscal_year", ["revenue"])
    return out.select("territory_group", "fiscal_year", "revenue",
                      F.col("prior_revenue").cast("decimal(38,4)").alias("prior_revenue"),
                      F.when(F.col("prior_revenue") != 0,
                             (F.col("revenue") - F.col("prior_revenue")).cast("double")
                             / F.col("prior_revenue").cast("double")).alias("growth"))


def rolling_28day_territory_revenue(wh: Warehouse, days: int = 28) -> DataFrame:
    """Daily gross revenue per customer territory with a trailing ``days``-day sum,
    gap-free between each territory's first and last sale day."""
    dated = wh.fact_sales.join(wh.dim_date.select(F.col("date").alias("order_date")),
                               "order_date", "left_semi")
    return daily_series_with_trailing_sum(
        dated, ["territory_id"], "order_date", "total_sales", days=days, day_out="order_day",
        value_out="day_revenue", trailing_out="trailing_28d_revenue")


def territory_mismatch_orders(header: DataFrame, customer: DataFrame) -> DataFrame:
    """Orders booked to a territory other than the customer's own, per territory pair."""
    h = distinct_orders(header).select("sales_order_id", "customer_id",
                                       F.col("territory_id").alias("order_territory_id"))
    c = customer.select("customer_id", F.col("territory_id").alias("customer_territory_id"))
    rows = h.join(c, "customer_id").where(
        F.col("customer_territory_id").isNotNull()
        & ~F.col("customer_territory_id").eqNullSafe(F.col("order_territory_id")))
    return rows.groupBy("order_territory_id", "customer_territory_id").agg(
        F.countDistinct("sales_order_id").alias("orders"))


def ship_lead_time_by_territory(header: DataFrame) -> DataFrame:
    """Shipped orders, mean and longest days to ship and late shipments per booked
    territory and order year."""
    h = distinct_orders(header).where(
        (F.col("status") == 5) & F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    h = h.select("territory_id", "sales_order_id", F.year("order_date").alias("order_year"),
                 F.datediff(F.to_date("ship_date"), F.to_date("order_date")).alias("ship_days"),
                 (F.to_date("ship_date") > F.to_date("due_date")).alias("late"))
    return h.groupBy("territory_id", "order_year").agg(
        F.count(F.lit(1)).alias("shipped_orders"),
        F.avg("ship_days").cast("double").alias("avg_ship_days"),
        F.max("ship_days").cast("int").alias("max_ship_days"),
        F.count(F.when(F.col("late"), 1)).alias("late_orders"))


# ---------------------------------------------------------------------------
# Customers


def customer_lifetime_value(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Per customer: orders, gross revenue, first and last order day, mean order value."""
    h = distinct_orders(header).select("sales_order_id", "customer_id",
                                       F.to_date("order_date").alias("day"))
    rows = h.join(order_amounts(detail).select("sales_order_id", "amount"), "sales_order_id",
                  "left")
    out = rows.groupBy("customer_id").agg(
        F.countDistinct("sales_order_id").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        F.min("day").alias("first_order_day"), F.max("day").alias("last_order_day"))
    return out.withColumn("avg_order_value",
                          F.col("revenue").cast("double") / F.col("orders"))


def top_stores_by_country(detail: DataFrame, header: DataFrame, customer: DataFrame,
                          territory: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` reseller stores with the highest gross revenue in each country."""
    per_order = order_amounts(detail).select("sales_order_id", "amount")
    stores = customer.where(F.col("store_id").isNotNull()).select(
        "customer_id", "store_id", "territory_id").join(
        territory.select("territory_id", "country_region_code"), "territory_id")
    rows = (per_order.join(header.select("sales_order_id", "customer_id"), "sales_order_id")
            .join(stores, "customer_id"))
    per = rows.groupBy("country_region_code", "store_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        F.countDistinct("customer_id").alias("customers"))
    return top_k_per_group(per, ["country_region_code"],
                           [F.col("revenue").desc_nulls_last(), F.col("store_id")], k,
                           "store_rank").withColumn("store_rank", F.col("store_rank").cast("int"))


def customer_cohort_retention(header: DataFrame, customer: DataFrame) -> DataFrame:
    """Customers by quarter of first order and how many order again in later quarters."""
    h = distinct_orders(header).where(F.col("order_date").isNotNull()).join(
        customer.select("customer_id"), "customer_id", "left_semi")
    active = h.select("customer_id", (F.year("order_date") * 4 + F.quarter("order_date") - 1)
                      .alias("qi")).dropDuplicates()
    first = active.groupBy("customer_id").agg(F.min("qi").alias("cohort"))
    rows = active.join(first, "customer_id")
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = rows.groupBy("cohort", (F.col("qi") - F.col("cohort")).alias("quarters_since")).agg(
        F.countDistinct("customer_id").alias("active_customers"))
    return per.join(sizes, "cohort").select(
        F.floor(F.col("cohort") / 4).cast("int").alias("cohort_year"),
        (F.col("cohort") % 4 + 1).cast("int").alias("cohort_quarter"),
        F.col("quarters_since").cast("int"), "cohort_size", "active_customers")


def repeat_purchase_rate(header: DataFrame, customer: DataFrame,
                         territory: DataFrame) -> DataFrame:
    """Share of each territory's ordering customers who placed two or more orders."""
    orders = header.select("sales_order_id", "customer_id").dropDuplicates()
    per_customer = orders.groupBy("customer_id").agg(
        F.countDistinct("sales_order_id").alias("n"))
    rows = (per_customer.join(customer.select("customer_id", "territory_id"), "customer_id")
            .join(territory.select("territory_id", "territory_name"), "territory_id"))
    out = rows.groupBy("territory_id", "territory_name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_customers"))
    return out.withColumn("repeat_rate",
                          F.col("repeat_customers").cast("double") / F.col("customers"))


def lapsed_customers(wh: Warehouse, header: DataFrame, months: int = 12) -> DataFrame:
    """Customers who bought in the prior twelve months but not in the latest twelve."""
    a = F.col("_anchor")
    lo1, lo2 = F.add_months(a, -months), F.add_months(a, -2 * months)
    d = F.col("order_date")
    fact = wh.fact_sales.withColumn("_anchor", latest_sales_date(wh).scalar())
    per_order = fact.where((d > lo2) & (d <= a)).groupBy(
        "sales_order_id", "order_date", "_anchor").agg(F.sum("total_sales").alias("rev"))
    owners = header.select("sales_order_id", "customer_id").dropDuplicates()
    rows = per_order.join(owners, "sales_order_id")
    cur, pri = (d > lo1) & (d <= a), (d > lo2) & (d <= lo1)
    per = rows.groupBy("customer_id").agg(
        F.count(F.when(cur, 1)).alias("_cur"),
        F.max(F.when(pri, d)).alias("last_order_day"),
        F.countDistinct(F.when(pri, F.col("sales_order_id"))).alias("prior_orders"),
        F.sum(F.when(pri, F.col("rev"))).cast("decimal(38,4)").alias("prior_revenue"))
    return per.where((F.col("_cur") == 0) & (F.col("prior_orders") > 0)).drop("_cur")


def customer_segments(detail: DataFrame, header: DataFrame, customer: DataFrame,
                      calendar: DataFrame, k: int = 4, seed: int = 7,
                      max_iter: int = 1000) -> DataFrame:
    """Value segments of customers by recency, frequency and spend, by k-means.

    Orders count when their day is a calendar date, which keeps keying errors
    dated decades ahead from distorting recency.  Features are the days since
    the customer's last order (against the latest order day overall), the number of distinct orders and the gross spend; the
    two heavy-tailed ones are log-scaled and all three standardised before
    Spark ML's distributed k-means runs.  Segments are numbered by mean spend,
    0 being the most valuable, so the numbering is stable across runs.  A clustering
    that still moves after ``max_iter`` rounds raises an error.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    days = calendar.select(F.col("date").alias("day"))
    h = distinct_orders(header).where(F.col("order_date").isNotNull()).join(
        customer.select("customer_id"), "customer_id", "left_semi").withColumn(
        "day", F.to_date("order_date")).join(days, "day", "left_semi")
    rows = h.select("sales_order_id", "customer_id", "day").join(
        order_amounts(detail).select("sales_order_id", "amount"), "sales_order_id", "left")
    latest = h.agg(F.max("day")).scalar()
    rfm = rows.groupBy("customer_id").agg(
        F.datediff(latest, F.max("day")).alias("recency_days"),
        F.countDistinct("sales_order_id").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("monetary"))
    feats = rfm.select("*", F.col("recency_days").cast("double").alias("_r"),
                       F.log1p(F.col("frequency").cast("double")).alias("_f"),
                       F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0)))
                       .alias("_m"))
    vec = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True,
                            withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="_cluster").fit(scaled)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"customer segments did not converge in {max_iter} rounds")
    assigned = model.transform(scaled)
    order = assigned.groupBy("_cluster").agg(F.avg("_m").alias("_spend"))
    order = order.select("_cluster", (F.row_number().over(
        Window.orderBy(F.desc("_spend"), "_cluster")) - 1).cast("int").alias("segment"))
    return assigned.join(F.broadcast(order), "_cluster").select(
        "customer_id", "recency_days", "frequency", "monetary", "segment")


# ---------------------------------------------------------------------------
# Channels, statuses, lines


def online_vs_reseller_revenue(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Gross revenue and orders per calendar year and channel."""
    h = distinct_orders(header).where(F.col("order_date").isNotNull()).select(
        "sales_order_id", F.year("order_date").alias("year"), "online_order_flag")
    rows = h.join(order_amounts(detail).select("sales_order_id", "amount"), "sales_order_id")
    return rows.groupBy("year", "online_order_flag").agg(
        F.sum("amount").cast("decimal(38,4)").alias("revenue"),
        F.countDistinct("sales_order_id").alias("orders"))


def order_status_breakdown(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Orders and gross revenue per status and order year (null year a group)."""
    h = distinct_orders(header).select("sales_order_id", "status",
                                       F.year("order_date").alias("year"))
    rows = h.join(order_amounts(detail).select("sales_order_id", "amount"), "sales_order_id",
                  "left")
    return rows.groupBy("status", "year").agg(
        F.countDistinct("sales_order_id").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("revenue"))


def line_duplicates(detail: DataFrame) -> DataFrame:
    """Line ids occurring more than once, with copies and distinct versions counted."""
    versions = detail.groupBy(*detail.columns).agg(F.count(F.lit(1)).alias("copies"))
    per = versions.groupBy("sales_order_detail_id").agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
    return per.where(F.col("row_count") >= 2).withColumn(
        "conflicting", F.col("distinct_versions") > 1)


def late_arriving_lines(detail: DataFrame, header: DataFrame, lag_days: int = 30) -> DataFrame:
    """Lines written more than ``lag_days`` days after their order, per order month."""
    h = distinct_orders(header).where(F.col("order_date").isNotNull()).select(
        "sales_order_id", "order_date")
    rows = detail.select("sales_order_id", "modified_date").join(h, "sales_order_id")
    lag = F.expr("timestampdiff(SECOND, order_date, modified_date)")
    late = F.col("modified_date") > F.col("order_date") + F.make_dt_interval(F.lit(lag_days))
    rows = rows.select(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                       lag.alias("lag_s"), late.alias("late"))
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("late").alias("late_lines"),
        F.floor(F.max("lag_s") / 86400).cast("int").alias("max_lag_days"))


def referential_integrity_report(detail: DataFrame, header: DataFrame, customer: DataFrame,
                                 product: DataFrame, updates: DataFrame, territory: DataFrame,
                                 calendar: DataFrame) -> DataFrame:
    """Rows, null references and orphan references of every relation between tables."""
    def check(name: str, child: DataFrame, ref: Column, parent: DataFrame, key: str) -> DataFrame:
        c = child.select(ref.alias("_ref"))
        keys = parent.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        tagged = c.join(keys.withColumn("_hit", F.lit(True)), F.col("_ref") == F.col("_k"),
                        "left")
        return tagged.agg(
            F.count(F.lit(1)).alias("child_rows"),
            F.count(F.when(F.col("_ref").isNull(), 1)).alias("null_refs"),
            F.count(F.when(F.col("_ref").isNotNull() & F.col("_hit").isNull(), 1)).alias(
                "orphan_rows")).select(F.lit(name).alias("relation"), "*")

    parts = [
        check("detail_order", detail, F.col("sales_order_id"), header, "sales_order_id"),
        check("detail_product", detail, F.col("product_id"), product, "product_id"),
        check("header_customer", header, F.col("customer_id"), customer, "customer_id"),
        check("header_territory", header, F.col("territory_id"), territory, "territory_id"),
        check("customer_territory", customer, F.col("territory_id"), territory, "territory_id"),
        check("update_product", updates, F.col("product_id"), product, "product_id"),
        check("header_date", header, F.to_date("order_date"), calendar, "date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Products and prices


def product_price_dispersion(detail: DataFrame, product: DataFrame) -> DataFrame:
    """Spread of charged unit prices per product against its list price."""
    per_price = detail.where(F.col("unit_price").isNotNull()).groupBy(
        "product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    rows = per_price.join(product.select("product_id", "list_price"), "product_id")
    out = rows.groupBy("product_id", "list_price").agg(
        F.sum("n").alias("lines"), F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        (F.sum(F.col("unit_price") * F.col("n")).cast("double") / F.sum("n")).alias("_avg"),
        F.sum(F.when(F.col("unit_price") < F.col("list_price"), F.col("n")).otherwise(0))
        .alias("_below"))
    return out.select("product_id", "list_price", "lines", "min_price", "max_price",
                      F.col("_avg").cast("double").alias("avg_price"),
                      (F.col("_below").cast("double") / F.col("lines")).alias(
                          "below_list_share"))


def product_return_rate(detail: DataFrame) -> DataFrame:
    """Units sold and returned (negative quantities) per product, with the return rate."""
    q = F.col("order_qty")
    out = detail.where(F.col("product_id").isNotNull() & q.isNotNull()).groupBy(
        "product_id").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold_units"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("returned_units"),
        F.count(F.when(q == 0, 1)).alias("zero_qty_lines"))
    return out.withColumn("return_rate", F.when(
        F.col("sold_units") != 0, F.col("returned_units").cast("double") / F.col("sold_units")))


def discontinued_product_sales(detail: DataFrame, header: DataFrame,
                               product: DataFrame) -> DataFrame:
    """Sales booked after a product's discontinued date, per product."""
    disc = product.where(F.col("discontinued_date").isNotNull()).select(
        "product_id", "discontinued_date")
    h = distinct_orders(header).select("sales_order_id", F.to_date("order_date").alias("day"))
    per = detail.join(disc, "product_id").groupBy(
        "sales_order_id", "product_id", "discontinued_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_qty").alias("q"),
        F.sum(_amount()).alias("amt"))
    rows = per.join(h, "sales_order_id").where(F.col("day") > F.col("discontinued_date"))
    return rows.groupBy("product_id", "discontinued_date").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def line_margin(wh: Warehouse) -> DataFrame:
    """Gross margin of each fact row at the product's current standard cost."""
    rows = wh.fact_sales.join(wh.dim_product.select("product_id", "standard_cost"),
                              "product_id")
    return rows.select("sales_order_detail_id", "sales_order_id", "product_id", "territory_id",
                       "order_date", "unit_price", "standard_cost",
                       margin_of("unit_price", "standard_cost", "total_order_quantity").cast(
                           "decimal(38,4)").alias("line_margin"))


def below_cost_sales(wh: Warehouse) -> DataFrame:
    """Per product: units, revenue and loss of sales priced below current standard cost.

    Fact rows are first summed per product and unit price (the below-cost test
    depends on nothing else), so the dimension join sees one row per distinct
    price instead of one per line.
    """
    per_price = wh.fact_sales.where(F.col("unit_price").isNotNull()).groupBy(
        "product_id", "unit_price").agg(F.sum("total_order_quantity").alias("q"),
                                        F.sum("total_sales").alias("s"))
    rows = per_price.join(wh.dim_product.select(
        "product_id", "product_subcategory_name", "standard_cost"), "product_id").where(
        F.col("unit_price") < F.col("standard_cost"))
    return rows.groupBy("product_id", "product_subcategory_name").agg(
        F.sum("q").cast("bigint").alias("units"),
        F.sum("s").cast("decimal(38,4)").alias("revenue"),
        F.sum((F.col("standard_cost") - F.col("unit_price")) * F.col("q"))
        .cast("decimal(38,4)").alias("loss"))


def average_selling_price_by_quarter(wh: Warehouse) -> DataFrame:
    """Average realised unit price per product and quarter, against the list price."""
    rows = _dated(wh).where((F.col("total_order_quantity") > 0)
                            & F.col("total_sales").isNotNull())
    per = rows.groupBy("product_id", "year", "quarter").agg(
        F.sum("total_sales").alias("s"), F.sum("total_order_quantity").alias("q"))
    per = per.join(wh.dim_product.select("product_id", "list_price"), "product_id")
    asp = F.col("s").cast("double") / F.col("q")
    return per.select("product_id", "year", "quarter", asp.alias("avg_selling_price"),
                      "list_price",
                      (asp / F.col("list_price").cast("double")).alias("price_realisation"))


def category_quarterly_revenue(wh: Warehouse) -> DataFrame:
    """Revenue, units and distinct orders per product category (as stored) and quarter.

    The distinct count is two ordinary aggregations: first one row per
    (category, quarter, order), then a count of those rows.  Both combine
    map-side, so a category that holds most of the lines still shuffles one
    partial row per order and map task, never its raw lines.
    """
    rows = _dated(wh).join(wh.dim_product.select("product_id", "product_category_name"),
                           "product_id")
    keys = ["product_category_name", "year", "quarter"]
    per_order = rows.groupBy(*keys, "sales_order_id").agg(
        F.sum("total_sales").alias("revenue"), F.sum("total_order_quantity").alias("units"))
    return per_order.groupBy(*keys).agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.count("sales_order_id").cast("bigint").alias("orders"))


def subcategory_margin_bridge(wh: Warehouse, months: int = 12) -> DataFrame:
    """Why each subcategory's trailing margin moved: a volume effect and a rate effect.

    Windows and margins are those of ``subcategory_ttm_margin`` (the current
    standard cost, the latest sale date as anchor, rows with price and
    quantity).  ``volume_effect`` is the change in units priced at the prior
    window's margin per unit; ``rate_effect`` is the rest of the change, i.e.
    the current units times the change in margin per unit (price and product
    mix).  The two add up to ``margin_change``.  Without prior units the whole
    change is volume.

    Products are reduced to one row per window before the subcategory sums,
    so the fact is read once and aggregated map-side.
    """
    per_product = _product_windows(wh, months).join(
        wh.dim_product.select("product_id", "product_subcategory_name", "standard_cost"),
        "product_id")
    per_product = per_product.select(
        "product_subcategory_name",
        _window_margin("cur_amount", "cur_units").alias("cur"),
        _window_margin("pri_amount", "pri_units").alias("pri"),
        F.coalesce("cur_units", F.lit(0)).alias("cur_units"),
        F.coalesce("pri_units", F.lit(0)).alias("pri_units"))
    out = per_product.groupBy("product_subcategory_name").agg(
        F.sum("cur").cast("decimal(38,4)").alias("current_ttm_margin"),
        F.sum("pri").cast("decimal(38,4)").alias("prior_ttm_margin"),
        F.sum("cur_units").cast("bigint").alias("current_units"),
        F.sum("pri_units").cast("bigint").alias("prior_units"))
    change = (F.col("current_ttm_margin") - F.col("prior_ttm_margin")).cast("decimal(38,4)")
    out = out.withColumn("margin_change", change)
    cur_u, pri_u = F.col("current_units").cast("double"), F.col("prior_units").cast("double")
    volume = F.when(F.col("prior_units") == 0, F.col("margin_change").cast("double")).otherwise(
        (cur_u - pri_u) * F.col("prior_ttm_margin").cast("double") / pri_u)
    out = out.withColumn("volume_effect", volume)
    return out.withColumn("rate_effect",
                          F.col("margin_change").cast("double") - F.col("volume_effect"))


def inventory_cover_days(wh: Warehouse, days: int = 90) -> DataFrame:
    """Days of stock cover per product at its selling rate over the last ``days`` days."""
    a = F.col("_anchor")
    d = F.col("order_date")
    fact = wh.fact_sales.withColumn("_anchor", latest_sales_date(wh).scalar())
    recent = fact.where((d > F.date_sub(a, days)) & (d <= a)).join(
        wh.dim_date.select(F.col("date").alias("order_date")), "order_date", "left_semi")
    per = recent.groupBy("product_id").agg(F.sum("total_order_quantity").alias("u"))
    out = wh.dim_product.select("product_id", "inventory_quantity").join(per, "product_id",
                                                                         "left")
    out = out.select("product_id", "inventory_quantity",
                     F.coalesce(F.col("u"), F.lit(0)).cast("bigint").alias("units_90d"))
    out = out.withColumn("daily_rate", F.col("units_90d").cast("double") / days)
    return out.withColumn("cover_days", F.when(
        F.col("inventory_quantity").isNotNull() & (F.col("daily_rate") > 0),
        F.col("inventory_quantity") / F.col("daily_rate")))


def subcategory_yoy_margin(wh: Warehouse) -> DataFrame:
    """Gross margin per subcategory and calendar year with year-over-year growth.

    Per product and year the usable rows (price and quantity present) give
    ``sum(price * q) - cost * sum(q)``, the exact sum of row margins; a product
    without cost or usable rows contributes a null, which the sum skips.
    """
    usable = F.col("unit_price").isNotNull() & F.col("total_order_quantity").isNotNull()
    per = _dated(wh).groupBy("product_id", "year").agg(
        F.sum(F.when(usable, F.col("unit_price") * F.col("total_order_quantity"))).alias("amt"),
        F.sum(F.when(usable, F.col("total_order_quantity"))).alias("q"))
    per = per.join(wh.dim_product.select("product_id", "product_subcategory_name",
                                         "standard_cost"), "product_id")
    per = per.withColumn("m", F.col("amt") - F.col("standard_cost") * F.col("q"))
    margins = per.groupBy("product_subcategory_name", "year").agg(
        F.sum("m").cast("decimal(38,4)").alias("margin"))
    out = previous_period(margins, ["product_subcategory_name"], "year", ["margin"],
                          prefix="prior_year_")
    return out.select("product_subcategory_name", "year", "margin",
                      F.col("prior_year_margin").cast("decimal(38,4)").alias("prior_year_margin"),
                      F.when(F.col("prior_year_margin").isNotNull(), margin_growth_rate(
                          "margin", "prior_year_margin")).alias("margin_growth_rate"))


def product_abc_classification(wh: Warehouse, a_share: float = 0.80,
                               b_share: float = 0.95) -> DataFrame:
    """Pareto classes of products by cumulative share of lifetime revenue."""
    rev = product_revenue(wh).select(
        "product_id", F.coalesce("total_revenue", F.lit(0)).cast("decimal(38,4)").alias(
            "total_revenue"))
    order = [F.col("total_revenue").desc(), F.col("product_id").asc()]
    out = cumulative_share(rev, "total_revenue", order)
    top = rev.orderBy(*order).limit(1).select(F.col("product_id").alias("_first"))
    out = out.join(F.broadcast(top), F.col("product_id") == F.col("_first"), "left")
    share = F.col("cumulative_share")
    label = (F.when(share.isNull(), F.lit("C"))
             .when(F.col("_first").isNotNull() | (share <= a_share), F.lit("A"))
             .when(share <= b_share, F.lit("B")).otherwise(F.lit("C")))
    return out.select("product_id", "total_revenue", "cumulative_share", label.alias("abc_class"))


def top_products_per_category(wh: Warehouse, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest lifetime revenue in each category."""
    rev = product_revenue(wh).where(F.col("product_category_name").isNotNull()
                                    & F.col("total_revenue").isNotNull())
    top = top_k_per_group(rev, ["product_category_name"],
                          [F.col("total_revenue").desc(), F.col("product_id")], k,
                          "revenue_rank")
    return top.select("product_category_name", F.col("revenue_rank").cast("int"),
                      "product_id", "product_name", "total_revenue")


# ---------------------------------------------------------------------------
# Baskets


def frequently_bought_together(detail: DataFrame, min_orders: int = 20,
                               block_size: int = 1024) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` distinct orders.

    Each order is the set of its distinct non-null products.  ``support`` is the
    pair's order count over all distinct orders of ``detail``;
    ``confidence_a_to_b`` is that count over the orders holding ``product_a``.

    A pair cannot reach ``min_orders`` unless both of its products do, so only
    those products take part.  They are numbered densely in product order and
    the pair counts come from ``cooccurrence_counts``, which multiplies large orders
    as matrices and lists the pairs of small ones.  The orders' products and the
    frequent products are checkpointed because several steps use them.
    """
    if min_orders < 1:
        raise ValueError("min_orders must be at least 1")
    shared_dir(detail.sparkSession)
    baskets = detail.where(F.col("sales_order_id").isNotNull()
                           & F.col("product_id").isNotNull()).select(
        "sales_order_id", "product_id")
    baskets = spread(baskets, "sales_order_id", "product_id").distinct().checkpoint()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    # One row per frequent product, used three times below: stored once in the
    # shared checkpoint folder so the orders are not rescanned for it.
    frequent = dense_index(per_product.where(F.col("product_orders") >= min_orders),
                           [F.col("product_id")], "item").checkpoint(eager=True)
    frequent = broadcast_if_small(frequent)
    items = baskets.join(frequent.select("product_id", "item"), "product_id")
    n_items = frequent.agg(F.count(F.lit(1))).scalar()
    pairs = cooccurrence_counts(items, "sales_order_id", "item", block_size,
                                num_items=n_items).where(
        F.col("baskets") >= min_orders)
    a = frequent.select(F.col("item").alias("item_a"), F.col("product_id").alias("product_a"),
                        "product_orders")
    b = frequent.select(F.col("item").alias("item_b"), F.col("product_id").alias("product_b"))
    orders = detail.agg(F.count_distinct("sales_order_id")).scalar()
    out = pairs.join(a, "item_a").join(b, "item_b").withColumn("_orders", orders)
    return out.select(
        "product_a", "product_b", F.col("baskets").cast("bigint").alias("orders"),
        (F.col("baskets") / F.col("_orders").cast("double")).alias("support"),
        (F.col("baskets") / F.col("product_orders").cast("double")).alias("confidence_a_to_b"))


# ---------------------------------------------------------------------------
# Approximate answers for very large inputs


def distinct_estimate(column: str, lg_k: int = 14) -> Column:
    """Estimated number of distinct values of ``column`` in a group.

    Built on a HyperLogLog sketch (Apache DataSketches, via ``hll_sketch_agg``):
    partial sketches are merged map-side and across the shuffle, so a group's
    cost is bounded by the sketch size (at most ``2**lg_k`` registers) however
    many rows it has.  Small groups stay in the sketch's exact list mode, and
    ``lg_k=14`` keeps the relative standard error near 0.8 % for large ones.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_distinct_customers(header: DataFrame, customer: DataFrame, territory: DataFrame,
                              lg_k: int = 14) -> DataFrame:
    """Estimated distinct ordering customers per customer territory and month."""
    h = header.where(F.col("order_date").isNotNull()).select(
        "customer_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
    rows = (h.join(customer.select("customer_id", "territory_id"), "customer_id")
            .join(territory.select("territory_id"), "territory_id"))
    return rows.groupBy("territory_id", "year", "month").agg(
        distinct_estimate("customer_id", lg_k).alias("customers"))


def approx_order_value_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order value per country."""
    orders = wh.fact_sales.groupBy("sales_order_id", "territory_id").agg(
        F.sum("total_sales").alias("value")).where(F.col("value").isNotNull())
    rows = orders.join(wh.dim_territory.select("territory_id", "country_region_code"),
                       "territory_id")
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy)
    out = rows.groupBy("country_region_code").agg(F.count(F.lit(1)).alias("orders"),
                                                  q.alias("_q"))
    return out.select("country_region_code", "orders", F.col("_q")[0].alias("median_value"),
                      F.col("_q")[1].alias("p90_value"))


def approx_quarterly_distinct_orders(detail: DataFrame, header: DataFrame,
                                     lg_k: int = 14) -> DataFrame:
    """Estimated distinct orders per product and calendar quarter."""
    lines = detail.where(F.col("product_id").isNotNull()).select("sales_order_id", "product_id")
    h = header.where(F.col("order_date").isNotNull()).select(
        "sales_order_id", F.year("order_date").alias("year"),
        F.quarter("order_date").alias("quarter")).dropDuplicates()
    rows = lines.join(h, "sales_order_id")
    return rows.groupBy("product_id", "year", "quarter").agg(
        distinct_estimate("sales_order_id", lg_k).alias("distinct_orders"))


def approx_top_products(detail: DataFrame, k: int = 20, min_share: float = 0.005) -> DataFrame:
    """The heaviest-selling products by positive units, in one aggregation pass.

    Returns the ``k`` products with the most units and, beyond them, every
    product whose units exceed ``min_share`` of all units, so no heavy hitter
    is ever missing.  Units are summed with a map-side-combined aggregation,
    so each estimate is exact (never under, never over) and a hot product costs
    one partial row per map task; ranking runs on one row per product.
    """
    q = F.col("order_qty")
    per = detail.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("estimated_units"))
    total = per.agg(F.sum("estimated_units")).scalar()
    order = [F.desc("estimated_units"), F.col("product_id")]
    # Both sets are prefixes of the global order, so their union is one too and
    # ranks inside it are global ranks.  It holds at most k + 1 / min_share rows,
    # which bounds the final single-partition ranking.
    top = per.orderBy(*order).limit(k)
    heavy = per.where(F.col("estimated_units") > F.lit(min_share) * total)
    found = top.unionByName(heavy).distinct()
    return found.select("product_id", "estimated_units",
                        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


# ---------------------------------------------------------------------------
# Forecasts


def product_units_trend_forecast(wh: Warehouse, min_quarters: int = 3) -> DataFrame:
    """Next-quarter units per product from a least-squares line through its quarters.

    The fit is closed-form from per-product sums, so it is one aggregation with
    no per-product Python; the quarter index is centred on the product's mean
    before squaring to keep the sums well conditioned.
    """
    q = product_quarterly_sales(wh).where(F.col("quarterly_units").isNotNull()).select(
        "product_id", (F.col("sales_year") * 4 + F.col("sales_quarter")).cast("double")
        .alias("t"), F.col("quarterly_units").cast("double").alias("u"))
    m = q.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.avg("t").alias("tm"),
                                    F.avg("u").alias("um"), F.max("t").alias("tmax"))
    c = q.join(m, "product_id").groupBy("product_id", "n", "tm", "um", "tmax").agg(
        F.sum((F.col("t") - F.col("tm")) * (F.col("u") - F.col("um"))).alias("sxy"),
        F.sum((F.col("t") - F.col("tm")) * (F.col("t") - F.col("tm"))).alias("sxx"))
    c = c.where(F.col("n") >= min_quarters)
    slope = F.col("sxy") / F.col("sxx")
    return c.select("product_id", F.col("n").alias("fitted_quarters"), slope.alias("slope"),
                    (F.col("um") + slope * (F.col("tmax") + 1 - F.col("tm"))).alias(
                        "forecast_units"))


def category_demand_forecast(wh: Warehouse, horizon_months: int = 12) -> DataFrame:
    """Seasonal monthly unit forecast per category for the months after the latest sale of all.

    Monthly units per category are fitted with a least-squares trend line over
    the month index; each calendar month gets a seasonal factor, the mean ratio
    of actual to trend in that month over the whole history.  The forecast for a
    future month is trend times factor (never below zero).  Products without a
    category form a category of their own.
    """
    rows = _dated(wh).join(wh.dim_product.select("product_id", "product_category_name"),
                           "product_id")
    monthly = rows.groupBy("product_category_name", "year", "month").agg(
        F.sum("total_order_quantity").cast("double").alias("u"))
    monthly = monthly.withColumn("t", (F.col("year") * 12 + F.col("month") - 1).cast("double"))
    key = ["product_category_name"]
    stats = monthly.groupBy(*key).agg(F.avg("t").alias("tm"), F.avg("u").alias("um"),
                                      F.count(F.lit(1)).alias("n"))
    stats = stats.withColumn("tmax", monthly.agg(F.max("t")).scalar())
    fit = join_null_safe(monthly, stats, key).groupBy(*key, "tm", "um", "tmax", "n").agg(
        F.sum((F.col("t") - F.col("tm")) * (F.col("u") - F.col("um"))).alias("sxy"),
        F.sum((F.col("t") - F.col("tm")) ** 2).alias("sxx"))
    fit = fit.withColumn("b", F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
                         .otherwise(F.lit(0.0)))
    trend = F.col("um") + F.col("b") * (F.col("t") - F.col("tm"))
    hist = join_null_safe(monthly, fit.select(*key, "tm", "um", "b"), key).withColumn("trend", trend)
    season = hist.where(F.col("trend") > 0).groupBy(*key, "month").agg(
        F.avg(F.col("u") / F.col("trend")).alias("factor"))
    steps = F.sequence(F.lit(1), F.lit(horizon_months))
    future = fit.select(*key, "tm", "um", "tmax", "b", F.explode(steps).alias("h"))
    future = future.withColumn("t", F.col("tmax") + F.col("h")).withColumn(
        "month", (F.col("t") % 12 + 1).cast("int")).withColumn(
        "year", F.floor(F.col("t") / 12).cast("int")).withColumn("trend", trend)
    out = join_null_safe(future, season, [*key, "month"], "left")
    return out.select(*key, "year", "month", F.col("trend").alias("trend_units"),
                      F.coalesce("factor", F.lit(1.0)).alias("seasonal_factor"),
                      F.greatest(F.col("trend") * F.coalesce("factor", F.lit(1.0)),
                                 F.lit(0.0)).alias("forecast_units"))


__all__ = [name for name in dir() if not name.startswith("_") and name not in (
    "annotations", "Sequence", "Column", "DataFrame", "Window", "F", "Warehouse")]


def line_margin_asof_cost(detail: DataFrame, header: DataFrame, updates: DataFrame,
                          product: DataFrame) -> DataFrame:
    """Margin of each distinct order line at the standard cost in effect at order time."""
    from velostar.plans.product_updates import cost_as_of

    h = distinct_orders(header).where(F.col("order_date").isNotNull()).select(
        "sales_order_id", "order_date")
    lines = detail.where(F.col("product_id").isNotNull()).dropDuplicates().select(
        "sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "unit_price").join(
        h, "sales_order_id")
    costed = cost_as_of(lines, updates, product, "order_date")
    return costed.select(
        "sales_order_detail_id", "sales_order_id", "product_id", "order_date", "order_qty",
        "unit_price", "cost_at_order",
        margin_of("unit_price", "cost_at_order", "order_qty").cast("decimal(38,4)").alias(
            "margin"))
