"""The four portfolio reports and the stages they are built from.

* regional demand -- units per territory by category, with each territory's
  share of its country;
* profit drivers -- top subcategories by trailing-twelve-month margin and the
  growth over the prior twelve months;
* inventory efficiency -- products classified by lifetime units against
  current stock, both compared with the catalogue means;
* portfolio rationalization -- trend, momentum, recommendation and priority
  for costly, low-revenue products.

Plan shape.  Product-level stages aggregate the fact by ``product_id`` before
touching the product dimension: the aggregation combines map-side, so a hot
product costs one row per map task, and the dimension join that follows is
one-to-one on far fewer rows.  Catalogue means enter as scalar subqueries
(computed once, then inlined as literals), never through a cross join, and
comparisons with a mean cross-multiply ``value * count`` against the total so
that a value sitting exactly on the mean is recognised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.rules import (
    Thresholds, growth_percent, margin_growth_rate, momentum_label, priority_level,
    quadrant_label, quarter_label, ratio_half_up, recommendation, severity_rank, sign_against_mean,
    trend_label,
)
from velostar.operators.aggregates import (
    category_pivot, column_name_for, share_of_parent, trailing_period_totals,
)
from velostar.operators.spreading import spread
from velostar.plans.warehouse import Warehouse

#: Categories reported as columns by default, matched exactly as stored.
DEFAULT_CATEGORIES = ("Accessories", "Bikes", "Clothing", "Components")


def _dated(wh: Warehouse) -> DataFrame:
    """Fact rows whose order day is a calendar date, with the calendar's year and quarter."""
    cal = wh.dim_date.select(F.col("date").alias("order_date"), "year", "quarter",
                             F.month("date").alias("month"),
                             *(["fiscal_year"] if "fiscal_year" in wh.dim_date.columns else []))
    return wh.fact_sales.join(cal, "order_date")


# ---------------------------------------------------------------------------
# Regional demand


def territory_category_sales(wh: Warehouse) -> DataFrame:
    """Units per country, territory name and category as stored (null a group).

    Namesake territories of one country merge because the territory name, not
    its id, is the group key.
    """
    per_key = wh.fact_sales.groupBy("product_id", "territory_id").agg(
        F.sum("total_order_quantity").alias("q"))
    joined = (per_key
              .join(wh.dim_product.select("product_id", "product_category_name"), "product_id")
              .join(wh.dim_territory.select("territory_id", "territory_name",
                                            "country_region_code"), "territory_id"))
    return joined.groupBy("country_region_code", "territory_name", "product_category_name").agg(
        F.sum("q").cast("bigint").alias("total_sales_quantity"))


def regional_demand(wh: Warehouse, categories: Sequence[str] = DEFAULT_CATEGORIES) -> DataFrame:
    """Units per territory for the listed categories, totals and share of the country.

    Every territory with a joined fact row appears, even when none of its units
    fall in a listed category.  Totals add only the listed categories.  The
    share is text such as ``66.67%``, null for a country total of 0.  Ordered by
    country, then territory total descending, then territory name.
    """
    cols = [column_name_for(c) for c in categories]
    pivot = category_pivot(territory_category_sales(wh), ["country_region_code", "territory_name"],
                           "product_category_name", categories, "total_sales_quantity")
    out = share_of_parent(pivot, ["country_region_code"], cols)
    return out.select("country_region_code", "territory_name", *cols, "territory_total_quantity",
                      "country_region_total_quantity", "territory_share_within_country").orderBy(
        F.col("country_region_code").asc_nulls_last(),
        F.col("territory_total_quantity").desc_nulls_last(),
        F.col("territory_name").asc_nulls_last())


def category_pivot_report(wh: Warehouse, categories: Sequence[str] = DEFAULT_CATEGORIES
                          ) -> DataFrame:
    """Territory units with one zero-filled column per listed category."""
    return category_pivot(territory_category_sales(wh), ["country_region_code", "territory_name"],
                          "product_category_name", categories, "total_sales_quantity")


# ---------------------------------------------------------------------------
# Profit drivers


def latest_sales_date(wh: Warehouse) -> DataFrame:
    """One row: the latest calendar date carrying a sale (null if none)."""
    cal = wh.dim_date.select(F.col("date").alias("order_date"))
    return wh.fact_sales.select("order_date").join(cal, "order_date", "left_semi").agg(
        F.max("order_date").alias("latest_date"))


def _anchor(wh: Warehouse) -> Column:
    return latest_sales_date(wh).scalar()


def _product_windows(wh: Warehouse, months: int = 12) -> DataFrame:
    """Per product: revenue and units of rows with price and quantity, in the current
    and prior trailing windows around the latest sale date.

    Margin is linear in the row, so ``sum((price - cost) * q)`` over a product's
    rows equals ``sum(price * q) - cost * sum(q)``: the fact is reduced to one row
    per product before the product's cost is known.
    """
    usable = F.col("unit_price").isNotNull() & F.col("total_order_quantity").isNotNull()
    dated = wh.fact_sales.join(
        wh.dim_date.select(F.col("date").alias("order_date")), "order_date", "left_semi")
    dated = dated.withColumn("_anchor", _anchor(wh))
    return trailing_period_totals(
        dated, F.col("_anchor"), ["product_id"], "order_date",
        {"amount": F.when(usable, F.col("unit_price") * F.col("total_order_quantity")),
         "units": F.when(usable, F.col("total_order_quantity"))},
        months, current="cur", prior="pri")


def _window_margin(amount: str, units: str) -> Column:
    m = F.col(amount) - F.col("standard_cost") * F.col(units)
    return F.coalesce(m, F.lit(0)).cast("decimal(38,4)")


def _ttm_by(wh: Warehouse, keys: Sequence[str], months: int) -> DataFrame:
    per_product = _product_windows(wh, months).join(
        wh.dim_product.select("product_id", "product_subcategory_name", "standard_cost"),
        "product_id")
    per_product = per_product.select(
        "product_id", "product_subcategory_name",
        _window_margin("cur_amount", "cur_units").alias("cur"),
        _window_margin("pri_amount", "pri_units").alias("pri"))
    out = per_product.groupBy(*keys).agg(
        F.sum("cur").cast("decimal(38,4)").alias("current_ttm_margin"),
        F.sum("pri").cast("decimal(38,4)").alias("prior_ttm_margin"))
    return out.withColumn("margin_growth_rate",
                          margin_growth_rate("current_ttm_margin", "prior_ttm_margin"))


def subcategory_ttm_margin(wh: Warehouse, months: int = 12) -> DataFrame:
    """Current and prior trailing margin and growth for every subcategory (null a group)."""
    return _ttm_by(wh, ["product_subcategory_name"], months)


def product_ttm_margin_growth(wh: Warehouse, months: int = 12) -> DataFrame:
    """Current and prior trailing margin and growth per product."""
    return _ttm_by(wh, ["product_id", "product_subcategory_name"], months)


def profit_drivers(wh: Warehouse, months: int = 12, top: int = 10) -> DataFrame:
    """The ``top`` subcategories by current trailing margin; ties to the smaller name,
    a null name last."""
    return subcategory_ttm_margin(wh, months).orderBy(
        F.col("current_ttm_margin").desc_nulls_last(),
        F.col("product_subcategory_name").asc_nulls_last()).limit(top)


# ---------------------------------------------------------------------------
# Inventory efficiency


def product_volume(wh: Warehouse) -> DataFrame:
    """Lifetime units sold and current stock per sold product."""
    per_product = wh.fact_sales.groupBy("product_id").agg(
        F.sum("total_order_quantity").cast("bigint").alias("total_volume_sold"))
    return per_product.join(
        wh.dim_product.select("product_id", "product_name", "product_category_name",
                              "inventory_quantity"), "product_id").select(
        "product_id", "product_name", "product_category_name", "inventory_quantity",
        "total_volume_sold")


def _volume_totals(volume: DataFrame) -> Column:
    return volume.agg(F.struct(
        F.sum("total_volume_sold").cast("decimal(38,0)").alias("vol_total"),
        F.count("total_volume_sold").alias("vol_count"),
        F.sum("inventory_quantity").cast("decimal(38,0)").alias("inv_total"),
        F.count("inventory_quantity").alias("inv_count"))).scalar()


def inventory_benchmarks(volume: DataFrame) -> DataFrame:
    """One row: mean lifetime units and mean stock over sold products (unrounded)."""
    return volume.agg(F.avg("total_volume_sold").cast("double").alias("avg_global_volume"),
                      F.avg("inventory_quantity").cast("double").alias("avg_global_inventory"))


def _mean2(total: Column, count: Column) -> Column:
    """A mean of whole numbers rounded half away from zero to two places, as a double."""
    return ratio_half_up(total, count).cast("double")


def product_classes(wh: Warehouse) -> DataFrame:
    """Classify each sold, stocked product against the catalogue means.

    Means cover all sold products (stock null or not); rows with null stock
    are removed only afterwards.  Labels compare with the exact means; the
    displayed benchmarks are rounded to two places.
    """
    volume = product_volume(wh)
    # The catalogue totals are one scalar subquery, projected once.
    volume = volume.withColumn("_t", _volume_totals(volume))
    vt, vc, it, ic = (F.col("_t.vol_total"), F.col("_t.vol_count"),
                      F.col("_t.inv_total"), F.col("_t.inv_count"))
    label = quadrant_label(sign_against_mean("total_volume_sold", vt, vc),
                           sign_against_mean("inventory_quantity", it, ic))
    return volume.where(F.col("inventory_quantity").isNotNull()).select(
        "product_id", "product_name", "product_category_name", "total_volume_sold",
        _mean2(vt, vc).alias("benchmark_avg_volume"), "inventory_quantity",
        _mean2(it, ic).alias("benchmark_avg_inventory"), label.alias("product_classification"))


def inventory_efficiency(wh: Warehouse) -> DataFrame:
    """The class of each sold, stocked product, by units sold descending, then product id."""
    return product_classes(wh).orderBy(
        F.col("total_volume_sold").desc_nulls_last(), "product_id").drop("product_id")


def efficiency_stars(wh: Warehouse) -> DataFrame:
    """Products selling above the mean volume while holding below the mean stock."""
    return inventory_efficiency(wh).where(F.col("product_classification") == "Efficiency Star")


# ---------------------------------------------------------------------------
# Portfolio rationalization


def product_revenue(wh: Warehouse) -> DataFrame:
    """Lifetime revenue and current standard cost per sold product (no calendar join)."""
    per_product = wh.fact_sales.groupBy("product_id").agg(
        F.sum("total_sales").cast("decimal(38,4)").alias("total_revenue"))
    return per_product.join(
        wh.dim_product.select("product_id", "product_name", "product_category_name",
                              "standard_cost"), "product_id").select(
        "product_id", "product_name", "product_category_name", "standard_cost", "total_revenue")


def cost_revenue_benchmarks(revenue: DataFrame) -> DataFrame:
    """One row: mean standard cost and mean lifetime revenue, one vote per product."""
    return revenue.agg(F.avg("standard_cost").cast("double").alias("avg_cost"),
                       F.avg("total_revenue").cast("double").alias("avg_revenue"))


def high_cost_low_sales(revenue: DataFrame) -> DataFrame:
    """Products with cost strictly above the mean cost and revenue strictly below the
    mean revenue; a value on its mean, or null, fails."""
    t = revenue.agg(F.struct(
        F.sum("standard_cost").alias("cost_total"), F.count("standard_cost").alias("cost_count"),
        F.sum("total_revenue").alias("rev_total"), F.count("total_revenue").alias("rev_count"),
    )).scalar()
    tagged = revenue.withColumn("_t", t)
    return tagged.where(
        (sign_against_mean("standard_cost", F.col("_t.cost_total"), F.col("_t.cost_count")) > 0)
        & (sign_against_mean("total_revenue", F.col("_t.rev_total"), F.col("_t.rev_count")) < 0)
    ).drop("_t")


def product_quarterly_sales(wh: Warehouse) -> DataFrame:
    """Units, revenue and distinct orders per product and calendar quarter, with the
    product's recency rank (1 = its latest selling quarter, however old).

    A large catalogue has more product-quarters than one task can hold, so those of a large
    fact are dealt over the tasks before they are summed.
    """
    dated = spread(_dated(wh), "product_id", "year", "quarter", rows=wh.fact_sales.count())
    q = dated.groupBy("product_id", "year", "quarter").agg(
        F.sum("total_order_quantity").cast("bigint").alias("quarterly_units"),
        F.sum("total_sales").cast("decimal(38,4)").alias("quarterly_revenue"),
        F.countDistinct("sales_order_id").alias("quarterly_orders"))
    q = q.join(wh.dim_product.select("product_id", "product_name", "product_category_name"),
               "product_id")
    recent_first = Window.partitionBy("product_id").orderBy(F.desc("year"), F.desc("quarter"))
    return q.select(
        "product_id", "product_name", "product_category_name",
        F.col("year").alias("sales_year"), F.col("quarter").alias("sales_quarter"),
        "quarterly_units", "quarterly_revenue", "quarterly_orders",
        F.row_number().over(recent_first).alias("quarter_rank"))


def quarter_over_quarter(quarterly: DataFrame) -> DataFrame:
    """Each product-quarter with the previous selling quarter's revenue and units and
    the revenue growth in percent (null unless the previous revenue is positive).

    The previous selling quarter is the next row in recency order, so the same
    window ordering as the rank is reused and no second sort is needed.
    """
    w = Window.partitionBy("product_id").orderBy(F.desc("sales_year"), F.desc("sales_quarter"))
    out = quarterly.withColumn("prev_quarter_revenue", F.lead("quarterly_revenue").over(w)) \
        .withColumn("prev_quarter_units", F.lead("quarterly_units").over(w))
    return out.withColumn("_growth", growth_percent("quarterly_revenue", "prev_quarter_revenue")) \
        .withColumn("revenue_qoq_growth", F.col("_growth").cast("double"))


def _summary(trends: DataFrame) -> DataFrame:
    """Per product: latest, previous, last-four and lifetime figures, with the exact
    totals the rules compare against."""
    r = F.col("quarter_rank")
    return trends.groupBy("product_id", "product_name", "product_category_name").agg(
        F.max(F.when(r == 1, F.col("sales_year"))).alias("_y"),
        F.max(F.when(r == 1, F.col("sales_quarter"))).alias("_q"),
        F.max(F.when(r == 1, F.col("quarterly_revenue"))).alias("latest_quarter_revenue"),
        F.max(F.when(r == 1, F.col("quarterly_units"))).alias("latest_quarter_units"),
        F.max(F.when(r == 2, F.col("quarterly_revenue"))).alias("previous_quarter_revenue"),
        F.max(F.when(r == 2, F.col("quarterly_units"))).alias("previous_quarter_units"),
        F.avg(F.when(r <= 2, F.col("_growth"))).alias("_growth_avg"),
        F.max(F.when(r <= 2, F.lit(1)).otherwise(F.lit(0))).alias("_has_recent"),
        F.sum(F.when(r <= 4, F.col("quarterly_revenue"))).cast("decimal(38,4)").alias(
            "last_4_quarters_revenue"),
        F.sum(F.when(r <= 4, F.col("quarterly_units"))).cast("bigint").alias(
            "last_4_quarters_units"),
        F.count(F.lit(1)).alias("total_quarters_with_sales"),
        F.sum("quarterly_revenue").alias("_rev_total"),
        F.count("quarterly_revenue").alias("_rev_count"),
    ).withColumn("latest_quarter", quarter_label("_y", "_q"))


_RECENT_COLUMNS = [
    "product_id", "product_name", "product_category_name", "latest_quarter",
    "latest_quarter_revenue", "latest_quarter_units", "previous_quarter_revenue",
    "previous_quarter_units", "avg_recent_qoq_growth", "last_4_quarters_revenue",
    "last_4_quarters_units", "total_quarters_with_sales", "avg_quarterly_revenue"]


def _public_recent(summary: DataFrame) -> DataFrame:
    return summary.withColumn("avg_recent_qoq_growth", F.col("_growth_avg").cast("double")) \
        .withColumn("avg_quarterly_revenue",
                    F.col("_rev_total").cast("double") / F.col("_rev_count"))


def recent_performance(trends: DataFrame) -> DataFrame:
    """Latest, previous, last-four-quarter and lifetime quarterly figures per product."""
    return _public_recent(_summary(trends)).select(*_RECENT_COLUMNS)


def _benchmark_totals(quarterly: DataFrame) -> Column:
    return quarterly.agg(F.struct(F.sum("quarterly_revenue").alias("total"),
                                  F.count("quarterly_revenue").alias("count"))).scalar()


def quarterly_revenue_benchmark(quarterly: DataFrame) -> DataFrame:
    """One row: mean quarterly revenue over every product-quarter."""
    return quarterly.agg(
        F.avg("quarterly_revenue").cast("double").alias("global_avg_quarterly_revenue"))


def _with_rules(summary: DataFrame, bench: Column, t: Thresholds) -> DataFrame:
    g, lat = F.col("_growth_avg"), F.col("latest_quarter_revenue")
    summary = summary.withColumn("_bench", bench)
    bt, bc = F.col("_bench.total"), F.col("_bench.count")
    return summary.select(
        "*",
        trend_label(g, "_has_recent", t).alias("recent_trend"),
        momentum_label(lat, "previous_quarter_revenue", t).alias("short_term_momentum"),
        recommendation(g, lat, "_rev_total", "_rev_count", bt, bc, "_has_recent", t,
                       "total_quarters_with_sales").alias("recommendation"),
        priority_level(g, lat, bt, bc, "_has_recent", t).alias("priority_level"),
        severity_rank(g, "_has_recent", t).alias("_severity"))


def _rules_input(wh: Warehouse) -> tuple[DataFrame, Column]:
    quarterly = product_quarterly_sales(wh)
    return _summary(quarter_over_quarter(quarterly)), _benchmark_totals(quarterly)


def portfolio_trend(wh: Warehouse, t: Thresholds = Thresholds()) -> DataFrame:
    """Recent trend and short-term momentum for every product with dated sales."""
    summary, bench = _rules_input(wh)
    return _with_rules(summary, bench, t).select("product_id", "recent_trend",
                                                 "short_term_momentum")


def portfolio_labels(wh: Warehouse, t: Thresholds = Thresholds()) -> DataFrame:
    """Recommendation and priority for every product with dated sales."""
    summary, bench = _rules_input(wh)
    return _with_rules(summary, bench, t).select("product_id", "recommendation",
                                                 "priority_level")


def _money2(c: str) -> Column:
    return F.round(F.coalesce(F.col(c), F.lit(0)), 2).cast("decimal(19,2)")


def portfolio_rationalization(wh: Warehouse, t: Thresholds = Thresholds()) -> DataFrame:
    """Trend, momentum, recommendation and priority for costly, low-revenue products.

    The screen runs first and the per-product quarter windows only see screened
    products; the quarterly benchmark is still taken over all product-quarters.
    Ordered by category, worst trend first, then product id.
    """
    screened = high_cost_low_sales(product_revenue(wh)).select("product_id")
    quarterly = product_quarterly_sales(wh)
    bench = _benchmark_totals(quarterly)
    trends = quarter_over_quarter(quarterly.join(screened, "product_id", "left_semi"))
    ruled = _with_rules(_summary(trends), bench, t)
    out = ruled.select(
        "product_id", "product_name", F.col("product_category_name").alias("category_name"),
        "latest_quarter",
        _money2("latest_quarter_revenue").alias("latest_quarter_revenue"),
        F.coalesce("latest_quarter_units", F.lit(0)).cast("bigint").alias("latest_quarter_units"),
        _money2("previous_quarter_revenue").alias("previous_quarter_revenue"),
        F.coalesce("previous_quarter_units", F.lit(0)).cast("bigint").alias(
            "previous_quarter_units"),
        _money2("last_4_quarters_revenue").alias("last_4_quarters_revenue"),
        F.coalesce("last_4_quarters_units", F.lit(0)).cast("bigint").alias(
            "last_4_quarters_units"),
        _money2("_growth_avg").alias("qoq_growth_percent"),
        "recent_trend", "short_term_momentum",
        F.round(F.coalesce(F.col("_rev_total") / F.col("_rev_count"), F.lit(0)), 2).cast(
            "decimal(19,2)").alias("avg_quarterly_revenue"),
        F.col("total_quarters_with_sales").cast("bigint").alias("total_quarters_with_sales"),
        "recommendation", "priority_level", "_severity")
    return out.orderBy(F.col("category_name").asc_nulls_last(), "_severity",
                       "product_id").drop("_severity")
