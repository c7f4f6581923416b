"""Published queries: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` holds the operational tables as one Parquet dataset per table
(``sales_order_detail.parquet``, ``sales_order_header.parquet``, ...).  Each
function returns a DataFrame.

Reports read the stored sales fact (built once per source snapshot, see
:func:`velostar.plans.warehouse.stored_fact`) with the source dimension
tables exactly as stored.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from velostar import __version__

from velostar.plans import (
    analytics, catalogue, loads, opportunities, product_updates, publish, reconcile, reports, supply, warehouse)
from velostar.plans.warehouse import (
    build_dim_date as _build_dim_date,
    build_dim_product as _build_dim_product,
    build_dim_territory as _build_dim_territory,
    reporting_warehouse,
    stored_fact,
)
from velostar.session import storage_path, location_key
from velostar.sources import conform, ingest
from velostar.sources.tables import load_sources, read_source, table_path
from velostar.streaming import pipelines


def _wh(spark: SparkSession, source_dir: str):
    return reporting_warehouse(spark, source_dir)


def _job_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """Storage for one job's tables; keyed by source and library version so a new
    release never resumes from state written by an older one."""
    return storage_path(spark, "jobs", job, location_key(f"{__version__}|{source_dir}"))


# --- warehouse -------------------------------------------------------------

def build_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, stored in the warehouse and read back."""
    return stored_fact(spark, source_dir)


def build_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The conformed product dimension, stored and read back."""
    path = _job_dir(spark, source_dir, "dim_product")
    _build_dim_product(load_sources(spark, source_dir).dim_product).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def build_dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The territory dimension, stored and read back."""
    path = _job_dir(spark, source_dir, "dim_territory")
    _build_dim_territory(load_sources(spark, source_dir).dim_territory).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gap-free calendar over all order days, stored and read back."""
    path = _job_dir(spark, source_dir, "dim_date")
    _build_dim_date(load_sources(spark, source_dir).sales_order_header).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


# --- regional demand -----------------------------------------------------------

def territory_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.territory_category_sales(_wh(spark, source_dir))


def category_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_pivot_report(_wh(spark, source_dir))


def regional_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.regional_demand(_wh(spark, source_dir))


# --- profit drivers ------------------------------------------------------------

def latest_sales_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.latest_sales_date(_wh(spark, source_dir))


def subcategory_ttm_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.subcategory_ttm_margin(_wh(spark, source_dir))


def product_ttm_margin_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_ttm_margin_growth(_wh(spark, source_dir))


def profit_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_drivers(_wh(spark, source_dir))


# --- inventory efficiency --------------------------------------------------------

def product_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_volume(_wh(spark, source_dir))


def inventory_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.inventory_benchmarks(reports.product_volume(_wh(spark, source_dir)))


def inventory_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.inventory_efficiency(_wh(spark, source_dir))


def efficiency_stars(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.efficiency_stars(_wh(spark, source_dir))


# --- portfolio rationalization ---------------------------------------------------

def product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_revenue(_wh(spark, source_dir))


def cost_revenue_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cost_revenue_benchmarks(reports.product_revenue(_wh(spark, source_dir)))


def high_cost_low_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.high_cost_low_sales(reports.product_revenue(_wh(spark, source_dir)))


def product_quarterly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_quarterly_sales(_wh(spark, source_dir))


def quarter_over_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    q = reports.quarter_over_quarter(reports.product_quarterly_sales(_wh(spark, source_dir)))
    return q.drop("_growth")


def recent_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.recent_performance(
        reports.quarter_over_quarter(reports.product_quarterly_sales(_wh(spark, source_dir))))


def quarterly_revenue_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quarterly_revenue_benchmark(
        reports.product_quarterly_sales(_wh(spark, source_dir)))


def portfolio_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.portfolio_trend(_wh(spark, source_dir))


def portfolio_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.portfolio_labels(_wh(spark, source_dir))


def portfolio_rationalization(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.portfolio_rationalization(_wh(spark, source_dir))



# --- sales, customer and catalogue analytics ------------------------------------

def _src(spark: SparkSession, source_dir: str):
    return load_sources(spark, source_dir)


def category_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_share_by_country(_wh(spark, source_dir))


def territory_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.territory_revenue_rank(_wh(spark, source_dir))


def monthly_country_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_country_sales(_wh(spark, source_dir),
                                           _src(spark, source_dir).sales_order_header)


def regional_demand_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.regional_demand_by_year(_wh(spark, source_dir))


def fiscal_year_group_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.fiscal_year_group_revenue(_wh(spark, source_dir))


def rolling_28day_territory_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rolling_28day_territory_revenue(_wh(spark, source_dir))


def territory_mismatch_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.territory_mismatch_orders(s.sales_order_header, s.sales_customer)


def ship_lead_time_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ship_lead_time_by_territory(_src(spark, source_dir).sales_order_header)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.customer_lifetime_value(s.sales_order_detail, s.sales_order_header)


def top_stores_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.top_stores_by_country(s.sales_order_detail, s.sales_order_header,
                                           s.sales_customer, s.dim_territory)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.customer_cohort_retention(s.sales_order_header, s.sales_customer)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.repeat_purchase_rate(s.sales_order_header, s.sales_customer,
                                          s.dim_territory)


def lapsed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lapsed_customers(_wh(spark, source_dir),
                                      _src(spark, source_dir).sales_order_header)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.customer_segments(s.sales_order_detail, s.sales_order_header,
                                       s.sales_customer, s.dim_date)


def online_vs_reseller_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.online_vs_reseller_revenue(s.sales_order_detail, s.sales_order_header)


def order_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.order_status_breakdown(s.sales_order_detail, s.sales_order_header)


def line_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.line_duplicates(_src(spark, source_dir).sales_order_detail)


def late_arriving_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.late_arriving_lines(s.sales_order_detail, s.sales_order_header)


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.referential_integrity_report(
        s.sales_order_detail, s.sales_order_header, s.sales_customer, s.dim_product,
        s.product_updates, s.dim_territory, s.dim_date)


def product_price_dispersion(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.product_price_dispersion(s.sales_order_detail, s.dim_product)


def frequently_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.frequently_bought_together(_src(spark, source_dir).sales_order_detail)


def product_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_return_rate(_src(spark, source_dir).sales_order_detail)


def discontinued_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.discontinued_product_sales(s.sales_order_detail, s.sales_order_header,
                                                s.dim_product)


def line_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.line_margin(_wh(spark, source_dir))


def below_cost_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.below_cost_sales(_wh(spark, source_dir))


def average_selling_price_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.average_selling_price_by_quarter(_wh(spark, source_dir))


def category_quarterly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_quarterly_revenue(_wh(spark, source_dir))


def subcategory_margin_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.subcategory_margin_bridge(_wh(spark, source_dir))


def inventory_cover_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.inventory_cover_days(_wh(spark, source_dir))


def subcategory_yoy_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.subcategory_yoy_margin(_wh(spark, source_dir))


def product_abc_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_abc_classification(_wh(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_products_per_category(_wh(spark, source_dir))


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.approx_distinct_customers(s.sales_order_header, s.sales_customer,
                                               s.dim_territory)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(_wh(spark, source_dir))


def approx_quarterly_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.approx_quarterly_distinct_orders(s.sales_order_detail, s.sales_order_header)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_top_products(_src(spark, source_dir).sales_order_detail)


def product_units_trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_units_trend_forecast(_wh(spark, source_dir))


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_demand_forecast(_wh(spark, source_dir))


# --- ingestion, conforming and the product change feed ---------------------------

def ingest_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_source(spark, source_dir, "sales_order_detail")
    return ingest.ingest_order_lines(lines, _job_dir(spark, source_dir, "order_lines"))


def ingest_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    headers = read_source(spark, source_dir, "sales_order_header")
    return ingest.ingest_order_headers(headers, _src(spark, source_dir).dim_date,
                                       _job_dir(spark, source_dir, "order_headers"))


def dedup_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.dedup_order_lines(_src(spark, source_dir).sales_order_detail)


def conform_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    path = _job_dir(spark, source_dir, "conformed_customers")
    conform.conform_customers(s.sales_customer, s.dim_territory).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def conform_products(spark: SparkSession, source_dir: str) -> DataFrame:
    path = _job_dir(spark, source_dir, "conformed_products")
    conform.conform_products(_src(spark, source_dir).dim_product).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def apply_product_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    current, rejected = product_updates.apply_product_updates(s.dim_product, s.product_updates)
    base = _job_dir(spark, source_dir, "product_state")
    rejected.write.mode("overwrite").parquet(base + "/quarantine")
    current.write.mode("overwrite").parquet(base + "/current")
    return spark.read.parquet(base + "/current")


def build_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dated versions of every product's cost and stock, stored and read back."""
    s = _src(spark, source_dir)
    path = _job_dir(spark, source_dir, "product_history")
    product_updates.build_product_history(s.dim_product, s.product_updates).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def line_margin_asof_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.line_margin_asof_cost(s.sales_order_detail, s.sales_order_header,
                                           s.product_updates, s.dim_product)


# --- stored warehouse, publishing and loads --------------------------------------

_STREAM_LAYOUT = "streams-v5"


def _warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    return _job_dir(spark, source_dir, "warehouse")


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store fact, product, territory and calendar tables; row counts."""
    return warehouse.build_warehouse(_src(spark, source_dir), _warehouse_dir(spark, source_dir))


def _stored_warehouse(spark: SparkSession, source_dir: str) -> str:
    """Where the warehouse is stored; it is built only if nothing is there."""
    location = _warehouse_dir(spark, source_dir)
    if not warehouse.is_stored(spark, location):
        warehouse.build_warehouse(_src(spark, source_dir), location).collect()
    return location


def validate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the stored warehouse's schemas, keys and fact references."""
    location = _stored_warehouse(spark, source_dir)
    return warehouse.validate_warehouse(spark, location, location + "_checks")


def portfolio_roadmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product scorecard, computed from the catalogue's named tables and stored."""
    s, base = _src(spark, source_dir), _job_dir(spark, source_dir, "roadmap")
    dimensions = {"dim_product": _build_dim_product(s.dim_product), "dim_date": s.dim_date,
                  "dim_territory": _build_dim_territory(s.dim_territory)}
    for name, table in dimensions.items():
        table.write.mode("overwrite").parquet(f"{base}/{name}")
    catalogue.name_tables(spark, {"fact_sales": warehouse.stored_fact_path(spark, source_dir),
                                  **{name: f"{base}/{name}" for name in dimensions}})
    catalogue.portfolio_roadmap(catalogue.named_warehouse(spark)).write.mode("overwrite").parquet(base + "/scorecard")
    return spark.read.parquet(base + "/scorecard")


def reconcile_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and revenue by stage; fails if the stored fact differs from its sources."""
    s, path = _src(spark, source_dir), _job_dir(spark, source_dir, "reconciliation")
    reconcile.reconcile_revenue(s.sales_order_detail, s.sales_order_header, s.sales_customer, s.dim_product,
                                s.dim_territory, s.dim_date).write.mode("overwrite").parquet(path)
    stages = spark.read.parquet(path)
    reconcile.check_against_fact(stages, stored_fact(spark, source_dir))
    return stages


def allocate_stock_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return supply.allocate_stock_by_territory(_wh(spark, source_dir))


def demand_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return supply.demand_level_shifts(_wh(spark, source_dir))


def stock_run_outs(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return supply.stock_run_outs(ingest.dedup_order_lines(s.sales_order_detail), s.sales_order_header,
                                 s.dim_product, s.product_updates, s.dim_date)


def expansion_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return opportunities.expansion_opportunities(_wh(spark, source_dir))


def discontinuation_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return opportunities.discontinuation_impact(_wh(spark, source_dir), _src(spark, source_dir).sales_order_header)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subtotals at every level, stored for dashboards and read back."""
    wh, path = _wh(spark, source_dir), _job_dir(spark, source_dir, "sales_cube")
    conformed = replace(wh, dim_product=_build_dim_product(wh.dim_product))
    opportunities.sales_cube(conformed, _src(spark, source_dir).sales_order_header).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then publish the four reports as Parquet and CSV."""
    location = _warehouse_dir(spark, source_dir)
    warehouse.build_warehouse(_src(spark, source_dir), location).collect()
    src = _src(spark, source_dir)
    wh = warehouse.Warehouse(warehouse.read_fact(spark, f"{location}/fact_sales"),
                             src.dim_product, src.dim_territory, src.dim_date)
    return publish.publish_reports(wh, _job_dir(spark, source_dir, "reports"))


def incremental_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact year by year of line modification, resuming after the last commit."""
    s = _src(spark, source_dir)
    location = _job_dir(spark, source_dir, "incremental_fact")
    cuts = loads.yearly_cut_points(s.sales_order_detail)
    return loads.incremental_fact_load(s.sales_order_detail, s.sales_order_header,
                                       s.sales_customer, location, cuts)


def reload_fact_year(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Rebuild one order year of the stored warehouse's fact from the current sources.

    Without a year, that of the latest sale is rebuilt.  Other years stay as stored.
    """
    s = _src(spark, source_dir)
    path = _stored_warehouse(spark, source_dir) + "/fact_sales"
    if year is None:
        dated = warehouse.Warehouse(warehouse.read_fact(spark, path), s.dim_product, s.dim_territory, s.dim_date)
        latest = reports.latest_sales_date(dated).first()["latest_date"]
        year = latest.year if latest else 0
    return loads.reload_fact_year(s.sales_order_detail, s.sales_order_header, s.sales_customer,
                                  path, year)


def _stream_dirs(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    base = storage_path(spark, "streams", name,
                        location_key(f"{__version__}|{_STREAM_LAYOUT}|{source_dir}"))
    return base + "/table", base + "/checkpoint"


def stream_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    root, ck = _stream_dirs(spark, source_dir, "fact_sales")
    return pipelines.stream_fact_sales(table_path(source_dir, "sales_order_detail"),
                                       s.sales_order_header, s.sales_customer, root, ck)


def stream_territory_category_units(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    root, ck = _stream_dirs(spark, source_dir, "territory_category_units")
    return pipelines.stream_territory_category_units(
        table_path(source_dir, "sales_order_detail"), s.sales_order_header, s.sales_customer,
        s.dim_product, s.dim_territory, root, ck)


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    root, ck = _stream_dirs(spark, source_dir, "daily_revenue")
    return pipelines.stream_daily_revenue(table_path(source_dir, "sales_order_detail"),
                                          s.sales_order_header, root, ck)


def stream_product_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    root, ck = _stream_dirs(spark, source_dir, "product_updates")
    return pipelines.stream_product_updates(table_path(source_dir, "product_updates"),
                                            s.dim_product, root, ck)
