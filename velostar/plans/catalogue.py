"""The warehouse as named tables, and the product scorecard computed from them.

Dashboards and SQL users read the star schema by name from one catalogue database.  The
tables are external: the catalogue holds their names, and the jobs own the Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.plans import reports
from velostar.plans.warehouse import FACT_PARTITION, Warehouse
from velostar.session import storage_path

DATABASE = "ProductDevelopment"

#: Names in the catalogue of the warehouse's tables.
TABLE_NAMES = {"fact_sales": "FactSales", "dim_product": "DimProduct",
               "dim_territory": "DimTerritory", "dim_date": "DimDate"}


def name_tables(spark: SparkSession, paths: dict[str, str], database: str = DATABASE) -> None:
    """Let the catalogue's names stand for the Parquet tables at ``paths``.

    A name that stood for other files is moved; those files stay.  A table whose files
    belong to the catalogue itself is never replaced.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{storage_path(spark, 'catalogue')}'")
    for name, path in paths.items():
        table = f"{database}.{TABLE_NAMES[name]}"
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} is not an external table")
            spark.sql(f"DROP TABLE {table}")
        found = spark.catalog.createTable(table, path, "parquet")
        if FACT_PARTITION in found.columns:
            spark.catalog.recoverPartitions(table)


def named_warehouse(spark: SparkSession, database: str = DATABASE) -> Warehouse:
    """The star schema, read by name."""
    tables = {name: spark.table(f"{database}.{table}") for name, table in TABLE_NAMES.items()}
    return Warehouse(tables.pop("fact_sales").drop(FACT_PARTITION), **tables)


def top_countries(wh: Warehouse) -> DataFrame:
    """The country with the most units of each product; ties go to the smaller code."""
    units = wh.fact_sales.groupBy("product_id", "territory_id").agg(F.sum("total_order_quantity").alias("units"))
    units = units.join(wh.dim_territory, "territory_id").groupBy("product_id", "country_region_code").agg(
        F.sum("units").alias("units")).where("units is not null")
    best = F.min(F.struct(-F.col("units"), "country_region_code"))
    return units.groupBy("product_id").agg(best.getField("country_region_code").alias("top_country"))


def portfolio_roadmap(wh: Warehouse) -> DataFrame:
    """One row per product, sold or not, with the verdicts of the four reports.

    Where it sells most, its margin and growth, its stock class, whether it costs much and
    sells little, and what to do about it.  A verdict is null for products a report leaves out.
    """
    screened = reports.high_cost_low_sales(reports.product_revenue(wh)).select(
        "product_id", F.lit(True).alias("high_cost_low_sales"))
    roadmap = wh.dim_product.select("product_id", "product_name", "product_category_name")
    for verdict in (
            top_countries(wh),
            reports.product_ttm_margin_growth(wh).select("product_id", "current_ttm_margin", "margin_growth_rate"),
            reports.product_classes(wh).select("product_id", "product_classification"),
            screened, reports.portfolio_labels(wh)):
        roadmap = roadmap.join(verdict, "product_id", "left")
    return roadmap.withColumn("high_cost_low_sales", F.coalesce("high_cost_low_sales", F.lit(False)))
