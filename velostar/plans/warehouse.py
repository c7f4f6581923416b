"""The star-schema warehouse: fact build, dimension builds, storage and checks.

The sales fact has one row per order line version: the line joined to its
order header and, through the header's customer, to the customer's territory.
Lines are summed on the six fact keys, so re-sent lines and corrections of one
line id add up rather than being dropped.

Join order matters at scale.  Headers are joined to customers first (headers
are a third of the line count), and only then are lines joined on the order id,
so the largest table is shuffled exactly once.  The following aggregation is
keyed by a superset of the order id, so Spark reuses the join's partitioning
and adds no second exchange.  Both joins get as many tasks as their rows need.

The stored fact is partitioned by order year, which lets a reload replace one
year in place and lets date-bounded readers prune whole years.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions.text import canonical_category, trim_ws
from velostar.operators.spreading import spread
from velostar.schemas import (
    DIM_DATE, DIM_PRODUCT, DIM_TERRITORY, FACT_KEY, FACT_SALES, WAREHOUSE_SCHEMAS,
    schema_mismatch,
)
from velostar.session import read_if_present, location_key, storage_path
from velostar.sources.tables import Sources, load_sources, table_path

FACT_PARTITION = "order_year"


@dataclass(frozen=True)
class Warehouse:
    """The star schema as lazy DataFrames.

    ``dim_product``, ``dim_territory`` and ``dim_date`` are whatever the caller
    decides the reports should see: the stored, conformed dimensions, or the
    source masters as stored when a report must group by the text exactly as
    the operational systems wrote it.
    """

    fact_sales: DataFrame
    dim_product: DataFrame
    dim_territory: DataFrame
    dim_date: DataFrame


# ---------------------------------------------------------------------------
# Builds


def build_fact_sales(detail: DataFrame, header: DataFrame, customer: DataFrame) -> DataFrame:
    """Order lines with order day, the customer's territory, quantity and gross revenue.

    Inner joins: lines without a header and headers without a customer drop
    out; a repeated header row repeats its lines.  The territory is the
    customer's, not the one booked on the order.  Revenue is gross (the
    discount column is informational only).
    """
    orders = header.select("sales_order_id", "customer_id",
                           F.to_date("order_date").alias("order_date"))
    orders = spread(orders, "customer_id").join(customer.select("customer_id", "territory_id"), "customer_id")
    lines = detail.select("sales_order_detail_id", "sales_order_id", "product_id",
                          "unit_price", "order_qty")
    joined = spread(lines, "sales_order_id").join(orders.select("sales_order_id", "territory_id", "order_date"),
                        "sales_order_id")
    fact = joined.groupBy(*FACT_KEY).agg(
        F.sum("order_qty").cast("bigint").alias("total_order_quantity"),
        F.sum(F.col("unit_price") * F.col("order_qty")).cast("decimal(19,4)").alias("total_sales"),
    )
    return fact.select(*FACT_SALES.fieldNames())


def build_dim_product(products: DataFrame) -> DataFrame:
    """Product dimension: names and subcategories trimmed, categories in canonical spelling.

    A category matching one of the five canonical names (ignoring case and
    surrounding spaces) takes that spelling; other values stay as trimmed.
    Conforming twice gives the same rows.
    """
    return products.select(
        "product_id",
        trim_ws("product_name").alias("product_name"),
        canonical_category("product_category_name").alias("product_category_name"),
        trim_ws("product_subcategory_name").alias("product_subcategory_name"),
        F.col("standard_cost").cast("decimal(19,4)").alias("standard_cost"),
        F.col("inventory_quantity").cast("int").alias("inventory_quantity"),
    )


def build_dim_territory(territories: DataFrame) -> DataFrame:
    """Territory dimension: id, name and country, copied exactly."""
    return territories.select("territory_id", "territory_name", "country_region_code")


def build_dim_date(header: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last order day, keying errors included."""
    days = header.select(F.to_date("order_date").alias("d")).agg(
        F.min("d").alias("first"), F.max("d").alias("last"))
    cal = days.select(F.explode(F.sequence("first", "last")).alias("date"))
    return cal.select(F.col("date").alias("date_key"), "date",
                      F.year("date").alias("year"), F.quarter("date").alias("quarter"))


# ---------------------------------------------------------------------------
# Storage


def _fact_for_storage(fact: DataFrame) -> DataFrame:
    return fact.withColumn(FACT_PARTITION, F.year("order_date"))


def write_fact(fact: DataFrame, path: str) -> None:
    """Store the fact partitioned by order year, replacing what was there.

    Rows are rebalanced by year first: a small year becomes one file, and a large one as
    many files of Spark's advised size as it needs, instead of one file for each task.
    """
    (_fact_for_storage(fact).hint("rebalance", F.col(FACT_PARTITION))
     .write.mode("overwrite").partitionBy(FACT_PARTITION).parquet(path))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*FACT_SALES.fieldNames())


def write_warehouse(wh: Warehouse, location: str) -> None:
    """Write the four tables below ``location``; a rerun overwrites them."""
    write_fact(wh.fact_sales, f"{location}/fact_sales")
    for name, df in (("dim_product", wh.dim_product), ("dim_territory", wh.dim_territory),
                     ("dim_date", wh.dim_date)):
        df.write.mode("overwrite").parquet(f"{location}/{name}")


def read_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """The stored star schema, one DataFrame per table."""
    return Warehouse(
        fact_sales=read_fact(spark, f"{location}/fact_sales"),
        dim_product=spark.read.parquet(f"{location}/dim_product"),
        dim_territory=spark.read.parquet(f"{location}/dim_territory"),
        dim_date=spark.read.parquet(f"{location}/dim_date"),
    )


def register_warehouse(wh: Warehouse) -> None:
    """Expose the tables to SQL users as temporary views under their table names."""
    for name in WAREHOUSE_SCHEMAS:
        getattr(wh, name).createOrReplaceTempView(name)


def build_warehouse(sources: Sources, location: str) -> DataFrame:
    """Build and store fact, product, territory and calendar tables; return row counts.

    Rerunning replaces the tables.  The stored tables are registered as views
    for SQL users.  Counts come from the stored tables, so they are what the
    reports will read.
    """
    spark = sources.sales_order_detail.sparkSession
    wh = Warehouse(
        fact_sales=build_fact_sales(sources.sales_order_detail, sources.sales_order_header,
                                    sources.sales_customer),
        dim_product=build_dim_product(sources.dim_product),
        dim_territory=build_dim_territory(sources.dim_territory),
        dim_date=build_dim_date(sources.sales_order_header),
    )
    write_warehouse(wh, location)
    stored = read_warehouse(spark, location)
    register_warehouse(stored)
    counts = None
    for name in WAREHOUSE_SCHEMAS:
        c = getattr(stored, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


# ---------------------------------------------------------------------------
# The stored fact shared by the reports

_fact_lock = threading.Lock()
_built: set[str] = set()

#: Bump when the stored fact layout changes, so stale copies are not reused.
FACT_LAYOUT = "fact-v2"

#: The tables that the fact is built from.
FACT_SOURCES = ("sales_order_detail", "sales_order_header", "sales_customer")


def _fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Changes with any file of the fact's sources, on every file system Spark can list."""
    place = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(source_dir, name) for name in FACT_SOURCES])
    found = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(
        F.count("*").alias("n"), F.bit_xor("file").alias("files")).first()
    return location_key(f"{FACT_LAYOUT}|{place}|{found['n']}|{found['files']}")


def stored_fact_path(spark: SparkSession, source_dir: str) -> str:
    """Where the sales fact of ``source_dir`` is stored, after building it if it is missing.

    The first call stores the fact below the shared folder (see
    :mod:`velostar.session`); later calls, in this or another session, find the
    stored copy as long as the source files are unchanged.
    """
    path = storage_path(spark, "warehouse", _fingerprint(spark, source_dir), "fact_sales")
    marker = path + "_COMMITTED"
    with _fact_lock:
        if path not in _built:
            if read_if_present(lambda: spark.read.json(marker)) is None:
                src = load_sources(spark, source_dir)
                write_fact(build_fact_sales(src.sales_order_detail, src.sales_order_header,
                                            src.sales_customer), path)
                spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode(
                    "overwrite").json(marker)
            _built.add(path)
    return path


def stored_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact of ``source_dir``, built once for a state of its files and then read."""
    return read_fact(spark, stored_fact_path(spark, source_dir))


def reporting_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The stored fact with the source dimension tables exactly as stored.

    Reports group by product and territory text as the operational systems wrote
    it (spelling variants stay separate groups) and join order days to the
    operational calendar, so their dimensions are the source masters.
    """
    src = load_sources(spark, source_dir)
    return Warehouse(fact_sales=stored_fact(spark, source_dir), dim_product=src.dim_product,
                     dim_territory=src.dim_territory, dim_date=src.dim_date)


# ---------------------------------------------------------------------------
# Checks


def is_stored(spark: SparkSession, location: str) -> bool:
    """Whether any table of the warehouse is stored below ``location``."""
    return any(_stored_table(spark, location, name) is not None for name in WAREHOUSE_SCHEMAS)


def _stored_table(spark: SparkSession, location: str, name: str) -> DataFrame | None:
    """A stored table with whatever columns it has, or None if there is none."""
    table = read_if_present(lambda: spark.read.parquet(f"{location}/{name}"))
    return table.drop(FACT_PARTITION) if table is not None and name == "fact_sales" else table


def validate_warehouse(spark: SparkSession, location: str, results_path: str | None = None,
                       fail_on_schema: bool = True) -> DataFrame:
    """Check the stored star schema; one row per check.

    Schema checks compare stored names and types with the declared schemas; key
    checks count dimension rows whose key is null or shared; fact checks count
    fact rows whose product, territory or order day matches no dimension row
    (a null key counts as unmatched).  A missing table counts as empty and a missing
    column, or a value of another type, as null, so a damaged warehouse gets all its rows
    too.  They are written to ``results_path`` before the run fails on a schema violation.
    """
    tables, counts = {}, []
    for name, declared in WAREHOUSE_SCHEMAS.items():
        stored = _stored_table(spark, location, name)
        broken = stored is None or bool(schema_mismatch(stored.schema, declared))
        counts.append(spark.range(1).select(F.lit(f"{name.removesuffix('_sales')}_schema").alias("check_name"),
                                            F.lit(int(broken)).alias("violations")))
        tables[name] = spark.createDataFrame([], declared) if stored is None else stored.select(*(
            (F.col(f"`{c.name}`").try_cast(c.dataType) if c.name in stored.columns
             else F.lit(None).cast(c.dataType)).alias(c.name) for c in declared))
    fact = tables["fact_sales"]
    for name, key in (("dim_product", "product_id"), ("dim_territory", "territory_id"), ("dim_date", "date_key")):
        rows = tables[name].groupBy(key).agg(F.count("*").alias("n"))
        bad = F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")))
        counts.append(rows.agg(F.lit(f"{name}_key").alias("check_name"), F.coalesce(bad, F.lit(0)).alias("violations")))
    for name, key, column in (("dim_product", "product_id", "product_id"), ("dim_date", "date", "order_date"),
                              ("dim_territory", "territory_id", "territory_id")):
        # One row per key of the fact, so a frequent key doesn't reach the join row by row.
        rows = fact.groupBy(F.col(column).alias("fact_key")).agg(F.count("*").alias("n"))
        unmatched = rows.join(tables[name], F.col("fact_key") == F.col(key), "left_anti")
        counts.append(unmatched.agg(F.lit(f"fact_{name.removeprefix('dim_')}").alias("check_name"),
                                    F.coalesce(F.sum("n"), F.lit(0)).alias("violations")))
    result = counts[0]
    for one in counts[1:]:
        result = result.unionByName(one)
    result = result.select("check_name", F.col("violations").cast("bigint").alias("violations"),
                           (F.col("violations") == 0).alias("passed"))
    if results_path:
        result.coalesce(1).write.mode("overwrite").parquet(results_path)
        result = spark.read.parquet(results_path)
    if fail_on_schema:
        failed = [r.check_name for r in result.where(
            F.col("check_name").endswith("_schema") & ~F.col("passed")).select(
            "check_name").collect()]
        if failed:
            raise ValueError("warehouse schema check failed: " + ", ".join(sorted(failed)))
    return result


__all__ = [
    "Warehouse", "build_fact_sales", "build_dim_product", "build_dim_territory",
    "build_dim_date", "write_fact", "read_fact", "write_warehouse", "read_warehouse",
    "register_warehouse", "build_warehouse", "stored_fact", "reporting_warehouse",
    "validate_warehouse", "DIM_DATE", "DIM_PRODUCT", "DIM_TERRITORY", "FACT_SALES",
]
