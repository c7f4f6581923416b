"""Conforming customer and product text before it enters the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velostar.functions.text import canonical_account, canonical_category, trim_ws


def conform_customers(customers: DataFrame, territories: DataFrame) -> DataFrame:
    """Canonical account numbers and territory ids checked against the territory table.

    ``territory_known`` is true exactly when the id names a territory; unknown or
    null ids become null.  Conforming twice changes nothing.
    """
    ids = territories.select(F.col("territory_id").alias("_tid")).where(
        F.col("_tid").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    rows = customers.join(ids, customers["territory_id"] == F.col("_tid"), "left")
    known = F.coalesce(F.col("_hit"), F.lit(False))
    return rows.select(
        "customer_id", "store_id",
        F.when(known, F.col("territory_id")).cast("int").alias("territory_id"),
        known.alias("territory_known"),
        canonical_account("account_number").alias("account_number"),
        "modified_date")


def conform_products(products: DataFrame) -> DataFrame:
    """Trimmed names and subcategories; categories mapped onto the five canonical ones.

    A category matching none of them (or null) becomes null.
    """
    return products.select(
        "product_id",
        trim_ws("product_name").alias("product_name"),
        canonical_category("product_category_name", keep_unknown=False).alias(
            "product_category_name"),
        trim_ws("product_subcategory_name").alias("product_subcategory_name"),
        "standard_cost", "inventory_quantity")


def conform(df: DataFrame, mapping: dict[str, str | Column], schema: StructType) -> DataFrame:
    """Rename and cast an extracted table onto a declared schema.

    ``mapping`` gives, for each target column, the source column name or an
    expression; target columns missing from ``mapping`` are taken from the
    source column of the same name.  The result has exactly the declared
    names, order and types; a value that does not fit its type becomes null
    (Spark's ``try_cast``), so dirty extracts reach the quarantine instead of
    failing the load.
    """
    cols = []
    for field in schema.fields:
        src = mapping.get(field.name, field.name)
        expr = F.col(src) if isinstance(src, str) else src
        cols.append(expr.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
