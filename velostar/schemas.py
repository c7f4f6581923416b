"""Declared schemas of the operational tables and of the stored warehouse.

Money is ``decimal(19,4)``; timestamps carry no time zone (``timestamp_ntz``).
Every field is nullable: the jobs decide what a null means, not the reader.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(),
    "boolean": BooleanType(), "date": DateType(), "timestamp_ntz": TimestampNTZType(),
    "decimal(19,4)": DecimalType(19, 4),
}


def _schema(columns: str) -> StructType:
    """Schema from ``"name type, name type, ..."`` using the few types above."""
    fields = []
    for item in columns.replace("decimal(19,4)", "decimal(19;4)").split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name.replace(";", ",")], True))
    return StructType(fields)


SALES_ORDER_DETAIL = _schema(
    "sales_order_detail_id bigint, sales_order_id bigint, carrier_tracking_number string, "
    "order_qty int, product_id bigint, unit_price decimal(19,4), "
    "unit_price_discount decimal(19,4), modified_date timestamp_ntz")

SALES_ORDER_HEADER = _schema(
    "sales_order_id bigint, customer_id bigint, territory_id int, order_date timestamp_ntz, "
    "due_date timestamp_ntz, ship_date timestamp_ntz, status int, online_order_flag boolean, "
    "purchase_order_number string, comment string, modified_date timestamp_ntz")

SALES_CUSTOMER = _schema(
    "customer_id bigint, store_id bigint, territory_id int, account_number string, "
    "modified_date timestamp_ntz")

PRODUCT_MASTER = _schema(
    "product_id bigint, product_number string, product_name string, "
    "product_category_name string, product_subcategory_name string, color string, "
    "size string, standard_cost decimal(19,4), list_price decimal(19,4), "
    "inventory_quantity int, sell_start_date date, discontinued_date date, "
    "modified_date timestamp_ntz")

PRODUCT_UPDATES = _schema(
    "update_id bigint, product_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
    "standard_cost decimal(19,4), inventory_quantity int, source_system string")

TERRITORY_MASTER = _schema(
    "territory_id int, territory_name string, country_region_code string, territory_group string")

CALENDAR = _schema(
    "date_key int, date date, year int, quarter int, month int, day_of_month int, "
    "day_of_week int, fiscal_year int")

#: Source tables by name, as they are stored by the operational systems.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "sales_order_detail": SALES_ORDER_DETAIL,
    "sales_order_header": SALES_ORDER_HEADER,
    "sales_customer": SALES_CUSTOMER,
    "dim_product": PRODUCT_MASTER,
    "product_updates": PRODUCT_UPDATES,
    "dim_territory": TERRITORY_MASTER,
    "dim_date": CALENDAR,
}

# Warehouse tables (the star schema).
FACT_SALES = _schema(
    "sales_order_detail_id bigint, sales_order_id bigint, product_id bigint, territory_id int, "
    "order_date date, unit_price decimal(19,4), total_order_quantity bigint, "
    "total_sales decimal(19,4)")

DIM_PRODUCT = _schema(
    "product_id bigint, product_name string, product_category_name string, "
    "product_subcategory_name string, standard_cost decimal(19,4), inventory_quantity int")

DIM_TERRITORY = _schema("territory_id int, territory_name string, country_region_code string")

DIM_DATE = _schema("date_key date, date date, year int, quarter int")

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "fact_sales": FACT_SALES,
    "dim_product": DIM_PRODUCT,
    "dim_territory": DIM_TERRITORY,
    "dim_date": DIM_DATE,
}

#: The group key of the sales fact; one stored row per distinct key.
FACT_KEY = ["sales_order_detail_id", "sales_order_id", "product_id", "territory_id",
            "order_date", "unit_price"]


def same_columns(actual: StructType, declared: StructType) -> bool:
    """True when names and types agree column by column (nullability ignored)."""
    a = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    d = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    return a == d


def schema_mismatch(actual: StructType, declared: StructType) -> list[str]:
    """Human-readable differences between a found and a declared schema."""
    found = {f.name: f.dataType.simpleString() for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType.simpleString():
            problems.append(f"{f.name} is {found[f.name]}, declared {f.dataType.simpleString()}")
    extra = [n for n in found if n not in declared.fieldNames()]
    problems.extend(f"unexpected column {n}" for n in extra)
    if not problems and [f.name for f in actual.fields] != declared.fieldNames():
        problems.append("column order differs")
    return problems
