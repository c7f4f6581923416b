"""Stored warehouse: build, rerun, validation, publishing and round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from velostar.plans.publish import publish_reports
from velostar.plans.warehouse import (
    Warehouse, build_warehouse, read_fact, read_warehouse, validate_warehouse,
)
from velostar.sources.tables import load_sources, read_any


def test_build_rerun_and_validate(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    first = {r.table_name: r.row_count for r in build_warehouse(s, tmp_out).collect()}
    second = {r.table_name: r.row_count for r in build_warehouse(s, tmp_out).collect()}
    assert first == second and set(first) == {"fact_sales", "dim_product", "dim_territory",
                                              "dim_date"}
    assert spark.table("fact_sales").count() == first["fact_sales"]
    checks = {r.check_name: (r.violations, r.passed)
              for r in validate_warehouse(spark, tmp_out, tmp_out + "_checks").collect()}
    assert len(checks) == 10
    assert all(checks[c] == (0, True) for c in checks if c.endswith(("_schema", "_key")))
    # Undated fact rows never match the calendar.
    undated = read_fact(spark, tmp_out + "/fact_sales").where(F.col("order_date").isNull()).count()
    assert checks["fact_date"][0] == undated


def test_validation_fails_on_a_schema_change(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    build_warehouse(s, tmp_out).collect()
    wh = read_warehouse(spark, tmp_out)
    wh.dim_territory.withColumn("territory_id", F.col("territory_id").cast("string")).write.mode(
        "overwrite").parquet(tmp_out + "/dim_territory_changed")
    spark.read.parquet(tmp_out + "/dim_territory_changed").write.mode("overwrite").parquet(
        tmp_out + "/dim_territory")
    with pytest.raises(ValueError, match="dim_territory_schema"):
        validate_warehouse(spark, tmp_out, tmp_out + "_checks")
    written = {r.check_name: r.passed for r in spark.read.parquet(tmp_out + "_checks").collect()}
    assert written["dim_territory_schema"] is False and len(written) == 10


def test_publish_writes_parquet_and_csv_in_order(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    build_warehouse(s, tmp_out + "/wh").collect()
    wh = Warehouse(read_fact(spark, tmp_out + "/wh/fact_sales"), s.dim_product, s.dim_territory,
                   s.dim_date)
    counts = {r.report_name: r.row_count for r in publish_reports(wh, tmp_out + "/out").collect()}
    assert set(counts) == {"regional_demand", "profit_drivers", "inventory_efficiency",
                           "portfolio_rationalization"}
    csv = read_any(spark, tmp_out + "/out/regional_demand/csv", "csv",
                   options={"header": "true"})
    assert csv.count() == counts["regional_demand"]
    assert csv.columns[:2] == ["country_region_code", "territory_name"]
    totals = [int(r.territory_total_quantity) for r in csv.collect()]
    codes = [r.country_region_code for r in csv.collect()]
    for i in range(1, len(codes)):
        assert codes[i - 1] < codes[i] or (codes[i - 1] == codes[i] and totals[i - 1] >= totals[i])
    again = {r.report_name: r.row_count for r in publish_reports(wh, tmp_out + "/out").collect()}
    assert again == counts


def test_csv_extract_round_trip_under_declared_schema(spark, data_dir, tmp_out):
    from velostar.schemas import SALES_ORDER_HEADER
    s = load_sources(spark, str(data_dir / "odd"))
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    s.sales_order_header.write.option("header", "true").option(
        "timestampNTZFormat", micros).csv(tmp_out + "/headers_csv")
    back = read_any(spark, tmp_out + "/headers_csv", "csv", SALES_ORDER_HEADER,
                    {"header": "true", "timestampNTZFormat": micros})
    assert back.schema.simpleString() == SALES_ORDER_HEADER.simpleString()
    assert back.exceptAll(s.sales_order_header).count() == 0
    assert s.sales_order_header.exceptAll(back).count() == 0
