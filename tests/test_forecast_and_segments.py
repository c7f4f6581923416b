"""Hand-worked cases for the demand forecast and the customer segments."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.frames import day, fact, source, ts
from velostar.plans import analytics
from velostar.plans.warehouse import Warehouse


@pytest.fixture()
def calendar(spark):
    return spark.sql("SELECT explode(sequence(DATE'2023-01-01', DATE'2025-12-31')) AS date").selectExpr(
        "date", "year(date) AS year", "quarter(date) AS quarter", "month(date) AS month")


def test_forecast_follows_trend_and_season(spark, calendar):
    units = {1: (10, 20, 30, 40), 2: (10, 30, 30, 10), 3: (0, 0, 8, 0)}
    rows = [{"product_id": p, "order_date": day(f"2024-0{m}-05"), "total_order_quantity": n, "unit_price": 1}
            for p, months in units.items() for m, n in enumerate(months, 1) if n]
    products = source(spark, "dim_product", [
        {"product_id": p, "product_category_name": c} for p, c in ((1, "rising"), (2, "seasonal"), (3, None))])
    found = {(r.product_category_name, r.year, r.month): r.forecast_units for r in
             analytics.category_demand_forecast(Warehouse(fact(spark, rows), products, None, calendar)).collect()}
    months = [(2024, m) for m in range(5, 13)] + [(2025, m) for m in range(1, 5)]
    season = {1: 10, 2: 30, 3: 30, 4: 10}
    assert found == pytest.approx(
        {("rising", *at): 50 + 10 * i for i, at in enumerate(months)}
        | {("seasonal", y, m): season.get(m, 20) for y, m in months} | {(None, *at): 8 for at in months})


def test_segments_part_good_customers_from_lapsed_ones(spark, calendar):
    orders = [(1, "2025-06-30", 900), (1, "2025-05-01", 100), (2, "2025-06-20", 800), (2, "2025-04-01", 300),
              (3, "2023-02-01", 5), (4, "2023-03-01", 6), (4, "2099-01-01", 7)]
    header = source(spark, "sales_order_header", [
        {"sales_order_id": i, "customer_id": c, "order_date": ts(f"{d} 08:00:00")} for i, (c, d, _) in enumerate(orders)])
    detail = source(spark, "sales_order_detail", [
        {"sales_order_detail_id": i, "sales_order_id": i, "product_id": 1, "unit_price": n, "order_qty": 1}
        for i, (*_, n) in enumerate(orders)])
    customer = source(spark, "sales_customer", [{"customer_id": c} for c in range(1, 6)])
    found = analytics.customer_segments(detail, header, customer, calendar, k=2).orderBy("customer_id").collect()
    assert [tuple(r) for r in found] == [
        (1, 0, 2, Decimal(1000), 0), (2, 10, 2, Decimal(1100), 0), (3, 880, 1, Decimal(5), 1), (4, 852, 1, Decimal(6), 1)]
