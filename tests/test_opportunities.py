"""Stock between counts, products to expand with, and subtotals, on hand-worked rows."""

from __future__ import annotations

from tests.frames import day, fact, source, ts
from velostar.plans.opportunities import expansion_opportunities, sales_cube
from velostar.plans.supply import stock_run_outs
from velostar.plans.warehouse import Warehouse, reporting_warehouse
from velostar.sources.tables import load_sources


def _warehouse(spark, rows) -> Warehouse:
    days = {r["order_date"] for r in rows}
    return Warehouse(
        fact_sales=fact(spark, rows),
        dim_product=source(spark, "dim_product", [
            {"product_id": i, "product_category_name": None if i == 3 else "Bikes",
             "product_subcategory_name": f"S{i}", "standard_cost": 1} for i in (1, 2, 3)]),
        dim_territory=source(spark, "dim_territory", [
            {"territory_id": i, "country_region_code": "US"} for i in (1, 2)]),
        dim_date=source(spark, "dim_date", [
            {"date": d, "year": d.year, "quarter": (d.month + 2) // 3} for d in days]))


def test_products_that_a_territory_never_sold_are_opportunities(spark):
    rows = [{"territory_id": t, "product_id": p, "order_date": day("2024-05-01"), "unit_price": 2,
             "total_order_quantity": q} for t, p, q in [(1, 1, 60), (1, 2, 20), (2, 2, 10), (2, 3, 10)]]
    found = expansion_opportunities(_warehouse(spark, rows)).collect()
    # Territory 1 has 80 of all 100 units, territory 2 has 20.
    assert sorted((r.territory_id, r["rank"], r.product_id, r.units, r.expected_units) for r in found) == [
        (1, 1, 3, 0, 8.0), (1, 2, 2, 20, 24.0), (2, 1, 1, 0, 12.0)]


def test_cube_tells_an_unknown_category_from_all_categories(spark):
    rows = [{"sales_order_id": o, "territory_id": 1, "product_id": p, "order_date": day("2024-05-01"),
             "unit_price": 3, "total_order_quantity": 1} for o, p in [(1, 1), (1, 3), (2, 3)]]
    header = source(spark, "sales_order_header", [{"sales_order_id": o, "customer_id": 7} for o in (1, 1, 2)])
    cube = sales_cube(_warehouse(spark, rows), header)
    top = {(r.product_level, r.product_category_name): (r.units, int(r.margin), r.orders, r.customers)
           for r in cube.where("place_level = 0 AND time_level = 0 AND product_level < 2").collect()}
    assert top == {(0, None): (3, 6, 2, 1), (1, None): (2, 4, 2, 1), (1, "Bikes"): (1, 2, 1, 1)}
    assert cube.count() == 3 * 3 * (1 + 2 + 2)


def test_stock_runs_out_between_counts(spark):
    products = source(spark, "dim_product", [{"product_id": 1}])
    updates = source(spark, "product_updates", [
        {"update_id": i, "product_id": 1, "changed_at": ts(at), "received_at": ts("2024-09-01"), "inventory_quantity": n}
        for i, (at, n) in enumerate([("2024-01-01", 5), ("2024-01-10 12:00", 9), ("2024-01-10 12:00", 3), ("2024-03-01", 0)])])
    sold = {1: ("2024-01-01", 50), 2: ("2024-01-02", 4), 3: ("2024-01-10 12:00", 2), 4: ("2024-01-10 13:00", 1),
            5: ("2024-02-01", 1)}  # the first is before any count
    header = source(spark, "sales_order_header", [{"sales_order_id": i, "order_date": ts(at)} for i, (at, _) in sold.items()])
    lines = source(spark, "sales_order_detail", [
        {"sales_order_detail_id": i, "sales_order_id": i, "product_id": 1, "order_qty": n} for i, (_, n) in sold.items()])
    calendar = source(spark, "dim_date", [{"date": day(at[:10])} for at in {at for at, _ in sold.values()}]).distinct()
    found = stock_run_outs(lines, header, products, updates, calendar).orderBy("counted_at").collect()
    assert [tuple(r)[2:] for r in found] == [
        (5, 6, ts("2024-01-10 12:00"), 1), (3, 2, None, 0), (0, 0, ts("2024-03-01"), 0)]


def test_rows_are_repeated_for_the_levels_only_where_they_are_counted(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    cube = sales_cube(reporting_warehouse(spark, folder), load_sources(spark, folder).sales_order_header)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    sent = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert any("customer_id" in line for line in sent)
    assert not [x for x in sent if "_level" in x and ("customer_id" in x or "sales_order_id" in x)]
