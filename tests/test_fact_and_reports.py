"""Hand-worked cases for the fact build and the four reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.frames import day, fact, source, ts
from velostar.functions.rules import margin_growth_rate
from velostar.plans import reports
from velostar.plans.warehouse import Warehouse, build_fact_sales


def _calendar(spark, first="2019-01-01", last="2026-12-31"):
    return spark.sql(f"SELECT explode(sequence(DATE'{first}', DATE'{last}')) AS date").select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"), "date",
        F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), F.dayofmonth("date").alias("day_of_month"),
        ((F.dayofweek("date") + 5) % 7 + 1).alias("day_of_week"),
        (F.year("date") + F.when(F.month("date") >= 7, 1).otherwise(0)).alias("fiscal_year"))


def _wh(spark, fact_rows, products, territories=None):
    terr = source(spark, "dim_territory", territories or [
        {"territory_id": 1, "territory_name": "T1", "country_region_code": "US",
         "territory_group": "North America"}])
    return Warehouse(fact(spark, fact_rows), source(spark, "dim_product", products), terr,
                     _calendar(spark))


def test_fact_build_adds_repeats_and_keeps_customer_territory(spark):
    headers = source(spark, "sales_order_header", [
        {"sales_order_id": 10, "customer_id": 1, "order_date": ts("2024-01-15 00:00:00")},
        {"sales_order_id": 11, "customer_id": 2, "order_date": ts("2024-02-01 10:30:00")},
        {"sales_order_id": 12, "customer_id": 9, "order_date": ts("2024-02-02 00:00:00")}])
    customers = source(spark, "sales_customer", [
        {"customer_id": 1, "territory_id": 7}, {"customer_id": 2, "territory_id": None}])
    lines = source(spark, "sales_order_detail", [
        {"sales_order_detail_id": 1, "sales_order_id": 10, "product_id": 100, "unit_price": 5, "order_qty": 2},
        {"sales_order_detail_id": 1, "sales_order_id": 10, "product_id": 100, "unit_price": 5, "order_qty": 3},
        {"sales_order_detail_id": 2, "sales_order_id": 10, "product_id": 101, "unit_price": 7.5, "order_qty": 1},
        {"sales_order_detail_id": 3, "sales_order_id": 11, "product_id": 100, "unit_price": 5, "order_qty": 4},
        {"sales_order_detail_id": 4, "sales_order_id": 99, "product_id": 100, "unit_price": 5, "order_qty": 1},
        {"sales_order_detail_id": 5, "sales_order_id": 12, "product_id": 100, "unit_price": 5, "order_qty": 1}])
    rows = {r.sales_order_detail_id: r for r in build_fact_sales(lines, headers, customers).collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1].territory_id, rows[1].total_order_quantity, rows[1].total_sales) == (7, 5, Decimal("25.0000"))
    assert (rows[2].total_order_quantity, rows[2].total_sales) == (1, Decimal("7.5000"))
    assert rows[3].territory_id is None and rows[3].order_date == day("2024-02-01")
    assert rows[3].total_sales == Decimal("20.0000")


def test_fact_build_repeated_header_repeats_lines(spark):
    header_row = {"sales_order_id": 10, "customer_id": 1, "order_date": ts("2024-01-15 00:00:00")}
    headers = source(spark, "sales_order_header", [header_row, header_row])
    customers = source(spark, "sales_customer", [{"customer_id": 1, "territory_id": 3}])
    lines = source(spark, "sales_order_detail", [
        {"sales_order_detail_id": 1, "sales_order_id": 10, "product_id": 1, "unit_price": 2, "order_qty": 3}])
    row = build_fact_sales(lines, headers, customers).first()
    assert (row.total_order_quantity, row.total_sales) == (6, Decimal("12.0000"))


def test_regional_demand_pivot_totals_and_shares(spark):
    products = [{"product_id": i, "product_category_name": c} for i, c in
                enumerate(["Accessories", "Bikes", "Clothing", "Components", "Other", None], 1)]
    territories = [
        {"territory_id": 1, "territory_name": "North", "country_region_code": "CA"},
        {"territory_id": 2, "territory_name": "Central", "country_region_code": "DE"},
        {"territory_id": 3, "territory_name": "West", "country_region_code": "US"},
        {"territory_id": 4, "territory_name": "East", "country_region_code": "US"},
        {"territory_id": 5, "territory_name": "South", "country_region_code": "US"}]
    for t in territories:
        t["territory_group"] = "G"
    f = [{"product_id": 4, "territory_id": 1, "unit_price": 1, "total_order_quantity": 4},
         {"product_id": 5, "territory_id": 2, "unit_price": 1, "total_order_quantity": 3},
         {"product_id": 2, "territory_id": 3, "unit_price": 1, "total_order_quantity": 1},
         {"product_id": 3, "territory_id": 3, "unit_price": 1, "total_order_quantity": 1},
         {"product_id": 1, "territory_id": 4, "unit_price": 1, "total_order_quantity": 1},
         {"product_id": 5, "territory_id": 4, "unit_price": 1, "total_order_quantity": 50},
         {"product_id": 6, "territory_id": 5, "unit_price": 1, "total_order_quantity": 9}]
    out = reports.regional_demand(_wh(spark, f, products, territories)).collect()
    got = [(r.country_region_code, r.territory_name, r.territory_total_quantity,
            r.country_region_total_quantity, r.territory_share_within_country) for r in out]
    assert got == [("CA", "North", 4, 4, "100.00%"), ("DE", "Central", 0, 0, None),
                   ("US", "West", 2, 3, "66.67%"), ("US", "East", 1, 3, "33.33%"),
                   ("US", "South", 0, 3, "0.00%")]
    assert (out[2].bikes, out[2].clothing, out[3].accessories) == (1, 1, 1)


def test_profit_drivers_window_edges(spark):
    products = [{"product_id": 1, "product_subcategory_name": "Road", "standard_cost": 0}]
    f = [{"product_id": 1, "order_date": day(d), "unit_price": m, "total_order_quantity": 1}
         for d, m in [("2024-02-29", 1), ("2023-03-01", 2), ("2023-02-28", 4),
                      ("2022-03-01", 8), ("2022-02-28", 16)]]
    row = reports.profit_drivers(_wh(spark, f, products)).first()
    assert (row.current_ttm_margin, row.prior_ttm_margin) == (Decimal("3"), Decimal("12"))
    assert row.margin_growth_rate == -0.75


def test_margin_growth_cases(spark):
    cases = [(150, 100, 0.5), (-50, 100, -1.5), (50, 0, None), (50, -100, 1.5), (0, -100, -1.0),
             (-50, -100, -0.5), (-200, -100, 1.0)]
    df = spark.createDataFrame([(Decimal(c), Decimal(p)) for c, p, _ in cases],
                               "c decimal(38,4), p decimal(38,4)")
    got = [r.g for r in df.select(margin_growth_rate("c", "p").alias("g")).collect()]
    assert got == [e for _, _, e in cases]


def test_profit_drivers_old_groups_unknown_products_and_ties(spark):
    products = [{"product_id": i, "product_subcategory_name": f"S{i:02d}", "standard_cost": 0}
                for i in range(1, 14)]
    # S01..S09 earn 10..2 and S10, S11 both earn 1 in the current window.
    margins = {i: 11 - i for i in range(1, 10)}
    margins.update({10: 1, 11: 1})
    f = [{"product_id": i, "order_date": day("2024-01-10"), "unit_price": m,
          "total_order_quantity": 1} for i, m in margins.items()]
    f.append({"product_id": 12, "order_date": day("2019-05-01"), "unit_price": 9,
              "total_order_quantity": 1})   # only older sales
    f.append({"product_id": 13, "order_date": day("2023-01-20"), "unit_price": 7,
              "total_order_quantity": 1})
    f.append({"product_id": 999, "order_date": day("2024-02-01"), "unit_price": 1,
              "total_order_quantity": 1})   # unknown product sets the anchor
    wh = _wh(spark, f, products)
    every = {r.product_subcategory_name: r for r in reports.subcategory_ttm_margin(wh).collect()}
    assert (every["S12"].current_ttm_margin, every["S12"].prior_ttm_margin) == (0, 0)
    assert every["S12"].margin_growth_rate is None
    # With the anchor on 2024-02-01, 2023-01-20 falls in the prior window.
    assert (every["S13"].current_ttm_margin, every["S13"].prior_ttm_margin) == (0, 7)
    top = [r.product_subcategory_name for r in reports.profit_drivers(wh).collect()]
    assert top == [f"S{i:02d}" for i in range(1, 11)]


def test_inventory_efficiency_labels_and_means(spark):
    spec = {"A": (30, 10), "B": (30, 30), "C": (5, 10), "D": (5, 30), "E": (20, 10),
            "F": (5, 30), "G": (40, None), "H": (25, 20), "I": (None, 999)}
    products, f = [], []
    for i, (name, (vol, stock)) in enumerate(spec.items(), 1):
        shown = "D" if name == "F" else name
        products.append({"product_id": i, "product_name": shown, "product_category_name": "X",
                         "inventory_quantity": stock})
        if vol is not None:
            f.append({"product_id": i, "unit_price": 1, "total_order_quantity": vol})
    out = reports.inventory_efficiency(_wh(spark, f, products)).collect()
    got = [(r.product_name, r.total_volume_sold, r.product_classification) for r in out]
    assert got == [("A", 30, "Efficiency Star"), ("B", 30, "Mass Market"), ("H", 25, None),
                   ("E", 20, None), ("C", 5, "Niche"), ("D", 5, "Overstock"),
                   ("D", 5, "Overstock")]
    assert {(r.benchmark_avg_volume, r.benchmark_avg_inventory) for r in out} == {(20.0, 20.0)}


def test_high_cost_low_sales_screen(spark):
    spec = {"A": (30, 100), "B": (30, 300), "C": (10, 100), "D": (10, 300), "E": (20, 100),
            "F": (20, 300), "G": (30, 200), "H": (10, 200)}
    products = [{"product_id": i, "product_name": n, "standard_cost": c}
                for i, (n, (c, _)) in enumerate(spec.items(), 1)]
    products.append({"product_id": 99, "product_name": "unsold", "standard_cost": 1000})
    f = [{"product_id": i, "unit_price": r, "total_order_quantity": 1}
         for i, (_, (_, r)) in enumerate(spec.items(), 1)]
    wh = _wh(spark, f, products)
    screened = reports.high_cost_low_sales(reports.product_revenue(wh)).collect()
    assert [r.product_name for r in screened] == ["A"]
    bench = reports.cost_revenue_benchmarks(reports.product_revenue(wh)).first()
    assert (bench.avg_cost, bench.avg_revenue) == (20.0, 200.0)


def _quarter_day(year, quarter):
    return day(f"{year}-{3 * quarter - 2:02d}-15")


def test_quarters_with_gaps_and_zero_base(spark):
    series = [((2022, 1), 100), ((2022, 4), 200), ((2023, 1), 0), ((2023, 3), 50),
              ((2024, 2), 100)]
    f = [{"product_id": 1, "sales_order_id": i + 1, "order_date": _quarter_day(y, q),
          "unit_price": r, "total_order_quantity": 1} for i, ((y, q), r) in enumerate(series)]
    # One quarter split over two lines of one order still counts one order.
    f[0]["unit_price"] = 60
    f.append({"product_id": 1, "sales_order_id": 1, "sales_order_detail_id": 77,
              "order_date": _quarter_day(2022, 1), "unit_price": 40, "total_order_quantity": 1})
    wh = _wh(spark, f, [{"product_id": 1, "product_name": "P", "product_category_name": "X"}])
    quarterly = reports.product_quarterly_sales(wh)
    qoq = reports.quarter_over_quarter(quarterly).orderBy("sales_year", "sales_quarter").collect()
    assert [r.quarter_rank for r in qoq] == [5, 4, 3, 2, 1]
    assert [r.revenue_qoq_growth for r in qoq] == [None, 100.0, -100.0, None, 100.0]
    assert qoq[0].quarterly_orders == 1
    s = reports.recent_performance(reports.quarter_over_quarter(quarterly)).first()
    assert s.latest_quarter == "Q2-2024" and s.previous_quarter_revenue == 50
    assert s.avg_recent_qoq_growth == 100.0 and s.last_4_quarters_revenue == 350
    assert s.total_quarters_with_sales == 5 and s.avg_quarterly_revenue == 90.0


def test_empty_fact_gives_empty_reports_with_schemas(spark):
    wh = _wh(spark, [], [{"product_id": 1, "product_name": "P"}])
    for build in (reports.regional_demand, reports.profit_drivers,
                  reports.inventory_efficiency, reports.portfolio_rationalization):
        df = build(wh)
        assert df.count() == 0 and len(df.columns) >= 4


def test_margin_bridge_splits_volume_and_rate(spark):
    from velostar.plans.analytics import subcategory_margin_bridge

    products = [{"product_id": 1, "product_subcategory_name": "Road", "standard_cost": 6},
                {"product_id": 2, "product_subcategory_name": "New", "standard_cost": 1},
                {"product_id": 3, "product_subcategory_name": None, "standard_cost": 2}]
    f = [
        # Road: prior 10 units at margin 4 (40); current 15 units at margin 2 (30).
        {"product_id": 1, "order_date": day("2023-01-10"), "unit_price": 10,
         "total_order_quantity": 10},
        {"product_id": 1, "order_date": day("2024-01-10"), "unit_price": 8,
         "total_order_quantity": 15},
        # A line without price counts neither margin nor units.
        {"product_id": 1, "order_date": day("2024-01-11"), "total_order_quantity": 50},
        # New: no prior units, so the whole change is volume.
        {"product_id": 2, "order_date": day("2024-02-01"), "unit_price": 3,
         "total_order_quantity": 4},
        # A null subcategory is a group of its own; its sale predates both windows.
        {"product_id": 3, "order_date": day("2020-06-01"), "unit_price": 5,
         "total_order_quantity": 1},
    ]
    rows = {r.product_subcategory_name: r
            for r in subcategory_margin_bridge(_wh(spark, f, products)).collect()}
    road = rows["Road"]
    assert (road.current_ttm_margin, road.prior_ttm_margin) == (Decimal("30"), Decimal("40"))
    assert (road.current_units, road.prior_units, road.margin_change) == (15, 10, Decimal("-10"))
    assert road.volume_effect == 20.0 and road.rate_effect == -30.0
    new = rows["New"]
    assert (new.prior_units, new.volume_effect, new.rate_effect) == (0, 8.0, 0.0)
    assert (rows[None].margin_change, rows[None].volume_effect) == (Decimal("0"), 0.0)
