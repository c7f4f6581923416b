"""Named tables and the roadmap, reconciliation, stock allocation and demand levels."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.frames import day, fact, source
from velostar import jobs
from velostar.plans import catalogue
from velostar.plans.reconcile import ReconciliationError, check_against_fact, reconcile_revenue
from velostar.plans.supply import demand_level_shifts, split_levels
from velostar.plans.warehouse import Warehouse, validate_warehouse
from velostar.sources.tables import load_sources


def test_roadmap_joins_the_reports_verdicts(spark, data_dir):
    folder = str(data_dir / "odd")
    rows = {r.product_id: r for r in jobs.portfolio_roadmap(spark, folder).collect()}
    names = {r.product_id: r for r in jobs.build_dim_product(spark, folder).collect()}
    assert {i: r.product_name for i, r in rows.items()} == {i: r.product_name for i, r in names.items()}
    margins = {r.product_id: r for r in jobs.product_ttm_margin_growth(spark, folder).collect()}
    labels = {r.product_id: r for r in jobs.portfolio_labels(spark, folder).collect()}
    screened = {r.product_id for r in jobs.high_cost_low_sales(spark, folder).collect()}
    for i, r in rows.items():
        assert r.current_ttm_margin == (margins[i].current_ttm_margin if i in margins else None)
        assert r.recommendation == (labels[i].recommendation if i in labels else None)
        assert r.priority_level == (labels[i].priority_level if i in labels else None)
        assert r.high_cost_low_sales == (i in screened)
    classes = Counter(r.product_classification for r in jobs.inventory_efficiency(spark, folder).collect())
    assert Counter(r.product_classification for r in rows.values() if r.product_classification) == classes
    # The names now stand for these tables.
    named = spark.table("ProductDevelopment.FactSales").drop("order_year")
    assert named.exceptAll(jobs.build_fact_sales(spark, folder)).isEmpty()
    assert spark.table("productdevelopment.dimproduct").count() == len(rows)


def test_top_country_counts_whole_countries(spark):
    territories = source(spark, "dim_territory", [
        {"territory_id": i, "country_region_code": c} for i, c in enumerate(["US", "US", "FR", "CA"])])
    sold = [(1, 0, 3), (1, 1, 3), (1, 2, 5), (2, 2, 4), (2, 3, 4), (3, 0, None), (4, 9, 1)]
    rows = fact(spark, [{"product_id": p, "territory_id": t, "total_order_quantity": q} for p, t, q in sold])
    found = catalogue.top_countries(Warehouse(rows, None, territories, None)).collect()
    assert {tuple(r) for r in found} == {(1, "US"), (2, "CA")}


def test_damaged_warehouse_gets_all_its_checks(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    jobs.warehouse.build_warehouse(s, tmp_out).collect()
    spark.read.parquet(tmp_out + "/fact_sales").drop("product_id").write.partitionBy("order_year").parquet(
        tmp_out + "/damaged/fact_sales")
    spark.read.parquet(tmp_out + "/dim_date").write.parquet(tmp_out + "/damaged/dim_date")
    spark.read.parquet(tmp_out + "/dim_product").withColumn("product_id", F.lit("x")).write.parquet(
        tmp_out + "/damaged/dim_product")
    with pytest.raises(ValueError, match="dim_product_schema, dim_territory_schema, fact_schema"):
        validate_warehouse(spark, tmp_out + "/damaged", tmp_out + "/checks")
    found = {r.check_name: r.violations for r in spark.read.parquet(tmp_out + "/checks").collect()}
    lines = spark.read.parquet(tmp_out + "/fact_sales").count()
    assert len(found) == 10 and found["fact_product"] == found["fact_territory"] == lines
    assert found["dim_product_key"] == s.dim_product.count() and found["dim_territory_key"] == 0


def test_reload_takes_a_year_and_leaves_the_others(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    for name in ("sales_order_detail", "sales_order_header", "sales_customer", "dim_product",
                 "dim_territory", "dim_date"):
        getattr(s, name).write.parquet(f"{tmp_out}/{name}.parquet")
    before = {tuple(r) for r in jobs.build_fact_sales(spark, tmp_out).collect()}
    assert {tuple(r) for r in jobs.reload_fact_year(spark, tmp_out).collect()} == before
    # The sources lose all their lines; only the year that is reloaded loses its rows.
    s.sales_order_detail.limit(0).write.mode("overwrite").parquet(f"{tmp_out}/sales_order_detail.parquet")
    after = {tuple(r) for r in jobs.reload_fact_year(spark, tmp_out, 2022).collect()}
    assert after == {r for r in before if r[4] is None or r[4].year != 2022} != before


def test_reconciliation_fails_when_the_fact_differs(spark, data_dir):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    stages = reconcile_revenue(s.sales_order_detail, s.sales_order_header, s.sales_customer, s.dim_product,
                               s.dim_territory, s.dim_date)
    stored = jobs.build_fact_sales(spark, str(data_dir / "sf0.001"))
    check_against_fact(stages, stored)
    with pytest.raises(ReconciliationError):
        check_against_fact(stages, stored.where("total_order_quantity <> 1"))
    found = {r.stage: r for r in stages.collect()}
    for measure in ("lines", "units", "revenue"):
        assert found["source"][measure] - found["no_header"][measure] - found["no_customer"][measure] \
            + found["repeated_header"][measure] == found["fact"][measure]


def test_reconciliation_of_empty_tables(spark, data_dir):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    empty = [getattr(s, n).limit(0) for n in ("sales_order_detail", "sales_order_header", "sales_customer")]
    stages = reconcile_revenue(*empty, s.dim_product, s.dim_territory, s.dim_date).collect()
    assert len(stages) == 9 and all(r.lines == r.units == r.revenue == 0 for r in stages)


def best_by_trying_all(units: list[int]) -> list[int]:
    """Every way to split the series, with exact fractions."""
    def splits(n: int):
        yield from ([k, *rest] for k in range(1, n + 1) for rest in splits(n - k)) if n else [[]]

    steps = [(a - b) ** 2 for a, b in zip(units, units[1:])]
    further = Fraction(3 * sum(steps), len(steps)) if steps else 0

    def cost(lengths: list[int]) -> Fraction:
        total, start = (len(lengths) - 1) * further, 0
        for n in lengths:
            level = units[start:start + n]
            total += sum(x * x for x in level) - Fraction(sum(level) ** 2, n)
            start += n
        return total

    return min(splits(len(units)), key=lambda s: (cost(s), len(s), s))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(-2, 6) | st.integers(0, 10**12), min_size=1, max_size=9))
def test_levels_equal_trying_all_splits(units):
    assert split_levels(units) == best_by_trying_all(units)
    assert split_levels([7 * x for x in units]) == split_levels(units)


def test_demand_levels_count_quarters_without_sales(spark):
    calendar = source(spark, "dim_date", [
        {"date": day(f"{y}-{q * 3:02}-01"), "year": y, "quarter": q} for y in (2022, 2023) for q in (1, 2, 3, 4)])
    products = source(spark, "dim_product", [{"product_id": 1}, {"product_id": 2}])
    sold = [("2022-06-01", 1), ("2022-09-01", 1), ("2023-06-01", 101), ("2023-09-01", 99), ("2023-12-01", None)]
    rows = fact(spark, [{"product_id": 1, "order_date": day(d), "total_order_quantity": q} for d, q in sold])
    found = demand_level_shifts(Warehouse(rows, products, None, calendar)).orderBy("level").collect()
    units = [1, 1, 0, 0, 101, 99, 0]  # from the second quarter of 2022
    lengths = best_by_trying_all(units)
    assert [r.quarters for r in found] == lengths
    assert (found[0].product_id, found[0].level, found[0].from_year, found[0].from_quarter) == (1, 1, 2022, 2)
    assert [r.mean_units for r in found] == [
        sum(units[sum(lengths[:k]):][:n]) / n for k, n in enumerate(lengths)]
