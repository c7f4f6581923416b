"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from velostar import jobs
from velostar.sources.tables import load_sources


def test_distinct_customers_within_bounds(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    s = load_sources(spark, folder)
    approx = jobs.approx_distinct_customers(spark, folder)
    h = s.sales_order_header.where(F.col("order_date").isNotNull()).select(
        "customer_id", "order_date")
    exact = (h.join(s.sales_customer.select("customer_id", "territory_id"), "customer_id")
             .join(s.dim_territory.select("territory_id"), "territory_id")
             .groupBy("territory_id", F.year("order_date").alias("year"),
                      F.month("order_date").alias("month"))
             .agg(F.countDistinct("customer_id").alias("exact")))
    rows = approx.join(exact, ["territory_id", "year", "month"], "full").collect()
    assert all(r.customers is not None and r.exact is not None for r in rows)
    errors = [abs(r.customers - r.exact) / r.exact for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quarterly_distinct_orders_within_bounds(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    s = load_sources(spark, folder)
    approx = jobs.approx_quarterly_distinct_orders(spark, folder)
    h = s.sales_order_header.where(F.col("order_date").isNotNull()).select(
        "sales_order_id", "order_date")
    exact = (s.sales_order_detail.where(F.col("product_id").isNotNull())
             .join(h, "sales_order_id")
             .groupBy("product_id", F.year("order_date").alias("year"),
                      F.quarter("order_date").alias("quarter"))
             .agg(F.countDistinct("sales_order_id").alias("exact")))
    rows = approx.join(exact, ["product_id", "year", "quarter"], "full").collect()
    assert all(r.distinct_orders is not None and r.exact is not None for r in rows)
    errors = [abs(r.distinct_orders - r.exact) / r.exact for r in rows]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_order_value_quantiles_within_rank_bounds(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    approx = {r.country_region_code: r for r in
              jobs.approx_order_value_quantiles(spark, folder).collect()}
    fact = jobs.build_fact_sales(spark, folder)
    s = load_sources(spark, folder)
    values = (fact.groupBy("sales_order_id", "territory_id").agg(F.sum("total_sales").alias("v"))
              .where(F.col("v").isNotNull())
              .join(s.dim_territory.select("territory_id", "country_region_code"), "territory_id"))
    per_country: dict[str, list[float]] = {}
    for r in values.select("country_region_code", "v").collect():
        per_country.setdefault(r.country_region_code, []).append(float(r.v))
    assert set(per_country) == set(approx)
    for code, vs in per_country.items():
        vs.sort()
        n = len(vs)
        assert approx[code].orders == n
        for q, got in ((0.5, approx[code].median_value), (0.9, approx[code].p90_value)):
            lo = sum(v < got for v in vs)
            hi = sum(v <= got for v in vs)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (code, q)


def test_top_products_include_every_heavy_hitter(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    top = jobs.approx_top_products(spark, folder).collect()
    s = load_sources(spark, folder)
    q = F.col("order_qty")
    exact = (s.sales_order_detail.where(F.col("product_id").isNotNull()).groupBy("product_id")
             .agg(F.sum(F.when(q > 0, q)).alias("u")))
    total = exact.agg(F.sum("u")).first()[0]
    heavy = {r.product_id for r in exact.where(F.col("u") > 0.005 * total).collect()}
    units = {r.product_id: r.u for r in exact.collect()}
    assert heavy <= {r.product_id for r in top}
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert units[r.product_id] <= r.estimated_units <= units[r.product_id] + 0.001 * total
