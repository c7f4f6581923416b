"""Plan shape: no cross products, no Python in the hot path, pruned scans, and
properties that must not depend on partitioning."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from velostar import jobs
from velostar.operators import spreading
from velostar.plans.reports import product_quarterly_sales, quarterly_revenue_benchmark
from velostar.plans.warehouse import build_fact_sales, reporting_warehouse
from velostar.sources.tables import load_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["regional_demand", "profit_drivers", "inventory_efficiency",
                                  "portfolio_rationalization", "line_margin_asof_cost",
                                  "product_abc_classification", "rolling_28day_territory_revenue"])
def test_no_cross_product_and_no_python(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, bad


def test_fact_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.product_volume(spark, str(data_dir / "sf0.001")))
    # The stored fact is the scan carrying the order-year partition column.
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_year" in line]
    assert scans, plan
    assert all("ReadSchema: struct<product_id:bigint,total_order_quantity:bigint>" in s
               for s in scans)


def test_reports_do_not_depend_on_partitioning(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    before = jobs.regional_demand(spark, folder).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = jobs.regional_demand(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_shares_add_up_per_country(spark, data_dir):
    df = jobs.category_share_by_country(spark, str(data_dir / "sf0.01"))
    sums = df.groupBy("country_region_code").agg(F.sum("unit_share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_broadcast_only_below_the_threshold(spark):
    from velostar.operators.joins import _threshold_bytes, broadcast_if_small

    assert _threshold_bytes("10485760b") == 10 << 20
    assert _threshold_bytes("10MB") == 10 << 20
    assert _threshold_bytes("-1") == -1
    small = spark.range(50).withColumnRenamed("id", "k").checkpoint(eager=True)
    big = spark.range(5000).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(small), "k"))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100b")
        assert broadcast_if_small(small) is small
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert broadcast_if_small(small) is small
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_basket_pairs_read_the_lines_once(spark, data_dir):
    plan = _plan(jobs.frequently_bought_together(spark, str(data_dir / "sf0.001")))
    lines = [line for line in plan.splitlines() if "sales_order_detail" in line]
    # The incidence scan and the distinct-order count; the product index is stored.
    assert len(lines) <= 2, plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_asof_cost_windows_see_keys_not_lines(spark, data_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.line_margin_asof_cost(spark, str(data_dir / "sf0.001")).explain("formatted")
    inputs = re.findall(r"\(\d+\) Window\s*\nInput \[\d+\]: \[([^\]]*)\]", out.getvalue())
    assert inputs, out.getvalue()
    # Only product, time, bucket and change-feed values pass through the windows;
    # lines reach the output through the key join.
    allowed = {"product_id", "_ts", "_b", "_kind", "_uid", "_cost"}
    for columns in inputs:
        names = {c.strip().split("#")[0] for c in columns.split(",")}
        assert names <= allowed, columns


def test_the_fact_build_gets_as_many_tasks_as_its_rows_need(spark, data_dir, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    s = load_sources(spark, str(data_dir / "sf0.001"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        fact = build_fact_sales(s.sales_order_detail, s.sales_order_header, s.sales_customer)
        sizes = fact.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert max(sizes) <= 300 < sum(sizes) / 8


def test_small_shuffle_partitions_are_not_merged_into_tasks_with_too_many_rows(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    rows = spreading.spread(spark.range(4000), "id").groupBy("id").count()
    sizes = rows.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert max(sizes) <= 1000 < sum(sizes)


def test_product_quarters_are_dealt_over_tasks_before_they_are_summed(spark, data_dir, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    wh = reporting_warehouse(spark, str(data_dir / "sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        quarterly_revenue_benchmark(product_quarterly_sales(wh)).explain()
    tasks = re.findall(r"hashpartitioning\(product_id#\d+L, year#\d+, quarter#\d+, (\d+)\), REPARTITION_BY_NUM", out.getvalue())
    assert tasks and int(tasks[0]) >= wh.fact_sales.count() / 100
