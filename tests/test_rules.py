"""Portfolio rules: trend, momentum, recommendation and priority on worked series."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from velostar.functions.rules import (
    momentum_label, percent_text, priority_level, recommendation, severity_rank, trend_label,
)
from velostar.plans import reports

# (quarterly revenue oldest first, growth g, trend, momentum, recommendation, priority);
# the quarterly benchmark is fixed at 1,000.
CASES = [
    ([1000, 400, 100], -67.5, "Declining", "Strong Downward",
     "Strongly Recommend Discontinuation", "High"),
    ([1000, 800, 600], -22.5, "Declining", "Strong Downward",
     "Monitor Closely - Declining but Still Selling", "Medium"),
    ([100, 150, 225], 50.0, "Growing", "Strong Upward",
     "Consider Marketing Boost - Growing from Low Base", "Low"),
    ([500, 600, 720], 20.0, "Growing", "Upward", "Retain - Showing Strong Recent Growth", "Low"),
    ([100, 110, 121], 10.0, "Stable", "Upward", "Consider Cost Reduction or Redesign", "Medium"),
    ([100, 90, 81], -10.0, "Stable", "Downward", "Consider Cost Reduction or Redesign", "Medium"),
    ([250], None, "Stable", "Strong Upward", "New Product - Needs More Data", "Medium"),
    ([500, 400], -20.0, "Declining", "Downward", "New Product - Needs More Data", "Medium"),
    ([800, 800, 800, 800], 0.0, "Stable", "Flat", "Further Analysis Required", "Medium"),
    ([1000, 1000, 625, 500], -28.75, "Declining", "Downward", "Further Analysis Required",
     "Medium"),
]


def test_rule_chain_on_worked_series(spark):
    rows = []
    for pid, (series, *_rest) in enumerate(CASES, 1):
        for i, revenue in enumerate(series):
            rows.append((pid, "P", "X", 2020 + i // 4, i % 4 + 1, 1, Decimal(revenue), 1))
    quarterly = spark.createDataFrame(rows, "product_id bigint, product_name string, "
                                            "product_category_name string, sales_year int, "
                                            "sales_quarter int, quarterly_units bigint, "
                                            "quarterly_revenue decimal(38,4), quarterly_orders bigint")
    quarterly = quarterly.withColumn("quarter_rank", F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("sales_year"), F.desc("sales_quarter"))))
    summary = reports._summary(reports.quarter_over_quarter(quarterly))
    bench = F.struct(F.lit(Decimal(1000)).alias("total"), F.lit(1).cast("bigint").alias("count"))
    ruled = reports._with_rules(summary, bench, reports.Thresholds()).orderBy("product_id")
    got = [(None if r._growth_avg is None else float(r._growth_avg), r.recent_trend,
            r.short_term_momentum, r.recommendation, r.priority_level) for r in ruled.collect()]
    assert got == [tuple(c[1:]) for c in CASES]


def test_no_recent_sales_branches(spark):
    df = spark.createDataFrame([(Decimal(5), Decimal(100), Decimal(0))],
                               "g decimal(10,2), lat decimal(38,4), prev decimal(38,4)")
    row = df.select(
        trend_label("g", F.lit(0)).alias("t"),
        recommendation("g", "lat", F.lit(Decimal(400)), F.lit(4), F.lit(Decimal(1000)), F.lit(1),
                       F.lit(0)).alias("r"),
        priority_level("g", "lat", F.lit(Decimal(1000)), F.lit(1), F.lit(0)).alias("p"),
        severity_rank("g", F.lit(0)).alias("s"),
        momentum_label("lat", "prev").alias("m")).first()
    assert (row.t, row.r, row.p, row.s, row.m) == (
        "No Recent Sales", "Consider Discontinuation - No Recent Sales", "High", 1,
        "Strong Upward")


@pytest.mark.parametrize("part,whole,text", [
    (2, 3, "66.67%"), (1, 3, "33.33%"), (0, 3, "0.00%"), (4, 4, "100.00%"), (1, 0, None),
    (1, 8, "12.50%"), (1, 200000, "0.00%"), (1, 2000, "0.05%"), (1, 160, "0.63%"),
    (3, 1600, "0.19%")])
def test_percent_text_rounds_half_away_from_zero(spark, part, whole, text):
    df = spark.createDataFrame([(part, whole)], "a bigint, b bigint")
    assert df.select(percent_text("a", "b").alias("t")).first().t == text


def test_percentages_are_rounded_once(spark):
    from velostar.functions.rules import percent_text

    rows = spark.createDataFrame([(1, 20001), (1, 20000), (-1, 3), (2, 3), (5, 0)], "part long, whole long")
    texts = [r[0] for r in rows.select(percent_text("part", "whole")).collect()]
    assert texts == ["0.00%", "0.01%", "-33.33%", "66.67%", None]


def test_row_numbers_have_no_gaps_or_repeats(spark):
    from velostar.operators.ordering import dense_index

    rows = spark.range(60_000).withColumn("other", F.rand(3)).repartition(7)
    found = dense_index(rows, [F.col("id")], num_partitions=8)
    assert found.where("row_index != id").count() == 0 and found.count() == 60_000
