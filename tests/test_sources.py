"""Sources that change while a session runs, text exports, and differences between states."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tests.frames import source
from velostar import jobs
from velostar.plans import changes
from velostar.plans.warehouse import build_fact_sales, write_fact
from velostar.sources.ingest import integrate_orders
from velostar.sources.tables import load_sources, read_any, write_text


def test_new_source_files_reach_the_stored_fact(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    first = F.col("sales_order_id") % 2 == 0
    for name in ("sales_order_detail", "sales_order_header", "sales_customer", "dim_product",
                 "dim_territory", "dim_date"):
        table = getattr(s, name)
        table = table.where(first) if name == "sales_order_detail" else table
        table.write.parquet(f"{tmp_out}/{name}.parquet")
    half = jobs.build_fact_sales(spark, tmp_out).count()
    units = jobs.product_volume(spark, tmp_out).agg(F.sum("total_volume_sold")).first()[0]
    s.sales_order_detail.where(~first).write.mode("append").parquet(f"{tmp_out}/sales_order_detail.parquet")
    whole = build_fact_sales(s.sales_order_detail, s.sales_order_header, s.sales_customer)
    found = jobs.build_fact_sales(spark, tmp_out)
    assert half < found.count() == whole.count() and found.exceptAll(whole).isEmpty()
    assert jobs.product_volume(spark, tmp_out).agg(F.sum("total_volume_sold")).first()[0] > units


def test_a_year_of_the_fact_is_one_file(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    fact = build_fact_sales(s.sales_order_detail, s.sales_order_header, s.sales_customer)
    write_fact(fact.repartition(8), tmp_out)
    files = spark.read.parquet(tmp_out).select("order_year", F.input_file_name().alias("file")).distinct()
    assert files.count() == files.select("order_year").distinct().count() > 5


#: Made up for the test: values that careless text files lose or change.
ODD_TEXTS = [None, "", " ", "  a b ", "a,b", '"', '""', 'a"b', "\\", "a\\", '\\"', "\n", "a\r\nb", "a\rb", "\t", "äß漢😀",
             "null", "\\N", "#", "a\n\nb", "\u2028", "\x01", 'a,"b"\n,', "-", "x" * 3000]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_files_keep_every_value(spark, tmp_out, fmt):
    rows = [{"sales_order_id": i, "purchase_order_number": a, "comment": b, "online_order_flag": i % 2 == 0,
             "order_date": dt.datetime(2024, 3, 10, 2, 30, 0, i)}  # skipped by clocks in some time zones
            for i, (a, b) in enumerate(itertools.product(ODD_TEXTS, ODD_TEXTS))]
    orders = source(spark, "sales_order_header", rows)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        write_text(orders, tmp_out + "/out", fmt)
        back = read_any(spark, tmp_out + "/out", fmt, orders.schema, {"mode": "FAILFAST"}).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, back), key=lambda r: r[0]) == [tuple(r) for r in orders.collect()]


def test_orders_of_two_systems_are_united(spark, tmp_out):
    orders = source(spark, "sales_order_header", [{"sales_order_id": 1, "comment": ""}, {"sales_order_id": 1}])
    write_text(orders.unionAll(orders), tmp_out + "/a", "json")
    write_text(orders.where("comment is null"), tmp_out + "/b", "csv")
    found = integrate_orders(spark, {"shop": (tmp_out + "/a", "json"), "stores": (tmp_out + "/b", "csv")}, tmp_out + "/c")
    assert sorted(map(str, found.select("source_name", "comment").collect())) == sorted(
        map(str, spark.createDataFrame([("shop", ""), ("shop", None), ("stores", None)], "source_name string, comment string").collect()))
    spark.createDataFrame([("x",)], "sales_order_id string").write.json(tmp_out + "/broken")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|CANNOT_PARSE"):
        integrate_orders(spark, {"shop": (tmp_out + "/broken", "json")}, tmp_out + "/d")


def test_only_parts_that_differ_are_compared(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "odd"))
    lines = s.sales_order_detail
    order = lines.agg(F.min("sales_order_id")).first()[0] + 250
    more = source(spark, "sales_order_detail", [{"sales_order_detail_id": -1, "sales_order_id": order, "order_qty": 1}])
    repeated = lines.where(F.col("sales_order_id") == order + 1000)
    changes.store_state(lines, tmp_out + "/old", 100)
    changes.store_state(lines.repartition(3).unionByName(more).unionByName(repeated), tmp_out + "/new", 100)
    assert sorted(changes.changed_parts(spark, tmp_out + "/old", tmp_out + "/new")) == [order // 100, order // 100 + 10]
    assert changes.changed_parts(spark, tmp_out + "/old", tmp_out + "/old") == []
    found = changes.fact_changes(tmp_out + "/old", tmp_out + "/new", s.sales_order_header, s.sales_customer)
    old, new = (build_fact_sales(x, s.sales_order_header, s.sales_customer)
                for x in (lines, lines.unionByName(more).unionByName(repeated)))
    new_rows = new.exceptAll(old).select("sales_order_id", "total_order_quantity").collect()
    assert sorted((r.sales_order_id, r.new_quantity) for r in found.where("change <> 'removed'").collect()) == sorted(
        map(tuple, new_rows))
    assert changes.fact_changes(tmp_out + "/old", tmp_out + "/old", s.sales_order_header, s.sales_customer).isEmpty()
