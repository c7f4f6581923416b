"""Streaming loads, incremental batches and year reloads against the batch build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from velostar.operators import spreading
from velostar.plans import loads
from velostar.plans.product_updates import apply_product_updates
from velostar.plans.warehouse import build_fact_sales, read_fact, write_fact
from velostar.sources.tables import load_sources
from velostar.streaming import pipelines
from velostar.streaming.tables import AdditiveLog


def _split_by(df, column, cuts, folder):
    """Write ``df`` as one Parquet file per window of ``column`` (in window order)."""
    edges = [None, *cuts, None]
    for i in range(len(edges) - 1):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(column) > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col(column) <= F.lit(edges[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/part{i}")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_fact_sales_equals_batch_and_survives_restart(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    cuts = [dt.datetime(2021, 1, 1), dt.datetime(2023, 1, 1)]
    lines = s.sales_order_detail
    _split_by(lines.where(F.col("modified_date") <= F.lit(dt.datetime(2024, 1, 1))),
              "modified_date", cuts, tmp_out + "/in")
    root, ck = tmp_out + "/fact", tmp_out + "/ck"
    first = pipelines.stream_fact_sales(tmp_out + "/in", s.sales_order_header, s.sales_customer,
                                        root, ck)
    expected_first = build_fact_sales(
        lines.where(F.col("modified_date") <= F.lit(dt.datetime(2024, 1, 1))),
        s.sales_order_header, s.sales_customer)
    _same(first, expected_first)
    # Late lines arrive in a new file; the restarted query adds exactly them.
    lines.where(F.col("modified_date") > F.lit(dt.datetime(2024, 1, 1))).coalesce(1).write.parquet(
        tmp_out + "/in/part9")
    second = pipelines.stream_fact_sales(tmp_out + "/in", s.sales_order_header,
                                         s.sales_customer, root, ck)
    _same(second, build_fact_sales(lines, s.sales_order_header, s.sales_customer))
    again = pipelines.stream_fact_sales(tmp_out + "/in", s.sales_order_header,
                                        s.sales_customer, root, ck)
    _same(again, second)


def test_stream_product_updates_ignores_late_and_repeated(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "odd"))
    updates = s.product_updates
    cuts = [dt.datetime(2021, 6, 1), dt.datetime(2023, 6, 1)]
    _split_by(updates, "received_at", cuts, tmp_out + "/in")
    got = pipelines.stream_product_updates(tmp_out + "/in", s.dim_product, tmp_out + "/state",
                                           tmp_out + "/ck")
    expected, _ = apply_product_updates(s.dim_product, updates)
    _same(got, expected)


def test_incremental_load_resumes_without_double_counting(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    cuts = loads.yearly_cut_points(s.sales_order_detail)
    partial = loads.incremental_fact_load(s.sales_order_detail, s.sales_order_header,
                                          s.sales_customer, tmp_out, cuts, stop_after=1)
    full = build_fact_sales(s.sales_order_detail, s.sales_order_header, s.sales_customer)
    assert partial.count() < full.count()
    done = loads.incremental_fact_load(s.sales_order_detail, s.sales_order_header,
                                       s.sales_customer, tmp_out, cuts)
    _same(done, full)
    _same(loads.incremental_fact_load(s.sales_order_detail, s.sales_order_header,
                                      s.sales_customer, tmp_out, cuts), full)


def test_incremental_load_rewrites_years_once_a_run(spark, data_dir, tmp_out, monkeypatch):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    tables = s.sales_order_detail, s.sales_order_header, s.sales_customer
    cuts, full = loads.yearly_cut_points(s.sales_order_detail), build_fact_sales(*tables)
    loads.incremental_fact_load(*tables, tmp_out + "/whole", cuts)
    assert spark.read.parquet(tmp_out + "/whole/added").select("batch").distinct().count() > 2
    stored = spark.read.parquet(tmp_out + "/whole/fact")
    assert stored.select("batch").distinct().count() == 1 and stored.count() == full.count()
    # A run that ends after its last batch, but before the years are rewritten.
    with monkeypatch.context() as stopped:
        stopped.setattr(loads.IncrementalFactLoad, "merge", lambda self: None)
        _same(loads.incremental_fact_load(*tables, tmp_out + "/stopped", cuts), full)
    _same(loads.incremental_fact_load(*tables, tmp_out + "/stopped", cuts), full)
    assert spark.read.parquet(tmp_out + "/stopped/fact").count() == full.count()


def test_reload_replaces_only_the_given_year(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    path = tmp_out + "/fact"
    write_fact(build_fact_sales(s.sales_order_detail, s.sales_order_header, s.sales_customer), path)
    before = read_fact(spark, path)
    before_rows = before.collect()
    # Corrected sources: one order of 2022 loses its lines.
    order = before.where(F.year("order_date") == 2022).select("sales_order_id").first()[0]
    corrected = s.sales_order_detail.where(F.col("sales_order_id") != order)
    after = loads.reload_fact_year(corrected, s.sales_order_header, s.sales_customer, path, 2022)
    after_rows = after.collect()
    outside = [r for r in before_rows if r.order_date is None or r.order_date.year != 2022]
    assert sorted(r for r in after_rows if r.order_date is None or r.order_date.year != 2022) == \
        sorted(outside)
    assert all(r.sales_order_id != order for r in after_rows)
    expected_2022 = build_fact_sales(corrected, s.sales_order_header, s.sales_customer).where(
        F.year("order_date") == 2022)
    _same(after.where(F.year("order_date") == 2022), expected_2022)


def test_incremental_load_picks_up_rows_added_later(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    cuts = loads.yearly_cut_points(s.sales_order_detail)
    cutoff = cuts[-1]
    early = [t.where(F.col("modified_date") <= F.lit(cutoff))
             for t in (s.sales_order_detail, s.sales_order_header, s.sales_customer)]
    loads.incremental_fact_load(*early, tmp_out + "/fact", cuts).count()
    done = loads.incremental_fact_load(s.sales_order_detail, s.sales_order_header, s.sales_customer,
                                       tmp_out + "/fact", cuts)
    _same(done, build_fact_sales(s.sales_order_detail, s.sales_order_header, s.sales_customer))


def test_stream_fact_sales_holds_lines_until_their_order_appears(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    s.sales_order_detail.coalesce(1).write.parquet(tmp_out + "/in/part0")
    headers = s.sales_order_header.where(F.col("sales_order_id") % 3 != 0)
    customers = s.sales_customer.where(F.col("customer_id") % 5 != 0)

    def run(header, customer):
        return pipelines.stream_fact_sales(tmp_out + "/in", header, customer, tmp_out + "/fact",
                                           tmp_out + "/ck")

    _same(run(headers, customers), build_fact_sales(s.sales_order_detail, headers, customers))
    full = build_fact_sales(s.sales_order_detail, s.sales_order_header, s.sales_customer)
    _same(run(s.sales_order_header, s.sales_customer), full)
    s.sales_order_detail.limit(0).coalesce(1).write.parquet(tmp_out + "/in/part1")
    _same(run(s.sales_order_header, s.sales_customer), full)
    _same(run(s.sales_order_header, s.sales_customer), full)


def test_stream_daily_revenue_holds_lines_until_their_header_appears(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    late = F.col("sales_order_id") % 3 == 0
    s.sales_order_detail.coalesce(1).write.parquet(tmp_out + "/in/part0")

    def run(header):
        return pipelines.stream_daily_revenue(tmp_out + "/in", header, tmp_out + "/days", tmp_out + "/ck")

    def expected(lines, header):
        days = header.dropDuplicates().select("sales_order_id", F.to_date("order_date").alias("order_day"))
        return lines.join(days, "sales_order_id").groupBy("order_day").agg(
            F.sum(F.col("unit_price") * F.col("order_qty")).cast("decimal(38,4)").alias("revenue"),
            F.sum("order_qty").alias("units"))

    early = s.sales_order_header.where(~late)
    _same(run(early), expected(s.sales_order_detail, early))
    # The other headers appear: first without new lines, then with some.
    _same(run(s.sales_order_header), expected(s.sales_order_detail, s.sales_order_header))
    more = s.sales_order_detail.limit(50).coalesce(1)
    more.write.parquet(tmp_out + "/in/part1")
    lines = s.sales_order_detail.unionAll(spark.read.parquet(tmp_out + "/in/part1"))
    _same(run(s.sales_order_header), expected(lines, s.sales_order_header))
    _same(run(s.sales_order_header), expected(lines, s.sales_order_header))


def test_incremental_load_takes_late_headers_customers_and_copies(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "odd"))
    lines, headers, customers = s.sales_order_detail, s.sales_order_header, s.sales_customer
    once = headers.dropDuplicates()  # copies of headers arrive later, too
    early = once.where(F.col("sales_order_id") % 3 != 0), customers.where(F.col("customer_id") % 5 != 0)
    cuts = loads.yearly_cut_points(lines)
    _same(loads.incremental_fact_load(lines, *early, tmp_out, cuts), build_fact_sales(lines, *early))
    assert headers.count() > once.count()
    full = build_fact_sales(lines, headers, customers)
    _same(loads.incremental_fact_load(lines, headers, customers, tmp_out, cuts), full)
    _same(loads.incremental_fact_load(lines, headers, customers, tmp_out, cuts), full)


def _days(spark, folder):
    return pipelines._daily_revenue(spark, folder + "/days")


def test_compaction_changes_no_total(spark, data_dir, tmp_out):
    s = load_sources(spark, str(data_dir / "sf0.001"))
    early = s.sales_order_header.where(F.col("sales_order_id") % 4 != 0)
    s.sales_order_detail.repartition(3).write.parquet(tmp_out + "/in")

    def run(header):
        return pipelines.stream_daily_revenue(tmp_out + "/in", header, tmp_out + "/days", tmp_out + "/ck", 1)

    before = run(early).collect()
    log = _days(spark, tmp_out)
    assert log._batches(0).select("batch").distinct().count() == 3
    for _ in range(2):  # compacting again changes nothing
        assert sorted(pipelines.compact_daily_revenue(early, tmp_out + "/days").collect(), key=str) == sorted(before, key=str)
        assert log._start() == (1, 2) and log._batches(1) is None
        merged = spark.read.parquet(tmp_out + "/days/days/generation=1/merged")
        assert merged.count() == merged.select("order_day").distinct().count()
        assert spark.read.parquet(tmp_out + "/days/days/generation=0").isEmpty()
    # A batch that was counted before is replayed: it isn't counted again.
    log.append(spark.createDataFrame([(None, 1, 1)], "order_day date, revenue int, units int"), 2)
    _same(run(early), spark.createDataFrame(before, log.schema))
    # More lines, and the headers that were missing.
    s.sales_order_detail.limit(50).coalesce(1).write.mode("append").parquet(tmp_out + "/in")
    lines = spark.read.parquet(tmp_out + "/in")
    expected = pipelines._by_day(lines, s.sales_order_header).groupBy("order_day").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.sum("units").alias("units"))
    _same(run(s.sales_order_header), expected)
    _same(pipelines.compact_daily_revenue(s.sales_order_header, tmp_out + "/days"), expected)


def test_interrupted_compaction_can_be_repeated(spark, tmp_out, monkeypatch):
    log = _days(spark, tmp_out)
    rows = spark.createDataFrame([(dt.date(2024, 1, 1), 5, 1), (None, 7, 2)], "order_day date, revenue int, units int")
    for batch in range(3):
        log.append(rows, batch)
    expected = sorted(log.table().collect(), key=str)
    clear = log._clear
    for stop_at in (1, 2):  # before the merged table is written, and before the old batches are dropped
        calls = []

        def interrupted(number):
            calls.append(number)
            if len(calls) == stop_at:
                raise KeyboardInterrupt
            clear(number)

        monkeypatch.setattr(log, "_clear", interrupted)
        try:
            log.compact()
        except KeyboardInterrupt:
            pass
        assert sorted(log.table().collect(), key=str) == expected
    monkeypatch.setattr(log, "_clear", clear)
    log.compact()
    assert sorted(log.table().collect(), key=str) == expected
    log.append(rows, 3)
    assert log.table().agg(F.sum("units")).first()[0] == 12


def test_totals_are_summed_in_as_many_tasks_as_their_keys_need(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    schema = spark.createDataFrame([], "k bigint, n bigint").schema
    log = AdditiveLog(spark, f"{tmp_out}/log", ["k"], {"n": "bigint"}, schema)
    for batch in range(2):
        log.append(spark.range(2000).selectExpr("id AS k", "1L AS n"), batch)
    sizes = log.table().rdd.mapPartitions(lambda rows: [sum(r.n for r in rows)]).collect()
    assert sum(sizes) == 4000 and max(sizes) <= 300


def test_streamed_lines_meet_their_headers_in_as_many_tasks_as_they_need(spark, data_dir, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    s = load_sources(spark, str(data_dir / "sf0.001"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        days = pipelines._by_day(s.sales_order_detail, s.sales_order_header)
        sizes = days.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert max(sizes) <= 300 < sum(sizes) / 8
