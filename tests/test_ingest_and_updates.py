"""Ingestion, deduplication, conforming and the product change feed."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.frames import source, ts
from velostar.plans.product_updates import apply_product_updates, cost_as_of
from velostar.sources.conform import conform_customers, conform_products
from velostar.sources.ingest import (
    dedup_order_lines, ingest_order_headers, ingest_order_lines, quarantined,
)
from velostar.sources.tables import SchemaMismatchError
from velostar.schemas import SALES_ORDER_DETAIL


def test_ingest_lines_splits_and_names_first_missing_field(spark, tmp_out):
    lines = source(spark, "sales_order_detail", [
        {"sales_order_detail_id": 1, "sales_order_id": 1, "product_id": 5, "unit_price": 1, "order_qty": 0},
        {"sales_order_detail_id": 1, "sales_order_id": 1, "product_id": 5, "unit_price": 1, "order_qty": 0},
        {"sales_order_detail_id": 2, "sales_order_id": 1, "product_id": None, "unit_price": None, "order_qty": None},
        {"sales_order_detail_id": 3, "sales_order_id": 1, "product_id": 5, "unit_price": None, "order_qty": -2},
        {"sales_order_detail_id": 4, "sales_order_id": 1, "product_id": 5, "unit_price": 2, "order_qty": None}])
    accepted = ingest_order_lines(lines, tmp_out + "/lines")
    assert accepted.count() == 2
    rejected = {r.sales_order_detail_id: r.reason for r in
                quarantined(spark, tmp_out + "/lines", SALES_ORDER_DETAIL.fieldNames()).collect()}
    assert rejected == {2: "missing product_id", 3: "missing unit_price", 4: "missing order_qty"}


def test_ingest_rejects_a_wrong_schema(spark, tmp_out):
    wrong = spark.createDataFrame([(1, "x")], "sales_order_detail_id bigint, other string")
    with pytest.raises(SchemaMismatchError):
        ingest_order_lines(wrong, tmp_out + "/bad")


def test_ingest_headers_distinct_and_calendar_checked(spark, tmp_out):
    base = {"sales_order_id": 1, "customer_id": 1, "territory_id": 1, "status": 5,
            "online_order_flag": True, "modified_date": ts("2024-01-01 00:00:00"),
            "due_date": ts("2024-01-13 00:00:00"), "comment": "  Kept as is  "}
    rows = [dict(base, order_date=ts("2024-01-01 10:00:00")),
            dict(base, order_date=ts("2024-01-01 10:00:00")),
            dict(base, sales_order_id=2, order_date=None),
            dict(base, sales_order_id=3, order_date=ts("2101-05-01 00:00:00"))]
    calendar = spark.sql("SELECT explode(sequence(DATE'2023-01-01', DATE'2025-12-31')) AS date")
    accepted = ingest_order_headers(source(spark, "sales_order_header", rows), calendar,
                                    tmp_out + "/headers")
    got = accepted.collect()
    assert [(r.sales_order_id, r.comment) for r in got] == [(1, "  Kept as is  ")]
    rejected = {r.sales_order_id: r.reason for r in quarantined(
        spark, tmp_out + "/headers", ["sales_order_id"]).collect()}
    assert rejected == {2: "missing order_date", 3: "order_date outside calendar"}


def _lines_sample(spark):
    rows = [
        {"sales_order_detail_id": 1, "sales_order_id": 1, "order_qty": 2, "modified_date": ts("2024-01-01 00:00:00")},
        {"sales_order_detail_id": 1, "sales_order_id": 1, "order_qty": 5, "modified_date": ts("2024-03-01 00:00:00")},
        {"sales_order_detail_id": 1, "sales_order_id": 1, "order_qty": 5, "modified_date": ts("2024-03-01 00:00:00")},
        {"sales_order_detail_id": 2, "sales_order_id": 1, "order_qty": None, "modified_date": ts("2024-02-01 00:00:00")},
        {"sales_order_detail_id": 2, "sales_order_id": 1, "order_qty": 1, "modified_date": ts("2024-02-01 00:00:00")},
        {"sales_order_detail_id": 3, "sales_order_id": 2, "order_qty": None, "modified_date": ts("2024-02-01 00:00:00"),
         "carrier_tracking_number": None}]
    return source(spark, "sales_order_detail", rows)


def test_dedup_keeps_latest_then_largest_and_is_idempotent(spark):
    lines = _lines_sample(spark)
    once = dedup_order_lines(lines)
    got = {r.sales_order_detail_id: r.order_qty for r in once.collect()}
    assert got == {1: 5, 2: 1, 3: None}
    twice = dedup_order_lines(once)
    assert sorted(twice.collect()) == sorted(once.collect())
    shuffled = dedup_order_lines(lines.union(lines).repartition(7))
    assert sorted(shuffled.collect()) == sorted(once.collect())


def test_conform_customers_and_products(spark):
    customers = source(spark, "sales_customer", [
        {"customer_id": 1, "territory_id": 1, "account_number": "  ac001 "},
        {"customer_id": 2, "territory_id": 99, "account_number": "AC002"},
        {"customer_id": 3, "territory_id": None, "account_number": "ac003"}])
    territories = source(spark, "dim_territory", [{"territory_id": 1, "territory_name": "T"}])
    out = {r.customer_id: (r.territory_id, r.territory_known, r.account_number)
           for r in conform_customers(customers, territories).collect()}
    assert out == {1: (1, True, "AC001"), 2: (None, False, "AC002"), 3: (None, False, "AC003")}
    again = conform_customers(conform_customers(customers, territories).withColumnRenamed(
        "territory_known", "_k").drop("_k"), territories)
    assert sorted(again.collect()) == sorted(conform_customers(customers, territories).collect())

    products = source(spark, "dim_product", [
        {"product_id": 1, "product_name": " Road Bike  ", "product_category_name": "bikes "},
        {"product_id": 2, "product_name": "Łańcuch", "product_category_name": "Gadgets"},
        {"product_id": 3, "product_name": "x", "product_category_name": None,
         "product_subcategory_name": " Chains"}])
    got = {r.product_id: (r.product_name, r.product_category_name, r.product_subcategory_name)
           for r in conform_products(products).collect()}
    assert got == {1: ("Road Bike", "Bikes", None), 2: ("Łańcuch", None, None),
                   3: ("x", None, "Chains")}


def _updates(spark):
    rows = [
        # newest change, received first
        {"update_id": 3, "product_id": 1, "changed_at": ts("2024-05-01 00:00:00"),
         "received_at": ts("2024-05-01 00:00:00"), "standard_cost": 30, "inventory_quantity": None,
         "source_system": "erp"},
        # an older change arriving late must not win
        {"update_id": 2, "product_id": 1, "changed_at": ts("2024-04-01 00:00:00"),
         "received_at": ts("2024-09-01 00:00:00"), "standard_cost": 20, "inventory_quantity": 7,
         "source_system": "WMS "},
        # tie on changed_at: the greater update id wins
        {"update_id": 5, "product_id": 2, "changed_at": ts("2024-01-01 00:00:00"),
         "received_at": ts("2024-01-02 00:00:00"), "standard_cost": 9, "source_system": "erp"},
        {"update_id": 4, "product_id": 2, "changed_at": ts("2024-01-01 00:00:00"),
         "received_at": ts("2024-01-02 00:00:00"), "standard_cost": 8, "source_system": "erp"},
        # invalid: negative stock, unknown product
        {"update_id": 6, "product_id": 2, "changed_at": ts("2024-06-01 00:00:00"),
         "received_at": ts("2024-06-01 00:00:00"), "standard_cost": 1, "inventory_quantity": -3,
         "source_system": "wms"},
        {"update_id": 7, "product_id": 42, "changed_at": ts("2024-06-01 00:00:00"),
         "received_at": ts("2024-06-01 00:00:00"), "standard_cost": 1, "source_system": "wms"}]
    return source(spark, "product_updates", rows + rows[:1])


def test_apply_product_updates(spark):
    products = source(spark, "dim_product", [
        {"product_id": 1, "standard_cost": 10, "inventory_quantity": 1},
        {"product_id": 2, "standard_cost": 10, "inventory_quantity": 2},
        {"product_id": 3, "standard_cost": None, "inventory_quantity": None}])
    current, rejected = apply_product_updates(products, _updates(spark))
    got = {r.product_id: (r.standard_cost, r.inventory_quantity, r.last_changed_at)
           for r in current.collect()}
    assert got == {1: (Decimal("30.0000"), 7, ts("2024-05-01 00:00:00")),
                   2: (Decimal("9.0000"), 2, ts("2024-01-01 00:00:00")),
                   3: (None, None, None)}
    assert {r.update_id: r.reason for r in rejected.collect()} == {
        6: "negative inventory_quantity", 7: "unknown product"}


@pytest.mark.parametrize("bucket_seconds", [3600, 86400, 40 * 86400])
def test_cost_as_of_matches_brute_force(spark, bucket_seconds):
    rnd = random.Random(bucket_seconds)
    start = ts("2024-01-01 00:00:00")
    ups, lines = [], []
    for uid in range(60):
        pid = rnd.choice([1, 1, 1, 2, 3])
        when = start + dt.timedelta(hours=rnd.randrange(0, 24 * 90))
        cost = None if rnd.random() < 0.15 else Decimal(rnd.randrange(100, 999)) / 10
        ups.append((uid, pid, when, cost))
    ups.append((100, 1, ups[0][2], Decimal("77.7")))          # same instant, greater id
    for lid in range(300):
        pid = rnd.choice([1, 1, 2, 3, 4])
        when = start + dt.timedelta(hours=rnd.randrange(-24 * 5, 24 * 95))
        lines.append((lid, pid, when, Decimal(5)))
    lines.append((999, 1, ups[0][2], Decimal(5)))              # exactly on an update
    master = {1: Decimal("11.0000"), 2: None, 3: Decimal("33.0000")}
    up_df = spark.createDataFrame(ups, "update_id bigint, product_id bigint, "
                                       "changed_at timestamp_ntz, standard_cost decimal(19,4)")
    line_df = spark.createDataFrame(lines, "line bigint, product_id bigint, t timestamp_ntz, "
                                           "unit_price decimal(19,4)")
    prod_df = spark.createDataFrame(list(master.items()), "product_id bigint, standard_cost decimal(19,4)")
    got = {r.line: r.cost_at_order for r in
           cost_as_of(line_df, up_df, prod_df, "t", bucket_seconds).collect()}

    def expected(pid, when):
        best = max(((u[2], u[0], u[3]) for u in ups if u[1] == pid and u[3] is not None
                    and u[2] <= when), default=None)
        if best:
            return best[2].quantize(Decimal("0.0001"))
        return master.get(pid)
    assert got == {lid: expected(pid, when) for lid, pid, when, _ in lines}


def test_conform_renames_casts_and_nulls_bad_values(spark):
    from velostar.schemas import SALES_CUSTOMER
    from velostar.sources.conform import conform
    raw = spark.createDataFrame(
        [("7", "12", "3", " ac7 ", "2024-01-01 10:00:00"), ("x", None, "99", "AC8", "bad")],
        "CustomerID string, StoreID string, TerritoryID string, AccountNumber string, "
        "ModifiedDate string")
    out = conform(raw, {"customer_id": "CustomerID", "store_id": "StoreID",
                        "territory_id": "TerritoryID", "account_number": "AccountNumber",
                        "modified_date": "ModifiedDate"}, SALES_CUSTOMER)
    assert out.schema.simpleString() == SALES_CUSTOMER.simpleString()
    rows = out.collect()
    assert (rows[0].customer_id, rows[0].store_id, rows[0].territory_id) == (7, 12, 3)
    assert rows[0].modified_date == ts("2024-01-01 10:00:00")
    assert (rows[1].customer_id, rows[1].modified_date) == (None, None)
