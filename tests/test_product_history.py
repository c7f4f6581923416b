"""Dated versions of product cost and stock."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.frames import source, ts
from velostar.plans.product_updates import apply_product_updates, build_product_history
from velostar.sources.tables import load_sources


def test_versions_by_hand(spark):
    products = source(spark, "dim_product", [
        {"product_id": 1, "standard_cost": 5, "inventory_quantity": None}, {"product_id": 2}])
    updates = source(spark, "product_updates", [
        {"update_id": 1, "product_id": 1, "changed_at": ts("2024-01-01 08:00"), "standard_cost": 6},
        {"update_id": 2, "product_id": 1, "changed_at": ts("2024-01-01 09:00"), "standard_cost": 6},  # no change
        {"update_id": 4, "product_id": 1, "changed_at": ts("2024-01-01 10:00"), "inventory_quantity": 9},
        {"update_id": 3, "product_id": 1, "changed_at": ts("2024-01-01 10:00"), "standard_cost": 7,
         "inventory_quantity": 8},  # the later update of the instant says 9
        {"update_id": 5, "product_id": 1, "changed_at": ts("2024-03-01 00:00"), "inventory_quantity": -1},  # invalid
        {"update_id": 6, "product_id": 1, "changed_at": ts("2023-05-01 00:00"), "standard_cost": 5},  # as before
    ])
    found = build_product_history(products, updates).orderBy("product_id", "valid_from").collect()
    cost = lambda r: None if r.standard_cost is None else int(r.standard_cost)
    assert [(r.product_id, r.valid_from, r.valid_to, r.is_current, cost(r), r.inventory_quantity) for r in found] == [
        (1, None, ts("2024-01-01 08:00"), False, 5, None),
        (1, ts("2024-01-01 08:00"), ts("2024-01-01 10:00"), False, 6, None),
        (1, ts("2024-01-01 10:00"), None, True, 7, 9),
        (2, None, None, True, None, None)]


def test_current_versions_hold_the_current_values(spark, data_dir):
    s = load_sources(spark, str(data_dir / "odd"))
    history = build_product_history(s.dim_product, s.product_updates)
    now, _ = apply_product_updates(s.dim_product, s.product_updates)
    current = history.where("is_current").select("product_id", "standard_cost", "inventory_quantity")
    assert current.exceptAll(now.drop("last_changed_at")).isEmpty() and current.count() == now.count()
    # No gaps or overlaps: every end is the start of one other version.
    ends, starts = (history.where(F.col(c).isNotNull()).select("product_id", c) for c in ("valid_to", "valid_from"))
    assert ends.exceptAll(starts).isEmpty() and starts.exceptAll(ends).isEmpty()
