"""Pair counts within baskets against a brute-force count over small built tables."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from velostar.operators import cooccurrence
from velostar.operators.cooccurrence import cooccurrence_counts
from velostar.operators.ordering import dense_index
from velostar.plans.analytics import frequently_bought_together
from pyspark.sql import functions as F


def _brute_pairs(rows):
    baskets: dict = {}
    for b, i in rows:
        if b is not None and i is not None:
            baskets.setdefault(b, set()).add(i)
    counts = Counter()
    for items in baskets.values():
        counts.update(itertools.combinations(sorted(items), 2))
    return counts, baskets


def _rows(seed: int, n_items: int):
    rnd = random.Random(seed)
    rows = []
    for b in range(300):
        size = rnd.choice([0, 1, 2, 3, 5, 8])
        rows += [(b, rnd.randrange(n_items)) for _ in range(size)]
    # One basket holding every item: the dense path.
    rows += [(10_000, i) for i in range(n_items)]
    # Repeats of one line, and a basket of one item.
    rows += [(7, 1)] * 4 + [(20_000, 3)]
    return rows


@pytest.mark.parametrize("block_size", [4, 7, 64])
def test_cooccurrence_matches_brute_force(spark, block_size):
    rows = _rows(block_size, 20)
    df = spark.createDataFrame(sorted(set(rows)), "basket bigint, item bigint")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        got = {(r.item_a, r.item_b): r.baskets
               for r in cooccurrence_counts(df, "basket", "item", block_size).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    expected, _ = _brute_pairs(rows)
    assert got == dict(expected)


def test_dense_index_numbers_in_order(spark):
    df = spark.createDataFrame([(v,) for v in [50, 3, 17, 8, 99, 1]], "v bigint")
    got = [(r.v, r.row_index) for r in dense_index(df, [F.col("v")], num_partitions=3)
           .orderBy("v").collect()]
    assert got == [(1, 0), (3, 1), (8, 2), (17, 3), (50, 4), (99, 5)]


def test_frequently_bought_together_on_built_lines(spark):
    rnd = random.Random(5)
    # Made-up order lines: ids, nulls and repeats chosen for the test.
    rows = []
    for order in range(400):
        for _ in range(rnd.choice([1, 2, 3, 4])):
            rows.append((order, rnd.choice([101, 102, 103, 104, 105, 106, None])))
    rows += [(None, 101), (None, 102), (3, 101), (3, 101), (999, None)]
    # A rare product, in fewer orders than the threshold.
    rows += [(order, 107) for order in range(10)]
    detail = spark.createDataFrame(rows, "sales_order_id bigint, product_id bigint")
    got = frequently_bought_together(detail, min_orders=28, block_size=2).collect()
    counts, baskets = _brute_pairs(rows)
    orders = len({o for o, _ in rows if o is not None})
    holding = Counter(i for items in baskets.values() for i in items)
    expected = {(a, b): (n, n / orders, n / holding[a])
                for (a, b), n in counts.items() if n >= 28}
    assert 0 < len(expected) < len(counts)
    actual = {(r.product_a, r.product_b): (r.orders, r.support, r.confidence_a_to_b)
              for r in got}
    assert actual.keys() == expected.keys()
    for key, (n, support, confidence) in expected.items():
        assert actual[key] == (n, pytest.approx(support), pytest.approx(confidence))
    assert [f.dataType.simpleString() for f in frequently_bought_together(detail).schema] == [
        "bigint", "bigint", "bigint", "double", "double"]


def test_cooccurrence_with_a_given_item_bound(spark):
    rows = _rows(11, 20)
    df = spark.createDataFrame(sorted(set(rows)), "basket bigint, item bigint")
    expected, _ = _brute_pairs(rows)
    # Any bound at or above the number of items gives the same counts.
    for bound in (20, 100):
        got = {(r.item_a, r.item_b): r.baskets
               for r in cooccurrence_counts(df, "basket", "item", 7, num_items=bound).collect()}
        assert got == dict(expected)


def test_small_baskets_are_not_copied_for_every_block_of_items(spark, monkeypatch):
    """However many items there are, a basket sends no more rows than it has pairs."""
    sent = []

    def multiplied(baskets, k, n):
        sent.extend(r["_basket"] for r in baskets.select("_basket").collect())
        return matrix_counts(baskets, k, n)

    matrix_counts = cooccurrence._multiplied
    monkeypatch.setattr(cooccurrence, "_multiplied", multiplied)
    rows = [(b, i) for b in range(50) for i in (b, b + 500, b + 900)] + [(99, i) for i in range(0, 1000, 4)]
    df = spark.createDataFrame(rows, "basket bigint, item bigint")
    got = {(r.item_a, r.item_b): r.baskets for r in cooccurrence_counts(df, "basket", "item", 10).collect()}
    assert got == dict(_brute_pairs(rows)[0])
    assert sent == [99]
