"""Whitening, hard negatives and exact deduplication against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from velostar.llm import exact_dedup, hard_negatives, queries, top_k, whitening

VECTORS = "vec_id long, embedding array<float>, label int, id string, kept int"


def made_up_vectors(n: int = 420, width: int = 6, seed: int = 3) -> list[tuple]:
    """Clustered vectors with copies, a common one, and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(10, width))
    rows = []
    for i in range(n):
        label = int(rng.integers(10))
        vector = (centres[label] * 0.3 + rng.normal(size=width) * 0.2).tolist()
        rows.append((i, vector, label, "clash", 1))
    rows[50:120] = [(i, rows[7][1], i % 3, None, None) for i in range(50, 120)]
    odd = [None, [], [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1)]
    rows += [(n + i, v, 1, None, None) for i, v in enumerate(odd) if v != []]
    return rows + [(n + 9, rows[3][1], None, None, None), (None, rows[3][1], 2, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("vectors")
    spark.createDataFrame(made_up_vectors(), VECTORS).repartition(5).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def usable(rows: list[tuple], factor: int) -> list[tuple]:
    """Rows with finite vectors, as whole numbers."""
    fine = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], tuple(math.floor(factor * float(np.float32(x))) for x in r[1]), r[2]) for r in fine]


def test_whitened_vectors_equal_a_dense_solution(spark, folder):
    rows = usable(made_up_vectors(), 256)
    distinct = np.array(sorted({x for _, x, _ in rows}), dtype=float)
    mean = distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1].T
    found = {(r.vec_id, r.component): r for r in queries.whitened_vectors(spark, folder).collect()}
    assert len(found) == 4 * len(rows)
    signs = {}
    n, sums = len(distinct), [int(s) for s in distinct.sum(axis=0)]
    for vec_id, x, _ in rows:
        for k in range(4):
            row = found[vec_id, k + 1]
            expected = (np.array(x) - mean) @ vectors[k] / math.sqrt(values[k])
            sign = signs.setdefault(k, math.copysign(1, row.whitened * expected))
            assert row.whitened == pytest.approx(sign * expected, abs=1e-9)
            assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
            assert row.deviation == sum((n * v - s) ** 2 for v, s in zip(x, sums))
            assert row.n == n and row.identity_error < 1e-9


@pytest.mark.parametrize("vectors, variances", [
    ([(3, 1), (3, 1)], [0, 0]),  # one vector, no variance
    ([(0, 0), (4, 0), (0, 4), (4, 4)], [4, 4]),  # a double root: any two directions will do
    ([(1 << 40, 0), (-(1 << 40), 0), (0, 2), (0, -2)], [(1 << 79), 2]),  # beyond a double's whole numbers
    ([(2,), (2, 0), (4,)], [1, 0]),  # short vectors count as filled up with zeros
])
def test_whitening_of_odd_vectors(spark, vectors, variances):
    rows = spark.createDataFrame([(i, list(v)) for i, v in enumerate(vectors)], "i int, x array<long>")
    model = whitening.fit(rows, components=5)
    assert model.variances == pytest.approx(variances)
    assert model.components @ model.components.T == pytest.approx(np.eye(2))
    done = whitening.apply(rows, model, rows.columns).collect()
    assert len(done) == len(vectors)
    assert all([w is None for w in r.whitened] == [v == 0 for v in variances] for r in done)
    assert model.identity_error is None if not any(variances) else model.identity_error < 1e-9


def test_characteristic_polynomial_is_exact(spark):
    rng = random.Random(1)
    half = np.array([[rng.randint(-10**9, 10**9) for _ in range(5)] for _ in range(5)], object)
    half[3] = half[1]  # singular
    square = half @ half.T
    power, expected, c = np.eye(5, dtype=object) * 0, [1], 1
    for k in range(1, 6):  # Faddeev-LeVerrier, in whole numbers
        power = square @ power + c * np.eye(5, dtype=int).astype(object)
        c = -int(np.trace(square @ power)) // k
        expected.append(c)
    assert whitening.characteristic_polynomial(spark, square) == expected[::-1]


def brute_force_negatives(rows: list[tuple]) -> list[tuple]:
    """Scores every anchor with all rows and sorts them."""
    rows = [(i, np.array(x, dtype=object), y) for i, x, y in rows if i is not None and y is not None]
    expected = []
    for anchor, q, label in (r for r in rows if r[0] % 100 == 0):
        ranked = sorted((-int(q @ x), i, y) for i, x, y in rows if i != anchor)
        for s, positive, _ in [r for r in ranked if r[2] == label][:5]:
            window = [r for r in ranked if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s]
            expected += [(anchor, positive, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(window[:10])]
    return expected


@pytest.mark.parametrize("blocks", [(32768, 8192, 131072), (2, 37, 50)])
def test_hard_negatives_equal_brute_force(spark, folder, monkeypatch, blocks):
    for name, size in zip(("ANCHORS", "FEW_VECTORS", "MANY_VECTORS"), blocks):
        monkeypatch.setattr(hard_negatives, name, size)
    vectors = queries.table(spark, folder, "embeddings").where(top_k.usable(F.col("embedding")))
    vectors = vectors.withColumn("embedding", top_k.whole_numbers(F.col("embedding"), 256.0))
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0, vector_col="embedding")
    expected = brute_force_negatives(usable(made_up_vectors(), 256))
    assert len(expected) > 100
    assert sorted(tuple(r) for r in found.select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()) == sorted(expected)


def test_windows_fill_across_steps():
    """Many ties and negative scores, in blocks of several steps."""
    rng = np.random.default_rng(5)
    x = rng.integers(-3, 4, size=(20000, 5)).astype(float)
    ids, labels = rng.permutation(20000), rng.integers(0, 3, 20000)
    low, high = np.tile([[-9.0, 5.0, np.inf]], (300, 1)), np.tile([[-4.0, 11.0, -np.inf]], (300, 1))
    anchors = hard_negatives.Block(ids[:300], labels[:300], x[:300], low, high)
    found = hard_negatives.mine(anchors, hard_negatives.Block(ids, labels, x), 7, same_label=False)
    got = defaultdict(list)
    for a, w, i, s in zip(*found):
        got[a, w].append((-s, i))
    for a in range(0, 300, 23):
        scores = x @ x[a]
        for w in range(2):
            fits = (labels != labels[a]) & (scores >= low[a, w]) & (scores <= high[a, w])
            assert got[ids[a], w] == sorted(zip(-scores[fits], ids[fits]))[:7]


def test_copies_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", "ABC", "abc", "ÄB", "äb", "x" * 100000, "X" * 100000] + [
        rng.choice(["Common", f"text {rng.randint(0, 60)}", f"only {i}"]) for i in range(400)]
    rows = [(i * 7 % 1009, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, digest int").repartition(7)
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[lower(t)].append(i)
    found = exact_dedup.mark_copies(docs, docs.columns).select(
        "row.doc_id", "row.text", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(str, found)) == sorted(str(r) for r in (
        type(found[0])(doc_id=i, text=t, keep_id=max(groups[lower(t)]), group_size=len(groups[lower(t)]),
                       kept=i == max(groups[lower(t)]), text_sha256=hashlib.sha256(lower(t).encode()).hexdigest())
        for i, t, *_ in rows))


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "B")], "doc_id long, text string")
    found = exact_dedup.mark_copies(docs, ["doc_id"]).select("keep_id", "group_size", "kept")
    assert sorted(map(tuple, found.where("kept").collect()), key=str) == [(1, 3, True), (None, 2, True)]
    assert found.count() == 5


def test_empty_tables(spark, tmp_path):
    vectors = spark.createDataFrame([], VECTORS)
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for query in (queries.whitened_vectors, queries.exact_copies):
        assert query(spark, str(tmp_path)).count() == 0
    assert hard_negatives.hard_negatives(vectors, F.lit(True), vector_col="embedding").count() == 0


def test_copies_need_no_python(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    plan = queries.exact_copies(spark, str(tmp_path))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
