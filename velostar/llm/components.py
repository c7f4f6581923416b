"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.rows import checkpointed

#: Edges that one task joins; more are joined in rounds over all tasks until so few are left.
FEW_EDGES = 1_000_000


def stars(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The same components with fewer edges: each node with the smallest one it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while len(a):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
        a, b = label[a], label[b]
        a, b = a[a != b], b[a != b]
    other = np.flatnonzero(label != np.arange(len(nodes)))
    return np.stack([nodes[label[other]], nodes[other]])


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of a few edges with the smallest one it reaches."""
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
    a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*parts) if parts else ((), ())))
    component, node = stars(a, b)
    first = np.unique(component)
    yield pa.record_batch([pa.array(np.concatenate([node, first])), pa.array(np.concatenate([component, first]))],
                          ["node", "component"])


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as ``node`` and ``component``.

    ``edges`` has the columns ``a`` and ``b``, both bigint.  In every round each node joins
    the first of its neighbours and itself, and the edges that remain connect the joined
    nodes.  First by id, which ends stars around their smallest node at once, and every other
    round by a new random order, which shortens chains too: the rounds grow with the logarithm
    of the graph's size.  Once at most ``FEW_EDGES`` are left, a single task joins them.
    """
    edges = _tidy(edges)
    steps = []
    while edges.count() > FEW_EDGES:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        def place(c: str, turn: int = len(steps)):
            order = F.xxhash64(c, F.lit(turn)) if turn % 2 else F.lit(0).cast("bigint")
            return F.struct(order.alias("order"), F.col(c).alias("node"))

        step = both.groupBy("a").agg(F.min(place("b")).alias("first"))
        step = checkpointed(step.select(
            F.col("a").alias("node"), F.least("first", place("a")).getField("node").alias("component")))
        steps.append(step)
        to_a, to_b = (step.select(F.col("node").alias(x), F.col("component").alias(f"to_{x}")) for x in "ab")
        edges = _tidy(edges.join(to_a, "a").join(to_b, "b").select(
            F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    rest = checkpointed(edges.repartition(1).mapInArrow(_finish, "node bigint, component bigint"))
    if not steps:
        return rest
    found = steps[0]
    for step in [*steps[1:], rest]:
        moved = step.select(F.col("node").alias("component"), F.col("component").alias("next"))
        found = found.join(moved, "component", "left").select(
            "node", F.coalesce("next", "component").alias("component"))
    smallest = found.groupBy("component").agg(F.min("node").alias("smallest"))
    return found.join(smallest, "component").select("node", F.col("smallest").alias("component"))


def _tidy(edges: DataFrame) -> DataFrame:
    return checkpointed(edges.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
