"""Mining hard negatives: vectors close to an anchor that don't share its label.

An anchor's positives are its best-scoring rows of the same label.  For each positive, the
hard negatives are the best-scoring rows of other labels whose score lies in a window
relative to the positive's.  Both come from threshold joins.  Within a block:

* dimensions are taken in parts, weak ones first.  While the length of a vector's first
  parts is below the threshold's cosine, they can't decide and stay out of the index;
* inner products add up over the indexed parts, and the lengths of the parts left out
  bound the rest.  Only vectors that may still reach the threshold are completed;
* a threshold starts near the highest possible score and falls until each of the anchor's
  windows is full or can't hold more.  Later blocks start from the scores already found.

Blocks hold a bounded number of rows, whatever the labels: anchors meet the vectors in
blocks, each pair of blocks is one group of a task, and Spark merges the best of all groups.

* Rows without an id or a label take no part, nor do vectors that are null or hold null or
  non-finite components.  Of rows that repeat an id, the one with the smallest label and
  vector counts.  Shorter vectors are filled up with zeros.
* Ties go to the smaller id.  An anchor without positives has no negatives.  Empty tables
  give an empty result.  Other columns take no part.
* Components must be whole numbers whose products add up to less than 2**53.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.llm.rows import checkpointed
from velostar.llm.vectors import matrix

#: Anchors in one block, and the least and most vectors in one.
ANCHORS, FEW_VECTORS, MANY_VECTORS = 32768, 8192, 131072

#: Anchors and vectors whose scores are held at once.
STEP = 256, 8192

#: Parts that dimensions are taken in, and the falling thresholds as shares of the highest possible score.
PARTS, SHARES = 8, (0.8, 0.65, 0.5, 0.35, 0.2, 0.0)

#: Labels are dealt into so many parts when only equal labels can meet.
LABEL_PARTS = 8


class PartialScores:
    """Inner products of some vectors with some anchors, added up only as far as needed."""

    def __init__(self, vectors: np.ndarray, anchors: np.ndarray):
        self.vectors, self.anchors = vectors, anchors
        self.parts = np.array_split(np.argsort((vectors ** 2).sum(axis=0), kind="stable"), PARTS)
        self.vector_length, self.anchor_length = (np.sqrt(np.cumsum([np.zeros(len(rows)), *(
            (rows[:, part] ** 2).sum(axis=1) for part in self.parts)], axis=0)) for rows in (vectors, anchors))
        self.first = np.full(len(vectors), PARTS)  # each vector's first indexed part
        self.scores = np.zeros((len(vectors), len(anchors)))

    def index_from(self, first: np.ndarray) -> None:
        """Add the parts from ``first`` on that a vector doesn't have yet."""
        for p, part in enumerate(self.parts):
            new = np.flatnonzero((first <= p) & (p < self.first))
            if len(new):
                self.scores[new] += self.vectors[np.ix_(new, part)] @ self.anchors[:, part].T
        self.first = np.minimum(self.first, first)

    def reaching(self, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors and anchors with a score of at least the anchor's threshold."""
        length = self.anchor_length[-1]
        cosine = np.where(length > 0, least / np.maximum(length, 1), np.where(least > 0, np.inf, -np.inf)).min()
        self.index_from((self.vector_length[1:] < cosine * (1 - 1e-9)).sum(axis=0))
        rest = self.vector_length[self.first, np.arange(len(self.vectors))]
        bound = self.scores + rest[:, None] * self.anchor_length[self.first] * (1 + 1e-9)
        self.index_from(np.where((bound >= least).any(axis=1), 0, self.first))
        return np.nonzero((self.scores >= least) & (self.first == 0)[:, None])


@dataclass
class Block:
    """Rows that meet in a task.  Anchors also have windows of wanted scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    def part(self, start: int, size: int) -> Block:
        cut = slice(start, start + size)
        return Block(self.ids[cut], self.labels[cut], self.vectors[cut],
                     *(None if x is None else x[cut] for x in (self.low, self.high)))


#: Anchor, window, id and score of each row found, all by position in their block but the id.
Found = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def best(found: Found, k: int) -> Found:
    """The ``k`` best rows of each anchor's windows, in order."""
    anchor, window, ids, score = found
    order = np.lexsort((ids, -score, window, anchor))
    group = anchor[order] * (window.max(initial=0) + 1) + window[order]
    rank = np.arange(len(group)) - np.searchsorted(group, group)
    return tuple(x[order[rank < k]] for x in found)


def fill_windows(anchors: Block, vectors: Block, low: np.ndarray, k: int, same_label: bool) -> Found:
    """The ``k`` best rows in each window, with scores from ``low`` on."""
    scores = PartialScores(vectors.vectors, anchors.vectors)
    lowest = low.min(axis=1, initial=np.inf)
    highest = np.minimum(anchors.high.max(axis=1, initial=-np.inf),
                         scores.anchor_length[-1] * scores.vector_length[-1].max(initial=0))
    open_ = highest >= lowest - 1e-6
    found = []
    for share in SHARES:
        if not open_.any():
            break
        least = np.where(highest > 0, np.maximum(lowest, share * highest), lowest) if share else lowest
        v, a = scores.reaching(np.where(open_, least, np.inf))
        fits = ((vectors.labels[v] == anchors.labels[a]) == same_label) & (vectors.ids[v] != anchors.ids[a])
        v, a = v[fits], a[fits]
        score, full, level = scores.scores[v, a], open_.copy(), []
        for w in range(low.shape[1]):
            inside = (score >= low[a, w]) & (score <= anchors.high[a, w])
            full &= (np.bincount(a[inside], minlength=len(open_)) >= k) | (least <= low[:, w])
            level.append((a[inside], np.full(inside.sum(), w), vectors.ids[v[inside]], score[inside]))
        for one in level:  # what was found for windows that aren't full is found again
            done = full[one[0]]
            found.append(best(tuple(x[done] for x in one), k))
        open_ &= ~full
    return tuple(np.concatenate(x) for x in zip(*found)) if found else _nothing()


def _nothing() -> Found:
    return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, float))


def mine(anchors: Block, vectors: Block, k: int, same_label: bool) -> Found:
    """The ``k`` best rows of a block for each window of each anchor, with the anchor's id."""
    results = [_nothing()]
    for i in range(0, len(anchors.ids), STEP[0]):
        some = anchors.part(i, STEP[0])
        low, found = some.low.copy(), _nothing()
        for j in range(0, len(vectors.ids), STEP[1]):
            new = fill_windows(some, vectors.part(j, STEP[1]), low, k, same_label)
            found = best(tuple(np.concatenate(x) for x in zip(found, new)), k)
            last = np.flatnonzero(np.diff(found[0] * low.shape[1] + found[1], append=-1))
            size = np.diff(last, prepend=-1)
            full = last[size == k]
            low[found[0][full], found[1][full]] = found[3][full]
        results.append((some.ids[found[0]], *found[1:]))
    return tuple(np.concatenate(x) for x in zip(*results))


def threshold_join(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for each window of each anchor: anchor_id, window, rank, id and score.

    ``rows`` has ``id``, ``label`` and ``v``; ``anchors`` also has the windows' bounds in the
    arrays ``low`` and ``high``.
    """
    vector_count, anchor_count = rows.count(), anchors.count()
    vector_blocks = -(-vector_count // min(max(vector_count // 64, FEW_VECTORS), MANY_VECTORS)) or 1
    anchor_blocks = -(-anchor_count // ANCHORS) or 1
    part = F.pmod(F.xxhash64("label"), F.lit(LABEL_PARTS)) if same_label else F.lit(0).cast("bigint")

    def block(blocks: int, own: bool) -> Column:
        if own:
            return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _nothing()
        if left.num_rows and right.num_rows:
            width = max(matrix(t["v"]).shape[1] for t in (left, right))
            a, v = (Block(t["id"].to_numpy(), t["label"].to_numpy(), matrix(t["v"], width=width)) for t in (left, right))
            a.low, a.high = matrix(left["low"], np.inf), matrix(left["high"], -np.inf)
            found = mine(a, v, k, same_label)
        return pa.table([pa.array(x.astype(np.int64)) for x in found], ["anchor_id", "window", "id", "score"])

    keys = ["part", "anchor_block", "vector_block"]
    # Columns of their own for the anchors, which may come from the same rows.
    left = anchors.select(*(F.col(c).alias(c) for c in ("id", "label", "v", "low", "high")), part.alias("part"),
                          block(anchor_blocks, True).alias("anchor_block"),
                          block(vector_blocks, False).alias("vector_block"))
    right = rows.select("id", "label", "v", part.alias("part"), block(vector_blocks, True).alias("vector_block"),
                        block(anchor_blocks, False).alias("anchor_block"))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        run, "anchor_id bigint, window bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, id_col: str = "vec_id",
                   label_col: str = "label", vector_col: str = "vector") -> DataFrame:
    """Hard negatives of every anchor row, for each of its positives.

    A negative's score is from ``least_percent`` to ``most_percent`` of the positive's.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("v"), is_anchor.alias("anchor"))
            .where("id is not null and label is not null and v is not null")
            .groupBy("id").agg(F.min(F.struct("label", "v")).alias("row"), F.max("anchor").alias("anchor")))
    rows = checkpointed(rows.select("id", "row.label", "row.v", "anchor"))
    anchors = rows.where("anchor")
    everything = anchors.select("*", F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    near = threshold_join(everything, rows, positives, same_label=True)
    near = checkpointed(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                                    (F.col("rank") - 1).cast("bigint").alias("window")))
    # Hundredths are far enough from whole numbers for doubles to round them the right way.
    bounds = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("window", "positive_score"))).alias("windows"))
    bounds = bounds.select(
        "id", F.transform("windows", lambda w: F.ceil(w["positive_score"] * least_percent / 100).cast("double")).alias("low"),
        F.transform("windows", lambda w: F.floor(w["positive_score"] * most_percent / 100).cast("double")).alias("high"))
    found = threshold_join(anchors.join(bounds, "id"), rows, negatives, same_label=False)
    return found.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
