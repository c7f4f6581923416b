"""Telling good prose from junk with a regularised quadratic discriminant.

Every text becomes a few transformed statistics (length, letter case, symbols,
repetition, line shape).  For each class Spark adds up the statistics and their
products over all labelled rows, which gives the class means and covariances.  A
covariance is shrunk towards the one of both classes together and towards a round
one, then factored once (Cholesky).  A text's score is the logistic function of the
difference of the two log densities, each from a Mahalanobis distance.

* Null texts count as empty; empty texts are scored like any other.
* Labels that are null, and labels without a document, are ignored.  Of repeated
  labels of one document the highest counts.
* Without labelled rows of both classes, every score is the share of label 1 among
  the rows there are, or 0.5 if there are none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from velostar.llm import textbytes as tb
from velostar.llm.rows import Parts, fields, map_texts

_LETTERS = tb.byte_class(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_UPPER = tb.byte_class(bytes(range(65, 91)))
_DIGITS = tb.byte_class(b"0123456789")
_STOPS = tb.byte_class(b".,;:?'\"()-")
_LINE_END = tb.byte_class(b"\n")

#: Names of the statistics, in the order of the columns that :func:`statistics` returns.
STATISTICS = ("bytes", "word_length", "word_spread", "upper", "digits", "symbols", "stops",
              "lines", "repetition", "echoes", "long_words")

#: Ordinary prose added to each text, so that a few words alone decide little.
PRIOR_WORDS, PRIOR_BYTES = 10, 60


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics for each text."""
    size = np.diff(offsets) + PRIOR_BYTES
    starts, ends, firsts = tb.tokens(data, offsets, tb.NOT_SPACE)
    words, length = np.diff(firsts) + PRIOR_WORDS, (ends - starts).astype(float)

    def share(table: np.ndarray, prior: float = 0) -> np.ndarray:
        return np.sqrt((tb.sums(table[data], offsets) + prior) / size)

    hashes = tb.span_hashes(tb.LOWER[data], starts, ends)
    owner = tb.owners(firsts)
    order = np.lexsort((hashes, owner))
    new = np.ones(len(hashes), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(owner[order]) != 0)
    echoes = np.zeros(len(hashes))
    for back in (1, 2):
        echoes[back:] += (hashes[back:] == hashes[:-back]) & (owner[back:] == owner[:-back])
    mean = (tb.sums(length, firsts) + 5 * PRIOR_WORDS) / words
    spread = np.sqrt(np.maximum(
        (tb.sums(length ** 2, firsts) + 35 * PRIOR_WORDS) / words - mean ** 2, 0))
    symbols = ~(_LETTERS | _DIGITS | _STOPS | ~tb.NOT_SPACE)
    return np.column_stack([
        np.log(size), np.log(mean), np.log1p(spread), share(_UPPER, 2), share(_DIGITS),
        share(symbols), share(_STOPS, 2), np.sqrt(tb.sums(_LINE_END[data], offsets) / words),
        np.log(words / (tb.sums(new, firsts) + PRIOR_WORDS)),
        np.sqrt(tb.sums(echoes, firsts) / words), np.sqrt(tb.sums(length > 25, firsts) / words)])


@dataclass(frozen=True)
class QualityModel:
    """Class means, inverse Cholesky factors and log constants over scaled statistics."""

    centre: np.ndarray
    scale: np.ndarray
    means: tuple[np.ndarray, ...]
    factors: tuple[np.ndarray, ...]
    constants: tuple[float, ...]
    share: float

    def score(self, stats: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        if not self.factors:
            return np.full(len(stats), self.share)
        scaled = (stats - self.centre) / self.scale
        density = [c - 0.5 * (((scaled - m) @ f.T) ** 2).sum(axis=1)
                   for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def from_moments(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrink: float,
                 ridge: float) -> QualityModel:
    """The model from each class's count, sums and sums of products."""
    total = sum(m[0] for m in moments.values())
    if len(moments) < 2:
        share = moments[1][0] / total if 1 in moments else 0.0 if total else 0.5
        return QualityModel(np.zeros(0), np.ones(0), (), (), (), share)
    centre = sum(m[1] for m in moments.values()) / total
    everything = sum(m[2] for m in moments.values()) / total - np.outer(centre, centre)
    scale = np.sqrt(np.maximum(np.diag(everything), 1e-9))
    means, covariances = [], []
    for label in (0, 1):
        n, sums, products = moments[label]
        mean = sums / n
        means.append((mean - centre) / scale)
        covariances.append((products / n - np.outer(mean, mean)) / np.outer(scale, scale))
    pooled = sum(moments[k][0] / total * covariances[k] for k in (0, 1))
    factors, constants = [], []
    for label, own in enumerate(covariances):
        own = (1 - shrink) * own + shrink * pooled
        own = (1 - ridge) * own + ridge * np.eye(len(own))
        root = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(root))
        constants.append(float(np.log(moments[label][0] / total) - np.log(np.diag(root)).sum()))
    return QualityModel(centre, scale, tuple(means), tuple(factors), tuple(constants), 0.5)


def _statistics(texts: pa.Array) -> Parts:
    data, offsets = tb.utf8(texts)
    for a, b in tb.slices(offsets):
        stats = statistics(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        yield b - a, [pa.array(list(stats), pa.list_(pa.float64()))]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", shrink: float = 0.1, ridge: float = 0.01) -> QualityModel:
    """Learn from every document that has a label of 0 or 1."""
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label")))
    stats = map_texts(docs, [F.col(id_col).alias("id")], text_col,
                      fields(x=ArrayType(DoubleType())), lambda: _statistics)
    rows = stats.select(F.col("kept.id").alias("id"), "x").join(known, "id").select("label", "x")

    def moments(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            label = batch.column(0).to_numpy()
            x = np.array(batch.column(1).to_pylist(), float).reshape(len(label), len(STATISTICS))
            x = np.column_stack([np.ones(len(x)), x])
            for k in np.unique(label):
                own = x[label == k]
                total[int(k)] = total.get(int(k), 0) + own.T @ own
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()),
             pa.array([m.ravel() for m in total.values()], pa.list_(pa.float64()))], ["label", "m"])

    width = len(STATISTICS) + 1
    summed = (rows.mapInArrow(moments, "label int, m array<double>")
              .select("label", F.posexplode("m").alias("i", "m"))
              .groupBy("label", "i").agg(F.sum("m").alias("m")).collect())  # 2 * width² rows
    found: dict[int, np.ndarray] = {}
    for row in summed:
        found.setdefault(row["label"], np.zeros(width * width))[row["i"]] = row["m"]
    by_label = {k: m.reshape(width, width) for k, m in found.items()}
    return from_moments({k: (m[0, 0], m[0, 1:], m[1:, 1:]) for k, m in by_label.items()},
                        shrink, ridge)


def score(docs: DataFrame, model: QualityModel, keep: Sequence[str | Column],
          text_col: str = "text") -> DataFrame:
    """The columns ``keep`` in a struct ``kept``, and ``score``, the probability of label 1."""

    def run(texts: pa.Array) -> Parts:
        data, offsets = tb.utf8(texts)
        for a, b in tb.slices(offsets):
            stats = statistics(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            yield b - a, [pa.array(model.score(stats))]

    return map_texts(docs, keep, text_col, fields(score=DoubleType()), lambda: run)
