"""Co-occurrence counts of items within baskets, computed as a distributed Gram matrix.

With A the basket-by-item incidence matrix (A[o, i] = 1 when basket o holds
item i), the number of baskets that hold both i and j is (A^T A)[i, j].  The
product of large baskets is summed the way a distributed Gram matrix is: each task multiplies
the incidence rows of the baskets it holds into a count matrix of bounded
size, emits that matrix's non-zero entries, and one aggregation adds the
partial counts of all tasks.  No row is produced per pair within such a basket.
What a task sends to the shuffle is bounded by the square of the block size
per block pair, however large its baskets are.

Items are split into column blocks of ``block_size`` (items are dense indexes,
see ``dense_index``).  Each (basket, item) row is sent once to each block pair
its block belongs to, so with ``b`` blocks the incidence is copied ``b`` times
and the block pairs are multiplied by different tasks in parallel.  Rows reach
a task sorted by block pair and basket, so one block-pair matrix is held at a
time, and baskets are multiplied in chunks: chunks of small baskets add their
pairs into the matrix directly, chunks dense enough for it use a BLAS matrix
product, so one huge basket costs at most ``block_size`` squared.

With many items there are many blocks, and a basket of ``m`` items has fewer pairs
than copies unless ``m > 2b + 1``.  Only such baskets are multiplied as matrices;
the pairs of the others are listed, and added up where they are listed before they
travel.  So what is sent grows with the baskets, not with the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.operators.spreading import spread, tasks_for

_OUTPUT = "item_a bigint, item_b bigint, baskets bigint"
# Baskets multiplied together in one step, and the work (pairs) one step may take.
_CHUNK_BASKETS = 2048
_CHUNK_PAIRS = 4_000_000


def cooccurrence_counts(incidence: DataFrame, basket: str, item: str, block_size: int = 1024,
                        num_partitions: int | None = None,
                        num_items: int | Column | None = None) -> DataFrame:
    """For each unordered pair of items ``item_a < item_b``, the number of baskets holding both.

    ``incidence`` holds distinct, non-null (basket, item) rows, with ``item`` a
    dense index 0..n-1.  Pairs that share no basket have no row.  ``num_items``
    (n, or any bound above the largest index) saves a pass over ``incidence``
    to find it.  Columns: item_a, item_b, baskets (all bigint).
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    k = block_size
    rows = incidence.select(F.col(basket).alias("_basket"),
                            F.col(item).cast("bigint").alias("_item"))
    if num_items is None:
        blocks = rows.agg(F.floor(F.max("_item") / k) + 1).scalar()
    else:
        n_items = num_items if isinstance(num_items, Column) else F.lit(num_items)
        blocks = F.greatest(F.floor((n_items - 1) / k) + 1, F.lit(1))
    m = F.col("m").cast("double")
    size = rows.groupBy("_basket").agg(F.count("*").alias("m")).withColumn("_blocks", blocks).agg(
        F.sum("m"), F.sum(m * F.least((m - 1) / 2, F.col("_blocks")))).first()
    n = num_partitions or tasks_for(incidence.sparkSession, size[0] or 0)

    # Several parts for each task, so that all have some.
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("_basket"), F.lit(16 * n))).repartition(n, "_part")
    baskets = rows.groupBy("_part", "_basket").agg(F.sort_array(F.collect_list("_item")).alias("_items"))
    baskets = baskets.withColumn("_blocks", blocks)
    large = F.size("_items") > 2 * F.col("_blocks") + 1
    counts = _listed_pairs(baskets.where(~large)).unionByName(_multiplied(baskets.where(large), k, n))
    return spread(counts, "item_a", "item_b", rows=int(size[1] or 0)).groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets"))


def _listed_pairs(baskets: DataFrame) -> DataFrame:
    """Pair counts within each part of the baskets."""
    first = baskets.select("_part", "_items", F.posexplode("_items").alias("_at", "item_a"))
    pairs = first.select("_part", "item_a", F.explode(
        F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("item_b"))
    # Parts lie whole in one task, so this needs no shuffle.
    return pairs.groupBy("_part", "item_a", "item_b").agg(F.count("*").alias("baskets")).drop("_part")


def _multiplied(baskets: DataFrame, k: int, n: int) -> DataFrame:
    """Pair counts within each task's share of a block pair."""
    rows = baskets.select("_basket", "_blocks", F.explode("_items").alias("_item"))
    rows = rows.select(
        "_basket", "_item", F.floor(F.col("_item") / k).alias("_own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)).alias("_other"))
    rows = rows.select("_basket", "_item", F.least("_own", "_other").alias("_lo"),
                       F.greatest("_own", "_other").alias("_hi"))
    rows = rows.repartition(n, "_lo", "_hi", "_basket").sortWithinPartitions(
        "_lo", "_hi", "_basket")
    return rows.mapInPandas(partial(_partial_counts, k), _OUTPUT)


def _partial_counts(k: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One task: partial pair counts of the (block pair, basket)-sorted rows it holds."""
    acc = _BlockPairCounts(k)
    carry = None
    for batch in batches:
        if carry is not None and len(carry):
            batch = pd.concat([carry, batch], ignore_index=True)
        if batch.empty:
            continue
        # The last basket of the batch may continue in the next one: hold it back.
        last = batch.iloc[-1]
        tail = ((batch["_lo"] == last["_lo"]) & (batch["_hi"] == last["_hi"])
                & (batch["_basket"] == last["_basket"]))
        carry = batch[tail]
        yield from acc.add(batch[~tail])
    if carry is not None and len(carry):
        yield from acc.add(carry)
    yield from acc.flush()


class _BlockPairCounts:
    """The count matrix of the block pair being read, emitted when the pair changes."""

    def __init__(self, k: int):
        self.k = k
        self.key: tuple[int, int] | None = None
        self.counts = np.zeros(k * k, dtype=np.int64)

    def add(self, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if rows.empty:
            return
        lo, hi = rows["_lo"].to_numpy(), rows["_hi"].to_numpy()
        cut = np.flatnonzero((lo[1:] != lo[:-1]) | (hi[1:] != hi[:-1])) + 1
        for s, e in zip(np.r_[0, cut], np.r_[cut, len(rows)]):
            key = (int(lo[s]), int(hi[s]))
            if key != self.key:
                yield from self.flush()
                self.key = key
            seg = rows.iloc[s:e]
            self._multiply(pd.factorize(seg["_basket"], sort=False)[0],
                           seg["_item"].to_numpy(np.int64))

    def _multiply(self, codes: np.ndarray, items: np.ndarray) -> None:
        lo, hi = self.key
        k = self.k
        local = items - (items // k) * k
        if lo == hi:
            left = right = np.ones(len(items), dtype=bool)
        else:
            left = items // k == lo
            right = ~left
        n_baskets = int(codes[-1]) + 1
        l_codes, l_local = codes[left], local[left]
        r_codes, r_local = codes[right], local[right]
        ids = np.arange(n_baskets)
        r_start = np.searchsorted(r_codes, ids)
        r_size = np.searchsorted(r_codes, ids, side="right") - r_start
        l_start = np.searchsorted(l_codes, ids)
        l_size = np.searchsorted(l_codes, ids, side="right") - l_start
        pairs = l_size * r_size
        first = 0
        while first < n_baskets:
            # Extend the chunk while it stays within the basket and work bounds.
            stop = min(first + _CHUNK_BASKETS, n_baskets)
            work = np.cumsum(pairs[first:stop])
            fits = int(np.searchsorted(work, _CHUNK_PAIRS, side="right"))
            stop = first + max(fits, 1) if fits < stop - first else stop
            total = int(pairs[first:stop].sum())
            m = stop - first
            ls, le = l_start[first], l_start[stop - 1] + l_size[stop - 1]
            rs, re = r_start[first], r_start[stop - 1] + r_size[stop - 1]
            if total * 32 > m * k * k:
                self._dense(l_codes[ls:le] - first, l_local[ls:le],
                            r_codes[rs:re] - first, r_local[rs:re], m)
            else:
                self._sparse(l_codes[ls:le] - first, l_local[ls:le], r_local[rs:re],
                             r_start[first:stop] - rs, r_size[first:stop])
            first = stop

    def _dense(self, l_codes, l_local, r_codes, r_local, m: int) -> None:
        k = self.k
        a = np.zeros((m, k), dtype=np.float32)
        a[l_codes, l_local] = 1.0
        b = np.zeros((m, k), dtype=np.float32)
        b[r_codes, r_local] = 1.0
        # Entries are at most m (< 2**24), so single precision is exact.
        self.counts += np.rint(a.T @ b).astype(np.int64).ravel()

    def _sparse(self, l_codes, l_local, r_local, r_start, r_size) -> None:
        k = self.k
        reps = r_size[l_codes]
        total = int(reps.sum())
        if total == 0:
            return
        left = np.repeat(np.arange(len(l_codes)), reps)
        within = np.arange(total) - np.repeat(np.cumsum(reps) - reps, reps)
        right = np.repeat(r_start[l_codes], reps) + within
        self.counts += np.bincount(l_local[left] * k + r_local[right], minlength=k * k)

    def flush(self) -> Iterator[pd.DataFrame]:
        if self.key is None:
            return
        lo, hi = self.key
        k = self.k
        grid = self.counts.reshape(k, k)
        if lo == hi:
            grid = np.triu(grid, 1)
        i, j = np.nonzero(grid)
        if len(i):
            yield pd.DataFrame({"item_a": lo * k + i.astype(np.int64),
                                "item_b": hi * k + j.astype(np.int64),
                                "baskets": grid[i, j].astype(np.int64)})
        self.key = None
        self.counts = np.zeros(k * k, dtype=np.int64)
