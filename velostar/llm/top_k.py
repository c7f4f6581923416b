"""Exact search for the vectors with the highest inner products.

Vectors are sorted by length and cut into buckets.  A query keeps its k-th best score
so far as a threshold.  For a bucket, that threshold divided by the lengths of the
query and of the bucket's longest vector is the cosine a vector would need:

* above 1, the whole bucket is skipped (length pruning);
* if it is high, the inner product over the query block's strongest coordinates plus a
  bound for the rest leaves few vectors (coordinate pruning);
* otherwise all vectors of the bucket stay.

The exact products of what is left decide.  Queries and vectors meet in blocks of
bounded size; each pair of blocks is one task's group, and the k best of each group
are merged by Spark.

* Vectors that are null or hold null or non-finite components take no part, nor do
  rows without an id.  Of rows that repeat an id, the smallest vector counts.
* A query never finds its own id.  Ties go to the smaller id.  Vectors of another
  dimension than the query's are not compared with it.
* Components must be whole numbers whose products add up to less than 2**53.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one length bucket, in one block of vectors, and in one block of queries.
BUCKET, BLOCK, QUERIES = 1024, 8192, 4096

#: Needed cosine from which coordinates are worth a look before the full product.
COORDINATE_COSINE = 0.5


def whole_numbers(vector: Column, factor: float = 64.0) -> Column:
    """Each component times ``factor``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(factor)))


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                  queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's ``k`` best vectors of a block."""
    length = np.sqrt((vectors ** 2).sum(axis=1))
    order = np.argsort(-length, kind="stable")
    ids, vectors, length = ids[order], vectors[order], length[order]
    query_length = np.sqrt((queries ** 2).sum(axis=1))
    strong = np.argsort(-(queries ** 2).sum(axis=0), kind="stable")[:max(1, queries.shape[1] // 4)]
    rest = np.setdiff1d(np.arange(queries.shape[1]), strong)
    query_rest = np.sqrt((queries[:, rest] ** 2).sum(axis=1))
    found = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.float64))  # query, vector, score
    threshold = np.full(len(queries), -np.inf)
    for a in range(0, len(ids), BUCKET):
        bucket, longest = vectors[a:a + BUCKET], length[a]
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where(threshold > -np.inf, threshold / (query_length * longest), -1.0)
        open_ = np.flatnonzero(~(needed > 1 + 1e-9))
        if not len(open_):
            continue
        if np.median(needed[open_]) > COORDINATE_COSINE:
            bound = queries[np.ix_(open_, strong)] @ bucket[:, strong].T
            bound += np.outer(query_rest[open_], np.sqrt((bucket[:, rest] ** 2).sum(axis=1)))
            q, v = np.nonzero(bound >= threshold[open_, None] - 1e-6)
            q = open_[q]
            score = np.einsum("ij,ij->i", queries[q], bucket[v])
            better = score >= threshold[q]
            q, v, score = q[better], v[better], score[better]
        else:
            scores = queries[open_] @ bucket.T
            if len(ids) > k and scores.shape[1] > 4 * k:  # most of a first bucket is below its own k-th
                cut = np.partition(scores, -k - 1, axis=1)[:, -k - 1]  # one more for the query itself
                q, v = np.nonzero(scores >= np.maximum(cut, threshold[open_])[:, None])
            else:
                q, v = np.nonzero(scores >= threshold[open_, None])
            score, q = scores[q, v], open_[q]
        other = ids[a + v] != query_ids[q]
        found = tuple(np.concatenate(x) for x in zip(found, (q[other], a + v[other], score[other])))
        order = np.lexsort((ids[found[1]], -found[2], found[0]))
        found = tuple(x[order] for x in found)
        first = np.searchsorted(found[0], np.arange(len(queries) + 1))
        best = np.arange(len(found[0])) - first[found[0]] < k
        full = np.diff(first) >= k
        threshold[full] = found[2][first[:-1][full] + k - 1]
        found = tuple(x[best] for x in found)
    return query_ids[found[0]], ids[found[1]], found[2].astype(np.int64)


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
           vector_col: str = "vector") -> DataFrame:
    """The ``k`` best other vectors of each query row, as query_id, rank, vec_id and score."""
    rows = (vectors.select(F.col(id_col).cast("bigint").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("q"))
            .where("id is not null and v is not null")
            .groupBy("id").agg(F.min("v").alias("v"), F.max("q").alias("q")))
    total = rows.agg(F.count("*").alias("n"), F.count_if("q").alias("q")).first()
    blocks, query_blocks = (max(1, -(-n // size)) for n, size in
                            ((total["n"], BLOCK), (total["q"] or 0, QUERIES)))
    # Every block gets vectors of all lengths, so that its thresholds rise early.
    block, query_block = (F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)).cast("int")
                          for n in (blocks, query_blocks))
    found = (
        rows.select("id", "v", F.size("v").alias("d"), block.alias("b"),
                    F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("qb"))
        .groupBy("d", "b", "qb").cogroup(
            rows.where("q").select(
                "id", "v", F.size("v").alias("d"), query_block.alias("qb"),
                F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b"))
            .groupBy("d", "b", "qb"))
        .applyInArrow(_searcher(k), "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searcher(k: int):
    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["v"].combine_chunks()
        flat = values.flatten().to_numpy(zero_copy_only=False) if len(values) else np.zeros(0)
        return table["id"].to_numpy(), flat.reshape(len(values), -1 if len(flat) else 0)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        return pa.table([pa.array(x, pa.int64()) for x in best_in_block(*matrix(left), *matrix(right), k)],
                        names)

    return run
