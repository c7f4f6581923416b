"""Exact deduplication: of equal texts, one row stays.

Texts are equal when they are identical after lower-casing the letters A to Z.  Each text
becomes a SHA-256 digest, and only digests are compared.  One digest may stand for a third
of all rows, so the work is split:

* a Misra-Gries sketch (Spark's ``approx_top_k``) names the digests that may be frequent;
* an exact count over all rows verifies them and finds the row that stays for each.  This
  small table is broadcast, so copies of a frequent text are marked where they are read;
* all other digests meet in an ordinary shuffle.

Of equal texts, the row with the largest id stays.  Exactly one row of a group does, also
if rows repeat or have no id: a null id is the smallest, and of rows that repeat an id any
one stays.  Null texts are equal to empty ones.  An empty table gives an empty result.
Other columns of the input take no part, whatever their names.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.rows import checkpointed

#: Digests a sketch holds.  One with more than 7 / SKETCH of all rows is never missed.
SKETCH = 16384

#: Frequent digests at most, which bounds the table that is broadcast.
FREQUENT = 4096

#: Sketches of single tasks are combined in so many groups first.
COMBINERS = 64


def text_digest(text: Column) -> Column:
    """The SHA-256 of a text with A to Z in lower case, in hexadecimal."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lower, 256)


def frequent_digests(rows: DataFrame) -> DataFrame:
    """Digests that may stand for many rows: all with over 7 / SKETCH of them, and some others."""
    parts = (rows.select("digest", F.pmod(F.spark_partition_id(), F.lit(COMBINERS)).alias("part"))
             .groupBy("part").agg(F.expr(f"approx_top_k_accumulate(digest, {SKETCH})").alias("sketch")))
    found = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {SKETCH})").alias("sketch"))
    items = found.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})")).alias("found"))
    return items.select(F.col("found.item").alias("digest"))


def winners(rows: DataFrame) -> DataFrame:
    """The row that stays and the number of rows for each digest."""
    return rows.groupBy("digest").agg(F.max(F.struct("id", "place")).alias("winner"),
                                      F.count("*").alias("group_size"))


def mark_copies(docs: DataFrame, carry: Sequence[str | Column], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Every row with its group of equal texts.

    Returns the columns ``carry`` in a struct ``row``, and beside it ``keep_id`` (id of the
    row that stays), ``group_size``, ``kept`` (whether this row stays) and ``text_sha256``.
    """
    rows = checkpointed(docs.select(
        F.struct(*carry).alias("row"), F.col(id_col).alias("id"),
        text_digest(F.col(text_col)).alias("digest"), F.monotonically_increasing_id().alias("place")))
    maybe = F.broadcast(frequent_digests(rows))
    verified = winners(rows.join(maybe, "digest", "left_semi"))
    frequent = F.broadcast(checkpointed(verified.where("group_size > 1")))
    others = rows.join(frequent, "digest", "left_anti")
    marked = rows.join(frequent, "digest").unionByName(others.join(winners(others), "digest"))
    return marked.select("row", F.col("winner.id").alias("keep_id"), "group_size",
                         (F.col("winner.place") == F.col("place")).alias("kept"),
                         F.col("digest").alias("text_sha256"))
