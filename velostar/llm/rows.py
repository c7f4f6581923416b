"""Running a function over the texts of a table and joining results back to its rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from velostar.session import prepare_checkpoints

#: What a text function yields: how many rows, and one array for each added column.
Parts = Iterator[tuple[int, list[pa.Array]]]


def map_texts(rows: DataFrame, keep: Sequence[str | Column], inputs: Sequence[str | Column] | str,
              added: StructType, run: Callable[[], Callable[..., Parts]]) -> DataFrame:
    """The columns ``keep`` in a struct ``kept``, and beside it the columns ``added``.

    ``run`` is called once per task and returns the function that gets the input columns
    of each batch as arrays and handles their rows in order.  The struct keeps clashing
    column names apart.
    """
    inputs = [inputs] if isinstance(inputs, str) else inputs
    source = rows.select(F.struct(*keep).alias("kept"), *(
        (F.col(x) if isinstance(x, str) else x).alias(f"input_{i}") for i, x in enumerate(inputs)))
    schema = StructType([source.schema["kept"], *added])

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = run()
        for batch in incoming:
            done = 0
            for count, columns in handle(*batch.columns[1:]):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, count), *columns], schema.names)
                done += count
        pa.default_memory_pool().release_unused()  # workers go on to other tasks

    return source.mapInArrow(batches, schema)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Identifies a row by id and content: repeated rows share it, and rows that reuse an id
    for another text don't.  It orders rows by id, nulls first."""
    return F.struct(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63))).alias("id"),
                    F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("hash"))


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, stored once in the shared checkpoint folder and read from there."""
    prepare_checkpoints(df.sparkSession)
    return df.checkpoint()


def split_by_hash(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``hash`` may be among those of ``keys``, and those whose certainly isn't.

    Only the former have to travel for a join.  One bit stands for all hashes that start alike, so
    the table of bits has 16 MB at most; with very many keys it tells fewer rows apart.
    """
    place = F.shiftrightunsigned("hash", 64 - 27) + 1
    bits = checkpointed(keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    at = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "part", "left").withColumn(
        "found", F.coalesce(F.getbit(byte, at.bitwiseAND(7)) == 1, F.lit(False)))
    return marked.where("found").select(rows.columns), marked.where("not found").select(rows.columns)


def fields(**kinds) -> StructType:
    """A schema from names and types."""
    return StructType([StructField(name, kind) for name, kind in kinds.items()])
