"""Result tables maintained by streaming micro-batches, without a table format.

Two idempotent ways of folding a micro-batch into a stored result, both keyed
by the micro-batch id so that a batch replayed after a restart overwrites its
own output instead of adding to it twice:

* :class:`AdditiveLog` -- for additive results (the sales fact, daily revenue): each
  micro-batch writes its partial sums; the table is the sum over all committed
  batches.  Compaction merges them from time to time.
* :class:`VersionedTable` -- for small results (territory-category units, the
  product state, waiting lines): micro-batch N reads version N-1, merges and writes
  version N.  The latest complete version is the table.

A version or log entry counts once its commit mark exists; anything else is the
leftover of an interrupted micro-batch and is ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velostar.operators.spreading import spread
from velostar.session import read_if_present


class AdditiveLog:
    """A table of sums per key, appended to by micro-batches.

    It lives in one of two generations, the folders ``generation=0`` and ``1``:

    * ``batches/batch=N`` -- the partial sums of micro-batch N, with a mark in ``marks``;
    * ``merged`` -- one entry per key for all batches of earlier generations;
    * ``start`` -- the generation's place in time, and the last batch in ``merged``.

    Compaction merges everything into the other folder.  Writing its ``start`` makes that
    one current in a single step, so a run stopped before or after it changes no total.
    A batch up to the last one merged has been counted, and is not added again.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str],
                 measures: dict[str, str], schema: StructType):
        self.spark, self.root = spark, root.rstrip("/")
        self.keys, self.measures, self.schema = list(keys), dict(measures), schema

    def _aggregate(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*[
            F.sum(m).cast(t).alias(m) for m, t in self.measures.items()])

    def _start(self) -> tuple[int, int]:
        """The current generation's number and the last batch merged into it."""
        starts = read_if_present(lambda: self.spark.read.schema("number long, upto long").json(
            f"{self.root}/generation=*/start"))
        last = None if starts is None else starts.agg(F.max(F.struct("number", "upto"))).first()[0]
        return tuple(last) if last else (0, -1)

    def _folder(self, number: int) -> str:
        return f"{self.root}/generation={number % 2}"

    def append(self, batch_rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's partial sums (replaces a replayed batch's)."""
        number, upto = self._start()
        if batch_id > upto:
            folder = self._folder(number)
            self._aggregate(batch_rows).write.mode("overwrite").parquet(f"{folder}/batches/batch={batch_id}")
            self.spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").json(
                f"{folder}/marks/id={batch_id}")

    def _batches(self, number: int) -> DataFrame | None:
        """The committed micro-batches of a generation, with the column ``batch``."""
        folder = self._folder(number)
        marks = read_if_present(lambda: self.spark.read.schema("batch long").json(f"{folder}/marks/*"))
        if marks is None:
            return None
        stored = self.spark.read.schema(StructType([*self.schema]).add("batch", "long"))
        return stored.parquet(f"{folder}/batches").join(marks, "batch", "left_semi")

    def table(self, more: DataFrame | None = None) -> DataFrame:
        """Current totals: all that is committed and the rows of ``more``, summed per key."""
        number, _ = self._start()
        parts = [more, read_if_present(lambda: self.spark.read.parquet(f"{self._folder(number)}/merged")),
                 self._batches(number)]
        total = self.spark.createDataFrame([], self.schema)
        for part in parts:
            total = total if part is None else total.unionByName(part.select(total.columns))
        stored = sum(part.count() for part in parts[1:] if part is not None)
        return self._aggregate(spread(total, *self.keys, rows=stored)).select(*self.schema.fieldNames())

    def compact(self) -> None:
        """Merge all committed batches into one entry per key, and drop them."""
        number, _ = self._start()
        batches = self._batches(number)
        if batches is not None:
            self._clear(number + 1)  # what an interrupted compaction may have left
            new = self._folder(number + 1)
            self.table().write.parquet(f"{new}/merged")
            last = batches.agg(F.max("batch")).first()[0]
            self.spark.createDataFrame([(number + 1, last)], "number long, upto long").write.json(f"{new}/start")
            number += 1
        self._clear(number + 1)

    def _clear(self, number: int) -> None:
        """Overwrite a generation that isn't current with an empty table."""
        self.spark.createDataFrame([], self.schema).coalesce(1).write.mode("overwrite").parquet(self._folder(number))


class VersionedTable:
    """A small table rewritten as a new version by each micro-batch.

    Versions take turns in two folders.  Micro-batch N only needs version N-1, also when it
    is replayed, and replaces version N-2.
    """

    def __init__(self, spark: SparkSession, root: str, initial: Callable[[], DataFrame]):
        self.spark, self.root, self.initial = spark, root.rstrip("/"), initial

    def latest_before(self, batch_id: int) -> DataFrame:
        return self._latest(F.col("batch") < batch_id)

    def current(self) -> DataFrame:
        return self._latest(F.lit(True))

    def _latest(self, among: Column) -> DataFrame:
        marks = read_if_present(lambda: self.spark.read.schema("batch long").json(f"{self.root}/marks/*"))
        last = None if marks is None else marks.where(among).agg(F.max("batch")).first()[0]
        return self.initial() if last is None else self.spark.read.parquet(f"{self.root}/version={last % 2}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/version={batch_id % 2}")
        self.spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").json(
            f"{self.root}/marks/id={batch_id % 2}")
