"""Keeping the stored sales fact current: incremental batches and year reloads.

Incremental load.  Lines arrive in batches cut on their ``modified_date``; headers and
customers arrive at any time, whatever date they carry.  A line contributes to the
fact once its header and its customer have both arrived; until then it waits in a
pending table.  The fact is additive (sums of quantity and revenue per fact key), so a
batch only adds the contributions of newly joinable lines to the keys they touch.  A
copy of a known header that arrives later repeats the order's rows in the fact, as it
would in a full build.

State layout below ``location`` (every folder is written by one batch and
never modified afterwards, so a batch interrupted midway is simply redone):

* ``headers/batch=K``, ``customers/batch=K`` -- the headers and customers
  received in batch K (append only);
* ``pending/batch=K`` -- lines still waiting after batch K;
* ``added/batch=K`` -- what batch K adds to the fact;
* ``commits/batch=K`` -- the commit record with the batch's upper bound on
  ``modified_date`` (the high-water mark).  Only committed batches are read;
* ``fact/batch=K/order_year=Y`` -- the complete fact rows of year Y as of
  batch K, written at the end of a run for the years that its batches touched;
* ``merges/batch=K`` -- tells that ``fact`` holds what the batches up to K added.

A year is rewritten once a run, however many batches touch it.  The current fact
takes, for every order year, the rows of the latest merge that wrote that year, and
adds what later batches of an interrupted run have added.  Rerunning a committed batch is a no-op; resuming
starts after the last commit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators.spreading import tasks_for
from velostar.plans.warehouse import FACT_PARTITION, build_fact_sales, read_fact
from velostar.schemas import FACT_KEY, FACT_SALES
from velostar.session import read_if_present

_FACT_COLUMNS = FACT_SALES.fieldNames()
#: Fact rows for each part that the stored years are divided into.
_ROWS_PER_PART = 1 << 20
_LINE = ["sales_order_detail_id", "sales_order_id", "product_id", "unit_price", "order_qty"]
_HEADER = "sales_order_id bigint, customer_id bigint, order_date timestamp_ntz"


class IncrementalFactLoad:
    """Restartable, batch-by-batch maintenance of a stored sales fact."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    # -- committed state -----------------------------------------------------

    def last_commit(self) -> tuple[int, dt.datetime | None]:
        """The last committed batch (-1: none yet) and its high-water mark."""
        commits = read_if_present(lambda: self.spark.read.parquet(f"{self.location}/commits"))
        row = None if commits is None else commits.orderBy(F.desc("batch")).select("batch", "high_water_mark").first()
        return tuple(row) if row else (-1, None)

    def _upto(self, table: str, batch: int, schema: str) -> DataFrame:
        """What the batches up to ``batch`` have stored, with the column ``batch``."""
        stored = read_if_present(lambda: self.spark.read.parquet(f"{self.location}/{table}"))
        if stored is None:
            return self.spark.createDataFrame([], f"{schema}, batch int")
        return stored.where(F.col("batch") <= batch)

    def fact(self) -> DataFrame:
        """The stored fact as of the last committed batch."""
        return self._fact_as_of(self.last_commit()[0])

    def _last_merge(self) -> int:
        """The last batch whose additions the stored years hold (-1: none yet)."""
        merges = read_if_present(lambda: self.spark.read.parquet(f"{self.location}/merges"))
        last = None if merges is None else merges.agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    def _merged(self, merge: int) -> DataFrame:
        """The stored years as of a merge."""
        stored = read_if_present(lambda: self.spark.read.parquet(f"{self.location}/fact"))
        if stored is None or merge < 0:
            return self.spark.createDataFrame([], FACT_SALES)
        stored = stored.where(F.col("batch") <= merge)
        latest = stored.groupBy(FACT_PARTITION).agg(F.max("batch").alias("_latest"))
        # The undated rows form a partition of their own (null order year).  One row per
        # year, so the broadcast is small.
        current = stored.join(
            F.broadcast(latest),
            stored[FACT_PARTITION].eqNullSafe(latest[FACT_PARTITION])
            & (stored["batch"] == latest["_latest"]), "left_semi")
        return current.select(*_FACT_COLUMNS)

    def _fact_as_of(self, batch: int) -> DataFrame:
        merge = self._last_merge()
        stored = self._merged(merge)
        if batch <= merge:
            return stored
        added = self.spark.read.parquet(f"{self.location}/added").where(F.col("batch").between(merge + 1, batch))
        return _summed(stored.unionByName(added.select(*_FACT_COLUMNS))).select(*_FACT_COLUMNS)

    def merge(self) -> None:
        """Rewrite the years that batches have added to since the last merge."""
        merge, (last, _) = self._last_merge(), self.last_commit()
        if last <= merge:
            return
        added = self.spark.read.parquet(f"{self.location}/added").where(
            F.col("batch").between(merge + 1, last)).select(*_FACT_COLUMNS, FACT_PARTITION)
        touched = added.select(FACT_PARTITION).distinct()
        old = self._merged(merge).withColumn(FACT_PARTITION, F.year("order_date"))
        old = old.join(touched, old[FACT_PARTITION].eqNullSafe(touched[FACT_PARTITION]), "left_semi")
        rows = old.unionByName(added)
        count = rows.count()
        # Parts of years are dealt once, for adding up and for writing: one file each.
        part = F.pmod(F.hash("sales_order_id"), F.lit(-(-count // _ROWS_PER_PART) or 1))
        rows = rows.withColumn("part", part).repartition(tasks_for(self.spark, count), FACT_PARTITION, "part")
        _summed(rows, FACT_PARTITION, "part").drop("part").write.mode(
            "overwrite").partitionBy(FACT_PARTITION).parquet(f"{self.location}/fact/batch={last}")
        self.spark.createDataFrame([(last,)], "merged int").write.mode("overwrite").parquet(
            f"{self.location}/merges/batch={last}")

    def arrivals(self, header: DataFrame, customer: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Headers and customers that no committed batch has, whatever their dates.

        Headers come one row per order, with how many copies are ``new`` and how many
        were ``seen`` before.
        """
        last, _ = self.last_commit()
        seen = self._upto("headers", last, _HEADER).groupBy("sales_order_id").agg(F.count("*").alias("seen"))
        orders = header.groupBy("sales_order_id").agg(
            F.max("customer_id").alias("customer_id"), F.max("order_date").alias("order_date"),
            F.count("*").alias("copies")).join(seen, "sales_order_id", "left").withColumn(
            "seen", F.coalesce("seen", F.lit(0)))
        known = self._upto("customers", last, "customer_id bigint, territory_id int")
        return (orders.withColumn("new", F.col("copies") - F.col("seen")).where("new > 0"),
                customer.select("customer_id", "territory_id").join(known, "customer_id", "left_anti"))

    # -- one batch -----------------------------------------------------------

    def run_batch(self, batch: int, lines: DataFrame, orders: DataFrame, customers: DataFrame,
                  mark: dt.datetime | None) -> None:
        """Add new lines, and what :meth:`arrivals` found, to the fact."""
        loc, previous = self.location, batch - 1
        copies = orders.select("sales_order_id", "customer_id", "order_date", "new", "seen", F.explode(
            F.sequence(F.lit(1), F.col("new"))).alias("copy"))
        copies.drop("copy").write.mode("overwrite").parquet(f"{loc}/headers/batch={batch}")
        customers.write.mode("overwrite").parquet(f"{loc}/customers/batch={batch}")
        headers = self.spark.read.parquet(f"{loc}/headers").where(F.col("batch") <= batch)
        owners = self.spark.read.parquet(f"{loc}/customers").where(F.col("batch") <= batch).drop("batch")

        waiting = self._upto("pending", previous, "sales_order_detail_id bigint, sales_order_id bigint, "
                             "product_id bigint, unit_price decimal(19,4), order_qty int")
        candidates = lines.select(*_LINE).unionByName(waiting.where(F.col("batch") == previous).select(*_LINE))
        complete = headers.join(owners, "customer_id", "left_semi").select("sales_order_id")
        candidates.join(complete, "sales_order_id", "left_anti").write.mode("overwrite").parquet(
            f"{loc}/pending/batch={batch}")
        added = build_fact_sales(candidates, headers, owners)

        # Rows that orders already have are repeated for later copies of their headers.
        late = headers.where((F.col("batch") == batch) & (F.col("seen") > 0)).select(
            "sales_order_id", "new", "seen").distinct()
        if not late.isEmpty():
            added = added.unionByName(self._fact_as_of(previous).join(late, "sales_order_id").select(
                *FACT_KEY, F.expr("total_order_quantity * new div seen").alias("total_order_quantity"),
                (F.col("total_sales") * F.col("new") / F.col("seen")).cast("decimal(19,4)").alias("total_sales")))
        added.withColumn(FACT_PARTITION, F.year("order_date")).write.mode("overwrite").parquet(
            f"{loc}/added/batch={batch}")
        self.spark.createDataFrame([(mark,)], "high_water_mark timestamp_ntz").write.mode(
            "overwrite").parquet(f"{loc}/commits/batch={batch}")


def _summed(rows: DataFrame, *more: str) -> DataFrame:
    """Fact rows with equal keys added up."""
    return rows.groupBy(*FACT_KEY, *more).agg(
        F.sum("total_order_quantity").cast("bigint").alias("total_order_quantity"),
        F.sum("total_sales").cast("decimal(19,4)").alias("total_sales")).select(*_FACT_COLUMNS, *more)


def _window(df: DataFrame, col: str, lo, hi) -> DataFrame:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) > F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return df.where(cond)


def incremental_fact_load(detail: DataFrame, header: DataFrame, customer: DataFrame,
                          location: str, cut_points: Sequence[dt.datetime],
                          stop_after: int | None = None) -> DataFrame:
    """Consume the lines batch by batch (cut on ``modified_date``) into the fact at ``location``.

    Each run goes on from the latest modification time loaded.  Its first batch also takes
    every header and customer that no earlier run had.  ``stop_after`` ends the run after
    that batch, as an interrupted run would.  Returns the stored fact after the run.
    """
    load = IncrementalFactLoad(detail.sparkSession, location)
    last, mark = load.last_commit()
    batch = last + 1
    newest = detail.agg(F.max("modified_date")).first()[0]
    orders, customers = load.arrivals(header, customer)
    arrived = not (orders.isEmpty() and customers.isEmpty())
    for cut in [*sorted(cut_points), newest]:
        upto = cut if newest is None or cut < newest else newest
        new_lines = upto is not None and (mark is None or upto > mark)
        if not new_lines and not (arrived and cut is newest):
            continue
        upto = upto if new_lines else mark
        load.run_batch(batch, _window(detail, "modified_date", mark, upto) if new_lines else detail.limit(0),
                       orders, customers, upto)
        mark = upto
        if stop_after is not None and batch >= stop_after:
            break
        if arrived:  # all are stored now
            orders, customers, arrived = orders.limit(0), customers.limit(0), False
        batch += 1
    load.merge()
    return load.fact()


def yearly_cut_points(lines: DataFrame) -> list[dt.datetime]:
    """Cut points at each new year between the first and last line modification."""
    bounds = lines.agg(F.min("modified_date").alias("lo"),
                       F.max("modified_date").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    return [dt.datetime(y, 1, 1) for y in range(bounds["lo"].year + 1, bounds["hi"].year + 1)]


def reload_fact_year(detail: DataFrame, header: DataFrame, customer: DataFrame,
                     fact_path: str, year: int) -> DataFrame:
    """Recompute the fact rows of order year ``year`` and replace exactly that
    stored year; other years and undated rows are left as stored.

    The year's folder is overwritten as a whole, so a year whose rows have all
    gone ends up empty rather than keeping stale rows.  Returns the whole table.
    """
    spark = detail.sparkSession
    rows = build_fact_sales(detail, header, customer).where(F.year("order_date") == year)
    rows.select(*_FACT_COLUMNS).hint("rebalance").write.mode("overwrite").parquet(
        f"{fact_path.rstrip('/')}/{FACT_PARTITION}={year}")
    return read_fact(spark, fact_path)
