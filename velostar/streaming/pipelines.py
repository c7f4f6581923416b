"""Structured Streaming versions of the fact and product loads.

Order lines (or product updates) are read as a file stream; headers,
customers and the dimensions are static lookups.  No watermark is set: a line
arriving months after its order still counts, because the folded results are
sums (or latest-change maxima) that do not depend on arrival order.  Every
query runs with a checkpoint, so a restart resumes after the last completed
micro-batch, and every sink write is keyed by the micro-batch id (see
:mod:`velostar.streaming.tables`), so a replayed micro-batch replaces its own
output.

A line may arrive before its order header or that order's customer.  It waits in a
pending table below the result's folder and joins a later micro-batch.  The returned
tables also count lines whose order has appeared since, so a run without new lines is
complete too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velostar.operators.spreading import spread
from velostar.plans.product_updates import latest_changes, validate_updates
from velostar.plans.reports import territory_category_sales
from velostar.plans.warehouse import Warehouse, build_fact_sales
from velostar.schemas import FACT_KEY, FACT_SALES, PRODUCT_UPDATES, SALES_ORDER_DETAIL
from velostar.streaming.tables import AdditiveLog, VersionedTable


def stream_path(path: str) -> str:
    """A file-source path for ``path``, which may name a single file.

    The last character is wrapped in a one-character class, so the path is a
    glob matching exactly the file (or folder) itself; the file source accepts
    globs, not single files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
    """The files below ``path`` as a stream; a micro-batch takes many, up to a total size."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
            .option("recursiveFileLookup", "true").parquet(stream_path(path)))


def _run(stream: DataFrame, each, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class _PendingLines:
    """Order lines that wait for their order."""

    def __init__(self, orders: DataFrame, root: str):
        spark = orders.sparkSession
        self.orders = orders.select("sales_order_id")
        self.waiting = VersionedTable(spark, f"{root}/pending", lambda: spark.createDataFrame(
            [], "sales_order_detail_id bigint, sales_order_id bigint, product_id bigint, "
                "unit_price decimal(19,4), order_qty int"))

    def with_batch(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Lines that waited and those of the batch; the ones without an order wait on."""
        lines = self.waiting.latest_before(batch_id)
        lines = lines.unionByName(batch.select(lines.columns))
        # Spark would deal the lines after this join only, so the orders say how many tasks it gets.
        orders = spread(self.orders, "sales_order_id", rows=lines.count())
        self.waiting.write(lines.join(orders, "sales_order_id", "left_anti"), batch_id)
        return lines

    def current(self) -> DataFrame:
        return self.waiting.current()


def _with_customer(header: DataFrame, customer: DataFrame) -> DataFrame:
    return header.join(customer, "customer_id", "left_semi")


def stream_fact_sales(lines_path: str, header: DataFrame, customer: DataFrame, root: str,
                      checkpoint: str) -> DataFrame:
    """Fold streamed order lines into the sales fact; returns the fact table.

    Each micro-batch's lines are joined to headers and customers and summed on
    the fact key into an additive log, so the fact equals the batch build over
    all lines consumed, repeats and late lines included.  The log is compacted after
    each run, so reading the fact doesn't take longer with every batch.
    """
    spark = header.sparkSession
    log = AdditiveLog(spark, root, FACT_KEY,
                      {"total_order_quantity": "bigint", "total_sales": "decimal(19,4)"},
                      FACT_SALES)
    pending = _PendingLines(_with_customer(header, customer), root)

    def each(batch: DataFrame, batch_id: int) -> None:
        lines = pending.with_batch(batch, batch_id)
        log.append(build_fact_sales(lines, header, customer), batch_id)

    _run(read_stream(spark, lines_path, SALES_ORDER_DETAIL), each, checkpoint)
    log.compact()
    return log.table(build_fact_sales(pending.current(), header, customer))


def stream_territory_category_units(lines_path: str, header: DataFrame, customer: DataFrame,
                                    product: DataFrame, territory: DataFrame, root: str,
                                    checkpoint: str) -> DataFrame:
    """Running units per country, territory and category from streamed order lines."""
    spark = header.sparkSession
    keys = ["country_region_code", "territory_name", "product_category_name"]
    table = VersionedTable(spark, root, lambda: spark.createDataFrame(
        [], "country_region_code string, territory_name string, product_category_name string, "
            "total_sales_quantity bigint"))

    pending = _PendingLines(_with_customer(header, customer), root)

    def add(totals: DataFrame, lines: DataFrame) -> DataFrame:
        wh = Warehouse(build_fact_sales(lines, header, customer), product, territory, None)
        return totals.unionByName(territory_category_sales(wh)).groupBy(*keys).agg(
            F.sum("total_sales_quantity").cast("bigint").alias("total_sales_quantity"))

    def each(batch: DataFrame, batch_id: int) -> None:
        lines = pending.with_batch(batch, batch_id)
        table.write(add(table.latest_before(batch_id), lines), batch_id)

    _run(read_stream(spark, lines_path, SALES_ORDER_DETAIL), each, checkpoint)
    return add(table.current(), pending.current())


def _daily_revenue(spark: SparkSession, root: str) -> AdditiveLog:
    measures = {"revenue": "decimal(38,4)", "units": "bigint"}
    schema = spark.createDataFrame([], "order_day date, revenue decimal(38,4), units bigint").schema
    return AdditiveLog(spark, f"{root}/days", ["order_day"], measures, schema)


def _by_day(lines: DataFrame, header: DataFrame) -> DataFrame:
    """Each line's revenue and units on its order's day; a header counts once."""
    days = header.select("sales_order_id", F.to_date("order_date").alias("order_day")).distinct()
    return spread(lines, "sales_order_id").join(days, "sales_order_id").select(
        "order_day", (F.col("unit_price") * F.col("order_qty")).cast("decimal(38,4)").alias("revenue"),
        F.col("order_qty").cast("bigint").alias("units"))


def stream_daily_revenue(lines_path: str, header: DataFrame, root: str, checkpoint: str,
                         max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
    """Gross revenue and units per order day, updated as order lines stream in.

    Each micro-batch adds its sums per day to a log, which :func:`compact_daily_revenue`
    merges from time to time.
    """
    spark = header.sparkSession
    days, pending = _daily_revenue(spark, root), _PendingLines(header, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        days.append(_by_day(pending.with_batch(batch, batch_id), header), batch_id)

    _run(read_stream(spark, lines_path, SALES_ORDER_DETAIL, max_bytes_per_trigger), each, checkpoint)
    return days.table(_by_day(pending.current(), header))


def compact_daily_revenue(header: DataFrame, root: str) -> DataFrame:
    """Merge the streamed batches of daily revenue into one stored entry per day.

    Run it between runs of the stream.  Totals stay the same, batches that are merged are
    not counted again, and lines that wait for their header go on waiting.  Returns the
    totals per day.
    """
    days = _daily_revenue(header.sparkSession, root)
    days.compact()
    return days.table(_by_day(_PendingLines(header, root).current(), header))


def stream_product_updates(updates_path: str, products: DataFrame, root: str,
                           checkpoint: str) -> DataFrame:
    """Keep current cost and stock per product from the streamed change feed.

    The state keeps, per field, the version ``(changed_at, update_id)`` of the
    value it holds, and a micro-batch only replaces a value with a newer
    version, so late and re-delivered updates change nothing.  Invalid
    updates go to ``root/quarantine``.
    """
    spark = products.sparkSession

    def initial() -> DataFrame:
        return products.select(
            "product_id", F.col("standard_cost").alias("base_cost"),
            F.col("inventory_quantity").alias("base_inventory"),
            F.lit(None).cast("struct<changed_at:timestamp_ntz,update_id:bigint,"
                             "v:decimal(19,4)>").alias("cost"),
            F.lit(None).cast("struct<changed_at:timestamp_ntz,update_id:bigint,v:int>").alias(
                "inventory"),
            F.lit(None).cast("timestamp_ntz").alias("last_changed_at"))

    state = VersionedTable(spark, f"{root}/state", initial)

    def each(batch: DataFrame, batch_id: int) -> None:
        checked = validate_updates(products, batch)
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{root}/quarantine/batch={batch_id}")
        changes = latest_changes(checked.where(F.col("reason").isNull()))
        prev = state.latest_before(batch_id)
        merged = prev.join(changes, "product_id", "left").select(
            "product_id", "base_cost", "base_inventory",
            F.greatest("cost", "_cost").alias("cost"),
            F.greatest("inventory", "_inv").alias("inventory"),
            F.greatest(prev["last_changed_at"], changes["last_changed_at"]).alias(
                "last_changed_at"))
        state.write(merged, batch_id)

    _run(read_stream(spark, updates_path, PRODUCT_UPDATES), each, checkpoint)
    current = state.current()
    return current.select(
        "product_id",
        F.coalesce(F.col("cost.v"), F.col("base_cost")).cast("decimal(19,4)").alias(
            "standard_cost"),
        F.coalesce(F.col("inventory.v"), F.col("base_inventory")).cast("int").alias(
            "inventory_quantity"),
        "last_changed_at")
