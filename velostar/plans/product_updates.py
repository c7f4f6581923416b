"""The product change feed: current cost and stock, and cost as of an order time.

Updates arrive out of order (some months late) and some are re-delivered.  The
current value of a field is therefore never "the last row received" but the
value of the latest *change*: greatest ``changed_at``, then greatest
``update_id``.  The jobs below express that as a max over a struct, which Spark
aggregates map-side, so a product with a large share of the feed is reduced
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPDATE_COLUMNS = ["update_id", "product_id", "changed_at", "received_at", "standard_cost",
                  "inventory_quantity", "source_system"]


def validate_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct updates with a ``reason`` that is null for valid ones.

    An update is invalid when its product is unknown or it reports negative stock.
    """
    known = products.select(F.col("product_id").alias("_pid")).distinct().withColumn(
        "_known", F.lit(True))
    u = updates.dropDuplicates().join(known, F.col("product_id") == F.col("_pid"), "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown product"))
              .when(F.col("inventory_quantity") < 0, F.lit("negative inventory_quantity")))
    return u.select(*UPDATE_COLUMNS, reason.alias("reason"))


def _latest(value: str) -> Column:
    return F.max(F.when(F.col(value).isNotNull(),
                        F.struct("changed_at", "update_id", F.col(value).alias("v"))))


def latest_changes(valid: DataFrame) -> DataFrame:
    """Per product: the latest non-null cost and stock, and the latest change time."""
    return valid.groupBy("product_id").agg(
        _latest("standard_cost").alias("_cost"), _latest("inventory_quantity").alias("_inv"),
        F.max("changed_at").alias("last_changed_at"))


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply per-product latest changes to a ``(product_id, standard_cost,
    inventory_quantity)`` state; fields without a change keep their value."""
    rows = state.join(changes, "product_id", "left")
    return rows.select(
        "product_id",
        F.coalesce(F.col("_cost.v"), F.col("standard_cost")).cast("decimal(19,4)").alias(
            "standard_cost"),
        F.coalesce(F.col("_inv.v"), F.col("inventory_quantity")).cast("int").alias(
            "inventory_quantity"),
        "last_changed_at")


def apply_product_updates(products: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert the change feed into current cost and stock per product.

    Returns ``(current, quarantine)``: one row per product of ``products`` with
    ``standard_cost``, ``inventory_quantity`` and ``last_changed_at``, and the
    invalid updates with their reason.  Arrival order plays no part.
    """
    checked = validate_updates(products, updates)
    valid = checked.where(F.col("reason").isNull())
    state = products.select("product_id", "standard_cost", "inventory_quantity")
    current = merge_changes(state, latest_changes(valid))
    return current, checked.where(F.col("reason").isNotNull())


def value_periods(base: DataFrame, updates: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The periods in which none of ``fields`` changes, one row per product and period.

    ``base`` has each product's values before its first update.  At any instant, a field has
    the value that the latest update up to then reports for it; null means not reported.
    Returns product_id, valid_from (null for the first period), valid_to (null for the last)
    and the fields.

    A product may have a large share of all updates, so no window spans its whole history:
    changes are ordered within each product and day, and a second window over one row per
    product and day carries values and period ends from day to day.
    """
    day = F.to_date("changed_at").alias("day")
    reported = [F.max(F.when(F.col(f).isNotNull(), F.struct("update_id", f))).getField(f).alias(f)
                for f in fields]
    instants = updates.groupBy("product_id", "changed_at").agg(*reported)

    # The values that each day starts with; the base is a day before all others.
    ends = [F.max(F.when(F.col(f).isNotNull(), F.struct("changed_at", f))).getField(f).alias(f) for f in fields]
    days = instants.groupBy("product_id", day).agg(*ends).unionByName(
        base.select("product_id", F.lit(None).cast("date").alias("day"), *fields))
    by_day = Window.partitionBy("product_id").orderBy(F.col("day").asc_nulls_first())
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select("product_id", "day", *(
        F.last(f, ignorenulls=True).over(earlier).alias(f"start_{f}") for f in fields)).where("day is not null")

    in_day = Window.partitionBy("product_id", "day").orderBy("changed_at")
    known = instants.withColumn("day", day).join(starts, ["product_id", "day"])

    def value(field: str, last_row: int) -> Column:
        seen = F.last(field, ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, last_row))
        return F.coalesce(seen, F.col(f"start_{field}"))

    changes = known.select("product_id", "day", "changed_at", *(value(f, 0).alias(f) for f in fields),
                           *(value(f, -1).alias(f"old_{f}") for f in fields))
    same = F.lit(True)
    for f in fields:
        same &= F.col(f).eqNullSafe(F.col(f"old_{f}"))
    changes = changes.where(~same)
    periods = changes.select("product_id", "day", F.col("changed_at").alias("valid_from"), *fields).unionByName(
        base.select("product_id", F.lit(None).cast("date").alias("day"),
                    F.lit(None).cast("timestamp_ntz").alias("valid_from"), *fields))

    next_day = periods.groupBy("product_id", "day").agg(F.min("valid_from").alias("first")).select(
        F.col("product_id").alias("of_product"), F.col("day").alias("of_day"),
        F.lead("first").over(by_day).alias("next_day_first"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id", "day").orderBy("valid_from"))
    return periods.withColumn("next_in_day", following).join(
        next_day, F.col("product_id").eqNullSafe(F.col("of_product")) & F.col("day").eqNullSafe(F.col("of_day"))
    ).select("product_id", "valid_from", F.coalesce("next_in_day", "next_day_first").alias("valid_to"), *fields)


def build_product_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Every product's cost and stock as dated versions, without gaps or overlaps.

    A version starts when a valid update changes a value, whenever that update arrived.  The
    first starts with null and has the product master's values; the last is current and
    holds the values of :func:`apply_product_updates`.
    """
    valid = validate_updates(products, updates).where(F.col("reason").isNull())
    fields = ["standard_cost", "inventory_quantity"]
    periods = value_periods(products.select("product_id", *fields), valid, fields)
    return periods.select("product_id", "valid_from", "valid_to",
                          F.col("valid_to").isNull().alias("is_current"), *fields)


def cost_as_of(lines: DataFrame, updates: DataFrame, products: DataFrame, time_col: str,
               bucket_seconds: int = 86400) -> DataFrame:
    """Attach ``cost_at_order``: the standard cost in effect at ``time_col`` of each line.

    The cost in effect is that of the product's latest update with a non-null
    cost changed at or before the time (greatest ``changed_at``, then
    ``update_id``), else the product master's cost, else null.

    An as-of join without a hot spot.  Every line of one product and time has
    the same cost, so the cost is resolved once per distinct (product, time)
    key, a map-side-combined aggregation in which a hot product costs one
    partial row per map task, and the lines are attached by an equi-join on
    that key, which adaptive execution can split when one key is skewed.

    Keys are resolved in time buckets of ``bucket_seconds``.  Keys and updates
    of one product and bucket meet in a window ordered by time (updates first
    on ties), which resolves every key with an earlier update in its own
    bucket.  The remaining keys take the latest update of an earlier bucket,
    found by a second window over one row per product and bucket, whose size
    is bounded by the calendar, not by the number of lines.  The product
    master's cost enters that second window as the product's earliest change.
    """
    secs = F.unix_timestamp(F.col("_ts").cast("timestamp"))
    bucket = F.floor(secs / bucket_seconds)
    ups = updates.where(F.col("standard_cost").isNotNull()).select(
        "product_id", "changed_at", "update_id", "standard_cost").dropDuplicates()
    keys = lines.select("product_id", F.col(time_col).alias("_ts")).distinct().withColumn(
        "_b", bucket)

    # Step 1: within each (product, bucket), the last update at or before the key.
    events = (keys.select("product_id", "_ts", "_b", F.lit(1).alias("_kind"),
                          F.lit(None).cast("bigint").alias("_uid"),
                          F.lit(None).cast("decimal(19,4)").alias("_cost"))
              .unionByName(ups.withColumn("_ts", F.col("changed_at"))
                           .withColumn("_b", bucket).select(
                               "product_id", "_ts", "_b", F.lit(0).alias("_kind"),
                               F.col("update_id").alias("_uid"),
                               F.col("standard_cost").cast("decimal(19,4)").alias("_cost"))))
    w = (Window.partitionBy("product_id", "_b").orderBy("_ts", "_kind", "_uid")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = events.withColumn("_in", F.last("_cost", ignorenulls=True).over(w)).where(
        F.col("_kind") == 1).select("product_id", "_ts", "_b", "_in")

    # Step 2: per (product, bucket), the latest change of any earlier bucket; the
    # product master's cost is the earliest change of all (null bucket sorts first).
    last_in_bucket = ups.withColumn("_ts", F.col("changed_at")).groupBy(
        "product_id", bucket.alias("_b")).agg(
        F.max(F.struct("changed_at", "update_id", "standard_cost")).alias("_s")).select(
        "product_id", "_b", F.col("_s.standard_cost").alias("_cost"), F.lit(1).alias("_kind"))
    master = products.where(F.col("standard_cost").isNotNull()).select(
        "product_id", F.lit(None).cast("bigint").alias("_b"),
        F.col("standard_cost").cast("decimal(19,4)").alias("_cost"), F.lit(1).alias("_kind"))
    key_buckets = keys.select("product_id", "_b").distinct().select(
        "product_id", "_b", F.lit(None).cast("decimal(19,4)").alias("_cost"),
        F.lit(0).alias("_kind"))
    w2 = (Window.partitionBy("product_id").orderBy(F.col("_b").asc_nulls_first(), "_kind")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (key_buckets.unionByName(last_in_bucket).unionByName(master)
               .withColumn("_carry", F.last("_cost", ignorenulls=True).over(w2))
               .where(F.col("_kind") == 0).select("product_id", "_b", "_carry"))

    resolved = within.join(carried, ["product_id", "_b"], "left").select(
        F.col("product_id").alias("_key_product"), F.col("_ts").alias("_key_ts"),
        F.coalesce("_in", "_carry").cast("decimal(19,4)").alias("cost_at_order"))
    # Null keys are keys too: a line with a null time still takes its key's cost.
    out = lines.join(resolved, lines["product_id"].eqNullSafe(resolved["_key_product"])
                     & lines[time_col].eqNullSafe(resolved["_key_ts"]), "left")
    return out.select(*[lines[c] for c in lines.columns], "cost_at_order")
