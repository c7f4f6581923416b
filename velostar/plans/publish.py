"""Publishing the four portfolio reports for dashboards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.plans import reports
from velostar.plans.warehouse import Warehouse

#: The published reports, in publishing order.
REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "regional_demand": reports.regional_demand,
    "profit_drivers": reports.profit_drivers,
    "inventory_efficiency": reports.inventory_efficiency,
    "portfolio_rationalization": reports.portfolio_rationalization,
}


def publish_report(df: DataFrame, location: str) -> DataFrame:
    """Write one report as Parquet (``location/parquet``) and as CSV with a header
    row (``location/csv``), keeping its row and column order; returns the stored
    Parquet copy.

    The report is checkpointed once (into the cluster's checkpoint folder) so it
    is computed a single time for both formats and its sorted partitions are
    written in order.
    """
    frozen = df.checkpoint(eager=True)
    frozen.write.mode("overwrite").parquet(f"{location}/parquet")
    frozen.write.mode("overwrite").option("header", "true").csv(f"{location}/csv")
    return frozen.sparkSession.read.parquet(f"{location}/parquet")


def publish_reports(wh: Warehouse, location: str) -> DataFrame:
    """Publish every report below ``location``; one row per report with the number
    of rows written.  A rerun replaces the outputs."""
    counts = []
    for name, build in REPORTS.items():
        stored = publish_report(build(wh), f"{location}/{name}")
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
