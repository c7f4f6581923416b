"""Business rules as Column expressions.

Money stays in decimal end to end, so a growth of exactly 10 % compares equal
to the band edge and is not nudged across it by binary floating point.  Rules
that compare a value with a mean take the mean as a ``(total, count)`` pair and
cross-multiply, which keeps the comparison exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def _dec(x: float | str | Decimal) -> Column:
    return F.lit(Decimal(str(x)))


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero (decimal inputs round exactly)."""
    return F.round(_c(c), scale)


def percent_text(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` with two decimals and a percent sign, e.g. ``66.67%``.

    Computed in decimal and rounded half away from zero; null when ``whole`` is
    zero or null, so an empty parent never fails the report.
    """
    return F.concat(ratio_text(_c(part), _c(whole), 100), F.lit("%"))


def ratio_half_up(part: Column, whole: Column, factor: int = 1) -> Column:
    """``factor * part / whole`` of whole numbers with two decimals, rounded once, half away
    from zero; null when ``whole`` is zero or null."""
    part, whole = part.cast("decimal(25,0)"), whole.cast("decimal(25,0)")
    double = F.abs(whole) * 2
    # Hundredths by whole-number division, as a quotient would already be rounded.
    top = F.abs(part) * (200 * factor) + F.abs(whole)
    hundredths = (top - top % F.when(double != 0, double)) / F.when(double != 0, double)
    sign = F.when((part < 0) != (whole < 0), -1).otherwise(1)
    return (hundredths.cast("decimal(30,0)") * sign / 100).cast("decimal(38,2)")


def ratio_text(part: Column, whole: Column, factor: int = 1) -> Column:
    """:func:`ratio_half_up` as text."""
    return ratio_half_up(part, whole, factor).cast("string")


def line_margin(price: Column | str, cost: Column | str, quantity: Column | str) -> Column:
    """Gross margin ``(price - cost) * quantity``; null when any operand is null."""
    return (_c(price) - _c(cost)) * _c(quantity)


def margin_growth_rate(current: Column | str, prior: Column | str) -> Column:
    """Growth ratio of a margin between two periods, as a double.

    Null when the prior margin is 0 (or null).  When the prior period lost money
    and the current one makes money, the change is divided by the magnitude of
    the loss; otherwise by the prior margin itself, so a loss deepening from
    -100 to -200 reads as +1.0.
    """
    cur, pri = _c(current), _c(prior)
    change = (cur - pri).cast("double")
    return (F.when(pri == 0, F.lit(None).cast("double"))
            .when((pri < 0) & (cur > 0), change / F.abs(pri).cast("double"))
            .otherwise(change / pri.cast("double")))


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous * 100`` in decimal; null unless previous > 0."""
    cur, prev = _c(current), _c(previous)
    num = ((cur - prev) * 100).cast("decimal(24,4)")
    return F.when(prev > 0, num / prev.cast("decimal(20,4)"))


def quarter_label(year: Column | str, quarter: Column | str) -> Column:
    """Quarter label such as ``Q3-2024``."""
    return F.concat(F.lit("Q"), _c(quarter).cast("string"), F.lit("-"),
                    F.lpad(_c(year).cast("string"), 4, "0"))


def quadrant_label(x_sign: Column, y_sign: Column,
                   labels: tuple[str, str, str, str] = (
                       "Efficiency Star", "Mass Market", "Niche", "Overstock")) -> Column:
    """Label a point by the signs of ``x - mean(x)`` and ``y - mean(y)``.

    ``labels`` are for (x above, y below), (above, above), (below, below) and
    (below, above).  A value on its mean (sign 0) or a null gives null.
    """
    hi_lo, hi_hi, lo_lo, lo_hi = labels
    return (F.when((x_sign > 0) & (y_sign < 0), F.lit(hi_lo))
            .when((x_sign > 0) & (y_sign > 0), F.lit(hi_hi))
            .when((x_sign < 0) & (y_sign < 0), F.lit(lo_lo))
            .when((x_sign < 0) & (y_sign > 0), F.lit(lo_hi)))


def sign_against_mean(value: Column | str, total: Column | str, count: Column | str) -> Column:
    """Sign of ``value - total / count``, exact by cross-multiplication."""
    v, t, n = _c(value), _c(total), _c(count)
    return F.signum((v * n - t).cast("double"))


@dataclass(frozen=True)
class Thresholds:
    """Bands and factors of the portfolio rules; the defaults are the published ones."""

    growth_band: Decimal = Decimal("10")          # +/- percent for growing / declining
    strong_up: Decimal = Decimal("1.2")           # latest above 1.2 x previous
    up: Decimal = Decimal("1.05")
    strong_down: Decimal = Decimal("0.8")
    down: Decimal = Decimal("0.95")
    decline_share: Decimal = Decimal("0.5")      # of the benchmark and of own mean
    low_base_share: Decimal = Decimal("0.3")     # of the benchmark
    min_quarters: int = 4                        # fewer selling quarters: new product


def _below_share(value: Column, share: Decimal, total: Column, count: Column) -> Column:
    """``value < share * total / count`` without dividing."""
    return value * count < _dec(share) * total


def _above_share(value: Column, share: Decimal, total: Column, count: Column) -> Column:
    return value * count > _dec(share) * total


def trend_label(growth: Column | str, has_recent: Column | str | int = 1,
                t: Thresholds = Thresholds()) -> Column:
    """Growing, Declining or Stable from recent growth, null read as 0."""
    g0 = F.coalesce(_c(growth), F.lit(0))
    band = _dec(t.growth_band)
    return (F.when(_c(has_recent) == 0, F.lit("No Recent Sales"))
            .when(g0 > band, F.lit("Growing"))
            .when(g0 < -band, F.lit("Declining"))
            .otherwise(F.lit("Stable")))


def momentum_label(latest: Column | str, previous: Column | str,
                   t: Thresholds = Thresholds()) -> Column:
    """Five bands of the latest quarter's revenue against the previous (null read as 0)."""
    lat, p0 = _c(latest), F.coalesce(_c(previous), F.lit(0))
    return (F.when(lat > p0 * _dec(t.strong_up), F.lit("Strong Upward"))
            .when(lat > p0 * _dec(t.up), F.lit("Upward"))
            .when(lat < p0 * _dec(t.strong_down), F.lit("Strong Downward"))
            .when(lat < p0 * _dec(t.down), F.lit("Downward"))
            .otherwise(F.lit("Flat")))


def recommendation(growth: Column | str, latest: Column | str,
                   own_total: Column | str, quarters: Column | str,
                   bench_total: Column | str, bench_count: Column | str,
                   has_recent: Column | str | int = 1,
                   t: Thresholds = Thresholds(),
                   sold_quarters: Column | str | None = None) -> Column:
    """First-match action rule for a costly, low-revenue product.

    ``growth`` is the mean recent quarter-over-quarter growth (a null growth
    fails every comparison), ``latest`` the latest quarter's revenue, the
    product's mean quarterly revenue is ``own_total / quarters`` and the
    benchmark is ``bench_total / bench_count`` over all product-quarters.
    ``sold_quarters`` counts all quarters with sales, also those without a revenue
    figure (default: ``quarters``); with too few of them the product is new.
    """
    g, lat = _c(growth), _c(latest)
    own, n = _c(own_total), _c(quarters)
    bt, bc = _c(bench_total), _c(bench_count)
    band = _dec(t.growth_band)
    declining, growing = g < -band, g > band
    return (F.when(_c(has_recent) == 0, F.lit("Consider Discontinuation - No Recent Sales"))
            .when(declining & _below_share(lat, t.decline_share, bt, bc)
                  & _below_share(lat, t.decline_share, own, n),
                  F.lit("Strongly Recommend Discontinuation"))
            .when(declining & _above_share(lat, t.decline_share, bt, bc),
                  F.lit("Monitor Closely - Declining but Still Selling"))
            .when(growing & _below_share(lat, t.low_base_share, bt, bc),
                  F.lit("Consider Marketing Boost - Growing from Low Base"))
            .when(growing & (lat * n > own),
                  F.lit("Retain - Showing Strong Recent Growth"))
            .when(g.between(-band, band) & _below_share(lat, t.low_base_share, bt, bc),
                  F.lit("Consider Cost Reduction or Redesign"))
            .when((n if sold_quarters is None else _c(sold_quarters)) < t.min_quarters, F.lit("New Product - Needs More Data"))
            .otherwise(F.lit("Further Analysis Required")))


def priority_level(growth: Column | str, latest: Column | str,
                   bench_total: Column | str, bench_count: Column | str,
                   has_recent: Column | str | int = 1,
                   t: Thresholds = Thresholds()) -> Column:
    """High, Medium or Low urgency of acting on a product."""
    g, lat = _c(growth), _c(latest)
    band = _dec(t.growth_band)
    return (F.when(_c(has_recent) == 0, F.lit("High"))
            .when((g < -band) & _below_share(lat, t.low_base_share, _c(bench_total),
                                             _c(bench_count)), F.lit("High"))
            .when(g < -band, F.lit("Medium"))
            .when(g > band, F.lit("Low"))
            .otherwise(F.lit("Medium")))


def severity_rank(growth: Column | str, has_recent: Column | str | int = 1,
                  t: Thresholds = Thresholds()) -> Column:
    """Sort key putting the worst trend first: 1 no recent sales, 2 declining,
    3 stable, 4 growing (null growth read as 0)."""
    g0 = F.coalesce(_c(growth), F.lit(0))
    band = _dec(t.growth_band)
    return (F.when(_c(has_recent) == 0, F.lit(1))
            .when(g0 < -band, F.lit(2))
            .when(g0.between(-band, band), F.lit(3))
            .otherwise(F.lit(4)))
