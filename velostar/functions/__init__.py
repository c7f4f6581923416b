"""Column expressions for the business rules.

All functions take and return :class:`pyspark.sql.Column` objects, so every rule
stays inside whole-stage code generation on the JVM.
"""

from velostar.functions.rules import (
    Thresholds,
    growth_percent,
    line_margin,
    margin_growth_rate,
    momentum_label,
    percent_text,
    priority_level,
    quadrant_label,
    quarter_label,
    recommendation,
    round_half_up,
    severity_rank,
    sign_against_mean,
    trend_label,
)
from velostar.functions.text import canonical_category, canonical_account, trim_ws

__all__ = [
    "Thresholds", "growth_percent", "line_margin", "margin_growth_rate", "momentum_label",
    "percent_text", "priority_level", "quadrant_label", "quarter_label", "recommendation",
    "round_half_up", "severity_rank", "sign_against_mean", "trend_label", "canonical_category", "canonical_account",
    "trim_ws",
]
