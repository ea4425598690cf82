"""Column expressions used across the jobs (all built-in Spark functions)."""

from drover.functions.columns import (
    collapse_ws,
    growth_class,
    iso_date,
    lenient_decimal,
    month_from_title,
    pct_change,
    plain_decimal,
    points_class,
    quarter_end,
    quarter_label,
    quarter_label_start,
    quarter_start,
    round2_even,
    safe_ratio_pct,
    strip_ws,
    valid_release_month,
)

__all__ = [
    "collapse_ws",
    "growth_class",
    "iso_date",
    "lenient_decimal",
    "month_from_title",
    "pct_change",
    "plain_decimal",
    "points_class",
    "quarter_end",
    "quarter_label",
    "quarter_label_start",
    "quarter_start",
    "round2_even",
    "safe_ratio_pct",
    "strip_ws",
    "valid_release_month",
]
