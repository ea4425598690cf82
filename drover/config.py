"""Domain constants shared by the jobs.

Values that must match the publisher's layout and the report's conventions are
kept here, in one place, as plain text.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

# White space as published text uses it: every character Python's str.isspace()
# accepts (the 29 characters that Python's ``\s`` matches), for trimming and splitting.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

# English month names, in calendar order, as they appear in export report titles.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Destination rows that are report subtotals rather than markets.
SUBTOTAL_EXACT = ("Total Aus", "All Other Countries")
# Destinations starting with one of these words plus white space, in any case.
SUBTOTAL_PREFIXES = ("Total", "Other")

# Export report kinds found in file names, first match wins:
# (file-name token, report_scope, is_cumulative, period_type).
REPORT_SCOPES = (
    ("m57dest", "monthly_flow", 0, "monthly"),
    ("c57dest", "calendar_ytd", 1, "monthly_release"),
    ("f57dest", "fiscal_ytd", 1, "monthly_release"),
)
UNKNOWN_SCOPE = ("unknown", 0, "unknown")

# Production sheet layout: header rows and first data row, zero-based.
PRODUCTION_SHEET = "Data1"
DESCRIPTION_ROW = 0
SERIES_TYPE_ROW = 2
SERIES_ID_ROW = 9
FIRST_DATA_ROW = 10
# Export sheet layout.
EXPORT_SHEET = "Report"
TITLE_ROW = 0
HEADER_ROW = 1
FIRST_BODY_ROW = 2

# The national series is published as this state label and renamed.
NATIONAL_STATE_LABEL = "Total (State)"
NATIONAL_STATE = "Australia"
KEPT_SERIES_TYPE = "Original"

# First and last month of the published report, for the releases it reads and the dates it covers.
REPORT_PERIOD = ("2024-01", "2025-12")

# Product groups used by the report.
CORE_PRODUCTS = ("beef", "lamb")
MIX_PRODUCTS = ("beef", "lamb", "mutton")
# Display names of known product codes in the product dimension.
PRODUCT_NAMES = (("beef", "Beef"), ("lamb", "Lamb"), ("mutton", "Mutton"), ("all_meat", "All Meat"))

# Growth classes on percent change and point classes on percentage points.
STRONG_GROWTH_PCT = 10.0
GROWTH_PCT = 3.0
POINTS_STEP = 3.0

# Direction to display tone.
POSITIVE_DIRECTIONS = ("strong_growth", "growth", "rising")
NEGATIVE_DIRECTIONS = ("strong_decline", "decline", "falling")
RISK_DIRECTIONS = ("high_concentration",)

# Forecast defaults.
MODEL_NAME = "linear_trend_seasonality"
MODEL_DETAIL = "least squares on intercept, time index and season dummies; minimum-norm when rank-deficient"
SHARE_MODEL_NAME = "derived_ratio"
SCENARIOS = ("conservative", "base", "high")
TARGET_METRICS = ("exports", "production", "export_share")
PERIOD_TYPES = ("monthly", "quarterly", "annual")
MIN_TRAINING_POINTS = 6


@dataclass(frozen=True)
class ReportSettings:
    """Parameters of a reporting run, with the report's defaults."""

    core_products: tuple[str, ...] = CORE_PRODUCTS
    mix_products: tuple[str, ...] = MIX_PRODUCTS
    concentration_k: int = 4
    concentration_threshold: float = 60.0
    movers_k: int = 3
    findings_n: int = 12
    top_destinations_k: int = 10
    scenario_pct: float = 0.10
    slaughter_unit: str = "thousand_head"


DEFAULTS = ReportSettings()
