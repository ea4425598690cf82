"""Reusable column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. White space is the set of :data:`drover.config.WHITESPACE`:
stripping is ``trim`` over that set, and patterns use it as an explicit character
class. Both cost several times as much as a look at the text, and nearly all
published text is clean already, so it is looked at first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drover import config

_RELEASE_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
# A plain signed decimal: digits with an optional fraction, no separators or exponent.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_ISO_DATE_WITH_OPTIONAL_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# One white-space character, as a pattern class: Java's Unicode white space plus the
# four separators U+001C..U+001F, which together are exactly config.WHITESPACE.
WS = r"(?U)[\s\x{1c}-\x{1f}]"


# Visible ASCII words with one space between them.
_COLLAPSED = r"^[!-~]++(?: [!-~]++)*+\z"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    c = _col(c)
    # Text is compared byte by byte, so these bounds tell whether it starts and ends with a visible ASCII character.
    visible = lambda text: (text >= "!") & (text < "\x7f")
    return F.when(visible(c) & visible(F.substring(c, -1, 1)), c).otherwise(F.trim(c, F.lit(config.WHITESPACE)))


def collapse_ws(c) -> Column:
    """Collapse every run of white space to one space and strip the ends."""
    c = _col(c)
    return F.when(c.rlike(_COLLAPSED), c).otherwise(F.trim(F.regexp_replace(c, WS + "+", " "), F.lit(" ")))


def split_parts(c) -> Column:
    """The parts of a text with semicolons between them, stripped and without the empty ones."""
    c = _col(c)
    # Between visible words with single spaces, a part has one space at most on either side.
    plain = F.replace(F.replace(c, F.lit(" ;"), F.lit(";")), F.lit("; "), F.lit(";"))
    joined = F.when(c.rlike(_COLLAPSED), plain).otherwise(F.regexp_replace(strip_ws(c), f"{WS}*;{WS}*", ";"))
    return F.array_remove(F.split(joined, ";"), "")


def valid_release_month(c) -> Column:
    """True when the text is a release folder name ``YYYY-MM`` with month 01-12."""
    return F.coalesce(_col(c).rlike(_RELEASE_MONTH), F.lit(False))


def plain_decimal(c) -> Column:
    """The number in a plain signed decimal text, else null (``NaN``, ``1,234``, ``12d`` are null)."""
    c = _col(c)
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast("double"))


def lenient_decimal(c) -> Column:
    """A signed decimal with surrounding white space ignored, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast("double"))


def iso_date(c) -> Column:
    """An ISO date, optionally followed by a time of day, as a date; anything else is null."""
    s = strip_ws(c)
    return F.when(s.rlike(_ISO_DATE_WITH_OPTIONAL_TIME), F.substring(s, 1, 10).try_cast("date"))


def title_month_match(c) -> Column:
    """The first ``<Month> <YYYY>`` in a report title, else null.

    The month name must be a full English name with its capital letter,
    followed by white space and four digits.
    """
    # Most places of a title are ruled out by their first letter, before any name is tried.
    initials = "".join(sorted({name[0] for name in config.MONTH_NAMES}))
    pattern = f"(?=[{initials}])(" + "|".join(config.MONTH_NAMES) + ")" + WS + "+[0-9]{4}"
    return F.regexp_substr(_col(c), F.lit(pattern))


def month_of_match(found) -> Column:
    """First day of the month named by a :func:`title_month_match` result."""
    found = _col(found)
    year = F.substring(found, -4, 4).cast("int")
    # Three letters tell the months apart.
    place = F.instr(F.lit("".join(name[:3] for name in config.MONTH_NAMES)), F.substring(found, 1, 3))
    return F.make_date(year, ((place + 2) / 3).cast("int"), F.lit(1))


def month_from_title(c) -> Column:
    """First day of the first ``<Month> <YYYY>`` named in a report title, else null."""
    return month_of_match(title_month_match(c))


def quarter_label(d) -> Column:
    """``YYYYQn`` label of the quarter holding the date."""
    d = _col(d)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def quarter_start(d) -> Column:
    return F.trunc(_col(d), "quarter")


def quarter_end(d) -> Column:
    return F.last_day(F.add_months(F.trunc(_col(d), "quarter"), 2))


def quarter_label_start(label) -> Column:
    """First day of the quarter named ``YYYYQn``."""
    label = _col(label)
    year = F.substring(label, 1, 4).cast("int")
    q = F.substring(label, 6, 1).cast("int")
    return F.make_date(year, q * 3 - 2, F.lit(1))


def pct_change(current, previous) -> Column:
    """``(current / previous - 1) * 100``; null when a side is missing or previous is zero."""
    cur, prev = _col(current), _col(previous)
    return F.when(cur.isNotNull() & prev.isNotNull() & (prev != 0), (cur / prev - 1) * 100)


def growth_class(pct) -> Column:
    """Growth class of a percent change; the first matching rule wins."""
    p = _col(pct)
    return (
        F.when(p.isNull() | F.isnan(p), "not_available")
        .when(p >= config.STRONG_GROWTH_PCT, "strong_growth")
        .when(p >= config.GROWTH_PCT, "growth")
        .when(p <= -config.STRONG_GROWTH_PCT, "strong_decline")
        .when(p <= -config.GROWTH_PCT, "decline")
        .otherwise("stable")
    )


def points_class(points) -> Column:
    """Class of a change in percentage points."""
    p = _col(points)
    return (
        F.when(p.isNull() | F.isnan(p), "not_available")
        .when(p >= config.POINTS_STEP, "rising")
        .when(p <= -config.POINTS_STEP, "falling")
        .otherwise("stable")
    )


def round2_even(c) -> Column:
    """Round to two decimals, half to even, on the scaled binary value."""
    return F.rint(_col(c) * 100) / 100


def safe_ratio_pct(num, den) -> Column:
    """``num / den * 100``, null when the denominator is zero or missing."""
    n, d = _col(num), _col(den)
    return F.when(d.isNotNull() & (d != 0), n / d * 100)


def rounded_sum(c, digits: int = 2) -> Column:
    """Sum rounded half away from zero, exact for inputs of up to six decimals.

    Published figures carry a few decimals, so a double sum can land just
    below a half and round the wrong way; summing as a decimal keeps the half
    exact. The result is a double.
    """
    return F.round(F.sum(_col(c).cast("decimal(38,6)")), digits).cast("double")
