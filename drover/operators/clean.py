"""Cleaning of raw export and production observations into typed fact rows.

Raw observations are one row per cell of a published report, with text exactly
as delivered. Cleaning validates release folders, parses dates and numbers,
drops subtotal rows, attaches catalog metadata and adds calendar columns. The
latest-release rule is applied afterwards by :mod:`drover.operators.revisions`.
Everything is narrow except the catalog joins, which broadcast the size-checked
lookups, and the revision window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drover import config
from drover.functions import columns as C
from drover.operators.revisions import EXPORT_KEY, PRODUCTION_KEY, latest_by

EXPORT_COLUMNS = (
    "release_month", "report_month", "year", "quarter", "destination", "metric_name",
    "product", "metric_group", "unit", "period_type", "report_scope", "is_cumulative",
    "tonnes", "source_file",
)

PRODUCTION_COLUMNS = (
    "release_month", "date", "quarter", "quarter_start_date", "quarter_end_date", "year",
    "product", "metric_group", "unit", "period_type", "measure", "animal", "state",
    "series_type", "series_id", "value", "source_file",
)

CELL_POSITION = ("col_idx", "row_idx")
EXPORT_ROW_COLUMNS = (*EXPORT_COLUMNS, *CELL_POSITION)

CLEAN_EXPORT_SCHEMA = T.StructType([
    T.StructField("release_month", T.StringType()),
    T.StructField("report_month", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("metric_group", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("period_type", T.StringType()),
    T.StructField("report_scope", T.StringType()),
    T.StructField("is_cumulative", T.IntegerType()),
    T.StructField("tonnes", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
])


# ---------------------------------------------------------------- exports


def is_subtotal(destination) -> Column:
    """True for report subtotal rows: empty, an exact subtotal label, or a ``Total``/``Other`` prefix."""
    d = F.col(destination) if isinstance(destination, str) else destination
    exact, prefix = "|".join(("", *config.SUBTOTAL_EXACT)), "|".join(config.SUBTOTAL_PREFIXES)
    # Most names are ruled out by their first letter.
    initials = {"", *(name[0] for name in config.SUBTOTAL_EXACT), *(case(name[0]) for name in config.SUBTOTAL_PREFIXES for case in (str.lower, str.upper))}
    return F.coalesce(F.substring(d, 1, 1).isin(*sorted(initials)) & d.rlike(rf"^(?:(?:{exact})\z|(?i:{prefix}){C.WS})"), F.lit(False))


def report_scope_columns(source_file) -> list[Column]:
    """report_scope, is_cumulative and period_type from the report's file name."""
    name = F.lower(F.col(source_file) if isinstance(source_file, str) else source_file)
    scope = F.lit(config.UNKNOWN_SCOPE[0])
    cumulative = F.lit(config.UNKNOWN_SCOPE[1])
    period = F.lit(config.UNKNOWN_SCOPE[2])
    for token, s, c, p in reversed(config.REPORT_SCOPES):
        hit = name.contains(token)
        scope = F.when(hit, F.lit(s)).otherwise(scope)
        cumulative = F.when(hit, F.lit(c)).otherwise(cumulative)
        period = F.when(hit, F.lit(p)).otherwise(period)
    return [
        scope.alias("report_scope"),
        cumulative.cast("int").alias("is_cumulative"),
        period.alias("period_type"),
    ]


def export_cells(
    export_obs: DataFrame,
    metric_catalog: DataFrame,
    scopes: Sequence[str] | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Valid export cells of every release with their product, and the columns that tell which one is the latest.

    ``scopes`` restricts report scopes before revisions are resolved.
    """
    rows = (
        export_obs
        .filter(C.valid_release_month("release_month"))
        .filter(C.plain_decimal("amount") > 0)
        .filter(~is_subtotal(C.strip_ws("destination")))
        # The title is scanned once; the month is then read from the short match.
        .withColumn("_title_month", C.title_month_match("report_title"))
        .select(
            *extra_keys,
            "release_month",
            "source_file",
            "row_idx",
            "col_idx",
            "report_title",
            C.month_of_match("_title_month").alias("report_month"),
            C.strip_ws("destination").alias("destination"),
            # Never null, so the catalog join needs no filter that works the name out once more.
            F.coalesce(C.collapse_ws("metric_name"), F.lit("")).alias("metric_name"),
            # Only plain decimals are left, so the text is not looked at again.
            F.col("amount").try_cast("double").alias("tonnes"),
        )
        # The parsed month is referenced by name here, so its pattern runs once per row.
        .withColumn("report_month", F.when(F.col("report_month").isNotNull(), F.col("report_month")).otherwise(
            F.raise_error(F.concat(F.lit("report title names no month: "),
                                   F.coalesce(F.col("report_title"), F.lit("<null>")))).cast("date")))
        .drop("report_title")
    )
    if scopes is not None:
        rows = rows.filter(report_scope_columns("source_file")[0].isin(*scopes))
    catalog = metric_catalog.select("metric_name", "product", "metric_group", "unit")
    return rows.join(catalog, "metric_name", "inner")


def describe_exports(cells: DataFrame) -> DataFrame:
    """Export cells with the columns that follow from their report file and month."""
    return (
        cells
        .withColumns(dict(zip(("report_scope", "is_cumulative", "period_type"), report_scope_columns("source_file"))))
        .withColumn("year", F.year("report_month"))
        .withColumn("quarter", C.quarter_label("report_month"))
    )


def export_rows(
    export_obs: DataFrame,
    metric_catalog: DataFrame,
    scopes: Sequence[str] | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Clean export cells of every release, before the latest-release rule, with their cell position."""
    return describe_exports(export_cells(export_obs, metric_catalog, scopes, extra_keys))


def clean_exports(
    export_obs: DataFrame,
    metric_catalog: DataFrame,
    start: str | None = None,
    end: str | None = None,
    scopes: Sequence[str] | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """The clean export fact: one latest-release row per report month, destination and metric."""
    cells = export_cells(export_obs, metric_catalog, scopes, extra_keys)
    return latest_exports(data_window_filter(cells, "report_month", start, end), extra_keys)


def latest_exports(cells: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Of valid export cells, the latest release's row per report month, destination and metric.

    What follows from the report file and month is added to the latest rows only, so less is sorted.
    """
    latest = latest_by(cells, (*extra_keys, *EXPORT_KEY), extra_order=[F.col("tonnes").desc()])
    return describe_exports(latest).select(*extra_keys, *EXPORT_COLUMNS)


# ---------------------------------------------------------------- production


def split_description(description) -> list[Column]:
    """measure, animal and state from ``measure ; animal ; state ;`` text.

    Parts are stripped and empty parts discarded; absent parts are null. The
    national label becomes the country name.
    """
    return name_parts(C.split_parts(description))


def name_parts(parts: Column) -> list[Column]:
    """measure, animal and state from the parts of a description."""
    state = F.get(parts, 2)
    return [
        F.get(parts, 0).alias("measure"),
        F.get(parts, 1).alias("animal"),
        F.when(state == config.NATIONAL_STATE_LABEL, F.lit(config.NATIONAL_STATE)).otherwise(state).alias("state"),
    ]


def production_observations(
    production_obs: DataFrame,
    workbook_catalog: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Typed production observations of every release, with the cell position kept."""
    catalog = workbook_catalog.select("stem", "product", "metric_group", "unit")
    obs = (
        production_obs
        .filter(C.valid_release_month("release_month"))
        .filter(F.col("series_type") == config.KEPT_SERIES_TYPE)
        .withColumn("stem", F.regexp_replace("source_file", r"\.xlsx$", ""))
        .join(catalog, "stem", "inner")
        # Texts are parsed in a generator, since a filter on plain columns would parse them once more.
        .select("*", F.inline(F.array(F.struct(
            C.iso_date("date_text").alias("date"),
            C.split_parts("description").alias("_parts"),
            C.lenient_decimal("value_text").alias("value"),
        ))))
        .select(
            *extra_keys,
            "release_month",
            "date",
            "product",
            "metric_group",
            "unit",
            *name_parts(F.col("_parts")),
            "series_type",
            "series_id",
            "value",
            "source_file",
            *CELL_POSITION,
        )
        .dropna(subset=["date", "value", "state"])
    )
    return obs.select(
        *extra_keys,
        "release_month",
        "date",
        C.quarter_label("date").alias("quarter"),
        C.quarter_start("date").alias("quarter_start_date"),
        C.quarter_end("date").alias("quarter_end_date"),
        F.year("date").alias("year"),
        "product",
        "metric_group",
        "unit",
        F.lit("quarterly").alias("period_type"),
        "measure",
        "animal",
        "state",
        "series_type",
        "series_id",
        "value",
        "source_file",
        *CELL_POSITION,
    )


def production_archive(
    production_obs: DataFrame,
    workbook_catalog: DataFrame,
    start: str | None = None,
    end: str | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Every release's typed production rows; repeated releases stay."""
    obs = production_observations(production_obs, workbook_catalog, extra_keys)
    return data_window_filter(obs, "date", start, end).select(*extra_keys, *PRODUCTION_COLUMNS)


def clean_production(
    production_obs: DataFrame,
    workbook_catalog: DataFrame,
    start: str | None = None,
    end: str | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Latest-release production row per (date, series_id)."""
    obs = production_observations(production_obs, workbook_catalog, extra_keys)
    return latest_production(data_window_filter(obs, "date", start, end), extra_keys)


def latest_production(obs: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Of typed production observations with cell positions, the latest release's row per (date, series_id)."""
    latest = latest_by(obs, (*extra_keys, *PRODUCTION_KEY), extra_order=[F.col("value").desc()])
    return latest.select(*extra_keys, *PRODUCTION_COLUMNS)


# ---------------------------------------------------------------- window


def parse_month(text: str, name: str = "month") -> tuple[int, int]:
    """Validate a ``YYYY-MM`` parameter and return (year, month)."""
    import re

    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text):
        raise ValueError(f"{name} must be YYYY-MM, got {text!r}")
    return int(text[:4]), int(text[5:])


def validate_window(start: str | None, end: str | None) -> None:
    """Refuse a malformed month, a window with one bound only, and one that ends before it starts."""
    if (start is None) != (end is None):
        raise ValueError("a data window needs both start and end")
    if start is not None and parse_month(start, "start") > parse_month(end, "end"):
        raise ValueError(f"data window start {start} is after end {end}")


def data_window_filter(df: DataFrame, date_col: str, start: str | None, end: str | None) -> DataFrame:
    """Keep rows from the first day of ``start`` through the last day of ``end``; no bounds keep everything."""
    validate_window(start, end)
    if start is None:
        return df
    lo = F.make_date(*map(F.lit, parse_month(start)), F.lit(1))
    hi = F.last_day(F.make_date(*map(F.lit, parse_month(end)), F.lit(1)))
    return df.filter(F.col(date_col).between(lo, hi))


# ---------------------------------------------------------------- SQL statements of the results
#
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the cleaning jobs return. Tests run them beside the
# Spark jobs. The ``*_CTE`` fragments are reused by the SQL of later steps.

EXPORT_ROWS_CTE = r"""
export_parsed AS (
    SELECT
        release_month, source_file, row_idx, col_idx,
        regexp_extract(report_title,
            '(January|February|March|April|May|June|July|August|September|October|November|December)\s+([0-9]{4})',
            1) AS month_name,
        regexp_extract(report_title,
            '(January|February|March|April|May|June|July|August|September|October|November|December)\s+([0-9]{4})',
            2) AS year_text,
        regexp_replace(destination, '^\s+|\s+$', '', 'g') AS destination,
        regexp_replace(regexp_replace(metric_name, '\s+', ' ', 'g'), '^ | $', '', 'g') AS metric_name,
        CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(amount AS DOUBLE) END AS tonnes,
        lower(source_file) AS lower_file
    FROM export_obs
    WHERE regexp_full_match(release_month, '[0-9]{4}-(0[1-9]|1[0-2])')
),
export_rows AS (
    SELECT
        p.release_month, p.source_file, p.row_idx, p.col_idx,
        make_date(CAST(p.year_text AS INTEGER),
                  list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                                 'August', 'September', 'October', 'November', 'December'], p.month_name),
                  1) AS report_month,
        p.destination, p.metric_name, c.product, c.metric_group, c.unit,
        CASE WHEN lower_file LIKE '%m57dest%' THEN 'monthly' WHEN lower_file LIKE '%c57dest%' THEN 'monthly_release'
             WHEN lower_file LIKE '%f57dest%' THEN 'monthly_release' ELSE 'unknown' END AS period_type,
        CASE WHEN lower_file LIKE '%m57dest%' THEN 'monthly_flow' WHEN lower_file LIKE '%c57dest%' THEN 'calendar_ytd'
             WHEN lower_file LIKE '%f57dest%' THEN 'fiscal_ytd' ELSE 'unknown' END AS report_scope,
        CASE WHEN lower_file LIKE '%m57dest%' THEN 0 WHEN lower_file LIKE '%c57dest%' THEN 1
             WHEN lower_file LIKE '%f57dest%' THEN 1 ELSE 0 END AS is_cumulative,
        p.tonnes
    FROM export_parsed p
    JOIN metric_catalog c ON c.metric_name = p.metric_name
    WHERE p.tonnes > 0
      AND NOT coalesce(p.destination = ''
                       OR p.destination IN ('Total Aus', 'All Other Countries')
                       OR regexp_matches(p.destination, '^(?i)(total|other)\s'), false)
)"""

CLEAN_EXPORTS_CTE = EXPORT_ROWS_CTE + r""",
clean_exports AS (
    SELECT
        release_month, report_month, year(report_month) AS year,
        CAST(year(report_month) AS VARCHAR) || 'Q' || CAST(quarter(report_month) AS VARCHAR) AS quarter,
        destination, metric_name, product, metric_group, unit, period_type, report_scope, is_cumulative,
        tonnes, source_file
    FROM export_rows
    QUALIFY row_number() OVER (
        PARTITION BY report_month, destination, metric_name
        ORDER BY release_month DESC, source_file DESC, col_idx DESC, row_idx DESC) = 1
)"""

CLEAN_EXPORTS_SQL = "WITH" + CLEAN_EXPORTS_CTE + "\nSELECT * FROM clean_exports"

PRODUCTION_ARCHIVE_CTE = r"""
production_parts AS (
    SELECT
        o.release_month, o.source_file, o.row_idx, o.col_idx, o.series_type, o.series_id,
        w.product, w.metric_group, w.unit,
        list_filter(list_transform(string_split(o.description, ';'),
                                   lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS parts,
        CASE WHEN regexp_full_match(regexp_replace(o.date_text, '^\s+|\s+$', '', 'g'),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
             THEN TRY_CAST(substr(regexp_replace(o.date_text, '^\s+|\s+$', '', 'g'), 1, 10) AS DATE) END AS date,
        CASE WHEN regexp_full_match(regexp_replace(o.value_text, '^\s+|\s+$', '', 'g'),
                                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(regexp_replace(o.value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
    FROM production_obs o
    JOIN workbook_catalog w ON w.stem = regexp_replace(o.source_file, '\.xlsx$', '')
    WHERE regexp_full_match(o.release_month, '[0-9]{4}-(0[1-9]|1[0-2])')
      AND o.series_type = 'Original'
),
production_archive AS (
    SELECT
        release_month, date,
        CAST(year(date) AS VARCHAR) || 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter,
        CAST(date_trunc('quarter', date) AS DATE) AS quarter_start_date,
        CAST(last_day(date_trunc('quarter', date) + INTERVAL 2 MONTH) AS DATE) AS quarter_end_date,
        year(date) AS year, product, metric_group, unit, 'quarterly' AS period_type,
        parts[1] AS measure, parts[2] AS animal,
        CASE WHEN parts[3] = 'Total (State)' THEN 'Australia' ELSE parts[3] END AS state,
        series_type, series_id, value, source_file, row_idx, col_idx
    FROM production_parts
    WHERE date IS NOT NULL AND value IS NOT NULL AND parts[3] IS NOT NULL
)"""

PRODUCTION_COLUMN_LIST = ", ".join(PRODUCTION_COLUMNS)

PRODUCTION_ARCHIVE_SQL = "WITH" + PRODUCTION_ARCHIVE_CTE + f"\nSELECT {PRODUCTION_COLUMN_LIST} FROM production_archive"

CLEAN_PRODUCTION_CTE = PRODUCTION_ARCHIVE_CTE + f""",
clean_production AS (
    SELECT {PRODUCTION_COLUMN_LIST}
    FROM production_archive
    QUALIFY row_number() OVER (
        PARTITION BY date, series_id
        ORDER BY release_month DESC, source_file DESC, col_idx DESC, row_idx DESC) = 1
)"""

CLEAN_PRODUCTION_SQL = "WITH" + CLEAN_PRODUCTION_CTE + "\nSELECT * FROM clean_production"

RELEASE_REVISION_IMPACT_SQL = "WITH" + EXPORT_ROWS_CTE + r""",
per_release AS (
    SELECT * FROM export_rows
    QUALIFY row_number() OVER (
        PARTITION BY release_month, report_month, destination, metric_name
        ORDER BY source_file DESC, col_idx DESC, row_idx DESC, tonnes DESC) = 1
),
compared AS (
    SELECT release_month, tonnes,
           lag(tonnes) OVER (PARTITION BY report_month, destination, metric_name ORDER BY release_month) AS previous
    FROM per_release
)
SELECT release_month,
       count(*) FILTER (WHERE previous IS NOT NULL AND tonnes <> previous) AS revised_keys,
       count(*) FILTER (WHERE previous IS NOT NULL AND tonnes = previous) AS unchanged_keys,
       coalesce(sum(tonnes - previous), 0) AS net_change_tonnes
FROM compared
GROUP BY release_month"""
