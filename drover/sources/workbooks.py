"""Ingest of raw release archives: file listing, sheet choice and cell grids.

A release archive lists its files (``release_files``) and stores every
non-empty cell of every workbook as a row (``grid_cells``), so the schema does
not depend on sheet width. These functions select the files of a release
selection, choose each workbook's data sheet and reshape the grids into the
observation rows that :mod:`drover.operators.clean` cleans.

The listing has one row per file and is broadcast to the cell scans after its
size is checked; the cells themselves are only ever shuffled by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drover import config
from drover.functions import columns as C
from drover.operators.clean import EXPORT_ROWS_CTE, PRODUCTION_ARCHIVE_CTE, parse_month

FAMILIES = ("production", "exports")
_PATH = r"^([^/]+)/([^/]+)/([^/]+)$"


def validate_selection(month: str | None, start: str | None, end: str | None) -> None:
    """Reject a release selection before anything is read."""
    if month is not None and (start is not None or end is not None):
        raise ValueError("give either one release month or a start and end, not both")
    if (start is None) != (end is None):
        raise ValueError("a release range needs both start and end")
    if month is not None:
        parse_month(month, "month")
    if start is not None:
        s, e = parse_month(start, "start"), parse_month(end, "end")
        if s > e:
            raise ValueError(f"release range start {start} is after end {end}")


def file_parts(release_files: DataFrame) -> DataFrame:
    """Listing with family, release folder, file name and stem split from the path."""
    return release_files.select(
        "*",
        F.regexp_extract("path", _PATH, 1).alias("family"),
        F.regexp_extract("path", _PATH, 2).alias("release_month"),
        F.regexp_extract("path", _PATH, 3).alias("file_name"),
    ).withColumn("stem", F.regexp_replace("file_name", r"(?i)\.xlsx$", ""))


def release_scan(
    release_files: DataFrame,
    family: str,
    month: str | None = None,
    start: str | None = None,
    end: str | None = None,
    check_found: bool = True,
) -> DataFrame:
    """Workbooks of one release, an inclusive release range or all releases of a family.

    The selection is validated before any read. With ``check_found`` an
    empty result is an error; the check reads the small file listing only.
    """
    if family not in FAMILIES:
        raise ValueError(f"family must be one of {FAMILIES}, got {family!r}")
    validate_selection(month, start, end)
    files = file_parts(release_files).filter(
        (F.col("family") == family)
        & F.lower(F.col("file_name")).endswith(".xlsx")
        & C.valid_release_month("release_month")
    )
    if month is not None:
        files = files.filter(F.col("release_month") == month)
    elif start is not None:
        files = files.filter(F.col("release_month").between(start, end))
    out = files.select("file_id", "archive_root", "release_month", "file_name", "stem")
    if check_found and out.isEmpty():
        raise FileNotFoundError(f"no {family} workbooks found for the selection")
    return out


def report_sheet_select(release_files: DataFrame) -> DataFrame:
    """Data sheet per workbook: ``Report`` or the only sheet for exports, ``Data1`` for production.

    One row per listed workbook (sheet names known) with the chosen sheet,
    null when unresolved, a resolved flag and the path for quarantine.
    """
    books = file_parts(release_files).filter(F.col("sheet_names").isNotNull())
    names = F.col("sheet_names")
    export_sheet = (
        F.when(F.array_contains(names, config.EXPORT_SHEET), F.lit(config.EXPORT_SHEET))
        .when(F.size(names) == 1, F.get(names, 0))
    )
    production_sheet = F.when(F.array_contains(names, config.PRODUCTION_SHEET), F.lit(config.PRODUCTION_SHEET))
    sheet = F.when(F.col("family") == "exports", export_sheet).when(F.col("family") == "production", production_sheet)
    return books.select(
        "file_id", sheet.alias("sheet"), sheet.isNotNull().alias("resolved"), "path", "family",
    )


def quarantined(selection: DataFrame) -> DataFrame:
    """Workbooks whose data sheet cannot be resolved, with their path."""
    return selection.filter(~F.col("resolved")).select("file_id", "path", "family")


def workbook_cells(release_files: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """One row per non-empty cell with lineage: archive, release folder, file, sheet and position.

    ``grid_cells`` holds each cell (file, sheet and position) once.
    """
    files = (
        file_parts(release_files).select(
            "file_id", "archive_root", "family", "release_month", "file_name",
            F.size("sheet_names").alias("sheet_count"),
        )
    )
    return grid_cells.join(files, "file_id", "inner").select(
        "file_id", "archive_root", "family", "release_month", F.col("file_name").alias("source_file"),
        "sheet", "sheet_count", "row_idx", "col_idx", "value",
    )


def _selected_cells(release_files: DataFrame, grid_cells: DataFrame, family: str) -> DataFrame:
    """Cells of the chosen data sheet of each resolved workbook of a family in valid folders."""
    sheets = report_sheet_select(release_files).filter(F.col("resolved") & (F.col("family") == family))
    cells = workbook_cells(release_files, grid_cells).filter(
        (F.col("family") == family)
        & F.lower(F.col("source_file")).endswith(".xlsx")
        & C.valid_release_month("release_month")
    )
    return cells.join(sheets.select("file_id", "sheet"), ["file_id", "sheet"], "inner")


def _production_cells(release_files: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """Cells of the production sheet of every production workbook.

    The sheet is matched by name in the cells themselves, so a workbook whose
    listing lost its sheet names still contributes its data.
    """
    return workbook_cells(release_files, grid_cells).filter(
        (F.col("family") == "production") & (F.col("sheet") == config.PRODUCTION_SHEET))


def series_header_unpivot(release_files: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """Production grids as one observation per dated row and series column, headers attached.

    Headers come from rows 0, 2 and 9 of each column and the date text from
    column 0 of each data row; undated rows are dropped. Values stay raw text.
    """
    cells = _production_cells(release_files, grid_cells)
    return _unpivot_production(cells).select(
        "file_id", "row_idx", "col_idx", "description", "series_type", "series_id", "date_text", "value_text")


def _unpivot_production(cells: DataFrame) -> DataFrame:
    lineage = ["file_id", "archive_root", "release_month", "source_file"]
    headers = cells.filter((F.col("col_idx") >= 1) & (F.col("row_idx") < config.FIRST_DATA_ROW)).groupBy(
        "file_id", "col_idx").agg(
        F.max(F.when(F.col("row_idx") == config.DESCRIPTION_ROW, F.col("value"))).alias("description"),
        F.max(F.when(F.col("row_idx") == config.SERIES_TYPE_ROW, F.col("value"))).alias("series_type"),
        F.max(F.when(F.col("row_idx") == config.SERIES_ID_ROW, F.col("value"))).alias("series_id"),
    )
    dates = cells.filter((F.col("col_idx") == 0) & (F.col("row_idx") >= config.FIRST_DATA_ROW)).select(
        "file_id", "row_idx", F.col("value").alias("date_text"))
    body = cells.filter((F.col("col_idx") >= 1) & (F.col("row_idx") >= config.FIRST_DATA_ROW)).select(
        *lineage, "row_idx", "col_idx", F.col("value").alias("value_text"))
    return (
        body.join(dates, ["file_id", "row_idx"], "inner")
        .join(headers, ["file_id", "col_idx"], "left")
    )


def production_grid_observations(release_files: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """Production observations with lineage, shaped like the published production observations.

    Only ``.xlsx`` workbooks in valid release folders count.
    """
    cells = _production_cells(release_files, grid_cells).filter(
        F.lower(F.col("source_file")).endswith(".xlsx") & C.valid_release_month("release_month"))
    obs = _unpivot_production(cells)
    return obs.select(
        "archive_root", "release_month", "source_file", "row_idx", "col_idx", "description", "series_type",
        "series_id", "date_text", "value_text",
    )


def files_with_metrics(headers: DataFrame, metric_catalog: DataFrame) -> DataFrame:
    """``file_id`` and ``_ok`` of each workbook; one none of whose ``metric_name`` headers is known is an error."""
    known = metric_catalog.select("metric_name", F.lit(1).alias("_known"))
    failed = F.raise_error(F.concat(F.lit("no known metric column in workbook "), F.col("file_id").cast("string"))).cast("boolean")
    found = headers.join(known, "metric_name", "left").groupBy("file_id").agg(F.count("_known").alias("_known"))
    return found.select("file_id", F.when(F.col("_known") > 0, F.lit(True)).otherwise(failed).alias("_ok"))


def export_grid_observations(
    release_files: DataFrame, grid_cells: DataFrame, metric_catalog: DataFrame,
) -> DataFrame:
    """Export observations with lineage, shaped like the published export observations.

    The title is cell (0, 0), headers are row 1 with white space collapsed,
    the destination is column 0 of each body row (null when the cell is
    absent). A workbook none of whose headers is a known metric is an error.
    """
    cells = _selected_cells(release_files, grid_cells, "exports")
    titles = cells.filter((F.col("row_idx") == config.TITLE_ROW) & (F.col("col_idx") == 0)).select(
        "file_id", F.col("value").alias("report_title"))
    headers = cells.filter((F.col("row_idx") == config.HEADER_ROW) & (F.col("col_idx") >= 1)).select(
        "file_id", "col_idx", C.collapse_ws("value").alias("metric_name"))
    files = files_with_metrics(headers, metric_catalog)
    rows = cells.filter((F.col("row_idx") >= config.FIRST_BODY_ROW) & (F.col("col_idx") == 0)).select(
        "file_id", "row_idx", F.col("value").alias("destination"))
    body = cells.filter((F.col("row_idx") >= config.FIRST_BODY_ROW) & (F.col("col_idx") >= 1)).select(
        "file_id", "archive_root", "release_month", "source_file", "row_idx", "col_idx",
        F.col("value").alias("amount"))
    return (
        body.join(headers, ["file_id", "col_idx"], "inner")
        .join(rows, ["file_id", "row_idx"], "left")
        .join(titles, "file_id", "left")
        .join(files.filter(F.col("_ok")), "file_id", "inner")
        .select("archive_root", "release_month", "source_file", "report_title", "row_idx", "col_idx",
                "destination", "metric_name", "amount")
    )


def export_report_months(release_files: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """Report month of each export workbook, read from its title cell (0, 0).

    The first full English month name followed by white space and four
    digits names the month; a title without one fails the job.
    """
    cells = _selected_cells(release_files, grid_cells, "exports")
    titles = cells.filter((F.col("row_idx") == config.TITLE_ROW) & (F.col("col_idx") == 0))
    month = C.month_from_title("value")
    return titles.select(
        "file_id", "archive_root", "release_month", "source_file", F.col("value").alias("report_title"),
        F.when(month.isNotNull(), month).otherwise(
            F.raise_error(F.concat(F.lit("report title names no month: "), F.col("value")))).alias("report_month"),
    )


def export_header_cells(release_files: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """Body cells of export reports labelled by their header and row destination.

    Row 1 names the columns, with white space collapsed and trimmed; the first
    column, trimmed, is the destination whatever its header. Rows without a
    destination cell keep a null destination.
    """
    cells = _selected_cells(release_files, grid_cells, "exports")
    headers = cells.filter((F.col("row_idx") == config.HEADER_ROW) & (F.col("col_idx") >= 1)).select(
        "file_id", "col_idx", C.collapse_ws("value").alias("header"))
    rows = cells.filter((F.col("row_idx") >= config.FIRST_BODY_ROW) & (F.col("col_idx") == 0)).select(
        "file_id", "row_idx", C.strip_ws("value").alias("destination"))
    body = cells.filter((F.col("row_idx") >= config.FIRST_BODY_ROW) & (F.col("col_idx") >= 1)).select(
        "file_id", "source_file", "row_idx", "col_idx", "value")
    return (
        body.join(headers, ["file_id", "col_idx"], "inner")
        .join(rows, ["file_id", "row_idx"], "left")
        .select("file_id", "source_file", "row_idx", "col_idx", "destination", "header", "value")
    )


# ---------------------------------------------------------------- SQL statements of the results
#
# DuckDB statements that state what the ingest jobs return. Grid cells stand
# in for the published observation tables: the cleaning fragments of
# :mod:`drover.operators.clean` run on observations rebuilt from the grids.

FILES_CTE = r"""
files AS (
    SELECT file_id, archive_root, path, sheet_names,
           regexp_extract(path, '^([^/]+)/([^/]+)/([^/]+)$', 1) AS family,
           regexp_extract(path, '^([^/]+)/([^/]+)/([^/]+)$', 2) AS release_month,
           regexp_extract(path, '^([^/]+)/([^/]+)/([^/]+)$', 3) AS file_name
    FROM release_files
)"""

RELEASE_SCAN_SQL = "WITH" + FILES_CTE + r"""
SELECT file_id, archive_root, release_month, file_name, regexp_replace(file_name, '(?i)\.xlsx$', '') AS stem
FROM files
WHERE family = 'exports' AND lower(file_name) LIKE '%.xlsx'
  AND regexp_full_match(release_month, '[0-9]{4}-(0[1-9]|1[0-2])')"""

SHEETS_CTE = FILES_CTE + r""",
sheets AS (
    SELECT file_id,
           CASE WHEN family = 'exports' THEN
                    CASE WHEN list_contains(sheet_names, 'Report') THEN 'Report'
                         WHEN len(sheet_names) = 1 THEN sheet_names[1] END
                WHEN family = 'production' THEN
                    CASE WHEN list_contains(sheet_names, 'Data1') THEN 'Data1' END
           END AS sheet
    FROM files WHERE sheet_names IS NOT NULL
)"""

REPORT_SHEET_SELECT_SQL = "WITH" + SHEETS_CTE + r"""
SELECT file_id, sheet, sheet IS NOT NULL AS resolved FROM sheets"""

PRODUCTION_CELLS_CTE = FILES_CTE + r""",
production_cells AS (
    SELECT f.archive_root, f.release_month, f.file_name, g.file_id, g.row_idx, g.col_idx, g.value
    FROM grid_cells g JOIN files f USING (file_id)
    WHERE f.family = 'production' AND g.sheet = 'Data1'
),
production_headers AS (
    SELECT file_id, col_idx,
           max(value) FILTER (WHERE row_idx = 0) AS description,
           max(value) FILTER (WHERE row_idx = 2) AS series_type,
           max(value) FILTER (WHERE row_idx = 9) AS series_id
    FROM production_cells WHERE col_idx >= 1 AND row_idx < 10 GROUP BY file_id, col_idx
),
production_unpivot AS (
    SELECT b.archive_root, b.release_month, b.file_name AS source_file, b.file_id, b.row_idx, b.col_idx,
           h.description, h.series_type, h.series_id, d.value AS date_text, b.value AS value_text
    FROM production_cells b
    JOIN production_cells d ON d.file_id = b.file_id AND d.row_idx = b.row_idx AND d.col_idx = 0
    LEFT JOIN production_headers h ON h.file_id = b.file_id AND h.col_idx = b.col_idx
    WHERE b.row_idx >= 10 AND b.col_idx >= 1
)"""

SERIES_HEADER_UNPIVOT_SQL = "WITH" + PRODUCTION_CELLS_CTE + r"""
SELECT file_id, row_idx, col_idx, description, series_type, series_id, date_text, value_text
FROM production_unpivot"""

CLEAN_PRODUCTION_GRIDS_SQL = (
    "WITH" + PRODUCTION_CELLS_CTE + ",\n"
    + "production_obs AS (SELECT * FROM production_unpivot WHERE lower(source_file) LIKE '%.xlsx'\n"
    + "    AND regexp_full_match(release_month, '[0-9]{4}-(0[1-9]|1[0-2])')),"
    + PRODUCTION_ARCHIVE_CTE.replace(
        "o.release_month, o.source_file,", "o.archive_root, o.release_month, o.source_file,", 1
    ).replace(
        "        release_month, date,\n", "        archive_root, release_month, date,\n", 1
    )
    + r"""
SELECT archive_root, release_month, date, quarter, year, product, metric_group, unit, measure, animal, state,
       series_type, series_id, value, source_file
FROM production_archive
QUALIFY row_number() OVER (
    PARTITION BY archive_root, date, series_id
    ORDER BY release_month DESC, source_file DESC, col_idx DESC, row_idx DESC) = 1"""
)

CLEAN_EXPORTS_GRIDS_SQL = (
    "WITH" + SHEETS_CTE + r""",
export_cells AS (
    SELECT f.archive_root, f.release_month, f.file_name, g.file_id, g.row_idx, g.col_idx, g.value
    FROM grid_cells g JOIN files f USING (file_id) JOIN sheets s ON s.file_id = g.file_id AND s.sheet = g.sheet
    WHERE f.family = 'exports' AND lower(f.file_name) LIKE '%.xlsx'
      AND regexp_full_match(f.release_month, '[0-9]{4}-(0[1-9]|1[0-2])')
),
export_obs AS (
    SELECT b.archive_root, b.release_month, b.file_name AS source_file, t.value AS report_title,
           b.row_idx, b.col_idx, d.value AS destination,
           regexp_replace(regexp_replace(h.value, '\s+', ' ', 'g'), '^ | $', '', 'g') AS metric_name,
           b.value AS amount
    FROM export_cells b
    JOIN export_cells h ON h.file_id = b.file_id AND h.row_idx = 1 AND h.col_idx = b.col_idx
    LEFT JOIN export_cells d ON d.file_id = b.file_id AND d.row_idx = b.row_idx AND d.col_idx = 0
    LEFT JOIN export_cells t ON t.file_id = b.file_id AND t.row_idx = 0 AND t.col_idx = 0
    WHERE b.row_idx >= 2 AND b.col_idx >= 1
),"""
    + EXPORT_ROWS_CTE.replace(
        "        release_month, source_file, row_idx, col_idx,\n        regexp_extract(report_title,",
        "        archive_root, release_month, source_file, row_idx, col_idx,\n        regexp_extract(report_title,", 1
    ).replace(
        "        p.release_month, p.source_file, p.row_idx, p.col_idx,",
        "        p.archive_root, p.release_month, p.source_file, p.row_idx, p.col_idx,", 1
    )
    + r"""
SELECT archive_root, release_month, report_month, year(report_month) AS year,
       CAST(year(report_month) AS VARCHAR) || 'Q' || CAST(quarter(report_month) AS VARCHAR) AS quarter,
       destination, metric_name, product, report_scope, is_cumulative, tonnes, source_file
FROM export_rows
QUALIFY row_number() OVER (
    PARTITION BY archive_root, report_month, destination, metric_name
    ORDER BY release_month DESC, source_file DESC, col_idx DESC, row_idx DESC) = 1"""
)
