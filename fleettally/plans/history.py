"""Report histories: one CSV file per site, with one line per run and headers subject to schema drift.

The input is a DataFrame of whole files, ``(file_id, csv_text)``. It is repartitioned by file once,
and the per-file windows and aggregations reuse that partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettally.functions.csv_text import clean_cell, column_letters
from fleettally.functions.dates import parse_report_date
from fleettally.functions.numbers import finite_or_null, parse_decimal
from fleettally.sources.csv_files import split_files

DATE_COLUMN = "report_date"
HEADLINE_KPIS = ("total_customers", "server_clusters", "optional_clusters")

# Known names of the date column in history files, in order of preference.
DATE_HEADERS = (DATE_COLUMN, "Date")

# Duplicate header names are suffixed with this separator and their column number.
_DUPLICATE_HEADER_SEPARATOR = "#"

_DAYS_PER_WEEK = 7

# A fitted value this close to zero is floating-point noise.
_ZERO_TOLERANCE = 0.000000001


def to_figure(cell: Column) -> Column:
    """Parse a cleaned cell as a finite number, or return null."""
    return finite_or_null(parse_decimal(cell))


def get_cells_by_header(names: Sequence[str]) -> Column:
    """Return an array of the raw cells under the first header matching each name; null if missing.

    Operating on a single array keeps the query plan small regardless of the number of columns.
    """
    return F.transform(
        F.lit(list(names)).cast("array<string>"),
        lambda name: F.get("cells", F.array_position("header", name).cast("int") - 1),
    )


def array_to_columns(array_column: str, names: Sequence[str]) -> list[Column]:
    """Expand an array column into one column per name, by position."""
    return [
        F.col(array_column)[position].alias(name) for position, name in enumerate(names)
    ]


def parse_dated_lines(
    files: DataFrame, date_headers: Sequence[str] = (DATE_COLUMN,)
) -> DataFrame:
    """Split files into lines and add ``run_date``, which is null if the date is missing or invalid.

    The date is read from the first of ``date_headers`` that is present in the file.
    """
    date_positions = [
        F.nullifzero(F.array_position("header", name)) for name in date_headers
    ]
    date_cell = F.array(F.get("cells", F.coalesce(*date_positions).cast("int") - 1))
    run_date = F.transform(F.transform(date_cell, clean_cell), parse_report_date)[0]
    return split_files(files.repartition("file_id")).withColumn("run_date", run_date)


def parse_history_cells(
    files: DataFrame, date_headers: Sequence[str] = (DATE_COLUMN,)
) -> DataFrame:
    """Return one row per file, data line and header column, with the cleaned cell and its numeric value."""
    return _explode_cells(
        parse_dated_lines(files, date_headers).filter(F.col("row_no") > 0)
    ).select(
        "file_id",
        "row_no",
        "col_no",
        "column_name",
        "cell",
        to_figure(F.col("cell")).alias("figure"),
        "run_date",
    )


def union_history_files(
    files: DataFrame, date_headers: Sequence[str] = (DATE_COLUMN,)
) -> DataFrame:
    """Union all data lines into ``file_id, row_no, run_date`` and a ``cells`` map keyed by header.

    Duplicate headers are suffixed with their column number, as in ``note#3``, so no cell is lost.
    """
    header = F.col("header")
    separator_count = F.regexp_count(
        F.array_join(header, ""), F.lit(_DUPLICATE_HEADER_SEPARATOR)
    )
    separator = F.repeat(F.lit(_DUPLICATE_HEADER_SEPARATOR), separator_count + 1)

    def disambiguate_name(name: Column, index: Column) -> Column:
        is_first = F.array_position(header, name) == index + 1
        return F.when(is_first, name).otherwise(F.concat(name, separator, index + 1))

    has_duplicates = F.size(F.array_distinct(header)) < F.size(header)
    unique_names = F.when(
        has_duplicates, F.transform(header, disambiguate_name)
    ).otherwise(header)
    aligned_cells = F.transform(header, lambda _, index: F.get("cells", index))
    cells = F.map_from_arrays(unique_names, F.transform(aligned_cells, clean_cell))
    lines = parse_dated_lines(files, date_headers).filter(F.col("row_no") > 0)
    return lines.select("file_id", "row_no", "run_date", cells.alias("cells"))


def expand_history_columns(history: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the ``cells`` map from ``union_history_files`` with a column for each of ``names``."""
    keys = history.drop("cells").columns
    selected_cells = F.transform(F.lit(list(names)), lambda name: F.col("cells")[name])
    aliases = make_unique_column_names(names, taken=keys)
    return history.withColumn("cells", selected_cells).select(
        *keys, *array_to_columns("cells", aliases)
    )


def make_unique_column_names(names: Sequence[str], taken: Sequence[str]) -> list[str]:
    """Convert header names to column names that are unique ignoring case, as Spark requires."""
    used_names = {"", *map(str.lower, taken)}
    aliases = []
    for column_number, alias in enumerate(names, 1):
        while alias.lower() in used_names:
            alias += f"{_DUPLICATE_HEADER_SEPARATOR}{column_number}"
        used_names.add(alias.lower())
        aliases.append(alias)
    return aliases


def sheet_cells(
    files: DataFrame, date_headers: Sequence[str] = (DATE_COLUMN,)
) -> DataFrame:
    """Lay out each file as a spreadsheet grid: header first, then lines by date. Missing cells are blank."""
    is_header = F.col("row_no") == 0
    row_order_window = Window.partitionBy("file_id").orderBy(
        is_header.desc(), F.asc_nulls_last("run_date"), "row_no"
    )
    rows = parse_dated_lines(files, date_headers).withColumn(
        "sheet_row", F.row_number().over(row_order_window)
    )
    cell = F.when(is_header, F.col("column_name")).otherwise(
        F.coalesce("cell", F.lit(""))
    )
    return _explode_cells(rows).select(
        "file_id",
        "sheet_row",
        F.col("col_no").alias("sheet_col"),
        F.concat(column_letters(F.col("col_no")), F.col("sheet_row")).alias("address"),
        cell.alias("cell"),
    )


def latest_runs(
    files: DataFrame,
    count: int = 5,
    figures: Sequence[str] = HEADLINE_KPIS,
    date_headers: Sequence[str] = (DATE_COLUMN,),
) -> DataFrame:
    """Return the ``count`` most recent dated lines per file, breaking ties by highest line number."""
    recency_window = Window.partitionBy("file_id").orderBy(
        F.desc("run_date"), F.desc("row_no")
    )
    return (
        parse_dated_lines(files, date_headers)
        .withColumn("recency", F.row_number().over(recency_window))
        .filter((F.col("recency") <= count) & F.col("run_date").isNotNull())
        .withColumn(
            "cells",
            F.transform(
                F.transform(get_cells_by_header(figures), clean_cell), to_figure
            ),
        )
        .select(
            "file_id",
            "recency",
            "row_no",
            "run_date",
            *array_to_columns("cells", figures),
        )
    )


def weekly_growth(
    files: DataFrame, date_headers: Sequence[str] = (DATE_COLUMN,)
) -> DataFrame:
    """Compute week-over-week growth per KPI; null if there is no value exactly a week earlier."""
    previous_week_window = (
        Window.partitionBy("file_id", "column_name")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
    )
    return (
        _get_latest_kpi_values(files, date_headers)
        .withColumn("previous_figure", F.max("figure").over(previous_week_window))
        .withColumn("growth", F.col("figure") - F.col("previous_figure"))
        .withColumn(
            "growth_pct", F.try_divide(100 * F.col("growth"), "previous_figure")
        )
    )


def compute_site_totals(
    files: DataFrame, date_headers: Sequence[str] = DATE_HEADERS
) -> DataFrame:
    """Sum each KPI across all sites per date and compute its week-over-week growth.

    Growth includes only the ``matched_sites`` that have the KPI on both dates, so a site that
    starts or stops reporting doesn't look like a change in adoption.
    """
    matched_value = F.when(F.col("previous_figure").isNotNull(), F.col("figure"))
    return (
        weekly_growth(files, date_headers)
        .groupBy("run_date", "column_name")
        .agg(
            F.count("*").alias("site_count"),
            F.sum("figure").alias("total"),
            F.avg("figure").alias("mean_value"),
            F.count(matched_value).alias("matched_sites"),
            F.try_divide(F.sum(matched_value), F.sum("previous_figure")).alias(
                "growth_ratio"
            ),
        )
    )


def trend_forecast(
    files: DataFrame,
    weeks_ahead: int = 4,
    min_dates: int = 3,
    date_headers: Sequence[str] = (DATE_COLUMN,),
) -> DataFrame:
    """Forecast each KPI ``weeks_ahead`` weeks past its last date using least-squares linear regression."""
    epoch_day = F.unix_date("run_date")
    days_from_mean = (
        F.unix_date("last_date") + weeks_ahead * _DAYS_PER_WEEK - F.col("mean_day")
    )
    return (
        _get_latest_kpi_values(files, date_headers)
        .groupBy("file_id", "column_name")
        .agg(
            F.count("*").alias("date_count"),
            F.max("run_date").alias("last_date"),
            F.regr_slope("figure", epoch_day).alias("daily_slope"),
            F.avg(epoch_day).alias("mean_day"),
            F.avg("figure").alias("mean_figure"),
        )
        .filter(F.col("date_count") >= min_dates)
        .select(
            "file_id",
            "column_name",
            "date_count",
            "last_date",
            _round_near_zero(F.col("daily_slope") * _DAYS_PER_WEEK).alias(
                "weekly_slope"
            ),
            _round_near_zero(
                F.col("mean_figure") + F.col("daily_slope") * days_from_mean
            ).alias("forecast"),
        )
    )


def _explode_cells(lines: DataFrame) -> DataFrame:
    """Explode lines to one row per header column, with ``col_no``, ``column_name`` and the cleaned ``cell``."""
    header_cell_pairs = F.arrays_zip(
        "header", F.slice("cells", 1, F.size("header")).alias("cells")
    )
    return (
        lines.select("*", F.posexplode(header_cell_pairs).alias("position", "pair"))
        .withColumns(
            {
                "col_no": F.col("position") + 1,
                "column_name": F.col("pair.header"),
                "cell": clean_cell(F.col("pair.cells")),
            }
        )
        .drop("header", "cells", "position", "pair")
    )


def _get_latest_kpi_values(files: DataFrame, date_headers: Sequence[str]) -> DataFrame:
    """Deduplicate per file, column name and date, keeping the last valid value by line, then column."""
    position = F.shiftleft(F.col("row_no").cast("long"), 32) + F.col("col_no")
    is_valid = F.col("figure").isNotNull() & F.col("run_date").isNotNull()
    return (
        parse_history_cells(files, date_headers)
        .groupBy("file_id", "column_name", "run_date")
        .agg(F.max_by("figure", F.when(is_valid, position)).alias("figure"))
        .filter(F.col("figure").isNotNull())
    )


def _round_near_zero(value: Column) -> Column:
    return F.when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)
