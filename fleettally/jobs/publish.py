"""Append report rows to the fleet's CSV history and export it as a sheet.

The history has one row per run, so it stays small regardless of fleet size. Existing cells are
written back unchanged and are cleaned only on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleettally.functions.csv_text import clean_cell
from fleettally.functions.dates import parse_report_date
from fleettally.functions.labels import blank_to_null
from fleettally.jobs.extracts import export_sheets
from fleettally.plans.history import (
    DATE_COLUMN,
    make_unique_column_names,
    array_to_columns,
    to_figure,
)
from fleettally.plans.report import weekly_report
from fleettally.sources.csv_files import VersionedCsvFile, split_files

# Values of the save flag that enable writing.
SAVE_FLAGS = ("y", "yes")

LINE_NO_COLUMN = "line_no"


class ReportHistory:
    """The report history in ``<output_dir>/history`` and its sheet in ``<output_dir>/sheet``.

    External tools read the current versions from ``history.csv`` and ``sheet_cells.csv`` in
    ``output_dir``.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.document = VersionedCsvFile(spark, f"{output_dir}/history")
        self.sheet_dir = f"{output_dir}/sheet"
        self.sheet_cells = VersionedCsvFile(spark, f"{output_dir}/sheet_cells")

    def read(self) -> DataFrame:
        """Return the rows with ``line_no``, the date as a string and other columns as numbers."""
        return _cast_history_columns(parse_raw_lines(self.document.read()))

    def start_from(self, lines: DataFrame) -> None:
        """Initialize the history from existing rows, ordered by ``line_no``."""
        if self.document.current_file():
            raise FileExistsError(f"a history exists at {self.document.current_file()}")
        self.document.write(lines, LINE_NO_COLUMN)

    def append(
        self, reports: DataFrame, save: bool, skip_known_dates: bool = False
    ) -> DataFrame:
        """Return the history with ``reports`` appended in date order, matching columns by name.

        New columns come last. Without ``save`` this is a dry run that writes nothing. A date may
        appear again, as a corrected run, unless ``skip_known_dates`` is set.
        """
        existing_df = parse_raw_lines(self.document.read())
        new_df = reports.withColumns(
            {name: _quoted_column(name).cast("string") for name in reports.columns}
        )
        if skip_known_dates and DATE_COLUMN in existing_df.columns:
            known_dates = existing_df.select(_parse_run_date().alias("known_date"))
            new_df = new_df.join(
                known_dates, _parse_run_date() == F.col("known_date"), "left_anti"
            )
        line_window = Window.orderBy(
            F.asc_nulls_last(LINE_NO_COLUMN), _parse_run_date()
        )
        merged_df = existing_df.unionByName(
            new_df, allowMissingColumns=True
        ).withColumn(LINE_NO_COLUMN, F.row_number().over(line_window).cast("long"))
        if not save:
            return _cast_history_columns(merged_df)
        self.document.write(merged_df, LINE_NO_COLUMN)
        sheet_df = export_sheets(
            self.document.read().withColumn("file_id", F.lit(0)), self.sheet_dir
        )
        cells_df = sheet_df.drop("file_id").withColumn(
            "place", F.struct("sheet_row", "sheet_col")
        )
        self.sheet_cells.write(cells_df, "place")
        return self.read()


def publish_report(
    readings: DataFrame, date: str, save: str | None, output_dir: str, **report_options
) -> DataFrame:
    """Run the report for an ``MMDDYYYY`` date and return the history with its row appended.

    The history and the sheet are written only if ``save`` is ``y`` or ``yes``.
    """
    report = weekly_report(readings, date, **report_options)
    return publish_rows(report, save, output_dir)


def publish_rows(reports: DataFrame, save: str | None, output_dir: str) -> DataFrame:
    """Publish precomputed report rows in the same way as ``publish_report``."""
    return ReportHistory(reports.sparkSession, output_dir).append(
        reports, save in SAVE_FLAGS
    )


def parse_raw_lines(file_df: DataFrame) -> DataFrame:
    """Parse one CSV file's data rows into ``line_no`` and a string column per header field.

    Cells are matched by position. A duplicate column name is suffixed with its column number.
    """
    lines = split_files(file_df)
    header_rows = lines.filter(F.col("row_no") == 0).select("header").take(1)
    column_names = make_unique_column_names(
        header_rows[0].header if header_rows else [], taken=[LINE_NO_COLUMN]
    )
    aligned_cells = F.transform(
        "header", lambda _, index: blank_to_null(F.get("cells", index))
    )
    return (
        lines.filter(F.col("row_no") > 0)
        .withColumn("cells", aligned_cells)
        .select(
            F.col("row_no").cast("long").alias(LINE_NO_COLUMN),
            *array_to_columns("cells", column_names),
        )
    )


def _cast_history_columns(lines: DataFrame) -> DataFrame:
    column_names = [name for name in lines.columns if name != LINE_NO_COLUMN]
    raw_cells = F.array(*map(_quoted_column, column_names)).cast("array<string>")
    string_cols = array_to_columns("cleaned", column_names)
    numeric_cols = array_to_columns("figures", column_names)
    return (
        lines.select(
            LINE_NO_COLUMN, F.transform(raw_cells, clean_cell).alias("cleaned")
        )
        .withColumn("figures", F.transform("cleaned", to_figure))
        .select(
            LINE_NO_COLUMN,
            *[
                string_col if name == DATE_COLUMN else numeric_col
                for name, string_col, numeric_col in zip(
                    column_names, string_cols, numeric_cols
                )
            ],
        )
    )


def _parse_run_date() -> Column:
    return parse_report_date(clean_cell(F.col(DATE_COLUMN)))


def _quoted_column(name: str) -> Column:
    """Return a column reference, quoted so that the name may contain dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")
