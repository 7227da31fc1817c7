"""Queries over the CSV history files from all sites that run the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettally.jobs.extracts import (
    export_sheets,
    export_merged_history,
    save_datasource,
)
from fleettally.plans import history
from fleettally.session import materialize, new_work_dir
from fleettally.sources.tables import HISTORY_FILES


def history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned cells of all history files, and export their union by column name."""
    files = HISTORY_FILES.load(spark, data_dir)
    export_merged_history(files, new_work_dir(spark, "histories"))
    return history.parse_history_cells(files)


def history_united(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all history files by column name, with each file's rows sorted by date."""
    merged_history = history.union_history_files(HISTORY_FILES.load(spark, data_dir))
    return merged_history.sortWithinPartitions(
        "file_id", F.asc_nulls_last("run_date"), "row_no"
    )


def history_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the cell grid used to repopulate each history file's spreadsheet."""
    return export_sheets(
        HISTORY_FILES.load(spark, data_dir), new_work_dir(spark, "sheets")
    )


def history_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent runs in each history file."""
    return history.latest_runs(HISTORY_FILES.load(spark, data_dir))


def history_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week growth for each numeric column of each history file."""
    return history.weekly_growth(HISTORY_FILES.load(spark, data_dir))


def all_sites_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard CSV of cross-site totals, then refresh it with the latest run date."""
    totals = materialize(
        history.compute_site_totals(HISTORY_FILES.load(spark, data_dir))
    )
    latest_run_date = totals.agg(F.max("run_date")).scalar()
    output_dir = new_work_dir(spark, "datasource")
    save_datasource(totals.filter(F.col("run_date") < latest_run_date), output_dir)
    return save_datasource(totals, output_dir)


def adoption_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per history file and numeric column, and forecast four weeks ahead."""
    return history.trend_forecast(HISTORY_FILES.load(spark, data_dir))
