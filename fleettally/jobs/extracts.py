"""Table exports for downstream tools. Each function returns its table as read back from storage."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettally.functions.periods import (
    DAY,
    day_end,
    start_of_day,
    utc_date,
    in_time_range,
)
from fleettally.plans.adoption import compute_daily_adoption_rollup
from fleettally.plans.history import (
    DATE_COLUMN,
    DATE_HEADERS,
    sheet_cells,
    compute_site_totals,
    union_history_files,
)
from fleettally.plans.presence import build_weekly_external_packages
from fleettally.plans.responses import MEASURES, decode_bodies
from fleettally.plans.sketches import build_daily_reach_sketches
from fleettally.plans.stages import compute_stage_transitions
from fleettally.session import materialize
from fleettally.sources.csv_files import VersionedCsvFile
from fleettally.sources.layouts import encode_partition_column, decode_partition_column
from fleettally.sources.stored import StoredTable, partition_by_day, save_table
from fleettally.telemetry import INTERNAL_DOMAINS_PATTERN

_DECODED_COLUMNS = (
    "response_id",
    "element_no",
    "measure",
    "cluster_id",
    "email_domain",
    "name",
    "version",
    "eval_ts",
    "value",
)


def export_decoded_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write the decoded response series to ``<output_dir>/series``, partitioned by measure.

    Unknown measures share a single partition. Responses with a missing or malformed body are
    recorded in ``<output_dir>/quarantine``.
    """
    deduped_df = responses.select("response_id", "measure", "body").dropDuplicates(
        ["response_id"]
    )
    decoded_df = materialize(decode_bodies(deduped_df))
    rejected_df = decoded_df.filter(F.col("defect").isNotNull())
    save_table(
        rejected_df.select("response_id", "measure", "defect"),
        f"{output_dir}/quarantine",
    )
    series_df = decoded_df.filter(F.col("element_no").isNotNull()).select(
        *_DECODED_COLUMNS
    )
    encoded_df = encode_partition_column(series_df, "measure", MEASURES)
    stored_df = save_table(
        encoded_df, f"{output_dir}/series", {"measure": F.col("measure")}
    )
    return decode_partition_column(stored_df, "measure")


def export_merged_history(
    files: DataFrame, path: str, date_headers: Sequence[str] = (DATE_COLUMN,)
) -> DataFrame:
    """Union the rows of all history files by column name and write them as one table."""
    return save_table(union_history_files(files, date_headers), path)


def export_sheets(
    files: DataFrame, path: str, date_headers: Sequence[str] = (DATE_COLUMN,)
) -> DataFrame:
    """Write the cell grid of each history file, fully overwriting the previous export."""
    return save_table(sheet_cells(files, date_headers), path)


def export_datasource(
    files: DataFrame, output_dir: str, date_headers: Sequence[str] = DATE_HEADERS
) -> DataFrame:
    """Refresh ``<output_dir>/datasource.csv`` with the totals of all sites' histories."""
    return save_datasource(compute_site_totals(files, date_headers), output_dir)


def save_datasource(totals: DataFrame, output_dir: str) -> DataFrame:
    """Like ``export_datasource``, but takes the output of ``compute_site_totals``.

    The file has one row per date and KPI, regardless of the number of sites.
    """
    csv_file = VersionedCsvFile(totals.sparkSession, f"{output_dir}/datasource")
    csv_file.write(
        totals.withColumn("place", F.struct("run_date", "column_name")), "place"
    )
    # CSV does not distinguish an empty string from null, so restore empty column names.
    return csv_file.read_typed(totals.schema).fillna({"column_name": ""})


def export_stage_transitions(
    readings: DataFrame, path: str, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Write each cluster's adoption stage transitions, partitioned by week."""
    return save_table(
        compute_stage_transitions(readings, excluded_domains),
        path,
        partition_by_day("week_end"),
    )


def export_dashboard(
    readings: DataFrame,
    path: str,
    days: Collection[date] | None = None,
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
) -> DataFrame:
    """Write the daily adoption rollup, partitioned by day.

    ``days`` limits the run to partitions whose ``day_end`` is UTC midnight at the start of one of
    those dates. Other partitions are left unchanged.
    """
    external_packages = build_weekly_external_packages(
        _filter_by_days(readings, days), excluded_domains
    )
    return _overwrite_day_partitions(
        compute_daily_adoption_rollup(external_packages), path, days
    )


def export_reach_sketches(
    readings: DataFrame,
    path: str,
    days: Collection[date] | None = None,
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
) -> DataFrame:
    """Write daily reach sketches for each package. See ``export_dashboard`` for ``days``."""
    external_packages = build_weekly_external_packages(
        _filter_by_days(readings, days), excluded_domains
    )
    return _overwrite_day_partitions(
        build_daily_reach_sketches(external_packages), path, days
    )


def _filter_by_days(readings: DataFrame, days: Collection[date] | None) -> DataFrame:
    if days is None:
        return readings
    if not days:
        raise ValueError("name at least one day, or none to export all")
    in_range = in_time_range(
        "ts", start_of_day(min(days)) - DAY, start_of_day(max(days))
    )
    return readings.filter(in_range & utc_date(day_end("ts")).isin(*days))


def _overwrite_day_partitions(
    df: DataFrame, path: str, days: Collection[date] | None
) -> DataFrame:
    table = StoredTable(
        df.sparkSession, path, df.schema.toNullable(), partition_by_day("day_end")
    )
    table.replace(df, [f"day={day.isoformat()}" for day in days or ()])
    return table.read()
