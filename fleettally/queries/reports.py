"""Query entry points for the 26-column adoption report and its run modes."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.jobs.backfill import (
    audit_halving_bias,
    backfill_reports,
    rebuild_reports,
)
from fleettally.jobs.publish import ReportHistory, publish_rows
from fleettally.plans import report
from fleettally.queries.inputs import REPORT_DATE, load_readings
from fleettally.session import materialize, new_work_dir
from fleettally.sources.tables import (
    METRIC_SAMPLES,
    QUERY_RESPONSES,
    REPORT_REQUESTS,
    load_report_history,
)


def weekly_report(
    spark: SparkSession, data_dir: str, date: str = REPORT_DATE
) -> DataFrame:
    """Return the report row for the week ending at the start of ``date``."""
    return report.weekly_report(load_readings(spark, data_dir), date)


def every_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one report row per week in the data, computed in a single pass."""
    return report.every_weekly_report(load_readings(spark, data_dir))


def weekly_report_from_snapshots(
    spark: SparkSession, data_dir: str, date: str = REPORT_DATE
) -> DataFrame:
    """Return the report row with every hour falling back to its point-in-time snapshot."""
    return report.build_snapshot_report(load_readings(spark, data_dir), date)


def weekly_report_publish(
    spark: SparkSession, data_dir: str, date: str = REPORT_DATE
) -> DataFrame:
    """Dry-run and then publish the report for ``date``, returning the updated report history."""
    output_dir = new_work_dir(spark, "report")
    ReportHistory(spark, output_dir).start_from(load_report_history(spark, data_dir))
    report_df = materialize(weekly_report(spark, data_dir, date))
    publish_rows(report_df, "n", output_dir)
    return publish_rows(report_df, "y", output_dir)


def weekly_report_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the report for every past run from the saved telemetry query responses."""
    return rebuild_reports(
        QUERY_RESPONSES.load(spark, data_dir), new_work_dir(spark, "rebuild")
    )


def weekly_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report for every valid date in the stored report requests."""
    requests = REPORT_REQUESTS.load(spark, data_dir)
    readings = load_readings(spark, data_dir)
    return backfill_reports(readings, requests, new_work_dir(spark, "backfill"))


def four_hour_halving_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short report over the last four hours of each day, using the halving mean."""
    return report.build_daily_short_reports(METRIC_SAMPLES.load(spark, data_dir))


def halving_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the halving mean's bias on each resource KPI for all requested and past runs."""
    requests = REPORT_REQUESTS.load(spark, data_dir)
    responses = QUERY_RESPONSES.load(spark, data_dir)
    return audit_halving_bias(load_readings(spark, data_dir), requests, responses)
