"""Queries that replay a stored table through a streaming job and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.session import new_work_dir
from fleettally.streaming.hourly import (
    HourlyCohortsJob,
    HourlyGaugesJob,
    WeeklyReportJob,
)
from fleettally.streaming.job import StreamJob
from fleettally.streaming.packages import CustomerInstallsJob, PackageInventoryJob
from fleettally.streaming.responses import ResponseCoverageJob
from fleettally.streaming.samples import ReportingSessionsJob, SampleDedupJob
from fleettally.streaming.source import replay_table


def stream_sample_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's valid samples, deduplicated."""
    return _run_stream_replay(SampleDedupJob, spark, data_dir)


def stream_hourly_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU, node and memory values per cluster and hour, updated incrementally."""
    return _run_stream_replay(HourlyGaugesJob, spark, data_dir)


def stream_hourly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort flags per external cluster and hour, updated incrementally."""
    return _run_stream_replay(HourlyCohortsJob, spark, data_dir)


def stream_customer_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first- and last-seen timestamps per customer, cluster and optional release."""
    return _run_stream_replay(CustomerInstallsJob, spark, data_dir)


def stream_package_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of each release on each cluster."""
    return _run_stream_replay(PackageInventoryJob, spark, data_dir)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cluster's samples into periods of continuous reporting."""
    return _run_stream_replay(ReportingSessionsJob, spark, data_dir)


def stream_response_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete, fallback and missing fetches per run and measure."""
    return _run_stream_replay(ResponseCoverageJob, spark, data_dir)


def stream_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one report row per week, updated as late samples arrive."""
    return _run_stream_replay(WeeklyReportJob, spark, data_dir)


def _run_stream_replay(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    stream = replay_table(spark, job_cls.source, job_cls.source.path(data_dir))
    return job_cls(spark, new_work_dir(spark, "stream")).catch_up(stream)
