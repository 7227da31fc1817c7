"""Breakdowns by customer, cluster and server version, with series joined at each time step."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleettally.jobs.backfill import get_requested_periods
from fleettally.operators.resample import downsample_steps
from fleettally.plans import breakdowns
from fleettally.queries.inputs import load_readings
from fleettally.sources.tables import REPORT_REQUESTS
from fleettally.telemetry import INTERNAL_DOMAINS_PATTERN

COARSE_STEP = timedelta(minutes=30)


def subscriptions_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscription series per customer and hour over trailing 1-hour and 3-hour windows."""
    return breakdowns.subscriptions_by_customer(load_readings(spark, data_dir))


def adopting_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's subscription series that have a server and an optional package.

    Counts cover a trailing 3-hour window, evaluated hourly.
    """
    return breakdowns.adopting_by_customer(load_readings(spark, data_dir))


def installs_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clusters per customer, optional release and hour over a trailing 3-hour window."""
    return breakdowns.installs_by_customer(load_readings(spark, data_dir))


def live_names_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct live server and optional release names per cluster and hour."""
    return breakdowns.live_names_by_cluster(load_readings(spark, data_dir))


def clusters_by_server_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clusters per live server version and hour."""
    return breakdowns.clusters_by_server_version(load_readings(spark, data_dir))


def series_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count installed server and optional package series per cluster and hour."""
    return breakdowns.series_by_cluster(load_readings(spark, data_dir))


def server_version_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the time steps per hour in which a cluster ran each server version."""
    return breakdowns.server_version_steps(load_readings(spark, data_dir))


def stepwise_fleet_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean cores, nodes and memory for clusters with and without a server."""
    return breakdowns.stepwise_fleet_means(load_readings(spark, data_dir))


def coarse_stepwise_fleet_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``stepwise_fleet_means`` from readings downsampled to two steps per hour."""
    return breakdowns.stepwise_fleet_means(
        downsample_steps(load_readings(spark, data_dir), COARSE_STEP)
    )


def instant_customer_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription, adoption and install counts per customer at each hour boundary."""
    return breakdowns.instant_customer_breakdowns(load_readings(spark, data_dir))


def instant_fleet_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live release counts, server version counts and mean cores at each hour boundary."""
    return breakdowns.instant_fleet_breakdowns(load_readings(spark, data_dir))


def breakdown_report(
    spark: SparkSession,
    data_dir: str,
    date: str | None = None,
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
) -> DataFrame:
    """Return all 12 breakdowns as of the start of ``date`` (default: each valid requested date)."""
    period_ends = (
        get_requested_periods(REPORT_REQUESTS.load(spark, data_dir))
        if date is None
        else date
    )
    return breakdowns.breakdown_report(
        load_readings(spark, data_dir), period_ends, excluded_domains
    )
