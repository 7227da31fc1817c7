"""Hourly per-cluster queries and their point-in-time fallbacks."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.plans import gauges, presence, snapshots
from fleettally.queries.inputs import load_readings


def hourly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return external clusters and their customers per hour."""
    return presence.hourly_customers(load_readings(spark, data_dir))


def hourly_package_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return package servers per cluster and hour, flagging those being replaced."""
    return presence.hourly_package_servers(load_readings(spark, data_dir))


def hourly_optional_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return optional packages per cluster and hour, flagging those being replaced."""
    return presence.hourly_optional_packages(load_readings(spark, data_dir))


def hourly_retired_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the releases being replaced per cluster and hour."""
    return presence.hourly_retired_packages(load_readings(spark, data_dir))


def hourly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly flags for external clusters running a live server or live optional packages."""
    return presence.hourly_cohorts(
        presence.build_hourly_presence(load_readings(spark, data_dir))
    )


def hourly_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU, node and memory gauges per cluster and hour."""
    return gauges.hourly_gauges(load_readings(spark, data_dir))


def hourly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the workload share of CPU and memory usage per cluster and hour."""
    return gauges.hourly_utilization(load_readings(spark, data_dir))


def point_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, servers, packages and retirements from one snapshot per hour."""
    return snapshots.point_presence(load_readings(spark, data_dir))


def point_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU, node and memory gauges from one snapshot per hour."""
    return snapshots.point_gauges(load_readings(spark, data_dir))


def point_fallback_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of hourly snapshots against full hourly means, per day and measure."""
    return snapshots.point_fallback_error(load_readings(spark, data_dir))
