"""Queries for the report's KPI groups and their underlying tables, for every week in the data."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.plans import figures
from fleettally.plans.facts import build_weekly_cohort_hours
from fleettally.plans.figures import RESOURCE_KPIS
from fleettally.plans.presence import (
    installs,
    get_live_servers,
    build_weekly_cohorts,
    build_weekly_external_presence,
)
from fleettally.queries.inputs import load_readings
from fleettally.session import materialize


def customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers, adopting customers and customer-package pairs per week."""
    external_presence = build_weekly_external_presence(load_readings(spark, data_dir))
    return figures.customer_counts(
        materialize(figures.build_server_cluster_usage(external_presence))
    )


def customer_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optional packages that each customer runs, by week."""
    return figures.customer_packages(
        build_weekly_external_presence(load_readings(spark, data_dir))
    )


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clusters in each cohort, by week."""
    return figures.cohort_sizes(build_weekly_cohorts(load_readings(spark, data_dir)))


def cluster_resource_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arithmetic and halving means per week, cohort, cluster and measure."""
    return figures.cluster_resource_means(
        build_weekly_cohort_hours(load_readings(spark, data_dir))
    )


def fleet_resource_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fourteen weekly means of CPU, nodes, memory and workload utilization."""
    cohort_hours = build_weekly_cohort_hours(load_readings(spark, data_dir))
    return figures.compute_cohort_kpis(cohort_hours).select("week_end", *RESOURCE_KPIS)


def server_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count external clusters by the highest live server version that they ran each week."""
    return figures.server_version_counts(
        get_live_servers(load_readings(spark, data_dir))
    )


def server_version_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the server version counts to one row per week and one column per version."""
    return figures.pivot_server_version_counts(server_version_counts(spark, data_dir))


def cluster_package_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest version of each live optional package per external cluster and week."""
    return figures.cluster_package_versions(installs(load_readings(spark, data_dir)))


def version_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of clusters across each package's versions, by week."""
    return figures.version_distribution(cluster_package_versions(spark, data_dir))


def latest_version_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly percentage of installs on their package's latest version."""
    return figures.latest_version_share(cluster_package_versions(spark, data_dir))


def packages_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean optional package count per cluster and the four size buckets, by week."""
    return figures.packages_per_cluster(cluster_package_versions(spark, data_dir))
