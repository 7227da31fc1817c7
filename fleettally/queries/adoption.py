"""Package adoption and version queries."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.jobs.extracts import export_dashboard, export_stage_transitions
from fleettally.plans import adoption, presence, stages, versions
from fleettally.queries.hourly import (
    hourly_cohorts,
    hourly_customers,
    hourly_optional_packages,
)
from fleettally.queries.inputs import load_readings
from fleettally.session import new_work_dir
from fleettally.telemetry import INTERNAL_DOMAINS_PATTERN


def top_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most widely adopted optional packages per week."""
    return adoption.top_packages(
        presence.build_weekly_external_packages(load_readings(spark, data_dir))
    )


def adoption_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return daily adoption at fleet, package and package version grain."""
    return export_dashboard(
        load_readings(spark, data_dir), new_work_dir(spark, "dashboard")
    )


def package_customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers each package gained, retained and lost week over week."""
    return adoption.package_customer_churn(
        presence.build_weekly_external_presence(load_readings(spark, data_dir))
    )


def cluster_adoption_flow(
    spark: SparkSession, data_dir: str, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Count the clusters in each adoption stage transition per week."""
    readings = load_readings(spark, data_dir)
    output_dir = new_work_dir(spark, "stages")
    return stages.count_stage_transitions(
        export_stage_transitions(readings, output_dir, excluded_domains)
    )


def cluster_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and optional package use for each daily cohort of new server clusters."""
    return adoption.cluster_retention(hourly_cohorts(spark, data_dir))


def package_co_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of co-installed packages with their lift."""
    return adoption.package_co_installs(
        presence.installs(load_readings(spark, data_dir))
    )


def package_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of co-installed packages, with no limit on set size."""
    return adoption.package_bundles(presence.installs(load_readings(spark, data_dir)))


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group email domains into connected components linked by shared or transferred clusters."""
    return adoption.customer_groups(hourly_customers(spark, data_dir))


def package_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all upgrades and rollbacks of optional packages per cluster."""
    return versions.package_version_changes(hourly_optional_packages(spark, data_dir))


def numeric_version_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many versions each install is behind, using numeric version order."""
    return versions.numeric_version_lag(
        presence.installs(load_readings(spark, data_dir))
    )


def upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path of observed upgrades from each version to the newest."""
    return versions.upgrade_paths(hourly_optional_packages(spark, data_dir))


def install_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's share of faulty clusters and its most common failure reason."""
    return versions.install_failure_rates(load_readings(spark, data_dir))
