"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.jobs.extracts import export_reach_sketches
from fleettally.plans import sketches
from fleettally.plans.facts import build_weekly_cohort_hours
from fleettally.queries.inputs import load_readings
from fleettally.session import new_work_dir
from fleettally.sources.tables import METRIC_SAMPLES


def approx_package_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly cluster and customer counts per package from stored sketches."""
    daily_sketches = export_reach_sketches(
        load_readings(spark, data_dir), new_work_dir(spark, "reach")
    )
    return sketches.estimate_package_reach(daily_sketches)


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate series cardinality and distinct value counts per metric and label."""
    return sketches.series_cardinality(METRIC_SAMPLES.load(spark, data_dir))


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of hourly resource usage per week and cohort."""
    return sketches.compute_usage_percentiles(
        build_weekly_cohort_hours(load_readings(spark, data_dir))
    )


def approx_heavy_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: label values that occur in at least 2% of a metric's rows."""
    return sketches.find_frequent_label_values(METRIC_SAMPLES.load(spark, data_dir))
