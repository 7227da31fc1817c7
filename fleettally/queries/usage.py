"""Queries on resource usage."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.plans import usage
from fleettally.plans.gauges import pivot_gauges, hourly_gauges
from fleettally.plans.presence import hourly_customers
from fleettally.queries.inputs import load_readings


def customer_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute core-hours, node-hours, memory-hours and peak cores per customer and week."""
    readings = load_readings(spark, data_dir)
    gauges = pivot_gauges(readings, list(usage.FOOTPRINT_MEASURES.values()))
    return usage.customer_footprint(hourly_customers(readings), gauges)


def capacity_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, 95th percentile and peak CPU utilization of each cluster."""
    return usage.capacity_headroom(load_readings(spark, data_dir))


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster-hours where usage exceeds twice the cluster's rolling median."""
    return usage.usage_spikes(hourly_gauges(load_readings(spark, data_dir)))
