"""CPU, node and memory usage per cluster and hour.

An hourly value sums a cluster's series at each step and averages over the steps present. This
equals the sum of all points divided by the number of distinct steps, so one aggregation is enough.
A single NaN or infinite point invalidates the hourly value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.functions.numbers import finite_or_null, non_negative_or_null
from fleettally.operators.readings import gauge_name, get_gauge_divisor, is_gauge
from fleettally.operators.resample import aggregate_series_by_hour
from fleettally.plans.presence import CLUSTER_HOUR_KEYS
from fleettally.telemetry import GAUGES

HOURLY_GAUGES_SCHEMA = "hour_end timestamp, cluster_id string, measure string, value double, step_count bigint"
RESOURCES = ("cpu", "ram")

# For these measures, a negative hourly value indicates an error in the underlying counter.
_NON_NEGATIVE_MEASURES = ("clusters_cpu", "workload_cpu")


def hourly_gauges(readings: DataFrame) -> DataFrame:
    """Return one row per cluster, hour and ``measure`` with a finite ``value`` and its ``step_count``."""
    return aggregate_hourly_gauges(readings).filter(F.col("value").isNotNull())


def aggregate_hourly_gauges(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate gauges like ``hourly_gauges``, but keep non-finite hours with a null value.

    ``aggregates`` are evaluated over each hour's ``aggregate_series_by_hour`` rows and added as columns.
    """
    step_count = F.bit_count(F.bit_or("seen"))
    return (
        aggregate_series_by_hour(
            readings.filter(is_gauge(GAUGES)), ["metric", "cluster_id"]
        )
        .groupBy(*CLUSTER_HOUR_KEYS, gauge_name(GAUGES).alias("measure"))
        .agg(
            finite_or_null(
                F.sum(F.col("total") / get_gauge_divisor(GAUGES)) / step_count
            ).alias("value"),
            step_count.cast("long").alias("step_count"),
            *aggregates,
        )
    )


def pivot_gauges(
    readings: DataFrame, measures: Sequence[str] = tuple(GAUGES)
) -> DataFrame:
    """Return one row per cluster-hour with a column per measure, null if missing or non-finite."""
    gauge_readings = readings.filter(
        is_gauge({measure: GAUGES[measure] for measure in measures})
    )
    hourly_series = aggregate_series_by_hour(gauge_readings, ["metric", "cluster_id"])
    return hourly_series.groupBy(*CLUSTER_HOUR_KEYS).agg(*gauge_aggregates(measures))


def gauge_aggregates(measures: Sequence[str]) -> list[Column]:
    """Return an aggregate for each measure's hourly value over ``aggregate_series_by_hour`` rows."""

    def aggregate_measure(measure: str) -> Column:
        metric, divisor = GAUGES[measure]
        total, step_mask = (
            F.when(F.col("metric") == metric, F.col(name)) for name in ("total", "seen")
        )
        return finite_or_null(
            F.sum(total) / divisor / F.bit_count(F.bit_or(step_mask))
        ).alias(measure)

    return list(map(aggregate_measure, measures))


def cluster_means(gauges: DataFrame) -> DataFrame:
    """Average each measure column from ``pivot_gauges`` per cluster, ignoring negative values."""
    measures = [name for name in gauges.columns if name in GAUGES]
    return gauges.groupBy("cluster_id").agg(
        *[
            F.avg(non_negative_or_null(F.col(measure))).alias(measure)
            for measure in measures
        ]
    )


def null_if_invalid(measure: str) -> Column:
    """Return the measure column with negative CPU values set to null; other measures are unchanged."""
    return (
        non_negative_or_null(F.col(measure))
        if measure in _NON_NEGATIVE_MEASURES
        else F.col(measure)
    )


def utilization(resource: str) -> Column:
    """Return the ratio of workload to cluster ``cpu`` or ``ram`` usage; null if cluster usage is zero."""
    return F.try_divide(
        null_if_invalid(f"workload_{resource}"), null_if_invalid(f"clusters_{resource}")
    )


def hourly_utilization(readings: DataFrame) -> DataFrame:
    """Return workload usage, cluster usage and their ratio per cluster, hour and resource."""
    measures = [
        f"{scope}_{resource}"
        for resource in RESOURCES
        for scope in ("workload", "clusters")
    ]
    utilization_structs = [
        F.struct(
            F.lit(resource).alias("resource"),
            F.col(f"workload_{resource}").alias("workload_value"),
            F.col(f"clusters_{resource}").alias("cluster_value"),
            utilization(resource).alias("utilization"),
        )
        for resource in RESOURCES
    ]
    return (
        pivot_gauges(readings, measures)
        .select(*CLUSTER_HOUR_KEYS, F.inline(F.array(*utilization_structs)))
        .filter(F.col("utilization").isNotNull())
    )
