"""Hourly measures from one point-in-time snapshot per hour, a cheap approximation of the full hour."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.functions.packages import is_optional_name, is_server_name
from fleettally.functions.periods import (
    STEP,
    day_end,
    hour_end,
    timestamp_literal,
    shift_timestamp,
    week_end,
)
from fleettally.plans.gauges import hourly_gauges
from fleettally.plans.presence import CLUSTER_HOUR_KEYS, build_hourly_presence
from fleettally.telemetry import INTERNAL_DOMAINS_PATTERN

# A report's last snapshot is taken this long before the report ends.
REPORT_END_OFFSET = timedelta(seconds=1)

# Smaller differences are floating-point noise and are treated as zero error.
_ERROR_TOLERANCE = 0.000001


def select_snapshot_readings(
    readings: DataFrame, report_end: datetime | None = None
) -> DataFrame:
    """Select the readings in each snapshot's lookback window, shifted into the hour's last step.

    Computing any hourly measure on the result gives that measure's snapshot. The snapshot time is
    the end of the hour, or ``REPORT_END_OFFSET`` earlier at ``report_end``, which defaults to the
    end of every week.
    """
    last_hour_end = (
        week_end("ts") if report_end is None else timestamp_literal(report_end)
    )
    shifted_ts = shift_timestamp(
        "ts", REPORT_END_OFFSET, (hour_end("ts") == last_hour_end).cast("int")
    )
    in_lookback = (shifted_ts <= hour_end("ts")) & (
        shift_timestamp(shifted_ts, STEP) > hour_end("ts")
    )
    return readings.filter(in_lookback).withColumn("ts", shifted_ts)


def point_presence(
    readings: DataFrame, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Return hourly snapshots of the five presence measures. Labels that don't apply are null."""
    is_installed = F.col("installed") != 0
    is_retired = F.col("retired") != 0
    measures = F.array(
        _build_measure_struct(
            "email_clusters", F.col("subscribed") != 0, "email_domain"
        ),
        _build_measure_struct(
            "server_operators", is_installed & is_server_name(), "name", "version"
        ),
        _build_measure_struct(
            "csv_operators", is_installed & is_optional_name(), "name"
        ),
        _build_measure_struct("retired_operators", is_retired, "name"),
        _build_measure_struct(
            "server_retired", is_retired & is_server_name(), "name", "version"
        ),
    )
    return (
        build_hourly_presence(
            select_snapshot_readings(readings), excluded_domains, ["name", "version"]
        )
        .select(*CLUSTER_HOUR_KEYS, F.inline(measures))
        .filter(F.col("measure").isNotNull())
        .select("hour_end", "measure", "cluster_id", "email_domain", "name", "version")
        .distinct()
    )


def point_gauges(readings: DataFrame) -> DataFrame:
    """Return hourly snapshots of the five gauge measures."""
    return hourly_gauges(select_snapshot_readings(readings)).drop("step_count")


def point_fallback_error(readings: DataFrame) -> DataFrame:
    """Compare the coverage and accuracy of snapshots against hourly means, per day and measure."""
    hourly_means = hourly_gauges(readings).withColumnRenamed("value", "full")
    snapshots = point_gauges(readings).withColumnRenamed("value", "point")
    abs_diff = F.abs(F.col("point") - F.col("full"))
    abs_error = F.when(abs_diff < _ERROR_TOLERANCE, 0.0).otherwise(abs_diff)
    return (
        hourly_means.join(snapshots, [*CLUSTER_HOUR_KEYS, "measure"], "full")
        .groupBy(day_end("hour_end").alias("day_end"), "measure")
        .agg(
            F.count(abs_error).alias("both_count"),
            F.count_if(F.col("point").isNull()).alias("range_only"),
            F.count_if(F.col("full").isNull()).alias("point_only"),
            F.avg(abs_error).alias("mean_abs_error"),
            F.max(abs_error).alias("max_abs_error"),
        )
    )


def _build_measure_struct(measure: str, condition: Column, *label_keys: str) -> Column:
    label_cols = [
        (F.col(key) if key in label_keys else F.lit(None).cast("string")).alias(key)
        for key in ("email_domain", "name", "version")
    ]
    return F.struct(F.when(condition, measure).alias("measure"), *label_cols)
