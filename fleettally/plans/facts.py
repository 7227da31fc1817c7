"""Hourly fact table that combines presence and gauge data for analyses that need both.

It is built with one scan and one large shuffle, which avoids joining the two datasets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.functions.periods import week_end
from fleettally.operators.readings import SERIES_KEYS, is_gauge
from fleettally.operators.resample import aggregate_series_by_hour
from fleettally.plans.gauges import gauge_aggregates
from fleettally.plans.presence import (
    CLUSTER_HOUR_KEYS,
    PRESENCE_METRICS,
    hourly_cohorts,
    is_presence_reading,
    presence_keys,
    presence_mask_aggregates,
)
from fleettally.telemetry import GAUGES, INTERNAL_DOMAINS_PATTERN

FACT_KEYS = ("cluster_id", "hour_end", "email_domain", "name")
FACTS_SCHEMA = ", ".join(
    [
        "hour_end timestamp, cluster_id string, email_domain string, name string",
        "is_server boolean, subscribed int, installed int, retired int",
        *[f"{measure} double" for measure in GAUGES],
    ]
)


def is_fact(
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
    measures: Sequence[str] = tuple(GAUGES),
) -> Column:
    """Return a predicate matching presence readings and readings of the gauge ``measures``."""
    gauges = {measure: GAUGES[measure] for measure in measures}
    metrics = [*PRESENCE_METRICS, *[gauge.metric for gauge in gauges.values()]]
    return F.col("metric").isin(metrics) & (
        is_gauge(gauges) | is_presence_reading(excluded_domains)
    )


def build_hourly_facts(
    readings: DataFrame,
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
    measures: Sequence[str] = tuple(GAUGES),
) -> DataFrame:
    """Return hourly presence, as in ``build_hourly_presence``, with a column per gauge measure.

    Each cluster-hour's gauge values are stored in the single row with a null domain and name.
    """
    return _aggregate_facts(
        readings.filter(is_fact(excluded_domains, measures)), measures
    )


def build_facts_with_activity(
    readings: DataFrame, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Return the hourly facts, plus one null-cluster row for each hour with non-fact readings."""
    is_fact_row = F.col("is_fact")
    masked_keys = {
        name: F.when(is_fact_row, F.col(name))
        for name in ("metric", "cluster_id", *SERIES_KEYS)
    }
    flagged_readings = readings.withColumn("is_fact", is_fact(excluded_domains))
    return _aggregate_facts(flagged_readings.withColumns(masked_keys), tuple(GAUGES))


def build_cohort_hours(
    facts: DataFrame, keys: Sequence[str] = CLUSTER_HOUR_KEYS
) -> DataFrame:
    """Return one row per external cluster-hour, with its cohort flags and gauge values."""
    return hourly_cohorts(
        facts, keys, carry=[name for name in facts.columns if name in GAUGES]
    )


def build_weekly_cohort_hours(
    readings: DataFrame, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Build cohort hours from ``readings`` and add a ``week_end`` column."""
    cohort_hours = build_cohort_hours(build_hourly_facts(readings, excluded_domains))
    return cohort_hours.withColumn("week_end", week_end("hour_end"))


def _aggregate_facts(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    keys = presence_keys()
    return (
        aggregate_series_by_hour(
            readings.withColumns(keys), ["metric", "cluster_id", *keys]
        )
        .groupBy(*CLUSTER_HOUR_KEYS, *keys)
        .agg(*presence_mask_aggregates(), *gauge_aggregates(measures))
    )
