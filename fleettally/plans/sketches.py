"""Approximate aggregates from bounded-size mergeable sketches, where exact ones are too costly."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.functions.periods import day_end, week_end
from fleettally.operators.readings import SERIES_KEYS, with_series_keys
from fleettally.plans.figures import unpivot_cohort_measures
from fleettally.plans.holdings import build_cluster_usage, build_customer_usage
from fleettally.session import materialize
from fleettally.telemetry import GAUGES

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# A frequent-items sketch tracking n values has a count error below factor * row count / n.
_COUNT_ERROR_FACTOR = 3.5


def build_daily_reach_sketches(external_presence: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct ``clusters`` and ``customers`` per package and day."""
    presence_with_day = external_presence.withColumn("day_end", day_end("hour_end"))
    customer_usage = build_customer_usage(
        materialize(build_cluster_usage(presence_with_day, "day_end")), "day_end"
    )
    installs = customer_usage.filter(F.col("package").isNotNull())
    return installs.groupBy("package", "day_end").agg(
        F.hll_sketch_agg("cluster_id", HLL_PRECISION).alias("clusters"),
        F.hll_sketch_agg("email_domain", HLL_PRECISION).alias("customers"),
    )


def estimate_package_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each package's clusters and customers per day and, by merging sketches, per week."""
    period_ends = F.create_map(
        F.lit("day"), F.col("day_end"), F.lit("week"), week_end("day_end")
    )
    return (
        daily_sketches.select("*", F.explode(period_ends).alias("period", "period_end"))
        .groupBy("period", "period_end", "package")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("clusters")).alias(
                "cluster_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
        )
    )


def series_cardinality(samples: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series and values for each metric and label."""

    def approx_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_PRECISION))

    return (
        _explode_labels(with_series_keys(samples))
        .groupBy("metric", "label_key")
        .agg(
            F.count("*").alias("row_count"),
            approx_distinct(SERIES_KEYS[0]).alias("series_estimate"),
            approx_distinct("label_value").alias("value_estimate"),
        )
    )


def find_frequent_label_values(
    samples: DataFrame, min_share: float = 0.02, tolerance: float = 0.005
) -> DataFrame:
    """Find all label values that appear on at least ``min_share`` of their metric's rows.

    The result may include less frequent values, but none below ``min_share - tolerance``.
    """
    threshold = min_share - tolerance / 2
    top_k = int(1 / threshold) + 1
    max_items_tracked = max(top_k, math.ceil(_COUNT_ERROR_FACTOR / (tolerance / 2)))
    top_values = F.call_function(
        "approx_top_k", F.col("label_value"), F.lit(top_k), F.lit(max_items_tracked)
    )
    metric_totals = samples.groupBy("metric").agg(F.count("*").alias("metric_rows"))
    return (
        _explode_labels(samples)
        .groupBy("metric", "label_key")
        .agg(top_values.alias("frequent"))
        .select(
            "metric",
            "label_key",
            F.inline("frequent").alias("label_value", "row_estimate"),
        )
        .join(metric_totals, "metric")
        .filter(F.col("row_estimate") >= threshold * F.col("metric_rows"))
    )


def compute_usage_percentiles(cohort_hours: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 per week, cohort and measure from ``build_cohort_hours`` output."""
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        unpivot_cohort_measures(cohort_hours, ["week_end"], list(GAUGES))
        .groupBy("week_end", "cohort", "measure")
        .agg(
            F.count("*").alias("cluster_hours"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def _explode_labels(samples: DataFrame) -> DataFrame:
    exploded = samples.select(
        "*", F.explode("labels").alias("label_key", "label_value")
    )
    return exploded.filter(F.col("label_value") != "")
