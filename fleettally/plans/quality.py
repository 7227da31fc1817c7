"""Data quality checks on each sender's raw samples: invalid, late, duplicate and conflicting rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.functions.labels import label
from fleettally.functions.numbers import is_finite
from fleettally.functions.periods import shift_timestamp, utc_date
from fleettally.operators.readings import SERIES_KEYS, with_series_keys
from fleettally.telemetry import CLUSTER_LABEL

ALLOWED_LATENESS = timedelta(minutes=10)


def is_late(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Return whether a sample arrived more than ``allowed_lateness`` after its event time."""
    return F.col("received_at") > shift_timestamp("ts", allowed_lateness)


def telemetry_quality_audit(samples: DataFrame) -> DataFrame:
    """Count each sender's invalid, late, duplicate and conflicting samples per UTC date.

    Samples are first pre-aggregated per series and day into counts and distinct timestamp-value
    pairs. This avoids skew by spreading even the busiest sender over all tasks, and shuffles little
    more than a timestamp and a value for each distinct sample.
    """
    value = F.col("value")
    quality_checks = {
        "no_cluster": label(CLUSTER_LABEL).isNull(),
        "null_values": value.isNull(),
        "nonfinite_values": ~is_finite(value),
        "negative_values": is_finite(value) & (value < 0),
        "late_rows": is_late(),
    }
    daily_series_stats = (
        with_series_keys(samples)
        .groupBy(*SERIES_KEYS, "sender_id", utc_date("ts").alias("sample_date"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ],
            F.max(F.unix_micros("received_at") - F.unix_micros("ts")).alias("delay"),
            F.sort_array(F.collect_set(F.struct("ts", "value"))).alias("sent"),
        )
    )

    def conflicts_with_previous(sample: Column, index: Column) -> Column:
        previous = F.get("sent", index - 1)
        return previous["ts"].eqNullSafe(sample["ts"]) & (
            previous["value"] != sample["value"]
        )

    return daily_series_stats.groupBy("sender_id", "sample_date").agg(
        *[
            F.sum(count_col).alias(count_col)
            for count_col in ("row_count", *quality_checks)
        ],
        (F.max("delay") / 1_000_000).alias("max_delay_seconds"),
        (F.sum("row_count") - F.sum(_count_distinct_timestamps(F.col("sent")))).alias(
            "repeated_rows"
        ),
        F.sum(
            _count_distinct_timestamps(F.filter("sent", conflicts_with_previous))
        ).alias("conflicts"),
    )


def _count_distinct_timestamps(samples: Column) -> Column:
    return F.size(F.array_distinct(samples["ts"]))
