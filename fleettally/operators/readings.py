"""Build readings: valid samples with their series keys and labels as top-level columns.

Nearly every analysis starts from readings. They require only a filter and a projection, so
Spark can prune unused columns and push filters down to the scan.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.functions.labels import label, label_set, is_full_match, sorted_labels
from fleettally.telemetry import (
    CLUSTER_LABEL,
    INSTALL_ABNORMAL,
    INSTALL_SUCCEEDED,
    INTERNAL_DOMAINS_PATTERN,
    RETIRING_REASONS,
    SUBSCRIPTION,
    Gauge,
)

SERIES_KEYS = ("series_high", "series_low")
SERIES_SCHEMA = "series_high bigint, series_low bigint"
PROMOTED_LABELS = ("name", "version", "reason", "email_domain")


def series_fingerprint(labels_column: str) -> dict[str, Column]:
    """Hash the metric and a column of key-sorted labels into the ``SERIES_KEYS`` columns."""
    high_key, low_key = SERIES_KEYS
    return {
        high_key: F.xxhash64("metric", labels_column),
        low_key: F.xxhash64(labels_column, "metric"),
    }


def with_series_keys(samples: DataFrame) -> DataFrame:
    """Add the ``SERIES_KEYS`` columns, a 128-bit fingerprint of the metric and the label set.

    Label sets can be kilobytes long. Grouping by two longs instead keeps shuffles small and sorts
    cheap, and with 128 bits the collision risk is negligible even for trillions of series.
    """
    return (
        samples.withColumn("entries", sorted_labels(F.col("labels")))
        .withColumns(series_fingerprint("entries"))
        .drop("entries")
    )


def with_label_set(df: DataFrame) -> DataFrame:
    """Add ``label_set``: the present labels as comma-separated ``key=value`` pairs in key order."""
    return (
        df.withColumn("entries", sorted_labels(F.col("labels")))
        .withColumn("label_set", label_set("entries"))
        .drop("entries")
    )


def rejection_reason() -> Column:
    """Return ``no_cluster`` or ``no_value`` for an invalid raw sample, or null for a valid one."""
    no_cluster = label(CLUSTER_LABEL).isNull()
    no_value = F.col("value").isNull()
    return F.when(no_cluster, "no_cluster").when(no_value, "no_value")


def to_readings(samples: DataFrame) -> DataFrame:
    """Filter to valid samples and add ``cluster_id``, ``PROMOTED_LABELS`` and ``SERIES_KEYS``."""
    cluster_id = F.col("labels")[CLUSTER_LABEL]
    valid_samples = samples.filter(F.col("value").isNotNull() & (cluster_id != ""))
    label_columns = {key: label(key) for key in PROMOTED_LABELS}
    return with_series_keys(valid_samples).withColumns(
        {"cluster_id": cluster_id, **label_columns}
    )


def column_of_label(key: str) -> str:
    """Return the column name for a label key."""
    return "cluster_id" if key == CLUSTER_LABEL else key


def with_labels(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Add a column for each label in ``keys``, null where the label is absent."""
    return df.withColumns({column_of_label(key): label(key) for key in keys})


def is_external_subscription(
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
) -> Column:
    """Match subscription readings for external customers. A null domain counts as external."""
    is_excluded = is_full_match(F.col("email_domain"), excluded_domains)
    return (F.col("metric") == SUBSCRIPTION) & (
        F.col("email_domain").isNull() | ~is_excluded
    )


def is_package_report() -> Column:
    """Match readings about a package, whether it is installed, faulty or being replaced."""
    return F.col("metric").isin(INSTALL_SUCCEEDED, INSTALL_ABNORMAL)


def is_install_report() -> Column:
    """Match install status readings. A value above 0 means that ``name`` is installed."""
    return F.col("metric") == INSTALL_SUCCEEDED


def is_retirement() -> Column:
    """Match readings that mark ``name`` as being replaced, regardless of value. Never null."""
    has_retiring_reason = F.col("reason").isNotNull() & F.col("reason").isin(
        *RETIRING_REASONS
    )
    return (F.col("metric") == INSTALL_ABNORMAL) & has_retiring_reason


def is_gauge(gauges: Mapping[str, Gauge]) -> Column:
    """Match readings whose metric belongs to one of ``gauges``."""
    return F.col("metric").isin([gauge.metric for gauge in gauges.values()])


def gauge_name(gauges: Mapping[str, Gauge]) -> Column:
    """Look up the gauge name for each row's metric in ``gauges``."""
    return _lookup_by_metric({gauge.metric: name for name, gauge in gauges.items()})


def get_gauge_divisor(gauges: Mapping[str, Gauge]) -> Column:
    """Look up the unit divisor for each row's metric in ``gauges``."""
    return _lookup_by_metric({gauge.metric: gauge.unit for gauge in gauges.values()})


def _lookup_by_metric(values_by_metric: Mapping[str, str | int]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("metric") == key, value)
            for key, value in values_by_metric.items()
        ]
    )
