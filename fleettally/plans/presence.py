"""Hourly presence of customers, package servers and optional packages on each cluster.

Within an hour, a name is *installed* if it has a value above 0 at any step, *retired* if it has a
retirement at any step, and *live* if it is installed and not retired. Each hour is evaluated
independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettally.functions.packages import (
    is_optional_name,
    is_server_name,
    package_name,
    package_version,
)
from fleettally.functions.periods import hour_end, week_end
from fleettally.functions.steps import union_steps_if
from fleettally.operators.readings import (
    SERIES_KEYS,
    is_external_subscription,
    is_install_report,
    is_package_report,
    is_retirement,
)
from fleettally.operators.resample import compute_presence_masks, compute_series_masks
from fleettally.telemetry import (
    INSTALL_ABNORMAL,
    INSTALL_SUCCEEDED,
    INTERNAL_DOMAINS_PATTERN,
    SERVER_PREFIX,
    SUBSCRIPTION,
)

CLUSTER_HOUR_KEYS = ("hour_end", "cluster_id")
PRESENCE_METRICS = (SUBSCRIPTION, INSTALL_SUCCEEDED, INSTALL_ABNORMAL)


def is_presence_reading(excluded_domains: str = INTERNAL_DOMAINS_PATTERN) -> Column:
    """Return whether a reading is an external subscription, an install report or a retirement."""
    # The metric filter is logically redundant, but only this form is pushed down to the Parquet scan.
    return F.col("metric").isin(*PRESENCE_METRICS) & (
        is_external_subscription(excluded_domains)
        | is_install_report()
        | is_retirement()
    )


def build_hourly_presence(
    readings: DataFrame,
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
    by: Sequence[str] = ("name",),
) -> DataFrame:
    """Aggregate subscriptions, installs and retirements per cluster and hour in a single scan.

    There is one row for each external ``email_domain`` and one for each combination of the ``by``
    labels, regardless of how many machines or namespaces report it. Four step bitmasks record when
    the cluster was ``subscribed``, and when the name was ``reported`` with any value, ``installed``
    and ``retired``. ``is_server`` distinguishes server names from optional ones, and is null for
    rows without a name.
    """
    key_cols = presence_keys(by)
    # Only installs depend on values, so the other series can be merged up front.
    series_cols = {
        key: F.when(is_install_report(), F.col(key)).otherwise(0) for key in SERIES_KEYS
    }
    filtered = readings.filter(is_presence_reading(excluded_domains)).withColumns(
        {**series_cols, **key_cols}
    )
    return (
        compute_series_masks(filtered, ["metric", "cluster_id", *key_cols])
        .groupBy(*CLUSTER_HOUR_KEYS, *key_cols)
        .agg(*presence_mask_aggregates())
    )


def presence_keys(by: Sequence[str] = ("name",)) -> dict[str, Column]:
    """Return the grouping keys within a cluster-hour, nulling labels that don't apply to a metric."""
    return {
        "email_domain": F.when(F.col("metric") == SUBSCRIPTION, F.col("email_domain")),
        "is_server": F.when(
            is_package_report(), F.col("name").startswith(SERVER_PREFIX)
        ),
        **{key: F.when(is_package_report(), F.col(key)) for key in by},
    }


def presence_mask_aggregates() -> list[Column]:
    """Return the aggregates that combine per-series bitmasks into the four presence bitmasks."""
    metric, seen_mask = F.col("metric"), F.col("seen")
    return [
        union_steps_if(metric == SUBSCRIPTION, seen_mask).alias("subscribed"),
        union_steps_if(metric == INSTALL_SUCCEEDED, seen_mask).alias("reported"),
        union_steps_if(metric == INSTALL_SUCCEEDED, F.col("positive")).alias(
            "installed"
        ),
        union_steps_if(metric == INSTALL_ABNORMAL, seen_mask).alias("retired"),
    ]


def build_package_presence(
    readings: DataFrame, by: Sequence[str] = ("name",)
) -> DataFrame:
    """Build hourly presence from installs and retirements only, for all clusters."""
    package_readings = readings.filter(is_package_report())
    return build_hourly_presence(package_readings, by=by).drop(
        "email_domain", "subscribed"
    )


def hourly_customers(
    readings: DataFrame, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Return the external clusters and their customers per hour. A missing domain is null."""
    return (
        readings.filter(is_external_subscription(excluded_domains))
        .select(hour_end("ts").alias("hour_end"), "cluster_id", "email_domain")
        .distinct()
    )


def hourly_package_servers(readings: DataFrame) -> DataFrame:
    """Return installed server names and versions, ``retired`` if that exact pair is being replaced."""
    presence = build_package_presence(
        readings.filter(is_server_name()), ["name", "version"]
    )
    return presence.filter(_is_installed()).select(
        *CLUSTER_HOUR_KEYS, "name", "version", _is_retired().alias("retired")
    )


def hourly_optional_packages(readings: DataFrame) -> DataFrame:
    """Return installed optional names, split into package and version, with a ``retired`` flag."""
    presence = build_package_presence(readings.filter(is_optional_name()))
    return presence.filter(_is_installed()).select(
        *CLUSTER_HOUR_KEYS,
        "name",
        package_name().alias("package"),
        package_version().alias("version"),
        _is_retired().alias("retired"),
    )


def hourly_retired_packages(readings: DataFrame) -> DataFrame:
    """Return the names being replaced, installed or not, with their count of retirement steps."""
    retired = compute_presence_masks(
        readings.filter(is_retirement()), ["cluster_id", "name", "version"]
    )
    return retired.select(
        *CLUSTER_HOUR_KEYS,
        "name",
        "version",
        is_server_name().alias("is_server"),
        F.bit_count("seen").cast("long").alias("step_count"),
    )


def hourly_cohorts(
    presence: DataFrame,
    keys: Sequence[str] = CLUSTER_HOUR_KEYS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per external cluster-hour with its two cohort flags.

    ``in_server`` requires a live package server. ``in_optional`` requires a live optional package
    and an installed package server, even a retired one, so neither cohort is a subset of the other.
    ``carry`` lists columns to pass through; each must be set in at most one row per cluster-hour.
    """
    has_live_optional = F.bool_or(is_install())
    return (
        presence.groupBy(*keys)
        .agg(
            F.bool_or(is_customer()).alias("external"),
            F.bool_or(_is_server() & _is_live()).alias("in_server"),
            (has_live_optional & F.bool_or(_is_server() & _is_installed())).alias(
                "in_optional"
            ),
            *[F.max(column).alias(column) for column in carry],
        )
        .filter("external")
        .drop("external")
    )


def build_external_presence(
    presence: DataFrame, keys: Sequence[str] = CLUSTER_HOUR_KEYS
) -> DataFrame:
    """Filter presence rows to external cluster-hours and add cluster-hour-level flags.

    ``has_server`` and ``has_optional`` indicate that a name of that type is installed, retired or
    not. Each window partition holds one row per distinct name or domain of a cluster-hour, so its
    size doesn't depend on how many samples the cluster sends.
    """
    cluster_hour_window = Window.partitionBy(*keys)
    row_flags = {
        "external": is_customer(),
        "has_server": _is_server() & _is_installed(),
        "has_optional": _is_optional() & _is_installed(),
    }
    window_flags = {
        name: F.bool_or(flag).over(cluster_hour_window)
        for name, flag in row_flags.items()
    }
    return (
        presence.withColumns(window_flags)
        .filter("external")
        .drop("external", "reported")
    )


def with_cohort_flags(
    external_presence: DataFrame, keys: Sequence[str] = CLUSTER_HOUR_KEYS
) -> DataFrame:
    """Add the ``hourly_cohorts`` flags to ``build_external_presence`` output without a shuffle."""
    cluster_hour_window = Window.partitionBy(*keys)
    return external_presence.withColumns(
        {
            "in_server": F.bool_or(_is_server() & _is_live()).over(cluster_hour_window),
            "in_optional": F.bool_or(is_install()).over(cluster_hour_window)
            & F.col("has_server"),
        }
    )


def select_customers(external_presence: DataFrame) -> DataFrame:
    """Filter external presence to customer rows."""
    return external_presence.filter(is_customer())


def select_installs(external_presence: DataFrame) -> DataFrame:
    """Filter external presence to installs (live optional names) and add package and version."""
    return (
        external_presence.filter(is_install())
        .withColumns({"package": package_name(), "version": package_version()})
        .drop("email_domain")
    )


def build_weekly_cohorts(
    readings: DataFrame, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Build ``hourly_cohorts`` from ``readings`` and add each hour's ``week_end``."""
    cohorts = hourly_cohorts(build_hourly_presence(readings, excluded_domains))
    return cohorts.withColumn("week_end", week_end("hour_end"))


def build_weekly_external_presence(
    readings: DataFrame, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Build hourly external presence from ``readings`` and add each hour's ``week_end``."""
    external_presence = build_external_presence(
        build_hourly_presence(readings, excluded_domains)
    )
    return external_presence.withColumn("week_end", week_end("hour_end"))


def build_weekly_external_packages(
    readings: DataFrame, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Build weekly external presence without package servers, for queries that don't need them."""
    return build_weekly_external_presence(
        _filter_subscriptions_or(readings, is_optional_name()), excluded_domains
    )


def get_live_servers(
    readings: DataFrame, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Return the live server names and versions on external clusters, by hour."""
    filtered = _filter_subscriptions_or(readings, is_server_name())
    external_presence = build_external_presence(
        build_hourly_presence(filtered, excluded_domains, ["name", "version"])
    )
    return external_presence.filter(_is_live()).select(
        week_end("hour_end").alias("week_end"), *CLUSTER_HOUR_KEYS, "name", "version"
    )


def installs(
    readings: DataFrame, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Return live optional packages on external clusters, by hour. No package server is required."""
    external_presence = build_weekly_external_packages(readings, excluded_domains)
    return select_installs(external_presence).select(
        "week_end", *CLUSTER_HOUR_KEYS, "package", "version"
    )


def is_customer() -> Column:
    """Return whether a presence row represents a customer."""
    return F.col("subscribed") != 0


def is_install() -> Column:
    """Return whether a presence row represents a live optional name."""
    return _is_optional() & _is_live()


def _filter_subscriptions_or(readings: DataFrame, condition: Column) -> DataFrame:
    return readings.filter((F.col("metric") == SUBSCRIPTION) | condition)


def _is_server() -> Column:
    return F.col("is_server").eqNullSafe(True)


def _is_optional() -> Column:
    return F.col("is_server").eqNullSafe(False)


def _is_installed() -> Column:
    return F.col("installed") != 0


def _is_retired() -> Column:
    return F.col("retired") != 0


def _is_live() -> Column:
    return _is_installed() & ~_is_retired()
