"""Breakdowns by customer, cluster and server version, with conditions evaluated per time step.

The report checks whether conditions occurred in the same hour. These breakdowns check whether they
held at the same step, using bitwise operations on the hourly step masks. Downsampling the readings
gives the coarse and point-in-time variants of each breakdown.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettally.functions.dates import format_report_date, report_end
from fleettally.functions.numbers import is_finite
from fleettally.functions.packages import is_optional_name, is_server_name
from fleettally.functions.periods import (
    HOUR,
    timestamp_literal,
    sliding_window_ends,
    utc_date,
)
from fleettally.functions.steps import (
    intersect_steps,
    has_step,
    union_steps_if,
    subtract_steps,
)
from fleettally.operators.joins import join_summary
from fleettally.operators.pushdown import in_hours_of
from fleettally.operators.readings import (
    PROMOTED_LABELS,
    SERIES_KEYS,
    gauge_name,
    get_gauge_divisor,
    is_external_subscription,
    is_gauge,
    is_install_report,
    is_package_report,
    with_labels,
)
from fleettally.operators.resample import (
    explode_block_points,
    build_labelled_blocks,
    compute_presence_masks,
    build_series_blocks,
    compute_series_masks,
    downsample_steps,
    explode_slots,
)
from fleettally.operators.vectors import select_top_per_step
from fleettally.plans.presence import (
    CLUSTER_HOUR_KEYS,
    PRESENCE_METRICS,
    is_presence_reading,
    build_package_presence,
)
from fleettally.session import materialize
from fleettally.telemetry import (
    CLUSTER_LABEL,
    CPU_CAPACITY,
    INTERNAL_DOMAINS_PATTERN,
    SIZE_GAUGES,
    SUBSCRIPTION,
)

RANGE_HOURS = 3


def subscriptions_by_customer(
    readings: DataFrame,
    window_sizes: Sequence[int] = (1, RANGE_HOURS),
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
) -> DataFrame:
    """Count distinct subscription series per customer over windows that slide by one hour."""
    window_ends_by_size = F.map_from_arrays(
        F.lit(list(window_sizes)),
        F.array(*[sliding_window_ends("hour_end", hours) for hours in window_sizes]),
    )
    return (
        _subscription_series(readings, excluded_domains)
        .select(
            *SERIES_KEYS,
            "email_domain",
            F.explode(window_ends_by_size).alias("range_hours", "ends"),
        )
        .withColumn("range_end", F.explode("ends"))
        .groupBy("range_end", "range_hours", "email_domain")
        .agg(F.count_distinct(*SERIES_KEYS).alias("series_count"))
    )


def adopting_by_customer(
    readings: DataFrame,
    range_hours: int = RANGE_HOURS,
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
) -> DataFrame:
    """Count subscription series whose cluster had a server and an optional package at the same step."""
    flagged_series = _with_adoption_flag(
        _subscription_series(readings, excluded_domains),
        readings,
        server_mask="installed",
    )
    return (
        flagged_series.filter("adopting")
        .withColumn(
            "range_end", F.explode(sliding_window_ends("hour_end", range_hours))
        )
        .groupBy("range_end", "email_domain")
        .agg(F.count_distinct(*SERIES_KEYS).alias("series_count"))
    )


def installs_by_customer(
    readings: DataFrame,
    range_hours: int = RANGE_HOURS,
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
) -> DataFrame:
    """Count clusters per customer and optional name that was live while a server was installed."""
    return (
        _join_installs_to_owners(readings, excluded_domains, server_mask="installed")
        .withColumn(
            "range_end", F.explode(sliding_window_ends("hour_end", range_hours))
        )
        .groupBy("range_end", "email_domain", "name")
        .agg(F.count_distinct("cluster_id").alias("cluster_count"))
    )


def live_names_by_cluster(readings: DataFrame) -> DataFrame:
    """Count live server names, and optional names live while a server reported, per cluster-hour."""
    is_live_server = is_server_name() & (_live_steps_mask() != 0)
    is_live_optional = is_optional_name() & (F.col("served") != 0)
    return (
        _with_served_steps(build_package_presence(readings), server_mask="reported")
        .groupBy(*CLUSTER_HOUR_KEYS)
        .agg(
            F.count_if(is_live_server).alias("server_names"),
            F.count_if(is_live_optional).alias("optional_names"),
        )
        .filter(F.col("server_names") + F.col("optional_names") > 0)
    )


def clusters_by_server_version(readings: DataFrame) -> DataFrame:
    """Count the clusters on which each server version was live at any step of the hour."""
    return (
        build_package_presence(readings.filter(is_server_name()), ["version"])
        .filter(_live_steps_mask() != 0)
        .groupBy("hour_end", "version")
        .agg(F.count("*").alias("cluster_count"))
    )


def series_by_cluster(readings: DataFrame) -> DataFrame:
    """Count installed server and optional series per cluster-hour, including retired ones."""
    named_installs = readings.filter(is_install_report() & F.col("name").isNotNull())
    return (
        compute_series_masks(
            named_installs.withColumn("is_server", is_server_name()),
            ["cluster_id", "is_server"],
        )
        .filter(F.col("positive") != 0)
        .groupBy(*CLUSTER_HOUR_KEYS)
        .agg(
            F.count_if("is_server").alias("server_series"),
            F.count_if(~F.col("is_server")).alias("optional_series"),
        )
    )


def server_version_steps(readings: DataFrame) -> DataFrame:
    """Count the steps per cluster-hour at which each server version was installed."""
    return (
        build_package_presence(_filter_server_installs(readings), ["version"])
        .filter(F.col("installed") != 0)
        .select(
            *CLUSTER_HOUR_KEYS,
            "version",
            F.bit_count("installed").cast("long").alias("step_count"),
        )
    )


def stepwise_fleet_means(readings: DataFrame) -> DataFrame:
    """Average cluster size with and without a reporting server, first over series, then over steps."""
    server_presence = compute_presence_masks(
        _filter_server_installs(readings), ["cluster_id"]
    )
    blocks = build_series_blocks(
        readings.filter(is_gauge(SIZE_GAUGES)), ["metric", "cluster_id"]
    )
    hourly_blocks = blocks.withColumn("hour_end", F.col("block_end"))
    return (
        explode_block_points(
            join_summary(hourly_blocks, server_presence, CLUSTER_HOUR_KEYS, "left")
        )
        .filter(is_finite(F.col("value")))
        .groupBy(
            "hour_end", "metric", has_step("seen", "slot").alias("has_server"), "slot"
        )
        .agg((F.avg("value") / get_gauge_divisor(SIZE_GAUGES)).alias("step_mean"))
        .groupBy("hour_end", gauge_name(SIZE_GAUGES).alias("gauge"), "has_server")
        .agg(F.avg("step_mean").alias("value"), F.count("*").alias("step_count"))
    )


def instant_customer_breakdowns(
    readings: DataFrame, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Count subscriptions, adopting subscriptions and installs per customer at each hour boundary.

    In these point-in-time counts, any reporting server is included regardless of its value.
    """
    hourly_samples = _filter_on_the_hour(
        readings.filter(is_presence_reading(excluded_domains))
    )
    subscriptions = (
        _with_adoption_flag(
            _subscription_series(hourly_samples, excluded_domains),
            hourly_samples,
            server_mask="reported",
        )
        .groupBy("hour_end", "email_domain")
        .agg(
            F.count("*").alias("subscriptions"),
            F.count_if("adopting").alias("adopting"),
        )
        .unpivot(["hour_end", "email_domain"], None, "breakdown", "total")
        .filter(F.col("total") > 0)
    )
    installs = (
        _join_installs_to_owners(
            hourly_samples, excluded_domains, server_mask="reported"
        )
        .groupBy("hour_end", "email_domain", "name")
        .agg(F.lit("installs").alias("breakdown"), F.count("*").alias("total"))
    )
    return subscriptions.unionByName(installs, allowMissingColumns=True).select(
        F.col("hour_end").alias("instant_ts"),
        "breakdown",
        "email_domain",
        "name",
        "total",
    )


def instant_fleet_breakdowns(readings: DataFrame) -> DataFrame:
    """Return live names per cluster, clusters per server version and mean cores at each hour boundary."""
    is_required_metric = is_package_report() | (F.col("metric") == CPU_CAPACITY)
    hourly_samples = _filter_on_the_hour(readings.filter(is_required_metric))
    name_counts = (
        live_names_by_cluster(hourly_samples)
        .withColumnRenamed("cluster_id", "subject")
        .unpivot(["hour_end", "subject"], None, "breakdown", "value")
        .filter(F.col("value") > 0)
    )
    version_counts = clusters_by_server_version(hourly_samples).select(
        "hour_end",
        F.lit("server_version").alias("breakdown"),
        F.col("version").alias("subject"),
        F.col("cluster_count").alias("value"),
    )
    mean_capacity = (
        stepwise_fleet_means(hourly_samples)
        .filter("has_server")
        .select("hour_end", F.col("gauge").alias("breakdown"), "value")
    )
    return (
        name_counts.unionByName(version_counts)
        .unionByName(mean_capacity, allowMissingColumns=True)
        .select(F.col("hour_end").alias("instant_ts"), "breakdown", "subject", "value")
    )


def breakdown_report(
    readings: DataFrame,
    report_ends: DataFrame | str,
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
) -> DataFrame:
    """Return all twelve breakdowns in long format, for the windows ending at ``report_ends``.

    ``report_ends`` is a single-column DataFrame of UTC midnights, or one ``MMDDYYYY`` date; an
    invalid date raises ``ValueError``. Only the hours leading up to each end are read, in a single
    scan. Label columns that a breakdown does not group by are null.
    """
    if not isinstance(report_ends, DataFrame):
        report_ends = readings.sparkSession.range(1).select(
            timestamp_literal(report_end(report_ends))
        )
    in_range = in_hours_of("ts", report_ends, lead_in=HOUR * (RANGE_HOURS - 1))
    is_required_metric = F.col("metric").isin(*PRESENCE_METRICS) | is_gauge(SIZE_GAUGES)
    recent_readings = _materialize_shared_readings(
        readings.filter(in_range & is_required_metric)
    )

    def label_breakdown(breakdown: str, df: DataFrame) -> DataFrame:
        column_mapping = {
            "range_end": "hour_end",
            "series_count": "value",
            "cluster_count": "value",
        }
        return df.withColumnsRenamed(column_mapping).withColumn(
            "breakdown", F.lit(breakdown)
        )

    subscriptions = subscriptions_by_customer(
        recent_readings, [RANGE_HOURS], excluded_domains
    )
    name_counts = live_names_by_cluster(recent_readings).unpivot(
        [*CLUSTER_HOUR_KEYS], None, "breakdown", "value"
    )
    server_suffix = F.when(F.col("has_server"), "_with_server").otherwise(
        "_without_server"
    )
    breakdowns = [
        label_breakdown("subscriptions_by_customer", subscriptions),
        label_breakdown(
            "adopting_by_customer",
            adopting_by_customer(recent_readings, RANGE_HOURS, excluded_domains),
        ),
        label_breakdown(
            "installs_by_customer",
            installs_by_customer(recent_readings, RANGE_HOURS, excluded_domains),
        ),
        label_breakdown(
            "clusters_by_server_version", clusters_by_server_version(recent_readings)
        ),
        name_counts.filter(F.col("value") > 0),
        stepwise_fleet_means(recent_readings).withColumn(
            "breakdown", F.concat("gauge", server_suffix)
        ),
    ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), breakdowns
        )
        .join(report_ends.toDF("hour_end"), "hour_end", "left_semi")
        .select(
            format_report_date(utc_date("hour_end")).alias("report_date"),
            *("breakdown", "email_domain", "name", "cluster_id", "version", "value"),
        )
    )


def _filter_on_the_hour(readings: DataFrame) -> DataFrame:
    """Downsample the readings to hour boundaries (one step in twelve) and materialize them."""
    return _materialize_shared_readings(downsample_steps(readings, HOUR))


def _materialize_shared_readings(readings: DataFrame) -> DataFrame:
    """Materialize a small subset of the readings so that several breakdowns share one scan."""
    # Full label sets are needed only to break ties between subscriptions.
    labels = F.when(F.col("metric") == SUBSCRIPTION, F.col("labels")).alias("labels")
    columns = [
        "metric",
        labels,
        *SERIES_KEYS,
        "cluster_id",
        *PROMOTED_LABELS,
        "ts",
        "value",
    ]
    return materialize(readings.select(*columns))


def _filter_server_installs(readings: DataFrame) -> DataFrame:
    return readings.filter(is_install_report() & is_server_name())


def _live_steps_mask() -> Column:
    return subtract_steps(F.col("installed"), F.col("retired"))


def _with_served_steps(presence: DataFrame, server_mask: str) -> DataFrame:
    """Add ``served``: the steps at which a name is live and any server's ``server_mask`` is set."""
    server_steps = union_steps_if(is_server_name(), F.col(server_mask))
    cluster_hour_window = Window.partitionBy(*CLUSTER_HOUR_KEYS)
    return presence.withColumn(
        "served",
        intersect_steps(_live_steps_mask(), server_steps.over(cluster_hour_window)),
    )


def _subscription_series(readings: DataFrame, excluded_domains: str) -> DataFrame:
    subscriptions = readings.filter(is_external_subscription(excluded_domains))
    return compute_presence_masks(
        subscriptions, [*SERIES_KEYS, "cluster_id", "email_domain"]
    )


def _with_adoption_flag(
    series: DataFrame, readings: DataFrame, server_mask: str
) -> DataFrame:
    """Add ``adopting``: whether the series, a server and an optional install overlap at any step."""
    server_steps = union_steps_if(is_server_name(), F.col(server_mask))
    optional_steps = union_steps_if(is_optional_name(), F.col("installed"))
    adoption_masks = (
        build_package_presence(readings.filter(is_install_report()))
        .groupBy(*CLUSTER_HOUR_KEYS)
        .agg(intersect_steps(server_steps, optional_steps).alias("equipped"))
    )
    return join_summary(series, adoption_masks, CLUSTER_HOUR_KEYS, "left").withColumn(
        "adopting", intersect_steps(F.col("seen"), F.col("equipped")) != 0
    )


def _join_installs_to_owners(
    readings: DataFrame, excluded_domains: str, server_mask: str
) -> DataFrame:
    """Join each cluster-hour's optional names to the domains that owned it at any ``served`` step.

    A cluster has one owner per step: the domain of its highest-valued external subscription.
    """
    subscriptions = build_labelled_blocks(
        readings.filter(is_external_subscription(excluded_domains))
    )
    candidates = with_labels(subscriptions, [CLUSTER_LABEL, "email_domain"])
    owners = (
        explode_slots(
            select_top_per_step(candidates, ["cluster_id"], ["email_domain"]),
            "best",
            "owner",
        )
        .groupBy(
            F.col("block_end").alias("hour_end"), "cluster_id", "owner.email_domain"
        )
        .agg(F.bit_or(F.expr("shiftleft(1, slot)")).alias("owned"))
    )
    return (
        _with_served_steps(build_package_presence(readings), server_mask)
        .filter(is_optional_name() & (F.col("served") != 0))
        .join(owners, list(CLUSTER_HOUR_KEYS))
        .filter(intersect_steps(F.col("served"), F.col("owned")) != 0)
    )
