"""KPI aggregations for the adoption report.

Every input has a column, named by ``period``, that assigns each hour to a reporting period. Every
result is grouped by that column, so a single plan covers any number of periods.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettally.functions.packages import package_version
from fleettally.operators.tallies import PartialAggregate, combine_aggregates
from fleettally.plans.gauges import RESOURCES, utilization, null_if_invalid
from fleettally.plans.holdings import build_cluster_usage, build_customer_usage
from fleettally.plans.presence import CLUSTER_HOUR_KEYS
from fleettally.session import materialize
from fleettally.telemetry import GAUGES

COHORTS = ("server", "optional")

# Maps each of the fourteen resource KPIs to its cohort and the hourly measure it averages.
RESOURCE_KPIS = {
    "avg_cpu_server_clusters": ("server", "clusters_cpu"),
    "avg_node_server_clusters": ("server", "clusters_nodes"),
    "avg_ram_server_clusters": ("server", "clusters_ram"),
    "avg_cpu_optional_clusters": ("optional", "clusters_cpu"),
    "avg_node_optional_clusters": ("optional", "clusters_nodes"),
    "avg_ram_optional_clusters": ("optional", "clusters_ram"),
    "workload_cpu_server_clusters": ("server", "workload_cpu"),
    "workload_ram_server_clusters": ("server", "workload_ram"),
    "workload_cpu_optional_clusters": ("optional", "workload_cpu"),
    "workload_ram_optional_clusters": ("optional", "workload_ram"),
    "server_utilization_cpu": ("server", "utilization_cpu"),
    "optional_utilization_cpu": ("optional", "utilization_cpu"),
    "server_utilization_ram": ("server", "utilization_ram"),
    "optional_utilization_ram": ("optional", "utilization_ram"),
}

# Inclusive ranges of packages per cluster. The two middle ranges do not match their names; they
# are left unchanged so that the columns stay comparable with historical reports.
SIZE_BUCKETS = {
    "clusters_one": (1, 1),
    "clusters_twotofour": (2, 5),
    "clusters_fivetonine": (6, 9),
    "cluster_moreten": (10, float("inf")),
}

_UTILIZATION_MEASURES = {f"utilization_{resource}": resource for resource in RESOURCES}

# Means that differ by less than this tolerance are treated as equal.
_BIAS_TOLERANCE = 0.000001

TimeMean = Callable[[Column], Column]


def arithmetic_mean(value: Column) -> Column:
    """Return an aggregate expression for the unweighted mean of the non-null hourly values."""
    return F.avg(value)


def halving_mean(value: Column) -> Column:
    """Return an aggregate expression for the exponentially weighted mean of the hourly values.

    Starting from the newest value, the running mean is averaged with each older one, so the oldest
    hour has a weight of 0.5. The collected list holds at most one value per hour of the period.
    """
    hourly_values = F.collect_list(
        F.when(value.isNotNull(), F.struct("hour_end", value.alias("value")))
    )
    newest_first = F.sort_array(hourly_values, asc=False)["value"]
    return F.aggregate(
        newest_first,
        F.lit(None).cast("double"),
        lambda acc, x: F.coalesce((acc + x) / 2, x),
    )


def build_server_cluster_usage(
    external_facts: DataFrame,
    period: str = "week_end",
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Build cluster usage over the hours with a server, adding an ``adopted`` flag for customers."""
    adopted = F.bool_or(F.col("has_server") & F.col("has_optional")).alias("adopted")
    return build_cluster_usage(
        external_facts, period, served_only=True, aggregates=[adopted, *aggregates]
    )


def build_cluster_summaries(
    external_facts: DataFrame, period: str, time_mean: TimeMean
) -> DataFrame:
    """Summarize each cluster for the report, from external facts with cohort flags.

    Extends ``build_server_cluster_usage``: package rows include ``greatest_version``, and the row
    with a null domain and package holds the cluster's cohort flags and resource means.
    """
    max_version = F.max(package_version()).alias("greatest_version")
    aggregates = [max_version, *_cluster_kpi_aggregates(time_mean)]
    return build_server_cluster_usage(
        _with_valid_measures(external_facts), period, aggregates
    )


def customer_counts(cluster_usage: DataFrame, period: str = "week_end") -> DataFrame:
    """Count all customers, those with a server and an optional package, and customer-package pairs.

    ``cluster_usage`` is the materialized output of ``build_server_cluster_usage``. A null domain
    counts as one customer, except in ``server_customers``, which also ignores retirement.
    """
    return combine_aggregates(period, build_customer_aggregate(cluster_usage, period))


def build_customer_aggregate(cluster_usage: DataFrame, period: str) -> PartialAggregate:
    """Build the partial aggregate for ``customer_counts``, with one row per customer."""
    customers = (
        build_customer_usage(cluster_usage, period, carry=["adopted"])
        .groupBy(period, "email_domain")
        .agg(
            F.bool_or("adopted").alias("adopted"),
            F.count_distinct("package").alias("packages"),
        )
    )
    counts = [
        F.count("packages").alias("total_customers"),
        F.count_if(F.col("adopted") & F.col("email_domain").isNotNull()).alias(
            "server_customers"
        ),
        F.sum("packages").alias("unique_operators"),
    ]
    return PartialAggregate(customers, counts)


def customer_packages(external_facts: DataFrame, period: str = "week_end") -> DataFrame:
    """Summarize clusters, versions and hours of use per customer and optional package."""
    cluster_usage = materialize(
        build_cluster_usage(external_facts, period, by_version=True, served_only=True)
    )
    package_usage = build_customer_usage(cluster_usage, period).filter(
        F.col("package").isNotNull()
    )
    keys = [period, "email_domain", "package"]
    versions = package_usage.select(*keys, "version").distinct()
    distinct_hours = F.array_distinct(F.flatten(F.collect_set("hours")))
    return (
        package_usage.groupBy(*keys, "cluster_id")
        .agg(distinct_hours.alias("hours"))
        .unionByName(versions, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("cluster_id").alias("cluster_count"),
            F.sum(F.array_size("hours")).alias("cluster_hours"),
            F.count("version").alias("version_count"),
            F.min(F.array_min("hours")).alias("first_hour"),
            F.max(F.array_max("hours")).alias("last_hour"),
        )
    )


def cohort_sizes(cohorts: DataFrame, period: str = "week_end") -> DataFrame:
    """Count external clusters, clusters in each cohort, and clusters in both in the same hour."""
    cohort_conditions = {
        "server_clusters": F.col("in_server"),
        "optional_clusters": F.col("in_optional"),
        "both_clusters": F.col("in_server") & F.col("in_optional"),
    }
    return (
        cohorts.groupBy(period, "cluster_id")
        .agg(
            *[
                F.bool_or(condition).alias(name)
                for name, condition in cohort_conditions.items()
            ]
        )
        .groupBy(period)
        .agg(
            F.count("*").alias("external_clusters"),
            *[F.count_if(name).alias(name) for name in cohort_conditions],
        )
    )


def unpivot_cohort_measures(
    cohort_hours: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot ``cohort_hours`` to one row per ``cohort`` and ``measure`` with a valid ``value``."""
    cohorts = F.array(*[F.when(F.col(f"in_{cohort}"), cohort) for cohort in COHORTS])
    return (
        _with_valid_measures(cohort_hours)
        .withColumn("cohort", F.explode(cohorts))
        .unpivot([*keys, "cohort"], list(measures), "measure", "value")
        .dropna(subset=["cohort", "value"])
    )


def cluster_resource_means(
    cohort_hours: DataFrame, period: str = "week_end"
) -> DataFrame:
    """Compute the arithmetic and halving means of each measure over a cluster's hours in each cohort.

    Each hourly row is shuffled once; only the aggregated means are unpivoted by cohort and measure.
    """

    def build_means_struct(cohort: str, measure: str) -> Column:
        value = F.when(F.col(f"in_{cohort}"), F.col(measure))
        return F.struct(
            F.lit(cohort).alias("cohort"),
            F.lit(measure).alias("measure"),
            F.count(value).alias("hour_count"),
            arithmetic_mean(value).alias("mean_value"),
            halving_mean(value).alias("halving_mean"),
        )

    keys = ["cluster_id", period]
    means = [
        build_means_struct(cohort, measure)
        for cohort in COHORTS
        for measure in (*GAUGES, *_UTILIZATION_MEASURES)
    ]
    stat_columns = ["hour_count", "mean_value", "halving_mean"]
    return (
        _with_valid_measures(cohort_hours.repartition(*keys))
        .groupBy(*keys)
        .agg(F.array(*means).alias("means"))
        .select(*keys, F.inline_outer("means"))
        .filter(F.col("hour_count") > 0)
        .select(period, "cohort", "cluster_id", "measure", *stat_columns)
    )


def compute_cohort_kpis(
    cohort_hours: DataFrame,
    period: str = "week_end",
    time_mean: TimeMean = arithmetic_mean,
) -> DataFrame:
    """Compute the two cohort sizes and the fourteen resource KPIs from ``cohort_hours``.

    A resource KPI takes each cluster's ``time_mean`` over its hours in the cohort, then the
    unweighted mean over clusters, so a cluster seen once has the same weight as one seen all week.
    """
    by_cluster = _with_valid_measures(cohort_hours).groupBy("cluster_id", period)
    return combine_aggregates(
        period,
        build_fleet_aggregate(
            by_cluster.agg(*_cluster_kpi_aggregates(time_mean)), period
        ),
    )


def build_fleet_aggregate(clusters: DataFrame, period: str) -> PartialAggregate:
    """Build the partial aggregate for cohort sizes and resource KPIs from per-cluster flags and means."""
    cohort_counts = [
        F.count_if(cohort).alias(f"{cohort}_clusters") for cohort in COHORTS
    ]
    means = [F.avg(kpi).alias(kpi) for kpi in RESOURCE_KPIS]
    return PartialAggregate(
        clusters.select(period, *COHORTS, *RESOURCE_KPIS), [*cohort_counts, *means]
    )


def compute_halving_bias(
    cohort_hours: DataFrame, period: str = "week_end"
) -> DataFrame:
    """Compare each resource KPI's arithmetic and halving means, including per-cluster differences."""
    cohort = F.col("cohort")
    measure = F.col("measure")
    kpi_names = [
        F.when((cohort == kpi_cohort) & (measure == kpi_measure), kpi)
        for kpi, (kpi_cohort, kpi_measure) in RESOURCE_KPIS.items()
    ]
    difference = F.abs(F.col("mean_value") - F.col("halving_mean"))
    gap = F.when(difference < _BIAS_TOLERANCE, 0.0).otherwise(difference)
    return (
        cluster_resource_means(cohort_hours, period)
        .groupBy(period, F.coalesce(*kpi_names).alias("figure"))
        .agg(
            F.count("*").alias("cluster_count"),
            F.avg("mean_value").alias("arithmetic_value"),
            F.avg("halving_mean").alias("halving_value"),
            F.avg(gap).alias("mean_gap"),
            F.max(gap).alias("max_gap"),
        )
    )


def server_version_counts(
    live_servers: DataFrame, period: str = "week_end"
) -> DataFrame:
    """Count clusters by max live server version, compared as strings (``0.9.0`` > ``0.10.0``)."""
    return (
        live_servers.filter(F.col("version").isNotNull())
        .groupBy("cluster_id", period)
        .agg(F.max("version").alias("version"))
        .groupBy(period, "version")
        .agg(F.count("*").alias("cluster_count"))
    )


def pivot_server_version_counts(
    counts: DataFrame, period: str = "week_end"
) -> DataFrame:
    """``server_version_counts`` as one row per period: ``cells`` such as ``0.9.0 version``."""
    entries = F.sort_array(F.collect_list(F.struct(_version_header(), "cluster_count")))
    return counts.groupBy(period).agg(F.map_from_entries(entries).alias("cells"))


def server_version_columns(
    counts: DataFrame, versions: Sequence[str], period: str = "week_end"
) -> DataFrame:
    """Pivot ``server_version_counts`` to one row per period, with a column for each of ``versions``."""
    return (
        counts.withColumn("header", _version_header())
        .groupBy(period)
        .pivot("header", [f"{version} version" for version in versions])
        .sum("cluster_count")
        .fillna(0)
    )


def cluster_package_versions(
    installs: DataFrame, period: str = "week_end"
) -> DataFrame:
    """Return the max version per cluster and package, compared as strings (``v0.9.0`` > ``v0.10.0``)."""
    return (
        installs.groupBy("cluster_id", "package", period)
        .agg(F.max("version").alias("version"))
        .select(period, "cluster_id", "package", "version")
    )


def version_distribution(versions: DataFrame, period: str = "week_end") -> DataFrame:
    """Compute the cluster count and share of each package version, and flag the latest version."""
    # Aggregate first so that each window partition has one row per version, even for popular packages.
    package_window = Window.partitionBy(period, "package")
    is_latest = F.col("version") == F.max("version").over(package_window)
    return (
        versions.groupBy(period, "package", "version")
        .agg(F.count("*").alias("cluster_count"))
        .withColumns(
            {
                "share": F.col("cluster_count")
                / F.sum("cluster_count").over(package_window),
                "is_latest": F.coalesce(is_latest, F.lit(False)),
            }
        )
    )


def latest_version_share(versions: DataFrame, period: str = "week_end") -> DataFrame:
    """Compute the percentage of installs that are on their package's latest version."""
    return combine_aggregates(period, build_latest_version_aggregate(versions, period))


def build_latest_version_aggregate(
    versions: DataFrame, period: str
) -> PartialAggregate:
    """Build the partial aggregate for ``latest_version_share``, with one row per package."""
    latest_installs = F.sum(
        F.when(F.col("is_latest"), F.col("cluster_count")).otherwise(0)
    )
    packages = (
        version_distribution(versions, period)
        .groupBy(period, "package")
        .agg(F.sum("cluster_count").alias("installs"), latest_installs.alias("latest"))
    )
    totals = [
        F.sum("installs").alias("install_count"),
        F.count("installs").alias("package_count"),
        F.sum("latest").alias("latest_count"),
        (100 * F.sum("latest") / F.sum("installs")).alias("latest_version"),
    ]
    return PartialAggregate(packages, totals)


def packages_per_cluster(
    versions: DataFrame,
    period: str = "week_end",
    buckets: Mapping[str, tuple[float, float]] = SIZE_BUCKETS,
) -> DataFrame:
    """Compute the mean package count of clusters with packages, and the cluster count per bucket."""
    return combine_aggregates(
        period, build_cluster_size_aggregate(versions, period, buckets)
    )


def build_cluster_size_aggregate(
    versions: DataFrame,
    period: str,
    buckets: Mapping[str, tuple[float, float]] = SIZE_BUCKETS,
) -> PartialAggregate:
    """Build the partial aggregate for ``packages_per_cluster``, with one row per cluster."""
    package_count = F.col("count")
    bucket_counts = [
        F.count_if(package_count.between(*bounds)).alias(name)
        for name, bounds in buckets.items()
    ]
    clusters = versions.groupBy("cluster_id", period).count()
    return PartialAggregate(
        clusters, [F.avg(package_count).alias("avg_cluster"), *bucket_counts]
    )


def _version_header() -> Column:
    return F.concat("version", F.lit(" version"))


def _cluster_kpi_aggregates(time_mean: TimeMean) -> list[Column]:
    """Return aggregate expressions for a cluster's cohort membership and per-cohort resource means."""
    means = [
        time_mean(F.when(F.col(f"in_{cohort}"), F.col(measure))).alias(kpi)
        for kpi, (cohort, measure) in RESOURCE_KPIS.items()
    ]
    return [*(F.bool_or(f"in_{cohort}").alias(cohort) for cohort in COHORTS), *means]


def _with_valid_measures(df: DataFrame) -> DataFrame:
    utilization_columns = {
        name: utilization(resource) for name, resource in _UTILIZATION_MEASURES.items()
    }
    return df.withColumns(
        {
            **{measure: null_if_invalid(measure) for measure in GAUGES},
            **utilization_columns,
        }
    )
