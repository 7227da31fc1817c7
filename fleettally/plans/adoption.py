"""Package adoption analyses: reach, customer churn, co-installation and retention.

Most functions take *installs*, the live optional packages of external cluster-hours. Functions
that count customers take the external sightings from which installs are derived.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettally.functions.periods import WEEK, day_end, shift_timestamp, utc_date
from fleettally.operators.graph import connected_components
from fleettally.operators.itemsets import frequent_itemsets
from fleettally.operators.joins import join_summary
from fleettally.operators.overlap import count_shared_baskets
from fleettally.plans.holdings import build_cluster_usage, build_customer_usage
from fleettally.session import materialize

# The dashboard's drill-down columns for each grain.
GRAINS = {"fleet": (), "package": ("package",), "version": ("package", "version")}


def top_packages(external_sightings: DataFrame, limit: int = 20) -> DataFrame:
    """Return each week's top ``limit`` packages by customer count, then cluster count."""
    rank_window = Window.partitionBy("week_end").orderBy(
        F.desc("customer_count"), F.desc("cluster_count"), "package"
    )
    return (
        _aggregate_reach(
            build_cluster_usage(external_sightings, "week_end"), "week_end", ["package"]
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= limit)
        .select(
            "week_end",
            "place",
            "package",
            "customer_count",
            "cluster_count",
            "cluster_hours",
        )
    )


def compute_daily_adoption_rollup(external_sightings: DataFrame) -> DataFrame:
    """Count each day's distinct clusters, customers and cluster-hours separately at every grain."""
    grouping_sets = [
        F.struct(
            F.lit(grain).alias("grain"),
            *[
                F.when(F.lit(key in grain_keys), F.col(key)).alias(key)
                for key in GRAINS["version"]
            ],
        )
        for grain, grain_keys in GRAINS.items()
    ]

    def explode_grains(df: DataFrame) -> DataFrame:
        return df.select(
            *df.drop(*GRAINS["version"]).columns, F.inline(F.array(*grouping_sets))
        )

    sightings_with_day = external_sightings.withColumn("day_end", day_end("hour_end"))
    cluster_usage = build_cluster_usage(sightings_with_day, "day_end", by_version=True)
    return _aggregate_reach(
        cluster_usage, "day_end", ["grain", "package", "version"], explode_grains
    )


def package_customer_churn(external_sightings: DataFrame) -> DataFrame:
    """Count the customers that each package gained, retained and lost week over week.

    A lost customer counts as ``dropped`` if it still reports that week, and as ``silent``
    otherwise.
    """
    cluster_usage = materialize(
        build_cluster_usage(external_sightings, "week_end", served_only=True)
    )
    active_customers = (
        cluster_usage.filter("is_customer")
        .select("week_end", "email_domain")
        .distinct()
    )
    # Emit each usage row twice: for its own week, and as the previous state for the next week.
    usage_transitions = (
        build_customer_usage(cluster_usage, "week_end")
        .select("week_end", "email_domain", "package")
        .dropna()
        .withColumn("later", F.explode(F.lit([0, 1])))
        .withColumn("week_end", shift_timestamp("week_end", WEEK, F.col("later")))
        .groupBy("week_end", "email_domain", "package")
        .agg((F.min("later") == 0).alias("now"), (F.max("later") == 1).alias("before"))
    )
    used_this_week = F.col("now")
    used_last_week = F.col("before")
    is_active = F.col("reports").isNotNull()
    return (
        usage_transitions.join(
            active_customers.withColumn("reports", F.lit(True)),
            ["week_end", "email_domain"],
            "left",
        )
        .groupBy("week_end", "package")
        .agg(
            F.count_if(used_this_week & ~used_last_week).alias("gained"),
            F.count_if(used_this_week & used_last_week).alias("kept"),
            F.count_if(~used_this_week & is_active).alias("dropped"),
            F.count_if(~used_this_week & ~is_active).alias("silent"),
        )
        .join(active_customers.select("week_end").distinct(), "week_end", "left_semi")
    )


def cluster_retention(cohorts: DataFrame) -> DataFrame:
    """Compute daily retention of server clusters, in cohorts by the day they were first seen."""
    first_day = F.min("day_end").over(Window.partitionBy("cluster_id"))
    days_since = F.datediff(utc_date("day_end"), utc_date("first_day_end"))
    # Every cluster is active on its first day, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_clusters").over(Window.partitionBy("first_day_end"))
    return (
        cohorts.filter("in_server")
        .groupBy("cluster_id", day_end("hour_end").alias("day_end"))
        .agg(F.bool_or("in_optional").alias("in_optional"))
        .withColumn("first_day_end", first_day)
        .groupBy("first_day_end", days_since.alias("days_since"))
        .agg(
            F.count("*").alias("active_clusters"),
            F.count_if("in_optional").alias("optional_clusters"),
        )
        .select(
            "first_day_end",
            "days_since",
            cohort_size.alias("cohort_clusters"),
            "active_clusters",
            "optional_clusters",
            (F.col("active_clusters") / cohort_size).alias("retention"),
        )
    )


def package_co_installs(installs: DataFrame) -> DataFrame:
    """Return each week's package pairs that co-occur on two or more clusters, with their lift."""
    basket_items = materialize(
        installs.select("week_end", "cluster_id", "package")
        .distinct()
        .toDF("week_end", "basket", "item")
    )
    fleet_sizes = basket_items.groupBy("week_end").agg(
        F.count_distinct("basket").alias("fleet")
    )
    expected_count = F.col("count_a").cast("double") * F.col("count_b") / F.col("fleet")
    return join_summary(
        count_shared_baskets(basket_items, ["week_end"]), fleet_sizes, ["week_end"]
    ).select(
        "week_end",
        F.col("item_a").alias("package_a"),
        F.col("item_b").alias("package_b"),
        F.col("shared").alias("pair_clusters"),
        F.col("count_a").alias("a_clusters"),
        F.col("count_b").alias("b_clusters"),
        (F.col("shared") / expected_count).alias("lift"),
    )


def package_bundles(
    installs: DataFrame, min_clusters: int = 3, min_percent: int = 1
) -> DataFrame:
    """Find sets of two or more packages on at least ``min_clusters`` and ``min_percent`` of clusters.

    Baskets include only individually frequent packages. Their number is at most
    ``100 / min_percent`` times the mean basket size, which also bounds the largest basket.
    """
    basket_items = materialize(
        installs.select("cluster_id", "package").distinct().toDF("basket", "item")
    )
    fleet_size = basket_items.select("basket").distinct().count()
    min_support_count = max(min_clusters, math.ceil(fleet_size * min_percent / 100))
    return frequent_itemsets(basket_items, min_support_count).select(
        F.array_join("items", ".").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("baskets").alias("cluster_count"),
        F.try_divide("baskets", F.lit(fleet_size)).alias("support"),
    )


def customer_groups(customers: DataFrame) -> DataFrame:
    """Group domains into connected components, linking any two that have owned the same cluster."""
    cluster_domains = materialize(
        customers.select("cluster_id", "email_domain").dropna().distinct()
    )
    # An edge from each of a cluster's domains to its minimum domain is enough to connect them all.
    min_domains = cluster_domains.groupBy("cluster_id").agg(
        F.min("email_domain").alias("anchor")
    )
    components = connected_components(
        join_summary(cluster_domains, min_domains, ["cluster_id"]).drop("cluster_id")
    )
    group_members = cluster_domains.join(
        components.toDF("email_domain", "root"), "email_domain", "left"
    ).withColumn("group_domain", F.coalesce("root", "email_domain"))
    group_sizes = group_members.groupBy("group_domain").agg(
        F.count_distinct("email_domain").alias("group_domains"),
        F.count_distinct("cluster_id").alias("group_clusters"),
    )
    domain_groups = group_members.select("email_domain", "group_domain").distinct()
    return join_summary(domain_groups, group_sizes, ["group_domain"]).select(
        "email_domain", "group_domain", "group_domains", "group_clusters"
    )


def _aggregate_reach(
    cluster_usage: DataFrame,
    period_column: str,
    keys: Sequence[str],
    with_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Count clusters, customers and cluster-hours per period and ``keys``.

    Only the customer count requires pairing packages with customers.
    """
    cluster_usage = materialize(cluster_usage)
    has_package = F.col("package").isNotNull()
    cluster_hours = (
        with_keys(cluster_usage.filter(has_package))
        .withColumn("hour_end", F.explode("hours"))
        .groupBy(period_column, *keys, "cluster_id")
        .agg(F.count_distinct("hour_end").alias("hour_count"))
    )
    customer_usage = with_keys(
        build_customer_usage(cluster_usage, period_column).filter(has_package)
    )
    return (
        customer_usage.select(period_column, *keys, "email_domain")
        .distinct()
        .unionByName(cluster_hours, allowMissingColumns=True)
        .groupBy(period_column, *keys)
        .agg(
            F.count("cluster_id").alias("cluster_count"),
            F.count("email_domain").alias("customer_count"),
            F.sum("hour_count").alias("cluster_hours"),
        )
    )
