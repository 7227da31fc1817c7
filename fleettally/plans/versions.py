"""Package version analysis in numeric order: changes, lag, upgrade paths and failure rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettally.functions.packages import version_sort_key
from fleettally.functions.periods import hour_end
from fleettally.functions.steps import step_bit, union_steps_if
from fleettally.operators.graph import hops_to_targets
from fleettally.operators.readings import is_package_report, is_retirement
from fleettally.session import materialize
from fleettally.telemetry import INSTALL_ABNORMAL


def package_version_changes(optional_packages: DataFrame) -> DataFrame:
    """Return each hour in which a cluster's highest live version of a package changed."""
    history_window = Window.partitionBy("cluster_id", "package").orderBy("hour_end")
    return (
        _filter_live_versions(optional_packages)
        .repartition("cluster_id", "package")
        .groupBy("cluster_id", "package", "hour_end")
        .agg(F.max(version_sort_key("version")).alias("current"))
        .withColumns(
            {
                "previous": F.lag("current").over(history_window),
                "previous_hour": F.lag("hour_end").over(history_window),
            }
        )
        .filter(F.col("current.version") != F.col("previous.version"))
        .select(
            "cluster_id",
            "package",
            "hour_end",
            "previous_hour",
            F.col("previous.version").alias("from_version"),
            F.col("current.version").alias("to_version"),
            F.when(F.col("current") > F.col("previous"), "upgrade")
            .otherwise("rollback")
            .alias("direction"),
        )
    )


def numeric_version_lag(installs: DataFrame) -> DataFrame:
    """Count how many versions each cluster's package is behind the newest seen that week.

    ``text_order_differs`` flags rows where lexicographic order picks a different highest version.
    """
    distinct_installs = materialize(
        installs.select("week_end", "cluster_id", "package", "version")
        .dropna()
        .distinct()
    )
    sort_key = version_sort_key("version")
    newest_first = Window.partitionBy("package", "week_end").orderBy(sort_key.desc())
    ranked_versions = (
        distinct_installs.drop("cluster_id")
        .distinct()
        .withColumns(
            {
                "newest_version": F.first("version").over(newest_first),
                "versions_behind": F.row_number().over(newest_first).cast("long") - 1,
            }
        )
    )
    max_versions = distinct_installs.groupBy("cluster_id", "package", "week_end").agg(
        F.max(sort_key)["version"].alias("version"),
        F.max("version").alias("greatest_text"),
    )
    return max_versions.join(
        ranked_versions, ["package", "week_end", "version"]
    ).select(
        "week_end",
        "cluster_id",
        "package",
        "version",
        "newest_version",
        "versions_behind",
        (F.col("greatest_text") != F.col("version")).alias("text_order_differs"),
    )


def upgrade_paths(optional_packages: DataFrame) -> DataFrame:
    """Find the shortest path of observed upgrades from each version to the package's newest.

    ``next_version`` is the first hop of that path, with ties going to the highest version.
    ``hops`` is null if no path exists.
    """
    live_packages = materialize(_filter_live_versions(optional_packages).drop("name"))
    versions = live_packages.select(
        "package", F.col("version").alias("node")
    ).distinct()
    newest_versions = versions.groupBy("package").agg(
        F.max(version_sort_key("node"))["version"].alias("node")
    )
    upgrade_edges = materialize(
        package_version_changes(live_packages)
        .filter(F.col("direction") == "upgrade")
        .select("package", "from_version", "to_version")
        .distinct()
        .toDF("package", "node", "next_node")
    )
    distances = hops_to_targets(newest_versions, upgrade_edges, ["package"])
    best_next_hop = F.max(
        F.struct(-F.col("hops"), version_sort_key("next_node").alias("stop"))
    )
    shortest_paths = (
        upgrade_edges.join(
            distances.withColumnRenamed("node", "next_node"), ["package", "next_node"]
        )
        .groupBy("package", "node")
        .agg(
            (F.min("hops") + 1).alias("hops"),
            best_next_hop["stop"]["version"].alias("next_version"),
        )
    )
    is_newest = F.col("node") == F.col("newest_version")
    return (
        versions.join(
            newest_versions.withColumnRenamed("node", "newest_version"), "package"
        )
        .join(shortest_paths, ["package", "node"], "left")
        .select(
            "package",
            F.col("node").alias("version"),
            "newest_version",
            F.when(is_newest, 0).otherwise(F.col("hops")).alias("hops"),
            "next_version",
        )
    )


def install_failure_rates(readings: DataFrame) -> DataFrame:
    """Return each release's share of faulty clusters and the reason affecting the most clusters."""
    is_fault = (F.col("metric") == INSTALL_ABNORMAL) & ~is_retirement()
    # Each reading counts towards its release's total (null cause) and its fault reason, if any.
    causes = F.array_distinct(F.array(F.lit(None), F.when(is_fault, F.col("reason"))))
    counts_by_cause = (
        readings.filter(is_package_report() & F.col("name").isNotNull())
        .withColumn("cause", F.explode(causes))
        .groupBy("name", "cause", "cluster_id", hour_end("ts"))
        .agg(F.bit_count(union_steps_if(is_fault, step_bit("ts"))).alias("steps"))
        .groupBy("name", "cause", "cluster_id")
        .agg(F.sum("steps").alias("steps"))
        .groupBy("name", "cause")
        .agg(
            F.count("*").alias("cluster_count"),
            F.count_if(F.col("steps") > 0).alias("faulty_clusters"),
            F.sum("steps").alias("fault_steps"),
        )
    )
    is_total_row = F.col("cause").isNull()
    count_cols = ("cluster_count", "faulty_clusters", "fault_steps")
    top_cause = F.min(F.when(~is_total_row, F.struct(-F.col("cluster_count"), "cause")))
    return (
        counts_by_cause.groupBy("name")
        .agg(
            *[
                F.max(F.when(is_total_row, F.col(col_name))).alias(col_name)
                for col_name in count_cols
            ],
            top_cause["cause"].alias("top_reason"),
        )
        .select(
            "name",
            *count_cols,
            (F.col("faulty_clusters") / F.col("cluster_count")).alias("failure_rate"),
            "top_reason",
        )
    )


def _filter_live_versions(optional_packages: DataFrame) -> DataFrame:
    return optional_packages.filter(~F.col("retired") & F.col("version").isNotNull())
