"""Match customers to packages, handling skew from clusters that have many of both.

A cloned image can give one cluster thousands of customers and thousands of packages. An hourly join
would repeat that cross product for every hour, all in a single task. Instead, each side is first
aggregated to one usage row per period with its set of hours, then joined once on salted keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettally.functions.packages import package_name, package_version
from fleettally.operators.joins import repartition_for_join
from fleettally.plans.presence import is_customer, is_install

# Approximate number of rows per salt bucket on each side of the customer-package join.
TILE_SIDE = 128


def build_cluster_usage(
    external: DataFrame,
    period_col: str,
    by_version: bool = False,
    served_only: bool = False,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate to one row per period, cluster and ``email_domain`` or live ``package``.

    ``hours`` holds the hours in which the cluster had that customer or package; ``served_only``
    restricts it to hours that also had a server. The cluster's remaining rows, including
    subscriptions without a domain, are grouped into one row where both columns are null.
    ``customers`` and ``packages`` count the cluster's rows of each type.
    """
    package_cols = {
        "package": package_name(),
        **({"version": package_version()} if by_version else {}),
    }
    include_hour = (is_customer() | is_install()) & (
        F.col("has_server") if served_only else F.lit(True)
    )
    cluster_window = Window.partitionBy(period_col, "cluster_id")
    return (
        external.withColumns(
            {name: F.when(is_install(), expr) for name, expr in package_cols.items()}
        )
        .groupBy(period_col, "cluster_id", "email_domain", *package_cols)
        .agg(
            F.bool_or(is_customer()).alias("is_customer"),
            F.collect_set(F.when(include_hour, F.col("hour_end"))).alias("hours"),
            *aggregates,
        )
        .withColumns(
            {
                "customers": F.count_if("is_customer").over(cluster_window),
                "packages": F.count("package").over(cluster_window),
            }
        )
    )


def build_customer_usage(
    cluster_usage: DataFrame, period_col: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Join each customer to every ``package`` on the same cluster with overlapping ``hours``.

    Any customer may also get rows with a null package, and one with no matches always does.
    ``carry`` lists customer columns to pass through. ``cluster_usage`` is read twice, so it should
    be materialized.
    """
    package_keys = [
        name for name in ("package", "version") if name in cluster_usage.columns
    ]
    join_keys = [period_col, "cluster_id", "customer_slice", "package_slice"]
    customers = cluster_usage.filter("is_customer").select(
        period_col,
        "cluster_id",
        _hash_salt("customers", ["email_domain"]).alias("customer_slice"),
        _explode_salts("packages").alias("package_slice"),
        "email_domain",
        F.col("hours").alias("owned"),
        *carry,
    )
    packages = cluster_usage.filter(F.col("package").isNotNull()).select(
        period_col,
        "cluster_id",
        _explode_salts("customers").alias("customer_slice"),
        _hash_salt("packages", package_keys).alias("package_slice"),
        *package_keys,
        F.col("hours").alias("live"),
    )
    left = repartition_for_join(customers, join_keys)
    right = repartition_for_join(packages, join_keys).withColumnsRenamed(
        {key: f"its_{key}" for key in join_keys}
    )
    join_conditions = [F.col(key) == F.col(f"its_{key}") for key in join_keys]
    return left.join(
        right, [*join_conditions, F.arrays_overlap("owned", "live")], "left"
    ).select(
        period_col,
        "cluster_id",
        "email_domain",
        *package_keys,
        F.array_intersect("owned", "live").alias("hours"),
        *carry,
    )


def _salt_bucket_count(count: str) -> Column:
    return F.greatest(F.ceil(F.col(count) / TILE_SIDE), F.lit(1))


def _hash_salt(count: str, keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), _salt_bucket_count(count))


def _explode_salts(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), _salt_bucket_count(count) - 1))
