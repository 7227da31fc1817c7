"""Data skew tests: hot keys are split across tasks or pre-aggregated before the shuffle."""

import pytest
from pyspark.sql import functions as F
from fleettally.operators.itemsets import extend_itemsets
from fleettally.operators.joins import join_summary
from fleettally.plans.holdings import build_cluster_usage, build_customer_usage
from fleettally.plans.presence import build_weekly_external_presence
from fleettally.queries import breakdowns_sql, get_query_catalog, series_sql
from fleettally.session import materialize
from fleettally.telemetry import NODE_COUNT
from tests.builders import (
    END,
    ago,
    cpu,
    install_sample,
    readings,
    sample,
    subscription_sample,
    write_tables,
)
from tests.compare import assert_matches_sql, get_physical_plan, rows


@pytest.fixture(scope="module")
def strained(spark):
    """Return a session with auto-broadcast disabled and a 1 KB AQE skew-join threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    return session


@pytest.fixture(scope="module")
def cloned_dir(tmp_path_factory):
    """Write samples for 40 regular clusters and one cluster ID shared by 2,000 instances."""
    cluster_ids = [f"c{i}" for i in range(40)] + ["cloned"] * 2000
    samples = [
        row
        for i, cluster_id in enumerate(cluster_ids)
        for labels in [{"instance": f"m{i}"}]
        for row in (
            subscription_sample(cluster_id, "a.example", **labels),
            install_sample(cluster_id, "packageserver", **labels),
            install_sample(cluster_id, "etcd.v1", **labels),
            sample(NODE_COUNT, cluster_id, END, i, **labels),
        )
    ]
    return write_tables(tmp_path_factory.mktemp("cloned"), metric_samples=samples)


def test_join_summary_splits_skewed_partitions(strained):
    skewed_df = strained.range(30_000).withColumn("key", F.least("id", F.lit(100)))
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name, sql",
    [
        ("adopting_by_customer", breakdowns_sql.ADOPTING_BY_CUSTOMER_SQL),
        ("stepwise_fleet_means", breakdowns_sql.STEPWISE_FLEET_MEANS_SQL),
        ("series_join_many_to_one", series_sql.SERIES_JOIN_MANY_TO_ONE_SQL),
    ],
    ids=["adopting", "stepwise", "many_to_one"],
)
def test_hot_cluster_id_triggers_skew_join(strained, cloned_dir, name, sql):
    result_df = get_query_catalog()[name](strained, cloned_dir)
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)
    assert_matches_sql(result_df, cloned_dir, sql)


@pytest.mark.parametrize(
    "name",
    ["resample_steps", "hourly_gauges", "hourly_cohorts", "telemetry_quality_audit"],
)
def test_duplicates_are_partially_aggregated_before_first_shuffle(
    spark, tmp_path, name
):
    duplicates = [cpu("c", END, 1), subscription_sample("c", "a.example")] * 1000
    result_df = get_query_catalog()[name](
        spark, write_tables(tmp_path, metric_samples=duplicates)
    )
    pre_shuffle_plan = get_physical_plan(result_df).rpartition("Exchange ")[2]
    assert "partial_" in pre_shuffle_plan
    assert 1 <= result_df.count() <= 2


def test_customer_package_pairs_are_unique_and_spread_across_partitions(spark):
    id_ts_pairs = [(i, ago(hours=hour)) for i in range(2000) for hour in range(3)]
    samples = [
        subscription_sample("cloned", f"{i}.example", ts) for i, ts in id_ts_pairs
    ]
    samples += [
        install_sample("cloned", f"p{i}.v{ts.hour}", ts) for i, ts in id_ts_pairs
    ]
    cluster_usage_df = materialize(
        build_cluster_usage(
            build_weekly_external_presence(readings(spark, samples)), "week_end"
        )
    )
    partition_sizes_df = (
        build_customer_usage(cluster_usage_df, "week_end")
        .groupBy(F.spark_partition_id())
        .count()
    )
    pair_counts = [count for _, count in rows(partition_sizes_df)]
    assert sum(pair_counts) == 2000 * 2000 and max(pair_counts) < sum(pair_counts) / 4


def test_extend_itemsets_spreads_large_basket_across_partitions(spark):
    schema = "items array<int>, tail array<int>, baskets bigint"
    extended_df = extend_itemsets(
        spark.createDataFrame([([], list(range(3000)), 1)], schema)
    )
    partition_sizes_df = extended_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.size("tail"))
    )
    element_counts = [count for _, count in rows(partition_sizes_df)]
    assert (
        sum(element_counts) == 3000 * 2999 // 2
        and max(element_counts) < sum(element_counts) / 3
    )
