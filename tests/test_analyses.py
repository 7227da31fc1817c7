"""Threshold and tie-break tests for adoption, version and usage analyses, computed by hand."""

import pytest

from fleettally.plans import adoption, presence, usage, versions
from fleettally.plans.gauges import hourly_gauges
from fleettally.telemetry import CPU_CAPACITY
from tests.builders import (
    END,
    abnormal_sample,
    ago,
    cpu,
    install_sample,
    readings,
    sample,
    subscription_sample,
)
from tests.compare import assert_rows_equal


def make_cluster_samples(cluster, names, domain="a.example", ts=END):
    return [
        subscription_sample(cluster, domain, ts),
        *[install_sample(cluster, name, ts) for name in names],
    ]


@pytest.mark.parametrize("fleet, bundles", [(400, [(".b", 2, 4, 0.01)]), (401, [])])
def test_package_bundles_require_one_percent_support(spark, fleet, bundles):
    baskets = [[".v1", "b.v1"]] * 4 + [[f"rare{i}.v1"] for i in range(fleet - 4)]
    samples = [
        row
        for i, names in enumerate(baskets)
        for row in make_cluster_samples(f"c{i}", names)
    ]
    assert_rows_equal(
        adoption.package_bundles(presence.installs(readings(spark, samples))), bundles
    )


def test_churn_distinguishes_uninstalls_from_inactive_customers(spark):
    def make_week_samples(ts, domains, names=("packageserver", "etcd.v1")):
        return [
            row
            for domain in domains
            for row in make_cluster_samples(domain, names, domain, ts)
        ]

    samples = (
        make_week_samples(ago(days=7), "bcdefghij")
        + make_week_samples(END, "abc")
        + make_week_samples(END, "def", names=())
    )
    churn_df = adoption.package_customer_churn(
        presence.build_weekly_external_presence(readings(spark, samples))
    )
    assert_rows_equal(
        churn_df, [(ago(days=7), "etcd", 9, 0, 0, 0), (END, "etcd", 1, 2, 3, 4)]
    )


def test_customer_groups_are_not_linked_through_vendor_domain(spark):
    owners = {
        "1": "ab",
        "2": "bc",
        "3": ["c", "vendor.example"],
        "4": ["d", "vendor.example"],
    }
    samples = [
        subscription_sample(cluster, domain)
        for cluster in owners
        for domain in owners[cluster]
    ]
    groups_df = adoption.customer_groups(
        presence.hourly_customers(readings(spark, samples))
    )
    assert_rows_equal(
        groups_df, [*[(domain, "a", 3, 3) for domain in "abc"], ("d", "d", 1, 1)]
    )


def test_upgrade_paths_prefer_shortest_path_then_highest_version_and_ignore_rollbacks(
    spark,
):
    timelines = {
        "a": [1, 2, 12],
        "b": [1, 10, 12],
        "c": [1, 11, 4],
        "d": [0, 1],
        "e": [12, 3],
    }
    samples = [
        install_sample(cluster, f"p.v{version}", ago(hours=-hour))
        for cluster, timeline in timelines.items()
        for hour, version in enumerate(timeline)
    ]
    paths_df = versions.upgrade_paths(
        presence.hourly_optional_packages(readings(spark, samples))
    )
    with_path = [
        ("v12", 0, None),
        ("v10", 1, "v12"),
        ("v2", 1, "v12"),
        ("v1", 2, "v10"),
    ]
    without_path = [(version, None, None) for version in ("v11", "v4", "v3")]
    assert_rows_equal(
        paths_df.drop("package", "newest_version"),
        [*with_path, ("v0", 3, "v1"), *without_path],
    )


def test_top_failure_reason_is_ranked_by_distinct_clusters(spark):
    samples = [
        abnormal_sample("a", "p.v1", ago(minutes=5 * step), "Noisy")
        for step in range(9)
    ]
    samples += [
        abnormal_sample(c, "p.v1", reason=reason)
        for c in "bc"
        for reason in ("Wide", "Wider")
    ]
    samples += [abnormal_sample(cluster, "p.v1", reason=None) for cluster in "abc"]
    rates_df = versions.install_failure_rates(
        readings(spark, [*samples, abnormal_sample("d", "p.v1")])
    )
    assert_rows_equal(rates_df, [("p.v1", 4, 3, 11, 0.75, "Wide")])


@pytest.mark.parametrize("steps, p95", [(1, 1), (20, 19), (21, 20)])
def test_p95_load_uses_nearest_rank(spark, steps, p95):
    ts_by_usage = {cores: ago(minutes=5 * cores) for cores in range(1, steps + 1)}
    samples = [cpu("c", ts, cores) for cores, ts in ts_by_usage.items()]
    samples += [sample(CPU_CAPACITY, "c", ts, 10) for ts in ts_by_usage.values()]
    expected = ("c", steps, 10.0, (steps + 1) / 20, p95 / 10, steps / 10)
    assert_rows_equal(usage.capacity_headroom(readings(spark, samples)), [expected])


def test_usage_spike_must_exceed_twice_the_trailing_week_median(spark):
    usage_by_hours_ago = {
        "spike": {169: 500, 168: 1, 3: 2, 2: 4, 1: 4, 0: 9},
        "doubled": {3: 3, 2: 3, 1: 3, 0: 6},
        "too_new": {169: 1, 2: 1, 1: 1, 0: 9},
        "idle": {3: 0, 2: 0, 1: 0, 0: 9},
    }
    samples = [
        cpu(cluster, ago(hours=hours), value)
        for cluster, values in usage_by_hours_ago.items()
        for hours, value in values.items()
    ]
    spikes_df = usage.usage_spikes(hourly_gauges(readings(spark, samples)))
    assert_rows_equal(spikes_df, [(END, "spike", "clusters_cpu", 9.0, 3.0, 4, 3.0)])
