"""Tests for package adoption metrics, using hand-computed expected rows."""

import pytest

from fleettally.plans import adoption, figures, holdings, presence
from fleettally.plans.facts import build_weekly_cohort_hours
from fleettally.plans.stages import compute_stage_transitions
from fleettally.plans.versions import numeric_version_lag
from tests.builders import END, ago, cpu, install_sample, readings, subscription_sample
from tests.compare import assert_rows_equal


def make_cluster_samples(cluster, domain, ts, *names):
    return [
        subscription_sample(cluster, domain, ts),
        *(install_sample(cluster, name, ts) for name in names),
    ]


@pytest.mark.parametrize("tile_side", [1, holdings.TILE_SIDE])
def test_packages_are_attributed_to_customers_only_for_overlapping_hours(
    spark, monkeypatch, tile_side
):
    monkeypatch.setattr(holdings, "TILE_SIDE", tile_side)
    earlier, earliest = ago(hours=1), ago(hours=2)
    samples = make_cluster_samples(
        "a", "old.example", earliest, "packageserver", "etcd.v1", "gone.v1"
    )
    samples += make_cluster_samples(
        "a", "new.example", earlier, "packageserver", "etcd.v1", "etcd.v2"
    )
    samples += make_cluster_samples("a", "new.example", END, "packageserver", "etcd.v2")
    samples += make_cluster_samples("b", None, END, "packageserver", "etcd")
    samples += make_cluster_samples("unserved", "new.example", END, "solo.v1")
    external_presence = presence.build_weekly_external_presence(
        readings(spark, samples)
    )
    assert_rows_equal(
        figures.customer_packages(external_presence).drop("week_end"),
        [
            ("old.example", "etcd", 1, 1, 1, earliest, earliest),
            ("old.example", "gone", 1, 1, 1, earliest, earliest),
            ("new.example", "etcd", 1, 2, 2, earlier, END),
            (None, "etcd", 1, 1, 0, END, END),
        ],
    )
    assert_rows_equal(
        adoption.top_packages(external_presence).drop("week_end"),
        [(1, "etcd", 2, 2, 4), (2, "gone", 1, 1, 1), (3, "solo", 1, 1, 1)],
    )


def test_retention_counts_clusters_that_return_after_a_gap(spark):
    first_seen = ago(days=2)
    samples = [
        row
        for name in "ab"
        for row in make_cluster_samples(name, None, first_seen, "packageserver")
    ]
    samples += make_cluster_samples("a", None, END, "packageserver", "etcd.v1")
    retention_df = adoption.cluster_retention(
        presence.build_weekly_cohorts(readings(spark, samples))
    )
    assert_rows_equal(
        retention_df, [(first_seen, 0, 2, 2, 0, 1.0), (first_seen, 2, 2, 1, 1, 0.5)]
    )


def test_version_lag_orders_versions_numerically(spark):
    samples = make_cluster_samples(
        "a", None, END, "x.v0.9.0", "x.v0.10.0"
    ) + make_cluster_samples("b", None, END, "x.v0.2")
    lag_df = numeric_version_lag(presence.installs(readings(spark, samples)))
    expected = [
        ("a", "v0.10.0", "v0.10.0", 0, True),
        ("b", "v0.2", "v0.10.0", 2, False),
    ]
    assert_rows_equal(lag_df.drop("week_end", "package"), expected)


def test_stage_transitions_track_weekly_changes_per_cluster(spark):
    previous_week = ago(days=7)
    samples = make_cluster_samples(
        "grows", None, previous_week, "packageserver"
    ) + make_cluster_samples("leaves", None, previous_week)
    samples += make_cluster_samples("grows", None, END, "packageserver", "etcd.v1")
    samples += [
        cpu("own", previous_week, 1),
        *make_cluster_samples("own", "vendor.example", END, "packageserver"),
    ]
    assert_rows_equal(
        compute_stage_transitions(readings(spark, samples)),
        [
            (previous_week, "grows", "silent", "server"),
            (previous_week, "leaves", "silent", "external"),
            (previous_week, "own", "silent", "unsubscribed"),
            (END, "grows", "server", "optional"),
            (END, "leaves", "external", "silent"),
            (END, "own", "unsubscribed", "internal"),
        ],
    )


def test_halving_bias_is_computed_per_cluster(spark):
    cpu_usage = [
        ("falling", hour, cores) for hour, cores in enumerate([8, 4, 2, 2])
    ] + [("flat", 0, 6)]
    samples = []
    for cluster, hour, cores in cpu_usage:
        ts = ago(hours=hour)
        samples += [
            cpu(cluster, ts, cores),
            *make_cluster_samples(cluster, None, ts, "packageserver"),
        ]
    bias_df = figures.compute_halving_bias(
        build_weekly_cohort_hours(readings(spark, samples))
    )
    assert_rows_equal(
        bias_df, [(END, "avg_cpu_server_clusters", 2, 5.0, 4.5, 0.5, 1.0)]
    )
