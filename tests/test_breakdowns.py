"""Tests for the per-step breakdowns against hand-computed expected rows."""

import math
from datetime import timedelta

import pytest

from fleettally.operators.resample import downsample_steps
from fleettally.plans import breakdowns
from fleettally.telemetry import CPU_CAPACITY
from tests.builders import (
    REPORT_DATE,
    END,
    abnormal_sample,
    ago,
    install_sample,
    readings,
    sample,
    subscription_sample,
)
from tests.compare import assert_rows_equal, rows

STEP_BEFORE = ago(minutes=5)


@pytest.fixture(scope="module")
def fleet(spark):
    same_step_samples = [
        subscription_sample("together", "first.example", value=math.nan),
        subscription_sample("together", "second.example", value=-5.0),
        install_sample("together", "packageserver", version="2"),
        install_sample("together", "packageserver", STEP_BEFORE, version="2"),
        *(
            install_sample("together", "etcd.v1", namespace=namespace)
            for namespace in "xy"
        ),
        install_sample("together", "old.v1"),
        abnormal_sample("together", "old.v1"),
        abnormal_sample("together", "etcd.v1", STEP_BEFORE),
    ]
    different_step_samples = [
        subscription_sample("apart", None),
        install_sample("apart", "packageserver"),
        install_sample("apart", "etcd.v1", STEP_BEFORE),
        install_sample("apart", "broken.v1", value=math.nan),
    ]
    idle_server_samples = [
        subscription_sample("idle", None),
        install_sample("idle", "packageserver", value=0.0, version="1"),
        install_sample("idle", "etcd.v1"),
    ]
    other_subscriptions = [
        subscription_sample("own", "vendor.example"),
        subscription_sample("earlier", "first.example", ago(hours=1)),
        subscription_sample("outside", "first.example", ago(hours=3)),
    ]
    cpu_samples = [
        sample(CPU_CAPACITY, "together", END, 4.0),
        sample(CPU_CAPACITY, "idle", END, 8.0),
        sample(CPU_CAPACITY, "apart", END, math.inf),
        sample(CPU_CAPACITY, "together", STEP_BEFORE, 12.0),
        sample(CPU_CAPACITY, "apart", STEP_BEFORE, 2.0),
    ]
    return readings(
        spark,
        same_step_samples
        + different_step_samples
        + idle_server_samples
        + other_subscriptions
        + cpu_samples,
    )


def get_rows_at_end(result_df):
    return [row[1:] for row in rows(result_df) if row[0] == END]


def test_subscription_window_excludes_start(fleet):
    one_hour_rows = [(1, "first.example", 1), (1, "second.example", 1), (1, None, 2)]
    three_hour_rows = [(3, "first.example", 2), (3, "second.example", 1), (3, None, 2)]
    assert_rows_equal(
        get_rows_at_end(breakdowns.subscriptions_by_customer(fleet)),
        one_hour_rows + three_hour_rows,
    )


def test_adoption_requires_server_and_package_at_same_step(fleet):
    expected = [("first.example", 1), ("second.example", 1)]
    assert_rows_equal(get_rows_at_end(breakdowns.adopting_by_customer(fleet)), expected)


def test_install_is_attributed_to_highest_value_subscription_with_nan_last(fleet):
    expected = [
        (ago(hours=-offset), "second.example", "etcd.v1", 1) for offset in range(3)
    ]
    assert_rows_equal(breakdowns.installs_by_customer(fleet), expected)


def test_live_names_require_server_with_any_value_at_same_step(fleet):
    expected = [("together", 1, 1), ("apart", 1, 0), ("idle", 0, 1)]
    assert_rows_equal(
        get_rows_at_end(breakdowns.live_names_by_cluster(fleet)), expected
    )


def test_server_versions_count_only_installed_servers(fleet):
    assert_rows_equal(
        get_rows_at_end(breakdowns.clusters_by_server_version(fleet)),
        [("2", 1), (None, 1)],
    )
    expected_steps = [("together", "2", 2), ("apart", None, 1)]
    assert_rows_equal(
        get_rows_at_end(breakdowns.server_version_steps(fleet)), expected_steps
    )


def test_series_counts_include_each_namespace_and_retired_installs(fleet):
    expected = [("together", 1, 3), ("apart", 1, 1), ("idle", 0, 1)]
    assert_rows_equal(get_rows_at_end(breakdowns.series_by_cluster(fleet)), expected)


def test_fleet_means_average_over_series_then_steps(fleet):
    expected = [("capacity_cpu", True, 9.0, 2), ("capacity_cpu", False, 2.0, 1)]
    assert_rows_equal(get_rows_at_end(breakdowns.stepwise_fleet_means(fleet)), expected)
    downsampled_means_df = breakdowns.stepwise_fleet_means(
        downsample_steps(fleet, timedelta(minutes=30))
    )
    assert_rows_equal(
        get_rows_at_end(downsampled_means_df), [("capacity_cpu", True, 6.0, 1)]
    )


def test_instant_breakdowns_accept_server_with_any_value(fleet):
    assert_rows_equal(
        get_rows_at_end(breakdowns.instant_customer_breakdowns(fleet)),
        [
            ("subscriptions", "first.example", None, 1),
            ("subscriptions", "second.example", None, 1),
            ("subscriptions", None, None, 2),
            ("adopting", "first.example", None, 1),
            ("adopting", "second.example", None, 1),
            ("adopting", None, None, 1),
            ("installs", "second.example", "etcd.v1", 1),
            ("installs", None, "etcd.v1", 1),
        ],
    )
    assert_rows_equal(
        get_rows_at_end(breakdowns.instant_fleet_breakdowns(fleet)),
        [
            ("server_names", "together", 1.0),
            ("server_names", "apart", 1.0),
            ("optional_names", "together", 1.0),
            ("optional_names", "idle", 1.0),
            ("server_version", "2", 1.0),
            ("server_version", None, 1.0),
            ("capacity_cpu", None, 6.0),
        ],
    )


def test_report_filters_by_date_and_excluded_domains(fleet):
    report_df = breakdowns.breakdown_report(
        fleet, REPORT_DATE, excluded_domains=r"second\.example"
    )
    assert_rows_equal(
        report_df.filter("breakdown like '%customer'")[
            "breakdown", "email_domain", "value"
        ],
        [
            ("subscriptions_by_customer", "first.example", 2.0),
            ("subscriptions_by_customer", "vendor.example", 1.0),
            ("subscriptions_by_customer", None, 2.0),
            ("adopting_by_customer", "first.example", 1.0),
            ("installs_by_customer", "first.example", 1.0),
        ],
    )
    assert rows(report_df, "report_date") == [("1/31/2024",)] * 13
    with pytest.raises(ValueError, match="MMDDYYYY"):
        breakdowns.breakdown_report(fleet, "02302024")
