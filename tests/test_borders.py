"""Boundary tests for snapshot, range, audit and history queries, using hand-computed rows."""

import math
from datetime import date, timedelta

import pytest

from fleettally.plans.responses import decode_bodies
from fleettally.queries import get_query_catalog
from fleettally.telemetry import CPU_USAGE, GIB, MEMORY_USAGE, NODE_COUNT
from tests.builders import (
    END,
    abnormal_sample,
    ago,
    cpu,
    make_df,
    install_sample,
    response_row,
    sample,
    subscription_sample,
    write_tables,
)
from tests.compare import assert_rows_equal, rows

HOUR_BEFORE = ago(hours=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs the named query on them."""
    return lambda name, **tables: get_query_catalog()[name](
        spark, write_tables(tmp_path, **tables)
    )


def history(*lines):
    return [(1, "site.csv", "\n".join(lines))]


def test_snapshot_uses_five_minute_lookback_and_ends_one_second_early_on_wednesday(run):
    samples = [
        subscription_sample("a", "x.example", HOUR_BEFORE),
        subscription_sample("nameless", None, ago(minutes=64)),
        subscription_sample("stale", "x.example", ago(minutes=65)),
        subscription_sample("own", "eu.parent.example", HOUR_BEFORE),
        subscription_sample("too_late", "x.example", END),
        subscription_sample("in_time", "x.example", ago(minutes=5)),
        install_sample("a", "packageserver", HOUR_BEFORE, version="2"),
        abnormal_sample("a", "packageserver", HOUR_BEFORE, version="1", value=0.0),
        install_sample("a", "etcd.v1", HOUR_BEFORE, version="1"),
        abnormal_sample("a", "etcd.v1", HOUR_BEFORE, reason="Failed"),
        install_sample("a", "fell.v1", ago(minutes=61)),
        install_sample("a", "fell.v1", HOUR_BEFORE, 0.0),
        install_sample("a", "unknown.v1", HOUR_BEFORE, math.nan),
    ]
    expected = [
        (HOUR_BEFORE, "email_clusters", "a", "x.example", None, None),
        (HOUR_BEFORE, "email_clusters", "nameless", None, None, None),
        (END, "email_clusters", "in_time", "x.example", None, None),
        (HOUR_BEFORE, "server_operators", "a", None, "packageserver", "2"),
        (HOUR_BEFORE, "server_retired", "a", None, "packageserver", "1"),
        (HOUR_BEFORE, "retired_operators", "a", None, "packageserver", None),
        (HOUR_BEFORE, "csv_operators", "a", None, "etcd.v1", None),
    ]
    assert_rows_equal(run("point_presence", metric_samples=samples), expected)


def test_point_fallback_error_uses_only_hours_with_both_values(run):
    samples = [
        *(cpu("rising", ago(minutes=90), 2), cpu("rising", HOUR_BEFORE, 6)),
        cpu("steady", HOUR_BEFORE, 3),
        *(cpu("mid_hour", ago(minutes=90), 1), cpu("too_late", END, 1)),
        *(cpu("spoilt", ago(minutes=90), math.nan), cpu("spoilt", HOUR_BEFORE, 5)),
        cpu("next_day", ago(minutes=-10), 1),
    ]
    expected = [
        (END, "clusters_cpu", 2, 2, 1, 1.0, 2.0),
        (ago(days=-1), "clusters_cpu", 0, 1, 0, None, None),
    ]
    assert_rows_equal(run("point_fallback_error", metric_samples=samples), expected)


def test_range_stats_count_each_point_in_three_sliding_windows(run):
    samples = [
        *(cpu("a", END, 2), cpu("a", END, 4), cpu("a", ago(minutes=1), 100)),
        *(cpu("a", ago(hours=2), 10), cpu("a", ago(minutes=30), None)),
        cpu("b", END, math.inf, role=""),
        cpu(None, END, 1),
    ]
    cluster_a_stats = {
        2: (1, 10.0),
        1: (1, 10.0),
        0: (2, 7.0),
        -1: (1, 4.0),
        -2: (1, 4.0),
    }
    expected = [
        (CPU_USAGE, "_id=a", ago(hours=hours), *stats)
        for hours, stats in cluster_a_stats.items()
    ]
    expected += [
        (CPU_USAGE, "_id=b", ago(hours=-hours), 1, math.inf) for hours in range(3)
    ]
    assert_rows_equal(run("series_range_stats", metric_samples=samples), expected)


def test_shared_cluster_counts_fully_in_each_customer_footprint(run):
    owners = [
        ("a", "x"),
        ("shared", "x"),
        ("shared", "y"),
        ("faulty", "z"),
        ("nameless", None),
    ]
    samples = [
        *(subscription_sample(cluster, domain) for cluster, domain in owners),
        *(subscription_sample("a", "x", HOUR_BEFORE), cpu("a", HOUR_BEFORE, 4)),
        *(
            cpu("a", END, 2),
            cpu("shared", END, 3),
            cpu("faulty", END, -1),
            cpu("nameless", END, 8),
        ),
        *(sample(NODE_COUNT, "a", END, 4), sample(MEMORY_USAGE, "a", END, 2 * GIB)),
        cpu("a", ago(hours=2), 50),
    ]
    expected = [
        (END, "x", 2, 3, 9.0, 4.0, 2.0, 5.0),
        (END, "y", 1, 1, 3.0, None, None, 3.0),
        (END, "z", 1, 1, None, None, None, None),
    ]
    assert_rows_equal(run("customer_footprint", metric_samples=samples), expected)


def test_quality_audit_counts_overlapping_issues_by_sender_and_day(run):
    samples = [
        *(cpu("a", END, 1), cpu("a", END, 1, role="")),
        cpu("a", END, 2, delay=timedelta(minutes=10)),
        *(cpu("b", END, value) for value in (math.nan, math.nan, None)),
        *(cpu("", END, -1, delay=timedelta(seconds=600.5)), cpu(None, END, -math.inf)),
        cpu("a", ago(microseconds=1), 1),
        cpu("a", END, 9, sender=2),
    ]
    expected = [
        (1, date(2024, 1, 31), 8, 2, 1, 3, 1, 1, 600.5, 5, 2),
        (1, date(2024, 1, 30), 1, 0, 0, 0, 0, 0, 0.0, 0, 0),
        (2, date(2024, 1, 31), 1, 0, 0, 0, 0, 0, 0.0, 0, 0),
    ]
    assert_rows_equal(run("telemetry_quality_audit", metric_samples=samples), expected)


def test_latest_runs_are_ordered_by_date_then_line_number_descending(run):
    files = history(
        "report_date,total_customers,total_customers",
        "10/2/2023,1,99",
        "9/25/2023,2,99",
        "10/2/2023,inf,99",
        "someday,4,99",
        "1/4/2023,[5],99",
        "12/28/2022,6,99",
        "9/25/2023,2,99",
    )
    expected = [
        (1, 1, 3, date(2023, 10, 2), None, None, None),
        (1, 2, 1, date(2023, 10, 2), 1.0, None, None),
        (1, 3, 7, date(2023, 9, 25), 2.0, None, None),
        (1, 4, 2, date(2023, 9, 25), 2.0, None, None),
        (1, 5, 5, date(2023, 1, 4), 5.0, None, None),
    ]
    assert_rows_equal(run("history_latest_runs", history_files=files), expected)


def test_trend_forecast_requires_three_dates_and_skips_missing_weeks(run):
    files = history(
        "report_date,total_customers,server_clusters,optional_clusters",
        "1/4/2023,99,5,1",
        "1/4/2023,0,5,1",
        "1/11/2023,3,5,",
        "1/25/2023,3,5,2",
    )
    expected = [
        (1, "total_customers", 3, date(2023, 1, 25), 6 / 7, 48 / 7),
        (1, "server_clusters", 3, date(2023, 1, 25), 0.0, 5.0),
    ]
    assert_rows_equal(run("adoption_trend_forecast", history_files=files), expected)


def test_response_measures_matches_decode_bodies_for_mistyped_fields(spark, run):
    # These elements are deliberately malformed.
    malformed_elements = [
        '{"metric":{"_id":"odd"},"value":"7"}',
        '{"metric":"none","value":[1,"7"]}',
        '{"metric":["x"],"value":{"a":1}}',
        '{"metric":{"_id":5,"name":{"a":1}},"value":[1,7]}',
        "{}",
    ]
    valid_element = '{"metric":{"_id":"good"},"value":[1,"2"]}'
    responses = [
        response_row(i, "clusters_cpu", f" [{element},{valid_element}]\n", shard=i)
        for i, element in enumerate(malformed_elements)
    ]
    columns = ("shard_id", "cluster_id", "name", "value")
    decoded_df = decode_bodies(make_df(spark, "query_responses", responses)).dropna(
        subset="cluster_id"
    )
    actual = rows(run("response_measures", query_responses=responses), *columns)
    assert (4, "good", None, 2.0) in actual
    assert_rows_equal(actual, rows(decoded_df, *columns))
