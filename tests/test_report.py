"""Tests for report KPIs, using fleets small enough to verify by hand."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleettally.functions.periods import timestamp_literal
from fleettally.plans.figures import (
    halving_mean,
    pivot_server_version_counts,
    server_version_columns,
    server_version_counts,
)
from fleettally.plans.gauges import hourly_gauges
from fleettally.plans.presence import get_live_servers
from fleettally.plans.report import (
    COUNT_KPIS,
    REPORT_KPIS,
    build_period_reports,
    weekly_report,
)
from fleettally.plans.snapshots import select_snapshot_readings
from fleettally.telemetry import (
    CPU_USAGE,
    GIB,
    INSTALL_ABNORMAL,
    INSTALL_SUCCEEDED,
    MEMORY_USAGE,
    NODE_COUNT,
    SUBSCRIPTION,
    WORKLOAD_CPU_USAGE,
    WORKLOAD_MEMORY_USAGE,
)
from tests.builders import (
    REPORT_DATE,
    END,
    abnormal_sample,
    ago,
    aware,
    cpu,
    install_sample,
    readings,
    sample,
    subscription_sample,
)
from tests.compare import assert_rows_equal

# Each entry is (metric, clusters, labels, values for the last four hours, newest first).
SIX_CLUSTER_SERIES = [
    (SUBSCRIPTION, "c1 c2", {"email_domain": "a.example"}, [1] * 4),
    (SUBSCRIPTION, "c3", {"email_domain": "b.example"}, [1] * 4),
    (SUBSCRIPTION, "c4", {"email_domain": "eu.parent.example"}, [1] * 4),
    (SUBSCRIPTION, "c5", {"email_domain": "notparent.example"}, [1] * 4),
    (
        INSTALL_SUCCEEDED,
        "c1 c2 c3 c4 c6",
        {"name": "packageserver", "version": "0.9.0"},
        [1] * 4,
    ),
    (INSTALL_SUCCEEDED, "c1", {"name": "etcd.v0.10.0"}, [1, 1, None, None]),
    (INSTALL_SUCCEEDED, "c1", {"name": "etcd.v0.9.0"}, [None, None, 1, 1]),
    (INSTALL_SUCCEEDED, "c1 c3", {"name": "kafka.v1.0.0"}, [1] * 4),
    (INSTALL_SUCCEEDED, "c2 c5", {"name": "etcd.v0.10.0"}, [1] * 4),
    (INSTALL_SUCCEEDED, "c2", {"name": "redis.v1.0.0"}, [0] * 4),
    (INSTALL_SUCCEEDED, "c4", {"name": "etcd.v0.9.0"}, [1] * 4),
    (INSTALL_SUCCEEDED, "c5", {"name": "kafka.v2.0.0"}, [1] * 4),
    (INSTALL_ABNORMAL, "c3", {"name": "kafka.v1.0.0", "reason": "Replaced"}, [1] * 4),
    (INSTALL_ABNORMAL, "c2", {"name": "etcd.v0.10.0", "reason": "Failed"}, [1] * 4),
    (CPU_USAGE, "c1", {}, [8, 4, 2, 2]),
    (CPU_USAGE, "c2", {}, [4, -1, 4, 4]),
    (CPU_USAGE, "c3", {}, [1, 1, 2, 0]),
    (CPU_USAGE, "c4 c5 c6", {}, [100] * 4),
    (WORKLOAD_CPU_USAGE, "c1", {}, [2, 2, 1, 1]),
    (WORKLOAD_CPU_USAGE, "c2", {}, [1] * 4),
    (WORKLOAD_CPU_USAGE, "c3", {}, [0.5] * 4),
    (MEMORY_USAGE, "c1", {}, [16 * GIB] * 4),
    (MEMORY_USAGE, "c2", {}, [8 * GIB] * 4),
    (MEMORY_USAGE, "c3", {}, [6 * GIB] * 4),
    (WORKLOAD_MEMORY_USAGE, "c1", {}, [8 * GIB] * 4),
    (WORKLOAD_MEMORY_USAGE, "c3", {}, [1.5 * GIB] * 4),
    (NODE_COUNT, "c1 c2 c3", {"role": "control"}, [3] * 4),
    (NODE_COUNT, "c1", {"role": "worker"}, [3] * 4),
]
SIX_CLUSTER_REPORT = {
    "report_date": "1/31/2024",
    "total_customers": 3,
    "server_customers": 2,
    "unique_operators": 2,
    "server_clusters": 3,
    "optional_clusters": 2,
    "avg_cpu_server_clusters": 3.0,
    "avg_node_server_clusters": 4.0,
    "avg_ram_server_clusters": 10.0,
    "avg_cpu_optional_clusters": 4.0,
    "avg_node_optional_clusters": 4.5,
    "avg_ram_optional_clusters": 12.0,
    "workload_cpu_server_clusters": 1.0,
    "workload_ram_server_clusters": 4.75,
    "workload_cpu_optional_clusters": 1.25,
    "workload_ram_optional_clusters": 8.0,
    "server_utilization_cpu": 53 / 144,
    "optional_utilization_cpu": 0.34375,
    "server_utilization_ram": 0.375,
    "optional_utilization_ram": 0.5,
    "avg_cluster": 5 / 3,
    "clusters_one": 1,
    "clusters_twotofour": 2,
    "clusters_fivetonine": 0,
    "cluster_moreten": 0,
    "latest_version": 40.0,
}


def make_six_cluster_samples():
    return [
        sample(metric, cluster, ago(hours=hour, minutes=5 * step), value, **labels)
        for metric, clusters, labels, values in SIX_CLUSTER_SERIES
        for cluster in clusters.split()
        for hour, value in enumerate(values)
        for step in range(12)
    ]


def served(cluster, domain="a.example", ts=END):
    return [
        subscription_sample(cluster, domain, ts),
        install_sample(cluster, "packageserver", ts),
    ]


def report(spark, samples, **options):
    (row,) = weekly_report(readings(spark, samples), REPORT_DATE, **options).collect()
    return row.asDict()


def test_computes_all_kpis_for_six_clusters(spark):
    row = report(spark, make_six_cluster_samples(), hours=4)
    assert list(row) == list(SIX_CLUSTER_REPORT)
    assert row == pytest.approx(SIX_CLUSTER_REPORT)


def test_report_ignores_duplicates_and_row_and_label_order(spark):
    samples = make_six_cluster_samples()
    duplicates = [
        (metric, [("zone", ""), *labels[::-1]], *rest)
        for metric, labels, *rest in samples
    ]
    assert report(spark, duplicates[::-1] + samples) == pytest.approx(
        SIX_CLUSTER_REPORT
    )


def test_empty_input_returns_zero_counts_and_null_means(spark):
    expected = {kpi: 0 if kpi in COUNT_KPIS else None for kpi in REPORT_KPIS}
    assert report(spark, []) == {"report_date": "1/31/2024", **expected}


def test_halving_mean_weights_oldest_hour_most(spark):
    hourly_values = [
        (ago(hours=hour), value) for hour, value in enumerate([8, 4, 2, 2])
    ]
    samples = [
        row
        for ts, value in hourly_values
        for row in [*served("c", ts=ts), cpu("c", ts, value)]
    ]
    assert (
        report(spark, samples, time_mean=halving_mean)["avg_cpu_server_clusters"] == 3
    )


def test_period_includes_end_and_excludes_start(spark):
    timestamps = [
        ago(microseconds=-1),
        END,
        ago(hours=4, microseconds=-1),
        ago(hours=4),
    ]
    # Timestamp i has 2**i customers, so the total identifies which timestamps were included.
    samples = [
        subscription_sample("c", f"{i}-{n}.example", ts)
        for i, ts in enumerate(timestamps)
        for n in range(2**i)
    ]
    assert report(spark, samples, hours=4)["total_customers"] == 2 + 4


def test_cohort_rules(spark):
    samples = [
        *served("apart", "apart.example"),
        subscription_sample("apart", "apart.example", ago(hours=1)),
        install_sample("apart", "etcd.v1", ago(hours=1)),
        *served("retired_server", None),
        abnormal_sample("retired_server", "packageserver", version="any"),
        install_sample("retired_server", "etcd.v1"),
    ]
    row = report(spark, samples)
    assert (row["server_clusters"], row["optional_clusters"]) == (1, 1)
    assert (
        row["total_customers"],
        row["server_customers"],
        row["unique_operators"],
    ) == (2, 0, 1)


def test_size_buckets_and_unversioned_names(spark):
    sizes = [1, 2, 5, 6, 9, 10]
    samples = [subscription_sample(f"c{size}", "a.example") for size in sizes]
    samples += [
        install_sample(f"c{size}", f"p{n}") for size in sizes for n in range(size)
    ]
    assert list(report(spark, samples).values())[-6:] == [5.5, 1, 2, 2, 1, 0.0]


def test_excluded_domains_are_configurable(spark):
    samples = [
        *served("a", "vendor.example"),
        *served("b", "x.test"),
        *served("c", "x.test.org"),
    ]
    assert report(spark, samples, excluded_domains=r".*\.test")["server_clusters"] == 2


def test_hour_is_counted_in_every_overlapping_period(spark):
    period_ends = F.array(
        *[timestamp_literal(aware(ago(days=days))) for days in (-1, 0, 0, 1)]
    )
    periods_df = spark.range(1).select(F.explode(period_ends).alias("period_end"))
    reports_df = build_period_reports(readings(spark, served("c")), periods_df)
    assert_rows_equal(
        reports_df.select("report_date", "server_clusters"),
        [("2/1/2024", 1), ("1/31/2024", 1), ("1/30/2024", 0)],
    )


def test_only_final_report_snapshot_is_taken_one_second_early(spark):
    day_before = ago(days=1)
    hour_ends = [END, day_before]
    samples = [
        cpu("c", end - timedelta(seconds=offset), offset)
        for end in hour_ends
        for offset in (2, 0)
    ]
    for report_end, expected_values in [
        (None, [2.0, 0.0]),
        (aware(day_before), [0.0, 2.0]),
    ]:
        snapshots_df = hourly_gauges(
            select_snapshot_readings(readings(spark, samples), report_end)
        )
        assert_rows_equal(
            snapshots_df.select("hour_end", "value"), zip(hour_ends, expected_values)
        )


def test_pivots_server_versions_to_columns(spark):
    week_before = ago(days=7)
    samples = [
        subscription_sample(cluster, "a.example", ts)
        for cluster in "ab"
        for ts in (END, week_before)
    ]
    samples += [
        install_sample(cluster, "packageserver", version="0.10.0") for cluster in "ab"
    ]
    samples += [
        install_sample("a", "packageserver", ts, version="0.9.0")
        for ts in (END, week_before)
    ]
    counts_df = server_version_counts(get_live_servers(readings(spark, samples)))
    pivoted_df = server_version_columns(counts_df, ["0.10.0", "0.9.0"])
    assert pivoted_df.columns == ["week_end", "0.10.0 version", "0.9.0 version"]
    assert_rows_equal(pivoted_df, [(END, 1, 1), (week_before, 0, 1)])


def test_pivot_supports_many_server_versions_in_one_row(spark):
    counts_df = spark.range(10_001).selectExpr(
        "1 week_end", "string(id) version", "id cluster_count"
    )
    (row,) = pivot_server_version_counts(counts_df).collect()
    assert row.cells == {f"{n} version": n for n in range(10_001)}


@pytest.mark.parametrize(
    "date", ["", None, "1312024", "02302024", " 01312024", "01010000"]
)
def test_rejects_invalid_date(spark, date):
    with pytest.raises(ValueError, match="MMDDYYYY"):
        weekly_report(readings(spark, []), date)


def test_rejects_empty_period(spark):
    with pytest.raises(ValueError, match="0 hours"):
        report(spark, [], hours=0)
