"""Tests that streaming jobs handle late-arriving data and recover from a crash at any commit."""

import math

import pyarrow.parquet as pq
import pytest

from fleettally.operators.readings import to_readings
from fleettally.sources.stored import StoredTable, partition_by_day
from fleettally.sources.tables import METRIC_SAMPLES
from fleettally.streaming.hourly import (
    HourlyCohortsJob,
    HourlyGaugesJob,
    WeeklyReportJob,
)
from fleettally.streaming.job import (
    store_and_read_related_rows,
    write_batch_idempotently,
)
from fleettally.streaming.packages import CustomerInstallsJob, PackageInventoryJob
from fleettally.streaming.responses import ResponseCoverageJob
from fleettally.streaming.samples import ReportingSessionsJob, SampleDedupJob
from fleettally.streaming.source import replay_table, read_file_stream
from tests.builders import (
    END,
    abnormal_sample,
    ago,
    make_arrow_table,
    cpu,
    make_df,
    install_sample,
    response_row,
    sample,
    subscription_sample,
)
from tests.compare import assert_rows_equal
from tests.stops import stopped_at_commit

before_or_after_commit = pytest.mark.parametrize("published", [False, True])


class StreamHarness:
    """Write input files for a streaming job, restarting it from its saved state for each file."""

    def __init__(self, spark, folder, job_class):
        self.spark, self.job_class = spark, job_class
        self.source = folder / "source"
        self.output = folder / "job"
        self.source.mkdir()

    def job(self):
        return self.job_class(self.spark, self.output)

    def run(self):
        return self.job().catch_up(
            read_file_stream(self.spark, self.job_class.source, self.source)
        )

    def deliver(self, *rows):
        file_name = f"{len(list(self.source.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(self.job_class.source.name, rows), self.source / file_name
        )
        return self.run()

    def deliver_with_a_stop(self, rows, commit, published):
        with stopped_at_commit(commit, published):
            self.deliver(*rows)
        return self.run()


@before_or_after_commit
def test_deduplicates_across_batches(spark, tmp_path, published):
    harness = StreamHarness(spark, tmp_path, SampleDedupJob)
    harness.deliver(cpu("c", END, 1), cpu("c", END, math.nan))
    resent_samples = [
        cpu("c", END, 1, zone="", sender=2),
        cpu("c", END, math.nan),
        cpu("c", END, 2),
    ]
    deduped_df = harness.deliver_with_a_stop(
        [*resent_samples, cpu("c", END, None), cpu("", END, 1)], 2, published
    )
    assert_rows_equal(deduped_df.select("value"), [(1.0,), (2.0,), (math.nan,)])
    assert_rows_equal(
        harness.job().rejected().select("reason"), [("no_value",), ("no_cluster",)]
    )


@before_or_after_commit
def test_late_samples_replace_points_and_invalidate_hours(spark, tmp_path, published):
    harness = StreamHarness(spark, tmp_path, HourlyGaugesJob)
    initial_df = harness.deliver(
        *[cpu(cluster, ago(minutes=1), 2) for cluster in "abcd"]
    )
    assert initial_df.count() == 4
    late_samples = [
        cpu("a", END, 1),
        cpu("b", ago(minutes=2), 9),
        cpu("b", ago(minutes=9), 4),
    ]
    gauges_df = harness.deliver_with_a_stop(
        [*late_samples, cpu("c", END, math.inf)], 1, published
    )
    expected = [("a", 1.0, 1), ("b", 3.0, 2), ("d", 2.0, 1)]
    assert_rows_equal(gauges_df.select("cluster_id", "value", "step_count"), expected)


def test_series_key_ignores_empty_and_null_labels(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, HourlyGaugesJob)
    earlier = ago(minutes=1)
    harness.deliver(
        cpu("a", END, 2), cpu("a", END, 5, zone=""), cpu("b", END, 1), cpu("c", END, 1)
    )
    late_samples = [
        cpu("a", END, 3, zone=None),
        cpu("a", earlier, 9),
        cpu("c", END, math.nan, zone=""),
    ]
    gauges_df = harness.deliver(
        *late_samples, cpu("b", END, None, zone="z"), cpu("b", earlier, 2, zone="z")
    )
    assert_rows_equal(
        gauges_df.select("cluster_id", "value", "step_count"),
        [("a", 5.0, 1), ("b", 3.0, 1)],
    )


def test_gauges_include_state_stored_as_individual_readings(spark, tmp_path):
    session = spark.newSession()
    existing_df = to_readings(
        make_df(session, "metric_samples", [cpu("c", ago(minutes=9), 4)])
    )
    table = StoredTable(
        session,
        tmp_path / "readings",
        existing_df.schema.toNullable(),
        partition_by_day("ts"),
    )
    write_batch_idempotently(table, existing_df, 0)
    job = HourlyGaugesJob(session, tmp_path)
    for batch_id, value in ((1, 2), (2, 6)):
        job.apply(
            job.prepare(make_df(session, "metric_samples", [cpu("c", END, value)])),
            batch_id,
        )
        assert_rows_equal(
            job.result().select("value", "step_count"), [((4 + value) / 2, 2)]
        )


def test_late_samples_set_and_clear_cohort_flags(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, HourlyCohortsJob)
    names = server, optional = "packageserver", "x.v1"
    installs = [
        install_sample(cluster, name, ago(minutes=1))
        for cluster in "ab"
        for name in names
    ]
    assert_rows_equal(
        harness.deliver(*installs, subscription_sample("a", None)),
        [(END, "a", True, True)],
    )
    late_samples = [
        install_sample("a", optional, END, 0),
        subscription_sample("b", "b.example"),
        abnormal_sample("b", server),
    ]
    cohorts_df = harness.deliver_with_a_stop(late_samples, 2, published=False)
    assert_rows_equal(cohorts_df, [(END, "a", True, False), (END, "b", False, True)])


@pytest.mark.parametrize("commit", [2, 3])
def test_late_samples_update_earlier_weekly_report(spark, tmp_path, commit):
    harness = StreamHarness(spark, tmp_path, WeeklyReportJob)
    earlier = ago(days=8)
    unsubscribed_samples = [
        install_sample("c", "packageserver", earlier),
        cpu("c", earlier, 3),
    ]
    harness.deliver(subscription_sample("c", "a.example"), *unsubscribed_samples)
    late_samples = [subscription_sample("c", "a.example", earlier)]
    reports_df = harness.deliver_with_a_stop(late_samples, commit, published=True)
    assert_rows_equal(
        reports_df.select("report_date", "server_clusters", "avg_cpu_server_clusters"),
        [("1/24/2024", 1, 3.0), ("1/31/2024", 0, None)],
    )


@before_or_after_commit
def test_late_sample_merges_two_sessions(spark, tmp_path, published):
    def make_samples(*minutes_ago):
        return [sample("any", "c", ago(minutes=minute), None) for minute in minutes_ago]

    harness = StreamHarness(spark, tmp_path, ReportingSessionsJob)
    assert harness.deliver(*make_samples(-20, 10, 50, 100, 3000)).count() == 5
    sessions_df = harness.deliver_with_a_stop(
        make_samples(-5, 50, 110, 200), 1, published
    )
    expected = [
        (10, -20, 3),
        (50, 50, 2),
        (110, 100, 2),
        (200, 200, 1),
        (3000, 3000, 1),
    ]
    assert_rows_equal(
        sessions_df,
        [("c", ago(minutes=start), ago(minutes=end), n) for start, end, n in expected],
    )


@before_or_after_commit
def test_out_of_order_sample_does_not_overwrite_inventory_status(
    spark, tmp_path, published
):
    harness = StreamHarness(spark, tmp_path, PackageInventoryJob)
    old_ts = ago(hours=1)
    older_ts = ago(hours=2)
    harness.deliver(
        install_sample("c", "a.v1", old_ts), install_sample("c", "b.v1", old_ts)
    )
    harness.deliver_with_a_stop(
        [abnormal_sample("c", "a.v1"), abnormal_sample("c", "b.v1", older_ts)],
        1,
        published,
    )
    assert_rows_equal(
        harness.deliver(install_sample("c", "a.v1", older_ts)),
        [
            ("c", "a.v1", older_ts, END, "retired"),
            ("c", "b.v1", older_ts, old_ts, "installed"),
        ],
    )


def test_joins_installs_to_subscriptions_in_any_arrival_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CustomerInstallsJob)
    timestamps = [ago(minutes=minutes) for minutes in (3, 2, -2, -3)]
    harness.deliver(
        *[install_sample("a", "x.v1", ts) for ts in timestamps],
        subscription_sample("b", None, timestamps[1]),
    )
    late_samples = [
        subscription_sample("a", "a.example", timestamps[1]),
        install_sample("b", "x.v1"),
    ]
    assert_rows_equal(
        harness.deliver_with_a_stop(late_samples, 2, published=True),
        [
            ("a", "x.v1", "a.example", timestamps[1], timestamps[2]),
            ("b", "x.v1", None, END, END),
        ],
    )


def test_late_range_response_replaces_point_response(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ResponseCoverageJob)
    attempts = [
        response_row(1, "m", "[{}]", kind="point"),
        response_row(2, "m", None, hour=1),
    ]
    assert_rows_equal(harness.deliver(*attempts), [(END, "m", 0, 1, 1, 2, 1)])
    coverage_df = harness.deliver_with_a_stop(
        [*attempts, response_row(3, "m", "[{},{}]")], 1, published=True
    )
    assert_rows_equal(coverage_df, [(END, "m", 1, 0, 1, 3, 2)])


def test_detects_lost_checkpoint(spark, tmp_path):
    job = ReportingSessionsJob(spark, tmp_path)
    batch_df = job.prepare(
        spark.createDataFrame(make_arrow_table("metric_samples", [sample("m", "c")]))
    )
    job.apply(batch_df, 5)
    with pytest.raises(RuntimeError, match="checkpoint is lost"):
        job.apply(batch_df, 0)


@pytest.mark.parametrize("files", [1, 6])
def test_replays_table_in_multiple_micro_batches(spark, tmp_path, odd_dir, files):
    samples_df = METRIC_SAMPLES.load(spark, odd_dir)
    path = str(tmp_path / "table")
    samples_df.repartition(files).write.parquet(path)
    writer = replay_table(spark, METRIC_SAMPLES, path, batches=3).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(format="noop", checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    batch_sizes = [progress["numInputRows"] for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == samples_df.count()
    read_in_place = path in query.lastProgress["sources"][0]["description"]
    assert read_in_place == (files >= 3)


def test_small_late_batch_avoids_full_table_scan(spark, tmp_path):
    session = spark.newSession()
    keys = ["hour_end", "cluster_id"]
    # Disable AQE so the scan node and its metrics are accessible as a leaf of the plan.
    session.conf.set("spark.sql.adaptive.enabled", "false")
    day_df = session.range(720_000).selectExpr(
        "timestamp_seconds(id % 24 * 3600) AS hour_end",
        "string(id div 24) AS cluster_id",
    )
    table = StoredTable(
        session,
        tmp_path,
        day_df.schema.toNullable(),
        partition_by_day("hour_end"),
        keys,
    )
    write_batch_idempotently(table, day_df, 0)
    related_df = store_and_read_related_rows(table, day_df.limit(1), 1, keys)
    assert len(related_df.collect()) == 2
    scan = related_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.nodeName().startswith("Scan parquet")
    assert scan.metrics().apply("numOutputRows").value() < 720_000 / 10


def test_late_retirement_removes_package_from_weekly_report(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, WeeklyReportJob)
    installs = [
        install_sample(cluster, name)
        for cluster in "ab"
        for name in ("packageserver", "etcd.v1")
    ]
    harness.deliver(
        *installs,
        *(subscription_sample(cluster, f"{cluster}.example") for cluster in "ab"),
    )
    report_df = harness.deliver(abnormal_sample("a", "etcd.v1"))
    assert_rows_equal(
        report_df["total_customers", "unique_operators", "clusters_one"], [(2, 1, 1)]
    )
