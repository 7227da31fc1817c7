"""Check that shuffle size, stored rows and per-task data stay small relative to the sample count."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleettally.jobs.ingest import SampleStore
from fleettally.operators import joins
from fleettally.operators.as_of import sample_as_of
from fleettally.operators.readings import to_readings
from fleettally.operators.vectors import compute_range_stats, top_k
from fleettally.plans.facts import build_weekly_cohort_hours
from fleettally.plans.figures import compute_halving_bias
from fleettally.plans.quality import telemetry_quality_audit
from fleettally.plans.report import every_weekly_report
from fleettally.queries import get_query_catalog
from fleettally.session import materialize
from fleettally.sources.tables import METRIC_SAMPLES
from fleettally.streaming.hourly import WeeklyReportJob
from fleettally.streaming.job import filter_by_batch_keys
from fleettally.streaming.packages import CustomerInstallsJob
from fleettally.streaming.samples import SampleDedupJob
from tests.compare import assert_rows_equal, get_physical_plan, rows
from tests.volumes import CLUSTERS, SAMPLE_COUNT, fleet, measure_shuffle_bytes


def test_load_shuffles_labels_once_per_series_and_day(spark, tmp_path):
    store = SampleStore(spark, tmp_path)
    samples = fleet(spark)
    assert measure_shuffle_bytes(spark, lambda: store.load(samples)) / SAMPLE_COUNT < 60
    assert store.read().count() == SAMPLE_COUNT
    duplicates = samples.filter("sender_id = 0")
    load_stats = store.load(
        duplicates.union(duplicates.withColumn("value", F.lit(3.0)))
    )
    assert_rows_equal(
        load_stats.agg(F.sum("rows_repeated")), [(SAMPLE_COUNT // CLUSTERS,)]
    )
    assert store.read().filter("value = 3").count() == SAMPLE_COUNT // CLUSTERS


def test_dedup_stream_shuffles_labels_once_per_series_and_day(spark, tmp_path):
    job = SampleDedupJob(spark, tmp_path)
    batch = job.prepare(fleet(spark))
    assert measure_shuffle_bytes(spark, lambda: job.apply(batch, 0)) / SAMPLE_COUNT < 50
    job.apply(batch, 1)
    assert job.result().count() == SAMPLE_COUNT


def test_report_stream_stores_one_row_per_series_and_hour(spark, tmp_path):
    session = spark.newSession()
    job = WeeklyReportJob(session, tmp_path)
    samples = fleet(session)
    job.apply(job.prepare(samples), 0)
    stored_row_count = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    )
    assert stored_row_count < SAMPLE_COUNT / 4
    assert_rows_equal(job.result(), every_weekly_report(to_readings(samples)))


def test_large_as_of_lookup_does_not_shuffle_unmatched_samples(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 40)
    readings = to_readings(fleet(spark))
    target_readings = readings.filter(
        "sender_id = 0 AND metric = 'subscription_labels'"
    )
    lookups = materialize(
        target_readings.selectExpr("cluster_id", "metric", "ts AS eval_ts")
    )
    expected = lookups.selectExpr("*", "1L", "2D", "eval_ts AS newest_ts")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: assert_rows_equal(sample_as_of(readings, lookups), expected)
    )
    assert shuffle_bytes / SAMPLE_COUNT < 2.5


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory):
    """Create a data directory with about 12 MB of samples in twelve Parquet files."""
    data_dir = tmp_path_factory.mktemp("bulky")
    random_padding = F.concat(
        *[F.sha2(F.rand(seed).cast("string"), 512) for seed in range(2)]
    )
    labels = F.map_concat("labels", F.create_map(F.lit("message"), random_padding))
    samples = fleet(spark).withColumn("labels", labels)
    samples.repartition(12).write.parquet(str(data_dir / "metric_samples.parquet"))
    return str(data_dir)


def count_scan_tasks(spark, query_name, data_dir):
    """Return the number of tasks a query would use to scan its samples on a single core."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    plan = (
        get_query_catalog()[query_name](session, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
    )
    return plan.collectLeaves().head().inputRDD().getNumPartitions()


def test_resample_steps_splits_scan_into_small_partitions(spark, bulky_dir):
    assert count_scan_tasks(spark, "resample_steps", bulky_dir) >= 3


def test_topk_series_splits_scan_into_small_partitions(spark, bulky_dir):
    assert count_scan_tasks(spark, "topk_series", bulky_dir) >= 3


def test_top_k_partition_count_scales_with_input_size(spark, bulky_dir):
    table = METRIC_SAMPLES._replace(split_bytes=256 << 10)

    def get_max_partition_rows(file_glob):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "1")
        session.conf.set(
            "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
        )
        samples = table.read(session, f"{table.path(bulky_dir)}/{file_glob}")
        top_series = top_k(to_readings(samples), ["message"])
        partition_row_counts = [
            count
            for _, count in rows(top_series.groupBy(F.spark_partition_id()).count())
        ]
        assert sum(partition_row_counts) == samples.count()
        return max(partition_row_counts)

    assert get_max_partition_rows("part-*") < 1.5 * get_max_partition_rows(
        "part-0000[0-3]-*"
    )


def test_range_stats_shuffle_size_does_not_grow_with_range_length(spark):
    readings = to_readings(fleet(spark))
    short_bytes, long_bytes = (
        measure_shuffle_bytes(spark, compute_range_stats(readings, n).toArrow)
        for n in (1, 24)
    )
    assert long_bytes / short_bytes < 1.1


def test_large_install_batches_are_filtered_without_shuffle(
    spark, tmp_path, monkeypatch
):
    # With a broadcast limit this low, the key prefilter matches every stored key.
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    job = CustomerInstallsJob(spark, tmp_path)
    samples = fleet(spark)
    batch = job.prepare(samples)
    assert "SortMergeJoin" not in get_physical_plan(
        filter_by_batch_keys(batch, batch, ["cluster_id", "step_ts"])
    )
    job.apply(batch, 0)
    job.apply(
        job.prepare(samples.filter("sender_id < 9 AND unix_seconds(ts) < 1706576400")),
        1,
    )
    installs = to_readings(samples).filter("name LIKE '%.v%'")
    expected = installs.groupBy("cluster_id", "name", "email_domain").agg(
        F.min("ts"), F.max("ts")
    )
    assert_rows_equal(job.result(), expected)


def test_quality_audit_shuffles_counts_once_per_series_and_day(spark):
    assert (
        measure_shuffle_bytes(spark, telemetry_quality_audit(fleet(spark)).collect)
        / SAMPLE_COUNT
        < 20
    )


def test_halving_bias_shuffles_cohort_hours_once_for_all_figures(spark):
    cohort_hours = build_weekly_cohort_hours(to_readings(fleet(spark)))
    cohort_hours = materialize(cohort_hours.repartition(8, "hour_end"))
    assert (
        measure_shuffle_bytes(spark, compute_halving_bias(cohort_hours).collect)
        / cohort_hours.count()
        < 150
    )
