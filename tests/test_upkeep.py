"""Tests that sample ingestion jobs are idempotent and lose no data when interrupted."""

import math
from datetime import timedelta

import pytest

from fleettally.functions.periods import DAY
from fleettally.jobs.accumulators import ClusterAccumulators
from fleettally.jobs.ingest import SampleStore
from fleettally.jobs.late_samples import GaugeTable, compare_gauges
from fleettally.jobs.ledger import Ledger, split_into_spans
from fleettally.jobs.owners import OwnerHistory
from fleettally.sources.tables import SchemaMismatchError
from fleettally.telemetry import CPU_USAGE
from tests.builders import (
    END,
    ago,
    aware,
    cpu,
    make_df,
    install_sample,
    readings,
    sample,
    subscription_sample,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.stops import stopped_at_commit


def make_time_range(start_hours_ago, end_hours_ago):
    return aware(ago(hours=start_hours_ago)), aware(ago(hours=end_hours_ago))


def test_ledger_finds_gaps_and_merges_ranges():
    ledger = Ledger(
        Ledger(Ledger().saved_with(*make_time_range(8, 6))).saved_with(
            *make_time_range(4, 2)
        )
    )
    assert ledger.missing(*make_time_range(9, 0)) == [
        make_time_range(9, 8),
        make_time_range(6, 4),
        make_time_range(2, 0),
    ]
    assert ledger.missing(*make_time_range(7, 6)) == []
    assert Ledger(ledger.saved_with(*make_time_range(6, 3))).spans == [
        make_time_range(8, 2)
    ]
    with pytest.raises(ValueError, match="whole hours"):
        ledger.missing(*make_time_range(1.5, 0))


def test_spans_are_day_aligned_and_cover_all_samples(spark):
    readings_df = readings(
        spark, [cpu("c", ago(days=3), 1), cpu("c", ago(seconds=-1), 1)]
    )
    assert split_into_spans(readings_df, DAY, 2) == [
        make_time_range(96, 48),
        make_time_range(48, -24),
    ]
    assert len(split_into_spans(readings_df, DAY, 50)) == 5


def test_sample_store_merges_loads_idempotently(spark, tmp_path):
    first_batch = [
        cpu("a", END, 1),
        cpu("a", END, 2),
        cpu("b", END, 1),
        cpu("a", ago(days=1), 1),
    ]
    first_batch += [cpu("", END, None), cpu("a", END, None), cpu("a", END, None)]
    store = SampleStore(spark, tmp_path)
    expected_stats = [
        (CPU_USAGE, END.date(), 6, 1, 2, 1, 2, 2),
        (CPU_USAGE, ago(days=1).date(), 1, 0, 0, 0, 1, 1),
    ]
    for _ in range(2):
        assert_rows_equal(
            store.load(make_df(spark, "metric_samples", first_batch)), expected_stats
        )
    store.load(
        make_df(spark, "metric_samples", [cpu("a", END, 0), cpu("b", END, math.nan)])
    )

    expected = [(END, 2.0), (END, math.nan), (ago(days=1), 1.0)]
    assert_rows_equal(store.read().select("ts", "value"), expected)
    assert_rows_equal(
        store.read(make_time_range(24, 0)).select("ts", "value"), expected[:2]
    )
    assert_rows_equal(
        store.rejected().select("reason", "copies"),
        [("no_cluster", 1), ("no_value", 2)],
    )
    assert all(
        "/metric=" in file and "/sample_date=" in file
        for file in store.read().inputFiles()
    )


def test_sample_store_accepts_any_metric_and_prunes_partitions_for_known_metrics(
    spark, tmp_path
):
    metrics = [
        "m" * 300,
        "a:" * 70,
        "",
        "other",
        *(f"unknown_{n}" for n in range(3000)),
    ]
    samples = [sample(metric, "c") for metric in [*metrics, CPU_USAGE]]
    store = SampleStore(spark, tmp_path)
    stats_df = store.load(make_df(spark, "metric_samples", samples))
    assert_rows_equal(
        stats_df,
        [(metric, END.date(), 1, 0, 0, 0, 1, 1) for metric in [*metrics, CPU_USAGE]],
    )
    assert len(list(tmp_path.rglob("metric=*"))) == 2
    plan = get_physical_plan(store.read().filter(f"metric = '{CPU_USAGE}'"))
    assert all(
        "metric" in fragment.partition("]")[0]
        for fragment in plan.split("PartitionFilters")[1:]
    )


def test_small_correction_to_large_value_is_applied_once(spark, tmp_path):
    on_time_samples = [cpu("c", ago(minutes=1), 1e13)]
    late_samples = [cpu("c", END, 1e13 + 5)]
    table = GaugeTable(spark, tmp_path)
    table.build(readings(spark, on_time_samples))
    for old_value, action in [(1e13, "updated"), (1e13 + 5, "unchanged")]:
        before_df = table.read()
        table.correct(
            readings(spark, on_time_samples + late_samples),
            readings(spark, late_samples),
        )
        assert compare_gauges(before_df, table.read()).first()[3:] == (
            old_value,
            1e13 + 5,
            action,
        )
    assert sorted(before_df.inputFiles()) == sorted(table.read().inputFiles())


def test_sample_store_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(SchemaMismatchError):
        SampleStore(spark, tmp_path).load(
            make_df(spark, "metric_samples", []).drop("sender_id")
        )


def test_late_samples_insert_update_and_delete_idempotently(spark, tmp_path):
    clusters = ("step", "point", "nan", "same", "idle")
    on_time_samples = [cpu(cluster, ago(minutes=1), 2) for cluster in clusters]
    late_samples = [
        cpu("step", ago(minutes=7), 4),
        cpu("point", END, 6),
        cpu("nan", END, math.nan),
    ]
    late_samples += [cpu("same", ago(minutes=1), 2), cpu("new", ago(days=2), 8)]
    late_samples += [cpu("never", END, math.inf)]
    table = GaugeTable(spark, tmp_path)
    table.build(readings(spark, on_time_samples))
    before_df = table.read()

    table.correct(
        readings(spark, on_time_samples + late_samples), readings(spark, late_samples)
    )
    files = sorted(table.read().inputFiles())
    table.correct(
        readings(spark, on_time_samples + late_samples), readings(spark, late_samples)
    )

    assert sorted(table.read().inputFiles()) == files
    assert_rows_equal(
        compare_gauges(before_df, table.read()).drop("hour_end", "measure"),
        [
            ("step", 2.0, 3.0, "updated"),
            ("point", 2.0, 6.0, "updated"),
            ("nan", 2.0, None, "deleted"),
            ("same", 2.0, 2.0, "unchanged"),
            ("idle", 2.0, 2.0, "unchanged"),
            ("new", None, 8.0, "inserted"),
        ],
    )


def test_accumulators_count_each_hour_once_across_overlapping_ranges(spark, tmp_path):
    samples = [
        row
        for hour in (-1, 0, 1, 2)
        for ts in [ago(hours=hour)]
        for row in (
            subscription_sample("c", "a.example", ts),
            install_sample("c", "packageserver", ts),
            install_sample("c", f"etcd.v{hour}", ts),
            cpu("c", ts, 10**hour),
        )
    ]

    def accumulate_range(*hours_ago):
        ClusterAccumulators(spark, tmp_path).fold(
            readings(spark, samples), *make_time_range(*hours_ago)
        )

    accumulate_range(2, 1)
    with stopped_at_commit():
        accumulate_range(3, -1)
    assert ClusterAccumulators(spark, tmp_path).folded() == [make_time_range(2, 1)]
    accumulate_range(3, -1)
    files = sorted(tmp_path.rglob("*"))
    accumulate_range(3, 0)

    assert sorted(tmp_path.rglob("*")) == files
    assert_rows_equal(
        ClusterAccumulators(spark, tmp_path).read(),
        [
            (END, "c", 3, 3, 3, 3, 111.0, 0, 0.0, 1),
            (ago(days=-7), "c", 1, 1, 1, 1, 0.1, 0, 0.0, 1),
        ],
    )


def test_owner_history_extends_closes_and_reopens_intervals(spark, tmp_path):
    owners_by_day = {5: "a", 3: "a", 2: "ba", 0: "a"}
    samples = [
        subscription_sample("c", owner, ago(days=day))
        for day in owners_by_day
        for owner in owners_by_day[day]
    ]
    samples = readings(spark, [*samples, subscription_sample("c", None, ago(days=4))])
    history = OwnerHistory(spark, tmp_path)
    for day_range in [(6, 4), (4, 3), (6, 3), (3, 0), (4, 3)]:
        history.merge(samples, *make_time_range(*(24 * day for day in day_range)))
    assert_rows_equal(
        history.read(),
        [
            ("c", ago(days=5), ago(days=2), ago(days=3), ["a"]),
            ("c", ago(days=2), END, ago(days=2), ["a", "b"]),
            ("c", END, None, END, ["a"]),
        ],
    )
    with pytest.raises(ValueError, match="time order"):
        history.merge(
            samples, aware(ago(days=9)), aware(ago(days=9)) + timedelta(days=1)
        )
