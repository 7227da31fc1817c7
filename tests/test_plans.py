"""Physical plan tests: scan and shuffle counts, column pruning and predicate pushdown."""

import re
from datetime import timedelta

import pytest

from fleettally.operators import pushdown
from fleettally.plans.report import weekly_report
from fleettally.queries import get_query_catalog
from fleettally.queries.inputs import load_readings
from tests.builders import REPORT_DATE, END, ago, cpu, make_df
from tests.compare import get_physical_plan, rows

# Query name -> (expected scans of the samples table, maximum shuffles).
PLAN_BUDGETS = {
    "select_series": (1, 0),
    "resample_steps": (1, 1),
    "hourly_customers": (1, 1),
    "hourly_gauges": (1, 2),
    "hourly_optional_packages": (1, 2),
    "hourly_utilization": (1, 2),
    "topk_series": (1, 2),
    "telemetry_quality_audit": (1, 2),
    "hourly_cohorts": (1, 3),
    "live_names_by_cluster": (1, 3),
    "cluster_package_versions": (1, 4),
    "install_failure_rates": (1, 4),
    "fleet_resource_means": (1, 5),
}

# Expected scan counts for queries that read only a subset of the metrics.
EXPECTED_FILTERED_SCANS = {
    "select_series": 1,
    "hourly_cohorts": 1,
    "hourly_gauges": 1,
    "instant_customer_breakdowns": 1,
    "instant_fleet_breakdowns": 1,
    "package_customer_churn": 1,
    "point_presence": 1,
    "top_packages": 1,
    "installs_by_customer": 2,
    "series_unless": 2,
}


@pytest.fixture
def scans_of(spark, monkeypatch):
    """Return a function listing the Parquet scans of a DataFrame and of all checkpoints in the test."""
    df_class = type(spark.range(0))
    checkpointed_scans = []
    original_checkpoint = df_class.checkpoint

    def get_parquet_scans(df):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        return re.findall(r"\(\d+\) Scan parquet.*?\n\n", plan, re.DOTALL)

    def record_scans_and_checkpoint(df):
        checkpointed_scans.extend(get_parquet_scans(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_scans_and_checkpoint)
    return lambda result_df: [*checkpointed_scans, *get_parquet_scans(result_df)]


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_scans_and_shuffles_stay_within_budget(spark, sample_dir, scans_of, name):
    result_df = get_query_catalog()[name](spark, sample_dir)
    expected_scans, max_shuffles = PLAN_BUDGETS[name]
    assert len(scans_of(result_df)) == expected_scans
    assert len(re.findall(r"\bExchange ", get_physical_plan(result_df))) <= max_shuffles


@pytest.mark.parametrize("name", EXPECTED_FILTERED_SCANS)
def test_metric_filter_is_pushed_down_to_every_scan(spark, sample_dir, scans_of, name):
    scans = scans_of(get_query_catalog()[name](spark, sample_dir))
    assert len(scans) == EXPECTED_FILTERED_SCANS[name]
    assert all(
        re.search(r"PushedFilters:.*(In|EqualTo)\(metric", scan) for scan in scans
    )


@pytest.mark.parametrize("hours", [4, 168])
def test_report_scans_once_with_predicate_pushdown(spark, sample_dir, scans_of, hours):
    (scan,) = scans_of(
        weekly_report(load_readings(spark, sample_dir), REPORT_DATE, hours)
    )
    assert all(
        predicate in scan
        for predicate in ("In(metric", "GreaterThan(ts", "LessThanOrEqual(ts")
    )
    assert "received_at" not in scan and "sender_id" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "weekly_report_from_snapshots",
        "four_hour_halving_report",
        "weekly_report_backfill",
        "sample_as_of",
        "breakdown_report",
    ],
)
def test_labels_are_scanned_once_with_time_range_pushdown(
    spark, sample_dir, scans_of, name
):
    (scan,) = (
        scan
        for scan in scans_of(get_query_catalog()[name](spark, sample_dir))
        if "labels" in scan
    )
    assert "GreaterThan(ts" in scan and "LessThanOrEqual(ts" in scan


@pytest.mark.parametrize("spans, days", [(3, [0, 1, 10, 400]), (2, [0, 1, 5, 10, 400])])
def test_time_filter_skips_gaps_between_distant_dates(spark, monkeypatch, spans, days):
    def make_samples_df(*days_ago):
        return make_df(
            spark, "metric_samples", [cpu("c", ago(days=day), 1) for day in days_ago]
        )

    monkeypatch.setattr(pushdown, "MAX_SPANS", spans)
    time_filter = pushdown.in_hours_of(
        "ts", make_samples_df(0, 10, 400).select("ts"), timedelta(days=1)
    )
    filtered_rows = rows(
        make_samples_df(-1, 0, 1, 5, 10, 200, 400).filter(time_filter), "ts"
    )
    assert [(END - ts).days for (ts,) in filtered_rows] == days


def test_report_checkpoint_scans_and_shuffles_stay_within_budget(spark, sample_dir):
    plan = get_physical_plan(get_query_catalog()["weekly_report"](spark, sample_dir))
    assert plan.count("Scan ExistingRDD") <= 5
    assert len(re.findall(r"\bExchange ", plan)) <= 8


def test_series_fingerprinting_uses_whole_stage_codegen(spark, sample_dir):
    result_df = get_query_catalog()["hourly_gauges"](spark, sample_dir)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    fingerprint_nodes = [
        line
        for line in final_plan.splitlines()
        if re.search("xxhash64|sort_array", line)
    ]
    assert fingerprint_nodes and all("*(" in line for line in fingerprint_nodes)
