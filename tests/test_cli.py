"""End-to-end CLI tests, from raw samples to a saved report history."""

import json

import pytest

from fleettally.cli import main
from fleettally.jobs.publish import ReportHistory
from fleettally.sources.stored import read_table
from tests.builders import (
    REPORT_DATE,
    END,
    ago,
    cpu,
    install_sample,
    response_row,
    subscription_sample,
    write_tables,
)
from tests.compare import assert_rows_equal


@pytest.fixture
def data(spark, tmp_path):
    samples = [
        subscription_sample("a", "a.example"),
        subscription_sample("b", "b.example", ago(hours=5)),
    ]
    return write_tables(
        tmp_path / "data", metric_samples=[*samples, install_sample("a", "x.v1")]
    )


def run(*args):
    main([str(arg) for arg in args])


def test_adopt_ingest_and_report_end_to_end(spark, tmp_path, data, capsys):
    output_dir = tmp_path / "output"
    store_dir = tmp_path / "store"
    (tmp_path / "old.csv").write_text("Day,total_users\n['1/24/2024'],[9]\n")
    rename_args = ["--rename", "Day", "report_date", "--rename", "users", "customers"]
    run("adopt", tmp_path / "old.csv", "--output", output_dir, *rename_args)
    run("ingest", "--data", data, "--output", store_dir)
    run("report", "--data", data, "--output", output_dir, "-d", REPORT_DATE)
    assert "1/31/2024" in capsys.readouterr().out
    run(
        "report",
        "--store",
        store_dir,
        "--output",
        output_dir,
        "-d",
        REPORT_DATE,
        "-s",
        "y",
        "--hours",
        4,
    )
    history_df = (
        ReportHistory(spark, output_dir).read().select("report_date", "total_customers")
    )
    assert_rows_equal(history_df, [("1/24/2024", 9.0), ("1/31/2024", 1.0)])


def test_invalid_date_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        run("report", "--data", "in", "--output", "out", "-d", "02302024")
    assert "not a real MMDDYYYY date" in capsys.readouterr().err


def test_list_and_run_query(spark, tmp_path, data, capsys):
    run("list")
    assert "hourly_customers: " in capsys.readouterr().out
    run("query", "hourly_customers", "--data", data, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_stream_from_directory(spark, tmp_path, data):
    run(
        "stream",
        "inventory",
        "--source",
        f"{data}/metric_*",
        "--output",
        tmp_path / "job",
    )
    inventory_df = read_table(spark, tmp_path / "job/inventory")
    assert_rows_equal(inventory_df, [("a", "x.v1", END, END, "installed")])


def test_query_accepts_date_and_excluded_domains(spark, tmp_path, data):
    options = ["--data", data, "-d", REPORT_DATE, "--exclude-domains"]
    for pattern, expected_count in [("b.example", 1), ("a.example", 0)]:
        run(
            "query",
            "breakdown_report",
            *options,
            pattern,
            "--output",
            tmp_path / pattern,
        )
        assert spark.read.parquet(str(tmp_path / pattern)).count() == expected_count
    with pytest.raises(SystemExit, match="takes no date"):
        run("query", "hourly_gauges", *options, "a.example")


def test_histories_use_custom_date_header(spark, tmp_path):
    (tmp_path / "sites").mkdir()
    (tmp_path / "sites/east.csv").write_text("Day,clusters\n1/3/2024,2\n1/10/2024,3\n")
    run(
        "histories",
        tmp_path / "sites",
        "--output",
        tmp_path / "out",
        "--date-header",
        "Day",
    )
    assert_rows_equal(
        read_table(spark, tmp_path / "out/growth").select("growth"), [(None,), (1.0,)]
    )
    assert len((tmp_path / "out/datasource.csv").read_text().splitlines()) == 3


@pytest.mark.parametrize(
    "command, file", [("backfill", "history.csv"), ("rebuild", "reports.csv")]
)
def test_backfill_and_rebuild_support_halving_mean(spark, tmp_path, command, file):
    samples, responses = [], []
    for hour, cores in enumerate([8, 4, 2, 2]):
        ts = ago(hours=hour)
        labels = {"_id": "c", "name": "packageserver"}
        samples += [
            subscription_sample("c", None, ts),
            install_sample("c", labels["name"], ts),
        ]
        samples.append(cpu("c", ts, cores))
        body = json.dumps([{"metric": labels, "value": [0, str(cores)]}])
        for measure in ("email_clusters", "server_operators", "clusters_cpu"):
            responses.append(response_row(len(responses), measure, body, hour=hour))
    tables = {
        "query_responses": responses,
        "report_requests": [(1, REPORT_DATE, "y", END)],
    }
    data_dir = write_tables(tmp_path / "data", metric_samples=samples, **tables)
    run(command, "--data", data_dir, "--output", tmp_path, "--time-mean", "halving")
    saved_df = spark.read.csv(str(tmp_path / file), header=True)
    assert_rows_equal(saved_df.select("avg_cpu_server_clusters"), [("3.0",)])
