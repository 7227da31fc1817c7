"""Tests for publishing the report history, its spreadsheet, and the other exports."""

import json
from datetime import date
from pathlib import Path

import pytest

from fleettally.jobs.backfill import backfill_reports, rebuild_reports
from fleettally.jobs.extracts import (
    export_dashboard,
    export_datasource,
    export_decoded_responses,
    export_sheets,
    export_merged_history,
)
from fleettally.jobs.publish import ReportHistory, publish_rows, parse_raw_lines
from fleettally.plans.history import parse_history_cells, expand_history_columns
from fleettally.plans.responses import resolve_slots, summarize_attempts
from fleettally.queries.history import history_import, history_united
from fleettally.sources.csv_files import VersionedCsvFile, read_csv_folder
from fleettally.sources.stored import read_table
from tests.builders import (
    END,
    ago,
    make_csv_files_df,
    make_df,
    install_sample,
    readings,
    response_row,
    subscription_sample,
    write_tables,
)
from tests.compare import assert_rows_equal, rows
from tests.stops import stopped_at_commit

RUN_DATE = date(2024, 1, 3)


@pytest.fixture
def new_row(spark):
    row = ("1/3/2024", 5, 0.1 + 0.2)
    return spark.createDataFrame([row], "report_date string, a long, b double")


@pytest.fixture
def history(spark, tmp_path):
    existing_rows = [(4, "['1/10/2024']", "[7]", "[3]"), (9, "1/17/2024", None, "4.0")]
    history = ReportHistory(spark, tmp_path)
    history.start_from(
        spark.createDataFrame(
            existing_rows, ["line_no", "report_date", "0.9 version", "a"]
        )
    )
    return history


def read_document(csv_file):
    return Path(csv_file.current_file()).read_text()


@pytest.mark.parametrize("flag", ["n", "Y", "yes ", None])
def test_dry_run_returns_merged_history_without_writing(
    tmp_path, history, new_row, flag
):
    paths_before = sorted(tmp_path.rglob("*"))
    merged_df = publish_rows(new_row, flag, tmp_path)
    assert rows(merged_df.orderBy("line_no")) == [
        (1, "1/10/2024", 7.0, 3.0, None),
        (2, "1/17/2024", None, 4.0, None),
        (3, "1/3/2024", None, 5.0, 0.1 + 0.2),
    ]
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_save_appends_by_column_name_and_refreshes_sheet(
    spark, tmp_path, history, new_row
):
    publish_rows(new_row, "yes", tmp_path)
    assert read_document(history.document).splitlines() == [
        "report_date,0.9 version,a,b",
        "['1/10/2024'],[7],[3],",
        "1/17/2024,,4.0,",
        "1/3/2024,,5,0.30000000000000004",
    ]
    sheet = dict(rows(read_table(spark, history.sheet_dir), "address", "cell"))
    assert len(sheet) == 16
    assert [sheet[address] for address in ("D1", "A2", "B2", "C3")] == [
        "b",
        "1/3/2024",
        "",
        "3",
    ]


def test_first_save_creates_history_and_duplicate_dates_are_allowed(tmp_path, new_row):
    assert_rows_equal(publish_rows(new_row, "n", tmp_path).select("line_no"), [(1,)])
    assert not list(tmp_path.iterdir())
    publish_rows(new_row, "y", tmp_path)
    assert_rows_equal(
        publish_rows(new_row, "y", tmp_path).select("line_no", "a"),
        [(1, 5.0), (2, 5.0)],
    )


def test_interrupted_rewrite_preserves_existing_history(history, new_row):
    original_csv = read_document(history.document)
    with stopped_at_commit():
        history.append(new_row, save=True)
    assert read_document(history.document) == original_csv
    assert history.append(new_row, save=True).count() == 3


def test_initializing_existing_history_raises(history, new_row):
    with pytest.raises(FileExistsError):
        history.start_from(new_row)


def test_restarted_backfill_writes_each_date_exactly_once(spark, tmp_path):
    request_args = [("02012024", "y"), ("01312024", "yes"), ("01302024", "n")]
    request_args += [("02302024", "y"), ("2024-01-31", "y"), (None, "y")]
    requests_df = make_df(
        spark,
        "report_requests",
        [(n, *args, END) for n, args in enumerate(request_args)],
    )
    readings_df = readings(spark, [subscription_sample("c", "a.example")])
    with stopped_at_commit(2, published=True):
        backfill_reports(readings_df, requests_df, tmp_path)
    backfill_reports(readings_df, requests_df, tmp_path)

    history = ReportHistory(spark, tmp_path)
    saved_df = history.read().select("line_no", "report_date", "total_customers")
    assert_rows_equal(saved_df, [(1, "1/31/2024", 1.0), (2, "2/1/2024", 1.0)])
    assert read_table(spark, history.sheet_dir).count() == 3 * 26
    assert_rows_equal(
        read_table(spark, tmp_path / "rejected_requests").select(
            "request_id", "reason"
        ),
        [(3, "no_such_date"), (4, "not_eight_digits"), (5, "no_date")],
    )


@pytest.fixture
def replies(spark):
    # The truncated body is intentionally malformed.
    body = json.dumps(
        [{"metric": {"_id": "c", "email_domain": "a.example"}, "value": [1.5, "1"]}]
    )
    attempts = [
        response_row(1, "email_clusters", body[:-1]),
        response_row(2, "email_clusters", body, kind="point"),
        response_row(3, "clusters_cpu", None),
        response_row(4, "retired_operators", "[]"),
    ]
    return make_df(spark, "query_responses", attempts * 2)


def test_rebuild_records_gaps_and_writes_csv(spark, tmp_path, replies):
    rebuild_reports(replies, tmp_path)
    gaps_df = read_table(spark, tmp_path / "gaps").select("measure", "source")
    assert_rows_equal(
        gaps_df, [("email_clusters", "point"), ("clusters_cpu", "missing")]
    )
    header, line = read_document(
        VersionedCsvFile(spark, tmp_path / "reports")
    ).splitlines()
    assert header.startswith("report_end,report_date,total_customers,")
    assert line.startswith("2024-01-31T00:00:00.000Z,1/31/2024,1,")


def test_decoding_partitions_series_by_measure_and_quarantines_invalid_bodies(
    spark, tmp_path, replies
):
    series_df = export_decoded_responses(replies, tmp_path)
    assert_rows_equal(
        series_df.select("response_id", "cluster_id", "value"), [(2, "c", 1.0)]
    )
    assert all("/measure=email_clusters/" in file for file in series_df.inputFiles())
    quarantine_df = read_table(spark, tmp_path / "quarantine").select(
        "response_id", "defect"
    )
    assert_rows_equal(quarantine_df, [(1, "malformed"), (3, "no_body")])


def test_trailing_text_after_json_array_is_malformed(spark, tmp_path):
    valid_body = '[{"metric":{"_id":"c"},"value":[1,"2"]}]'
    measure = "long:" * 60
    # All suffixes except the trailing whitespace intentionally corrupt the body.
    suffixes = [
        ',"warnings":["partial"]',
        ',"x":1',
        ',"seal":1} <html>',
        ',"body":[]',
        " \n",
    ]
    attempts = [
        response_row(n, measure, valid_body + suffix, attempt=n)
        for n, suffix in enumerate(suffixes, 1)
    ]
    responses_df = make_df(spark, "query_responses", attempts)
    series_df = export_decoded_responses(responses_df, tmp_path)
    assert_rows_equal(
        series_df.select("response_id", "measure", "value"), [(5, measure, 2.0)]
    )
    quarantine_df = read_table(spark, tmp_path / "quarantine").select(
        "response_id", "defect"
    )
    assert_rows_equal(quarantine_df, [(n, "malformed") for n in range(1, 5)])
    assert rows(
        resolve_slots(summarize_attempts(responses_df)), "source", "response_id"
    ) == [("range", 5)]


def test_history_files_are_merged_by_column_name(spark, tmp_path):
    (tmp_path / "sites/east").mkdir(parents=True)
    (tmp_path / "sites/east/weekly.csv").write_text(
        "report_date,a,0.9 version\n1/3/2024,[1],2\n"
    )
    (tmp_path / "sites/west.csv").write_text("A,a,row_no,a\n3,4,5,6\n")
    (tmp_path / "sites/notes.txt").write_text("not,a\nhistory,file\n")
    merged_df = export_merged_history(
        read_csv_folder(spark, tmp_path / "sites"), tmp_path / "out"
    )
    east_cells = {"report_date": "1/3/2024", "a": "1", "0.9 version": "2"}
    west_cells = {"A": "3", "a": "4", "row_no": "5", "a#4": "6"}
    assert {row.run_date: row.cells for row in merged_df.collect()} == {
        RUN_DATE: east_cells,
        None: west_cells,
    }
    wide_df = expand_history_columns(merged_df, ["A", "a", "0.9 version", "row_no"])
    assert wide_df.columns[3:] == ["A", "a#2", "0.9 version", "row_no#4"]
    expected = [(1, RUN_DATE, None, "1", "2", None), (1, None, "3", "4", None, "5")]
    assert_rows_equal(wide_df.drop("file_id"), expected)


def test_history_supports_many_distinct_column_names(spark, tmp_path):
    files = [
        (n, f"{n}.csv", f"report_date,0.{n}.0 version\n1/3/2024,{n}")
        for n in range(10_001)
    ]
    data_dir = write_tables(tmp_path, history_files=files)
    assert history_import(spark, data_dir).count() == 20_002
    merged_rows = history_united(spark, data_dir).collect()
    assert sorted(
        int(row.cells[f"0.{row.file_id}.0 version"]) for row in merged_rows
    ) == [*range(10_001)]


def test_save_preserves_columns_with_duplicate_names(spark, tmp_path, new_row):
    history = ReportHistory(spark, tmp_path)
    history.start_from(
        parse_raw_lines(make_csv_files_df(spark, "report_date,note,note\n1/2/2024,x,y"))
    )
    history.append(new_row.select("report_date"), save=True)
    assert (
        read_document(history.document)
        == "report_date,note,note#3\n1/2/2024,x,y\n1/3/2024,,\n"
    )


def test_external_readers_see_only_latest_committed_history_and_sheet(
    spark, tmp_path, history, new_row
):
    for _ in range(2):
        history.append(new_row, save=True)
    with stopped_at_commit():
        history.append(new_row, save=True)
    assert (tmp_path / "history.csv").read_text() == read_document(history.document)
    assert spark.read.csv(str(tmp_path / "history.csv"), header=True).count() == 4
    assert (
        spark.read.csv(str(tmp_path / "sheet_cells.csv"), header=True).count() == 5 * 4
    )


def test_publish_does_not_overwrite_unmanaged_file(tmp_path, new_row):
    (tmp_path / "history.csv").write_text("mine")
    with pytest.raises(FileExistsError):
        publish_rows(new_row, "y", tmp_path)
    assert (tmp_path / "history.csv").read_text() == "mine"


def test_datasource_is_overwritten_atomically(spark, tmp_path):
    export_datasource(
        make_csv_files_df(spark, "report_date,stale\n1/1/2020,1"), tmp_path
    )
    site_csvs = [
        "Date,n\n1/3/2024,2\n1/10/2024,9\n1/10/2024,3",
        "Date,report_date,n\nx,1/10/2024,5",
    ]
    export_datasource(make_csv_files_df(spark, *site_csvs), tmp_path)
    with stopped_at_commit():
        export_datasource(make_csv_files_df(spark), tmp_path)
    assert (tmp_path / "datasource.csv").read_text().splitlines() == [
        "run_date,column_name,site_count,total,mean_value,matched_sites,growth_ratio",
        "2024-01-03,n,1,2.0,2.0,0,",
        "2024-01-10,n,2,8.0,4.0,1,1.5",
    ]


def test_merged_history_is_sorted_chronologically(spark, tmp_path):
    csv_text = "report_date\n10/2/2023\nsoon\n1/1/2024\n9/25/2023\n"
    merged_df = history_united(
        spark, write_tables(tmp_path, history_files=[(1, "a.csv", csv_text)])
    )
    assert rows(merged_df, "row_no") == [(4,), (1,), (3,), (2,)]


def test_missing_directory_returns_empty_history(spark, tmp_path):
    assert_rows_equal(
        parse_history_cells(read_csv_folder(spark, tmp_path / "missing")), []
    )


def test_sheet_export_overwrites_previous_export(spark, tmp_path):
    export_sheets(make_csv_files_df(spark, "a,b\n1,2", "c\n3"), tmp_path)
    export_sheets(make_csv_files_df(spark, "z"), tmp_path)
    assert_rows_equal(read_table(spark, tmp_path), [(1, 1, 1, "A1", "z")])


def test_dashboard_rerun_overwrites_only_requested_days(spark, tmp_path):
    def make_install_readings(name, *days_ago):
        timestamps = [ago(days=day) for day in days_ago]
        samples = [subscription_sample("c", "a.example", ts) for ts in timestamps]
        return readings(
            spark, samples + [install_sample("c", name, ts) for ts in timestamps]
        )

    export_dashboard(make_install_readings("old.v1", 0, 1, 2), tmp_path)
    extract_df = export_dashboard(
        make_install_readings("new.v1", 0, 1),
        tmp_path,
        [END.date(), ago(days=2).date()],
    )
    packages_df = extract_df.filter("grain = 'package'").select("day_end", "package")
    assert_rows_equal(packages_df, [(END, "new"), (ago(days=1), "old")])
