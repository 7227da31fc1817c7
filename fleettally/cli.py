"""Package-adoption reports for a fleet of clusters, computed on Spark from raw telemetry."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettally.functions.dates import report_end
from fleettally.functions.periods import HOUR
from fleettally.jobs.backfill import backfill_reports, rebuild_reports
from fleettally.jobs.extracts import (
    export_datasource,
    export_sheets,
    export_merged_history,
)
from fleettally.jobs.ingest import SampleStore
from fleettally.jobs.publish import (
    LINE_NO_COLUMN,
    ReportHistory,
    publish_report,
    parse_raw_lines,
)
from fleettally.operators.readings import to_readings
from fleettally.plans.figures import arithmetic_mean, halving_mean
from fleettally.plans.history import (
    DATE_HEADERS,
    latest_runs,
    trend_forecast,
    weekly_growth,
)
from fleettally.plans.report import WEEK_HOURS
from fleettally.queries import get_query_catalog
from fleettally.queries.inputs import load_readings
from fleettally.session import build_session
from fleettally.sources.csv_files import read_csv_folder
from fleettally.sources.stored import save_table
from fleettally.sources.tables import METRIC_SAMPLES, QUERY_RESPONSES, REPORT_REQUESTS
from fleettally.streaming.hourly import (
    HourlyCohortsJob,
    HourlyGaugesJob,
    WeeklyReportJob,
)
from fleettally.streaming.packages import CustomerInstallsJob, PackageInventoryJob
from fleettally.streaming.responses import ResponseCoverageJob
from fleettally.streaming.samples import ReportingSessionsJob, SampleDedupJob
from fleettally.streaming.source import read_file_stream
from fleettally.telemetry import INTERNAL_DOMAINS_PATTERN

TIME_MEANS = {"arithmetic": arithmetic_mean, "halving": halving_mean}
HISTORY_ANALYSES = {
    "latest": latest_runs,
    "growth": weekly_growth,
    "forecast": trend_forecast,
}
STREAM_JOBS = {
    "report": WeeklyReportJob,
    "gauges": HourlyGaugesJob,
    "cohorts": HourlyCohortsJob,
    "samples": SampleDedupJob,
    "sessions": ReportingSessionsJob,
    "inventory": PackageInventoryJob,
    "installs": CustomerInstallsJob,
    "coverage": ResponseCoverageJob,
}

# Number of trailing history rows printed by the report command.
_TAIL_LINES = 5


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The cluster and Spark configuration come from ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_query_catalog().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
    else:
        options.run(SparkSession.getActiveSession() or build_session(), options)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.store:
        end = report_end(options.date)
        samples = SampleStore(spark, options.store).read(
            (end - HOUR * options.hours, end)
        )
        readings = to_readings(samples)
    else:
        readings = load_readings(spark, options.data)
    history = publish_report(
        readings,
        options.date,
        options.save,
        options.output,
        hours=options.hours,
        excluded_domains=options.exclude_domains,
        time_mean=TIME_MEANS[options.time_mean],
    )
    _show(
        history.orderBy(F.desc(LINE_NO_COLUMN))
        .limit(_TAIL_LINES)
        .orderBy(LINE_NO_COLUMN)
    )


def _run_adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    file_df = read_csv_folder(spark, options.csv)
    if len(file_df.inputFiles()) != 1:
        raise SystemExit(f"{options.csv} is not a single CSV file")
    lines = parse_raw_lines(file_df)
    for old, new in options.rename:
        lines = lines.toDF(
            LINE_NO_COLUMN, *[name.replace(old, new) for name in lines.columns[1:]]
        )
    ReportHistory(spark, options.output).start_from(lines)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    requests = REPORT_REQUESTS.load(spark, options.data)
    readings = load_readings(spark, options.data)
    reports = backfill_reports(
        readings,
        requests,
        options.output,
        excluded_domains=options.exclude_domains,
        time_mean=TIME_MEANS[options.time_mean],
    )
    _show(reports)


def _run_rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    responses = QUERY_RESPONSES.load(spark, options.data)
    _show(rebuild_reports(responses, options.output, TIME_MEANS[options.time_mean]))


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    load_stats = SampleStore(spark, options.output).load(
        METRIC_SAMPLES.load(spark, options.data)
    )
    count_cols = [name for name in load_stats.columns if name.startswith("rows_")]
    _show(
        load_stats.groupBy("metric").agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
    )


def _run_histories(spark: SparkSession, options: argparse.Namespace) -> None:
    files = read_csv_folder(spark, options.folder)
    headers = options.date_header or DATE_HEADERS
    export_merged_history(files, f"{options.output}/united", headers)
    export_sheets(files, f"{options.output}/sheets", headers)
    export_datasource(files, options.output, headers)
    for name, analysis in HISTORY_ANALYSES.items():
        save_table(analysis(files, date_headers=headers), f"{options.output}/{name}")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAM_JOBS[options.job](
        spark, options.output, excluded_domains=options.exclude_domains
    )
    stream = read_file_stream(
        spark, job.source, options.source, options.files_per_batch
    )
    if options.every:
        job.start(stream, processingTime=options.every).awaitTermination()
    else:
        _show(job.catch_up(stream))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = get_query_catalog()[options.name]
    optional_args = {"date": options.date, "excluded_domains": options.exclude_domains}
    query_kwargs = {
        name: value for name, value in optional_args.items() if value is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no {' or '.join(sorted(unsupported))}")
    result = query(spark, options.data, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _show(df: DataFrame) -> None:
    df.show(truncate=False, vertical=len(df.columns) > 12)


def _validate_date_argument(text: str) -> str:
    try:
        report_end(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleettally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    data, output, domains, mean = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    output.add_argument(
        "--output", required=True, help="folder that the job keeps its tables in"
    )
    domains.add_argument(
        "--exclude-domains",
        default=INTERNAL_DOMAINS_PATTERN,
        help="pattern of the vendor's own email domains",
    )
    mean.add_argument(
        "--time-mean",
        choices=TIME_MEANS,
        default="arithmetic",
        help="the mean over hours",
    )

    def add_command(name, handler, help_text, *parents):
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_command(
        "report", _run_report, "add a report row to the history", output, domains, mean
    )
    source_group = report.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of the input tables")
    source_group.add_argument("--store", help="sample store written by 'ingest'")
    report.add_argument(
        "-d",
        "--date",
        required=True,
        type=_validate_date_argument,
        help="end, as MMDDYYYY",
    )
    report.add_argument(
        "-s", "--save", default="n", help="'y' or 'yes' to save; else a dry run"
    )
    report.add_argument(
        "--hours", type=int, default=WEEK_HOURS, help="length of the period"
    )

    adopt = add_command(
        "adopt", _run_adopt, "start the history from an existing CSV file", output
    )
    adopt.add_argument("csv")
    adopt.add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("OLD", "NEW"),
        help="replace this text in the column names, so that they match the report's",
    )

    add_command(
        "backfill",
        _run_backfill,
        "report on all stored requests",
        data,
        output,
        domains,
        mean,
    )
    add_command(
        "rebuild",
        _run_rebuild,
        "rebuild past reports from saved replies",
        data,
        output,
        mean,
    )
    add_command(
        "ingest",
        _run_ingest,
        "validate and deduplicate samples into a store",
        data,
        output,
    )
    histories = add_command(
        "histories", _run_histories, "unite and analyse many CSV histories", output
    )
    histories.add_argument("folder")
    histories.add_argument(
        "--date-header",
        action="append",
        help="a name of the date column; the first found counts",
    )

    stream = add_command(
        "stream", _run_stream, "keep a result current from new files", output, domains
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--source", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch every so often: '10 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)

    query = add_command("query", _run_query, "run a ready-made query", data)
    query.add_argument("name", choices=get_query_catalog(), metavar="name")
    query.add_argument(
        "-d", "--date", type=_validate_date_argument, help="for a query about one date"
    )
    query.add_argument("--exclude-domains", help="for a query that takes this pattern")
    query.add_argument("--output", help="write the result to this new Parquet folder")
    add_command("list", None, "list the ready-made queries")
    return parser
