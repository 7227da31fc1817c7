"""Jobs that backfill reports for requested dates and rebuild past runs from saved responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettally.functions.dates import looks_like_date_argument, parse_date_argument
from fleettally.functions.periods import utc_midnight
from fleettally.jobs.publish import SAVE_FLAGS, ReportHistory
from fleettally.plans.facts import build_cohort_hours
from fleettally.plans.figures import TimeMean, arithmetic_mean, compute_halving_bias
from fleettally.plans.presence import CLUSTER_HOUR_KEYS
from fleettally.plans.report import (
    REPORT_KPIS,
    PERIOD_COLUMN,
    build_facts_by_period,
    build_period_reports,
)
from fleettally.plans.responses import (
    build_facts_by_run,
    extract_selected_measures,
    build_reports_from_responses,
    resolve_slots,
    summarize_attempts,
)
from fleettally.session import materialize
from fleettally.sources.csv_files import VersionedCsvFile
from fleettally.sources.stored import save_table


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``period_end`` to each request, or a rejection ``reason`` if its date is invalid."""
    date_arg = F.col("date_arg")
    reason = (
        F.when(date_arg.isNull() | (date_arg == ""), "no_date")
        .when(~looks_like_date_argument(date_arg), "not_eight_digits")
        .when(F.col(PERIOD_COLUMN).isNull(), "no_such_date")
    )
    parsed_df = requests.withColumn(
        PERIOD_COLUMN, utc_midnight(parse_date_argument(date_arg))
    )
    return parsed_df.withColumn("reason", reason)


def get_requested_periods(requests: DataFrame) -> DataFrame:
    """Return the distinct ``period_end`` values of the valid requests."""
    return validate_requests(requests).select(PERIOD_COLUMN).dropna().distinct()


def backfill_reports(
    readings: DataFrame, requests: DataFrame, output_dir: str, **report_options
) -> DataFrame:
    """Build a report for each valid requested date, with its ``request_count`` and ``saved`` flag.

    Invalid requests are written to ``<output_dir>/rejected_requests``. Dates flagged ``saved`` that
    are missing from the history are appended atomically, so reruns never lose or duplicate a date.
    """
    validated_df = validate_requests(requests)
    invalid_df = validated_df.filter(F.col("reason").isNotNull()).drop(PERIOD_COLUMN)
    save_table(invalid_df, f"{output_dir}/rejected_requests")

    periods = (
        validated_df.filter(F.col("reason").isNull())
        .groupBy(PERIOD_COLUMN)
        .agg(
            F.count("*").alias("request_count"),
            (F.count_if(F.col("save_arg").isin(*SAVE_FLAGS)) > 0).alias("saved"),
        )
    )
    reports = materialize(
        build_period_reports(readings, periods, **report_options)
        .join(periods, PERIOD_COLUMN)
        .select("report_date", "request_count", "saved", *REPORT_KPIS)
    )
    reports_to_save = reports.filter("saved").select("report_date", *REPORT_KPIS)
    if not reports_to_save.isEmpty():
        history = ReportHistory(readings.sparkSession, output_dir)
        history.append(reports_to_save, save=True, skip_known_dates=True)
    return reports


def rebuild_reports(
    responses: DataFrame, output_dir: str, time_mean: TimeMean = arithmetic_mean
) -> DataFrame:
    """Rebuild the report for every run that has saved responses.

    Reports are written as CSV to ``<output_dir>/reports``. Slots that fell back to a point query or
    are still missing are written to ``<output_dir>/gaps``, since they make the KPIs less reliable.
    """
    slots = materialize(resolve_slots(summarize_attempts(responses)))
    save_table(slots.filter(F.col("source") != "range"), f"{output_dir}/gaps")
    reports = materialize(build_reports_from_responses(responses, slots, time_mean))
    VersionedCsvFile(responses.sparkSession, f"{output_dir}/reports").write(
        reports.withColumn("position", F.col("report_end")), "position"
    )
    return reports


def audit_halving_bias(
    readings: DataFrame, requests: DataFrame, responses: DataFrame, **period_options
) -> DataFrame:
    """Compute the halving bias of every run that can be backfilled or rebuilt, by ``source``.

    Legacy histories were computed with the halving mean. This shows how much that skews each KPI,
    and therefore whether legacy rows are comparable with new ones.
    """
    slots = resolve_slots(summarize_attempts(responses))
    facts_by_source = {
        "samples": build_facts_by_period(
            readings, get_requested_periods(requests), **period_options
        ),
        "responses": build_facts_by_run(extract_selected_measures(responses, slots)),
    }
    backfill_bias, rebuild_bias = (
        compute_halving_bias(
            build_cohort_hours(facts, [*CLUSTER_HOUR_KEYS, PERIOD_COLUMN]),
            PERIOD_COLUMN,
        ).select(F.lit(source).alias("source"), "*")
        for source, facts in facts_by_source.items()
    )
    return backfill_bias.union(rebuild_bias).withColumnRenamed(
        PERIOD_COLUMN, "report_end"
    )
