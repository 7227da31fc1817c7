"""The adoption report: a date and 25 KPIs for each reporting period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettally.functions.dates import format_report_date, report_end
from fleettally.functions.periods import (
    DAY,
    HOUR,
    day_end,
    in_period_tail,
    timestamp_literal,
    shift_timestamp,
    utc_date,
    week_end,
    in_time_range,
)
from fleettally.operators.joins import MAX_BROADCAST_KEYS
from fleettally.operators.pushdown import in_hours_of
from fleettally.operators.readings import to_readings
from fleettally.operators.tallies import PartialAggregate, combine_aggregates
from fleettally.plans import figures
from fleettally.plans.facts import build_facts_with_activity, build_hourly_facts
from fleettally.plans.figures import RESOURCE_KPIS, SIZE_BUCKETS, TimeMean
from fleettally.plans.presence import (
    CLUSTER_HOUR_KEYS,
    build_external_presence,
    with_cohort_flags,
)
from fleettally.plans.snapshots import select_snapshot_readings
from fleettally.session import materialize
from fleettally.telemetry import INTERNAL_DOMAINS_PATTERN

WEEK_HOURS = 168
SHORT_REPORT_HOURS = 4
PERIOD_COLUMN = "period_end"

_HEADLINE_COUNTS = (
    "total_customers",
    "server_customers",
    "unique_operators",
    "server_clusters",
    "optional_clusters",
)
COUNT_KPIS = (*_HEADLINE_COUNTS, *SIZE_BUCKETS)
REPORT_KPIS = (
    *_HEADLINE_COUNTS,
    *RESOURCE_KPIS,
    "avg_cluster",
    *SIZE_BUCKETS,
    "latest_version",
)
REPORT_SCHEMA = "report_date string, " + ", ".join(
    f"{kpi} {'bigint' if kpi in COUNT_KPIS else 'double'}" for kpi in REPORT_KPIS
)


def weekly_report(
    readings: DataFrame,
    date: str,
    hours: int = WEEK_HOURS,
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
    time_mean: TimeMean = figures.arithmetic_mean,
) -> DataFrame:
    """Build the report row for the ``hours`` ending at 00:00 UTC on ``date`` (``MMDDYYYY``).

    ``excluded_domains`` is a pattern matching the email domains whose clusters are excluded. An
    invalid date or period length raises ``ValueError``.
    """
    _validate_period_length(hours)
    period_end = timestamp_literal(report_end(date))
    period_readings = readings.filter(
        (F.col("ts") > shift_timestamp(period_end, HOUR, -hours))
        & (F.col("ts") <= period_end)
    )
    return build_report_rows(
        build_hourly_facts(period_readings, excluded_domains).withColumn(
            PERIOD_COLUMN, period_end
        ),
        readings.sparkSession.range(1, numPartitions=1).select(
            period_end.alias(PERIOD_COLUMN)
        ),
        time_mean,
    ).drop(PERIOD_COLUMN)


def build_snapshot_report(
    readings: DataFrame, date: str, hours: int = WEEK_HOURS, **report_options
) -> DataFrame:
    """Build ``weekly_report`` with every hour falling back to its point-in-time snapshot."""
    period_end = report_end(date)
    # Snapshots rewrite the timestamp, so filter first to allow predicate pushdown.
    period_readings = readings.filter(
        in_time_range("ts", period_end - HOUR * hours, period_end)
    )
    return weekly_report(
        select_snapshot_readings(period_readings, period_end),
        date,
        hours,
        **report_options,
    )


def build_facts_by_period(
    readings: DataFrame,
    periods: DataFrame,
    hours: int = WEEK_HOURS,
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
) -> DataFrame:
    """Build the hourly facts for each distinct, hour-aligned ``period_end`` in ``periods``.

    Periods may overlap, and gaps between them aren't read. Samples are aggregated to hourly rows
    once, and only those rows are replicated for each period that contains them.
    """
    _validate_period_length(hours)
    periods = periods.select(PERIOD_COLUMN).distinct()
    period_readings = readings.filter(
        in_hours_of("ts", periods, lead_in=HOUR * (hours - 1))
    )
    period_hours = periods.select(
        PERIOD_COLUMN,
        F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour_back"),
    ).select(
        PERIOD_COLUMN,
        shift_timestamp(PERIOD_COLUMN, HOUR, -F.col("hour_back")).alias("hour_end"),
    )
    if periods.count() * hours <= MAX_BROADCAST_KEYS:
        period_hours = F.broadcast(period_hours)
    return build_hourly_facts(period_readings, excluded_domains).join(
        period_hours, "hour_end"
    )


def build_period_reports(
    readings: DataFrame,
    periods: DataFrame,
    hours: int = WEEK_HOURS,
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
    time_mean: TimeMean = figures.arithmetic_mean,
) -> DataFrame:
    """Build a report row for each period, as defined in ``build_facts_by_period``."""
    facts = build_facts_by_period(readings, periods, hours, excluded_domains)
    return build_report_rows(facts, periods.select(PERIOD_COLUMN), time_mean)


def every_weekly_report(
    readings: DataFrame, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Build a report row for each week (ending on a Wednesday) that has an external cluster."""
    facts = build_hourly_facts(readings, excluded_domains)
    return build_report_rows(
        facts.withColumn(PERIOD_COLUMN, week_end("hour_end"))
    ).drop(PERIOD_COLUMN)


def build_daily_short_reports(
    samples: DataFrame,
    hours: int = SHORT_REPORT_HOURS,
    excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
    time_mean: TimeMean = figures.halving_mean,
) -> DataFrame:
    """Build a report over the last ``hours`` of each day that has readings in those hours.

    A timestamp-only scan of the raw samples finds those hours, and only they are read in full.
    """
    _validate_period_length(hours, longest=DAY // HOUR)
    end_of_day_samples = samples.filter(in_period_tail("ts", DAY, HOUR * hours))
    readings = to_readings(
        end_of_day_samples.filter(in_hours_of("ts", end_of_day_samples.select("ts")))
    )
    facts = materialize(
        build_facts_with_activity(readings, excluded_domains).withColumn(
            PERIOD_COLUMN, day_end("hour_end")
        )
    )
    return build_report_rows(facts, facts.select(PERIOD_COLUMN), time_mean).drop(
        PERIOD_COLUMN
    )


def build_report_rows(
    facts: DataFrame,
    periods: DataFrame | None = None,
    time_mean: TimeMean = figures.arithmetic_mean,
) -> DataFrame:
    """Aggregate hourly facts with a ``period_end`` column into report rows.

    There is one row for each period that is in ``periods`` or has an external cluster. When no data
    qualifies, counts are 0 and other KPIs are null.
    """
    return build_reports_from_summaries(
        materialize(summarize_clusters(facts, time_mean)), periods
    )


def summarize_clusters(
    facts: DataFrame, time_mean: TimeMean = figures.arithmetic_mean
) -> DataFrame:
    """Summarize each cluster independently, as the first stage of ``build_report_rows``."""
    keys = [*CLUSTER_HOUR_KEYS, PERIOD_COLUMN]
    external_presence = with_cohort_flags(build_external_presence(facts, keys), keys)
    return figures.build_cluster_summaries(external_presence, PERIOD_COLUMN, time_mean)


def build_reports_from_summaries(
    summaries: DataFrame, periods: DataFrame | None = None
) -> DataFrame:
    """Aggregate cluster summaries into report rows, reading ``summaries`` several times."""
    is_package = F.col("package").isNotNull()
    versions = summaries.filter(is_package).withColumnRenamed(
        "greatest_version", "version"
    )
    clusters = summaries.filter(~is_package & F.col("email_domain").isNull())
    kpis = combine_aggregates(
        PERIOD_COLUMN,
        figures.build_customer_aggregate(summaries, PERIOD_COLUMN),
        figures.build_fleet_aggregate(clusters, PERIOD_COLUMN),
        figures.build_cluster_size_aggregate(versions, PERIOD_COLUMN),
        figures.build_latest_version_aggregate(versions, PERIOD_COLUMN),
        *([] if periods is None else [PartialAggregate(periods.select(PERIOD_COLUMN))]),
    ).fillna(0, COUNT_KPIS)
    report_date = format_report_date(utc_date(PERIOD_COLUMN))
    return kpis.select(PERIOD_COLUMN, report_date.alias("report_date"), *REPORT_KPIS)


def _validate_period_length(hours: int, longest: float = float("inf")) -> None:
    if not 1 <= hours <= longest:
        raise ValueError(f"a reporting period of {hours} hours isn't possible here")
