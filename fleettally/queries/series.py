"""Queries on individual time series and their resampled steps."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.functions.dates import report_end
from fleettally.functions.labels import label_equals, label_matches, label_not_matches
from fleettally.functions.packages import is_server_name
from fleettally.functions.periods import WEEK
from fleettally.operators import as_of, selectors, vectors
from fleettally.operators.readings import is_gauge, is_install_report
from fleettally.operators.resample import resample
from fleettally.operators.selectors import Selector
from fleettally.queries.inputs import REPORT_DATE, load_readings
from fleettally.sources.tables import METRIC_SAMPLES, POINT_LOOKUPS
from fleettally.telemetry import (
    CLUSTER_LABEL,
    INSTALL_ABNORMAL,
    INSTALL_SUCCEEDED,
    INTERNAL_DOMAINS_PATTERN,
    RETIRING_REASONS,
    SERVER_PREFIX,
    SIZE_GAUGES,
    SUBSCRIPTION,
)

# Labels that identify the source of a series. Every metric has them.
ORIGIN_LABELS = (CLUSTER_LABEL, "prometheus", "receive", "tenant_id")


def select_series(
    spark: SparkSession, data_dir: str, date: str = REPORT_DATE
) -> DataFrame:
    """Select the raw samples used by the presence measures for the week before ``date``."""
    server_pattern = f"{SERVER_PREFIX}.*"
    selectors_by_name = {
        "servers": Selector(INSTALL_SUCCEEDED, label_matches("name", server_pattern)),
        "optional": Selector(
            INSTALL_SUCCEEDED, label_not_matches("name", f"|{server_pattern}")
        ),
        "retired_servers": Selector(
            INSTALL_ABNORMAL,
            label_matches("name", server_pattern),
            label_matches("reason", "|".join(RETIRING_REASONS)),
        ),
        "replaced": Selector(INSTALL_ABNORMAL, label_equals("reason", "Replaced")),
        "external": Selector(
            SUBSCRIPTION, label_not_matches("email_domain", INTERNAL_DOMAINS_PATTERN)
        ),
    }
    end = report_end(date)
    output_labels = [CLUSTER_LABEL, "name", "reason", "email_domain"]
    samples = METRIC_SAMPLES.load(spark, data_dir)
    return selectors.select_series(
        samples, selectors_by_name, end - WEEK, end, output_labels
    )


def resample_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to 5-minute steps."""
    return resample(load_readings(spark, data_dir))


def sample_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored instant query with an as-of lookup."""
    lookups = POINT_LOOKUPS.load(spark, data_dir)
    lookup_results = as_of.sample_as_of(load_readings(spark, data_dir), lookups)
    return lookup_results.select("lookup_id", "series_count", "total", "newest_ts")


def step_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, sums and means across each tenant's series at every step."""
    return vectors.aggregate_steps(load_readings(spark, data_dir), by=["tenant_id"])


def series_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' point count and mean over a three-hour window that slides hourly."""
    return vectors.compute_range_stats(load_readings(spark, data_dir), range_hours=3)


def topk_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-valued series for each cluster, metric and step."""
    return vectors.top_k(load_readings(spark, data_dir), by=[CLUSTER_LABEL], k=1)


def series_unless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anti-join size gauge points to package servers, matching all labels to the origin labels."""
    return vectors.unless(
        *_load_size_gauges_and_servers(spark, data_dir), right_labels=ORIGIN_LABELS
    )


def series_join_many_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join size gauge points to the name and version of their cluster's package server."""
    return vectors.join_many_to_one(
        *_load_size_gauges_and_servers(spark, data_dir),
        on=[CLUSTER_LABEL],
        copy_labels={"name": "server_name", "version": "server_version"},
        factor=0,
    )


def _load_size_gauges_and_servers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    readings = load_readings(spark, data_dir)
    servers = readings.filter(is_install_report() & is_server_name())
    return readings.filter(is_gauge(SIZE_GAUGES)), servers
