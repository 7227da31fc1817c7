"""Ingestion queries: data quality audits, sample loads and incremental table updates."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.functions.periods import DAY, HOUR
from fleettally.jobs.accumulators import ClusterAccumulators
from fleettally.jobs.ingest import SampleStore
from fleettally.jobs.late_samples import GaugeTable, compare_gauges
from fleettally.jobs.ledger import split_into_spans
from fleettally.jobs.owners import OwnerHistory
from fleettally.plans import quality
from fleettally.queries.inputs import load_readings
from fleettally.session import new_work_dir
from fleettally.sources.tables import METRIC_SAMPLES

# Number of incremental loads used to ingest an archive.
NUM_LOADS = 3


def telemetry_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing IDs, invalid values, late rows, duplicates and conflicts per sender and day."""
    return quality.telemetry_quality_audit(METRIC_SAMPLES.load(spark, data_dir))


def sample_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all samples into a store and return reconciliation counts per metric and day."""
    store = SampleStore(spark, new_work_dir(spark, "store"))
    return store.load(METRIC_SAMPLES.load(spark, data_dir))


def late_sample_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late samples into a gauge table built from on-time samples and return the diff."""
    readings = load_readings(spark, data_dir)
    table = GaugeTable(spark, new_work_dir(spark, "gauges"))
    table.build(readings.filter(~quality.is_late()))
    before_df = table.read()
    table.correct(readings, readings.filter(quality.is_late()))
    return compare_gauges(before_df, table.read())


def resumable_hourly_accumulators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate weekly totals per cluster over several runs, each resuming from saved state.

    As in a scheduled job, each run is given all hours to date but reads only the new ones.
    """
    readings = load_readings(spark, data_dir)
    path = new_work_dir(spark, "accumulators")
    time_ranges = split_into_spans(
        METRIC_SAMPLES.load(spark, data_dir), HOUR, NUM_LOADS
    )
    for _, end in time_ranges:
        ClusterAccumulators(spark, path).fold(readings, time_ranges[0][0], end)
    return ClusterAccumulators(spark, path).read()


def cluster_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cluster ownership history (SCD Type 2) from incremental loads of whole days."""
    readings = load_readings(spark, data_dir)
    history = OwnerHistory(spark, new_work_dir(spark, "owners"))
    for start, end in split_into_spans(
        METRIC_SAMPLES.load(spark, data_dir), DAY, NUM_LOADS
    ):
        history.merge(readings, start, end)
    return history.read()
