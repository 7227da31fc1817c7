"""Shared input loading for the queries."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.operators.readings import to_readings
from fleettally.sources.tables import METRIC_SAMPLES

# Default report date (MMDDYYYY) for single-week queries.
REPORT_DATE = "01312024"


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid samples from ``data_dir``, with their series and main labels as columns."""
    return to_readings(METRIC_SAMPLES.load(spark, data_dir))
