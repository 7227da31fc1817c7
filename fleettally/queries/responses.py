"""Queries on saved responses from the telemetry store."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.jobs.extracts import export_decoded_responses
from fleettally.plans.responses import (
    extract_selected_measures,
    resolve_slots,
    summarize_attempts,
)
from fleettally.session import new_work_dir
from fleettally.sources.tables import QUERY_RESPONSES


def response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed response into one typed row per series."""
    responses = QUERY_RESPONSES.load(spark, data_dir)
    return export_decoded_responses(responses, new_work_dir(spark, "responses"))


def response_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the response to use for each shard, run, hour and measure, or mark it missing."""
    return resolve_slots(summarize_attempts(QUERY_RESPONSES.load(spark, data_dir)))


def response_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly measures used by each past run, with gaps filled from snapshots."""
    responses = QUERY_RESPONSES.load(spark, data_dir)
    return extract_selected_measures(
        responses, resolve_slots(summarize_attempts(responses))
    )
