"""Streaming job that tracks query response coverage for each report run."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.plans.responses import (
    resolve_slots,
    compute_slot_coverage,
    summarize_attempts,
)
from fleettally.sources.stored import KeyedTable, StoredTable, partition_by_day
from fleettally.sources.tables import QUERY_RESPONSES
from fleettally.streaming.job import (
    StreamJob,
    store_and_read_related_rows,
    write_batch_idempotently,
)


class ResponseCoverageJob(StreamJob):
    """Maintains counts of complete, fallback and missing slots per report run and measure.

    Each response body is parsed once, on arrival, and only its series count is stored. A valid
    late-arriving range response moves its slot out of ``point`` or ``missing``.
    """

    source = QUERY_RESPONSES

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._tries = StoredTable(
            spark,
            f"{self.folder}/tries",
            "shard_id bigint, report_end timestamp, hour_back int, measure string, "
            "response_id bigint, query_kind string, attempt int, series_count bigint",
            partition_by_day("report_end"),
        )
        self._coverage = KeyedTable(
            spark,
            f"{self.folder}/coverage",
            "report_end timestamp, measure string, range_slots bigint, point_slots bigint, "
            "missing_slots bigint, tries bigint, series_count bigint",
            ["report_end", "measure"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return summarize_attempts(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        attempts_df = store_and_read_related_rows(
            self._tries, batch, batch_id, self._coverage.keys
        )
        write_batch_idempotently(
            self._coverage, compute_slot_coverage(resolve_slots(attempts_df)), batch_id
        )

    def result(self) -> DataFrame:
        return self._coverage.read()
