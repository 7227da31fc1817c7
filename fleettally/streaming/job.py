"""Base class for streaming jobs and helpers for exactly-once micro-batch writes.

Samples can arrive days late and must not be dropped, so no watermark can be used to evict state.
State that grows with the input is instead kept in sorted Parquet tables partitioned by day, and
each micro-batch reads back only the hours and keys it affects.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleettally.operators.joins import bloom_filter_by_keys
from fleettally.operators.pushdown import in_hours_of, in_values_of
from fleettally.sources.stored import StoredTable
from fleettally.sources.tables import METRIC_SAMPLES
from fleettally.telemetry import INTERNAL_DOMAINS_PATTERN


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    Restarting with the same folder resumes from the checkpoint. ``excluded_domains`` is used by
    jobs that distinguish external clusters from the vendor's internal ones.
    """

    source = METRIC_SAMPLES

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.excluded_domains = excluded_domains

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the source stream into the input for ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Spark may replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the output table."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="10 minutes"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch is already committed to ``table``, meaning it is a replay."""
    last_batch_id = table.progress().get("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"the table holds batch {last_batch_id} but the stream is at {batch_id}; its checkpoint is lost"
        )
    return batch_id == last_batch_id


def write_batch_idempotently(
    table: StoredTable, df: DataFrame, batch_id: int, arranged: bool = False
) -> None:
    """Append or upsert ``df``, unless this batch is already committed to ``table``."""
    if not is_batch_committed(table, batch_id):
        table.append(df, {"batch_id": batch_id}, arranged)


def store_and_read_related_rows(
    table: StoredTable, batch_df: DataFrame, batch_id: int, keys: Sequence[str]
) -> DataFrame:
    """Store a micro-batch and return all stored rows that match it on ``keys``.

    The table's partition columns must be derived from ``keys``.
    """
    write_batch_idempotently(table, batch_df, batch_id)
    written_df, partitions = table.last_write()
    return filter_by_batch_keys(table.read(partitions), written_df, keys)


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``stored_df`` to the batch's ``keys``, pushing hour and ID filters down to the scan.

    The result may include false-positive keys, each with all of its rows.
    """
    for key in keys:
        is_timestamp = dict(batch_df.dtypes)[key] == "timestamp"
        stored_df = stored_df.filter(
            in_hours_of(key, batch_df.select(key))
            if is_timestamp
            else in_values_of(key, batch_df)
        )
    return bloom_filter_by_keys(stored_df, batch_df, keys)
