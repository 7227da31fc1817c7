"""Incrementally maintain cluster ownership history as a type 2 slowly changing dimension."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleettally.functions.periods import hour_end
from fleettally.jobs.ledger import Ledger, in_spans
from fleettally.sources.stored import KeyedTable
from fleettally.telemetry import SUBSCRIPTION

_SCHEMA = (
    "cluster_id string, valid_from timestamp, valid_to timestamp, last_seen timestamp, "
    "owners array<string>"
)


class OwnerHistory:
    """A stored table with one row per interval in which a cluster had the same owners.

    ``valid_to`` is the start of the cluster's next interval, or null for its current one. The
    vendor's own domains count as owners, and hours without an owner don't close an interval.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, ["cluster_id", "valid_from"])

    def read(self) -> DataFrame:
        """Return all ownership intervals."""
        return self._table.read()

    def merge(self, readings: DataFrame, start: datetime, end: datetime) -> None:
        """Extend or close the current intervals using the whole hours in ``(start, end]``.

        Hours that are already merged are skipped. New hours must be later than all merged ones.
        """
        ledger = Ledger(self._table.progress().get("merged", ()))
        missing_spans = ledger.missing(start, end)
        if not missing_spans:
            return
        if ledger.spans and missing_spans[0][0] < ledger.spans[-1][1]:
            raise ValueError(
                f"hours up to {ledger.spans[-1][1]} are merged; load in time order"
            )
        hourly_df = _get_hourly_owners(readings.filter(in_spans(missing_spans)))
        current_df = self.read().filter(F.col("valid_to").isNull()).drop("valid_to")
        intervals_df = hourly_df.withColumn("is_new", F.lit(True)).unionByName(
            current_df.withColumn("is_new", F.lit(False))
        )
        self._table.upsert(
            _merge_changed_runs(intervals_df), {"merged": ledger.saved_with(start, end)}
        )


def _get_hourly_owners(readings: DataFrame) -> DataFrame:
    """Return a single-hour interval for each cluster and hour that has an owner."""
    return (
        readings.filter(
            (F.col("metric") == SUBSCRIPTION) & F.col("email_domain").isNotNull()
        )
        .select("cluster_id", hour_end("ts").alias("valid_from"), "email_domain")
        .distinct()
        .repartition("cluster_id")
        .groupBy("cluster_id", "valid_from")
        .agg(F.sort_array(F.collect_list("email_domain")).alias("owners"))
        .withColumn("last_seen", F.col("valid_from"))
    )


def _merge_changed_runs(intervals_df: DataFrame) -> DataFrame:
    """Merge consecutive intervals with the same owners and return only new or changed ones."""
    cluster_window = Window.partitionBy("cluster_id").orderBy("valid_from")
    owners_changed = ~F.col("owners").eqNullSafe(F.lag("owners").over(cluster_window))
    return (
        intervals_df.withColumn("run", F.count_if(owners_changed).over(cluster_window))
        .groupBy("cluster_id", "run", "owners")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.bool_or("is_new").alias("is_new"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(cluster_window))
        .filter(F.col("is_new") | F.col("valid_to").isNotNull())
    )
