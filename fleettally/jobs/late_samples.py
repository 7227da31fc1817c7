"""Maintain a table of hourly gauges and correct it when late samples arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettally.functions.periods import HOUR, hour_end, in_time_range
from fleettally.jobs.ledger import get_covering_span
from fleettally.operators.joins import semi_join_by_hash
from fleettally.operators.readings import gauge_name, is_gauge
from fleettally.plans.gauges import HOURLY_GAUGES_SCHEMA, aggregate_hourly_gauges
from fleettally.session import materialize
from fleettally.sources.stored import KeyedTable, partition_by_day
from fleettally.telemetry import GAUGES

KEYS = ["hour_end", "cluster_id", "measure"]

# A value that changes by no more than this is reported as unchanged.
MIN_REPORTED_CHANGE = 0.000001


class GaugeTable:
    """Hourly gauge aggregates of all readings so far, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{HOURLY_GAUGES_SCHEMA}, digest decimal(30, 0)"
        self._table = KeyedTable(
            spark, path, schema, KEYS, partition_by_day("hour_end")
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that later corrections don't affect."""
        return self._table.read().drop("digest")

    def build(self, readings: DataFrame) -> None:
        """Overwrite the whole table with the hourly gauges of ``readings``."""
        hourly_df = aggregate_hourly_gauges(readings, _terms_checksum())
        self._table.replace(hourly_df.dropna(subset="value"), self._table.partitions())

    def correct(self, readings: DataFrame, late_readings: DataFrame) -> None:
        """Recompute rows affected by ``late_readings`` from ``readings``, which must include them.

        A late sample can add a step, replace a step's point or invalidate the hour, so rows may be
        inserted, updated or deleted. Rows whose summed terms are unchanged aren't written.
        """
        affected_keys = materialize(
            _select_keyed_gauge_readings(late_readings).select(*KEYS).distinct()
        )
        span = get_covering_span(affected_keys, "hour_end", HOUR)
        if span is None:
            return
        in_range_df = _select_keyed_gauge_readings(
            readings.filter(in_time_range("ts", *span))
        )
        recomputed_df = aggregate_hourly_gauges(
            semi_join_by_hash(in_range_df, affected_keys, KEYS), _terms_checksum()
        )
        stored_df = self._table.read(self._table.partitions_of(affected_keys))
        stored_digests = stored_df.select(*KEYS, F.col("digest").alias("old_digest"))
        is_invalid = F.col("value").isNull()
        is_unchanged = F.when(~is_invalid, F.col("digest")).eqNullSafe(
            F.col("old_digest")
        )
        changes_df = recomputed_df.join(stored_digests, KEYS, "left").filter(
            ~is_unchanged
        )
        self._table.upsert(changes_df.withColumn("deleted", is_invalid))


def compare_gauges(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots of the table, returning each key's old value, new value and ``action``."""
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    action = (
        F.when(old_value.isNull(), "inserted")
        .when(new_value.isNull(), "deleted")
        .when(F.abs(new_value - old_value) > MIN_REPORTED_CHANGE, "updated")
        .otherwise("unchanged")
    )
    return (
        before.select(*KEYS, F.col("value").alias("old_value"))
        .join(after.select(*KEYS, F.col("value").alias("new_value")), KEYS, "full")
        .withColumn("action", action)
    )


def _terms_checksum() -> Column:
    """Return a checksum aggregate to detect changes in an hour's terms. Unlike their sum, it is exact."""
    return F.sum(F.xxhash64("total", "seen").cast("decimal(20, 0)")).alias("digest")


def _select_keyed_gauge_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(is_gauge(GAUGES)).withColumns(
        {"hour_end": hour_end("ts"), "measure": gauge_name(GAUGES)}
    )
