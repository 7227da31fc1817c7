"""Streaming jobs on raw samples: deduplication and per-cluster sessionization."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleettally.functions.labels import label
from fleettally.functions.periods import hour_end, period_end, shift_timestamp, utc_date
from fleettally.operators.pushdown import in_hours_of
from fleettally.operators.readings import (
    SERIES_KEYS,
    SERIES_SCHEMA,
    series_fingerprint,
    rejection_reason,
    with_label_set,
)
from fleettally.session import materialize
from fleettally.sources.layouts import repartition_for_write
from fleettally.sources.stored import KeyedTable, StoredTable, partition_by_day
from fleettally.streaming.job import (
    StreamJob,
    filter_by_batch_keys,
    write_batch_idempotently,
)
from fleettally.telemetry import CLUSTER_LABEL

SESSION_GAP = timedelta(minutes=15)

_SAMPLE_GROUP_KEYS = ["label_set", "metric", "day"]
_SAMPLE_SCHEMA = (
    "metric string, label_set string, ts timestamp, value double, cluster_id string"
)


class SampleDedupJob(StreamJob):
    """Appends samples deduplicated by series, timestamp and value, however late duplicates arrive.

    Each batch is compared with the stored samples for the hours it covers. Samples are grouped into
    one row per series and day, so labels are not repeated, and are exploded only at write time.
    """

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._samples = StoredTable(
            spark,
            f"{self.folder}/samples",
            f"{_SAMPLE_SCHEMA}, {SERIES_SCHEMA}",
            partition_by_day("ts"),
            [hour_end("ts"), "cluster_id", SERIES_KEYS[0], "ts"],
        )
        self._quarantine = StoredTable(
            spark,
            f"{self.folder}/quarantine",
            f"{_SAMPLE_SCHEMA}, sender_id bigint, received_at timestamp, reason string",
            partition_by_day("received_at"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        derived_columns = {
            "cluster_id": label(CLUSTER_LABEL),
            "reason": rejection_reason(),
        }
        return stream.withColumns(derived_columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = with_label_set(batch)
        write_batch_idempotently(
            self._quarantine, batch.filter(F.col("reason").isNotNull()), batch_id
        )
        incoming_df = _group_samples(
            batch.filter(F.col("reason").isNull()), is_new=True
        ).persist()
        try:
            sample_count = incoming_df.agg(F.sum(F.size("samples"))).first()[0] or 0
            grouped_df = incoming_df.unionByName(
                _group_samples(self._stored_near(incoming_df), is_new=False)
            )
            new_df = _extract_new_samples(
                repartition_for_write(
                    grouped_df, ["day", "label_set", "metric"], sample_count
                )
            )
            write_batch_idempotently(self._samples, new_df, batch_id, arranged=True)
        finally:
            incoming_df.unpersist()

    def result(self) -> DataFrame:
        return self._samples.read().drop(*SERIES_KEYS)

    def rejected(self) -> DataFrame:
        """Return the rows quarantined for a missing cluster or value, each with its ``reason``."""
        return self._quarantine.read()

    def _stored_near(self, grouped_df: DataFrame) -> DataFrame:
        """Read the stored samples that the samples in ``grouped_df`` could duplicate."""
        days = self._samples.partitions_of(
            grouped_df.select(F.col("samples")[0]["ts"].alias("ts"))
        )
        hour_filter = in_hours_of("ts", grouped_df.select(F.explode("samples.ts")))
        stored_df = (
            self._samples.read(days)
            .filter(hour_filter)
            .withColumn("day", utc_date("ts"))
        )
        return filter_by_batch_keys(
            stored_df,
            grouped_df.withColumns(series_fingerprint("label_set")),
            ["day", SERIES_KEYS[0]],
        )


class ReportingSessionsJob(StreamJob):
    """Maintains each cluster's sessions: sequences of samples at most ``gap`` apart.

    Sessions distinguish a cluster that stopped reporting from one that uninstalled a package. A
    late sample may extend a session or merge two. The table is partitioned by session end, so a
    batch can skip sessions that ended before its earliest sample.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP, **options
    ):
        super().__init__(spark, folder, **options)
        self._gap = gap
        self._sessions = KeyedTable(
            spark,
            f"{self.folder}/sessions",
            "cluster_id string, session_start timestamp, session_end timestamp, row_count bigint",
            ["cluster_id", "session_end"],
            partition_by_day("session_end"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(label(CLUSTER_LABEL).alias("cluster_id"), "ts").dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate into gap-sized buckets. Samples in a bucket always share a session, so even
        # the busiest cluster contributes only one row per bucket to the merge.
        intervals_df = materialize(
            batch.groupBy("cluster_id", period_end("ts", self._gap).alias("bucket"))
            .agg(
                F.min("ts").alias("session_start"),
                F.max("ts").alias("session_end"),
                F.count("*").alias("row_count"),
                F.lit(True).alias("is_new"),
            )
            .drop("bucket")
        )
        stored_df = self._sessions_within_reach(intervals_df).withColumn(
            "is_new", F.lit(False)
        )
        write_batch_idempotently(
            self._sessions, self._merge(intervals_df.unionByName(stored_df)), batch_id
        )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _sessions_within_reach(self, intervals_df: DataFrame) -> DataFrame:
        cutoff_df = intervals_df.agg(
            shift_timestamp(F.min("session_start"), self._gap, -1).alias("session_end")
        )
        (first_day,) = self._sessions.partitions_of(cutoff_df)
        days = [day for day in self._sessions.partitions() if day >= first_day]
        return filter_by_batch_keys(
            self._sessions.read(days), intervals_df, ["cluster_id"]
        )

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        """Return upserts for sessions that gained rows and deletes for stored ones that now end later."""
        cluster_window = Window.partitionBy("cluster_id").orderBy(
            "session_start", "is_new"
        )
        prev_max_end = F.max("session_end").over(
            cluster_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = F.col("session_start") > shift_timestamp(
            prev_max_end, self._gap
        )
        end_desc_window = Window.partitionBy("cluster_id", "session").orderBy(
            F.desc("session_end")
        )
        session_window = end_desc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            intervals_df.withColumn("opens", is_session_start)
            .withColumn("session", F.count_if("opens").over(cluster_window))
            .withColumns(
                {
                    "session_start": F.min("session_start").over(session_window),
                    "row_count": F.sum("row_count").over(session_window),
                    "changed": F.bool_or("is_new").over(session_window),
                    "is_last": F.row_number().over(end_desc_window) == 1,
                    "deleted": F.col("session_end")
                    < F.max("session_end").over(session_window),
                }
            )
            .filter(
                F.col("changed")
                & (F.col("is_last") | (F.col("deleted") & ~F.col("is_new")))
            )
        )


def _group_samples(samples_df: DataFrame, is_new: bool) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0.
    sample = F.struct(
        "ts", (F.col("value") + 0.0).alias("value"), F.lit(is_new).alias("is_new")
    )
    return (
        samples_df.withColumn("day", utc_date("ts"))
        .groupBy(*_SAMPLE_GROUP_KEYS)
        .agg(
            F.first("cluster_id").alias("cluster_id"),
            F.collect_set(sample).alias("samples"),
        )
    )


def _extract_new_samples(grouped_df: DataFrame) -> DataFrame:
    """Return one row per incoming sample that is not already stored.

    A stored duplicate sorts immediately before the incoming sample, so only that element is checked.
    """

    def is_new_sample(sample: Column, index: Column) -> Column:
        previous = F.get("samples", index - 1)
        same_ts = previous["ts"].eqNullSafe(sample["ts"])
        return sample["is_new"] & ~(
            same_ts & previous["value"].eqNullSafe(sample["value"])
        )

    return (
        grouped_df.groupBy(*_SAMPLE_GROUP_KEYS)
        .agg(
            F.first("cluster_id").alias("cluster_id"),
            F.sort_array(F.flatten(F.collect_list("samples"))).alias("samples"),
        )
        .withColumns(series_fingerprint("label_set"))
        .select(
            *_SAMPLE_GROUP_KEYS,
            *SERIES_KEYS,
            "cluster_id",
            F.inline(F.filter("samples", is_new_sample)),
        )
    )
