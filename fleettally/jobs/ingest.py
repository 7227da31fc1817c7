"""Validate and deduplicate raw samples into a store partitioned by metric and date.

Queries that read this store instead of the raw table can prune the partitions of known metrics they
don't use. All unknown metrics share one partition per day, regardless of their names or number.

Labels account for most of a sample's size. Samples are therefore shuffled as arrays, in one row per
series and date that holds the labels once, and are exploded only in the task that writes them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettally.functions.periods import (
    Span,
    timestamp_literal,
    utc_date,
    in_time_range,
)
from fleettally.operators.readings import (
    SERIES_KEYS,
    SERIES_SCHEMA,
    rejection_reason,
    with_series_keys,
)
from fleettally.session import materialize
from fleettally.sources.layouts import (
    repartition_for_write,
    encode_partition_column,
    decode_partition_column,
)
from fleettally.sources.stored import StoredTable
from fleettally.sources.tables import METRIC_SAMPLES
from fleettally.telemetry import KNOWN_METRICS

_PARTITION_COLUMNS = ["metric", "sample_date"]
_SERIES_PARTITION_KEYS = [*SERIES_KEYS, *_PARTITION_COLUMNS]
_DATED_SCHEMA = f"{METRIC_SAMPLES.schema}, sample_date date"


class SampleStore:
    """One row per series and timestamp in ``<path>/samples``; rejects in ``<path>/quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        self._samples = StoredTable(
            spark,
            f"{path}/samples",
            f"{_DATED_SCHEMA}, {SERIES_SCHEMA}, last_load_copies bigint, other_metric string",
            {name: F.col(name) for name in _PARTITION_COLUMNS},
        )
        self._quarantine = StoredTable(
            spark,
            f"{path}/quarantine",
            f"{_DATED_SCHEMA}, reason string, copies bigint",
            {"sample_date": F.col("sample_date")},
        )

    def read(self, span: Span | None = None) -> DataFrame:
        """Return stored samples in the raw table's schema, optionally only in ``(start, end]``."""
        stored_df = self._stored()
        if span is not None:
            start_date, end_date = (
                utc_date(timestamp_literal(bound)) for bound in span
            )
            stored_df = stored_df.filter(
                F.col("sample_date").between(start_date, end_date)
                & in_time_range("ts", *span)
            )
        return stored_df.select(*METRIC_SAMPLES.columns)

    def rejected(self) -> DataFrame:
        """Return the distinct rejected rows, each with its ``reason`` and number of ``copies``."""
        return self._quarantine.read()

    def load(self, samples: DataFrame) -> DataFrame:
        """Merge raw samples into the store and return row counts per metric and date.

        Only the dates present in the load are read and rewritten. Rows are deduplicated by series
        and timestamp, keeping the greatest value, so loading is idempotent. ``rows_repeated``
        counts the valid rows that are duplicates within this load; ``rows_stored`` and
        ``series_stored`` describe the partition after the merge. All rows of a series on one date
        are stored with the same label order and the same blank labels.
        """
        input_df = METRIC_SAMPLES.check(samples).select(*METRIC_SAMPLES.columns)
        input_df = input_df.withColumn("sample_date", utc_date("ts"))
        input_counts = materialize(
            input_df.groupBy(*_PARTITION_COLUMNS).agg(F.count("*").alias("rows_read"))
        )
        counts_by_date = dict(
            input_counts.groupBy("sample_date").agg(F.sum("rows_read")).collect()
        )
        date_filter = F.col("sample_date").isin(list(counts_by_date))

        valid_df = with_series_keys(input_df.filter(rejection_reason().isNull()))
        stored_df = (
            self._stored().filter(date_filter).withColumn("last_load_copies", F.lit(0))
        )
        combined_df = valid_df.withColumn("last_load_copies", F.lit(1)).unionByName(
            stored_df
        )
        deduplicated_df = _deduplicate_samples(
            encode_partition_column(combined_df, "metric", KNOWN_METRICS),
            sum(counts_by_date.values()) + stored_df.count(),
        )
        date_suffixes = tuple(f"sample_date={date}" for date in counts_by_date)
        affected_partitions = [
            name for name in self._samples.partitions() if name.endswith(date_suffixes)
        ]
        self._samples.replace(deduplicated_df, affected_partitions, arranged=True)
        rejected_df = input_df.withColumn("reason", rejection_reason()).dropna(
            subset=["reason"]
        )
        rejected_df = materialize(_merge_duplicate_rows(rejected_df, F.count("*")))
        self._quarantine.replace(
            _merge_duplicate_rows(
                rejected_df.unionByName(self.rejected().filter(date_filter)),
                F.max("copies"),
            )
        )
        return _reconcile_counts(
            input_counts, rejected_df, self._stored().filter(date_filter)
        )

    def _stored(self) -> DataFrame:
        return decode_partition_column(self._samples.read(), "metric")


def _deduplicate_samples(df: DataFrame, row_count: int) -> DataFrame:
    """Keep the row with the greatest value per series and timestamp; ties go to the first received.

    Each input task is deduplicated first, so the shuffled arrays don't grow with the duplicates.
    """
    sample = F.struct(
        "ts",
        "value",
        (-F.unix_micros("received_at")).alias("earliness"),
        "sender_id",
        F.col("last_load_copies").cast("long").alias("last_load_copies"),
    )
    with_task_df = df.withColumn("task", F.spark_partition_id())
    preaggregated_df = _collect_deduplicated_samples(
        with_task_df, [*_SERIES_PARTITION_KEYS, "task"], F.collect_list(sample)
    )
    repartitioned_df = repartition_for_write(
        preaggregated_df, [*_PARTITION_COLUMNS, *SERIES_KEYS], row_count
    )
    return (
        _collect_deduplicated_samples(
            repartitioned_df,
            _SERIES_PARTITION_KEYS,
            F.flatten(F.collect_list("samples")),
        )
        .select(
            *_SERIES_PARTITION_KEYS, "other_metric", "labels", F.inline_outer("samples")
        )
        .withColumn("received_at", F.timestamp_micros(-F.col("earliness")))
    )


def _collect_deduplicated_samples(
    df: DataFrame, keys: Sequence[str], samples_agg: Column
) -> DataFrame:
    """Group by ``keys``, keeping each timestamp's greatest sample with its total copy count."""
    samples = F.col("samples")
    run_ends = F.col("ends")

    def is_last_for_timestamp(end: Column) -> Column:
        return (end == F.size(samples)) | (
            F.get(samples, end)["ts"] != samples[end - 1]["ts"]
        )

    def merge_duplicates(end: Column, run_index: Column) -> Column:
        start = F.zeroifnull(F.get(run_ends, run_index - 1))
        copies = F.slice(samples, start + 1, end - start)["last_load_copies"]
        total = F.aggregate(copies, F.lit(0).cast("long"), lambda acc, x: acc + x)
        return samples[end - 1].withField("last_load_copies", total)

    deduplicated = F.when(
        F.size(run_ends) < F.size(samples), F.transform(run_ends, merge_duplicates)
    ).otherwise(samples)
    return (
        df.groupBy(*keys)
        .agg(
            F.first("other_metric").alias("other_metric"),
            F.first("labels").alias("labels"),
            F.sort_array(samples_agg).alias("samples"),
        )
        .withColumn(
            "ends",
            F.filter(F.sequence(F.lit(1), F.size(samples)), is_last_for_timestamp),
        )
        .select(
            *_SERIES_PARTITION_KEYS,
            "other_metric",
            "labels",
            deduplicated.alias("samples"),
        )
    )


def _merge_duplicate_rows(df: DataFrame, copies_agg: Column) -> DataFrame:
    return df.groupBy(*df.drop("copies").columns).agg(copies_agg.alias("copies"))


def _reconcile_counts(
    input_counts: DataFrame, rejected_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    rejected_counts = rejected_df.groupBy(*_PARTITION_COLUMNS).agg(
        *[
            F.sum(F.when(F.col("reason") == reason, F.col("copies"))).alias(
                f"rows_{reason}"
            )
            for reason in ("no_cluster", "no_value")
        ]
    )
    stored_counts = stored_df.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum(F.greatest(F.col("last_load_copies") - 1, F.lit(0))).alias(
            "rows_repeated"
        ),
        F.count("*").alias("rows_stored"),
        F.count_distinct(*SERIES_KEYS).alias("series_stored"),
    )
    return (
        input_counts.join(rejected_counts, _PARTITION_COLUMNS, "left")
        .join(stored_counts, _PARTITION_COLUMNS, "left")
        .fillna(0)
    )
