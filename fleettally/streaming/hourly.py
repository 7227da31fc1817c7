"""Streaming jobs that incrementally update hourly measures and the weekly report.

Each job stores the readings it needs in a narrow schema and reruns the batch plan on the
cluster-hours affected by each micro-batch, which keeps batch and streaming results consistent.

Each micro-batch is first packed into one row per series and hour. Label parsing, shuffling, sorting
and writing then happen once per packed row rather than once per sample.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettally.functions.periods import hour_end, week_end
from fleettally.operators.readings import (
    SERIES_KEYS,
    SERIES_SCHEMA,
    is_gauge,
    to_readings,
)
from fleettally.operators.resample import (
    PACKED_SAMPLES_SCHEMA,
    pack_hourly_samples,
    unpack_hourly_samples,
)
from fleettally.plans.facts import FACT_KEYS, FACTS_SCHEMA, build_hourly_facts, is_fact
from fleettally.plans.gauges import HOURLY_GAUGES_SCHEMA, aggregate_hourly_gauges
from fleettally.plans.presence import (
    CLUSTER_HOUR_KEYS,
    hourly_cohorts,
    build_hourly_presence,
    is_presence_reading,
)
from fleettally.plans.report import (
    PERIOD_COLUMN,
    REPORT_SCHEMA,
    build_reports_from_summaries,
    summarize_clusters,
)
from fleettally.session import create_empty_df, materialize
from fleettally.sources.stored import KeyedTable, StoredTable, partition_by_day
from fleettally.streaming.job import (
    StreamJob,
    store_and_read_related_rows,
    filter_by_batch_keys,
    write_batch_idempotently,
)
from fleettally.telemetry import GAUGES

_CLUSTER_HOUR_SCHEMA = "hour_end timestamp, cluster_id string"
_SERIES_COLUMNS = ("cluster_id", "metric", "name", "reason", "email_domain")
_NAMED_SERIES_SCHEMA = ", ".join(
    [SERIES_SCHEMA, *[f"{name} string" for name in _SERIES_COLUMNS]]
)

# Packed rows (1-2 KB each) a task holds in memory before falling back to sort-based aggregation.
_MAX_PACKS_IN_MEMORY = 100_000


class _ClusterHourJob(StreamJob):
    """Base class for jobs whose results depend on all readings in a cluster-hour."""

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        schema = f"{_NAMED_SERIES_SCHEMA}, {PACKED_SAMPLES_SCHEMA}"
        self._evidence = StoredTable(
            spark,
            f"{self.folder}/packs",
            schema,
            partition_by_day("hour_end"),
            CLUSTER_HOUR_KEYS,
        )

    @abstractmethod
    def needs(self) -> Column:
        """Return a predicate on metric and labels that selects the readings this job needs."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("metric", "labels", "ts", "value")

    def _touched_readings(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch and return all packed readings for the cluster-hours it affects."""
        readings_df = to_readings(_pack_batch(batch_df)).filter(self.needs())
        if batch_id and not self._evidence.progress():
            readings_df = readings_df.unionByName(
                self._inherited(), allowMissingColumns=True
            )
        return store_and_read_related_rows(
            self._evidence, readings_df, batch_id, CLUSTER_HOUR_KEYS
        )

    def _inherited(self) -> DataFrame:
        """Read and pack legacy state from the earlier format with one row per reading."""
        schema = f"{_NAMED_SERIES_SCHEMA}, ts timestamp, value double"
        legacy_table = StoredTable(self.spark, f"{self.folder}/readings", schema)
        return pack_hourly_samples(
            legacy_table.read(), [*SERIES_KEYS, *_SERIES_COLUMNS]
        )


class HourlyGaugesJob(_ClusterHourJob):
    """Maintains ``hourly_gauges``. Rows invalidated by a late NaN or infinity are deleted."""

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._gauges = KeyedTable(
            spark,
            f"{self.folder}/gauges",
            HOURLY_GAUGES_SCHEMA,
            [*CLUSTER_HOUR_KEYS, "measure"],
            partition_by_day("hour_end"),
        )

    def needs(self) -> Column:
        return is_gauge(GAUGES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        gauges_df = aggregate_hourly_gauges(self._touched_readings(batch_df, batch_id))
        write_batch_idempotently(
            self._gauges,
            gauges_df.withColumn("deleted", F.col("value").isNull()),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._gauges.read()


class HourlyCohortsJob(_ClusterHourJob):
    """Maintains ``hourly_cohorts``. A late retirement or zero value can reset a flag to false."""

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._cohorts = KeyedTable(
            spark,
            f"{self.folder}/cohorts",
            f"{_CLUSTER_HOUR_SCHEMA}, in_server boolean, in_optional boolean",
            CLUSTER_HOUR_KEYS,
            partition_by_day("hour_end"),
        )

    def needs(self) -> Column:
        return is_presence_reading(self.excluded_domains)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        readings_df = unpack_hourly_samples(self._touched_readings(batch_df, batch_id))
        cohorts_df = hourly_cohorts(
            build_hourly_presence(readings_df, self.excluded_domains)
        )
        write_batch_idempotently(self._cohorts, cohorts_df, batch_id)

    def result(self) -> DataFrame:
        return self._cohorts.read()


class WeeklyReportJob(_ClusterHourJob):
    """Maintains one report row for each week that has an external cluster.

    Each micro-batch updates the affected hourly facts, then the weekly summaries of the affected
    clusters. Weekly metrics are then aggregated from a few summary rows per cluster.
    """

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        weekly_layout = partition_by_day(week_end("hour_end"))
        self._facts = KeyedTable(
            spark, f"{self.folder}/facts", FACTS_SCHEMA, FACT_KEYS, weekly_layout
        )
        self._summaries = KeyedTable(
            spark,
            f"{self.folder}/summaries",
            summarize_clusters(
                _with_week_period(create_empty_df(spark, FACTS_SCHEMA))
            ).schema.toNullable(),
            ["cluster_id", PERIOD_COLUMN, "email_domain", "package"],
            partition_by_day(PERIOD_COLUMN),
        )
        self._reports = KeyedTable(
            spark, f"{self.folder}/reports", REPORT_SCHEMA, ["report_date"]
        )

    def needs(self) -> Column:
        return is_fact(self.excluded_domains)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        readings_df = self._touched_readings(batch_df, batch_id)
        write_batch_idempotently(
            self._facts,
            build_hourly_facts(readings_df, self.excluded_domains),
            batch_id,
        )
        changed_df, weeks = self._facts.last_write()
        facts_df, existing_df = self._facts.read(weeks), self._summaries.read(weeks)
        # A week with no summaries yet must be computed for all clusters, not just changed ones.
        if set(weeks) <= set(self._summaries.partitions()):
            facts_df, existing_df = (
                filter_by_batch_keys(df, changed_df, ["cluster_id"])
                for df in (facts_df, existing_df)
            )
        updated_df = materialize(summarize_clusters(_with_week_period(facts_df)))
        keys = self._summaries.keys
        deletes_df = (
            existing_df.select(*keys)
            .subtract(updated_df.select(*keys))
            .withColumn("deleted", F.lit(True))
        )
        write_batch_idempotently(
            self._summaries,
            updated_df.unionByName(deletes_df, allowMissingColumns=True),
            batch_id,
        )
        summaries_df = materialize(self._summaries.read(weeks))
        write_batch_idempotently(
            self._reports, build_reports_from_summaries(summaries_df), batch_id
        )

    def result(self) -> DataFrame:
        return self._reports.read()


def _pack_batch(batch_df: DataFrame) -> DataFrame:
    """Pack samples by metric, hour and raw labels, without parsing the labels."""
    # Each streaming query has its own session, so this setting doesn't affect other queries.
    threshold_key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    batch_df.sparkSession.conf.set(threshold_key, _MAX_PACKS_IN_MEMORY)
    label_keys = F.map_keys("labels")
    label_values = F.map_values("labels")
    # If aggregation falls back to sorting, a leading hash key avoids most label comparisons.
    group_hash = F.hash("metric", label_values, hour_end("ts"))
    extra_aggs = [F.first(name).alias(name) for name in ("labels", "value")]
    return pack_hourly_samples(
        batch_df, [group_hash, "metric", label_keys, label_values], *extra_aggs
    )


def _with_week_period(facts_df: DataFrame) -> DataFrame:
    return facts_df.withColumn(PERIOD_COLUMN, week_end("hour_end"))
