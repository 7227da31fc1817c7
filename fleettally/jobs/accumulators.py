"""Incremental aggregation of weekly per-cluster totals, one range of hours at a time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettally.functions.periods import HOUR, Span, timestamp_literal, week_end
from fleettally.jobs.ledger import Ledger, in_spans
from fleettally.plans.facts import build_cohort_hours, build_hourly_facts
from fleettally.plans.gauges import null_if_invalid
from fleettally.plans.presence import build_external_presence, select_installs
from fleettally.session import materialize
from fleettally.sources.stored import StoredTable, partition_by_day
from fleettally.telemetry import INTERNAL_DOMAINS_PATTERN

_KEYS = ["week_end", "cluster_id"]
_TOTAL_COLUMN_TYPES = {
    "external_hours": "bigint",
    "server_hours": "bigint",
    "optional_hours": "bigint",
    "cpu_hours": "bigint",
    "cpu_sum": "double",
    "ram_hours": "bigint",
    "ram_sum": "double",
}
_SCHEMA = "week_end timestamp, cluster_id string, package string, " + ", ".join(
    f"{col_name} {data_type}" for col_name, data_type in _TOTAL_COLUMN_TYPES.items()
)


class ClusterAccumulators:
    """A persisted table of hour counts, resource sums and packages per cluster and week.

    Each cluster-week has one totals row and one row per package. The processed time ranges are
    committed atomically with the data, so the two stay consistent if the job is interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        excluded_domains: str = INTERNAL_DOMAINS_PATTERN,
    ):
        self._table = StoredTable(spark, path, _SCHEMA, partition_by_day("week_end"))
        self._excluded_domains = excluded_domains

    def folded(self) -> list[Span]:
        """Return the ``(start, end]`` hour ranges already merged into the totals."""
        return self._ledger().spans

    def fold(self, readings: DataFrame, start: datetime, end: datetime) -> None:
        """Merge the whole hours in ``(start, end]`` into the totals, skipping processed hours."""
        ledger = self._ledger()
        missing_spans = ledger.missing(start, end)
        if not missing_spans:
            return
        in_affected_weeks = F.col("week_end").between(
            week_end(timestamp_literal(start + HOUR)), week_end(timestamp_literal(end))
        )
        merged = (
            self._hourly_rows(readings.filter(in_spans(missing_spans)))
            .unionByName(self._table.read().filter(in_affected_weeks))
            .groupBy(*_KEYS, "package")
            .agg(*[F.sum(name).alias(name) for name in _TOTAL_COLUMN_TYPES])
        )
        self._table.replace(merged, progress={"folded": ledger.saved_with(start, end)})

    def read(self) -> DataFrame:
        """Return one row per week and external cluster. Resource totals cover only server hours."""
        return (
            self._table.read()
            .groupBy(*_KEYS)
            .agg(
                *[
                    F.coalesce(F.sum(name), F.lit(0)).alias(name)
                    for name in _TOTAL_COLUMN_TYPES
                ],
                F.count("package").alias("package_count"),
            )
        )

    def _ledger(self) -> Ledger:
        return Ledger(self._table.progress().get("folded", ()))

    def _hourly_rows(self, readings: DataFrame) -> DataFrame:
        measures = ["clusters_cpu", "clusters_ram"]
        facts = build_hourly_facts(readings, self._excluded_domains, measures)
        external_presence = materialize(build_external_presence(facts))
        cpu, ram = (
            F.when(F.col("in_server"), null_if_invalid(measure)) for measure in measures
        )
        key_cols = [week_end("hour_end").alias("week_end"), "cluster_id"]
        hourly_totals = build_cohort_hours(external_presence).select(
            *key_cols,
            F.lit(1).alias("external_hours"),
            F.col("in_server").cast("int").alias("server_hours"),
            F.col("in_optional").cast("int").alias("optional_hours"),
            cpu.isNotNull().cast("int").alias("cpu_hours"),
            cpu.alias("cpu_sum"),
            ram.isNotNull().cast("int").alias("ram_hours"),
            ram.alias("ram_sum"),
        )
        packages = select_installs(external_presence).select(*key_cols, "package")
        return hourly_totals.unionByName(packages, allowMissingColumns=True)
