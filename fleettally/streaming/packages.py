"""Streaming jobs that track the package inventory and when customers first run a release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettally.functions.numbers import is_above
from fleettally.functions.packages import is_optional_name
from fleettally.functions.periods import STEP, hour_end, period_end, shift_timestamp
from fleettally.operators.readings import (
    is_external_subscription,
    is_install_report,
    is_package_report,
    is_retirement,
    to_readings,
)
from fleettally.session import materialize
from fleettally.sources.stored import KeyedTable, StoredTable, partition_by_day
from fleettally.streaming.job import (
    StreamJob,
    store_and_read_related_rows,
    filter_by_batch_keys,
    write_batch_idempotently,
)

# Listed in ascending precedence, which breaks ties between samples with the same timestamp.
STATES = ["inactive", "faulty", "installed", "retired"]


class PackageInventoryJob(StreamJob):
    """Maintains the latest known state of every release on every cluster.

    Inventory rows are never deleted, so the table doubles as the job's state. Each micro-batch is
    merged with the matching stored rows, and executors hold no state between batches.
    """

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._inventory = KeyedTable(
            spark,
            f"{self.folder}/inventory",
            "cluster_id string, name string, first_ts timestamp, last_ts timestamp, state string",
            ["cluster_id", "name"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        state = (
            F.when(is_retirement(), "retired")
            .when(~is_install_report(), "faulty")
            .when(is_above(F.col("value")), "installed")
            .otherwise("inactive")
        )
        return (
            to_readings(stream_df)
            .filter(is_package_report() & F.col("name").isNotNull())
            .select("cluster_id", "name", "ts", "ts", state)
            .toDF("cluster_id", "name", "first_ts", "last_ts", "state")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(_latest_states(batch_df))
        existing_df = filter_by_batch_keys(
            self._inventory.read(), incoming_df, self._inventory.keys
        )
        write_batch_idempotently(
            self._inventory,
            _latest_states(incoming_df.unionByName(existing_df)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._inventory.read()


class CustomerInstallsJob(StreamJob):
    """Maintains when each customer's cluster first and last ran each optional release.

    An install matches its cluster's subscriptions from the five minutes up to it, regardless of
    arrival order. Subscription samples within a step cover one contiguous interval, so installs
    are joined to one interval per step and domain rather than to every machine's samples. The join
    key is cluster and hour, so each hour's matches aggregate to one row before the next shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._evidence = StoredTable(
            spark,
            f"{self.folder}/samples",
            "cluster_id string, step_ts timestamp, name string, email_domain string, ts timestamp",
            partition_by_day("step_ts"),
            ["step_ts", "cluster_id"],
        )
        self._installs = KeyedTable(
            spark,
            f"{self.folder}/installs",
            "cluster_id string, name string, email_domain string, "
            "first_ts timestamp, last_ts timestamp",
            ["cluster_id", "name", "email_domain"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Assign installs to their step, and subscriptions (null name) to that step and the next."""
        is_install = is_install_report() & is_optional_name() & is_above(F.col("value"))
        step = period_end("ts", STEP)
        steps = F.when(is_install, F.array(step)).otherwise(
            F.array(step, shift_timestamp(step, STEP))
        )
        return (
            to_readings(stream_df)
            .filter(is_install | is_external_subscription(self.excluded_domains))
            .select(
                "cluster_id",
                F.explode(steps).alias("step_ts"),
                F.when(is_install, F.col("name")).alias("name"),
                F.when(~is_install, F.col("email_domain")).alias("email_domain"),
                "ts",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        samples_df = store_and_read_related_rows(
            self._evidence, batch_df, batch_id, ["cluster_id", "step_ts"]
        )
        matched_df = materialize(
            _match_installs_to_subscriptions(samples_df)
            .groupBy(*self._installs.keys)
            .agg(F.min("ts").alias("earliest"), F.max("ts").alias("latest"))
        )
        existing_df = filter_by_batch_keys(
            self._installs.read(), matched_df, ["cluster_id"]
        )
        first_ts = F.min(F.least("earliest", "first_ts"))
        last_ts = F.max(F.greatest("latest", "last_ts"))
        is_unchanged = first_ts.eqNullSafe(F.min("first_ts")) & last_ts.eqNullSafe(
            F.max("last_ts")
        )
        changes_df = (
            matched_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*self._installs.keys)
            .agg(
                first_ts.alias("first_ts"),
                last_ts.alias("last_ts"),
                is_unchanged.alias("unchanged"),
            )
            .filter(~F.col("unchanged"))
        )
        write_batch_idempotently(self._installs, changes_df, batch_id)

    def result(self) -> DataFrame:
        return self._installs.read()


def _latest_states(df: DataFrame) -> DataFrame:
    precedence = F.array_position(F.lit(STATES), F.col("state")) - 1
    max_sort_key = F.max(F.unix_micros("last_ts") * len(STATES) + precedence)
    return df.groupBy("cluster_id", "name").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.lit(STATES)[F.pmod(max_sort_key, F.lit(len(STATES))).cast("int")].alias(
            "state"
        ),
    )


def _match_installs_to_subscriptions(samples_df: DataFrame) -> DataFrame:
    join_keys = ["cluster_id", "hour_end"]
    ts = F.col("ts")
    hourly_df = samples_df.withColumn("hour_end", hour_end("step_ts")).repartition(
        *join_keys
    )
    intervals_df = (
        hourly_df.filter(F.col("name").isNull())
        .groupBy(*join_keys, "email_domain", period_end("ts", STEP))
        .agg(
            F.min("ts").alias("since"),
            shift_timestamp(F.max("ts"), STEP).alias("until"),
        )
        .groupBy(*join_keys, "email_domain")
        .agg(F.collect_list(F.struct("since", "until")).alias("intervals"))
    )
    return (
        hourly_df.filter(F.col("name").isNotNull())
        .drop("email_domain")
        .join(intervals_df, join_keys)
        .filter(
            F.exists(
                "intervals",
                lambda interval: (ts >= interval["since"]) & (ts < interval["until"]),
            )
        )
        .select("cluster_id", "name", "email_domain", "ts")
    )
