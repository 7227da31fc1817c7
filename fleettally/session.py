"""Spark session configuration and temporary storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Samples compress to a few bytes each, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Likewise for shuffles: coalescing hourly rows into 1 MB partitions limits parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Above this many sketches per task, Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # A report has more stages than the default cache holds, and streams rerun them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # No job adds classes, so codegen can skip remote class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("fleettally")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()


def limit_split_size(spark: SparkSession, max_bytes: int) -> None:
    """Cap file scans at ``max_bytes`` per task, preserving any lower existing settings.

    Spark has no per-scan option for this, so the limit applies for the rest of the session.
    """
    # Lower the file open cost too, or every small file would get its own task.
    limits = {"maxPartitionBytes": max_bytes, "openCostInBytes": max_bytes // 16}
    for name, limit in limits.items():
        _cap_size_config(spark, f"spark.sql.files.{name}", limit)


def configure_shuffle_partitions(
    spark: SparkSession, min_partitions: int, max_bytes: int
) -> None:
    """Start shuffles with at least ``min_partitions`` and coalesce only up to ``max_bytes``.

    AQE coalesces an aggregation's small partitions but never splits large ones, so with a fixed
    partition count, task size grows with the input. Applies for the rest of the session.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current = spark.conf.get(key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if int(current) < min_partitions:
        spark.conf.set(key, min_partitions)
    _cap_size_config(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", max_bytes
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that would be
    private to one machine, so there the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        is_local = sc.master.partition("[")[0] == "local"
        if not configured_dir and not is_local:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fleettally-"))
    return configured_dir or sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for jobs given no output directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).limit(0)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to avoid recomputation and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _cap_size_config(spark: SparkSession, key: str, max_bytes: int) -> None:
    size, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    if int(size) * 1024 ** "bkmgtp".index(unit or "b") > max_bytes:
        spark.conf.set(key, max_bytes)
