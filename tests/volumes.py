"""Test helpers for generating synthetic fleet samples and measuring shuffle size."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleettally.telemetry import GAUGES, INSTALL_SUCCEEDED, SUBSCRIPTION

PACKAGES = ("etcd.v1", "mesh.v2", "logs.v3")
SERIES = [
    (SUBSCRIPTION, ""),
    *[(INSTALL_SUCCEEDED, name) for name in ("packageserver", *PACKAGES)],
    *[(gauge.metric, "") for gauge in GAUGES.values()],
]
CLUSTERS, STEPS = 100, 48
SAMPLE_COUNT = CLUSTERS * STEPS * len(SERIES)


def fleet(spark: SparkSession) -> DataFrame:
    """Generate one sample per ``SERIES`` entry, cluster and time step, ordered by step."""
    series_structs = ", ".join(
        f"struct('{metric}' AS metric, '{name}' AS name)" for metric, name in SERIES
    )
    uploads = spark.range(0, CLUSTERS * STEPS, numPartitions=2).selectExpr(
        f"id % {CLUSTERS} AS sender_id",
        f"timestamp_seconds(1706572801 + id div {CLUSTERS} * 300 + pmod(hash(id), 200)) AS ts",
        f"inline(array({series_structs}))",
    )
    return uploads.selectExpr(
        "metric",
        "map('_id', md5(string(sender_id)), 'name', name, 'email_domain', 'a.example', "
        "'instance', md5(concat(sender_id, metric, name))) AS labels",
        "ts",
        "2D AS value",
        "sender_id",
        "ts AS received_at",
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total size in bytes of its shuffle files (local mode only)."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for local_dir in disk_block_manager.localDirsString():
            for path in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size
        return file_sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )
