"""Builders for test input rows. All clusters, domains and packages are fictional."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleettally.operators.readings import to_readings
from fleettally.telemetry import (
    CPU_USAGE,
    INSTALL_ABNORMAL,
    INSTALL_SUCCEEDED,
    SUBSCRIPTION,
)

# Test timestamps are naive datetimes in UTC. This one is the end of a reporting week.
END = datetime(2024, 1, 31)
REPORT_DATE = "01312024"

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SCHEMAS = {
    "metric_samples": pa.schema(
        {
            "metric": pa.string(),
            "labels": pa.map_(pa.string(), pa.string()),
            "ts": _UTC_TIMESTAMP,
            "value": pa.float64(),
            "sender_id": pa.int64(),
            "received_at": _UTC_TIMESTAMP,
        }
    ),
    "query_responses": pa.schema(
        {
            "response_id": pa.int64(),
            "shard_id": pa.int64(),
            "report_end": _UTC_TIMESTAMP,
            "hour_back": pa.int32(),
            "measure": pa.string(),
            "query_kind": pa.string(),
            "attempt": pa.int32(),
            "saved_at": _UTC_TIMESTAMP,
            "error_text": pa.string(),
            "body": pa.string(),
        }
    ),
    "point_lookups": pa.schema(
        {
            "lookup_id": pa.int64(),
            "cluster_id": pa.string(),
            "metric": pa.string(),
            "eval_ts": _UTC_TIMESTAMP,
        }
    ),
    "history_files": pa.schema(
        {"file_id": pa.int64(), "file_path": pa.string(), "csv_text": pa.string()}
    ),
    "report_history": pa.schema(
        {
            "line_no": pa.int64(),
            "report_date": pa.string(),
            "total_customers": pa.string(),
            "legacy_clusters": pa.string(),
        }
    ),
    "report_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "date_arg": pa.string(),
            "save_arg": pa.string(),
            "requested_at": _UTC_TIMESTAMP,
        }
    ),
}


def ago(**duration) -> datetime:
    """Return ``END`` minus the given duration."""
    return END - timedelta(**duration)


def aware(time: datetime) -> datetime:
    """Convert a naive test timestamp to the timezone-aware datetime the library expects."""
    return time.replace(tzinfo=UTC)


def sample(
    metric, cluster, ts=END, value=1.0, delay=timedelta(0), sender=1, **labels
) -> tuple:
    """Build a ``metric_samples`` row."""
    return metric, [("_id", cluster), *labels.items()], ts, value, sender, ts + delay


def cpu(cluster, ts, value, **kwargs) -> tuple:
    """Build a CPU usage sample, in cores."""
    return sample(CPU_USAGE, cluster, ts, value, **kwargs)


def subscription_sample(cluster, domain, ts=END, **kwargs) -> tuple:
    """Build a sample that maps a cluster to a customer."""
    return sample(SUBSCRIPTION, cluster, ts, email_domain=domain, **kwargs)


def install_sample(cluster, name, ts=END, value=1.0, **kwargs) -> tuple:
    """Build a sample that reports whether a package name is installed."""
    return sample(INSTALL_SUCCEEDED, cluster, ts, value, name=name, **kwargs)


def abnormal_sample(cluster, name, ts=END, reason="Replaced", **kwargs) -> tuple:
    """Build a sample that marks a package name as retired or reports a fault."""
    return sample(INSTALL_ABNORMAL, cluster, ts, name=name, reason=reason, **kwargs)


def response_row(
    response_id, measure, body, kind="range", attempt=1, shard=1, hour=0, end=END
) -> tuple:
    """Build a ``query_responses`` row."""
    return response_id, shard, end, hour, measure, kind, attempt, end, None, body


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from rows, using the named input table's schema."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Build a DataFrame from rows, using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def readings(spark: SparkSession, samples) -> DataFrame:
    """Build a readings DataFrame from sample rows."""
    return to_readings(make_df(spark, "metric_samples", samples))


def make_csv_files_df(spark: SparkSession, *csv_texts) -> DataFrame:
    """Build a ``history_files`` DataFrame from CSV contents, with file IDs starting at 1."""
    files = [
        (file_id, f"{file_id}.csv", text) for file_id, text in enumerate(csv_texts, 1)
    ]
    return make_df(spark, "history_files", files)


def write_tables(folder: Path, **tables) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
