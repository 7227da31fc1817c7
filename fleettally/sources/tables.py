"""Input table definitions and their schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleettally.session import configure_shuffle_partitions, limit_split_size

# Input splits per shuffle partition, and the approximate ratio of shuffle size to file size.
_SPLITS_PER_PARTITION = 2
_SHUFFLE_GROWTH_FACTOR = 4


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


class InputTable(NamedTuple):
    """An input table, defined by its name in the data directory and its required schema.

    For highly compressed tables, ``split_bytes`` caps the bytes read per task. Each shuffle
    partition then holds only a few splits' worth of rows, regardless of table size.
    """

    name: str
    schema: str
    split_bytes: int | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns."""
        return StructType.fromDDL(self.schema).names

    def path(self, data_dir: str) -> str:
        """Return this table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the declared columns of the Parquet data at ``path``."""
        source_df = self.check(spark.read.parquet(path))
        if self.split_bytes:
            limit_split_size(spark, self.split_bytes)
            configure_shuffle_partitions(
                spark,
                math.ceil(source_df.rdd.getNumPartitions() / _SPLITS_PER_PARTITION),
                self.split_bytes * _SPLITS_PER_PARTITION * _SHUFFLE_GROWTH_FACTOR,
            )
        return spark.read.schema(self.schema).parquet(path)

    def check(self, df: DataFrame) -> DataFrame:
        """Validate the schema and return ``df``. Spark would read a missing column as null."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'missing')}, "
            f"expected {field.dataType.simpleString()}"
            for field in StructType.fromDDL(self.schema)
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")
        return df


METRIC_SAMPLES = InputTable(
    "metric_samples",
    "metric string, labels map<string,string>, ts timestamp, value double, "
    "sender_id bigint, received_at timestamp",
    # A sample takes about 8 bytes on disk but about 400 bytes in memory during a sort.
    split_bytes=4 << 20,
)
QUERY_RESPONSES = InputTable(
    "query_responses",
    "response_id bigint, shard_id bigint, report_end timestamp, hour_back int, measure string, "
    "query_kind string, attempt int, saved_at timestamp, error_text string, body string",
)
POINT_LOOKUPS = InputTable(
    "point_lookups",
    "lookup_id bigint, cluster_id string, metric string, eval_ts timestamp",
)
HISTORY_FILES = InputTable(
    "history_files", "file_id bigint, file_path string, csv_text string"
)
REPORT_REQUESTS = InputTable(
    "report_requests",
    "request_id bigint, date_arg string, save_arg string, requested_at timestamp",
)
REPORT_HISTORY = InputTable("report_history", "line_no bigint, report_date string")


def load_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fleet's report history. Its metric columns vary, so all columns are read."""
    return REPORT_HISTORY.check(spark.read.parquet(REPORT_HISTORY.path(data_dir)))
