"""Streaming Parquet file sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from fleettally.session import limit_split_size, new_work_dir
from fleettally.sources.tables import InputTable

# Cap the file size so that each batch has enough files to read in parallel.
_MAX_ROWS_PER_FILE = 125_000


def read_file_stream(
    spark: SparkSession,
    table: InputTable,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive in the directory ``path``, using the table's declared schema."""
    if table.split_bytes:
        limit_split_size(spark, table.split_bytes)
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def replay_table(
    spark: SparkSession, table: InputTable, path: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table in about ``batches`` micro-batches, to backfill a job from an archive.

    A file cannot be split across batches. A table with enough files is streamed in place;
    otherwise its rows are first copied, unchanged, into smaller files in the shared work directory.
    """
    df = table.read(spark, path)
    if len(df.inputFiles()) < batches:
        path = new_work_dir(spark, f"{table.name}-replay")
        rows_per_file = min(math.ceil(df.count() / batches), _MAX_ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(table.schema).parquet(path)
    return read_file_stream(
        spark, table, path, math.ceil(len(df.inputFiles()) / batches)
    )
