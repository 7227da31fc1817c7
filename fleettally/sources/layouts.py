"""Partitioning helpers that bound write task size and keep untrusted values out of paths."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER_PARTITION = "other"

# Write tasks sort their rows. The maximum fits in task memory; the minimum avoids small files.
_MAX_ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 50_000


def repartition_for_write(
    packed_df: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Range-partition ``packed_df`` by ``keys``, sized for the ``num_rows`` rows it explodes to.

    By default, Spark would size the tasks by the packed input rather than the exploded output.
    """
    cores = packed_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
        min(cores, num_rows // _MIN_ROWS_PER_TASK),
        1,
    )
    return packed_df.repartitionByRange(num_tasks, *keys)


def encode_partition_column(
    df: DataFrame, column: str, known_values: Collection[str]
) -> DataFrame:
    """Make ``column`` safe to partition by, moving unknown values to ``other_<column>``."""
    value = F.col(column)
    is_known = F.col(column).isin(*known_values)
    return df.withColumns(
        {
            column: F.when(is_known, value).otherwise(OTHER_PARTITION),
            f"{OTHER_PARTITION}_{column}": F.when(~is_known, value),
        }
    )


def decode_partition_column(df: DataFrame, column: str) -> DataFrame:
    """Reverse ``encode_partition_column``, using a union to preserve partition pruning."""
    overflow_col = f"{OTHER_PARTITION}_{column}"
    is_other = F.col(column) == OTHER_PARTITION
    other_df = df.filter(is_other).withColumn(column, F.col(overflow_col))
    return df.filter(~is_other).union(other_df).drop(overflow_col)
