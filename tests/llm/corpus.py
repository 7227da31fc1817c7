"""Test data and DataFrame builders for the corpus tests."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic subword pieces and their log-probabilities.
TOY_VOCAB = {
    "▁": -2.1,
    "a": -2.3,
    "b": -2.9,
    "é": -4.3,
    "▁a": -3.1,
    "▁ab": -4.7,
    "ab": -3.7,
    "ba": -4.1,
    "aa": -4.33,
    "aba": -5.9,
    "bé": -6.1,
    "▁▁": -3.95,
}

# Column names the operators use internally. Every test table includes them to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "rank",
    "score",
    "count",
    "size",
    "tokens",
    "runs",
    "lines",
    "host",
)


def table(spark, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows`` and append the ``CONFLICTING_COLUMN_NAMES`` columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark, rows: Sequence[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, "doc_id bigint, text string", rows)


def enumerate_segmentations(text: str) -> Iterator[list[str]]:
    """Yield every segmentation of ``text`` into ``TOY_VOCAB`` pieces."""
    if not text:
        yield []
    for piece in TOY_VOCAB:
        if text.startswith(piece):
            yield from (
                [piece, *rest] for rest in enumerate_segmentations(text[len(piece) :])
            )
