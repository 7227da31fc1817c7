"""Helpers for document keys and for materializing DataFrames so they survive executor loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.session import new_work_dir

# Broadcasting this many document keys takes about 50 MB.
MAX_BROADCAST_DOCUMENTS = 500_000

_MAX_DOC_ID = 2**63 - 1


def document_key(docs: DataFrame) -> Column:
    """Return a non-null key that sorts documents by ``doc_id``, with null ids last.

    Rows with the same id but different ``text`` get different keys; duplicate rows share a key.
    """
    return F.struct(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(_MAX_DOC_ID)).alias("id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    Unlike a checkpoint, the result is compact, has size statistics and supports column pruning.
    """
    path = new_work_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialized table of fixed-width keys and add a broadcast hint if it is small."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_DOCUMENTS else keys


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` to the document keys in the ``doc`` column of ``keys``.

    Small key sets are broadcast to avoid shuffling the text; larger ones use a shuffle join.
    """
    keys = materialize_to_storage(keys.select("doc").distinct())
    return docs.join(broadcast_if_small(keys), document_key(docs) == keys["doc"], how)
