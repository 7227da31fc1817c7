"""Exact top-k inner-product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards. Each task multiplies one block by
one shard and keeps the top hits per query; these partial results are then merged by tree
aggregation. Neither side is broadcast, and tile size is independent of table size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fleettally.llm.batches import to_list_array, lengths_to_offsets
from fleettally.session import materialize

_STRIP_CELLS = 1 << 20
_MAX_LONG = 2**63 - 1


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = 2048,
    shard_rows: int = 8192,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs must have ``vec_id`` and an ``embedding`` array. Ties are broken by the smaller
    ``vec_id``. If both inputs hold integers, scores are exact longs that saturate instead of
    overflowing; otherwise they are doubles. Shorter vectors are treated as zero-padded. Rows with
    a null id, a null vector or a null or non-finite component are dropped. Duplicate ids are
    resolved by keeping the lexicographically smallest vector. The result is empty if either input
    is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    dtypes = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    sql_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in dtypes)
        else "double"
    )
    queries, num_blocks = _bucket_vectors(queries, sql_type, "block", block_rows)
    candidates, num_shards = _bucket_vectors(candidates, sql_type, "shard", shard_rows)

    top_hits = (
        queries.withColumn("shard", _explode_bucket_ids(num_shards))
        .groupBy("block", "shard")
        .cogroup(
            candidates.withColumn("block", _explode_bucket_ids(num_blocks)).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k, skip_own_id),
            f"query_id bigint, shard bigint, hits array<struct<cost {sql_type}, vec_id bigint>>",
        )
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / fan_in)
        top_hits = top_hits.groupBy(
            "query_id", (F.col("shard") % num_shards).alias("shard")
        ).agg(_take_top_hits(F.flatten(F.collect_list("hits")), k).alias("hits"))
    ranked = F.posexplode(_take_top_hits(F.col("hits"), k)).alias("place", "hit")
    return top_hits.select("query_id", ranked).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (0 - F.col("hit.cost")).alias("score"),
    )


def is_finite(vector: Column) -> Column:
    """Return whether every component of a vector is non-null and finite."""
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def _bucket_vectors(
    vectors: DataFrame, sql_type: str, bucket_col: str, bucket_size: int
) -> tuple[DataFrame, int]:
    """Deduplicate valid vectors and hash them by id into buckets of about ``bucket_size`` rows.

    Return the bucketed vectors and the number of buckets.
    """
    valid_df = materialize(
        vectors.filter(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.col("embedding").cast(f"array<{sql_type}>")).alias("embedding"))
    )
    num_buckets = max(1, math.ceil(valid_df.count() / bucket_size))
    return (
        valid_df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
        ),
        num_buckets,
    )


def _take_top_hits(hits: Column, k: int) -> Column:
    return F.slice(F.sort_array(hits), 1, k)


def _explode_bucket_ids(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top hits in the shard.

    ``cost`` is the negated score, so an ascending sort puts the best hit first.
    """
    if not len(block) or not len(shard):
        return pa.table({})
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    left, right = _to_matrix(block), _to_matrix(shard)
    dim = min(left.shape[1], right.shape[1])
    num_hits = min(k + skip_own_id, len(candidate_ids))
    strip_rows = max(1, _STRIP_CELLS // len(candidate_ids))
    hits = []
    for start in range(0, len(left), strip_rows):
        scores = _inner_products(left[start : start + strip_rows, :dim], right[:, :dim])
        rows, columns = _top_k_indices(scores, num_hits)
        if skip_own_id:
            not_self = candidate_ids[columns] != query_ids[start + rows]
            rows, columns = rows[not_self], columns[not_self]
        strip_hits = pa.StructArray.from_arrays(
            [0 - scores[rows, columns], candidate_ids[columns]], ["cost", "vec_id"]
        )
        hits.append(
            to_list_array(
                strip_hits, lengths_to_offsets(np.bincount(rows, minlength=len(scores)))
            )
        )
    return pa.table(
        {"query_id": query_ids, "shard": block["shard"], "hits": pa.concat_arrays(hits)}
    )


def _to_matrix(vectors: pa.Table) -> np.ndarray:
    embeddings = vectors["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products. Integers use BLAS if every sum is exact as a double."""
    if left.dtype.kind == "f":
        return np.nan_to_num(left @ right.T, copy=False)
    left_float = left.astype(float)
    right_float = right.astype(float)
    upper_bound = np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(
        initial=0
    )
    if upper_bound < 2**53:
        return (left_float @ right_float.T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, -_MAX_LONG, _MAX_LONG).astype(np.int64)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` highest scores, without a full sort.

    Ties are broken by the lower column index.
    """
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > threshold
    tied = scores == threshold
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
