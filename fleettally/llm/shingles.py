"""Word shingles for each document, ordered by ascending corpus-wide frequency.

Counting shingles row by row would shuffle many times the corpus size. Instead, documents are
hash-partitioned into chunks of a few megabytes. Each chunk sends its packed distinct shingles to
the buckets that own them and receives one byte per shingle: its *level*, the log2 of its count. A
frequent shingle is therefore shuffled once per chunk, no matter how many documents contain it.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettally.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_start_mask,
    sorted_distinct,
    split_words,
    unpack_binary,
)
from fleettally.llm.frames import document_key

CHUNK_BYTES = 4 << 20

# A token packs a shingle's level into the bits above its hash, so tokens sort from rare to common.
_HASH_BITS = 58
_MAX_LEVEL = 31
_ROW_BYTES = 64
_ORDERED_SETS_SCHEMA = (
    "doc_id bigint, doc struct<id bigint, text_hash bigint>, size bigint, "
    "signature binary, tokens binary, prefix array<bigint>"
)


def build_ordered_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build each row's ordered shingle set for a prefix-filtered similarity join.

    The output has ``doc_id``, the document key ``doc`` and the set ``size``. ``tokens`` packs the
    shingles shared with other rows as sorted longs. ``prefix`` lists the shared shingles among the
    row's rarest; any two similar sets have a prefix token in common. Rows with the same
    ``signature`` differ only in shingles unique to each row and are similar to each other. The
    signature is null if the prefix is empty, in which case the row has no matches.
    """
    total_bytes = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
    ).first()[0]
    n_chunks = max(1, math.ceil((total_bytes or 0) / chunk_bytes))
    chunks = (
        docs.select(
            docs["doc_id"].cast("long"), document_key(docs).alias("doc"), "text"
        )
        .withColumn("chunk", F.pmod(F.xxhash64("doc"), F.lit(n_chunks)))
        .repartition(_choose_num_partitions(docs, n_chunks), "chunk")
        .groupBy("chunk")
    )
    levels = (
        chunks.applyInArrow(
            lambda chunk: _build_level_requests(chunk, shingle_size, n_chunks),
            "chunk bigint, bucket bigint, keys binary, counts binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            _build_level_responses, "chunk bigint, bucket bigint, levels binary"
        )
    )
    return chunks.cogroup(levels.groupBy("chunk")).applyInArrow(
        lambda chunk, responses: _order_chunk(
            chunk, responses, shingle_size, threshold
        ),
        _ORDERED_SETS_SCHEMA,
    )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A non-empty text with fewer than ``shingle_size`` words yields a single shingle.
    """
    offsets, codes, vocabulary = split_words(texts)
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that a short text's shingle doesn't run into the next text.
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        hashes ^= hashes >> 29
        hashes += padded[shift : shift + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes >> (64 - _HASH_BITS)).view(np.int64)
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    return [
        sorted_distinct(hashes[start : start + n]) for start, n in zip(starts, counts)
    ]


def _choose_num_partitions(docs: DataFrame, n_chunks: int) -> int:
    """Choose a partition count that gives each task only a few chunks, to avoid sort spills."""
    return max(
        math.ceil(n_chunks / 4), docs.sparkSession.sparkContext.defaultParallelism
    )


def _build_level_requests(
    chunk: pa.Table, shingle_size: int, n_buckets: int
) -> pa.Table:
    """Return the chunk's distinct shingles and their counts, packed into one row per bucket.

    Within a bucket, shingles are keyed by 32 bits of their hash. A collision inflates the counts of
    both shingles, which may change the ordering but never the join result.
    """
    shingles = np.sort(
        np.concatenate(
            compute_shingle_sets(chunk["text"].combine_chunks(), shingle_size)
        )
    )
    run_starts = np.flatnonzero(run_start_mask(shingles))
    counts = np.diff(run_starts, append=len(shingles)).clip(max=255).astype(np.uint8)
    distinct = shingles[run_starts]
    bucket_ids = distinct // ((1 << _HASH_BITS) // n_buckets + 1)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(bucket_starts, len(distinct))
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(bucket_starts)),
            "bucket": bucket_ids[bucket_starts],
            "keys": pack_binary(distinct.astype(np.uint32), offsets),
            "counts": pack_binary(counts, offsets),
        }
    )


def _build_level_responses(requests: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(requests["keys"], np.uint32)
    key_ranks = _dense_ranks(keys)
    totals = np.bincount(
        key_ranks, weights=unpack_binary(requests["counts"], np.uint8)[0]
    )
    levels = np.log2(totals).clip(max=_MAX_LEVEL).astype(np.uint8)
    routing_keys = requests.select(["chunk", "bucket"])
    return routing_keys.append_column("levels", pack_binary(levels[key_ranks], offsets))


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(run_start_mask(values[order])) - 1
    return ranks


def _order_chunk(
    chunk: pa.Table, responses: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    sets = compute_shingle_sets(chunk["text"].combine_chunks(), shingle_size)
    shingles = np.concatenate(sets)
    offsets = lengths_to_offsets([len(members) for members in sets])
    levels = unpack_binary(responses.sort_by("bucket")["levels"], np.uint8)[0][
        _dense_ranks(shingles)
    ]
    tokens = levels.astype(np.int64) << _HASH_BITS | shingles
    shared_counts = np.diff(lengths_to_offsets(levels > 0)[offsets]).tolist()

    signatures, packed_tokens, prefixes = [], [], []
    for (start, end), n_shared in zip(pairwise(offsets.tolist()), shared_counts):
        size = end - start
        prefix_length = n_shared - math.ceil(threshold * size) + 1
        if not size or prefix_length < 1:
            signatures.append(None)
            packed_tokens.append(None)
            prefixes.append(tokens[:0])
            continue
        sorted_tokens = np.sort(tokens[start:end])
        shared_tokens = sorted_tokens[size - n_shared :]
        signature_tokens = (
            shared_tokens
            if n_shared >= threshold * (2 * size - n_shared)
            else sorted_tokens
        )
        signatures.append(xxhash.xxh3_128_digest(signature_tokens, seed=size))
        packed_tokens.append(shared_tokens.tobytes())
        prefixes.append(shared_tokens[:prefix_length])
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "doc": chunk["doc"].cast(
                pa.struct({"id": pa.int64(), "text_hash": pa.int64()})
            ),
            "size": np.diff(offsets),
            "signature": pa.array(signatures, pa.binary()),
            "tokens": pa.array(packed_tokens, pa.binary()),
            "prefix": to_list_array(
                np.concatenate(prefixes), lengths_to_offsets([len(p) for p in prefixes])
            ),
        }
    )
