"""Compute digests of formatted conversations to verify that formatting round-trips exactly."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.llm.batches import text_slices
from fleettally.llm.chat import PART_BYTES, format_conversations, with_decoded_turns

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def compute_conversation_digests(
    turns: DataFrame, ranks: dict[bytes, int], part_bytes: int = PART_BYTES
) -> DataFrame:
    """Format the conversations, then hash the text decoded from their token ids and loss masks.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256`` of every role and text, each
    followed by a newline; ``loss_chars`` and ``loss_sha256`` of the text covered by the loss mask;
    and ``formatted_chars``.

    A single-row conversation is hashed in the task that formatted it. SHA-256 can't be parallelized,
    so the parts of a longer one are streamed in order through one task, which uses little memory.
    """
    turn_texts = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    loss_text = F.array_join("turns.loss_text", "")
    sequences = format_conversations(turns, ranks, part_bytes)
    with_length_df = sequences.withColumn(
        "formatted_chars", F.length("formatted")
    ).drop("formatted")
    return (
        with_decoded_turns(with_length_df, ranks)
        .select(
            "conv_id",
            "part",
            "is_whole",
            F.size("turns").alias("n_turns"),
            F.length(loss_text).alias("loss_chars"),
            "formatted_chars",
            _digest_if_whole(F.array_join(turn_texts, "")).alias("spoken"),
            _digest_if_whole(loss_text).alias("learned"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            _digest_batches,
            "conv_id bigint, n_turns bigint, turns_sha256 string, "
            "loss_chars bigint, loss_sha256 string, formatted_chars bigint",
        )
    )


def _digest_if_whole(text: Column) -> Column:
    return F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for row_slice in text_slices(batch["spoken"])
        for part in batch[row_slice].to_pylist()
    )
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 10_000):
        yield pa.RecordBatch.from_pylist(list(rows), _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        for count_field in ("n_turns", "loss_chars", "formatted_chars"):
            row[count_field] += part[count_field]
        if part["is_whole"]:
            return row | {
                "turns_sha256": part["spoken"],
                "loss_sha256": part["learned"],
            }
        turns_hash.update(part["spoken"].encode())
        loss_hash.update(part["learned"].encode())
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
