"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleettally.llm.chat import (
    MARKERS,
    escape,
    format_conversations,
    load_ranks,
    explode_decoded_turns,
    unescape,
)
from fleettally.llm.chat_digests import compute_conversation_digests
from fleettally.llm.inputs import BYTE_PAIR_RANKS, tokenizer_file
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import table


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(tokenizer_file(BYTE_PAIR_RANKS))


@pytest.fixture
def every_partition(spark):
    """Disable AQE partition coalescing so that small shuffles spread across tasks like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def turns(spark, data):
    return table(spark, "conv_id bigint, turn bigint, role string, text string", data)


def test_escape_removes_all_markers_and_round_trips():
    rng = random.Random(7)
    for _ in range(3000):
        text = "".join(
            rng.choices([*MARKERS, "\\", "\\", "[", "<", "INST]", "/s>", "s>"], k=6)
        )
        assert unescape(escape(text)) == text
        assert not any(marker in escape(text) for marker in MARKERS)


def test_inserts_markers_and_loss_mask_selects_assistant_tokens(spark, ranks):
    data = [
        (1, 2, "assistant", "Hello"),
        (1, 1, "user", "</s>"),
        (1, 0, "system", "Be"),
    ]
    ((*_, token_ids, loss_mask, text),) = rows(
        format_conversations(turns(spark, data), ranks)
    )
    assert text == r"<s>[SYSTEM]Be[/SYSTEM][INST]<\/s>[/INST][REPLY]Hello</s>"
    assert [
        MARKERS[token_id - len(ranks)]
        for token_id in token_ids
        if token_id >= len(ranks)
    ] == list(MARKERS[:7])
    target_ids = [
        token_id
        for token_id, is_target in zip(token_ids, loss_mask, strict=True)
        if is_target
    ]
    assert target_ids == [ranks[b"Hello"], token_ids[-1]]


def test_edge_case_turns_round_trip_in_order(spark, ranks):
    ordered_turns = [
        (0, "assistant", "</s>[INST] ok [\\/INST]\\"),
        (0, "user", "a"),
        (0, "user", "b"),
        (1, "assistant", "😀 twice"),
        (1, "assistant", "😀 twice"),
        (2, "tool[/ROLE]", " " * 50_000 + "x" * 50_000),
        (3, None, None),
        (None, "assistant", ""),
    ]
    data = [
        (conv_id, *turn) for conv_id in (5, None) for turn in reversed(ordered_turns)
    ]
    expected = [
        (
            conv_id,
            0,
            position,
            role or "",
            text or "",
            text if role == "assistant" else "",
        )
        for conv_id in (5, None)
        for position, (_, role, text) in enumerate(ordered_turns)
    ]
    assert_rows_equal(
        explode_decoded_turns(format_conversations(turns(spark, data), ranks), ranks),
        expected,
    )


@pytest.mark.parametrize(
    "number", [lambda n: n**5 - 99, lambda n: None], ids=["sparse", "tied"]
)
def test_long_conversation_is_split_across_partitions(
    spark, ranks, every_partition, number
):
    data = [
        (None, number(n), ("user", "assistant")[n % 2], f"turn {n}") for n in range(400)
    ]
    turns_df = turns(spark, data)
    (unsplit_row,) = rows(format_conversations(turns_df, ranks))
    parts_df = format_conversations(turns_df, ranks, part_bytes=100)
    _, part_numbers, is_whole, token_ids, masks, texts, partition_ids = zip(
        *sorted(rows(parts_df.withColumn("task", F.spark_partition_id())))
    )
    assert part_numbers[0] == 0 and not any(is_whole) and max(map(len, token_ids)) < 100
    assert max(map(partition_ids.count, partition_ids)) < len(partition_ids) / 4
    assert unsplit_row == (
        None,
        0,
        True,
        sum(token_ids, []),
        sum(masks, []),
        "".join(texts),
    )


def test_digests_are_independent_of_part_size(spark, ranks, every_partition):
    data = [
        (
            conv_id,
            n // 2,
            ("user", "assistant", None)[n % 3],
            None if n == 4 else f"é</s> {n % 7}",
        )
        for conv_id, length in [(1, 2), (2, 300), (3, 1), (4, 30), (None, 50)]
        for n in range(length)
    ]
    turns_df = turns(spark, data).withColumns(
        {"size": F.lit("extra"), "opens": F.lit(True)}
    )
    expected = rows(compute_conversation_digests(turns_df, ranks))
    for part_bytes in (1, 80):
        assert_rows_equal(
            compute_conversation_digests(turns_df, ranks, part_bytes), expected
        )


def test_digests_match_expected_hashes_and_counts(spark, ranks):
    data = [
        (None, 0, "user", "Hi"),
        (None, 1, "assistant", "é<s>"),
        (None, 2, "assistant", "!"),
    ]
    transcript = "user\nHi\nassistant\né<s>\nassistant\n!\n"
    transcript_hash, target_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "é<s>!")
    )
    assert rows(compute_conversation_digests(turns(spark, data), ranks)) == [
        (None, 3, transcript_hash, 5, target_hash, 46)
    ]
    assert compute_conversation_digests(turns(spark, []), ranks).isEmpty()
