"""Encode conversations as token ids with a loss mask, and decode them back into turns.

Each text is tokenized separately and the markers' reserved ids are inserted in between, so no token
spans a turn boundary and no content can produce a marker. The chat template is::

    <s>[SYSTEM]...[/SYSTEM][INST]...[/INST][REPLY]...</s>[ROLE]name[/ROLE]...[/TURN]

for system, user, assistant and any other role. A literal marker in the content is escaped with a
backslash after its first character, so the formatted text is unambiguous as well.

Turns are shuffled once, as text, which is smaller than the token ids. Range partitioning keeps a
typical conversation in one partition and spreads a long one over as many as its size requires.
"""

import base64
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettally.llm.batches import bounded_slices, lengths_to_offsets, text_slices
from fleettally.llm.frames import broadcast_if_small, materialize_to_storage

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
NAMED_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
# Special tokens. Their ids are assigned in this order, after the last vocabulary id.
MARKERS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *NAMED_ROLE_MARKERS,
)
LOSS_ROLE = "assistant"
PART_BYTES = 1 << 19

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MARKER_ESCAPE_PATTERN = re.compile(
    "|".join(rf"{re.escape(m[0])}\\*{re.escape(m[1:])}" for m in MARKERS)
)
# Encoding is quadratic in the length of an unbroken run, so chunk texts, preferably at word ends.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,4096}\Z|.{0,4095}\S(?=\s)|.{4096}", re.DOTALL)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "formatted": pa.string(),
    }
)
_TURNS_TYPE = pa.list_(
    pa.struct({"role": pa.string(), "text": pa.string(), "loss_text": pa.string()})
)
_BATCH_TOKENS = 1 << 19
_PARTS_PER_TASK = 1 << 40


def escape(text: str) -> str:
    """Escape markers with a backslash. Already escaped ones get another, so this is reversible."""
    return _MARKER_ESCAPE_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text
    )


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return _MARKER_ESCAPE_PATTERN.sub(lambda match: match[0].replace("\\", "", 1), text)


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level vocabulary file with a base64-encoded token and its rank on each line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def format_conversations(
    turns: DataFrame, ranks: dict[bytes, int], part_bytes: int = PART_BYTES
) -> DataFrame:
    """Encode each conversation as ``conv_id, part, is_whole, input_ids, loss_mask, formatted``.

    ``turns`` has ``conv_id, turn, role, text``. The loss mask covers each assistant text and its
    closing marker, so that a model learns to stop. A conversation of up to ``part_bytes`` yields one
    row with ``is_whole`` set. A longer one is split at turn boundaries, and the split points may
    differ between runs. To reassemble it, concatenate its rows in order of ``part``, which starts
    at 0 and has gaps.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
    kept. A null role or text is treated as empty, and rows with a null id form one conversation.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    return _range_partition_turns(turns, part_bytes).mapInArrow(
        partial(_encode_batches, ranks=ranks, part_bytes=part_bytes),
        "conv_id bigint, part bigint, is_whole boolean, input_ids array<int>, "
        "loss_mask array<boolean>, formatted string",
    )


def with_decoded_turns(sequences: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ``input_ids`` and ``loss_mask`` with the decoded ``turns``.

    Each turn has ``role``, ``text`` and ``loss_text``, the text covered by the loss mask. Markers
    are removed and the text is unescaped. An existing ``turns`` column is replaced.
    """
    sequences = sequences.drop("turns")
    null_turns = F.lit(None).cast(
        "array<struct<role string, text string, loss_text string>>"
    )
    schema = (
        sequences.drop("input_ids", "loss_mask").withColumn("turns", null_turns).schema
    )
    return sequences.mapInArrow(partial(_decode_batches, ranks=ranks), schema)


def explode_decoded_turns(sequences: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return one row per decoded turn: ``conv_id, part, place, role, text, loss_text``."""
    return (
        with_decoded_turns(
            sequences.select("conv_id", "part", "input_ids", "loss_mask"), ranks
        )
        .select("conv_id", "part", F.posexplode("turns").alias("place", "turn"))
        .select("conv_id", "part", "place", "turn.*")
    )


def _range_partition_turns(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Range-partition and sort turns. A sentinel ``opens`` row precedes each long conversation."""
    size = F.octet_length(F.concat_ws("", "role", "text")) + 1
    turns = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"
    ).withColumn("size", size)
    long_conversations = materialize_to_storage(
        turns.groupBy(F.col("conv_id").alias("long_id"))
        .agg((F.sum("size") > part_bytes).alias("is_long"))
        .filter("is_long")
    )
    sentinel_df = long_conversations.select(
        F.col("long_id").alias("conv_id"), "is_long", F.lit(True).alias("opens")
    )
    # Spark samples the keys to choose range boundaries, so use only a prefix of the text.
    turn_keys = (F.col("turn"), F.col("role"), F.substring("text", 1, 32))
    range_keys = [
        "conv_id",
        "opens",
        *(F.when(F.col("is_long"), key) for key in turn_keys),
    ]
    return (
        turns.join(
            broadcast_if_small(long_conversations),
            F.col("conv_id").eqNullSafe(F.col("long_id")),
            "left",
        )
        .drop("long_id")
        .unionByName(sentinel_df, allowMissingColumns=True)
        .repartitionByRange(*map(F.asc_nulls_last, range_keys))
        .sortWithinPartitions(
            *map(F.asc_nulls_last, ("conv_id", "opens", "turn", "role", "text"))
        )
        .select("conv_id", "is_long", "opens", "size", "role", "text")
    )


class _ChatTemplate:
    """A tokenizer that applies the chat template, with the markers as special tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self._first_marker = max(ranks.values()) + 1
        self._ids = {marker: self._first_marker + i for i, marker in enumerate(MARKERS)}
        self._closed_by = {
            self._ids[end_marker]: role
            for role, (_, end_marker) in ROLE_MARKERS.items()
        }
        self._tokenizer = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._ids,
        )

    def encode_turn(self, role: str, text: str) -> list[int]:
        """Tokenize each segment of a turn separately and wrap it in the role's markers."""
        start_marker, *end_markers = ROLE_MARKERS.get(role, NAMED_ROLE_MARKERS)
        ids = [self._ids[start_marker]]
        for segment, marker in zip(
            [text] if role in ROLE_MARKERS else [role, text], end_markers
        ):
            for chunk in _TEXT_CHUNK_PATTERN.findall(escape(segment)):
                ids += self._tokenizer.encode_ordinary(chunk)
            ids.append(self._ids[marker])
        return ids

    def assemble(
        self, turns: list[np.ndarray], begins: bool
    ) -> tuple[np.ndarray, np.ndarray, str]:
        """Concatenate encoded turns and return their token ids, loss mask and formatted text.

        Offsets are a prefix sum of the turn lengths; the mask is a prefix sum of boundary deltas.
        """
        ids = np.concatenate(
            [np.array([self._ids[BOS_TOKEN]] * begins, np.int32), *turns]
        )
        offsets = lengths_to_offsets([len(turn) for turn in turns]) + begins
        is_loss_turn = ids[offsets[:-1]] == self._ids[ROLE_MARKERS[LOSS_ROLE][0]]
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[offsets[:-1][is_loss_turn] + 1] = 1
        mask_deltas[offsets[1:][is_loss_turn]] = -1
        return (
            ids,
            np.cumsum(mask_deltas[:-1]) > 0,
            self._tokenizer.decode(ids.tolist()),
        )

    def parse(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> Iterator[tuple[str, str, str]]:
        """Yield each turn's role, its text, and the text covered by the loss mask."""
        _, role_end_id, turn_end_id = (
            self._ids[marker] for marker in NAMED_ROLE_MARKERS
        )
        role_name = ""
        for start, end in pairwise(np.flatnonzero(ids >= self._first_marker).tolist()):
            content_ids = ids[start + 1 : end]
            marker_id = int(ids[end])
            if marker_id == role_end_id:
                role_name = self._text(content_ids)
            elif marker_id == turn_end_id or marker_id in self._closed_by:
                loss_ids = content_ids[mask[start + 1 : end]]
                yield self._closed_by.get(marker_id, role_name), self._text(
                    content_ids
                ), self._text(loss_ids)

    def _text(self, ids: np.ndarray) -> str:
        return unescape(self._tokenizer.decode(ids.tolist()))


def _to_numpy_arrays(column: pa.ListArray) -> list[np.ndarray]:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.split(values, np.cumsum(column.value_lengths().to_numpy())[:-1])


def _encode_parts(
    turns: Iterable[tuple], template: _ChatTemplate, first_part: int, part_bytes: int
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Encode one conversation's turns in this partition and split them into numbered parts."""
    part = first_part
    encoded_turns = []
    buffered_bytes = 0
    for *_, is_sentinel, size, role, text in turns:
        if is_sentinel:
            part = 0
            continue
        if encoded_turns and buffered_bytes + size > part_bytes:
            yield part, encoded_turns
            part = part + 1
            encoded_turns = []
            buffered_bytes = 0
        encoded_turns.append(
            np.array(template.encode_turn(role or "", text or ""), np.int32)
        )
        buffered_bytes += size
    yield part, encoded_turns


def _encode_batches(
    batches: Iterator[pa.RecordBatch], ranks, part_bytes: int
) -> Iterator[pa.RecordBatch]:
    template = _ChatTemplate(ranks)
    part_offset = TaskContext.get().partitionId() * _PARTS_PER_TASK
    turns = (
        turn
        for batch in batches
        for row_slice in text_slices(batch["text"])
        for turn in zip(*batch[row_slice].to_pydict().values())
    )
    rows, token_count = [], 0
    for (conv_id, is_long), conv_turns in groupby(turns, itemgetter(0, 1)):
        for part, encoded_turns in _encode_parts(
            conv_turns, template, part_offset if is_long else 0, part_bytes
        ):
            ids, mask, text = template.assemble(encoded_turns, begins=part == 0)
            rows.append((conv_id, part, not is_long, ids, mask, text))
            token_count += len(ids)
            if token_count >= _BATCH_TOKENS:
                yield pa.record_batch(list(zip(*rows)), schema=_SEQUENCE_SCHEMA)
                rows, token_count = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_SEQUENCE_SCHEMA)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], ranks
) -> Iterator[pa.RecordBatch]:
    template = _ChatTemplate(ranks)
    for batch in batches:
        for row_slice in bounded_slices(
            batch["input_ids"].value_lengths(), _BATCH_TOKENS
        ):
            rows = batch[row_slice]
            parsed = map(
                template.parse,
                _to_numpy_arrays(rows["input_ids"]),
                _to_numpy_arrays(rows["loss_mask"]),
            )
            turns = pa.array([list(row_turns) for row_turns in parsed], _TURNS_TYPE)
            yield rows.drop_columns(["input_ids", "loss_mask"]).append_column(
                "turns", turns
            )
