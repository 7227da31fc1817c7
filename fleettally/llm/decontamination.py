"""Benchmark decontamination using approximate substring matching.

An item with a maximum edit distance of k is split into k + 1 segments. By the pigeonhole principle,
any match contains at least one segment unchanged. An Aho-Corasick automaton finds the segments of
all items in a single pass, and Myers' bit-parallel algorithm computes the edit distance around
each hit.

Texts are normalized before comparison: they are lowercased, and each run of characters other than
letters, marks and digits is replaced with a single space.
"""

import math
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettally.llm.batches import text_slices
from fleettally.llm.frames import document_key, filter_by_key, materialize_to_storage

ERROR_RATE = 0.1
MIN_ITEM_CHARS = 20
BLOCK_CHARS = 2_000_000

_MATCH_TYPE = pa.struct({"item_id": pa.int64(), "distance": pa.int32()})
_TEXT_SEPARATOR = "\0"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the distinct ``doc_id, item_id, distance`` of each benchmark item found in a document.

    ``items`` has the columns ``item_id`` and ``text``. An item matches if some substring is within
    ``error_rate`` times its length in edits, rounded down; ``distance`` is the minimum edit
    distance. To avoid false positives, an item shorter than ``min_item_chars`` must equal the
    entire normalized document. Null texts and texts without a letter or digit never match. Null
    ids are preserved.

    Items are processed in blocks of about ``block_chars`` characters, with one corpus scan each.
    """
    matches = _find_matches(docs, items, error_rate, min_item_chars, block_chars)
    return matches.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop rows whose text matches any benchmark item, as defined by ``find_contamination``."""
    matches = _find_matches(docs, items, error_rate, min_item_chars, block_chars)
    return filter_by_key(docs, matches, "left_anti")


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Implements Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic
    Programming" (1999). Each column of the distance matrix is encoded as two bit vectors: its
    positive and negative vertical deltas.
    """
    char_masks = defaultdict(int)
    for row, character in enumerate(pattern):
        char_masks[character] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for character in text:
        match_mask = char_masks.get(character, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance


class _TextNormalizer:
    """Normalizes text to lowercase, space-separated words, caching character lookups lazily."""

    def __init__(self):
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def __call__(self, text: str) -> str:
        code_points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
        normalized = self._folded.take(code_points)
        if not normalized.all():
            for code_point in set(code_points[normalized == 0].tolist()):
                is_word_char = unicodedata.category(chr(code_point))[0] in "LMN"
                self._folded[code_point] = code_point if is_word_char else ord(" ")
            normalized = self._folded.take(code_points)
        keep_mask = normalized != ord(" ")
        keep_mask[1:] |= keep_mask[:-1].copy()
        return normalized[keep_mask].tobytes().decode("utf-32-le").rstrip(" ")


class _ItemIndex:
    """Aho-Corasick index over the segments of one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int, str]], error_rate: float, min_item_chars: int
    ):
        self._fold = _TextNormalizer()
        self._items = []
        postings_by_segment = defaultdict(list)
        for item_id, text in items:
            pattern = self._fold(text)
            if not pattern:
                continue
            max_edits = int(len(pattern) * error_rate + 1e-9)
            if len(pattern) < min_item_chars:
                pattern, max_edits = _TEXT_SEPARATOR + pattern + _TEXT_SEPARATOR, 0
            for segment, end in _split_pattern(pattern, max_edits + 1):
                postings_by_segment[segment].append((len(self._items), end - 1))
            half_segments = [
                half for half, _ in _split_pattern(pattern, 2 * (max_edits + 1))
            ]
            self._items.append((item_id, pattern, max_edits, half_segments))
        self._automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            self._automaton.add_word(segment, postings)
        self._automaton.make_automaton()

    def search(self, text: str | None) -> Iterator[tuple[int, int]]:
        """Yield the item id and edit distance of each match in ``text``."""
        if not text or not self._items:
            return
        text = _TEXT_SEPARATOR + self._fold(text) + _TEXT_SEPARATOR
        starts_by_item = defaultdict(list)
        for position, postings in self._automaton.iter(text):
            for item_index, offset in postings:
                starts_by_item[item_index].append(position - offset)
        for item_index, starts in starts_by_item.items():
            item_id, pattern, max_edits, half_segments = self._items[item_index]
            for window in _iter_candidate_windows(
                text, sorted(starts), len(pattern), max_edits
            ):
                # Pigeonhole prefilter: a match can be missing at most one half segment per edit.
                if (
                    sum(map(window.__contains__, half_segments))
                    < len(half_segments) - max_edits
                ):
                    continue
                distance = substring_distance(pattern, window)
                if distance <= max_edits:
                    yield item_id, distance


def _split_pattern(pattern: str, num_segments: int) -> list[tuple[str, int]]:
    """Split the pattern into nearly equal segments and return each with its end offset."""
    offsets = [
        len(pattern) * index // num_segments for index in range(num_segments + 1)
    ]
    return [(pattern[start:end], end) for start, end in pairwise(offsets)]


def _iter_candidate_windows(
    text: str, starts: list[int], length: int, max_edits: int
) -> Iterator[str]:
    """Yield windows covering any match near the sorted ``starts``, merging overlapping windows."""
    first_start = last_start = starts[0]
    for start in (*starts, math.inf):
        if start - max_edits > last_start + length + max_edits:
            yield text[
                max(0, first_start - max_edits) : last_start + length + max_edits
            ]
            first_start = start
        last_start = start


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float,
    min_item_chars: int,
    block_chars: int,
) -> DataFrame:
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = items.select("item_id", "text").dropna(subset="text").distinct()
    num_blocks = max(
        1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    )
    keyed_docs = docs.select(
        docs["doc_id"].cast("long"), document_key(docs).alias("doc"), "text"
    )
    schema = (
        "doc_id bigint, doc struct<id bigint, text_hash bigint>, "
        "matches array<struct<item_id bigint, distance int>>"
    )
    match_dfs = []
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        build_index = partial(
            _ItemIndex,
            list(map(tuple, block_items.collect())),
            error_rate,
            min_item_chars,
        )
        results = keyed_docs.mapInArrow(
            partial(_search_batches, build_index=build_index), schema
        )
        match_dfs.append(
            materialize_to_storage(results.select("doc_id", "doc", F.inline("matches")))
        )
    return reduce(DataFrame.union, match_dfs)


def _search_batches(
    batches: Iterator[pa.RecordBatch], build_index
) -> Iterator[pa.RecordBatch]:
    index = build_index()
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            matches = [
                list(index.search(text))
                for text in batch["text"][row_slice].to_pylist()
            ]
            keys = batch[row_slice].select(["doc_id", "doc"])
            yield keys.append_column(
                "matches", pa.array(matches, pa.list_(_MATCH_TYPE))
            )
