"""Lossless SentencePiece encoding and decoding, with the N best segmentations of each text.

A forward Viterbi pass computes the best prefix score at every lattice position. These scores are an
exact heuristic for a backward A* search, which therefore yields paths in score order and never
expands a dead end.

The ids are the model's own and are compatible with its decoder. For a BPE model they are the most
probable pieces, which may differ from those its merge rules would produce.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.llm.batches import (
    TokenizedTexts,
    bounded_slices,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from fleettally.llm.pieces import Lattice, Vocabulary

ENCODING_SCHEMA = (
    "ids array<int>, score double, round_trip boolean, alternatives "
    "array<struct<score double, edits array<struct<start int, end int, ids array<int>>>>>"
)
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
# Scores are quantized to this step so that sums are exact and ties don't depend on the batch.
_SCORE_RESOLUTION = 2.0**-20


def encode(text: Column, vocabulary: Vocabulary, n_best: int = 4) -> Column:
    """Encode text as a struct of the best ``ids``, ``score``, ``round_trip`` and ``alternatives``.

    Scores are natural log-probabilities. ``round_trip`` is true if the ids decode to the original
    text. ``alternatives`` holds up to ``n_best - 1`` next-best segmentations of the whole text, best
    first. Each differs from the best in only a few places, so it is stored as ``edits`` that
    ``apply_edits`` expands. Ties are broken in favor of the shorter last piece.

    The text is not normalized, but a space is prepended, as the model expects. Empty text yields no
    ids, and null text yields null.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    return map_texts(
        partial(_encode, vocabulary=vocabulary, n_best=n_best), ENCODING_SCHEMA, text
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the ``encode`` fields, treating null text as empty."""
    text = F.coalesce("text", F.lit(""))
    encoded = docs.select("doc_id", encode(text, vocabulary, n_best).alias("encoding"))
    return encoded.select(
        "doc_id", F.size("encoding.ids").alias("n_tokens"), "encoding.*"
    )


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative by replacing ``ids[start:end]`` with each edit's ids."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["end"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(edits), ids, apply_edit)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text, returning null for null input.

    Control, unknown and null ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in batches:
            for rows in bounded_slices(sequences.value_lengths()):
                yield _decode(sequences[rows], vocabulary)

    return decoded(ids)


class _NBestSearch:
    """Finds the Viterbi path through a lattice and the next-best paths by A* search."""

    def __init__(self, lattice: Lattice, log_probs: np.ndarray):
        self._lattice = lattice
        self._weights = np.round(log_probs / _SCORE_RESOLUTION) * _SCORE_RESOLUTION
        self._forward = np.zeros(lattice.edges.shape[1])
        self._known_arcs: dict[int, list] = {}
        lengths = np.zeros(len(self._forward), int)
        second_best = np.zeros(len(self._forward))
        for positions, path_scores in lattice.sweep(self._weights, self._forward):
            best_idx = path_scores.argmax(axis=0), np.arange(len(positions))
            lengths[positions], self._forward[positions] = (
                best_idx[0] + 1,
                path_scores[best_idx],
            )
            path_scores[best_idx] = -np.inf
            second_best[positions] = path_scores.max(axis=0)

        on_path = np.zeros(len(lengths), bool)
        on_path[0] = True
        positions = lattice.cuts[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - lengths[positions]
            positions = positions[~on_path[positions]]
        ends = np.flatnonzero(on_path)[1:]
        token_offsets = np.cumsum(on_path) - 1

        # Per best-path token: its id, score and slack (margin over the second-best incoming edge).
        self.ids = lattice.edges[lengths[ends] - 1, ends]
        self.scores = self._weights[self.ids]
        self._slack = self._forward[ends] - second_best[ends]
        self.word_tokens = token_offsets[lattice.word_offsets]
        self._unit_tokens = token_offsets[lattice.cuts]

    def alternatives(self, tokens: np.ndarray, score: float, count: int) -> list[tuple]:
        """Return the ``count`` next-best paths as ``(score, edits)``, given best path ``tokens``.

        Any deviation from the best path costs at least some token's slack, so only the units
        containing the ``count`` lowest-slack tokens need to be searched.
        """
        slack, spans = self._slack[tokens], set()
        for _ in range(min(count, len(tokens))):
            index = int(slack.argmin())
            slack[index] = np.inf
            token = int(tokens[index])
            unit = self._unit_tokens.searchsorted(token, "right") - 1
            start_token, end_token = self._unit_tokens[unit : unit + 2].tolist()
            bounds = tuple(self._lattice.cuts[unit : unit + 2].tolist())
            spans.add((index + start_token - token, index + end_token - token, bounds))
        if not spans:
            return []
        spans = sorted(spans)
        (_, best), *next_best = self._a_star(
            [bounds for *_, bounds in spans], score, count + 1
        )
        return [
            (
                total,
                [
                    (*span[:2], new)
                    for span, old, new in zip(spans, best, path)
                    if new != old
                ],
            )
            for total, path in next_best
        ]

    def _a_star(
        self, units: list[tuple[int, int]], score: float, count: int
    ) -> Iterator[tuple]:
        """Yield the ``count`` best paths through a sequence of units as ``(score, ids per unit)``.

        Each hypothesis is a path suffix, prioritized by its score plus the best prefix score. Every
        priority is attainable, so the queue can be truncated to the number of paths still needed.
        """
        queue = [(score, len(units) - 1, units[-1][1], None)]
        while queue and count:
            priority, unit, position, suffix = queue.pop(0)
            if position == units[unit][0]:
                if not unit:
                    yield priority, _reconstruct_path(suffix, len(units))
                    count -= 1
                    continue
                unit, position = unit - 1, units[unit - 1][1]
            successors = [
                (priority + delta, unit, start, (unit, piece_id, suffix))
                for delta, start, piece_id in self._arcs(position, units[unit][0])
            ]
            queue = sorted(successors + queue, key=itemgetter(0), reverse=True)[:count]

    def _arcs(self, end: int, unit_start: int) -> list[tuple[float, int, int]]:
        """Return ``(priority delta, start, piece id)`` for each piece ending at ``end``."""
        if end not in self._known_arcs:
            forward, arcs = self._forward.item, []
            for length, piece_id in enumerate(self._lattice.edges[:, end].tolist(), 1):
                if piece_id >= 0:
                    prefix_score = (
                        forward(end - length) if end - length > unit_start else 0.0
                    )
                    delta = prefix_score + self._weights.item(piece_id) - forward(end)
                    arcs.append((delta, end - length, piece_id))
            self._known_arcs[end] = arcs
        return self._known_arcs[end]


def _reconstruct_path(suffix: tuple | None, n_units: int) -> list[list[int]]:
    path = [[] for _ in range(n_units)]
    while suffix:
        unit, piece_id, suffix = suffix
        path[unit].append(piece_id)
    return path


def _pretokenize(texts: pa.Array) -> TokenizedTexts:
    """Prepend a space to each text and split it into words that keep their leading spaces."""
    texts = texts.cast(pa.string()).fill_null("")
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )
    data, offsets = unpack_binary(prefixed, np.uint8)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pack_binary(data, boundaries).dictionary_encode()
    return TokenizedTexts(
        np.searchsorted(boundaries, offsets), words.indices.to_numpy(), words.dictionary
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> pa.StructArray:
    words = _pretokenize(texts)
    search = _NBestSearch(Lattice(words.vocabulary, vocabulary), vocabulary.log_probs)
    lengths = np.diff(search.word_tokens)[words.codes]
    tokens = concat_ranges(search.word_tokens[words.codes], lengths)
    offsets = lengths_to_offsets(lengths)[words.offsets]
    scores, alternatives = [], []
    for start, end in pairwise(offsets.tolist()):
        scores.append(float(search.scores[tokens[start:end]].sum()))
        alternatives.append(
            search.alternatives(tokens[start:end], scores[-1], n_best - 1)
        )
    ids = to_list_array(search.ids[tokens], offsets)
    fields = {
        "ids": ids,
        "score": pa.array(scores, pa.float64()),
        "round_trip": pc.equal(_decode(ids, vocabulary), texts),
        "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
    }
    return pa.StructArray.from_arrays(
        fields.values(), list(fields), mask=texts.is_null()
    )


def _decode(sequences: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = sequences.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    data, offsets = unpack_binary(
        vocabulary.spellings.take(valid_ids).fill_null(b""), np.uint8
    )
    raw_texts = pack_binary(
        data,
        offsets[lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())],
    )
    texts = [
        text.removeprefix(b" ").decode(errors="replace")
        for text in raw_texts.to_pylist()
    ]
    return pa.array(
        texts, pa.string(), mask=sequences.is_null().to_numpy(zero_copy_only=False)
    )
