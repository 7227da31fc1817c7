"""SentencePiece vocabulary loading and segmentation lattice construction."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from fleettally.llm.batches import unpack_binary

_WORD_START = "▁"
_MAX_CHAR_BYTES = 4
# Zipf-Mandelbrot offset, which keeps the top ranks from dominating the probability mass.
_RANK_OFFSET = 10


class Vocabulary(NamedTuple):
    """The byte string and natural log-probability of each piece, indexed by piece id.

    ``trie`` has one level per byte position. Each level holds its node keys, computed as
    ``256 * parent + byte``, and the id of the piece ending at each node, or -1 if there is none.
    """

    spellings: pa.BinaryArray
    log_probs: np.ndarray
    byte_ids: np.ndarray
    end_id: int
    trie: list[tuple[pa.Array, np.ndarray]]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece model, which must have byte fallback and no multi-word pieces.

    Unigram scores are already log-probabilities and are used directly. BPE scores only rank the
    pieces, so probabilities are derived from the ranks using Zipf's law. Byte pieces and the EOS
    token have no score in either model type and are assigned the score of the rarest piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    ids = range(model.get_piece_size())
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    if not all(model.is_byte(byte_ids.tolist())) or model.eos_id() < 0:
        raise ValueError(f"{path} needs byte fallback and an end mark")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_pieces = {
        piece_id: model.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    }
    if any(b" " in piece.lstrip(b" ") for piece in normal_pieces.values()):
        raise ValueError(f"{path} has pieces that span several words")

    scores = np.array(model.get_score(list(normal_pieces)))
    log_probs = np.full(len(ids), -np.inf)
    is_unigram = _is_unigram(model)
    if not is_unigram:
        ranks = np.searchsorted(np.sort(-scores), -scores)
        scores = -np.log(ranks + _RANK_OFFSET)
    log_probs[list(normal_pieces)] = scores
    log_probs[[*byte_ids, model.eos_id()]] = scores.min()
    if not is_unigram:
        log_probs -= np.logaddexp.reduce(log_probs)

    pieces = normal_pieces | {
        piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids.tolist())
    }
    piece_bytes = pa.array([pieces.get(piece_id, b"") for piece_id in ids], pa.binary())
    return Vocabulary(
        piece_bytes, log_probs, byte_ids, model.eos_id(), _build_trie(normal_pieces)
    )


class Lattice:
    """Segmentation lattice of all piece matches in a concatenated batch of non-empty words.

    Positions are byte offsets. ``edges[length - 1, end]`` is the id of the piece of that length
    ending at ``end``, or -1. Characters with no piece of their own use byte fallback. ``cuts`` are
    the positions that no piece spans; the *units* between them are segmented independently.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, self.word_offsets = unpack_binary(words, np.uint8)
        word_ends = np.repeat(self.word_offsets[1:], np.diff(self.word_offsets))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        max_ends, edge_rows = starts + 1, []
        for length, (keys, piece_ids) in enumerate(vocabulary.trie, 1):
            lookup_keys = pa.array(nodes * 256 + data[starts + length - 1])
            nodes = pc.index_in(lookup_keys, keys).fill_null(-1).to_numpy()
            matched = np.flatnonzero(nodes >= 0)
            starts, nodes = starts[matched], nodes[matched]
            edge_rows.append(np.full(len(data) + 1, -1, np.int32))
            edge_rows[-1][starts + length] = piece_ids[nodes]
            piece_starts = starts[piece_ids[nodes] >= 0]
            max_ends[piece_starts] = piece_starts + length
            active = np.flatnonzero(starts + length < word_ends[starts])
            starts, nodes = starts[active], nodes[active]
            if not len(starts) and length >= _MAX_CHAR_BYTES:
                break
        self.edges = np.array(edge_rows)

        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        widths = np.diff(char_starts, append=len(data))
        unknown = np.flatnonzero(
            np.repeat(self.edges[widths - 1, char_starts + widths] < 0, widths)
        )
        self.edges[0, unknown + 1] = vocabulary.byte_ids[data[unknown]]
        ends = np.arange(1, len(data) + 1)
        self.cuts = np.append(0, ends[np.maximum.accumulate(max_ends) == ends])

    def sweep(
        self, weights: np.ndarray, forward: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run a vectorized forward pass over all units, one byte per step.

        Yields the current positions and the path score via each incoming edge, by piece length.
        The caller must reduce these scores and store the result in ``forward`` before advancing.
        """
        weights = np.append(weights, -np.inf)
        positions = self.cuts[:-1]
        unit_ends = self.cuts[1:]
        depth = 0
        lengths = np.arange(1, len(self.edges) + 1)[:, None]
        while len(positions):
            positions, depth = positions + 1, depth + 1
            path_scores = forward[positions - lengths[:depth]]
            path_scores[depth - 1 :] = 0
            path_scores += weights[self.edges[:depth].take(positions, axis=1)]
            yield positions, path_scores
            active = positions < unit_ends
            positions = positions[active]
            unit_ends = unit_ends[active]


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by its N-best support, as the library doesn't expose the type."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _build_trie(pieces: dict[int, bytes]) -> list[tuple[pa.Array, np.ndarray]]:
    ids = {piece: piece_id for piece_id, piece in pieces.items()}
    levels, parents = [], {b"": 0}
    for length in range(1, max(_MAX_CHAR_BYTES, *map(len, ids)) + 1):
        prefixes = sorted({piece[:length] for piece in ids if len(piece) >= length})
        keys = pa.array(
            [parents[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes], pa.int32()
        )
        levels.append(
            (keys, np.array([ids.get(prefix, -1) for prefix in prefixes], np.int32))
        )
        parents = {prefix: node for node, prefix in enumerate(prefixes)}
    return levels
