"""Shared tokenizer vocabulary fixtures for the corpus tests."""

import struct

import pytest

from fleettally.llm.inputs import PIECE_MODEL, tokenizer_file
from fleettally.llm.pieces import load_vocabulary
from tests.llm.corpus import TOY_VOCAB

_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
# Serialized protobuf fields for a unigram model with byte fallback that preserves all whitespace.
_MODEL_SETTINGS = b"\x12\x05\x18\x01\x98\x02\x01" + b"\x1a\x02\x20\x00"


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="session")
def toy_model(tmp_path_factory) -> str:
    """Path to a SentencePiece-compatible unigram model file built from ``TOY_VOCAB``."""
    entries = [("<unk>", 0, _UNKNOWN), ("<s>", 0, _CONTROL), ("</s>", 0, _CONTROL)]
    entries += [(f"<0x{byte:02X}>", 0, _BYTE) for byte in range(256)]
    entries += [(piece, score, _NORMAL) for piece, score in TOY_VOCAB.items()]
    content = b""
    for piece, score, piece_type in entries:
        encoded = piece.encode()
        entry = struct.pack(
            f"<BB{len(encoded)}sBfBB",
            0x0A,
            len(encoded),
            encoded,
            0x15,
            score,
            0x18,
            piece_type,
        )
        content += bytes([0x0A, len(entry)]) + entry
    path = tmp_path_factory.mktemp("pieces") / "toy.model"
    path.write_bytes(content + _MODEL_SETTINGS)
    return str(path)
