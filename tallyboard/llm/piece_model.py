"""Parse a SentencePiece model file into the lookup arrays used for encoding and decoding."""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyboard.schemas import InputError

HASH_FACTOR = 0x9E3779B97F4A7C15
SLOT_BITS = 20

# Constants from the SentencePiece protobuf schema: field numbers of the model, piece, trainer spec and normaliser
# spec messages, followed by the piece type and model type enum values.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND, _SPACE_AS_SUFFIX = 3, 24
_DUMMY_PREFIX = 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


def hash_to_slots(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys to slot indices in a table of ``2**SLOT_BITS`` entries."""
    return (keys * np.uint64(HASH_FACTOR) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of code points or piece ids into one 64-bit key."""
    return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)


class MergeHistory(NamedTuple):
    """BPE merge history, indexed by piece and step: the current first and last symbols, and the next merge's score."""

    first: np.ndarray
    last: np.ndarray
    score: np.ndarray
    pairs: (
        np.ndarray
    )  # sorted keys of all piece pairs that concatenate to another piece, plus a max-value sentinel
    pair_scores: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary. Its size depends only on the model file, so it can be serialised with every task."""

    content: bytes
    keys: np.ndarray  # sorted hashes of the pieces available for segmentation
    key_ids: np.ndarray  # piece id for each key
    key_slots: (
        np.ndarray
    )  # occupied hash slots, a prefilter that skips the binary search for most non-piece substrings
    joint_slots: (
        np.ndarray
    )  # hash slots of the character pairs that are adjacent in some piece
    longest: int
    scores: np.ndarray
    merges: MergeHistory | None
    unknown_id: int
    byte_ids: np.ndarray | None
    surfaces: pa.Array  # decoded bytes for each id
    dummy_prefix: bool


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]


def _piece_hash(piece: str) -> int:
    value = 1
    for character in piece:
        value = (value * HASH_FACTOR + ord(character)) % 2**64
    return value


def _build_occupancy_table(keys: np.ndarray) -> np.ndarray:
    table = np.zeros(2**SLOT_BITS, bool)
    table[hash_to_slots(keys)] = True
    return table


def _replay_merges(
    vocab: dict[str, int], scores: list[float], unknown_id: int
) -> tuple[dict[str, int], MergeHistory]:
    """Run BPE on each piece's text and return the reachable pieces and the merge history."""
    shape = len(scores), max(map(len, vocab))
    piece_scores = {piece: scores[piece_id] for piece, piece_id in vocab.items()}
    splits = ((piece[:i], piece[i:]) for piece in vocab for i in range(1, len(piece)))
    merge_rules = [
        (vocab[a] << 32 | vocab[b], piece_scores[a + b])
        for a, b in splits
        if a in vocab and b in vocab
    ]
    pairs, pair_scores = zip(*sorted(merge_rules), (2**64 - 1, -math.inf), strict=True)
    history = MergeHistory(
        first=np.full(shape, unknown_id, np.int32),
        last=np.full(shape, unknown_id, np.int32),
        score=np.full(shape, -np.inf, np.float32),
        pairs=np.array(pairs, np.uint64),
        pair_scores=np.array(pair_scores, np.float32),
    )
    reachable = {}
    for piece, piece_id in vocab.items():
        symbols = list(piece)
        for step in range(len(piece)):
            history.first[piece_id, step] = vocab.get(symbols[0], unknown_id)
            history.last[piece_id, step] = vocab.get(symbols[-1], unknown_id)
            merge_scores = [
                piece_scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(merge_scores, default=-math.inf)) == -math.inf:
                break
            history.score[piece_id, step], best_idx = best_score, merge_scores.index(
                best_score
            )
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        if len(symbols) == 1:
            reachable[piece] = piece_id
    return reachable, history


def _surface_form(piece: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(piece[3:5])
    return {_UNKNOWN: " ⁇ ", _CONTROL: ""}.get(kind, piece.replace("▁", " ")).encode()


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse the bytes of a ``.model`` file. Word models, character models and user-defined symbols are rejected."""
    fields = list(_iter_protobuf_fields(content))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    pieces = [entry[_TEXT].decode() for entry in entries]
    kinds = [entry.get(_KIND, _NORMAL) for entry in entries]
    scores = [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
    model_kind = trainer.get(_MODEL_KIND, _UNIGRAM)
    if model_kind not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
        raise InputError(
            "only unigram and BPE models that put the space before a word are supported"
        )
    if not {_NORMAL, _UNKNOWN} <= set(kinds) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
        raise InputError(
            "the model needs an unknown piece, and must have no user-defined or unused ones"
        )

    unknown_id, merges = kinds.index(_UNKNOWN), None
    vocab = {
        piece: piece_id
        for piece_id, piece in enumerate(pieces)
        if kinds[piece_id] == _NORMAL
    }
    if model_kind == _BPE:
        vocab, merges = _replay_merges(vocab, scores, unknown_id)
    # SentencePiece scores an unknown character 10 below its lowest-scoring piece.
    scores[unknown_id] = min(scores) - 10
    keys = np.array([_piece_hash(piece) for piece in vocab], np.uint64)
    sort_order = np.argsort(keys)
    char_bigrams = np.array(
        [
            (ord(a), ord(b))
            for a, b in {pair for piece in vocab for pair in pairwise(piece)}
        ],
        np.uint32,
    )
    return PieceModel(
        content=content,
        keys=keys[sort_order],
        key_ids=np.array(list(vocab.values()), np.int32)[sort_order],
        key_slots=_build_occupancy_table(keys),
        joint_slots=_build_occupancy_table(pair_keys(*char_bigrams.reshape(-1, 2).T)),
        longest=max(map(len, vocab)),
        scores=np.array(scores),
        merges=merges,
        unknown_id=unknown_id,
        byte_ids=(
            np.array([pieces.index(f"<0x{byte:02X}>") for byte in range(256)])
            if _BYTE in kinds
            else None
        ),
        surfaces=pa.array(map(_surface_form, pieces, kinds), pa.binary()),
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
    )
