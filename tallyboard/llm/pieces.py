"""SentencePiece encoding, using a batched Viterbi search, and decoding.

Texts are split into *words* wherever no piece spans two adjacent characters, and each distinct word in a batch is
encoded once. The lattice search is vectorised across words of equal length.

For a unigram model, the best path has the highest total score. A BPE model's scores only define merge priority, so
one piece may follow another only if BPE would not merge across their boundary. Exactly one path satisfies this at
every boundary, and it is the BPE encoding (Berglund and van der Merwe, 2023).
"""

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tallyboard.llm.batches import (
    column,
    counts_to_offsets,
    value_sizes,
    with_batch_computed_columns,
)
from tallyboard.llm.piece_model import (
    HASH_FACTOR,
    SLOT_BITS,
    MergeHistory,
    PieceModel,
    pair_keys,
    parse_piece_model,
    hash_to_slots,
)
from tallyboard.sources import files

_CHARS_PER_BATCH = 1 << 16
# When words are so long that fewer than this many fit in a batch, a plain loop is faster than vectorised steps.
_FEWEST_TOGETHER = 8


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a SentencePiece ``.model`` file. Executors do not need access to the file."""
    return parse_piece_model(files.read_bytes(files.qualify_path(spark, path)))


class _BpeBoundaryCache:
    """Checks whether BPE preserves the boundary between two pieces, caching recent results in a fixed-size table."""

    def __init__(self, merges: MergeHistory):
        self.merges = merges
        self.remembered = np.full(2**SLOT_BITS, 2**64 - 1, np.uint64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, one = pair_keys(left, right), np.uint64(1)
        entries = self.remembered[hash_to_slots(keys)]
        misses = np.flatnonzero(entries >> one != keys)
        if len(misses):
            entries[misses] = keys[misses] << one | self._replay(
                left[misses], right[misses]
            )
            self.remembered[hash_to_slots(keys[misses])] = entries[misses]
        return (entries & one).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return True where no merge crosses their boundary.

        Merges follow BPE order: highest score first, with ties going to the leftmost.
        """
        merges, is_boundary, pair_idx = (
            self.merges,
            np.ones(len(left), bool),
            np.arange(len(left)),
        )
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pair_idx):
            boundary_keys = pair_keys(
                merges.last[left, left_step], merges.first[right, right_step]
            )
            merge_idx = np.searchsorted(merges.pairs, boundary_keys)
            cross_score = np.where(
                merges.pairs[merge_idx] == boundary_keys,
                merges.pair_scores[merge_idx],
                -np.inf,
            )
            left_score = merges.score[left, left_step]
            right_score = merges.score[right, right_step]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_boundary[pair_idx[merges_across]] = False
            left_step, right_step = left_step + (
                left_score >= right_score
            ), right_step + (left_score < right_score)
            active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            pair_idx, left, right, left_step, right_step = (
                a[active] for a in (pair_idx, left, right, left_step, right_step)
            )
        return is_boundary


def _lookup_pieces(
    model: PieceModel, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the substring hashes found in the vocabulary, and their piece ids."""
    candidates = np.flatnonzero(model.key_slots[hash_to_slots(hashes)])
    key_idx = np.searchsorted(model.keys[:-1], hashes[candidates])
    found = model.keys[key_idx] == hashes[candidates]
    return candidates[found], model.key_ids[key_idx[found]]


def _viterbi(
    model: PieceModel, boundary_cache: _BpeBoundaryCache | None, characters: np.ndarray
) -> np.ndarray:
    """Segment equal-length words, one per column. Return the id of the piece ending at each character, or -1."""
    length, num_words = characters.shape
    word_idx = np.arange(num_words)
    hashes = np.ones((length, num_words), np.uint64)
    best_scores = np.zeros((length + 1, num_words))
    last_piece = np.full((length + 1, num_words), model.unknown_id, np.int32)
    backpointer = np.zeros((length + 1, num_words), np.int32)
    for end in range(1, length + 1):
        min_start = max(0, end - model.longest)
        substring_hashes = hashes[min_start:end]
        substring_hashes *= np.uint64(HASH_FACTOR)
        substring_hashes += characters[end - 1]

        arcs, ids = _lookup_pieces(model, substring_hashes.ravel())
        pieces = np.full(substring_hashes.shape, -1, np.int32)
        pieces[-1] = model.unknown_id
        if boundary_cache:
            ids = np.where(
                boundary_cache.stay_apart(last_piece[min_start:end].ravel()[arcs], ids),
                ids,
                -1,
            )
        pieces.ravel()[arcs] = ids

        path_scores = np.where(
            pieces >= 0, best_scores[min_start:end] + model.scores[pieces], -np.inf
        )
        best_arc = path_scores.argmax(axis=0)
        best_scores[end], last_piece[end], backpointer[end] = (
            path_scores[best_arc, word_idx],
            pieces[best_arc, word_idx],
            min_start + best_arc,
        )

    path = np.full((length, num_words), -1, np.int32)
    ends = np.full(num_words, length)
    while len(word_idx):
        path[ends - 1, word_idx] = last_piece[ends, word_idx]
        ends = backpointer[ends, word_idx]
        word_idx = word_idx[ends > 0]
        ends = ends[ends > 0]
    return path


def _viterbi_single_word(
    model: PieceModel, boundary_cache: _BpeBoundaryCache | None, characters: np.ndarray
) -> np.ndarray:
    """Segment one very long word, such as a megabyte of a repeated letter.

    Equivalent to ``_viterbi``, but looks up all substrings first and then traverses the lattice in a plain loop.
    """
    length = len(characters)
    lattice = np.full((length, model.longest), -1, np.int32)
    hashes = np.ones(length + 1, np.uint64)
    lattice[:, -1] = model.unknown_id
    for size in range(1, min(length, model.longest) + 1):
        hashes = hashes[:-1] * np.uint64(HASH_FACTOR) + characters[size - 1 :]
        starts, ids = _lookup_pieces(model, hashes)
        lattice[starts + size - 1, -size] = ids

    @lru_cache(2**18)
    def is_valid_boundary(left: int, right: int) -> bool:
        return boundary_cache.stay_apart(np.array([left]), np.array([right]))[0]

    best_scores = array("d", [0])
    last_piece = array("i", [model.unknown_id])
    backpointer = array("i", [0])
    for end, pieces in enumerate(lattice, start=1):
        arcs = [
            (start, piece)
            for start, piece in enumerate(pieces.tolist(), end - model.longest)
            if piece >= 0
        ]
        if boundary_cache:
            start, piece = next(
                arc for arc in arcs if is_valid_boundary(last_piece[arc[0]], arc[1])
            )
        else:
            start, piece = max(
                arcs, key=lambda arc: best_scores[arc[0]] + model.scores[arc[1]]
            )
        best_scores.append(best_scores[start] + model.scores[piece])
        last_piece.append(piece)
        backpointer.append(start)

    path, end = np.full(length, -1, np.int32), length
    while end:
        path[end - 1], end = last_piece[end], backpointer[end]
    return path


def _encode_words(model: PieceModel, words: pa.LargeBinaryArray) -> pa.LargeListArray:
    """Encode UTF-32 words as lists of piece ids."""
    lengths = value_sizes(words) // 4
    offsets = counts_to_offsets(lengths)
    characters = np.frombuffer(words.buffers()[2] or b"", np.uint32, offsets[-1])
    boundary_cache = _BpeBoundaryCache(model.merges) if model.merges else None
    piece_ending_at = np.empty(len(characters), np.int32)
    for length in np.unique(lengths).tolist():
        starts = offsets[:-1][lengths == length]
        batch_size = max(1, _CHARS_PER_BATCH // length)
        for batch_start in range(0, len(starts), batch_size):
            positions = (
                starts[batch_start : batch_start + batch_size]
                + np.arange(length)[:, None]
            )
            if batch_size >= _FEWEST_TOGETHER:
                piece_ending_at[positions] = _viterbi(
                    model, boundary_cache, characters[positions]
                )
            else:
                piece_ending_at[positions.T] = [
                    _viterbi_single_word(model, boundary_cache, word)
                    for word in characters[positions.T]
                ]

    counts = (piece_ending_at >= 0).astype(np.int8)
    is_unknown = piece_ending_at == model.unknown_id
    if model.byte_ids is not None:
        counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], characters[is_unknown], side="right"
        )
    ids = np.repeat(piece_ending_at, counts)
    if model.byte_ids is not None:
        fallback_bytes = characters[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == model.unknown_id] = model.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
    return pa.LargeListArray.from_arrays(counts_to_offsets(counts)[offsets], ids)


def _split_words(
    model: PieceModel, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Normalise and split texts. Return the dictionary-encoded UTF-32 words and each text's offset into them."""
    normalize = SentencePieceProcessor(model_proto=model.content).normalize
    normalised = [
        normalize(text.decode(errors="replace")) if text else ""
        for text in texts.to_pylist()
    ]
    text_offsets = counts_to_offsets(np.array([len(text) for text in normalised]))
    characters = np.frombuffer("".join(normalised).encode("utf-32-le"), np.uint32)
    is_boundary = np.ones(len(characters) + 1, bool)
    for start in range(0, len(characters), _CHARS_PER_BATCH):
        chunk = characters[start : start + _CHARS_PER_BATCH + 1]
        is_boundary[start + 1 : start + len(chunk)] = ~model.joint_slots[
            hash_to_slots(pair_keys(chunk[:-1], chunk[1:]))
        ]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(4 * word_offsets), pa.py_buffer(characters)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def encode_batch(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode texts, given as UTF-8 bytes, as lists of piece ids."""
    words, first_word_idx = _split_words(model, texts)
    encoded = _encode_words(model, words.dictionary).take(words.indices)
    ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()[first_word_idx]
    if model.byte_ids is None:
        # Collapse consecutive unknown characters within a text into one unknown piece.
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != model.unknown_id) | (ids[:-1] != model.unknown_id)
        keep_mask[offsets] = True
        ids = ids[keep_mask[:-1]]
        offsets = counts_to_offsets(keep_mask)[offsets]
    return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())


def decode_batch(model: PieceModel, encoded: pa.ListArray) -> list[str | None]:
    """Decode lists of piece ids into texts."""
    ids = encoded.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    offsets = counts_to_offsets(value_sizes(encoded))
    text_bytes = pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, model.surfaces.take(ids), mask=encoded.is_null()
        ),
        b"",
    )
    prefix = b" " if model.dummy_prefix else b""
    return [
        None if raw is None else raw.removeprefix(prefix).decode(errors="replace")
        for raw in text_bytes.to_pylist()
    ]


def encode_texts(
    docs: DataFrame, model: PieceModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the SentencePiece ids of the whole text, without start and end tokens.

    A null text produces null and an empty text an empty list. Out-of-vocabulary characters fall back to byte pieces,
    or to the unknown id if the model has none. Rows are encoded independently, so duplicates are preserved and empty
    input produces empty output. An existing ``token_ids`` column is replaced, and all other columns are kept.
    """
    texts = column(text_column).cast("binary")
    return with_batch_computed_columns(
        docs, texts, lambda batch: [encode_batch(model, batch)], "token_ids array<int>"
    )


def decode_ids(
    df: DataFrame, model: PieceModel, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode the ids into a ``decoded`` text column, replacing any existing column of that name.

    The result is the original text after the model's normalisation, with ``▁`` treated as a space. A null list
    produces null. Control ids are skipped, null and out-of-range ids become ``⁇``, and invalid UTF-8 bytes
    become U+FFFD.
    """
    return with_batch_computed_columns(
        df,
        column(ids_column),
        lambda batch: [decode_batch(model, batch)],
        "decoded string",
    )
