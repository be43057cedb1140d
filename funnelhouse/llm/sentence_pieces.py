"""SentencePiece encoding by suffix-array matching, and decoding.

A batch is cut into words wherever no piece can span the cut. The distinct words that a worker has
not met before are concatenated and indexed. Binary searches give each piece's occurrences, which
are sorted by position and relaxed as lattice edges.
The ``sentencepiece`` library only parses the model and applies its normalisation rules.

Unigram and BPE models are supported, with or without byte fallback and user-defined pieces.
Nothing is shuffled, and each row is encoded by itself whatever its id.
"""

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from funnelhouse.llm.arrays import Ragged, WordCache, run_start_mask
from funnelhouse.llm.piece_lattice import NO_PIECE, Edges, MergeLattice, UnigramLattice
from funnelhouse.llm.suffix_array import SEPARATOR, SuffixArray, encode_symbols
from funnelhouse.llm.tasks import annotate, get_or_build_cached, named, slice_by_size
from funnelhouse.session import distribute_package

SPACE_MARKER = "▁"
LATTICES = {TrainerSpec.UNIGRAM: UnigramLattice, TrainerSpec.BPE: MergeLattice}
MAX_INDEXED_CHARACTERS = 2**17
DECODE_BATCH_IDS = 2**20

_Piece = ModelProto.SentencePiece
_MATCHED_TYPES = (_Piece.NORMAL, _Piece.USER_DEFINED)
_INNER_SPACE_MARKER_PATTERN = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}")
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class SentencePieceModel:
    """A serialized SentencePiece model, ready to encode and decode arrays inside a task."""

    def __init__(self, serialized: bytes):
        model = _parse_and_validate_model(serialized)
        self._normalizer = SentencePieceProcessor(model_proto=serialized)
        self._unknown_id = self._normalizer.unk_id()
        pieces = list(model.pieces)

        self._ids = [
            index for index, piece in enumerate(pieces) if piece.type in _MATCHED_TYPES
        ]
        surfaces = [pieces[index].piece for index in self._ids]
        scores = [pieces[index].score for index in self._ids]
        user_defined = np.array(
            [pieces[index].type == _Piece.USER_DEFINED for index in self._ids]
        )
        self._patterns = encode_symbols(surfaces)
        self._lengths = self._patterns.sizes.tolist()
        self._lattice = LATTICES[model.trainer_spec.model_type](
            surfaces, scores, user_defined
        )
        self._keeps_words_apart = not any(
            map(_INNER_SPACE_MARKER_PATTERN.search, surfaces)
        )
        self._adjacent = _build_byte_adjacency(surfaces)
        self._words = WordCache(self._segment_all)

        spellings = [_piece_to_bytes(piece, model) for piece in pieces]
        self._byte_ids = {
            spellings[index][0]: index
            for index, piece in enumerate(pieces)
            if piece.type == _Piece.BYTE
        }
        # The second half of the table spells each piece as it reads at the start of a text.
        spec = model.normalizer_spec
        strips = spec.add_dummy_prefix or spec.remove_extra_whitespaces
        leading = [
            (
                spelling[1:]
                if strips and piece.piece.startswith(SPACE_MARKER)
                else spelling
            )
            for piece, spelling in zip(pieces, spellings)
        ]
        self._size = len(pieces)
        self._spellings = Ragged.of_bytes(pa.array(spellings + leading, pa.binary()))

    def encode(self, texts: pa.Array) -> Ragged:
        normalised = pa.array(
            map(self._normalizer.normalize, texts.to_pylist()), pa.large_string()
        )
        content, text_starts = Ragged.of_bytes(normalised)
        cuts = np.zeros(len(content) + 1, bool)
        cuts[1:-1] = ~self._adjacent[content[:-1].astype(np.uint16) << 8 | content[1:]]
        cuts[text_starts] = True
        if self._keeps_words_apart:
            cuts[_find_word_starts(content)] = True
        cuts = np.flatnonzero(cuts)
        coded = Ragged(content, cuts).to_binary().dictionary_encode()
        words = Ragged(coded.indices.to_numpy(), np.searchsorted(cuts, text_starts))
        ids = words.substitute(self._words.token_ids(coded.dictionary))
        if self._byte_ids:
            return ids
        # Without byte fallback, a run of unknown characters is one unknown piece.
        starts_run = run_start_mask(ids.values) | run_start_mask(ids.owners())
        return ids.where(starts_run | (ids.values != self._unknown_id))

    def decode(self, ids: Ragged) -> pa.Array:
        in_range = (ids.values >= 0) & (ids.values < self._size)
        ids = Ragged(np.where(in_range, ids.values, self._unknown_id), ids.offsets)
        ids = ids.where(self._spellings.sizes[ids.values] > 0)
        ids.values[ids.offsets[:-1][ids.sizes > 0]] += self._size
        spelled = ids.substitute(self._spellings).to_binary()
        try:
            return spelled.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                text.decode(errors="surrogateescape") for text in spelled.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE_PATTERN.sub("�", text) for text in texts], pa.string()
            )

    def _segment_all(self, words: list[str]) -> Ragged:
        blocks = slice_by_size(
            np.array([len(word) for word in words]), MAX_INDEXED_CHARACTERS
        )
        paths = [
            path for first, stop in blocks for path in self._segment(words[first:stop])
        ]
        return Ragged.of_lists(pa.array(paths, pa.list_(pa.int32())))

    def _segment(self, words: list[str]) -> list[list[int]]:
        index = SuffixArray(words, depth=max(self._lengths))
        last = self._lattice.relax(self._edges(index), len(index.text))
        return [self._trace_back(last, end) for end in index.string_ends.tolist()]

    def _edges(self, index: SuffixArray) -> Edges:
        """All piece occurrences, and the characters that are no piece, in the lattice's order."""
        pieces, starts = index.occurrences(self._patterns)
        ends = starts + self._patterns.sizes[pieces]
        is_unknown = index.text != SEPARATOR
        is_unknown[starts[ends == starts + 1]] = False
        unknown = np.flatnonzero(is_unknown)
        pieces = np.concatenate([pieces, len(self._ids) + index.text[unknown] - 1])
        starts, ends = np.concatenate([starts, unknown]), np.concatenate(
            [ends, unknown + 1]
        )
        order = np.argsort(ends << 32 | starts)
        order = order[self._lattice.admits(starts, ends, pieces)[order]]
        return zip(*(memoryview(column[order]) for column in (starts, ends, pieces)))

    def _trace_back(self, last: list[int], position: int) -> list[int]:
        ids, known = [], len(self._ids)
        while (piece := last[position]) != NO_PIECE:
            if piece < known:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [
                    self._byte_ids[byte]
                    for byte in reversed(chr(piece - known).encode())
                ]
            else:
                ids.append(self._unknown_id)
            position -= self._lengths[piece] if piece < known else 1
        return ids[::-1]


def _parse_and_validate_model(serialized: bytes) -> ModelProto:
    model = ModelProto.FromString(serialized)
    if model.trainer_spec.model_type not in LATTICES:
        raise ValueError("Only unigram and BPE models are supported.")
    if any(piece.type == _Piece.UNUSED for piece in model.pieces):
        raise ValueError("Models with unused pieces are not supported.")
    return model


def _piece_to_bytes(piece: _Piece, model: ModelProto) -> bytes:
    match piece.type:
        case _Piece.CONTROL:
            return b""
        case _Piece.UNKNOWN:
            return model.trainer_spec.unk_surface.encode()
        case _Piece.BYTE:
            return bytes([int(piece.piece.strip("<>"), 16)])
    return piece.piece.replace(SPACE_MARKER, " ").encode()


def _build_byte_adjacency(surfaces: list[str]) -> np.ndarray:
    """For each pair of bytes, whether it can lie inside one piece or one character."""
    adjacent = np.zeros((256, 256), bool)
    adjacent[:, 0x80:0xC0] = True
    for first, second in {
        pair for surface in surfaces for pair in pairwise(surface.encode())
    }:
        adjacent[first, second] = True
    return adjacent.ravel()


def _find_word_starts(content: np.ndarray) -> np.ndarray:
    """Where each run of space marks begins in UTF-8 text."""
    first, second, third = SPACE_MARKER.encode()
    marks = np.flatnonzero(content[:-2] == first)
    marks = marks[(content[marks + 1] == second) & (content[marks + 2] == third)]
    return marks[np.diff(marks, prepend=-4) != 3]


def _broadcast_model(rows: DataFrame, model_path: str) -> Broadcast:
    serialized = Path(model_path).read_bytes()
    _parse_and_validate_model(serialized)
    distribute_package(rows.sparkSession)
    return rows.sparkSession.sparkContext.broadcast(serialized)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``: whether the ids decode to the text.

    A null or empty text has no ids. A text fails the round trip where the model's normalisation
    loses something, as every model's does with a literal U+2581.
    """
    shipped = _broadcast_model(docs, model_path)

    def describe(texts: pa.Array) -> list[pa.Array]:
        model = get_or_build_cached(SentencePieceModel, shipped.value)
        ids = model.encode(texts)
        return [ids.to_arrow(), pa.array(ids.sizes), pc.equal(model.decode(ids), texts)]

    return annotate(
        docs, describe, "token_ids array<int>, n_tokens long, round_trip boolean"
    )


def decode_pieces(
    rows: DataFrame, model_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text that a list of ids spells.

    A null list and control ids spell nothing, null and foreign ids spell the unknown piece, and
    each byte that is not valid UTF-8 becomes U+FFFD.
    """
    shipped = _broadcast_model(rows, model_path)

    def decode(lists: pa.Array) -> pa.Array:
        model = get_or_build_cached(SentencePieceModel, shipped.value)
        texts = []
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        for first, stop in slice_by_size(sizes, DECODE_BATCH_IDS):
            ids = lists[first:stop].flatten().fill_null(-1).to_numpy()
            texts.append(model.decode(Ragged.of_sizes(ids, sizes[first:stop])))
        return pa.concat_arrays(texts)

    return rows.withColumn("decoded", F.arrow_udf(decode, "string")(named(ids_column)))
