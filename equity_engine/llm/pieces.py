"""SentencePiece encoding and decoding, with token ids that match the reference library.

Each task pre-tokenizes its texts into words and sorts the distinct words, which is equivalent to a
depth-first traversal of their trie. Viterbi forward scores depend only on the prefix read so far, so each
word reuses the scores of its common prefix with the previous word, and every trie node is scored once.

For a unigram model, the transition score is the piece's log probability. A BPE model has ranks instead,
but a sequence of pieces is a valid encoding if and only if every adjacent pair is the encoding of its own
text (see Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A BPE transition therefore
scores 0 if the piece can follow the previous one and -inf otherwise; the only finite path is the encoding.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from equity_engine.llm.batches import (
    map_texts,
    lengths_to_offsets,
    broadcast_with_classes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

_UNKNOWN_PENALTY = 10.0
_MAX_REMEMBERED_STEPS = 1_000_000


@dataclass(frozen=True, repr=False)
class PieceModel:
    """A SentencePiece vocabulary with the whitespace marker replaced by a plain space.

    ``surfaces`` holds each id's decoded bytes. ``symbols`` are user-defined pieces, which are never split or merged.
    """

    serialized: bytes
    merges: bool
    adds_space: bool
    unknown_id: int
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: list[bytes]
    symbols: set[str]

    def merge(self, text: str) -> list[str]:
        """Apply BPE to a short text by repeatedly merging the best-ranked adjacent pair, leftmost on ties."""
        parts, get_score = list(text), self.scores.get
        while (scores := [get_score(a + b, -inf) for a, b in pairwise(parts)]) and (
            best_score := max(scores)
        ) > -inf:
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts


def load_model(path: str | None = None) -> PieceModel:
    """Load a unigram or BPE model, by default from ``TOKENIZER_DIR``. The file is only needed on the driver."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        serialized = file.read()
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    if proto.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models are supported")
    ids = {}
    scores = {}
    byte_ids = {}
    surfaces = []
    symbols = set()
    for piece_id, entry in enumerate(proto.pieces):
        piece = entry.piece.replace(SPACE_MARK, " ")
        if entry.type == piece_types.NORMAL and not re.search(
            "[^ ] |.\n|\n.", piece, re.DOTALL
        ):
            ids[piece], scores[piece] = piece_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == piece_types.USER_DEFINED:
            ids[piece] = piece_id
            symbols.add(piece)
            surfaces.append(piece.encode())
        elif entry.type == piece_types.BYTE:
            byte_ids[int(piece[3:5], 16)] = piece_id
            surfaces.append(bytes.fromhex(piece[3:5]))
        elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
            surfaces.append(
                proto.trainer_spec.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
        else:
            raise ValueError(f"The piece {entry.piece!r} is unused or spans words")
    is_bpe = proto.trainer_spec.model_type == TrainerSpec.BPE
    adds_space = proto.normalizer_spec.add_dummy_prefix
    unknown_id = [entry.type for entry in proto.pieces].index(piece_types.UNKNOWN)
    return PieceModel(
        serialized,
        is_bpe,
        adds_space,
        unknown_id,
        ids,
        scores,
        byte_ids,
        surfaces,
        symbols,
    )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize the full ``text`` of each row into a new ``token_ids`` column, without a shuffle.

    Null text yields null and empty text an empty array. Rows are encoded independently, so duplicate rows
    and empty tables pass through. Out-of-vocabulary characters fall back to bytes, or to the unknown id if
    the model has no byte pieces. Ties between paths are broken by the longest final piece. Overlapping
    user-defined symbols are resolved by leftmost-longest match.
    """
    broadcast_encoder = broadcast_with_classes(docs.sparkSession, _Encoder(model))
    token_ids = map_texts(
        lambda texts: broadcast_encoder.value.encode(texts), F.col("text"), "array<int>"
    )
    return docs.withColumn("token_ids", token_ids)


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control ids and null elements are skipped, out-of-vocabulary ids decode as the unknown token, and
    invalid UTF-8 becomes U+FFFD. For a model with byte fallback and no normalization, the round trip is
    lossless, except that the whitespace marker U+2581 decodes to a space.
    """
    hex_table = F.split(
        F.lit(",".join(surface.hex() for surface in model.surfaces)), ","
    )

    def lookup_hex(piece_id: Column) -> Column:
        return F.coalesce(
            F.get(hex_table, piece_id),
            F.when(piece_id.isNotNull(), model.surfaces[model.unknown_id].hex()),
        )

    text = F.make_valid_utf8(
        F.unhex(F.array_join(F.transform(token_ids, lookup_hex), "")).cast("string")
    )
    return F.regexp_replace(text, r"\A ", "") if model.adds_space else text


class _LazyCache(dict):
    """A dictionary that computes and caches missing values on first access."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


class _Encoder:
    """Viterbi encoder for one model. Each worker computes lattice transitions lazily and keeps a bounded cache."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.beginnings = {
            piece[:end] for piece in model.ids for end in range(len(piece) + 1)
        }
        self.unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self.any_symbol = "|".join(
            map(re.escape, sorted(model.symbols, key=len, reverse=True))
        ).encode()
        self.normalizer = None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text."""
        if (
            self.normalizer is None
            or len(self.moves) + sum(map(len, self.steps.values()))
            > _MAX_REMEMBERED_STEPS
        ):
            self.normalizer = SentencePieceProcessor(model_proto=self.model.serialized)
            self.steps = _LazyCache(
                lambda piece: _LazyCache(partial(self._step_score, piece))
            )
            self.moves = _LazyCache(self._move)
        words, word_offsets = self._marked_words(texts)
        dict_encoded = words.dictionary_encode()
        order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
        sorted_ids = self._ids_of(
            dict_encoded.dictionary.take(order).to_numpy(zero_copy_only=False)
        )
        ids_per_word = sorted_ids.take(np.argsort(order)).take(dict_encoded.indices)
        ids = ids_per_word.values.to_numpy()
        starts = ids_per_word.offsets.to_numpy()[word_offsets]
        if not self.model.byte_ids:
            ids, starts = _collapse_runs(ids, starts, self.model.unknown_id)
        return pa.ListArray.from_arrays(starts, ids, mask=texts.is_null())

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before runs of spaces and around newlines and symbols. Return the words and each text's word offset."""
        normalize = self.normalizer.normalize
        normalized = [
            normalize(text or "").replace(SPACE_MARK, " ").encode()
            for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_starts = lengths_to_offsets([len(text) for text in normalized])
        is_space = data == ord(" ")
        is_newline = data == ord("\n")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
        )
        is_boundary[text_starts] = True
        if self.any_symbol:
            for text, offset in zip(normalized, text_starts.tolist()):
                for symbol in re.finditer(self.any_symbol, text):
                    start = offset + symbol.start()
                    end = offset + symbol.end()
                    is_boundary[start:end] = False
                    is_boundary[start] = is_boundary[end] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words, np.searchsorted(boundaries, text_starts)

    def _ids_of(self, sorted_words: Iterable[str]) -> pa.ListArray:
        vocabulary = self.model.ids
        byte_ids = self.model.byte_ids
        ids = []
        offsets = [0]
        for pieces in self._best_paths(sorted_words):
            for piece in pieces:
                if piece in vocabulary:
                    ids.append(vocabulary[piece])
                else:
                    ids += (
                        [byte_ids[byte] for byte in piece.encode()]
                        if byte_ids
                        else [self.model.unknown_id]
                    )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
        )

    def _best_paths(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield each word's Viterbi path, traversing the word trie depth-first.

        For each depth, the stack holds the forward score, the last piece and the longest suffix that can start a piece.
        """
        transitions = self.moves
        stack = [(0.0, "", "")]
        prev_word = ""
        for word in sorted_words:
            if word in self.model.symbols:
                yield [word]
                continue
            depth = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                depth += 1
            del stack[depth + 1 :]
            suffix = stack[-1][2]
            for character in word[depth:]:
                suffix, incoming_edges = transitions[suffix + character]
                best_score = -inf
                for back_offset, piece, transition_scores in incoming_edges:
                    forward_score, prev_piece, _ = stack[back_offset]
                    if (
                        score := forward_score + transition_scores[prev_piece]
                    ) > best_score:
                        best_score, last_piece = score, piece
                        if not score:
                            break
                stack.append((best_score, last_piece, suffix))
            pieces, depth = [], len(word)
            while depth:
                pieces.append(last_piece := stack[depth][1])
                depth -= len(last_piece)
            yield pieces[::-1]
            prev_word = word

    def _move(self, text: str) -> tuple[str, list[tuple[int, str, _LazyCache]]]:
        """Return the longest suffix of ``text`` that can start a piece, and the pieces ending here, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        incoming_edges = [
            (-len(s), s, self.steps[s])
            for s in suffixes
            if s in self.model.ids or len(s) == 1
        ]
        return next(s for s in suffixes if s in self.beginnings), incoming_edges

    def _step_score(self, piece: str, prev_piece: str) -> float:
        if not self.model.merges:
            return self.model.scores.get(piece, self.unknown_score)
        return 0.0 if self.model.merge(prev_piece + piece)[-1] == piece else -inf


def _collapse_runs(
    ids: np.ndarray, starts: np.ndarray, value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of ``value`` within each text and adjust the start offsets to match."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != value) | (ids[:-1] != value)
    keep_mask[starts] = True
    return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[starts].astype(
        np.int32
    )
