"""SentencePiece as a cascade of weighted finite-state transducers over the tropical (min, +) semiring.

    text  o  normaliser  o  lexicon with byte fallback  o  grammar   ->   shortest path   ->   ids

The lexicon is a trie that accepts every piece and returns to its root. The grammar assigns weights to the pieces. For
a unigram model it has one state, and each piece costs its negative log probability. A BPE model's scores are merge
ranks, which cannot be summed meaningfully, so its grammar instead has one state per piece, with an arc to each piece
that can follow it in a BPE encoding. A sequence is a valid BPE encoding if and only if all its adjacent pairs are, so
the only finite-weight path is the BPE encoding. See Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA" (2024), and Cognetta and Okazaki, "Tokenization as Finite-State Transduction" (2024).
"""

from __future__ import annotations

import re
from functools import cache, lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from bidslate.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    to_object_array,
    slice_array,
)
from bidslate.llm.piece_model import SPACE_SYMBOL, PieceType, PieceModel

UNKNOWN_PENALTY = 10.0
ARC_CACHE_SIZE = 2_097_143
LATTICE_BYTES = 2**17

# An arc's label is a piece id or, for a fallback arc, the vocabulary size plus the character's code point.
_NO_LABEL = -1
_LABEL_BITS = 31
_END_OF_SEGMENT = 0x110000

# Decoding sentinels, all invalid in UTF-8: a piece's space marker, a control id, and a byte piece with a sentinel value.
_MARK = b"\xfe"
_CONTROL = b"\xff"
_NEVER_VALID = b"\xfd"

_REPEATED_SPACES = re.compile(" {2,}")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class Normaliser:
    """The deterministic first transducer: applies leftmost-longest rewrite rules, then normalises whitespace."""

    def __init__(self, model: PieceModel):
        self._prefix = " " if model.adds_leading_space else ""
        self._squeezes = model.squeezes_spaces
        self._rules = ahocorasick.Automaton()
        for source, target in model.rewrites.items():
            self._rules.add_word(source, (len(source), target))
        self._rules.make_automaton()

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if len(self._rules):
            text = self._rewrite(text)
        if self._squeezes:
            text = _REPEATED_SPACES.sub(" ", text).lstrip(" ")
        text = self._prefix + text.replace(SPACE_SYMBOL, " ")
        return text.rstrip(" ") if self._squeezes else text

    def unmark(self, decoded: bytes) -> bytes:
        """Replace the space markers in decoded pieces with spaces and strip the prefix added during encoding."""
        stripped = decoded.lstrip(_CONTROL + _MARK if self._squeezes else _CONTROL)
        return stripped.removeprefix(_MARK * len(self._prefix)).replace(_MARK, b" ")

    def _rewrite(self, text: str) -> str:
        matches = [
            (last_idx + 1 - length, last_idx + 1, target)
            for last_idx, (length, target) in self._rules.iter(text)
        ]
        parts, cursor = [], 0
        for start, end, target in sorted(
            matches, key=lambda match: (match[0], -match[1])
        ):
            if start >= cursor:
                parts += text[cursor:start], target
                cursor = end
        return "".join(parts) + text[cursor:]


class Lexicon:
    """A trie of the pieces, with a fallback arc for every character that is not itself a piece."""

    def __init__(self, model: PieceModel):
        self._size = len(model.pieces)
        self._byte_ids = model.ids_of(PieceType.BYTE)
        (self.unknown_id,) = model.ids_of(PieceType.UNKNOWN).values()
        pieces = model.ids_of(PieceType.NORMAL)
        transitions, final_labels = {}, {}
        for text, piece_id in pieces.items():
            state = 0
            for char in text:
                state = transitions.setdefault(
                    state << _LABEL_BITS | ord(char), len(transitions) + 1
                )
            final_labels[state] = piece_id
        self._transitions = pd.Index(list(transitions))
        self._label_at = np.full(len(transitions) + 1, _NO_LABEL)
        self._label_at[list(final_labels)] = list(final_labels.values())
        self._is_gap = np.ones((256, 256), bool)
        self._is_gap[:, 0x80:0xC0] = False
        for pair in {pair for text in pieces for pair in pairwise(text.encode())}:
            self._is_gap[pair] = False

    @property
    def has_byte_fallback(self) -> bool:
        return bool(self._byte_ids)

    def gaps(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: character boundaries whose adjacent byte pair occurs in no piece."""
        return self._is_gap.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def compose(self, code_points: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build the lattice as the start, end and label of every arc. The trie walk is vectorised over all starts."""
        starts = np.flatnonzero(code_points != _END_OF_SEGMENT)
        states, arcs = np.zeros_like(starts), []
        while len(starts) or not arcs:
            length = len(arcs) + 1
            states = (
                self._transitions.get_indexer(
                    states << _LABEL_BITS | code_points[starts + length - 1]
                )
                + 1
            )
            labels = self._label_at[states]
            if length == 1:
                labels = np.where(
                    labels == _NO_LABEL, self._size + code_points[starts], labels
                )
            matched = np.flatnonzero(labels != _NO_LABEL)
            active = np.flatnonzero(states)
            arcs.append((starts[matched], starts[matched] + length, labels[matched]))
            starts, states = starts[active], states[active]
        return tuple(map(np.concatenate, zip(*arcs)))

    def outputs(self, labels: np.ndarray) -> pa.ListArray:
        """Return the token ids emitted by each arc."""
        is_fallback = labels >= self._size
        code_points, inverse = np.unique(
            labels[is_fallback] - self._size, return_inverse=True
        )
        ids = np.arange(self._size + 1, dtype=np.int32)
        pieces = pa.ListArray.from_arrays(ids, ids[:-1])
        fallbacks = pa.array(
            [self._fallback(chr(code_point)) for code_point in code_points], pieces.type
        )
        indices = labels.copy()
        indices[is_fallback] = self._size + inverse
        return pa.concat_arrays([pieces, fallbacks]).take(indices)

    def _fallback(self, char: str) -> list[int]:
        if not self.has_byte_fallback:
            return [self.unknown_id]
        return [self._byte_ids[f"<0x{byte:02X}>"] for byte in char.encode()]


class UnigramGrammar:
    def __init__(self, model: PieceModel):
        min_score = min(
            piece.score for piece in model.pieces if piece.kind == PieceType.NORMAL
        )
        self._costs = -np.array(
            [*(piece.score for piece in model.pieces), min_score - UNKNOWN_PENALTY]
        )

    def weights(self, prev_labels: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return self._costs.take(labels, mode="clip")


class MergeGrammar:
    """BPE grammar. Arcs are quadratic in vocabulary size, so weights are computed lazily into a fixed-size cache."""

    def __init__(self, model: PieceModel):
        self._texts = [piece.text for piece in model.pieces]
        self._scores = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        self._history = cache(self._merges)
        self._known_pairs = np.full(ARC_CACHE_SIZE, -1)
        self._known_weights = np.zeros(ARC_CACHE_SIZE, np.float32)

    def weights(self, prev_labels: np.ndarray, labels: np.ndarray) -> np.ndarray:
        pairs = (prev_labels - _NO_LABEL) << _LABEL_BITS | labels
        slots = pairs % ARC_CACHE_SIZE
        weights = self._known_weights[slots]
        if len(misses := np.flatnonzero(self._known_pairs[slots] != pairs)):
            _, first_idx, inverse = np.unique(
                pairs[misses], return_index=True, return_inverse=True
            )
            new_idx = misses[first_idx]
            weights[misses] = np.array(
                list(
                    map(
                        self._weight,
                        prev_labels[new_idx].tolist(),
                        labels[new_idx].tolist(),
                    )
                )
            )[inverse]
            self._known_pairs[slots[new_idx]], self._known_weights[slots[new_idx]] = (
                pairs[new_idx],
                weights[new_idx],
            )
        return weights

    def _weight(self, prev_label: int, label: int) -> float:
        """Return 1 if BPE produces both pieces without merging across their boundary, otherwise infinity."""
        left_steps = iter(self._history(prev_label))
        right_steps = iter(self._history(label))
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = (
                self._scores.get(left_symbol + right_symbol, -inf)
                if left_symbol
                else -inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return inf
            if left_score == right_score == -inf:
                return 1.0 if right_symbol == self._spelling(label) else inf
            if left_score >= right_score:
                left_score, _, left_symbol = next(left_steps)
            else:
                right_score, right_symbol, _ = next(right_steps)

    def _merges(self, label: int) -> list[tuple[float, str, str]]:
        """Run BPE on one piece in isolation and return each step's merge score, first symbol and last symbol.

        The highest-scoring pair is merged first, with ties going to the leftmost.
        """
        symbols = list(self._spelling(label)) or [""]
        steps = []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -inf:
                return steps
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _spelling(self, label: int) -> str:
        if label == _NO_LABEL:
            return ""
        return (
            self._texts[label]
            if label < len(self._texts)
            else chr(label - len(self._texts))
        )


class PieceTransducer:
    """A SentencePiece model compiled for encoding and decoding."""

    def __init__(self, model: PieceModel):
        self._normalise = Normaliser(model)
        self._lexicon = Lexicon(model)
        self._grammar = MergeGrammar(model) if model.is_bpe else UnigramGrammar(model)
        self._surfaces = pa.array(
            [_surface_bytes(model, piece_id) for piece_id in range(len(model.pieces))],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids.

        All lattice paths converge at positions that no piece can span. Texts are split there into segments, usually
        words, which are deduplicated so that each shortest path is computed only once.
        """
        normalised = [
            self._normalise(_decode_utf8(raw))
            for raw in to_object_array(from_byte_buffer(*to_byte_buffer(texts)))
        ]
        data, text_offsets = to_byte_buffer(pa.array(normalised, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._lexicon.gaps(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_byte_buffer(data, boundaries).dictionary_encode()
        paths = pa.concat_arrays(
            map(self._shortest_paths, slice_array(segments.dictionary, LATTICE_BYTES))
        )
        encoded = _concat_lists(
            paths.take(segments.indices), np.searchsorted(boundaries, text_offsets)
        )
        return (
            encoded if self._lexicon.has_byte_fallback else self._fuse_unknowns(encoded)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text by inverting the lexicon."""
        return pa.concat_arrays(map(self._spell, slice_array(token_ids)))

    def _spell(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._lexicon.unknown_id
        )
        data, offsets = to_byte_buffer(self._surfaces.take(valid_ids))
        ends = np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())
        raw_texts = to_object_array(from_byte_buffer(data, offsets[np.append(0, ends)]))
        split_texts = (self._normalise.unmark(raw).split(_CONTROL) for raw in raw_texts)
        return pa.array(
            ["".join(map(_decode_utf8, parts)) for parts in split_texts], pa.string()
        )

    def _shortest_paths(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids on the shortest path through each segment's lattice."""
        lengths = pc.utf8_length(segments.view(pa.large_string())).to_numpy()
        utf32_bytes = to_byte_buffer(segments)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.insert(
            np.frombuffer(utf32_bytes, "<i4"), np.cumsum(lengths), _END_OF_SEGMENT
        )
        final_nodes = np.flatnonzero(code_points == _END_OF_SEGMENT)
        depths = np.arange(len(code_points)) - np.repeat(
            final_nodes - lengths, lengths + 1
        )
        backpointers, best_labels = self._relax(
            code_points, depths.astype(np.min_scalar_type(lengths.max(initial=0)))
        )
        on_path = np.zeros(len(code_points), bool)
        nodes = final_nodes
        while len(nodes):
            on_path[nodes] = True
            nodes = backpointers[nodes]
            nodes = nodes[depths[nodes] > 0]
        return _concat_lists(
            self._lexicon.outputs(best_labels[on_path]),
            np.append(0, np.cumsum(on_path)[final_nodes]),
        )

    def _relax(
        self, code_points: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass on all segments at once, returning each node's backpointer and best arc label.

        One grammar state per node is enough: the unigram grammar has only one state, and in the merge grammar the
        only finite-weight path to a node is the encoding of the text before it.
        """
        starts, ends, labels = self._lexicon.compose(code_points)
        distances = np.where(depths == 0, 0.0, inf)
        backpointers = np.zeros(len(code_points), int)
        best_labels = np.full(len(code_points), _NO_LABEL)
        order = np.argsort(depths[starts], kind="stable")
        for lo, hi in pairwise([0, *np.cumsum(np.bincount(depths[starts])).tolist()]):
            arcs = order[lo:hi]
            start = starts[arcs]
            end = ends[arcs]
            label = labels[arcs]
            costs = distances[start] + self._grammar.weights(best_labels[start], label)
            improved = np.flatnonzero(costs < distances[end])
            end = end[improved]
            distances[end], backpointers[end], best_labels[end] = (
                costs[improved],
                start[improved],
                label[improved],
            )
        return backpointers, best_labels

    def _fuse_unknowns(self, encoded: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids within each text into one, for models without byte fallback."""
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        is_unknown = ids == self._lexicon.unknown_id
        duplicate_idx = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        new_offsets = pa.array(
            offsets - np.searchsorted(duplicate_idx, offsets), pa.int32()
        )
        return pa.ListArray.from_arrays(new_offsets, np.delete(ids, duplicate_idx))


@lru_cache(1)
def compile_model(content: bytes) -> PieceTransducer:
    """Compile a serialized model once per Python worker, so that later tasks reuse the grammar's cached arc weights."""
    return PieceTransducer(PieceModel.parse(content))


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _surface_bytes(model: PieceModel, piece_id: int) -> bytes:
    text, _, piece_type = model.pieces[piece_id]
    if piece_type == PieceType.BYTE:
        return min(bytes.fromhex(text[3:5]), _NEVER_VALID)
    return {
        PieceType.NORMAL: text.encode().replace(b" ", _MARK),
        PieceType.UNKNOWN: model.unknown_surface,
    }.get(piece_type, _CONTROL)


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", raw.decode(errors="surrogateescape"))
