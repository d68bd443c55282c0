"""A SentencePiece model as a weighted finite-state transducer from characters to token ids.

Three transducers are composed on the fly with each input:

1. The normalizer adds the dummy prefix, escapes spaces and, if configured, collapses them.
2. The lexicon is a trie that loops back to its root after each piece, weighted by the piece's
   negated score. An out-of-vocabulary character takes a high-cost arc that emits its bytes.
3. For BPE models, a filter tracks the previous piece and gives the next one infinite weight
   unless running BPE merges on their characters yields exactly those two pieces.

The encoding is the shortest path in the tropical semiring: weights are summed along a path, and
the minimum-weight path is chosen. For a unigram model this is the most probable segmentation. BPE
scores are merge ranks, not probabilities, but a segmentation matches the BPE output if and only if
each of its adjacent pairs does, so the filter leaves that path as the only one with finite weight.
"""

import math
import struct
from collections import defaultdict
from collections.abc import Sequence
from os.path import commonprefix

from waitscope.llm.piece_model import BYTE, NORMAL, PieceModel

SPACE = "▁"

# Start-of-text marker. This byte never occurs in valid UTF-8.
TEXT_START = b"\xff"

_START_SYMBOL = TEXT_START.decode(errors="surrogateescape")
_AT_START, _IN_WORD, _IN_GAP = range(3)
# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
_MAX_CACHED_FILTER_ARCS = 1_000_000
# SentencePiece's maximum piece length. Lattice states further back than this can be discarded.
_MAX_PIECE_LENGTH = 512

_LatticeColumn = dict[str, tuple[float, tuple | None]]
"""Lattice states at one input position: filter state -> (distance, (piece, previous path))."""


class PieceTransducer:
    """Encodes texts that begin with `TEXT_START`, and chunks that follow a non-space character."""

    def __init__(self, model: PieceModel):
        indexed_pieces = list(enumerate(model.pieces))
        self._is_bpe = model.is_bpe
        self._weights = {
            piece.text: -piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._outputs = {
            p.text: struct.pack("<i", n) for n, p in indexed_pieces if p.kind == NORMAL
        }
        self._byte_outputs = {
            int(p.text[1:-1], 16): struct.pack("<i", n)
            for n, p in indexed_pieces
            if p.kind == BYTE
        }
        self._fallback_weight = (
            max(self._weights.values(), default=0) + _FALLBACK_PENALTY
        )
        self._on_space, self._before_other = _compile_normalizer(model)
        self._lexicon = _compile_lexicon(self._weights)
        self._filter: dict[str, dict[str, float]] = defaultdict(dict)
        self._filter_arcs = 0

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids on each text's shortest path, as little-endian 32-bit integers.

        Inputs are processed in sorted order so that each can reuse the lattice states of the
        prefix it shares with the previous input.
        """
        inputs = [
            self._normalize(text.decode(errors="surrogateescape")) for text in texts
        ]
        lattice: list[_LatticeColumn] = [{"": (0.0, None)}]
        outputs, previous = {}, ""
        for symbols in sorted(inputs):
            del lattice[len(commonprefix((previous, symbols))) + 1 :]
            self._extend(lattice, symbols)
            _, path = min(lattice[-1].values())
            outputs[symbols] = self._output(path)
            previous = symbols if len(symbols) <= _MAX_PIECE_LENGTH else ""
        return [outputs[symbols] for symbols in inputs]

    def _normalize(self, text: str) -> str:
        state, output = _IN_WORD, []
        for symbol in text:
            if symbol == _START_SYMBOL:
                state = _AT_START
            elif symbol == " " or symbol == SPACE:
                state, emitted = self._on_space[state]
                output.append(emitted)
            else:
                output.append(self._before_other[state] + symbol)
                state = _IN_WORD
        return "".join(output)

    def _extend(self, lattice: list[_LatticeColumn], symbols: str) -> None:
        """Append a lattice column for each remaining position by relaxing its incoming arcs."""
        for end in range(len(lattice), len(symbols) + 1):
            column: _LatticeColumn = {}
            for piece, weight in self._arcs_into(symbols, end):
                filter_cache = self._filter[piece]
                for prev_piece, (distance, path) in lattice[end - len(piece)].items():
                    if (filter_weight := filter_cache.get(prev_piece)) is None:
                        filter_weight = filter_cache[prev_piece] = self._filter_weight(
                            prev_piece, piece
                        )
                    if filter_weight < math.inf:
                        state = piece if self._is_bpe else ""
                        if state not in column or distance + weight <= column[state][0]:
                            column[state] = (distance + weight, (piece, path))
            lattice.append(column)
            if end > _MAX_PIECE_LENGTH:
                lattice[end - _MAX_PIECE_LENGTH].clear()

    def _arcs_into(self, symbols: str, end: int) -> list[tuple[str, float]]:
        """Return each piece that ends at `end` with its weight, shortest first."""
        last_symbol = symbols[end - 1]
        arcs = (
            []
            if last_symbol in self._weights
            else [(last_symbol, self._fallback_weight)]
        )
        node = self._lexicon
        while end and (node := node.get(symbols[end - 1])):
            if "" in node:
                arcs.append(node[""])
            end -= 1
        return arcs

    def _output(self, path: tuple | None) -> bytes:
        reversed_ids = []
        while path:
            piece, path = path
            if piece in self._outputs:
                reversed_ids.append(self._outputs[piece])
            else:
                reversed_ids += (
                    self._byte_outputs[byte] for byte in reversed(piece.encode())
                )
        return b"".join(reversed(reversed_ids))

    def _filter_weight(self, prev_piece: str, piece: str) -> float:
        """Compute a filter arc's weight on demand, as the filter is too large to precompute."""
        self._filter_arcs += 1
        if self._filter_arcs % _MAX_CACHED_FILTER_ARCS == 0:
            self._filter.clear()
        expected = [prev_piece, piece] if prev_piece else [piece]
        return (
            0.0
            if not self._is_bpe or self._merge(prev_piece + piece) == expected
            else math.inf
        )

    def _merge(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, lowest weight first and leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            weights = [
                self._weights.get(a + b, math.inf) for a, b in zip(parts, parts[1:])
            ]
            if (min_weight := min(weights)) == math.inf:
                break
            index = weights.index(min_weight)
            parts[index] += parts.pop(index + 1)
        return parts


def _compile_normalizer(model: PieceModel) -> tuple[dict, dict]:
    """Build the normalizer's two lookup tables, keyed by state.

    The first gives the next state and output for a space. The second gives the prefix to emit
    before any other character.
    """
    prefix = SPACE if model.dummy_prefix else ""
    if model.collapse_spaces:
        on_space = {
            _AT_START: (_AT_START, ""),
            _IN_WORD: (_IN_GAP, ""),
            _IN_GAP: (_IN_GAP, ""),
        }
    else:
        on_space = {_AT_START: (_IN_WORD, prefix + SPACE), _IN_WORD: (_IN_WORD, SPACE)}
    return on_space, {_AT_START: prefix, _IN_WORD: "", _IN_GAP: SPACE}


def _compile_lexicon(weights: dict[str, float]) -> dict:
    """Build a nested-dict trie of reversed pieces. The empty-string key holds a piece's arc."""
    root: dict = {}
    for piece, weight in weights.items():
        node = root
        for symbol in reversed(piece):
            node = node.setdefault(symbol, {})
        node[""] = (piece, weight)
    return root
