"""Segmentation lattice for a SentencePiece vocabulary, with Viterbi and n-best search.

Nodes are character boundaries and edges are pieces. The forward pass computes the best score of
any path up to each node. That score is an exact heuristic for a backward A* search, which
therefore finds paths best first with no unnecessary expansions (Nagata, COLING 1994).
"""

from bisect import insort
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tradewatch.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    numbers,
    lengths_to_offsets,
    positions_in_run,
    run_offsets,
)
from tradewatch.llm.vocabularies import WORD_BOUNDARY_MARKER

# SentencePiece scores an out-of-vocabulary character this far below the lowest piece score.
UNKNOWN_PENALTY = 10.0

# Words longer than this many bytes are split further, at positions that no piece can span.
LONG_WORD = 256

_CODE_POINTS = 0x110000


class PieceModel:
    """The vocabulary of a `.model` file: piece scores, decoded bytes and a prefix trie."""

    def __init__(self, model_proto: bytes):
        self.library = model = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        self.marks_first_word = model.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        self.unknown = model.unk_id()
        piece_to_id, byte_ids, piece_bytes = {}, {}, []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                piece_bytes.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                piece_bytes.append(model.decode([piece_id]).encode())
            else:
                piece_bytes.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
                if not model.is_unused(piece_id):
                    piece_to_id[piece] = piece_id
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.byte_ids = np.array(
            [byte_ids[byte] for byte in sorted(byte_ids)], np.int32
        )
        self.scores = np.array(
            [model.get_score(n) for n in range(len(piece_bytes))], np.float64
        )
        self.scores[self.unknown] = (
            self.scores[list(piece_to_id.values())].min() - UNKNOWN_PENALTY
        )
        self.spans_words = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in piece_to_id
        )
        self.joined = {pair for piece in piece_to_id for pair in pairwise(piece)}

        # Trie state n + 1 is the nth prefix. A transition key packs a state and a code point.
        prefixes = sorted(
            {piece[: end + 1] for piece in piece_to_id for end in range(len(piece))}
        )
        states = {prefix: state for state, prefix in enumerate(("", *prefixes))}
        self.steps = pd.Index(
            [states[p[:-1]] * _CODE_POINTS + ord(p[-1]) for p in prefixes]
        )
        self.piece_at = np.array(
            [piece_to_id.get(prefix, -1) for prefix in states], np.int32
        )

    def _cuts(self, word: str) -> list[int]:
        return [
            pos for pos, pair in enumerate(pairwise(word), 1) if pair not in self.joined
        ]

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split texts into words that no piece spans; also return text offsets."""
        normalized = pa.array(
            map(self.library.normalize, texts.to_pylist()), pa.string()
        )
        data, text_starts = flatten_bytes(normalized)
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        markers = np.flatnonzero(data == first)
        markers = markers[(data[markers + 1] == second) & (data[markers + 2] == third)]
        is_start = np.zeros(len(data) + 1, bool)
        is_start[markers[np.diff(markers, prepend=-4) != 3]] = not self.spans_words
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        for word_idx in np.flatnonzero(np.diff(starts) > LONG_WORD):
            word = data[starts[word_idx] : starts[word_idx + 1]]
            char_offsets = starts[word_idx] + np.flatnonzero(word & 0xC0 != 0x80)
            is_start[char_offsets[self._cuts(word.tobytes().decode())]] = True
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, starts).view(pa.string()), np.searchsorted(
            starts, text_starts
        )

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of token ids to bytes."""
        data, piece_offsets = flatten_bytes(self.spellings.take(ids))
        decoded = to_binary_array(data, piece_offsets[offsets])
        if not self.marks_first_word:
            return decoded
        stripped = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)


class Lattice:
    """The lattice of a batch of concatenated words, with a vectorised forward pass.

    Edges are sorted by end node. An edge's `loss` is the forward score of its end node minus the
    score of the best path that reaches the node through that edge.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        self.model = model
        self.data = flatten_bytes(words)[0]
        self.word_nodes = lengths_to_offsets(numbers(pc.utf8_length(words)))
        self.starts, self.ends, self.pieces = self._edges()
        self.first_edges = np.searchsorted(
            self.ends, np.arange(self.word_nodes[-1] + 2)
        )
        self.is_cut = self._cuts()
        self.losses = self._forward()

    def _edges(self) -> tuple[np.ndarray, ...]:
        """Build the edges by traversing the trie from every character position at once."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<i4"
        )
        is_word_end = np.zeros(len(code_points) + 1, bool)
        is_word_end[self.word_nodes] = True
        starts = np.arange(len(code_points), dtype=np.int32)
        states = np.zeros(len(code_points), np.int64)
        edges_by_length = []
        for length in count(1):
            transitions = states * _CODE_POINTS + code_points[starts + length - 1]
            states = self.model.steps.get_indexer(transitions) + 1
            pieces = self.model.piece_at[states]
            if length == 1:
                pieces[pieces < 0] = self.model.unknown
            matched = starts[pieces >= 0]
            edges_by_length.append(
                np.stack((matched, matched + length, pieces[pieces >= 0]))
            )
            can_extend = (states > 0) & ~is_word_end[starts + length]
            starts = starts[can_extend]
            states = states[can_extend]
            if not len(starts):
                break
        edges = np.hstack(edges_by_length[::-1])
        return tuple(edges[:, np.argsort(edges[1], kind="stable")])

    def _cuts(self) -> np.ndarray:
        """Flag the cut nodes, which no edge spans. The segments between them are independent."""
        min_starts = np.minimum.accumulate(self.starts[self.first_edges[1:-1]][::-1])[
            ::-1
        ]
        return np.append(min_starts == np.arange(len(min_starts)), True)

    def _forward(self) -> np.ndarray:
        """Run the Viterbi forward pass and return each edge's loss.

        Scores reset at every cut node, so nodes at the same depth from the preceding cut are
        processed in one step.
        """
        nodes = np.arange(len(self.is_cut))
        depths = (nodes - np.maximum.accumulate(nodes * self.is_cut))[self.ends - 1]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        sources = np.where(self.is_cut[self.starts], 0, self.starts)
        scores = self.model.scores[self.pieces]
        forward = np.append(0.0, np.full(len(nodes) - 1, -np.inf))
        for start, stop in pairwise(run_offsets(depths[order])):
            edges = order[start:stop]
            np.maximum.at(
                forward, self.ends[edges], forward[sources[edges]] + scores[edges]
            )
        return forward[self.ends] - (forward[sources] + scores)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's best path edges, their offsets, and the second-best path's loss."""
        zero_loss_edges = np.flatnonzero(self.losses == 0)
        best_edges = zero_loss_edges[run_offsets(self.ends[zero_loss_edges])[:-1]]
        on_path = np.zeros(len(best_edges), bool)
        nodes = np.flatnonzero(self.is_cut)[1:]
        while len(nodes):
            on_path[nodes - 1] = True
            nodes = self.starts[best_edges[nodes - 1]]
            nodes = nodes[~self.is_cut[nodes]]
        alt_losses = np.where(on_path[self.ends - 1], self.losses, np.inf)
        alt_losses[best_edges] = np.inf
        margins = np.minimum.reduceat(
            alt_losses, self.first_edges[self.word_nodes[:-1] + 1]
        )
        path = best_edges[on_path]
        return path, np.searchsorted(self.starts[path], self.word_nodes), margins

    @cached_property
    def _scalars(self) -> tuple[memoryview, ...]:
        return tuple(map(memoryview, (self.first_edges, self.starts, self.losses)))

    def search(
        self, start_node: int, end_node: int, n_best: int
    ) -> list[tuple[float, list[int]]]:
        """Return the top `n_best` paths between two cut nodes, with losses relative to the best.

        A hypothesis is a partial path from some node to `end_node`. Its score plus that node's
        forward score is exactly the score of its best completion, which equals the optimal score
        minus its edge losses. The queue can therefore be pruned to the number of paths still
        needed.
        """
        first_edges, starts, losses = self._scalars
        tie_breaker, paths = count(1), []
        queue = [(0.0, 0, end_node, None)]
        while queue:
            loss, _, node, tail = queue.pop(0)
            if node == start_node:
                edges = []
                while tail:
                    edge, tail = tail
                    edges.append(edge)
                paths.append((loss, edges))
            else:
                # Break ties in LIFO order: deepest path first, then longest piece.
                for edge in reversed(range(first_edges[node], first_edges[node + 1])):
                    priority = loss + losses[edge], -next(tie_breaker)
                    insort(queue, (*priority, starts[edge], (edge, tail)))
            del queue[n_best - len(paths) :]
        return paths

    def ids(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-edge offsets, using byte fallback for unknown characters."""
        ids = self.pieces[edges]
        token_counts = np.ones(len(edges), np.int64)
        is_unknown = ids == self.model.unknown
        if len(self.model.byte_ids) and is_unknown.any():
            byte_offsets = np.append(
                np.flatnonzero(self.data & 0xC0 != 0x80), len(self.data)
            )
            byte_starts = byte_offsets[self.starts[edges[is_unknown]]]
            token_counts[is_unknown] = sizes = (
                byte_offsets[self.ends[edges[is_unknown]]] - byte_starts
            )
            unknown_bytes = self.data[
                np.repeat(byte_starts, sizes)
                + positions_in_run(lengths_to_offsets(sizes))
            ]
            ids = np.repeat(ids, token_counts)
            ids[ids == self.model.unknown] = self.model.byte_ids[unknown_bytes]
        return ids, lengths_to_offsets(token_counts)
