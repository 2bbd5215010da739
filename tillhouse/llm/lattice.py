"""The lattice of all segmentations of a text into vocabulary pieces.

A path's cost is the sum of its piece costs, which are integers so that ties are exact. The forward
Viterbi pass computes the minimum cost of reaching each position. This is an exact heuristic for a
backward A* search from the end of the text, which therefore yields paths in order of cost
(Nagata, COLING 1994).
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.texts import CODE_POINTS, build_list_array

_MAX_CACHED_POSITIONS = 1024


class Lattice:
    """Segmentation search over `pieces`, a mapping from piece text to (id, cost).

    Out-of-vocabulary characters fall back to `byte_ids`, or to `unknown_id` if `byte_ids` is empty.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, int]],
        byte_ids: Sequence[int],
        unknown_id: int,
        unknown_cost: int,
    ):
        self.byte_ids = byte_ids
        self.unknown_id = unknown_id
        self.unknown_cost = unknown_cost
        # Trie of reversed pieces: the root, followed by one node per distinct piece suffix.
        self.endings = {
            piece[i:]: None for piece in pieces for i in range(len(piece))
        } | pieces
        node_by_suffix = {
            suffix: node for node, suffix in enumerate(["", *self.endings])
        }
        symbol_by_char = {
            char: n for n, char in enumerate(sorted(set("".join(pieces))), 1)
        }
        self.width = len(symbol_by_char) + 1
        self.symbols = np.zeros(CODE_POINTS, np.min_scalar_type(self.width))
        self.symbols[[ord(char) for char in symbol_by_char]] = range(1, self.width)
        transitions = [
            node_by_suffix[suffix[1:]] * self.width + symbol_by_char[suffix[0]]
            for suffix in self.endings
        ]
        self.steps = pd.Index([-1, *transitions])
        node_entries = [
            entry or (unknown_id, math.inf) for entry in [None, *self.endings.values()]
        ]
        self.node_ids = np.array([piece_id for piece_id, _ in node_entries], np.int32)
        self.node_costs = np.array([cost for _, cost in node_entries], np.float64)
        self.node_lengths = np.array([len(suffix) for suffix in node_by_suffix])
        bigrams = {bigram for piece in pieces for bigram in pairwise(piece)}
        self.pairs = [
            symbol_by_char[left] * self.width + symbol_by_char[right]
            for left, right in bigrams
        ]

    def cuts(self, codes: np.ndarray) -> np.ndarray:
        """Flag forced token starts: code points that follow their predecessor in no piece."""
        is_boundary = np.ones(self.width**2, bool)
        is_boundary[self.pairs] = False
        symbols = self.symbols[codes].astype(np.uint32)
        return is_boundary[np.roll(symbols, 1) * self.width + symbols]

    def paths(self, text: str) -> Iterator[tuple[int, list[int]]]:
        """Yield every segmentation of `text` as (cost, ids), in ascending order of cost."""
        min_costs = [0]
        incoming_edges = lru_cache(_MAX_CACHED_POSITIONS)(partial(self._edges, text))
        for end in range(1, len(text) + 1):
            min_costs.append(
                min(min_costs[start] + cost for start, _, cost in incoming_edges(end))
            )

        # Break ties by expanding the path nearest the start, so equal estimates add no extra work.
        queue = [(min_costs[-1], len(text), 0, None)]
        tiebreaker = count(1)
        while queue:
            estimate, end, _, tail = heapq.heappop(queue)
            for start, ids, cost in incoming_edges(end):
                total = min_costs[start] + cost + estimate - min_costs[end]
                heapq.heappush(queue, (total, start, next(tiebreaker), (ids, tail)))
            if end == 0:
                path = []
                while tail:
                    ids, tail = tail
                    path += ids
                yield estimate, path

    def _edges(self, text: str, end: int) -> list[tuple[int, Sequence[int], int]]:
        """Return (start, ids, cost) for each piece that ends at `end`."""
        start, edges = end - 1, []
        if end and not self.endings.get(text[start]):
            fallback_ids = self.byte_ids and [
                self.byte_ids[byte] for byte in text[start].encode()
            ]
            edges.append((start, fallback_ids or [self.unknown_id], self.unknown_cost))
        while start >= 0 and (suffix := text[start:end]) in self.endings:
            if piece := self.endings[suffix]:
                edges.append((start, piece[:1], piece[1]))
            start -= 1
        return edges

    def best_paths(
        self, codes: np.ndarray, bounds: np.ndarray, max_length: int
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Run batched Viterbi, returning each segment's best ids, best cost and second-best cost.

        The cost is infinite for segments longer than `max_length` characters or containing an
        out-of-vocabulary character. Callers must fall back to `paths` for those.
        """
        symbols = self.symbols[codes]
        starts = bounds[:-1]
        lengths = np.diff(bounds)
        char_nodes = self.steps.get_indexer(np.arange(self.width)).clip(0)
        in_vocab = np.logical_and.reduceat(
            np.isfinite(self.node_costs[char_nodes])[symbols], starts
        )
        eligible = np.flatnonzero(in_vocab & (lengths <= max_length))
        best, second_best = np.full((2, len(codes)), np.inf)
        backpointers = np.zeros(len(codes), np.int32)

        active = eligible
        for offset in range(max_length):
            active = active[lengths[active] > offset]
            ends, nodes, depth = starts[active] + offset, 0, 0
            while len(ends) and depth <= offset:
                nodes = self.steps.get_indexer(
                    nodes * np.int64(self.width) + symbols[ends - depth]
                )
                suffix_matches = np.flatnonzero(nodes > 0)
                ends = ends[suffix_matches]
                nodes = nodes[suffix_matches]
                depth = depth + 1
                piece_matches = np.flatnonzero(np.isfinite(self.node_costs[nodes]))
                pos = ends[piece_matches]
                piece_nodes = nodes[piece_matches]
                cost = self.node_costs[piece_nodes]
                current_best = best[pos]
                candidate = cost if depth > offset else cost + best[pos - depth]
                second_candidate = (
                    np.inf if depth > offset else cost + second_best[pos - depth]
                )
                second_best[pos] = np.minimum(
                    np.minimum(second_best[pos], second_candidate),
                    np.maximum(current_best, candidate),
                )
                improved = np.flatnonzero(candidate < current_best)
                best[pos[improved]], backpointers[pos[improved]] = (
                    candidate[improved],
                    piece_nodes[improved],
                )

        on_path = np.zeros(len(codes), bool)
        pos = bounds[eligible + 1] - 1
        min_pos = starts[eligible]
        while len(pos):
            on_path[pos] = True
            pos = pos - self.node_lengths[backpointers[pos]]
            pos, min_pos = pos[pos >= min_pos], min_pos[pos >= min_pos]
        ends = np.flatnonzero(on_path)
        ids = build_list_array(
            np.searchsorted(ends, bounds), self.node_ids[backpointers[ends]]
        )
        return ids, best[bounds[1:] - 1], second_best[bounds[1:] - 1]
