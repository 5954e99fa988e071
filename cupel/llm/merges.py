"""Exact byte-pair encoding (BPE) merges: lowest-ranked pair first, ties broken left to right."""

import heapq

import numpy as np
import pyarrow as pa

from cupel.llm.batches import to_list_array, lengths_to_offsets

# Up to this many symbols, scanning all pairs after every merge is cheaper than keeping a heap.
_MAX_SCAN_SYMBOLS = 64


class MergeTable:
    """A BPE merge table built from (left id, right id, merged id) rows ordered by rank."""

    def __init__(self, rows: np.ndarray) -> None:
        keys = _pair_keys(rows[:, 0], rows[:, 1])
        self._no_rank = len(rows)
        self._merged = rows[:, 2].astype(np.int32)
        self._ranks = np.append(np.argsort(keys), self._no_rank).astype(np.int32)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the token ids of each piece, given flattened ``symbols`` and piece ``lengths``."""
        symbols = symbols.copy()
        starts = lengths_to_offsets(lengths)[:-1]
        merged_lengths = lengths.copy()
        self._merge_short(symbols, starts, merged_lengths)
        for piece in np.flatnonzero(lengths > _MAX_SCAN_SYMBOLS):
            piece_symbols = symbols[starts[piece] :][: lengths[piece]]
            tokens = self._merge_long(piece_symbols)
            piece_symbols[: len(tokens)], merged_lengths[piece] = tokens, len(tokens)
        return to_list_array(
            symbols[
                np.arange(len(symbols)) < np.repeat(starts + merged_lengths, lengths)
            ],
            merged_lengths,
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], self._no_rank
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short pieces in place, batched by length in a matrix that loses a column per merge."""
        max_width = min(lengths.max(initial=1), _MAX_SCAN_SYMBOLS)
        pieces = np.zeros(0, np.int64)
        tokens = np.zeros((0, max_width), np.int32)
        ranks = np.zeros((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_pieces = np.flatnonzero(lengths == width)
            new_tokens = symbols[starts[new_pieces, None] + np.arange(width)]
            pieces = np.concatenate([pieces, new_pieces])
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._rank(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            is_done = ranks.min(axis=1, initial=self._no_rank) == self._no_rank
            symbols[starts[pieces[is_done], None] + np.arange(width)] = tokens[is_done]
            lengths[pieces[is_done]] = width
            if width > 1:
                pieces = pieces[~is_done]
                tokens, ranks = self._merge_best(tokens[~is_done], ranks[~is_done])

    def _merge_best(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(tokens))
        merge_pos = ranks.argmin(axis=1)
        merged = self._merged[ranks[rows, merge_pos]]
        is_before = np.arange(ranks.shape[1]) < merge_pos[:, None]
        tokens = np.where(is_before, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        tokens[rows, merge_pos] = merged
        for pair in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((pair >= 0) & (pair < ranks.shape[1]))
            ranks[row, pair[row]] = self._rank(
                tokens[row, pair[row]], tokens[row, pair[row] + 1]
            )
        return tokens, ranks

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one piece in O(n log n) using a doubly linked list and a min-heap of pairs."""
        tokens, end = symbols.copy(), len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [*self._rank(tokens[:-1], tokens[1:]).tolist(), self._no_rank]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks))
        while heap[0][0] != self._no_rank:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed], ranks[removed] = (
                self._merged[rank],
                -1,
                self._no_rank,
            )
            next_pos[pos], prev_pos[next_pos[removed]], ranks[pos] = (
                next_pos[removed],
                pos,
                self._no_rank,
            )
            for pair in (prev_pos[pos], pos):
                if pair >= 0 and next_pos[pair] < end:
                    ranks[pair] = int(self._rank(tokens[pair], tokens[next_pos[pair]]))
                    heapq.heappush(heap, (ranks[pair], pair))
        return tokens[tokens >= 0]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right
