"""A compressed FM-index over the words of one shard, with vectorised multi-pattern search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kerbside.llm.kernels.arrays import concat_ranges
from kerbside.llm.kernels.pieces import build_passage_rows
from kerbside.llm.kernels.words import TokenisedTexts


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._blocks = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(self._blocks)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[block_idx] + np.bitwise_count(
            self._blocks[block_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree balanced by symbol frequency, so its size is close to the entropy of the sequence."""

    def __init__(self, sequence: np.ndarray, cum_counts: np.ndarray):
        """Build the tree. `cum_counts[s]` is the number of entries less than `s`, for `s` up to the last symbol + 1."""
        self._levels = []
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        while len(low):
            split = np.clip(
                np.searchsorted(cum_counts, (cum_counts[low] + cum_counts[high]) // 2),
                low + 1,
                high - 1,
            )
            sizes = cum_counts[high] - cum_counts[low]
            offsets = np.cumsum(sizes) - sizes
            goes_right = sequence >= np.repeat(split, sizes)
            bits = RankBitVector(goes_right)
            # The next level stores all left children followed by all right children, excluding leaves.
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            self._levels.append(
                (
                    bits,
                    offsets,
                    bits.rank(offsets),
                    split,
                    np.where(is_internal, np.cumsum(is_internal) - 1, -1),
                )
            )
            sequence = np.concatenate(
                [sequence.compress(~goes_right), sequence.compress(goes_right)]
            )
            sequence = sequence[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low, high = low[is_internal], high[is_internal]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before each of `positions[:, i]`."""
        ranks = np.empty_like(positions)
        active = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        for bits, offsets, ones_before, split, children in self._levels:
            ones = bits.rank(offsets[node] + positions) - ones_before[node]
            goes_right = symbols >= split[node]
            positions = np.where(goes_right, ones, positions - ones)
            node = children[node + goes_right * len(split)]
            if len(done := np.flatnonzero(node < 0)):
                ranks[:, active[done]] = positions.take(done, axis=1)
                pending = np.flatnonzero(node >= 0)
                active = active[pending]
                node = node[pending]
                symbols = symbols[pending]
                positions = positions.take(pending, axis=1)
            if not len(active):
                break
        return ranks


class FMIndex:
    """An index storing the Burrows-Wheeler transform in a wavelet tree. The texts and suffix array are not retained."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        """Index the texts delimited by `bounds`. Symbols start at 1 because 0 is the end-of-text sentinel."""
        text = np.insert(symbols, bounds[1:], 0)
        self._smaller = np.append(0, np.cumsum(np.bincount(text, minlength=2)))
        self._tree = WaveletTree(text[_build_suffix_array(text) - 1], self._smaller)

    def matching_statistics(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray, times: int
    ) -> np.ndarray:
        """For each range of `symbols`, return the length of its longest suffix with at least `times` matches in the index."""
        lengths = np.zeros(len(stops), np.int64)
        active = np.flatnonzero(stops > starts)
        intervals = np.repeat([[0], [self._smaller[-1]]], len(active), axis=1)
        while len(active):
            position = stops[active] - lengths[active] - 1
            intervals = self._smaller[symbols[position]] + self._tree.rank(
                symbols[position], intervals
            )
            is_match = intervals[1] - intervals[0] >= times
            lengths[active[is_match]] += 1
            pending = np.flatnonzero(is_match & (position > starts[active]))
            active = active[pending]
            intervals = intervals.take(pending, axis=1)
        return lengths


def repeats_by_backward_search(
    pieces: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Search the pieces against their own FM-index and yield repeated passages of at least `window` words.

    Every piece matches itself, so a repeat needs at least two occurrences. A backward search from the end
    of a piece resolves all windows within its match; the remaining windows are searched individually.
    """
    words = TokenisedTexts(pieces["text"])
    symbols = words.dictionary()[0] + 1
    index = FMIndex(symbols, words.bounds)
    piece_starts = words.bounds[:-1]
    piece_stops = words.bounds[1:]
    suffix_lengths = index.matching_statistics(
        symbols, piece_starts, piece_stops, times=2
    )

    n_unresolved = words.counts - np.maximum(suffix_lengths, window)
    piece_idx = np.repeat(np.arange(len(pieces)), n_unresolved)
    stops = concat_ranges(piece_starts + window, n_unresolved)
    lengths = np.append(
        suffix_lengths,
        index.matching_statistics(symbols, stops - window, stops, times=2),
    )
    piece_idx = np.append(np.arange(len(pieces)), piece_idx)
    stops = np.append(piece_stops, stops) - piece_starts[piece_idx]
    is_repeat = lengths >= window
    yield build_passage_rows(
        pieces,
        piece_idx[is_repeat],
        (stops - lengths)[is_repeat],
        stops[is_repeat],
        removed=True,
    )


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Sentinels get unique ranks, so the longest text bounds the number of rounds."""
    sentinel_ranks = np.cumsum(text == 0)
    ranks = np.where(text == 0, sentinel_ranks, text + sentinel_ranks[-1])
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if ranks[order[-1]] == len(text):
            return order
        prefix_length *= 2
