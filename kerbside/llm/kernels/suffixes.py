"""Duplicate passage detection within one block of a sparse suffix array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kerbside.llm.kernels.arrays import columns_to_numpy, find_runs
from kerbside.llm.kernels.pieces import build_passage_rows
from kerbside.llm.kernels.words import TokenisedTexts


def repeats_by_suffixes(
    pieces: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated passages of at least `window` words, flagging all but the first occurrence as `removed`."""
    doc, variant, start, anchors = columns_to_numpy(
        pieces, "doc", "variant", "start", "anchor"
    )
    location_ranks = _dense_ranks(doc, variant, start + anchors)
    left_context, suffixes = _extract_contexts(
        TokenisedTexts(pieces["text"]), anchors, window
    )
    max_anchor = left_context.shape[1]

    # Column `max_anchor - step` represents the window that starts `step` words before the anchor.
    first_mask, duplicate_mask = np.zeros((2, len(pieces), max_anchor + 1), bool)
    order, lcp = build_suffix_and_lcp_arrays(suffixes)
    for step in range(max_anchor + 1):
        if step:
            order, lcp = extend_left(order, lcp, left_context[order, -step])
        group_starts = np.flatnonzero(lcp < window)
        group_sizes = np.diff(group_starts, append=len(order))
        is_duplicate = location_ranks[order] > np.repeat(
            np.minimum.reduceat(location_ranks[order], group_starts), group_sizes
        )
        duplicate_mask[order, max_anchor - step] = is_duplicate
        first_mask[order, max_anchor - step] = (
            np.repeat(group_sizes > 1, group_sizes) & ~is_duplicate
        )

    for window_mask, removed in ((first_mask, False), (duplicate_mask, True)):
        piece_idx, columns = np.nonzero(
            np.diff(window_mask, prepend=False, append=False)
        )
        offsets = columns - max_anchor + anchors[piece_idx]
        yield build_passage_rows(
            pieces, piece_idx[::2], offsets[::2], offsets[1::2] + window - 1, removed
        )


def build_suffix_and_lcp_arrays(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the length of each suffix's longest common prefix (LCP) with its predecessor."""
    order = np.argsort(
        suffixes.astype(">u4", order="C").view(f"V{4 * suffixes.shape[1]}").ravel()
    )
    matches = np.logical_and.accumulate(
        suffixes[order[1:]] == suffixes[order[:-1]], axis=1
    )
    return order, np.append(0, matches.sum(axis=1))


def extend_left(
    order: np.ndarray, lcp: np.ndarray, preceding_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend one word to each suffix and update the order and LCP array.

    Each run of matching suffixes is regrouped by the prepended word. The LCP of newly adjacent suffixes
    is the range minimum between them plus one, so an intervening suffix never causes a missed match.
    """
    keys = (np.cumsum(lcp == 0) << 32) + preceding_words
    permutation = np.argsort(keys, kind="stable")
    match_idx = np.flatnonzero(keys[permutation[1:]] == keys[permutation[:-1]])
    range_bounds = (
        np.column_stack([permutation[match_idx], permutation[match_idx + 1]]).ravel()
        + 1
    )
    extended_lcp = np.zeros_like(lcp)
    extended_lcp[match_idx + 1] = (
        np.minimum.reduceat(np.append(lcp, 0), range_bounds)[::2] + 1
    )
    return order[permutation], extended_lcp


def _extract_contexts(
    words: TokenisedTexts, anchors: np.ndarray, window: int
) -> list[np.ndarray]:
    """Return the left context and suffix at each anchor. Each row is padded with a unique sentinel that no other row matches."""
    symbols, vocabulary = words.dictionary()
    starts = words.bounds[:-1, None]
    stops = words.bounds[1:, None]
    positions = starts + anchors[:, None] + np.arange(-anchors.max(), window)
    padding = len(vocabulary) + np.arange(len(anchors), dtype=np.int32)[:, None]
    context = np.where(
        (positions >= starts) & (positions < stops),
        symbols.take(positions, mode="clip"),
        padding,
    )
    return np.hsplit(context, [anchors.max()])


def _dense_ranks(*columns: np.ndarray) -> np.ndarray:
    order = np.lexsort(columns[::-1])
    ranks = np.empty_like(order)
    ranks[order] = np.repeat(*find_runs(*(column[order] for column in columns)))
    return ranks
