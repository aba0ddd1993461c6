"""Compute SimHash fingerprints and link near-duplicates within each grid cell."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from kerbside.llm.kernels.arrays import (
    columns_to_numpy,
    concat_ranges,
    find_runs,
    rebatch_by_key,
)
from kerbside.llm.kernels.words import LOWER_CASE_TABLE, TokenisedTexts

TILE_KEYS = ("cell", "grid", "tile")
_BLOCK_ROWS = 65_536
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(texts: pa.Array, shingle_words: int) -> pa.Array:
    tokens = TokenisedTexts(texts, LOWER_CASE_TABLE)
    n_shingles = np.maximum(tokens.counts - shingle_words + 1, tokens.counts > 0)
    doc_idx = np.repeat(np.arange(len(texts)), n_shingles)
    starts = concat_ranges(tokens.bounds[:-1], n_shingles)
    shingle_hashes = tokens.digests(
        starts, np.minimum(starts + shingle_words, tokens.bounds[doc_idx + 1])
    )
    # Per-byte histograms take 8 passes over the shingles, whereas counting each bit would take 64.
    bit_counts = [
        np.bincount(doc_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in shingle_hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def link_within_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link each tile's fingerprints by Hamming distance, emitting at most one edge per row instead of one per pair."""
    for batch in rebatch_by_key(batches, TILE_KEYS, _BLOCK_ROWS):
        points, fingerprints = (
            column.view(np.uint64)
            for column in columns_to_numpy(batch, "point", "fingerprint")
        )
        nodes, node_idx = np.unique(fingerprints.view(np.int64), return_inverse=True)
        roots = np.arange(len(nodes))
        tile_starts, tile_sizes = find_runs(*columns_to_numpy(batch, *TILE_KEYS))
        tile_ends = np.repeat(tile_starts + tile_sizes, tile_sizes)
        row_idx = np.arange(len(batch))
        for offset in range(1, tile_sizes.max()):
            row_idx = row_idx[row_idx + offset < tile_ends[row_idx]]
            candidates = row_idx[
                np.bitwise_count(points[row_idx] ^ points[row_idx + offset])
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            roots = _union_sets(roots, node_idx[matches], node_idx[matches + offset])
        non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_root_idx], "other": nodes[roots[non_root_idx]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). On entry and exit, `roots` maps each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
