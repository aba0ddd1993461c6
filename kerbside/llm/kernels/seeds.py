"""Spaced-seed hashing of word windows."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.kernels.arrays import mix64, split_batches
from kerbside.llm.kernels.words import NO_PUNCTUATION_TABLE, TokenisedTexts

# Right shifts applied to a seed hash to derive its Bloom filter bit indices.
FILTER_SHIFTS = (0, 12, 24, 36)
_WINDOWS_PER_BATCH = 16_384


def list_seeds(
    batches: Iterable[pa.RecordBatch], masks: Sequence[str], bloom: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Yield one row per window and mask that passes the optional Bloom filter, keeping all input columns but `text`.

    `seed` is the hash of the words at the mask's `#` positions. `words` holds the hashes of all words
    in the window, for verification.
    """
    masks_by_span = [
        (span, list(span_masks)) for span, span_masks in groupby(masks, len)
    ]
    for batch in split_batches(batches):
        words = TokenisedTexts(pc.utf8_lower(batch["text"]), NO_PUNCTUATION_TABLE)
        hashes = words.hashes().view(np.int64)
        for span, span_masks in masks_by_span:
            for offset in range(0, len(words) - span + 1, _WINDOWS_PER_BATCH):
                starts, seeds = _masked_hashes(
                    hashes[offset : offset + _WINDOWS_PER_BATCH + span - 1],
                    span_masks,
                    bloom,
                )
                if len(starts):
                    yield _build_seed_rows(
                        batch, words, hashes, seeds, offset + starts, span
                    )


def _masked_hashes(
    hashes: np.ndarray, masks: Sequence[str], bloom: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and seeds of the windows that pass the Bloom filter. Masks must have equal lengths."""
    span = len(masks[0])
    multipliers = mix64(np.arange(1, span + 1, dtype=np.uint64)).view(np.int64) | 1
    terms = [
        hashes[offset : len(hashes) - span + 1 + offset] * multiplier
        for offset, multiplier in enumerate(multipliers)
    ]
    starts, seeds = [], []
    for mask in masks:
        window_hashes = sum(term for term, char in zip(terms, mask) if char == "#")
        starts.append(
            np.arange(len(window_hashes))
            if bloom is None
            else _bloom_might_contain(window_hashes, bloom)
        )
        seeds.append(window_hashes[starts[-1]])
    return np.concatenate(starts), np.concatenate(seeds)


def _build_seed_rows(
    batch: pa.RecordBatch,
    words: TokenisedTexts,
    hashes: np.ndarray,
    seeds: np.ndarray,
    starts: np.ndarray,
    span: int,
) -> pa.RecordBatch:
    """Build the seed rows, dropping windows that cross a text boundary."""
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    in_bounds = starts + span <= words.bounds[text_idx + 1]
    starts, text_idx = starts[in_bounds], text_idx[in_bounds]
    windows = hashes[starts[:, None] + np.arange(span)].ravel()
    return pa.record_batch(
        {
            name: batch[name].take(text_idx)
            for name in batch.schema.names
            if name != "text"
        }
        | {
            "n_words": words.counts[text_idx].astype(np.int32),
            "start": (starts - words.bounds[text_idx]).astype(np.int32),
            "seed": seeds[in_bounds],
            "words": pa.ListArray.from_arrays(
                np.arange(len(starts) + 1, dtype=np.int32) * span, windows
            ),
        }
    )


def _bloom_might_contain(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    def is_set(bit_idx: np.ndarray) -> np.ndarray:
        return (
            bloom.take((bit_idx >> 3) & (len(bloom) - 1))
            >> (bit_idx.astype(np.uint8) & 7)
            & 1
        ).view(bool)

    candidate_idx = np.flatnonzero(is_set(seeds))
    for shift in FILTER_SHIFTS[1:]:
        candidate_idx = candidate_idx[is_set(seeds[candidate_idx] >> shift)]
    return candidate_idx
