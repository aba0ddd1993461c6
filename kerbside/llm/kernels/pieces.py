"""Minimiser-based splitting of texts into overlapping pieces, and removal of passages from texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kerbside.llm.kernels.arrays import (
    columns_to_numpy,
    mix64,
    concat_ranges,
    to_struct_array,
    find_runs,
    split_batches,
)
from kerbside.llm.kernels.words import TokenisedTexts

# Roles assigned to pieces whose minimiser hash (`head`) occurs more than once.
COMPARED, CROWDED, FURTHER_COPY = range(3)
_KEY_COLUMNS = ["doc", "variant"]


def list_pieces(
    batches: Iterable[pa.RecordBatch], window: int, head_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per piece, a run of windows sharing a minimiser. `anchor` is the minimiser's word offset in the piece."""
    for batch in split_batches(batches):
        words = TokenisedTexts(batch["text"])
        window_starts = words.window_starts(window)
        if not len(window_starts):
            continue
        ngram_hashes = _ngram_hashes(words.hashes(), head_words)
        anchors = _sliding_argmin(ngram_hashes, window - head_words + 1)[window_starts]
        run_starts, n_windows = find_runs(anchors)
        starts = window_starts[run_starts]
        anchors = anchors[run_starts]
        lengths = n_windows + window - 1
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1
        yield _build_keyed_batch(
            batch,
            text_idx,
            start=(starts - words.bounds[text_idx]).astype(np.int32),
            length=lengths.astype(np.int32),
            anchor=(anchors - starts).astype(np.int32),
            head=ngram_hashes[anchors].view(np.int64),
            digest=words.digests(starts, starts + lengths).view(np.int64),
        )


def assign_roles(
    batches: Iterable[pa.RecordBatch], max_group: int
) -> Iterator[pa.RecordBatch]:
    """Keep the pieces that may share a `head` and assign each a role. Rows must be sorted by head, digest and location.

    The first and last groups of a batch may continue in another task. A split group lies on the
    boundary of every batch that contains part of it, so it is consistently treated as `CROWDED`.
    """
    for batch in filter(len, batches):
        head, digest, *location = columns_to_numpy(
            batch, "head", "digest", *_KEY_COLUMNS, "start"
        )
        first_idx = np.repeat(*find_runs(head, digest))
        is_extra_copy = np.arange(len(batch)) - first_idx >= 2
        group_starts, group_sizes = find_runs(head)
        is_hot_key = (
            np.add.reduceat(~is_extra_copy, group_starts, dtype=np.int64) > max_group
        )
        is_hot_key[[0, -1]] = True
        roles = np.where(
            is_extra_copy,
            FURTHER_COPY,
            np.repeat(np.where(is_hot_key, CROWDED, COMPARED), group_sizes),
        )
        # A duplicate input row yields a piece at the same location as the first occurrence, whose result applies there.
        is_redundant = is_extra_copy & np.logical_and.reduce(
            [column == column[first_idx] for column in location]
        )
        keep_mask = (
            np.repeat(is_hot_key | (group_sizes > 1), group_sizes) & ~is_redundant
        )
        yield batch.drop_columns("digest").append_column(
            "role", pa.array(roles, pa.int8())
        ).filter(keep_mask)


def copy_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the text of each piece in a document's `pieces` column."""
    for batch, words, text_idx, pieces, starts, lengths in _iter_piece_batches(batches):
        texts = pa.array(words.phrases(starts, starts + lengths), pa.binary())
        yield _build_keyed_batch(
            batch,
            text_idx,
            **{name: pieces.field(name) for name in ("start", "anchor", "head")},
            text=texts,
        )


def list_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Explode each document's `pieces` into one row per window, with the window's digest."""
    for batch, words, text_idx, pieces, starts, lengths in _iter_piece_batches(batches):
        window_starts = concat_ranges(starts, lengths - window + 1)
        piece_idx = np.repeat(np.arange(len(starts)), lengths - window + 1)
        yield _build_keyed_batch(
            batch,
            text_idx[piece_idx],
            start=(window_starts - words.bounds[text_idx[piece_idx]]).astype(np.int32),
            head=pieces.field("head").take(piece_idx),
            digest=words.digests(window_starts, window_starts + window).view(np.int64),
        )


def build_passage_rows(
    pieces: pa.RecordBatch,
    piece_idx: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    removed: bool,
) -> pa.RecordBatch:
    """Convert piece-relative word ranges to passage rows with document-relative ranges."""
    offsets = pieces["start"].to_numpy()[piece_idx]
    starts = (starts + offsets).astype(np.int32)
    stops = (stops + offsets).astype(np.int32)
    return _build_keyed_batch(
        pieces,
        piece_idx,
        start=starts,
        stop=stops,
        removed=np.full(len(piece_idx), removed),
    )


def cut_passages(
    texts: pa.Array, passages: pa.ListArray, keep_layout: bool
) -> pa.StructArray:
    """Delete the passages flagged `removed` from each text, and count the words covered by any passage."""
    words = TokenisedTexts(texts)
    text_idx = words.owners()
    flat_passages = passages.flatten()
    offsets = np.repeat(
        words.bounds[:-1], passages.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (
        flat_passages.field(name).to_numpy() + offsets for name in ("start", "stop")
    )
    flagged = flat_passages.field("removed").to_numpy(zero_copy_only=False)
    repeated = _coverage_mask(starts, stops, len(words))
    removed = _coverage_mask(starts[flagged], stops[flagged], len(words))

    run_starts, lengths = find_runs(text_idx, removed)
    run_removed = removed[run_starts]
    last_word_idx = run_starts + lengths - 1
    source, byte_starts = (
        (words.raw, words.origins) if keep_layout else (words.spaced, words.edges + 1)
    )
    byte_stops = byte_starts[last_word_idx] + words.sizes()[last_word_idx]
    parts = [
        source[start:stop]
        for start, stop in zip(
            byte_starts[run_starts[~run_removed]].tolist(),
            byte_stops[~run_removed].tolist(),
        )
    ]
    cleaned = [
        b" ".join(parts[start:stop])
        for start, stop in pairwise(
            np.searchsorted(run_starts[~run_removed], words.bounds)
        )
    ]

    span_starts = (run_starts - words.bounds[text_idx[run_starts]])[run_removed].astype(
        np.int32
    )
    spans = to_struct_array(
        start=span_starts, stop=span_starts + lengths[run_removed].astype(np.int32)
    )
    return to_struct_array(
        text=pa.array(cleaned, pa.binary()),
        n_words=words.counts,
        n_repeated=np.bincount(text_idx[repeated], minlength=len(texts)),
        n_removed=np.bincount(text_idx[removed], minlength=len(texts)),
        removed_spans=pa.ListArray.from_arrays(
            np.searchsorted(run_starts[run_removed], words.bounds).astype(np.int32),
            spans,
        ),
    )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:-1]
        > 0
    )


def _iter_piece_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in split_batches(batches):
        words = TokenisedTexts(batch["text"])
        pieces = batch["pieces"].flatten()
        text_idx = np.repeat(
            np.arange(len(batch)), batch["pieces"].value_lengths().to_numpy()
        )
        starts = pieces.field("start").to_numpy() + words.bounds[text_idx]
        yield batch, words, text_idx, pieces, starts, pieces.field("length").to_numpy()


def _build_keyed_batch(
    batch: pa.RecordBatch, row_idx: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_idx) for name in _KEY_COLUMNS} | columns
    )


def _ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    acc = np.zeros(len(hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        acc *= np.uint64(0x9E3779B97F4A7C15)
        acc += hashes[offset : offset + len(acc)]
    return mix64(acc)


def _sliding_argmin(values: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing only the upper 32 bits."""
    minima = (values >> 32 << 32) | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while step := min(covered, window - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)
