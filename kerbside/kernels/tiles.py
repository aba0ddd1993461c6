"""Per-partition kernels for one k-means iteration over spatial tiles.

A tile holds the latitudes, longitudes and trip counts of `TILE_SIZE` nearby points. Most tiles
have only one or two candidate centres, so an iteration computes a few distances per point
regardless of the number of zones, and still finds the exact nearest centre.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from kerbside.kernels.boxes import contenders

TILE_SIZE = 256
CHUNK_POINTS = 1 << 20
SUM_COLUMNS = ("n_trips", "lat", "lon", "cost", "n_changed")
_TILES_PER_BATCH = 128


def iter_point_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches of (lat, lon, n_trips) into 3-by-n arrays of about `CHUNK_POINTS` points."""
    buffer, n_points = [], 0
    for batch in batches:
        buffer.append(
            np.array([column.to_numpy() for column in batch.columns], dtype=float)
        )
        n_points += batch.num_rows
        if n_points >= CHUNK_POINTS:
            yield np.hstack(buffer)
            buffer, n_points = [], 0
    if n_points:
        yield np.hstack(buffer)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack points into tiles with Sort-Tile-Recursive: form latitude strips, then split them by longitude."""
    for points in iter_point_chunks(batches):
        n_points = points.shape[1]
        strip_size = TILE_SIZE * math.ceil(math.sqrt(n_points / TILE_SIZE))
        strips = np.split(
            np.argsort(points[0]), range(strip_size, n_points, strip_size)
        )
        order = np.concatenate(
            [strip[np.argsort(points[1, strip])] for strip in strips]
        )
        padded = points[:, np.pad(order, (0, -n_points % TILE_SIZE), mode="edge")]
        padded[2, n_points:] = 0
        tiles = padded.reshape(3, -1, TILE_SIZE).swapaxes(0, 1)
        yield pa.record_batch({"tile": [tile.tobytes() for tile in tiles]})


def sum_by_zone(
    batches: Iterator[pa.RecordBatch],
    is_packed: bool,
    maps: Sequence[np.ndarray],
    previous: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row holding the flattened `SUM_COLUMNS` for every zone of every map.

    `n_changed` counts the trips that the `previous` centres assigned to a different zone.
    """
    sums = [np.zeros((len(centres), len(SUM_COLUMNS))) for centres in maps]
    for tiles in _unpack_tiles(batches if is_packed else pack(batches)):
        low = tiles[:, :2].min(axis=2)
        high = tiles[:, :2].max(axis=2)
        weights = tiles[:, 2].ravel()
        moments = [
            weights,
            weights * tiles[:, 0].ravel(),
            weights * tiles[:, 1].ravel(),
        ]
        for centres, zone_sums in zip(maps, sums):
            labels, distance = _find_nearest_centres(tiles, low, high, centres)
            terms = [*moments, weights * distance * distance]
            if previous is not None:
                terms.append(
                    weights
                    * (labels != _find_nearest_centres(tiles, low, high, previous)[0])
                )
            for col_idx, term in enumerate(terms):
                zone_sums[:, col_idx] += np.bincount(labels, term, len(centres))
    if sums[0].any():
        yield pa.record_batch({"sums": [np.concatenate(sums).ravel()]})


def _unpack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TILES_PER_BATCH):
            packed = b"".join(batch["tile"].slice(start, _TILES_PER_BATCH).to_pylist())
            yield np.frombuffer(packed).reshape(-1, 3, TILE_SIZE)


def _find_nearest_centres(
    tiles: np.ndarray, low: np.ndarray, high: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre and the distance to it. Ties go to the lowest centre index."""
    candidate_mask = contenders(low, high, centres)

    def pop_candidate(tile_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centre_idx = candidate_mask[tile_idx].argmax(axis=1)
        candidate_mask[tile_idx, centre_idx] = False
        d_lat, d_lon = (
            tiles[tile_idx, axis] - centres[centre_idx, axis, None] for axis in (0, 1)
        )
        return centre_idx[:, None], np.sqrt(d_lat * d_lat + d_lon * d_lon)

    first_candidate, min_distance = pop_candidate(np.arange(len(tiles)))
    labels = np.repeat(first_candidate, TILE_SIZE, axis=1)
    while (tile_idx := np.flatnonzero(candidate_mask.any(axis=1))).size:
        centre_idx, distance = pop_candidate(tile_idx)
        labels[tile_idx] = np.where(
            distance < min_distance[tile_idx], centre_idx, labels[tile_idx]
        )
        min_distance[tile_idx] = np.minimum(distance, min_distance[tile_idx])
    return labels.ravel(), min_distance.ravel()
