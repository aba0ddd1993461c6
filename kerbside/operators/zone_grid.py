"""A spatial grid index that prunes each row's candidate zone centres before distances are computed."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, when

from kerbside.functions.numeric import nested_literal, with_pushdown_barrier

CELLS_PER_AXIS = 56
_EXTENT = 1e4
_OVERLAP = 1e-9


def find_candidate_centres(
    centres: np.ndarray, mask_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Column:
    """Return the ascending indices into `centres` of the candidates for the row's `lat` and `lon`.

    `mask_fn` maps the lower and upper corners of all cells to a cells-by-centres mask. Cells are
    small near the centres and grow with distance, so the grid can cover the globe. Rows outside it
    get all centres. The lookup table is inlined as a literal, which avoids a join and a shuffle.
    """
    unique_centres = np.unique(centres, axis=0)
    origin = np.median(unique_centres, axis=0)
    spread = 2 * np.median(np.abs(unique_centres - origin), axis=0)
    scale = np.where(spread > 0, spread, 1.0)

    # `_offset_to_cell_index` maps each axis to (-1, 1) and bins it evenly. Invert that mapping to get the cell edges.
    bin_edges = np.linspace(-1, 1, CELLS_PER_AXIS + 1)[1:-1]
    edges = (
        origin
        + scale * np.r_[-_EXTENT, bin_edges / (1 - np.abs(bin_edges)), _EXTENT][:, None]
    )
    # Cells overlap slightly, so a row rounded into an adjacent cell is still within that cell's bounds.
    overlap = _OVERLAP * (np.abs(edges) + scale)
    mask = mask_fn(
        _build_cell_corners((edges - overlap)[:-1]),
        _build_cell_corners((edges + overlap)[1:]),
    )
    candidates_by_cell = [np.flatnonzero(row).tolist() for row in mask] + [
        list(range(len(centres)))
    ]

    lat_offset, lon_offset = (
        (col(name) - origin[axis]) / scale[axis]
        for axis, name in enumerate(("lat", "lon"))
    )
    in_bounds = (F.abs(lat_offset) <= _EXTENT) & (F.abs(lon_offset) <= _EXTENT)
    cell_idx = when(
        in_bounds,
        _offset_to_cell_index(lat_offset) * CELLS_PER_AXIS
        + _offset_to_cell_index(lon_offset),
    ).otherwise(len(mask))
    return with_pushdown_barrier(
        get(nested_literal(candidates_by_cell, "array<array<int>>"), cell_idx)
    )


def _build_cell_corners(edges: np.ndarray) -> np.ndarray:
    return np.stack(np.meshgrid(*edges.T, indexing="ij"), axis=-1).reshape(-1, 2)


def _offset_to_cell_index(offset: Column) -> Column:
    return ((offset / (1 + F.abs(offset)) + 1) * (CELLS_PER_AXIS / 2)).cast("int")
