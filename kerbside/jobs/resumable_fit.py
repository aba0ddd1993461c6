"""K-means zone fitting that checkpoints every iteration, so a long run can resume after an interruption."""

from collections.abc import Iterator
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, xxhash64

from kerbside.errors import ModelError
from kerbside.operators.kmeans import (
    DEFAULT_ITERATIONS,
    DEFAULT_NUM_ZONES,
    PointSet,
    point_set,
)
from kerbside.operators.seeding import select_first_seeds
from kerbside.operators.zone_map import ZoneMap
from kerbside.sources.files import Folder


class Iteration(NamedTuple):
    """One k-means assignment and update step. `cost` is measured before the update, and `centres` after it."""

    number: int
    cost: float
    n_occupied: int
    n_changed: int
    max_shift: float
    centres: list[list[float]]

    @property
    def is_fixed_point(self) -> bool:
        """Whether the fit has converged, so every later iteration would be identical to this one."""
        return self.n_changed == 0 and self.max_shift == 0


def fit_resumably(
    pickups: DataFrame,
    path: str,
    k: int = DEFAULT_NUM_ZONES,
    iterations: int = DEFAULT_ITERATIONS,
) -> Iterator[Iteration]:
    """Yield every iteration of the standard k-means fit, reusing any checkpoints under `path`.

    Raises `ModelError` if the checkpoints were created with different parameters or input trips.
    """
    folder = Folder(pickups.sparkSession, path)
    zones = select_first_seeds(pickups, k)
    n_trips, checksum = pickups.agg(
        count("*"), bit_xor(xxhash64("trip_id", "lat", "lon"))
    ).first()
    parameters = {
        "k": k,
        "iterations": iterations,
        "n_trips": n_trips,
        "trips_checksum": checksum,
    }

    previous_zones = result = points = None
    with ExitStack() as stack:
        for number in range(1, iterations + 1):
            file_name = f"iteration-{number:04d}.json"
            if folder.exists(file_name):
                result = _read_iteration(folder, file_name, parameters)
            else:
                if result and result.is_fixed_point:
                    result = result._replace(number=number)
                else:
                    points = points or stack.enter_context(point_set(pickups))
                    result = _run_iteration(points, number, zones, previous_zones)
                folder.create_json(
                    file_name, {"parameters": parameters, "iteration": result._asdict()}
                )
            yield result
            previous_zones, zones = zones, ZoneMap.numbered(result.centres)


def _run_iteration(
    points: PointSet, number: int, zones: ZoneMap, previous: ZoneMap | None
) -> Iteration:
    (assignment,) = points.assign([zones], previous)
    new_zones = assignment.moved()
    n_changed = (
        int(assignment.n_trips.sum()) if previous is None else assignment.n_changed
    )
    max_shift = zones.longest_shift(new_zones)
    return Iteration(
        number,
        assignment.cost,
        assignment.n_occupied,
        n_changed,
        max_shift,
        new_zones.centres.tolist(),
    )


def _read_iteration(folder: Folder, file_name: str, parameters: dict) -> Iteration:
    checkpoint = folder.read_json(file_name)
    if checkpoint["parameters"] != parameters:
        raise ModelError(
            f"{folder.path} holds a fit made with {checkpoint['parameters']}, not {parameters}"
        )
    return Iteration(**checkpoint["iteration"])
