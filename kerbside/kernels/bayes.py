"""Naive Bayes demand scoring, and event-time replay of interleaved trips and requests.

`likelihood` and `score` use only arithmetic operators, so they accept both Spark columns and
NumPy arrays and give bit-identical results.
"""

import numpy as np
import pyarrow as pa

EVENTS_AT_ONCE = 8192


def likelihood(n_with_value, n_trips, cardinality, alpha):
    """Return the additively smoothed fraction of a zone's trips with a given feature value."""
    return (n_with_value + alpha) / (n_trips + alpha * cardinality)


def score(n_trips, n_total, n_at_time, n_times, n_on_day, n_days, alpha):
    """Return a zone's unnormalised posterior: its unsmoothed prior times the time and day likelihoods."""
    time_likelihood = likelihood(n_at_time, n_trips, n_times, alpha)
    return (
        n_trips
        / n_total
        * time_likelihood
        * likelihood(n_on_day, n_trips, n_days, alpha)
    )


def replay_events(events: pa.Table, profiles: pa.Table, alpha: float) -> pa.Table:
    """Predict the best zone for each request in `events`, using the `profiles` counts plus all preceding trips."""
    profiles = profiles.sort_by("zone_id")
    zone_ids = profiles["zone_id"].to_numpy()
    zone_totals = np.array([profiles["n_trips"].to_numpy()])
    # Row 0 is a sentinel for a slot or day that no trip can have.
    by_slot, by_day = (
        np.pad(profiles[name].to_pylist(), ((0, 0), (1, 0))).T
        for name in ("by_slot", "by_day")
    )

    events = events.sort_by([("moment", "ascending"), ("is_request", "ascending")])
    schema = pa.schema(
        {
            "request_id": "int64",
            "n_known": "int64",
            "zone_id": "int64",
            "score": "float64",
        }
    )
    result_batches = []
    for batch in events.to_batches(EVENTS_AT_ONCE):
        is_request = batch["is_request"].to_numpy(zero_copy_only=False)
        zone_id, slot, day = (
            batch[name].fill_null(0).to_numpy()
            for name in ("zone_id", "time_slot", "day_no")
        )
        zone_idx = np.searchsorted(zone_ids, zone_id)
        n_trips, _ = _accumulate_counts(
            zone_totals, np.zeros_like(slot), zone_idx, is_request
        )
        n_known = n_trips.sum(axis=1)
        feature_counts = (
            *_accumulate_counts(by_slot, slot, zone_idx, is_request),
            *_accumulate_counts(by_day, day, zone_idx, is_request),
        )
        scores = score(n_trips, n_known.clip(min=1)[:, None], *feature_counts, alpha)

        requests = batch.filter(is_request)
        null_mask = np.logical_or(
            requests["time_slot"].is_null(), requests["day_no"].is_null()
        )
        predictions = [
            pa.array(values, mask=null_mask)
            for values in (zone_ids[scores.argmax(axis=1)], scores.max(axis=1))
        ]
        result_batches.append(
            pa.record_batch([requests["id"], n_known, *predictions], schema=schema)
        )
    return pa.Table.from_batches(result_batches, schema)


def _accumulate_counts(
    counts: np.ndarray, values: np.ndarray, zone_idx: np.ndarray, is_request: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add the trips to the value-by-zone `counts` in place and return the state as of each request.

    Returns, per request, the per-zone counts of the requested value and the number of distinct
    values seen so far, or 1 before the first trip.
    """
    n_zones = counts.shape[1]
    counts_at_request = np.empty((is_request.sum(), n_zones), dtype=counts.dtype)
    cardinality = np.full(len(values), counts.any(axis=1).sum())
    for value in np.unique(values):
        has_value = values == value
        trip_idx = np.flatnonzero(has_value & ~is_request)
        if trip_idx.size and not counts[value].any():
            cardinality[trip_idx[0] :] += 1
        cumulative_requests = np.cumsum(has_value & is_request)
        interval_counts = np.bincount(
            cumulative_requests[trip_idx] * n_zones + zone_idx[trip_idx],
            minlength=(cumulative_requests[-1] + 1) * n_zones,
        )
        running_counts = counts[value] + interval_counts.reshape(-1, n_zones).cumsum(
            axis=0
        )
        counts_at_request[has_value[is_request]] = running_counts[:-1]
        counts[value] = running_counts[-1]
    return counts_at_request, cardinality.clip(min=1)[is_request, None]
