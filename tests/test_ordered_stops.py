"""Stops placed in order: against all placements on a fine grid, on loops, and against stops placed one by one."""

import numpy as np
import pytest

from conftest import data_dir
from headway.operators.ordered_stops import place_in_order
from headway.plans.inputs import LatenessInputs
from headway.plans.schedule_jobs import ordered_stop_progress_job


def points_at(line: np.ndarray, fractions: np.ndarray) -> np.ndarray:
    along = np.concatenate([[0], np.cumsum(np.hypot(*np.diff(line, axis=0).T))])
    return np.stack([np.interp(fractions * along[-1], along, line[:, i]) for i in (0, 1)], axis=1)


def test_sums_match_the_best_placement_on_a_grid():
    rng = np.random.default_rng(3)
    grid = np.linspace(0, 1, 4001)
    for _ in range(150):
        line = np.cumsum(rng.normal(size=(rng.integers(2, 12), 2)), axis=0)
        stops = rng.normal(size=(rng.integers(1, 9), 2)) * 2 + line[rng.integers(len(line))]
        fractions = place_in_order(*line.T, *stops.T)
        assert (np.diff(fractions) >= 0).all() and fractions.min() >= 0 and fractions.max() <= 1
        found = ((points_at(line, fractions) - stops) ** 2).sum()
        least = np.zeros(len(grid))
        for stop in stops:
            least = np.minimum.accumulate(least + ((points_at(line, grid) - stop) ** 2).sum(axis=1))
        assert found <= least[-1] + 1e-9
        assert found >= least[-1] - 0.05 * len(stops)     # the grid is that coarse at most


def test_loops_crossings_and_ties():
    square = np.array([[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]], float)
    assert place_in_order(*square.T, np.array([0, 1, 0.0]), np.array([0, 1, 0.0])) == pytest.approx([0, 0.5, 1])
    assert place_in_order(*square.T, np.array([0, 0.0]), np.array([0, 0.0])) == pytest.approx([0, 1])
    assert place_in_order(*square.T, np.array([0.0]), np.array([0.0])) == pytest.approx([1])
    there_and_back = np.array([[0, 0], [2, 0], [0, 0]], float)
    assert place_in_order(*there_and_back.T, np.array([0.5, 1.5, 0.5]), np.zeros(3)) == pytest.approx([0.125, 0.375, 0.875])
    # Two stops served against the order of their nearest points meet halfway.
    assert place_in_order(np.array([0, 4.0]), np.zeros(2), np.array([3.0, 1.0]), np.zeros(2)) == pytest.approx([0.5, 0.5])
    assert place_in_order(np.array([1.0]), np.array([1.0]), np.array([3.0, 1.0]), np.zeros(2)).tolist() == [0, 0]
    assert place_in_order(np.ones(3), np.ones(3), np.array([3.0]), np.zeros(1)).tolist() == [0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trips_agree_where_stops_are_already_in_order(spark, scale):
    root = data_dir(scale)
    ordered = {(r.trip_id, r.stop_sequence): r for r in ordered_stop_progress_job(spark, root).collect()}
    alone = {(r.trip_id, r.stop_sequence): r for r in LatenessInputs(spark, root).placed_stops().collect()}
    assert ordered.keys() == alone.keys() and ordered
    trips = {}
    for key in sorted(alone):
        trips.setdefault(key[0], []).append(key)
    in_order = same = 0
    for keys in trips.values():
        before, after = ([rows[k].fraction for k in keys] for rows in (alone, ordered))
        assert after == sorted(after)
        if all(b > a for a, b in zip(before, before[1:])):
            in_order += 1
            same += np.allclose(before, after, atol=1e-9)
        if len(keys) > 2 and alone[keys[0]].stop_id == alone[keys[-1]].stop_id:
            assert after[0] < after[-1]
    assert same == in_order > 0
