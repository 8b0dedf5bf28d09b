"""Places on lines, found through boxes, against a comparison with every segment."""

import numpy as np
import pytest

from headway.operators.locate import Lines


def place_by_all_segments(lon, lat, x, y):
    ax, ay, dx, dy = lon[:-1], lat[:-1], np.diff(lon), np.diff(lat)
    length = np.sqrt(dx * dx + dy * dy)
    before = np.concatenate([[0], np.cumsum(length)])
    some = length > 0
    if not some.any():
        return 0.0, lon[0], lat[0]
    ax, ay, dx, dy, start, length = ax[some], ay[some], dx[some], dy[some], before[:-1][some], length[some]
    share = np.clip(((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy), 0, 1)
    i = np.argmin((x - (ax + share * dx)) ** 2 + (y - (ay + share * dy)) ** 2)
    return min((start[i] + share[i] * length[i]) / before[-1], 1.0), ax[i] + share[i] * dx[i], ay[i] + share[i] * dy[i]


def winding(rng, n):
    """A line of ``n`` vertices that turns a little at each, as roads do."""
    heading = np.cumsum(rng.normal(0, 0.3, n))
    return -122 + np.cumsum(np.cos(heading)) * 3e-4, 47 + np.cumsum(np.sin(heading)) * 3e-4


@pytest.mark.parametrize("seed", range(3))
def test_same_places_as_with_every_segment(seed):
    rng = np.random.default_rng(seed)
    lines = [winding(rng, n) for n in (1, 2, 3, 4, 5, 17, 64, 65, 1000, 3000)]
    out_and_back = winding(rng, 200)
    lines.append(tuple(np.concatenate([a, a[::-1]]) for a in out_and_back))           # every place is on it twice
    lines.append(tuple(np.repeat(a, 3) for a in winding(rng, 40)))                      # vertices written three times
    lines.append((np.full(5, -122.0), np.full(5, 47.0)))                                # no extent
    lines.append(tuple(np.round(a, 3) for a in winding(rng, 500)))                      # many equal distances
    angle = np.linspace(0, 2 * np.pi, 300)
    lines.append((np.cos(angle), np.sin(angle)))
    number, x, y = [], [], []
    for i, (lon, lat) in enumerate(lines):
        at = rng.integers(len(lon), size=60)
        off = rng.normal(size=(2, 60)) * rng.choice([0, 1e-9, 1e-4, 1e-2], 60)
        number += [i] * 62
        x += [*(lon[at] + off[0]), 0.0, 180.0]
        y += [*(lat[at] + off[1]), 0.0, -90.0]
    order = rng.permutation(len(x))
    number, x, y = np.array(number)[order], np.array(x)[order], np.array(y)[order]
    expected = np.array([place_by_all_segments(*lines[i], *p) for i, *p in zip(number, x, y)]).T
    assert np.array_equal(Lines(lines).place(number, x, y), expected)


def test_points_that_have_no_place():
    lines = Lines([(np.array([0.0, 1.0]), np.zeros(2))])
    got = lines.place(np.array([0, -1, 0, 0]), np.array([0.25, 0.5, np.nan, np.inf]), np.ones(4))
    assert got[:, 0].tolist() == [0.25, 0.25, 0.0] and np.isnan(got[:, 1:]).all()
    assert np.isnan(Lines([]).place(np.array([-1]), np.zeros(1), np.zeros(1))).all()
    assert lines.place(np.empty(0, int), np.empty(0), np.empty(0)).shape == (3, 0)
