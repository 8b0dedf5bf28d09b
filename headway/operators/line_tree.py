"""The nearest segment of a line for many points, found through trees of bounding boxes.

The segments of every line are taken together in runs of ``FAN_OUT``, these runs again, and so on up to one box
per line. A batch of points, each with its own line, goes down all trees at once. On each level a point leaves out the boxes
that are farther away than a vertex it has already seen, so it is compared with a few boxes per level and
the segments of a few runs, however long its line is. The boxes left always hold the nearest segment.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 4
#: Degrees by which a box may lie beyond the nearest vertex and still be searched: more than rounding can amount to.
SLACK = 1e-9


class LineTree:
    """Trees over lines given as ``(ax, ay, dx, dy)`` arrays of their segments, in order; a line may have none."""

    def __init__(self, lines: list[np.ndarray]):
        self.segments = np.concatenate([np.empty((4, 0)), *lines], axis=1)
        ax, ay, dx, dy = self.segments
        low, high = np.minimum([ax, ay], [ax + dx, ay + dy]), np.maximum([ax, ay], [ax + dx, ay + dy])
        line_starts = np.cumsum([0, *(line.shape[1] for line in lines)])
        first_segment = np.arange(len(ax) + 1)
        self.levels = []
        while len(ax) and (not self.levels or np.diff(line_starts).max() > 1):
            groups = -(-np.diff(line_starts) // FAN_OUT)
            group_starts = np.concatenate([[0], np.cumsum(groups)])
            first = np.repeat(line_starts[:-1] - FAN_OUT * group_starts[:-1], groups) + FAN_OUT * np.arange(group_starts[-1])
            low, high = np.minimum.reduceat(low, first, axis=1), np.maximum.reduceat(high, first, axis=1)
            first = np.append(first, line_starts[-1])
            first_segment = first_segment[first]
            middle = (first_segment[:-1] + first_segment[1:]) // 2
            self.levels.insert(0, (first, *low, *high, ax[middle], ay[middle]))
            line_starts = group_starts
        self.roots = line_starts[:-1]

    def nearest(self, line: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the segment nearest to each point, the first one on a tie, and how far along it (0 to 1) the closest place is.

        Segments are numbered through all lines. Coordinates must be finite, and every point's line must have a segment.
        """
        point, node, starts = np.arange(len(x)), self.roots[line], np.arange(len(x))
        reach = np.full(len(x), np.inf)
        for first, west, south, east, north, at_x, at_y in self.levels:
            px, py = x[point], y[point]
            seen = np.hypot(px - at_x[node], py - at_y[node])
            reach = np.minimum(reach, np.minimum.reduceat(seen, starts) + SLACK)
            away_x = np.maximum(np.maximum(west[node] - px, px - east[node]), 0)
            away_y = np.maximum(np.maximum(south[node] - py, py - north[node]), 0)
            near = np.hypot(away_x, away_y) <= reach[point]
            point, node = point[near], node[near]
            children = first[node + 1] - first[node]
            ends = np.cumsum(children)
            node = np.arange(ends[-1]) + np.repeat(first[node] - ends + children, children)
            point = np.repeat(point, children)
            starts = np.flatnonzero(np.diff(point, prepend=-1))
        px, py = x[point], y[point]
        ax, ay, dx, dy = (a[node] for a in self.segments)
        share = np.clip(((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy), 0, 1)
        away = (px - (share * dx + ax)) ** 2 + (py - (share * dy + ay)) ** 2
        hits = np.flatnonzero(away == np.minimum.reduceat(away, starts)[point])
        hits = hits[np.diff(point[hits], prepend=-1) > 0]
        return node[hits], share[hits]
