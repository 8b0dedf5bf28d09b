"""Copies of a ping are removed by comparing only pings whose id is repeated."""

from __future__ import annotations

import pytest

from headway.operators import lateness as L

ROWS = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (None, "e"), (None, "e"), (4, None)]


@pytest.fixture
def pings(spark):
    return spark.createDataFrame(ROWS, "ping_id long, trip_id string")


def test_only_repeated_ids_are_compared(pings):
    once, repeated = L.split_by_repetition(pings)
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (4, None)]
    assert sorted(map(tuple, repeated.collect()), key=str) == sorted(ROWS[1:7], key=str)


def test_all_pings_are_compared_when_too_many_ids_are_repeated(pings):
    once, repeated = L.split_by_repetition(pings, max_ids=2)
    assert once is None and repeated.count() == len(ROWS)


def test_copies_count_once(pings):
    got = L.stored_pings_once(pings, ["ping_id", "trip_id"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted(set(ROWS), key=str)
