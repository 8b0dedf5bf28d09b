"""Station roots by pointer doubling, including chains, missing parents and cycles."""

from headway.operators.stations import stop_station_roots


def test_roots_depths_and_cycles(spark):
    rows = [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "missing"),
            ("x", "y"), ("y", "x"), ("z", "x"), ("s", "s")]
    stops = spark.createDataFrame(rows, "stop_id string, parent_station string")
    got = {r.stop_id: (r.root_stop_id, r.depth) for r in stop_station_roots(stops).collect()}
    assert got == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("a", 3), "e": ("e", 0),
                   "x": (None, None), "y": (None, None), "z": (None, None), "s": (None, None)}
