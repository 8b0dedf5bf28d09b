"""Observed and scheduled headways against a brute-force computation on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from headway.operators import headways as H

UTC = dt.timezone.utc


def _ts(h, m, s=0, day=1):
    return dt.datetime(2026, 3, day, h, m, s, tzinfo=UTC)


def _passages(spark):
    # Stop S1 of route R, direction 0, over two days and an hour boundary; stop S2 with one passage only;
    # two passages at the same instant (ordered by trip_id); route Q shares stop S1 but is its own series.
    rows = [
        ("t1", dt.date(2026, 3, 1), 1, "S1", _ts(7, 55)),
        ("t2", dt.date(2026, 3, 1), 1, "S1", _ts(8, 5)),
        ("t3", dt.date(2026, 3, 1), 1, "S1", _ts(8, 7)),
        ("t4", dt.date(2026, 3, 1), 1, "S1", _ts(8, 7)),
        ("t1", dt.date(2026, 3, 2), 1, "S1", _ts(7, 58, day=2)),
        ("t1", dt.date(2026, 3, 1), 2, "S2", _ts(8, 0)),
        ("q1", dt.date(2026, 3, 1), 1, "S1", _ts(8, 6)),
        ("q2", dt.date(2026, 3, 1), 1, "S1", _ts(9, 6)),
    ]
    return spark.createDataFrame(rows, "trip_id string, service_date date, stop_sequence int, stop_id string, "
                                       "passed_at timestamp")


def _trips(spark):
    rows = [("t1", "R", 0), ("t2", "R", 0), ("t3", "R", 0), ("t4", "R", 0), ("q1", "Q", 0), ("q2", "Q", 0)]
    return spark.createDataFrame(rows, "trip_id string, route_id string, direction_id int")


def _events(spark):
    # t4 has no scheduled event on day 1 (an unscheduled run); the rest are every 15 minutes.
    rows = [
        ("t1", dt.date(2026, 3, 1), 1, "S1", "R", 0, _ts(7, 45)),
        ("t2", dt.date(2026, 3, 1), 1, "S1", "R", 0, _ts(8, 0)),
        ("t3", dt.date(2026, 3, 1), 1, "S1", "R", 0, _ts(8, 15)),
        ("t1", dt.date(2026, 3, 2), 1, "S1", "R", 0, _ts(7, 45, day=2)),
        ("t1", dt.date(2026, 3, 1), 2, "S2", "R", 0, _ts(7, 50)),
        ("q1", dt.date(2026, 3, 1), 1, "S1", "Q", 0, _ts(8, 0)),
        ("q2", dt.date(2026, 3, 1), 1, "S1", "Q", 0, _ts(9, 0)),
    ]
    return spark.createDataFrame(rows, "trip_id string, service_date date, stop_sequence int, stop_id string, "
                                       "route_id string, direction_id int, scheduled_at timestamp")


def _previous(df: pd.DataFrame, keys, order, values, prefix):
    """Brute force: for every row, the row just before it among rows of the same key."""
    out = []
    for _, r in df.iterrows():
        same = df
        for k in keys:
            same = same[same[k] == r[k]]
        before = same[same.apply(lambda o: tuple(o[c] for c in order) < tuple(r[c] for c in order), axis=1)]
        if len(before):
            p = before.sort_values(order).iloc[-1]
            out.append({**r.to_dict(), **{prefix + v: p[v] for v in values}})
        else:
            out.append({**r.to_dict(), **{prefix + v: None for v in values}})
    return pd.DataFrame(out)


def test_scheduled_event_headways_match_brute_force(spark):
    ev = _events(spark)
    got = H.scheduled_event_headways(ev).toPandas()
    want = _previous(ev.toPandas(), H.HEADWAY_KEYS, ["scheduled_at", "trip_id", "service_date", "stop_sequence"],
                     ["trip_id", "scheduled_at"], "p_")
    want["gap"] = [(a - b).total_seconds() if b is not None and not pd.isna(b) else None
                   for a, b in zip(want.scheduled_at, want.p_scheduled_at)]
    key = ["trip_id", "service_date", "stop_sequence"]
    m = got.merge(want, on=key, suffixes=("", "_w"))
    assert len(m) == len(want) == len(got)
    for _, r in m.iterrows():
        if r.gap is None or pd.isna(r.gap):
            assert pd.isna(r.scheduled_headway_seconds)
        else:
            assert float(r.scheduled_headway_seconds) == r.gap
            assert r.scheduled_prev_trip_id == r.p_trip_id


def test_observed_headways_match_brute_force(spark):
    trips = _trips(spark)
    sched = H.scheduled_event_headways(_events(spark))
    got = H.observed_headways(_passages(spark), trips, sched).toPandas()
    p = _passages(spark).join(trips, "trip_id").toPandas()
    want = _previous(p, H.HEADWAY_KEYS, ["passed_at", "trip_id", "service_date", "stop_sequence"],
                     ["trip_id", "passed_at"], "p_")
    want = want[want.p_trip_id.notna()]
    key = ["trip_id", "service_date", "stop_sequence"]
    m = got.merge(want, on=key, suffixes=("", "_w"))
    assert len(m) == len(want) == len(got)
    s = sched.toPandas().set_index(key)
    for _, r in m.iterrows():
        assert r.prev_trip_id == r.p_trip_id
        obs = (r.passed_at - r.p_passed_at).total_seconds()
        assert float(r.observed_headway_seconds) == obs
        k = (r.trip_id, r.service_date, r.stop_sequence)
        sch = s.scheduled_headway_seconds.get(k) if k in s.index else None
        if sch is None or pd.isna(sch) or float(sch) == 0:
            assert pd.isna(r.headway_ratio) and not r.bunched
        else:
            assert abs(r.headway_ratio - obs / float(sch)) < 1e-12
            assert r.bunched == (obs / float(sch) < H.DEFAULT_BUNCH_SHARE)
    # t4 passes at the same instant as t3: a zero gap, but with no scheduled event it is not flagged.
    t4 = got[got.trip_id == "t4"].iloc[0]
    assert float(t4.observed_headway_seconds) == 0 and not t4.bunched
    # t3 runs two minutes behind t2 against a fifteen-minute schedule: bunched.
    t3 = got[got.trip_id == "t3"].iloc[0]
    assert t3.prev_trip_id == "t2" and t3.bunched


def test_scheduled_stop_events_only_expand_given_dates(spark):
    cal = spark.createDataFrame(
        [("WK", True, True, True, True, True, True, True, dt.date(2026, 1, 1), dt.date(2026, 12, 31))],
        "service_id string, monday boolean, tuesday boolean, wednesday boolean, thursday boolean, "
        "friday boolean, saturday boolean, sunday boolean, start_date date, end_date date")
    cd = spark.createDataFrame([("WK", dt.date(2026, 3, 2), 2)], "service_id string, date date, exception_type int")
    trips = spark.createDataFrame([("t1", "R", 0, "WK")], "trip_id string, route_id string, direction_id int, "
                                                          "service_id string")
    st = spark.createDataFrame([("t1", 1, "S1", "08:00:00"), ("t1", 2, "S2", None), ("t1", 3, "S3", "25:10:00")],
                               "trip_id string, stop_sequence int, stop_id string, arrival_time string")
    st = st.withColumn("arrival_time", F.expr(
        "make_dt_interval(0, int(split(arrival_time, ':')[0]), int(split(arrival_time, ':')[1]), 0)"))
    dates = spark.createDataFrame([(dt.date(2026, 3, 1),), (dt.date(2026, 3, 2),), (dt.date(2026, 3, 3),)],
                                  "service_date date")
    got = H.scheduled_stop_events(trips, st, cal, cd, dates, "UTC").orderBy("service_date", "stop_sequence").collect()
    # 2 March is removed by exception; the untimed stop has no event; 25:10 runs into the next calendar day.
    assert [(r.service_date, r.stop_sequence) for r in got] == [
        (dt.date(2026, 3, 1), 1), (dt.date(2026, 3, 1), 3), (dt.date(2026, 3, 3), 1), (dt.date(2026, 3, 3), 3)]
    assert got[1].scheduled_at.timestamp() == dt.datetime(2026, 3, 2, 1, 10, tzinfo=UTC).timestamp()
