"""Loading a GTFS CSV snapshot: drift handling, validation failures and publishing."""

import datetime as dt
import os

import pytest
from headway.sources.schedule import missing_snapshot_files, read_csv_snapshot

FILES = {
    "agency.txt": "agency_id,agency_name,agency_url,agency_timezone\r\nA1,Metro,https://example.test,America/Los_Angeles\r\n",
    "routes.txt": " route_id ,agency_id,route_type,route_sort_order\nR1,A1,3,1\n",
    "stops.txt": "﻿stop_id,stop_name,stop_lat,stop_lon,parent_station\n"
                 "S1,\"Main & 1st, north\",47.5,-122.5,ST\nS2,\"Say \"\"hi\"\"\",47.5,-122.25,\nST,Station,47.5,-122.4,\n",
    "calendar.txt": "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date\n"
                    "WK,1,1,1,1,1,0,0,20260101,20261231\n",
    "calendar_dates.txt": "service_id,date,exception_type\nWK,20261103,2\n",
    "shapes.txt": "shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence\nSH,47.5,-122.25,20\nSH,47.5,-122.5,10\n",
    "trips.txt": "route_id,service_id,trip_id,shape_id\nR1,WK,T1,SH\n",
    "stop_times.txt": "trip_id,arrival_time,departure_time,stop_id,stop_sequence\n"
                      "T1,5:03:00,5:03:00,S1,1\nT1,,,ST,2\nT1,25:30:00,25:30:00,S2,3\n",
}


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_missing_files_are_all_named(spark, tmp_folder):
    _write(tmp_folder, {k: v for k, v in FILES.items() if k not in ("trips.txt", "shapes.txt")})
    assert missing_snapshot_files(spark, tmp_folder) == ["shapes.txt", "trips.txt"]


def test_fields_with_line_breaks_and_files_in_parts(spark, tmp_folder):
    split = {"stops.txt/a.csv": "\ufeffstop_id,stop_name\r\nS1,\"Say \"\"hi\"\"\"\r\nS2,\"\"\r\n", "stops.txt/b.csv": "\ufeffstop_id,stop_name\nS3,\n",
             "trips.txt": "trip_id,trip_headsign\nT1,\"North\nvia \"\"Main\"\"\"\nT2,South\n"}
    os.makedirs(os.path.join(tmp_folder, "stops.txt"))
    _write(tmp_folder, split)
    tables = read_csv_snapshot(spark, tmp_folder, ("stops", "trips"))
    assert sorted(map(tuple, tables["stops"].collect())) == [("S1", 'Say "hi"'), ("S2", ""), ("S3", None)]
    assert sorted(map(tuple, tables["trips"].collect())) == [("T1", 'North\nvia "Main"'), ("T2", "South")]
