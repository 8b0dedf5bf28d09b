"""Planners' reports, the history roll-up and the refresh agree with reference SQL over the stored tables."""

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from frames import assert_same_rows, duck_rows, duckdb_over, spark_rows
from headway.plans import lateness_jobs as J
from headway.plans import planning_sql as Q
from headway.plans.lateness_sql import LATENESS_BY_ROUTE_SQL, LATENESS_CTES
from headway.plans.refresh import adherence_refresh
from headway.plans.store import STORE_CONF
from headway.sources.feed import decode_feed_polls, ping_rows


@pytest.fixture
def store(spark, tmp_folder):
    spark.conf.set(STORE_CONF, tmp_folder)
    yield tmp_folder
    spark.conf.unset(STORE_CONF)


def predictions_of_all_pings(spark, folder):
    return J.arrival_prediction_accuracy(spark, folder, max_offset_m=math.inf)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (J.segment_running_times, Q.SEGMENT_RUNNING_TIMES_SQL), (J.block_delay_carryover, Q.BLOCK_DELAY_CARRYOVER_SQL),
    (predictions_of_all_pings, Q.ARRIVAL_PREDICTION_ACCURACY_SQL)], ids=["segments", "blocks", "predictions"])
def test_matches_reference_sql(spark, scale, job, sql):
    cols, got = spark_rows(job(spark, data_dir(scale)))
    dcols, want = duck_rows(duckdb_over(data_dir(scale)), sql)
    assert cols == dcols and want
    assert_same_rows(got, want, tol=1e-9)


def test_refresh_reports_landed_and_decoded_pings(spark, store):
    folder = data_dir("sf0.01")
    _, got = spark_rows(adherence_refresh(spark, folder))
    both = os.path.join(store, "both")
    polls = spark.read.parquet(os.path.join(folder, "feed_polls.parquet"))
    decoded = ping_rows(decode_feed_polls(polls)).withColumn("decoded", F.lit(True))
    landed = spark.read.parquet(os.path.join(folder, "vehicle_positions.parquet")).withColumn("decoded", F.lit(False))
    landed.unionByName(decoded).write.parquet(both)
    con = duckdb_over(folder)
    con.execute("CREATE OR REPLACE VIEW vehicle_positions AS "  # Spark's files hold the instants without a zone
                f"SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM read_parquet('{both}/*.parquet')")
    _, want = duck_rows(con, LATENESS_BY_ROUTE_SQL)
    _, parts = duck_rows(con, LATENESS_CTES + """
        SELECT route_id, count(*) FROM lat WHERE abs(lateness_seconds) < 1800
        AND ping_id IN (SELECT ping_id FROM vehicle_positions WHERE decoded) GROUP BY 1""")
    parts = dict(parts)
    assert sum(parts.values()) > 0
    assert_same_rows(got, [(r[0], r[1], parts.get(r[0], 0), *r[2:]) for r in want], tol=1e-9)
    assert_same_rows(spark_rows(adherence_refresh(spark, folder))[1], got)


def test_refresh_without_a_valid_schedule_reports_nothing(spark, store):
    assert adherence_refresh(spark, data_dir("odd")).collect() == []
