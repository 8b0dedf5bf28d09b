import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from headway.functions.numeric import round_half_away
from headway.operators.geometry import shape_polylines
from headway.operators.quantiles import grouped_distribution
from headway.plans.history_jobs import ping_history_compaction
from headway.plans.ingest import append_new
from conftest import data_dir


def test_first_batch_without_rows_does_not_stop_later_ones(spark, tmp_path):
    path = str(tmp_path / "history")
    rows = spark.createDataFrame([(1, dt.date(2026, 11, 1)), (2, dt.date(2026, 11, 2))], "ping_id bigint, received_date date")
    for batch in (rows.where("ping_id > 5"), rows, rows):
        append_new(spark, batch, path, ["ping_id"], "received_date")
    assert sorted(r.ping_id for r in spark.read.parquet(path).collect()) == [1, 2]


def test_means_and_percentiles_are_rounded_once(spark):
    rows = spark.createDataFrame([("r", Decimal("12.349999")), ("r", Decimal("12.350000"))], "g string, v decimal(18,6)")
    found = grouped_distribution(rows, ["g"], "v", [0.5])
    assert found.select(round_half_away(F.col("mean"), 1), round_half_away(F.col("p0_5"), 1)).first() == (Decimal("12.3"),) * 2


def test_polylines_count_rows_without_a_place(spark):
    rows = spark.createDataFrame([("a", 2, 1.0, 2.0), ("a", 10, 3.0, 4.0), ("a", 3, None, 4.0), ("b", 1, None, None)],
                                 "shape_id string, shape_pt_sequence int, shape_pt_lon double, shape_pt_lat double")
    found = {r.shape_id: (r.n_points, [tuple(p) for p in r.geom]) for r in shape_polylines(rows).collect()}
    assert found == {"a": (3, [(1.0, 2.0), (3.0, 4.0)]), "b": (1, [])}


def test_compacted_history_is_a_table_by_date(spark):
    table = ping_history_compaction(spark, data_dir("sf0.001"))
    assert all("received_date=" in f for f in table.inputFiles())
    assert "PartitionFilters: [isnotnull(received_date" in table.where("received_date = '2026-11-01'")._jdf.queryExecution().toString()
