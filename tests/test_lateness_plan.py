"""How Spark runs the lateness steps, which decides the time that reports take."""

from conftest import data_dir
from headway.operators.reports import trimmed
from headway.plans.inputs import LatenessInputs


def test_times_are_not_converted_inside_the_join_with_stop_pairs(spark, capsys):
    trimmed(LatenessInputs(spark, data_dir("sf0.001")).lateness()).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "actual_fraction" in line]
    assert joins and not any("utc_timestamp" in line for line in joins)
