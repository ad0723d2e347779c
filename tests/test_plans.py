"""Physical plans keep the properties the design relies on."""

from __future__ import annotations

import pytest

from meteoflux.plans import statistics
from tests.frames import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_is_two_shuffles_without_a_join(spark):
    df = statistics.monthly_summary(spark, data_dir("sf0.001"))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "Join" not in final
    assert final.count("Exchange hashpartitioning") == 2
    assert "ReadSchema: struct<station_id:int,timestamp:timestamp,temperature:float>" in df._jdf.queryExecution().executedPlan().treeString()
