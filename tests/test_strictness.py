"""Message values, keys, compaction and quiet signals at their edges. All input here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meteoflux.functions.codec import decode_frame
from meteoflux.functions.numbers import strict_number
from meteoflux.streaming import quiet

TIME = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)
WHOLE = '{"timestamp": "2016-01-01 00:00:00", "station_id": 5, "temperature": 1.5}'
CASES = {
    WHOLE: (1451606400.0, 5, 1.5),
    WHOLE.replace(": ", ":"): (1451606400.0, 5, 1.5),
    WHOLE.replace("1.5", '"NaN"'): (1451606400.0, 5, None),
    WHOLE.replace("1.5", '"Infinity"'): (1451606400.0, 5, None),
    WHOLE.replace("1.5", "NaN"): (1451606400.0, 5, math.nan),
    WHOLE.replace(": 1.5", ":NaN"): (1451606400.0, 5, math.nan),
    WHOLE + " more": (None, None, None),
    WHOLE + WHOLE: (None, None, None),
    WHOLE + "," + WHOLE: (None, None, None),
    WHOLE + "]": (None, None, None),
    WHOLE + "\u2028": (None, None, None),
    WHOLE + "\x85": (None, None, None),
    WHOLE.replace('"', "'"): (None, None, None),
    WHOLE[:-1]: (None, None, None),
    WHOLE.replace('"2016-01-01 00:00:00"', "1.5e9"): (1.5e9, 5, 1.5),
    WHOLE.replace('"2016-01-01 00:00:00"', "1451606400.5"): (1451606400.5, 5, 1.5),
    WHOLE.replace('"2016-01-01 00:00:00"', '"1451606400"'): (None, 5, 1.5),
    WHOLE.replace("00:00:00", "00:00:60"): (None, 5, 1.5),
    WHOLE.replace("00:00:00", "00:00:00\\n"): (None, 5, 1.5),
}


def test_message_values(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(CASES)], "i int, value string")
    rows = decode_frame(df, keep=("i",)).select("i", (F.unix_micros("timestamp") / 1e6).alias("t"), "station_id", "temperature").collect()
    for row, (value, wanted) in zip(sorted(rows), CASES.items()):
        assert str(tuple(row[1:])) == str(wanted), value


def test_numeric_times_reach_as_far_as_the_type(spark):
    df = spark.createDataFrame([('{"timestamp": 9100000000000}',), ('{"timestamp": 1e300}',)], "value string")
    assert [r[0] for r in decode_frame(df).select(F.unix_seconds("timestamp")).collect()] == [9100000000000, None]


def test_nan_is_no_integer(spark):
    row = spark.createDataFrame([("NaN",)], "t string").select(strict_number(F.col("t"), "int"), strict_number(F.col("t"), "float")).first()
    assert row[0] is None and math.isnan(row[1])


def _log(spark, start: int, count: int):
    values = [(bytearray(WHOLE.replace("1.5", str(i % 7)).encode()), 0, i, TIME) for i in range(start, start + count)]
    return spark.createDataFrame(values, "value binary, partition int, offset long, timestamp timestamp").withColumn("topic", F.lit("temperature"))


class State:
    """Stands in for the streaming state of one topic."""

    def __init__(self):
        self.get, self.exists, self.hasTimedOut = None, False, False

    def update(self, value):
        self.get, self.exists = value, True

    def remove(self):
        self.get, self.exists = None, False

    def setTimeoutDuration(self, milliseconds):
        pass

    def getCurrentProcessingTimeMs(self):
        return 10**15


def test_one_burst_read_in_several_batches_gives_one_signal():
    detect, state, found = quiet.quiet_signals(120), State(), []
    for seconds in ([30, 60], [10, 100], [150, 200]):  # with a late arrival
        arrivals = pd.DataFrame({"topic": "t", "arrival_us": [s * 1_000_000 for s in seconds]})
        found += detect(("t",), quiet.arrival_runs(120)(iter([arrivals])), state)
    assert not found
    state.hasTimedOut = True
    (signal,) = detect(("t",), iter([]), state)
    assert signal["messages"].tolist() == [6] and signal["session_start"][0].timestamp() == 10
