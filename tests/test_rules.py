"""Golden cases for the statistics, decoding, rounding and quiet-period rules.

All rows here are small inputs made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meteoflux.functions.codec import decode_frame, encode_reading
from meteoflux.functions.numbers import round_half_even_tenths
from meteoflux.operators import batches, reports, sessions, stats
from meteoflux.schemas import LANDED_READINGS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def readings(spark, values, station=3, when="2016-01-15 12:00:00", batch=1):
    rows = [(station, ts(when), v, batch, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LANDED_READINGS)


def one_summary(spark, values):
    out = stats.monthly_statistics(readings(spark, values)).collect()
    assert len(out) == 1
    return out[0]


def test_lower_median_and_largest_mode(spark):
    r = one_summary(spark, [1.0, 1.0, 3.0, 3.0])
    assert (r.average_temperature, r.temperature_range, r.median_temperature, r.mode_temperature) == (2.0, 2.0, 1.0, 3.0)
    r = one_summary(spark, [1.0, 2.0, 3.0, 4.0])
    assert r.median_temperature == 2.0 and r.mode_temperature == 4.0


def test_signed_zero_is_one_value(spark):
    r = one_summary(spark, [0.0, 0.0, -0.0, -0.0, 5.0, 5.0, 5.0])
    assert r.mode_temperature == 0.0 and math.copysign(1.0, r.mode_temperature) == 1.0


def test_nan_ranks_above_numbers(spark):
    r = one_summary(spark, [1.0, float("nan"), float("nan")])
    assert math.isnan(r.average_temperature) and math.isnan(r.temperature_range)
    assert math.isnan(r.median_temperature) and math.isnan(r.mode_temperature)


def test_nulls_ignored_but_group_kept(spark):
    r = one_summary(spark, [None, None, 7.0])
    assert (r.average_temperature, r.median_temperature, r.mode_temperature) == (7.0, 7.0, 7.0)
    r = one_summary(spark, [None])
    assert (r.average_temperature, r.temperature_range, r.median_temperature, r.mode_temperature) == (None,) * 4


def test_null_counting_mode_wins_only_when_strictly_most_frequent(spark):
    df = stats.with_month_index(readings(spark, [None, None, 7.0]))
    top = stats.top_value_per_group(stats.value_histogram(df, ["station_id", "month_index"]), ["station_id", "month_index"])
    assert top.collect()[0].mode_temperature is None
    df = stats.with_month_index(readings(spark, [None, 7.0]))
    top = stats.top_value_per_group(stats.value_histogram(df, ["station_id", "month_index"]), ["station_id", "month_index"])
    assert top.collect()[0].mode_temperature == 7.0


def test_null_key_group_gets_no_matched_mode(spark):
    rows = [(None, ts("2016-01-01 00:00:00"), 2.0, 1, 0), (None, ts("2016-01-02 00:00:00"), 2.0, 1, 1)]
    df = stats.with_month_index(spark.createDataFrame(rows, LANDED_READINGS))
    out = stats.reference_monthly_summary(df, ["station_id", "month_index"]).collect()
    assert out[0].median_temperature == 2.0 and out[0].mode_temperature is None


def test_calendar_keys_are_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = stats.with_calendar_keys(readings(spark, [1.0], when="2015-12-31 23:50:00"))
        row = df.collect()[0]
        assert (row.year, row.year_month) == (2015, "2015-12")
        far = stats.with_calendar_keys(readings(spark, [1.0], when="8295-02-07 21:00:00")).collect()[0]
        assert (far.year, far.year_month) == (8295, "8295-02")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


# Message values made up for the tests, including deliberately broken JSON.
MESSAGES = [
    ('{"timestamp":"2016-01-01 00:10:00","station_id":3,"temperature":1.5}', ("2016-01-01 00:10:00", 3, 1.5)),
    ('{"timestamp":"2016-01-01T00:10:00","station_id":3,"temperature":2}', ("2016-01-01 00:10:00", 3, 2.0)),
    ('{"timestamp":"01.01.2016 00:10","station_id":3,"temperature":1.5}', (None, 3, 1.5)),
    ('{"timestamp":199601010000,"station_id":3,"temperature":1.5}', ("8295-02-07 21:00:00", 3, 1.5)),
    ('{"timestamp":"2016-01-01 00:10:00","station_id":"3","temperature":"1.5"}', ("2016-01-01 00:10:00", None, None)),
    ('{"station_id":3,"extra":1}', (None, 3, None)),
    ("not json", (None, None, None)),
    ('{"timestamp": "2001-', (None, None, None)),
    (None, (None, None, None)),
]


def test_decode_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(MESSAGES)], "id int, value string")
    got = {r.id: r for r in decode_frame(df, keep=("id",)).collect()}
    assert len(got) == len(MESSAGES)
    for i, (_, (t, sid, temp)) in enumerate(MESSAGES):
        r = got[i]
        assert r.station_id == sid and r.temperature == temp
        want = None if t is None else ts(t)
        have = None if r.timestamp is None else r.timestamp.astimezone(UTC)
        assert have == want, (i, have, want)


def test_encode_then_decode_gives_back_the_reading(spark):
    rows = [
        (3, ts("2016-01-01 00:10:00"), 1.5, 1, 0),
        (3, ts("2016-01-01 00:10:00.250000"), float("nan"), 1, 1),
        (None, None, None, 1, 2),
        (-7, ts("8295-02-07 21:00:00"), -0.0, 1, 3),
        (5371, ts("1996-03-01 00:00:01"), 3.4028234663852886e38, 1, 4),
    ]
    df = spark.createDataFrame(rows, LANDED_READINGS)
    encoded = df.select("seq", encode_reading(F.col("timestamp"), F.col("station_id"), F.col("temperature")).alias("value"))
    back = {r.seq: r for r in decode_frame(encoded, keep=("seq",)).collect()}
    for sid, when, temp, _, seq in rows:
        r = back[seq]
        assert r.station_id == sid
        assert (r.timestamp.astimezone(UTC) if r.timestamp else None) == when
        if temp is not None and math.isnan(temp):
            assert math.isnan(r.temperature)
        else:
            assert r.temperature == temp


@pytest.mark.parametrize(
    "x,want",
    [(0.05, 0.0), (0.15, 0.2), (0.25, 0.2), (0.35, 0.4), (-0.25, -0.2), (0.8500000000000001, 0.8), (-0.04, 0.0)],
)
def test_round_half_even_tenths(spark, x, want):
    got = spark.range(1).select(round_half_even_tenths(F.lit(x)).alias("r")).collect()[0].r
    assert got == want


def test_report_rounding_reads_the_float_text(spark):
    summary = spark.createDataFrame(
        [(1, 2016, "2016-01", 0.35, 0.0, 0.35, 0.35)],
        "station_id int, year int, year_month string, average_temperature double, "
        "temperature_range float, median_temperature float, mode_temperature float",
    )
    r = reports.rounded_from_summary(summary).collect()[0]
    assert (r.mean, r.mode, r.median) == (0.4, 0.4, 0.4)


def test_split_month_partial_rows_and_running_result(spark):
    rows = [(3, ts("2016-01-10 00:00:00"), v, 1, i) for i, v in enumerate([1.0, 1.0, 3.0])]
    rows.append((3, ts("2016-01-20 00:00:00"), 3.0, 2, 0))
    rows.append(rows[0])  # batch 1 landed twice: its row repeats exactly
    df = spark.createDataFrame(rows, LANDED_READINGS)
    partial = {r.batch_id: r for r in batches.per_batch_summary(df).collect()}
    assert partial[1].median_temperature == 1.0 and partial[1].mode_temperature == 1.0
    assert partial[2].average_temperature == 3.0
    running = {r.batch_id: r for r in batches.incremental_summary(df).collect()}
    assert running[2].average_temperature == 2.0 and running[2].median_temperature == 1.0
    assert running[2].mode_temperature == 3.0


def test_quiet_periods_gap_of_exactly_120_seconds_stays_inside(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    arrivals = [base, base + dt.timedelta(seconds=120), base + dt.timedelta(seconds=241)]
    log = spark.createDataFrame([("temperature", a) for a in arrivals], "topic string, timestamp timestamp")
    out = sorted(sessions.quiet_periods(log).collect(), key=lambda r: r.session_start)
    assert [r.messages for r in out] == [2, 1]
    assert out[0].quiet_at.astimezone(UTC) == base + dt.timedelta(seconds=240)
    empty = spark.createDataFrame([], "topic string, timestamp timestamp")
    assert sessions.quiet_periods(empty).count() == 0


def test_decode_reads_time_text_as_utc_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Made-up messages: canonical layout, 'T' separator with a fraction, and an impossible date.
        values = [
            '{"timestamp": "2016-01-01 00:10:00", "station_id": 3, "temperature": -0.0}',
            '{"timestamp":"2016-03-27T02:30:00.25","station_id":3,"temperature":1}',
            '{"timestamp": "2016-02-30 00:00:00", "station_id": 3, "temperature": 1.0}',
        ]
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value string")
        got = {r.id: r for r in decode_frame(df, keep=("id",)).collect()}
        assert got[0].timestamp.astimezone(UTC) == ts("2016-01-01 00:10:00")
        assert math.copysign(1.0, got[0].temperature) == -1.0
        assert got[1].timestamp.astimezone(UTC) == ts("2016-03-27 02:30:00.250000")
        assert got[2].timestamp is None and got[2].station_id == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
