"""Checks of the feed, bounded polls and repeatable publishing, with results worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from meteoflux.operators import climate
from meteoflux.operators.ranges import merged_ranges
from meteoflux.schemas import OFFSET_COMMITS

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def reading(time: str, station, temperature) -> str:
    return f'{{"timestamp": "{time}", "station_id": {station}, "temperature": {temperature}}}'


def make_saves(spark, rows):
    return spark.createDataFrame([(i, at(t), "temperature", list(p.items())) for i, t, p in rows], OFFSET_COMMITS)


def test_ranges_merge_where_they_meet(spark):
    ranges = spark.createDataFrame([(1, 0, 2), (1, 2, 5), (1, 3, 4), (1, 7, 9), (1, 6, 6), (2, 1, 3)], "k int, lo long, hi long")
    assert sorted(map(tuple, merged_ranges(ranges, ["k"], "lo", "hi").collect())) == [(1, 0, 5), (1, 7, 9), (2, 1, 3)]


def landed(spark, rows):
    return spark.createDataFrame([(s, dt.datetime.fromisoformat(t + "+00:00"), v) for s, t, v in rows], "station_id int, timestamp timestamp, temperature float")


def test_suspect_readings_are_far_from_the_median(spark):
    rows = [(1, f"2016-01-0{i} 00:00:00", float(v)) for i, v in enumerate([4, 5, 6, 7, -999], 1)] + [(1, "2016-01-09 00:00:00", float("nan"))]
    rows += [(2, f"2016-01-0{i} 00:00:00", v) for i, v in enumerate([3.0, 3.0, 3.0, 80.0], 1)]  # no spread
    assert [(r.temperature, r.median_temperature, r.spread) for r in climate.suspect_readings(landed(spark, rows)).collect()] == [(-999.0, 5.0, 1.0)]


def test_trend_and_anomalies_compare_the_same_calendar_month(spark):
    rows = [(1, f"{year}-{month}-01 00:00:00", value) for year, month, value in [(2000, "01", 1.0), (2001, "01", 2.0), (2010, "01", 4.0), (2000, "07", 20.0), (2002, "07", 21.0), (2002, "08", 30.0)]]
    readings = landed(spark, rows)
    (trend,) = climate.station_trends(readings).collect()
    # Slopes: 1, 0.3, 2/9 in January, 0.5 in July.
    assert (trend.station_id, trend.pairs, trend.months) == (1, 4, 5) and trend.trend == pytest.approx(3.0)
    found = {r.year_month: (r.month, r.years, round(r.normal_temperature, 6), round(r.anomaly, 6)) for r in climate.temperature_anomalies(readings).collect()}
    assert found["2010-01"] == (1, 3, 2.333333, 1.666667) and found["2002-08"] == (8, 1, 30.0, 0.0) and len(found) == 6


def test_days_are_counted_by_their_extremes(spark):
    rows = [("01-01", [-0.0, 3.0]), ("01-02", [-1.0, -0.5]), ("01-03", [-2.0, 1.0, -999.0]), ("07-01", [20.0, 30.0]), ("07-02", [19.5, 25.0]), ("07-03", [-999.0, float("nan")])]
    readings = landed(spark, [(1, f"2016-{day} 0{hour}:00:00", v) for day, values in rows for hour, v in enumerate(values)] + [(1, "2017-01-01 00:00:00", 5.0), (None, "2017-01-01 00:00:00", 5.0)])
    assert sorted(map(tuple, climate.climate_days(readings).collect())) == [(1, 2016, 5, 2, 1, 2, 1, 1), (1, 2017, 1, 0, 0, 0, 0, 0)]


def test_outages_lie_between_days_with_readings(spark):
    days = ["2015-01-29", "2015-01-30", "2015-03-02", "2015-03-04", "8295-01-01"]
    readings = landed(spark, [(1, f"{d} 23:59:59", 1.0) for d in days] + [(1, "2015-03-03 00:00:00", -999.0), (2, "2015-01-01 00:00:00", 1.0)])
    found = sorted(tuple(r) for r in climate.station_outages(readings).collect())
    day = dt.date.fromisoformat
    assert found[:2] == [(1, day("2015-01-31"), day("2015-03-01"), 30, 1), (1, day("2015-03-03"), day("2015-03-03"), 1, 0)]
    # April 2015 to December 8294.
    assert found[2:] == [(1, day("2015-03-05"), day("8294-12-31"), (day("8295-01-01") - day("2015-03-05")).days, (8294 - 2015) * 12 + 9)]


def test_missing_months_follow_the_other_stations(spark):
    rows = [(1, "2009-07", 18.0), (1, "2011-07", 18.0), (1, "2011-08", 9.0)]
    rows += [(2, "2009-07", 20.0), (2, "2010-07", 22.0), (2, "2010-08", 1.0), (2, "2012-07", 21.0), (3, "2010-07", 13.0), (3, "2011-07", 7.0)]
    found = {(r.station_id, r.year_month): (r.year, round(r.estimated_temperature, 6), r.stations) for r in climate.missing_months(landed(spark, [(s, f"{m}-01 00:00:00", v) for s, m, v in rows])).collect()}
    # July 2010: +1 and +3. July 2011: 0 and -3. August: station 1 has a usual value, station 2 was never off its own.
    assert found == {(1, "2010-07"): (2010, 20.0, 2), (1, "2010-08"): (2010, 9.0, 1), (2, "2011-07"): (2011, 19.5, 2), (2, "2011-08"): (2011, 1.0, 1)}
