"""The sketch-based median stays within n/10000 ranks of the lower median (brute force check)."""

from __future__ import annotations

import math
import random

from meteoflux.operators import stats
from meteoflux.plans import statistics
from tests.frames import data_dir


def _rank_window(values: list[float], pick: float) -> tuple[int, int]:
    """1-based first and last rank of ``pick`` in ascending order, NaN highest."""
    key = [(1, 0.0) if math.isnan(v) else (0, v) for v in values]
    key.sort()
    want = (1, 0.0) if math.isnan(pick) else (0, pick)
    ranks = [i + 1 for i, k in enumerate(key) if k == want]
    return ranks[0], ranks[-1]


def _check(groups: dict, picks: dict) -> None:
    for k, values in groups.items():
        n = len(values)
        if n == 0:
            assert picks[k] is None
            continue
        lo, hi = _rank_window(values, picks[k])
        target = -(-n // 2)
        assert lo - n / 10000 <= target <= hi + n / 10000, (k, n, lo, hi)


def test_approx_median_rank_error_on_landed_readings(spark):
    tables = data_dir("sf0.01")
    picks = {(r.station_id, r.year, r.year_month): r.median_temperature for r in statistics.approx_monthly_median(spark, tables).collect()}
    groups: dict = {k: [] for k in picks}
    for r in statistics.reading_calendar_keys(spark, tables).collect():
        if r.temperature is not None:
            groups[(r.station_id, r.year, r.year_month)].append(r.temperature)
    _check(groups, picks)


def test_approx_median_on_a_large_group(spark):
    # A made-up month of 60,000 distinct values plus a few NaN.
    rng = random.Random(7)
    values = [rng.uniform(-40, 40) for _ in range(60_000)] + [float("nan")] * 5
    df = spark.createDataFrame([(1, 0, v) for v in values], "station_id int, month_index int, temperature double")
    df = df.withColumn("temperature", df["temperature"].cast("float"))
    floats = [r.temperature for r in df.collect()]
    pick = stats.approx_monthly_median(df, ["station_id", "month_index"]).collect()[0].median_temperature
    _check({1: floats}, {1: pick})
