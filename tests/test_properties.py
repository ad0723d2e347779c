"""Property checks against plain-Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import Window
from pyspark.sql import functions as F

from meteoflux.functions.codec import decode_frame, encode_reading
from meteoflux.operators import batches, stats
from meteoflux.schemas import LANDED_READINGS
from tests.frames import assert_same_rows, spark_rows

UTC = dt.timezone.utc
VALUES = st.lists(
    st.one_of(
        st.none(),
        st.sampled_from([0.0, -0.0, float("nan"), -999.0, 1.5, 2.5]),
        st.integers(-30, 30).map(lambda i: i / 2),
    ),
    min_size=1,
    max_size=25,
)


def _key(v: float):
    return (1, 0.0) if math.isnan(v) else (0, v + 0.0)


def brute_force(values):
    present = [v for v in values if v is not None]
    if not present:
        return (None, None, None, None)
    ordered = sorted(present, key=_key)
    mean = math.nan if any(math.isnan(v) for v in present) else sum(present) / len(present)
    rng = math.nan if any(math.isnan(v) for v in present) else max(present) - min(present)
    median = ordered[-(-len(ordered) // 2) - 1]
    counts = Counter(_key(v) for v in present)
    best = max(counts.items(), key=lambda kv: (kv[1], kv[0]))[0]
    mode = math.nan if best[0] else best[1]
    return (mean, rng, median, mode)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=VALUES)
def test_monthly_statistics_match_brute_force(spark, values):
    when = dt.datetime(2016, 1, 15, tzinfo=UTC)
    rows = [(3, when, v, 1, i) for i, v in enumerate(values)]
    got = stats.monthly_statistics(spark.createDataFrame(rows, LANDED_READINGS)).collect()
    assert len(got) == 1
    have = tuple(got[0])[3:]
    want = brute_force(values)
    assert all(_same(h, w) for h, w in zip(have, want)), (values, have, want)


READINGS = st.lists(
    st.tuples(
        st.sampled_from([3, 7, None]),
        st.integers(0, 3),  # month offset
        st.one_of(st.none(), st.sampled_from([0.0, -0.0, float("nan")]), st.integers(-20, 20).map(lambda i: i / 4)),
        st.integers(1, 4),  # landing batch
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=READINGS)
def test_last_running_row_equals_statistics_of_everything(spark, rows):
    data = [
        (sid, dt.datetime(2016, 1 + m, 10, i % 24, tzinfo=UTC), t, b, i)
        for i, (sid, m, t, b) in enumerate(rows)
    ]
    landed = spark.createDataFrame(data + data[:3], LANDED_READINGS)  # the first rows land twice
    running = batches.incremental_summary(landed)
    keys = ["station_id", "year", "year_month"]
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    final = running.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest"))
    final = final.drop("batch_id", "_newest")
    want = stats.monthly_statistics(batches.distinct_deliveries(landed))
    assert_same_rows(spark_rows(final.select(*want.columns)), spark_rows(want))


def test_every_running_row_covers_the_batches_so_far(spark):
    """A month touched by 21 batches, of which one lands twice, and a month without a station."""
    when = dt.datetime(2016, 1, 10, tzinfo=UTC)
    values = {b: [float((7 * b + k) % 11) for k in range(b % 4 + 1)] for b in range(2, 44, 2)}
    data = [(sid, when, v, b, 100 * (sid or 0) + i) for sid in (3, None) for b, own in values.items() for i, v in enumerate(own)]
    landed = spark.createDataFrame(data + [r for r in data if r[3] == 10], LANDED_READINGS)
    rows = batches.incremental_summary(landed).collect()
    assert sorted((r.station_id or 0, r.batch_id) for r in rows) == sorted((s, b) for s in (0, 3) for b in values)
    for r in rows:
        want = brute_force([v for b, own in values.items() if b <= r.batch_id for v in own])
        assert all(map(_same, r[4:], want)), r


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
            st.one_of(st.none(), st.datetimes(dt.datetime(1900, 1, 1), dt.datetime(9999, 1, 1))),
            st.one_of(st.none(), st.floats(width=32)),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_decoding_inverts_encoding(spark, rows):
    data = [(sid, None if when is None else when.replace(tzinfo=UTC), t, 1, i) for i, (sid, when, t) in enumerate(rows)]
    df = spark.createDataFrame(data, LANDED_READINGS)
    encoded = df.select("seq", encode_reading(F.col("timestamp"), F.col("station_id"), F.col("temperature")).alias("value"))
    back = {r.seq: r for r in decode_frame(encoded, keep=("seq",)).collect()}
    for sid, when, t, _, seq in data:
        r = back[seq]
        assert r.station_id == sid
        assert (None if r.timestamp is None else r.timestamp.astimezone(UTC)) == when
        assert _same(r.temperature, t) and (t is None or math.isnan(t) or math.copysign(1, t) == math.copysign(1, r.temperature))
