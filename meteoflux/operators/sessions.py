"""Bursts of message arrivals and the quiet that follows them.

A session is a maximal run of arrivals in which each is at most ``gap`` after
the previous one. A topic is a single, very hot key, so sessionising raw
arrivals per topic would put the whole log in one task. Instead arrivals are
first aggregated into buckets of width ``gap`` (min, max, count per bucket;
combined map-side): two arrivals in one bucket are less than ``gap`` apart,
so a bucket never splits a session. The ordering window then runs over
buckets, whose number grows with the time span, not with the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUIET_SECONDS = 120


def arrival_bucket(time: Column, gap_seconds: int = QUIET_SECONDS) -> Column:
    """The number of the gap-wide bucket that an arrival time falls in."""
    return F.floor(F.unix_micros(time) / F.lit(gap_seconds * 1_000_000))


def arrival_buckets(arrivals: DataFrame, time_col: str = "timestamp", gap_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Per topic and gap-wide bucket: first and last arrival (micros) and message count."""
    t = F.unix_micros(F.col(time_col))
    return (
        arrivals.where(F.col(time_col).isNotNull())
        .groupBy("topic", arrival_bucket(F.col(time_col), gap_seconds).alias("bucket"))
        .agg(F.min(t).alias("first_us"), F.max(t).alias("last_us"), F.count(F.lit(1)).alias("messages"))
    )


def _numbered_sessions(buckets: DataFrame, gap_seconds: int) -> DataFrame:
    """``buckets`` with ``_session``, the number of the session that each belongs to within its topic."""
    gap = gap_seconds * 1_000_000
    order = Window.partitionBy("topic").orderBy("bucket")
    starts = F.when(
        F.lag("last_us").over(order).isNull() | ((F.col("first_us") - F.lag("last_us").over(order)) > gap), 1
    ).otherwise(0)
    return buckets.withColumn("_new", starts).withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def bucket_sessions(buckets: DataFrame, gap_seconds: int = QUIET_SECONDS) -> DataFrame:
    """``buckets`` with ``quiet_at``, the moment at which the session of each is followed by quiet."""
    end = F.max("last_us").over(Window.partitionBy("topic", "_session"))
    return _numbered_sessions(buckets, gap_seconds).withColumn("quiet_at", F.timestamp_micros(end + gap_seconds * 1_000_000))


def sessions_from_buckets(buckets: DataFrame, gap_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Merge bucket summaries (topic, bucket, first_us, last_us, messages) into sessions."""
    gap = gap_seconds * 1_000_000
    sessions = _numbered_sessions(buckets, gap_seconds).groupBy("topic", "_session").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("messages").alias("messages")
    )
    return sessions.select(
        "topic",
        F.timestamp_micros("first_us").alias("session_start"),
        F.timestamp_micros("last_us").alias("session_end"),
        F.col("messages").cast("long").alias("messages"),
        F.timestamp_micros(F.col("last_us") + gap).alias("quiet_at"),
    )


def quiet_periods(log: DataFrame, gap_seconds: int = QUIET_SECONDS) -> DataFrame:
    """One row per (topic, burst): start, end, message count and the moment quiet is reached."""
    return sessions_from_buckets(arrival_buckets(log, "timestamp", gap_seconds), gap_seconds)
