"""Landed readings delivered in batches: repeats, late data and running results.

Landed rows carry (batch_id, seq). A batch landed twice repeats its rows
exactly, so a (batch_id, seq) pair identifies one delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.operators.stats import (
    label_months,
    monthly_statistics,
    summarize_histogram,
    value_histogram,
    with_month_index,
)
from meteoflux.schemas import KEYS


def distinct_deliveries(landed: DataFrame) -> DataFrame:
    """One row per (batch_id, seq); repeated landings of a batch collapse.

    ``dropDuplicates`` on the pair is an aggregate that Spark combines map-side.
    """
    return landed.dropDuplicates(["batch_id", "seq"])


def latest_deliveries(landed: DataFrame) -> DataFrame:
    """Keep only the latest delivery of each reading: per (station_id, timestamp), the
    largest (batch_id, seq), whatever its temperature. Rows without a station or time
    are all kept, once per (batch_id, seq).

    The winner per reading is a ``max(struct(batch_id, seq, ...))`` aggregate, so
    re-deliveries and repeated landings are combined map-side before the shuffle.
    """
    keyed = landed.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
    unkeyed = distinct_deliveries(landed.where(F.col("station_id").isNull() | F.col("timestamp").isNull()))
    latest = F.max(F.struct("batch_id", "seq", "temperature")).alias("w")
    winners = keyed.groupBy("station_id", "timestamp").agg(latest).select(
        "station_id", "timestamp", "w.temperature", "w.batch_id", "w.seq"
    )
    return winners.unionByName(unkeyed.select(*winners.columns))


def touched_months(keyed: DataFrame, month: Sequence[str] = KEYS) -> DataFrame:
    """Per batch, the station-months it touches, its distinct readings, and whether an
    earlier batch already touched the month (late data).

    ``keyed`` holds landed rows with the month key columns ``month``. After the per-batch count,
    a window over the month keys (nulls group together) finds the month's first
    batch; a month has one row per touching batch, so the window stays small.
    """
    once = distinct_deliveries(keyed)
    per_batch = once.groupBy("batch_id", *month).agg(F.count(F.lit(1)).alias("readings"))
    first = F.min("batch_id").over(Window.partitionBy(*month))
    return per_batch.select("batch_id", *month, "readings", (F.col("batch_id") > first).alias("reopened"))


def per_batch_summary(landed: DataFrame) -> DataFrame:
    """Monthly statistics of each batch alone: one partial row per (batch, station-month)."""
    return monthly_statistics(distinct_deliveries(landed), extra_keys=["batch_id"])


def incremental_summary(landed: DataFrame) -> DataFrame:
    """Running monthly summary: after each batch b, the statistics of every month b
    touched, over all rows of that month with batch_id <= b.

    The batches of a month are numbered from 1, and runs of 1, 2, 4, ... of them get
    one value histogram each. The first n batches are then as many runs as n has
    binary ones, so that a month's work is its batches times its distinct
    values, whatever number of rows or batches brought those.
    """
    month = ["station_id", "month_index"]
    keys = ["batch_id", *month]
    hist = value_histogram(with_month_index(distinct_deliveries(landed.where("batch_id IS NOT NULL"))), keys)
    by_batch = Window.partitionBy(*month).orderBy("batch_id")
    numbered = hist.withColumn("nth", F.dense_rank().over(by_batch))
    lengths = "transform(sequence(0, length(bin(nth_of)) - 1), k -> shiftleft(1L, k))"
    # A run is used only where a longer one, or the month, begins with it: every other one of each length.
    own_runs = F.expr(f"filter({lengths}, size -> (nth - 1) div size % 2 = 0)")
    runs = (
        numbered.withColumn("nth_of", F.max("nth").over(Window.partitionBy(*month)))
        .select(*month, "temperature", "count", "nth", F.explode(own_runs).alias("size"))
        .groupBy(*month, "size", F.expr("((nth - 1) div size + 1) * size").alias("end"), "temperature")
        .agg(F.sum("count").alias("count"))
        .alias("h")
    )
    parts = F.expr(f"filter({lengths}, size -> nth div size % 2 = 1)")
    touched = (
        numbered.select(*keys, "nth", F.col("nth").alias("nth_of")).distinct()
        .select(*keys, "nth", F.explode(parts).alias("size"))
        .withColumn("end", F.expr("nth div size * size"))
        .alias("t")
    )
    cond = [F.col(f"h.{k}").eqNullSafe(F.col(f"t.{k}")) for k in month] + [F.col(f"h.{k}") == F.col(f"t.{k}") for k in ("size", "end")]
    upto = runs.join(touched, cond).select("t.batch_id", *[F.col(f"t.{k}").alias(k) for k in month], "h.temperature", "h.count")
    merged = upto.groupBy(*keys, "temperature").agg(F.sum("count").alias("count"))
    return label_months(summarize_histogram(merged, keys)).select(
        "batch_id", *KEYS, "average_temperature", "temperature_range", "median_temperature", "mode_temperature"
    )


def month_coverage(landed: DataFrame, month: Sequence[str] = KEYS) -> DataFrame:
    """Completeness of each station-month: rows delivered (each delivery once), distinct
    reading times, rows sharing a time, rows without a usable value (null or NaN),
    and the first and last reading time.

    ``landed`` carries the month key columns ``month``. Distinct times come from
    a (keys, timestamp) aggregate combined map-side, so no group is collected.
    """
    once = distinct_deliveries(landed)
    per_time = once.groupBy(*month, "timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("temperature").isNull() | F.isnan("temperature"), 1).otherwise(0)).alias("missing"),
    )
    return per_time.groupBy(*month).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("timestamp").alias("distinct_times"),
        F.sum(F.when(F.col("timestamp").isNotNull(), F.col("n") - 1).otherwise(0)).cast("long").alias("repeated_times"),
        F.sum("missing").cast("long").alias("missing_values"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )
