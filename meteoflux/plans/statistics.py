"""Monthly statistics over the landed readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.functions.calendar import calendar_year
from meteoflux.operators import batches, stats
from meteoflux.plans import sql_parts
from meteoflux.schemas import KEYS
from meteoflux.sources.tables import read_table


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_readings")


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.with_calendar_keys(_landed(spark, tables_dir))


def reading_calendar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed reading with its UTC calendar year and ``yyyy-MM`` month label."""
    return _keyed(spark, tables_dir).select("station_id", "timestamp", "temperature", "batch_id", "seq", "year", "year_month")


# Monthly jobs group on (station_id, month_index) and label the months after
# aggregation, once per group rather than once per reading.
MONTH = ["station_id", "month_index"]


def _indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.with_month_index(_landed(spark, tables_dir))


def _labelled(df: DataFrame, *columns: str) -> DataFrame:
    return stats.label_months(df).select(*KEYS, *columns)


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, range, lower median and largest-tie mode per station and calendar month."""
    return stats.monthly_statistics(_landed(spark, tables_dir))


def monthly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean temperature per station and calendar month."""
    return _labelled(stats.monthly_mean(_indexed(spark, tables_dir), MONTH), "average_temperature")


def monthly_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum minus minimum temperature per station and calendar month (32-bit)."""
    return _labelled(stats.monthly_range(_indexed(spark, tables_dir), MONTH), "temperature_range")


def monthly_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower median temperature per station and calendar month."""
    return _labelled(stats.monthly_median(_indexed(spark, tables_dir), MONTH), "median_temperature")


def approx_monthly_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median per station and month, rank error within n/10000."""
    return _labelled(stats.approx_monthly_median(_indexed(spark, tables_dir), MONTH), "median_temperature")


def value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per station-month and distinct temperature value (null is a value)."""
    return _labelled(stats.value_histogram(_indexed(spark, tables_dir), MONTH), "temperature", "count")


def grouped_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent temperature per station and year; null counts, ties to the largest."""
    readings = _landed(spark, tables_dir).withColumn("year", calendar_year(F.col("timestamp")))
    return stats.grouped_mode(readings, ["station_id", "year"])


def rank_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each monthly value ranked by frequency, then by size, both descending."""
    ranked = stats.rank_by_frequency(stats.value_histogram(_indexed(spark, tables_dir), MONTH), MONTH)
    return _labelled(ranked, "temperature", "count", "rank")


def top_value_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rank-1 value of each station-month as its mode, nulls counted."""
    top = stats.top_value_per_group(stats.value_histogram(_indexed(spark, tables_dir), MONTH), MONTH)
    return _labelled(top, "mode_temperature")


def reference_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics with the null-counting mode matched on the keys (null keys never match)."""
    out = stats.reference_monthly_summary(_indexed(spark, tables_dir), MONTH)
    return _labelled(out, "average_temperature", "temperature_range", "median_temperature", "mode_temperature")


def dedup_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings with only the latest delivery of each reading."""
    return batches.latest_deliveries(_landed(spark, tables_dir))


def monthly_summary_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statistics counting each reading once, at its latest delivered value."""
    return stats.monthly_statistics(batches.latest_deliveries(_landed(spark, tables_dir)))


def touched_months_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-months each landing batch touches, flagging months reopened by late data."""
    touched = batches.touched_months(_indexed(spark, tables_dir), MONTH)
    return stats.label_months(touched).select("batch_id", *KEYS, "readings", "reopened")


def station_month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data completeness per station-month: deliveries, distinct times, repeats, missing values, span."""
    out = batches.month_coverage(_indexed(spark, tables_dir), MONTH)
    return _labelled(out, "rows", "distinct_times", "repeated_times", "missing_values", "first_reading", "last_reading")


def per_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statistics of each landing batch alone (the appended partial rows)."""
    return batches.per_batch_summary(_landed(spark, tables_dir))


def incremental_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each batch, the current statistics of every month that batch touched."""
    return batches.incremental_summary(_landed(spark, tables_dir))


# DuckDB SQL (tables as views under their names) restating each job's result.
_K = ["station_id", "year", "year_month"]
_KEYED = sql_parts.keyed("landed_readings")
_ONCE = "(SELECT DISTINCT ON (batch_id, seq) * FROM landed_readings)"
_LATEST = f"""(
    SELECT station_id, timestamp, temperature, batch_id, seq FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, timestamp ORDER BY batch_id DESC, seq DESC) AS rk
        FROM {_ONCE} WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
    ) WHERE rk = 1
    UNION ALL
    SELECT station_id, timestamp, temperature, batch_id, seq FROM {_ONCE}
    WHERE station_id IS NULL OR timestamp IS NULL
)"""
_HIST = f"SELECT station_id, year, year_month, t, count(*) AS c FROM ({_KEYED}) GROUP BY ALL"
_RANKED = f"""SELECT *, rank() OVER (PARTITION BY station_id, year, year_month
                                   ORDER BY c DESC, t DESC NULLS LAST) AS rk FROM ({_HIST})"""

READING_CALENDAR_KEYS_SQL = f"SELECT station_id, timestamp, temperature, batch_id, seq, year, year_month FROM ({_KEYED})"
MONTHLY_SUMMARY_SQL = f"WITH k AS ({_KEYED}) " + sql_parts.statistics("k", _K)
MONTHLY_MEAN_SQL = f"SELECT station_id, year, year_month, avg(CAST(t AS DOUBLE)) AS average_temperature FROM ({_KEYED}) GROUP BY ALL"
MONTHLY_RANGE_SQL = f"SELECT station_id, year, year_month, CAST(max(t) - min(t) AS FLOAT) AS temperature_range FROM ({_KEYED}) GROUP BY ALL"
MONTHLY_MEDIAN_SQL = f"SELECT station_id, year, year_month, CAST(quantile_disc(t, 0.5) AS FLOAT) AS median_temperature FROM ({_KEYED}) GROUP BY ALL"
VALUE_HISTOGRAM_SQL = f"SELECT station_id, year, year_month, t AS temperature, c AS count FROM ({_HIST})"
GROUPED_MODE_SQL = f"""
SELECT station_id, year, t AS mode_temperature FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, year ORDER BY c DESC, t DESC NULLS LAST) AS rk
    FROM (SELECT station_id, year, t, count(*) AS c FROM ({_KEYED}) GROUP BY ALL)
) WHERE rk = 1
"""
RANK_BY_FREQUENCY_SQL = f"SELECT station_id, year, year_month, t AS temperature, c AS count, CAST(rk AS INTEGER) AS rank FROM ({_RANKED})"
TOP_VALUE_PER_GROUP_SQL = f"SELECT station_id, year, year_month, t AS mode_temperature FROM ({_RANKED}) WHERE rk = 1"
REFERENCE_MONTHLY_SUMMARY_SQL = f"""
WITH k AS ({_KEYED}),
s AS ({sql_parts.statistics("k", _K)}),
m AS (SELECT station_id, year, year_month, t AS mode_temperature FROM ({_RANKED}) WHERE rk = 1)
SELECT s.station_id, s.year, s.year_month, s.average_temperature, s.temperature_range, s.median_temperature,
       m.mode_temperature
FROM s LEFT JOIN m ON s.station_id = m.station_id AND s.year = m.year AND s.year_month = m.year_month
"""
DEDUP_LATEST_DELIVERY_SQL = f"SELECT * FROM {_LATEST}"
MONTHLY_SUMMARY_LATEST_SQL = f"WITH k AS ({sql_parts.keyed(_LATEST)}) " + sql_parts.statistics("k", _K)
TOUCHED_MONTHS_PER_BATCH_SQL = f"""
WITH pb AS (SELECT batch_id, station_id, year, year_month, count(*) AS readings
            FROM ({sql_parts.keyed(_ONCE)}) GROUP BY ALL)
SELECT batch_id, station_id, year, year_month, readings,
       batch_id > min(batch_id) OVER (PARTITION BY station_id, year, year_month) AS reopened
FROM pb
"""
PER_BATCH_SUMMARY_SQL = f"WITH k AS ({sql_parts.keyed(_ONCE)}) " + sql_parts.statistics("k", ["batch_id", *_K])
INCREMENTAL_MONTHLY_SUMMARY_SQL = f"""
WITH k AS ({sql_parts.keyed(_ONCE)}),
touched AS (SELECT DISTINCT batch_id AS b, station_id, year, year_month FROM k),
x AS (
    SELECT t.b AS batch_id, t.station_id, t.year, t.year_month, k.t
    FROM touched t JOIN k
      ON k.station_id IS NOT DISTINCT FROM t.station_id AND k.year IS NOT DISTINCT FROM t.year
     AND k.year_month IS NOT DISTINCT FROM t.year_month AND k.batch_id <= t.b
)
""" + sql_parts.statistics("x", ["batch_id", *_K])
STATION_MONTH_COVERAGE_SQL = f"""
WITH per_time AS (
    SELECT station_id, year, year_month, timestamp, count(*) AS n,
           count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS missing
    FROM ({sql_parts.keyed(_ONCE)}) GROUP BY ALL
)
SELECT station_id, year, year_month, CAST(sum(n) AS BIGINT) AS rows, count(timestamp) AS distinct_times,
       CAST(sum(CASE WHEN timestamp IS NOT NULL THEN n - 1 ELSE 0 END) AS BIGINT) AS repeated_times,
       CAST(sum(missing) AS BIGINT) AS missing_values, min(timestamp) AS first_reading, max(timestamp) AS last_reading
FROM per_time GROUP BY station_id, year, year_month
"""
