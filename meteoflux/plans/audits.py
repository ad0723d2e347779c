"""Jobs that check the feed and the charts made from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflux.operators import audits
from meteoflux.plans import sql_parts
from meteoflux.plans.pipelines import DETECT_QUIET_PERIODS_SQL, REPORT_POINTS_FROM_BATCHES_SQL
from meteoflux.sources.tables import read_table


def redelivered_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records that deliver a reading again, after a retried send or a restarted ingest."""
    return audits.redelivered_readings(read_table(spark, tables_dir, "temperature_log"))


def landing_lag_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delay between arrival and landing of each landing batch's records."""
    return audits.landing_lag(read_table(spark, tables_dir, "temperature_log"), read_table(spark, tables_dir, "landing_batches"))


def landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset ranges of the log that the landing job skipped, still has to land, or landed repeatedly."""
    return audits.landing_audit(read_table(spark, tables_dir, "temperature_log"), read_table(spark, tables_dir, "landing_batches"))


def message_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the messages carry, with which JSON types and since when."""
    return audits.message_fields(read_table(spark, tables_dir, "temperature_log"))


def reports_due_after_burst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station-year reports to rebuild after each burst of arrivals."""
    return audits.reports_due(read_table(spark, tables_dir, "temperature_log"))


def chart_error_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far report points averaged from several batches are off the value over all readings."""
    return audits.chart_errors(read_table(spark, tables_dir, "temperature_log"), read_table(spark, tables_dir, "offset_commits"))


# DuckDB SQL (tables as views under their names) restating each job's result.
_DECODED = sql_parts.decoded()
REDELIVERED_READINGS_SQL = f"""
WITH d AS (
    SELECT *, row_number() OVER w AS delivery, first_value(partition) OVER w AS first_partition,
           first_value("offset") OVER w AS first_offset, lag(temperature) OVER w AS earlier
    FROM ({_DECODED}) WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY topic, station_id, timestamp ORDER BY arrival, partition, "offset")
)
SELECT partition, "offset", station_id, timestamp, delivery, first_partition, first_offset,
       temperature IS DISTINCT FROM earlier AS changed
FROM d WHERE delivery > 1
"""
LANDING_LAG_PER_BATCH_SQL = """
WITH r AS (SELECT landing_id, landed_at, u.r AS r FROM landing_batches, unnest(ranges) AS u(r)),
held AS (
    SELECT DISTINCT r.landing_id, l.partition, l."offset", epoch_us(r.landed_at) - epoch_us(l."timestamp") AS delay
    FROM r JOIN temperature_log l
      ON l.partition = r.r.partition AND l."offset" >= r.r.from_offset AND l."offset" < r.r.until_offset
)
SELECT b.landing_id, b.landed_at, count(h.delay) AS messages, min(delay) / 1e6 AS min_delay, avg(delay) / 1e6 AS mean_delay,
       max(delay) / 1e6 AS max_delay, count(*) FILTER (WHERE delay > 10000000) AS over_poll
FROM landing_batches b LEFT JOIN held h ON h.landing_id = b.landing_id GROUP BY b.landing_id, b.landed_at
"""
LANDING_AUDIT_SQL = """
WITH r AS (SELECT landing_id, u.r AS r FROM landing_batches, unnest(ranges) AS u(r)),
n AS (
    SELECT l.partition, l."offset" AS o, count(DISTINCT r.landing_id) AS batches
    FROM temperature_log l LEFT JOIN r
      ON l.partition = r.r.partition AND l."offset" >= r.r.from_offset AND l."offset" < r.r.until_offset
    GROUP BY l.partition, l."offset"
),
s AS (
    SELECT *, CASE WHEN batches > 1 THEN 'repeated' WHEN batches = 1 THEN 'once'
                   WHEN o < max(o) FILTER (WHERE batches > 0) OVER (PARTITION BY partition) THEN 'skipped' ELSE 'waiting' END AS state
    FROM n
),
g AS (
    SELECT *, row_number() OVER (PARTITION BY partition ORDER BY o)
              - row_number() OVER (PARTITION BY partition, state, batches ORDER BY o) AS run
    FROM s
)
SELECT partition, min(o) AS from_offset, max(o) + 1 AS until_offset, state, batches, count(*) AS messages
FROM g WHERE state <> 'once' GROUP BY partition, run, state, batches
"""
REPORTS_DUE_AFTER_BURST_SQL = f"""
WITH b AS ({DETECT_QUIET_PERIODS_SQL}),
r AS (
    SELECT d.topic, b.quiet_at, d.station_id, CAST(year(d.timestamp AT TIME ZONE 'UTC') AS INTEGER) AS year,
           count(*) AS readings, count(DISTINCT month(d.timestamp AT TIME ZONE 'UTC')) AS months
    FROM ({_DECODED}) d JOIN b ON b.topic = d.topic AND d.arrival BETWEEN b.session_start AND b.session_end
    WHERE d.station_id IS NOT NULL AND d.timestamp IS NOT NULL AND d.temperature IS NOT NULL
    GROUP BY ALL
)
SELECT *, quiet_at = min(quiet_at) OVER (PARTITION BY topic, station_id, year) AS is_new FROM r
"""
_MONTH = ["station_id", "year", "year_month"]
_ONCE = f'(SELECT DISTINCT ON (partition, "offset") * FROM ({sql_parts.COMMIT_BATCH_RECORDS}))'
_WHOLE = f"WITH k AS ({sql_parts.keyed(_ONCE)}) " + sql_parts.statistics("k", _MONTH)
_SAVES = f"""
    SELECT station_id, year, year_month, count(DISTINCT commit_id) AS parts
    FROM ({sql_parts.keyed("(" + sql_parts.COMMIT_BATCH_RECORDS + ")")}) GROUP BY station_id, year, year_month
"""
CHART_ERROR_AUDIT_SQL = f"""
SELECT s.station_id, s.year, s.metric, s.year_month, p.parts, s.value AS shown,
       CASE s.metric WHEN 'mean' THEN c.mean WHEN 'mode' THEN c.mode ELSE c.median END AS correct
FROM ({REPORT_POINTS_FROM_BATCHES_SQL}) s
JOIN ({_SAVES}) p ON p.station_id = s.station_id AND p.year_month = s.year_month
JOIN ({sql_parts.rounded_from_floats(_WHOLE)}) c ON c.station_id = s.station_id AND c.year_month = s.year_month
WHERE p.parts > 1
"""
