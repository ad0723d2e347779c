"""Jobs on the long-term record: suspect readings, anomalies, trends, day counts and gaps, each reading counted once at its latest value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflux.operators import climate
from meteoflux.operators.batches import latest_deliveries
from meteoflux.plans.statistics import DEDUP_LATEST_DELIVERY_SQL, MONTHLY_SUMMARY_LATEST_SQL
from meteoflux.sources.tables import read_table


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_deliveries(read_table(spark, tables_dir, "landed_readings"))


def suspect_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from their station-month's median, such as -999.0 or jumps of a sensor."""
    return climate.suspect_readings(_latest(spark, tables_dir)).select(
        "station_id", "timestamp", "temperature", "batch_id", "seq", "median_temperature", "spread"
    )


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each monthly mean against the station's usual value for that calendar month."""
    return climate.temperature_anomalies(_latest(spark, tables_dir))


def station_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The temperature trend of each station in degrees per decade."""
    return climate.station_trends(_latest(spark, tables_dir))


def fill_missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates of the monthly means that a station lacks, from how the others deviated in that month."""
    return climate.missing_months(_latest(spark, tables_dir))


def climate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frost, ice, summer and hot days and tropical nights of each station and year."""
    return climate.climate_days(_latest(spark, tables_dir))


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of days without any measurement of each station."""
    return climate.station_outages(_latest(spark, tables_dir))


# DuckDB SQL (tables as views under their names) restating each job's result.
SUSPECT_READINGS_SQL = f"""
WITH r AS (
    SELECT *, date_trunc('month', timestamp AT TIME ZONE 'UTC') AS m, CAST(temperature AS DOUBLE) AS t
    FROM ({DEDUP_LATEST_DELIVERY_SQL})
    WHERE station_id IS NOT NULL AND timestamp IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
),
d AS (SELECT *, abs(t - quantile_disc(t, 0.5) OVER w) AS distance, quantile_disc(t, 0.5) OVER w AS median
      FROM r WINDOW w AS (PARTITION BY station_id, m)),
s AS (SELECT *, quantile_disc(distance, 0.5) OVER (PARTITION BY station_id, m) AS spread FROM d)
SELECT station_id, timestamp, temperature, batch_id, seq, CAST(median AS FLOAT) AS median_temperature, spread
FROM s WHERE spread > 0 AND distance > 5 * spread
"""
_MEANS = f"""
    SELECT station_id, year, year_month, CAST(right(year_month, 2) AS INTEGER) AS month, average_temperature AS t
    FROM ({MONTHLY_SUMMARY_LATEST_SQL})
    WHERE station_id IS NOT NULL AND year_month IS NOT NULL AND average_temperature IS NOT NULL AND NOT isnan(average_temperature)
"""
TEMPERATURE_ANOMALIES_SQL = f"""
SELECT station_id, year_month, month, t AS average_temperature, avg(t) OVER w AS normal_temperature,
       count(*) OVER w AS years, t - avg(t) OVER w AS anomaly
FROM ({_MEANS}) WINDOW w AS (PARTITION BY station_id, month)
"""
STATION_TRENDS_SQL = f"""
WITH m AS ({_MEANS}),
p AS (
    SELECT a.station_id, (b.t - a.t) / (b.year - a.year) AS slope, [a.year_month, b.year_month] AS pair
    FROM m a JOIN m b ON a.station_id = b.station_id AND a.month = b.month AND a.year < b.year
)
SELECT station_id, 10 * quantile_disc(slope, 0.5) AS trend, count(*) AS pairs,
       len(list_distinct(flatten(list(pair)))) AS months
FROM p GROUP BY station_id
"""
FILL_MISSING_MONTHS_SQL = f"""
WITH a AS (SELECT *, CAST(left(year_month, -3) AS INTEGER) AS year FROM ({TEMPERATURE_ANOMALIES_SQL})),
others AS (SELECT year, year_month, month, avg(anomaly) AS shift, count(*) AS stations FROM a GROUP BY ALL),
normals AS (SELECT station_id, month, any_value(normal_temperature) AS normal FROM a GROUP BY ALL),
span AS (SELECT station_id, min(year * 12 + month) AS lo, max(year * 12 + month) AS hi FROM a GROUP BY station_id)
SELECT n.station_id, o.year, o.year_month, n.normal + o.shift AS estimated_temperature, o.stations
FROM normals n JOIN others o ON o.month = n.month JOIN span s ON s.station_id = n.station_id
WHERE o.year * 12 + o.month BETWEEN s.lo AND s.hi
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.station_id = n.station_id AND a.year_month = o.year_month)
"""
_DAYS = f"""
    SELECT station_id, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, min(temperature) AS low, max(temperature) AS high
    FROM ({DEDUP_LATEST_DELIVERY_SQL})
    WHERE station_id IS NOT NULL AND timestamp IS NOT NULL AND temperature <> -999 AND NOT isnan(temperature) GROUP BY ALL
"""
CLIMATE_DAYS_SQL = f"""
SELECT station_id, CAST(year(day) AS INTEGER) AS year, count(*) AS days, count(*) FILTER (WHERE low < 0) AS frost_days,
       count(*) FILTER (WHERE high < 0) AS ice_days, count(*) FILTER (WHERE high >= 25) AS summer_days,
       count(*) FILTER (WHERE high >= 30) AS hot_days, count(*) FILTER (WHERE low >= 20) AS tropical_nights
FROM ({_DAYS}) GROUP BY station_id, year(day)
"""
STATION_OUTAGES_SQL = f"""
WITH d AS (SELECT station_id, day + 1 AS first_day, lead(day) OVER (PARTITION BY station_id ORDER BY day) - 1 AS last_day FROM ({_DAYS}))
SELECT station_id, first_day, last_day, last_day - first_day + 1 AS days,
       len(list_filter(range(CAST(date_trunc('month', first_day) AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 MONTH),
                       lambda m: m >= first_day AND last_day(m) <= last_day)) AS empty_months
FROM d WHERE last_day >= first_day
"""
