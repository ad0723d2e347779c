"""Shared fragments of the DuckDB SQL that tests compare the jobs with.

The fragments restate the rules independently of the Spark code: UTC calendar
keys, -0.0 folded into 0.0, lower median via ``quantile_disc``, the mode by
ranking a histogram (count, then value, descending), and message decoding with
DuckDB's JSON functions.
"""

from __future__ import annotations

# Landed readings with UTC calendar keys; t is the temperature with -0.0 folded into 0.0.
LANDED_KEYED = """
    SELECT *,
           CAST(year(timestamp AT TIME ZONE 'UTC') AS INTEGER) AS year,
           strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
           temperature + CAST(0 AS FLOAT) AS t
    FROM {source}
"""

# Log records decoded by the message rules. DuckDB's JSON reader rejects a bare NaN,
# so a NaN temperature is first rewritten to a marker string.
LOG_DECODED = """
    SELECT partition, "offset", "timestamp" AS arrival, topic, raw,
           CASE WHEN json_type(j, '$.station_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.station_id') AS INTEGER) END AS station_id,
           CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(j, '$.timestamp'),
                         '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?')
                THEN TRY_CAST(replace(json_extract_string(j, '$.timestamp'), 'T', ' ') || '+00' AS TIMESTAMPTZ)
                WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN to_timestamp(CAST(json_extract_string(j, '$.timestamp') AS BIGINT)) END AS timestamp,
           CASE WHEN json_type(j, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(j, '$.temperature') AS FLOAT)
                WHEN json_type(j, '$.temperature') = 'VARCHAR' AND json_extract_string(j, '$.temperature') = 'NaN~'
                THEN CAST('NaN' AS FLOAT) END AS temperature
    FROM (
        SELECT *, CASE WHEN json_valid(fixed) AND json_type(CAST(fixed AS JSON)) = 'OBJECT'
                       THEN CAST(fixed AS JSON) END AS j
        FROM (
            SELECT *, decode(value) AS raw,
                   regexp_replace(decode(value), '("temperature"\\s*:\\s*)NaN(\\s*[,}}])', '\\1"NaN~"\\2', 'g') AS fixed
            FROM {source}
        )
    )
"""


def keyed(source: str) -> str:
    return LANDED_KEYED.format(source=source)


def decoded(source: str = "temperature_log") -> str:
    return LOG_DECODED.format(source=source)


def statistics(source: str, keys: list[str]) -> str:
    """The four monthly statistics of relation ``source`` (columns keys + t) per ``keys``."""
    k = ", ".join(keys)
    on = " AND ".join(f"s.{c} IS NOT DISTINCT FROM m.{c}" for c in keys)
    return f"""
    SELECT {", ".join("s." + c for c in keys)}, s.average_temperature, s.temperature_range,
           s.median_temperature, m.mode_temperature
    FROM (
        SELECT {k},
               avg(CAST(t AS DOUBLE)) AS average_temperature,
               CAST(max(t) - min(t) AS FLOAT) AS temperature_range,
               CAST(quantile_disc(t, 0.5) AS FLOAT) AS median_temperature
        FROM {source} GROUP BY {k}
    ) s LEFT JOIN (
        SELECT {k}, t AS mode_temperature FROM (
            SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY c DESC, t DESC) AS rk
            FROM (SELECT {k}, t, count(*) AS c FROM {source} WHERE t IS NOT NULL GROUP BY {k}, t)
        ) WHERE rk = 1
    ) m ON {on}
"""


# Explode the saves: commit_id, committed_at, partition (int), next_offset.
SAVES_EXPLODED = """
    SELECT commit_id, committed_at, CAST(u.p.partition AS INTEGER) AS partition, u.p.next_offset AS next_offset
    FROM offset_commits, unnest(positions) AS u(p)
"""

SAVED_NOW = f"""
    SELECT partition, next_offset, commit_id FROM (
        SELECT *, row_number() OVER (PARTITION BY partition ORDER BY committed_at DESC, commit_id DESC) AS rk
        FROM ({SAVES_EXPLODED})
    ) WHERE rk = 1
"""

# Records of the batch that each save closes: offsets from the previous saved position of the partition.
COMMIT_BATCH_RECORDS = f"""
    SELECT r.commit_id, d.partition, d."offset", d.station_id, d.timestamp, d.temperature
    FROM (
        SELECT commit_id, partition,
               coalesce(lag(next_offset) OVER (PARTITION BY partition ORDER BY committed_at, commit_id), 0) AS lo,
               next_offset AS hi
        FROM ({SAVES_EXPLODED})
    ) r JOIN ({LOG_DECODED.format(source="temperature_log")}) d
      ON d.partition = r.partition AND d."offset" >= r.lo AND d."offset" < r.hi
"""

DECIMAL_RE = "[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?"


def trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def number(col: str, sql_type: str) -> str:
    """Summary text read as a number: decimals and 'NaN' only, anything else null."""
    t = trimmed(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS {sql_type}) "
        f"WHEN {t} = 'NaN' THEN CAST('NaN' AS {sql_type}) END"
    )


def report_value(col: str) -> str:
    """A report value: the double from text, rounded to tenths half to even; null for null or NaN."""
    x = number(col, "DOUBLE")
    return f"CASE WHEN isnan({x}) THEN NULL ELSE round_even(({x}) * 10, 0) / 10 END"


def report_series(rounded: str) -> str:
    """Series rows from a relation (station_id, year, year_month, mean, mode, median) of rounded values."""
    return f"""
    WITH pts AS (
        SELECT station_id, year, year_month, 'mean' AS metric, mean AS value FROM ({rounded})
        UNION ALL SELECT station_id, year, year_month, 'mode', mode FROM ({rounded})
        UNION ALL SELECT station_id, year, year_month, 'median', median FROM ({rounded})
    ),
    merged AS (
        SELECT station_id, year, year_month, metric, avg(value) AS value FROM pts
        WHERE station_id IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
        GROUP BY ALL
    )
    SELECT station_id, year, metric,
           CASE metric WHEN 'mean' THEN 'Average Temperature' WHEN 'mode' THEN 'Mode Temperature'
                       ELSE 'Median Temperature' END AS label,
           CAST(row_number() OVER (PARTITION BY station_id, year, metric ORDER BY year_month NULLS LAST) AS INTEGER) AS position,
           year_month, value,
           'Temperature Metrics in ' || year || ' (Station: ' || station_id || ')' AS title,
           station_id || '/' || year AS path
    FROM merged
"""


def rounded_from_floats(summary: str) -> str:
    """Round a typed summary's mean, mode and median, each read from its shortest decimal text."""
    return f"""
    SELECT station_id, year, year_month,
           {report_value("CAST(average_temperature AS VARCHAR)")} AS mean,
           {report_value("CAST(mode_temperature AS VARCHAR)")} AS mode,
           {report_value("CAST(median_temperature AS VARCHAR)")} AS median
    FROM ({summary})
"""
