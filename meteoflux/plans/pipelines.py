"""End-to-end jobs: the processor's poll, log to reports, and quiet detection."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.functions.codec import encode_reading
from meteoflux.operators import audits
from meteoflux.operators import messages as M
from meteoflux.operators import reports as R
from meteoflux.operators import sessions, stats
from meteoflux.plans import sql_parts
from meteoflux.schemas import MONTHLY_SUMMARY
from meteoflux.sources.log import EARLIEST, offsets_json, publish, read_log
from meteoflux.sources.summary_files import append_summary_csv, read_summary_text
from meteoflux.sources.tables import new_run_dir, read_table, table_path

TOPIC = "temperature"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "temperature_log")


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offset_commits")


def run_poll(
    spark: SparkSession,
    read: Callable[..., DataFrame],
    commits: DataFrame,
    summary_dir: str,
    commits_out: str,
    topic: str = TOPIC,
    partitions: Iterable[int] = (),
) -> bool:
    """One poll of the processor.

    ``read(starting_offsets=..., ending_offsets=...)`` gives the log between two
    offsets per partition, as ``sources.log.read_log`` does. The poll fixes its range
    first, from the saved positions to the largest offsets there are now, and
    then reads just that range: the new readings are summarised per station and
    month and appended as CSV to ``summary_dir``, and only then the new positions
    are saved to ``commits_out``. Records that arrive meanwhile wait for the next
    poll. Returns False, writing nothing, when no partition has new records.
    ``partitions`` names all partitions of the topic, which Kafka wants to know.
    """
    # One row per log partition each.
    starts = dict.fromkeys(partitions, EARLIEST) | {r.partition: r.next_offset for r in M.saved_positions(commits).collect()}
    new = {r.partition: r.next_offset for r in M.next_offsets(read(starting_offsets=starts, ending_offsets=None)).collect()}
    if not new:
        return False
    batch = read(starting_offsets=dict.fromkeys(new, EARLIEST) | starts, ending_offsets=starts | new)
    append_summary_csv(stats.monthly_statistics(M.decode_messages(batch)), summary_dir)
    positions = F.array(*[F.struct(F.lit(str(p)).alias("partition"), F.lit(new[p]).cast("long").alias("next_offset")) for p in sorted(new)])
    save = commits.agg((F.coalesce(F.max("commit_id"), F.lit(0)) + 1).alias("commit_id")).select(
        F.col("commit_id").cast("long"), F.current_timestamp().alias("committed_at"), F.lit(topic).alias("topic"), positions.alias("positions")
    )
    save.write.mode("append").parquet(commits_out)
    return True


def process_new_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One processor poll over the stored log and saves; returns the rows it appended."""
    run = new_run_dir(spark, "processor")
    read = partial(read_log, spark, table_path(tables_dir, "temperature_log"))
    if not run_poll(spark, read, _commits(spark, tables_dir), f"{run}/summary", f"{run}/offset_commits"):
        return spark.createDataFrame([], MONTHLY_SUMMARY)
    return R.typed_summary(read_summary_text(spark, f"{run}/summary"))


def republish_lost(spark: SparkSession, log: DataFrame, work: str, **target) -> DataFrame:
    """Repair job: publish the log's lost readings in the valid form and return them.

    ``target`` says where to, as for ``sources.log.publish``. The readings are written
    down in the new folder ``work`` first, so that what is published and returned is the same.
    """
    audits.lost_readings(log).write.parquet(f"{work}/readings")
    found = spark.read.parquet(f"{work}/readings")
    message = encode_reading(F.col("timestamp"), F.col("station_id"), F.col("temperature")).alias("value")
    publish(found.select("station_id", message), work=f"{work}/publish", **target)
    return found


def recover_lost_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings lost to another date or number format, published again to a log of their own."""
    run = new_run_dir(spark, "lost-readings")
    return republish_lost(spark, _log(spark, tables_dir), run, path=f"{run}/temperature_log")


def next_poll_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offset range of the next poll of each topic, as Kafka's options take it, and how many records it holds."""
    log = _log(spark, tables_dir)
    ranges = M.poll_ranges(log, _commits(spark, tables_dir)).join(log.select("topic").distinct(), "topic", "left_semi")
    starts, ends = defaultdict(dict), defaultdict(dict)
    for r in ranges.collect():  # one row per log partition
        starts[r.topic][r.partition], ends[r.topic][r.partition] = r.start, r.end
    rows = []
    for topic in starts:
        unread = read_log(spark, table_path(tables_dir, "temperature_log"), None, topic, starts[topic], ends[topic])
        rows.append((topic, offsets_json(topic, starts[topic]), offsets_json(topic, ends[topic]), unread.count()))
    return spark.createDataFrame(rows, "topic string, starting_offsets string, ending_offsets string, unread long")


def log_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report series from the whole log, one current summary row per month."""
    summary = stats.monthly_statistics(M.decode_messages(_log(spark, tables_dir)))
    return R.report_series(R.rounded_from_summary(summary))


def report_points_from_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report series from the per-batch partial summaries of the committed log batches."""
    tagged = M.records_by_commit_batch(_log(spark, tables_dir), _commits(spark, tables_dir))
    partial = stats.monthly_statistics(M.decode_messages(tagged, keep=("commit_id",)), extra_keys=["commit_id"])
    return R.report_series(R.rounded_from_summary(partial))


def detect_quiet_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of arrivals per topic and the moment each is followed by 120 s of quiet."""
    return sessions.quiet_periods(_log(spark, tables_dir))


# DuckDB SQL (tables as views under their names) restating each job's result.
_K = ["station_id", "year", "year_month"]
_UNREAD = f"""(
    SELECT d.* FROM ({sql_parts.decoded()}) d LEFT JOIN ({sql_parts.SAVED_NOW}) s ON d.partition = s.partition
    WHERE d."offset" >= coalesce(s.next_offset, 0)
)"""
PROCESS_NEW_MESSAGES_SQL = f"WITH k AS ({sql_parts.keyed(_UNREAD)}) " + sql_parts.statistics("k", _K)
_LOG_SUMMARY = f"WITH k AS ({sql_parts.keyed('(' + sql_parts.decoded() + ')')}) " + sql_parts.statistics("k", _K)
LOG_TO_REPORTS_SQL = sql_parts.report_series(sql_parts.rounded_from_floats(_LOG_SUMMARY))
_BATCH_SUMMARY = f"WITH k AS ({sql_parts.keyed('(' + sql_parts.COMMIT_BATCH_RECORDS + ')')}) " + sql_parts.statistics(
    "k", ["commit_id", *_K]
)
REPORT_POINTS_FROM_BATCHES_SQL = sql_parts.report_series(sql_parts.rounded_from_floats(_BATCH_SUMMARY))
DETECT_QUIET_PERIODS_SQL = """
WITH a AS (SELECT topic, "timestamp" AS ts FROM temperature_log WHERE "timestamp" IS NOT NULL),
g AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 120 SECOND THEN 1 ELSE 0 END AS new
    FROM a WINDOW w AS (PARTITION BY topic ORDER BY ts)
),
s AS (SELECT *, sum(new) OVER (PARTITION BY topic ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT topic, min(ts) AS session_start, max(ts) AS session_end, count(*) AS messages,
       max(ts) + INTERVAL 120 SECOND AS quiet_at
FROM s GROUP BY topic, sid
"""
