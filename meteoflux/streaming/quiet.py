"""Live quiet detection and the report refresh it drives.

A burst ends when no message has arrived for ``gap`` seconds. The detector
keeps, per topic, the open burst (first and last arrival, message count) in
Spark's state store through ``applyInPandasWithState``:

* a gap longer than ``gap`` between consecutive arrivals closes a burst;
* the open burst is closed when the processing-time clock has passed its last
  arrival plus ``gap``, either at a batch or when its processing-time timeout
  fires on an idle stream;
* without arrivals there is no state and never a signal;
* a replay takes the whole log in one batch, so its last burst is closed at the end.

Each task first reduces its arrivals to runs, first and last time and number, so
that a topic's state gets a few rows per task and not every arrival.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meteoflux.operators import reports as R
from meteoflux.sources import exports
from meteoflux.streaming import runner

# Ship this module's code with the stateful function, so executors need not
# have the package installed.
register_pickle_by_value(sys.modules[__name__])

QUIET_SECONDS = 120
SIGNAL_SCHEMA = "topic string, session_start timestamp, session_end timestamp, messages long, quiet_at timestamp"
STATE_SCHEMA = "first_us long, last_us long, messages long"


def _signal_rows(topic: str, bursts: list[tuple[int, int, int]], gap_us: int) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "topic": [topic] * len(bursts),
            "session_start": pd.to_datetime([b[0] for b in bursts], unit="us", utc=True),
            "session_end": pd.to_datetime([b[1] for b in bursts], unit="us", utc=True),
            "messages": [b[2] for b in bursts],
            "quiet_at": pd.to_datetime([b[1] + gap_us for b in bursts], unit="us", utc=True),
        }
    )


def merged_runs(first: np.ndarray, last: np.ndarray, messages: np.ndarray, gap_us: int) -> list[tuple[int, int, int]]:
    """Runs of arrivals (first and last time, number) with those no more than the gap apart made one, in order."""
    order = np.argsort(first, kind="stable")
    first, last, messages = first[order], np.maximum.accumulate(last[order]), messages[order]
    starts = np.concatenate(([0], np.flatnonzero(first[1:] - last[:-1] > gap_us) + 1)) if len(first) else np.empty(0, int)
    ends = np.append(starts[1:], len(first)) - 1 if len(first) else starts
    return [(int(first[s]), int(last[e]), int(messages[s : e + 1].sum())) for s, e in zip(starts, ends)]


def arrival_runs(gap_seconds: int = QUIET_SECONDS):
    """The function that reduces a task's arrivals to runs, so that a topic's state sees a few rows per task."""
    gap_us = gap_seconds * 1_000_000

    def reduce(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            for topic, times in chunk.groupby("topic")["arrival_us"]:
                t = times.to_numpy(dtype="int64")
                runs = merged_runs(t, t, np.ones(len(t), "int64"), gap_us)
                yield pd.DataFrame(runs, columns=["first_us", "last_us", "messages"]).assign(topic=topic)

    return reduce


def quiet_signals(gap_seconds: int = QUIET_SECONDS, whole: bool = False):
    """The stateful function: (topic,), chunks of runs, state -> closed bursts.

    A batch may end within a burst, so only a later arrival or the timer closes
    the last one. Where the batch is known to be ``whole``, with nothing to follow,
    a last burst that is older than the gap is closed at once.
    """
    gap_us = gap_seconds * 1_000_000

    def detect(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (topic,) = key
        open_burst = state.get if state.exists else None
        closed: list[tuple[int, int, int]] = []
        if not state.hasTimedOut:
            parts = [c[["first_us", "last_us", "messages"]].to_numpy(dtype="int64") for c in chunks]
            bursts = merged_runs(*np.concatenate(parts).T, gap_us) if parts else []
            for first, last, n in bursts:
                if open_burst is not None and first - open_burst[1] <= gap_us:
                    first, last, n = min(first, open_burst[0]), max(last, open_burst[1]), n + open_burst[2]
                elif open_burst is not None:
                    closed.append(tuple(open_burst))
                open_burst = (first, last, n)
        over = state.hasTimedOut or (whole and open_burst is not None and state.getCurrentProcessingTimeMs() * 1000 - open_burst[1] > gap_us)
        if open_burst is not None and over:
            closed.append(tuple(open_burst))
            open_burst = None
        if open_burst is None:
            if state.exists:
                state.remove()
        else:
            state.update(open_burst)
            state.setTimeoutDuration(gap_seconds * 1000)
        if closed:
            yield _signal_rows(topic, closed, gap_us)

    return detect


def quiet_signal_stream(log_stream: DataFrame, gap_seconds: int = QUIET_SECONDS, whole: bool = False) -> DataFrame:
    """Streaming DataFrame of closed bursts: one row when a burst has been followed by quiet."""
    arrivals = log_stream.select("topic", F.unix_micros("timestamp").alias("arrival_us")).where(
        F.col("topic").isNotNull() & F.col("arrival_us").isNotNull()
    )
    runs = arrivals.mapInPandas(arrival_runs(gap_seconds), f"{STATE_SCHEMA}, topic string")
    return runs.groupBy("topic").applyInPandasWithState(
        quiet_signals(gap_seconds, whole), SIGNAL_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout
    )


def start_quiet_signals(
    log_stream: DataFrame, path: str, checkpoint: str, trigger: Mapping[str, object] = runner.POLL, gap_seconds: int = QUIET_SECONDS
) -> StreamingQuery:
    """Write each quiet signal once to a Parquet table."""
    signals = quiet_signal_stream(log_stream, gap_seconds, dict(trigger) == runner.REPLAY)
    writer = signals.writeStream.format("parquet").option("path", path)
    return runner.start(writer, checkpoint, trigger)


class ReportRefresh:
    """``foreachBatch`` on quiet signals: rebuild all station-year reports once per batch with a signal.

    The summary is read as it is committed at that moment; a batch without
    signals rebuilds nothing. Each rebuild is a new report version, which
    readers take in place of the earlier one.
    """

    def __init__(self, summary_reader, reports_path: str, signals_path: str):
        self.summary_reader = summary_reader
        self.reports_path = reports_path
        self.signals_path = signals_path

    def __call__(self, signals: DataFrame, batch_id: int) -> None:
        signals = signals.persist()  # a row per burst; evaluating them twice would advance the state twice
        try:
            if signals.isEmpty():
                return
            spark = signals.sparkSession
            series = R.report_series(R.rounded_metrics(self.summary_reader(spark)))
            exports.export_reports(series, self.reports_path)
            runner.write_batch_once(signals, f"{self.signals_path}/batch_id={batch_id}")
        finally:
            signals.unpersist()


def start_report_refresh(
    log_stream: DataFrame,
    summary_reader,
    reports_path: str,
    signals_path: str,
    checkpoint: str,
    trigger: Mapping[str, object] = runner.POLL,
    gap_seconds: int = QUIET_SECONDS,
) -> StreamingQuery:
    """Rebuild the reports after each burst of data followed by quiet; never before any data.

    ``summary_reader(spark)`` returns the summary as text (the appended CSV folder).
    """
    refresh = ReportRefresh(summary_reader, reports_path, signals_path)
    writer = quiet_signal_stream(log_stream, gap_seconds, dict(trigger) == runner.REPLAY).writeStream.foreachBatch(refresh)
    return runner.start(writer, checkpoint, trigger)


def read_signals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
