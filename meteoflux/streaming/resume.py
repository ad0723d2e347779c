"""A restartable log consumer that processes every record in exactly one batch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meteoflux.streaming import runner


class RecordBatches:
    """``foreachBatch`` function writing (partition, offset, batch_id) for each record.

    Output goes to the batch's own folder exactly once, so a retried batch
    adds no rows. Structured Streaming writes the batch's
    end positions to the checkpoint only after this function returns, and on
    restart resumes after the last committed batch with a new batch number.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        runner.write_batch_once(batch.select("partition", "offset"), f"{self.path}/batch_id={batch_id}")


def start_consumer(
    log_stream: DataFrame, path: str, checkpoint: str, trigger: Mapping[str, object] = runner.POLL
) -> StreamingQuery:
    """Consume the log from the earliest record (first run) or from the checkpoint (restarts)."""
    return runner.start(log_stream.writeStream.foreachBatch(RecordBatches(path)), checkpoint, trigger)
