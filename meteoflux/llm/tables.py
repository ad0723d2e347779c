"""Reading documents, and cutting a job into steps that survive lost executors."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.sources.tables import new_run_dir, read_table

#: Characters of text that a Python task handles at a time.
SLICE_CHARS = 4_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ``documents`` table."""
    return read_table(spark, tables_dir, "documents")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of each document; a null text becomes an empty one."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the files instead of computing the rows again, also after
    an executor is lost, and see the same values each time. Texts and token ids
    take much less room with Zstandard than with Parquet's usual compression.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, row_col: str | None, job: str) -> DataFrame:
    """``docs`` with a ``row`` of their own numbers that stays the same whenever they are read.

    ``row_col`` names a column of stored documents that has such numbers; without one the documents are stored here.
    """
    if row_col:
        return docs.withColumn("row", F.col(row_col))
    return saved(docs.withColumn("row", F.monotonically_increasing_id()), job)


def held_out(doc_id, fold: int):
    """Whether a document is in evaluation fold ``fold`` of five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == fold, F.lit(False))


@functools.lru_cache(maxsize=1)
def kept(make: Callable[..., Any], *args: Any) -> Any:
    """``make(*args)``, which later tasks of a worker process take over with what it has learnt.

    Only the last one asked for is kept, so that its memory is free for the operator that follows.
    """
    return make(*args)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Arrow batches cut so that each holds about ``SLICE_CHARS`` of text, or one long document."""
    for batch in batches:
        values = batch.column(text)
        start = size = 0
        for i, length in enumerate(pc.utf8_length(values).to_pylist()):
            size += length
            if size >= SLICE_CHARS:
                yield batch.slice(start, i + 1 - start), values.slice(start, i + 1 - start).to_pylist()
                start, size = i + 1, 0
        if start < len(values):
            yield batch.slice(start), values.slice(start).to_pylist()
