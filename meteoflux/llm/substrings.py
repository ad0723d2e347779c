"""Passages that several documents share, by content-defined chunking.

Chunk boundaries stand where a gear rolling hash over the bytes of a text is
least among its neighbours, so that they depend on the bytes close to them only:
text inserted earlier moves chunks but doesn't change them, and boundaries are
never far apart. Chunks meet by digest. Neighbouring chunks that other documents
hold too form a repeated passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflux.llm.tables import documents, numbered, saved, slices, texts

#: A boundary follows where the rolling hash is least among so many bytes on either side: chunks of about 40 bytes.
REACH = 20
#: Bytes that a value of the rolling hash covers.
HASHED = 8
#: Longer chunks, which are common only where text repeats itself within the reach, are cut.
MAX_CHUNK = 64
#: Shorter repeated passages are not reported. A passage's first and last chunks reach
#: beyond it, so about 90 bytes more must be equal.
MIN_PASSAGE = 100
#: Rows without an id of their own are numbered from here on; ids are smaller.
OWN_KEYS = 1 << 62

_random = np.random.default_rng(20)
_GEAR = _random.integers(0, 1 << 32, 256, np.uint32)
_PLACES = _random.integers(0, 1 << 63, (2, MAX_CHUNK), np.uint64) * np.uint64(2) + np.uint64(1)
del _random


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear values of the last ``HASHED`` bytes, each shifted by its distance."""
    total, step = _GEAR[data], 1
    while step < HASHED:  # after each step a value covers twice as many bytes
        total[step:] += total[:-step] << np.uint32(step)
        step *= 2
    return total


def least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbouring values, at the place of the first."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def chunk_starts(raw: list[bytes]) -> np.ndarray:
    """Where chunks start in the joined texts; a text's own chunks don't depend on the others."""
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    begin = np.cumsum(lengths) - lengths
    # Gaps keep the texts apart; there, and where a value would cover bytes of a gap, no boundary follows.
    gap = bytes(REACH)
    values = rolling_hash(np.frombuffer(gap.join([b"", *raw, b""]), np.uint8))
    apart = begin + REACH * np.arange(1, len(raw) + 1)
    highest = np.iinfo(np.uint32).max
    values[(apart[:, None] + np.arange(-REACH, HASHED - 1)).ravel()] = highest
    values[-REACH:] = highest
    around = least_of(values, REACH)
    # Of equal values the first counts, so a repeated byte makes no boundaries.
    own = values[REACH:-REACH]
    cut = np.nonzero((own < around[: len(own)]) & (own <= around[REACH + 1 :][: len(own)]))[0] + REACH
    text = np.searchsorted(apart, cut, "right") - 1
    cut = cut - REACH * (text + 1) + 1
    starts = np.union1d(cut[cut < lengths.sum()], begin[lengths > 0])
    spans = np.diff(starts, append=lengths.sum())
    long = np.nonzero(spans > MAX_CHUNK)[0]
    return np.union1d(starts, np.concatenate([np.arange(starts[i], starts[i] + spans[i], MAX_CHUNK) for i in long])) if len(long) else starts


def digests(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each chunk: its bytes weighted by random odd numbers for their places."""
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    value = data.astype(np.uint64) + np.uint64(1)
    one, two = (np.add.reduceat(value * weights[place], starts) for weights in _PLACES)
    return one ^ (one >> np.uint64(29)) ^ lengths.astype(np.uint64), two >> np.uint64(32)


def cut_chunks(docs: DataFrame) -> DataFrame:
    """The chunks of every text: their digest (96 bits), document, start and length in bytes."""

    def cut(batches):
        for batch, values in slices(batches):
            raw = [v.encode() for v in values]
            lengths = np.fromiter(map(len, raw), np.int64, len(raw))
            data = np.frombuffer(b"".join(raw), np.uint8)
            if not len(data):
                continue
            begin = np.cumsum(lengths) - lengths
            starts = chunk_starts(raw)
            one, two = digests(data, starts)
            own = np.searchsorted(begin, starts, "right") - 1  # an empty text starts where the next one does
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(one.view(np.int64)), pa.array(two.astype(np.uint32).view(np.int32)),
                    batch.column("doc_id").take(pa.array(own)), pa.array((starts - begin[own]).astype(np.int32)),
                    pa.array(np.diff(starts, append=len(data)).astype(np.int32)),
                ],
                names=["digest", "digest_more", "doc_id", "start", "length"],
            )

    return docs.mapInArrow(cut, "digest long, digest_more int, doc_id long, start int, length int")


def own_keys(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` (stored, with ``doc_id``, ``row`` and ``text``) with a ``key`` for each, and the ids of keys that are none.

    The key is the id. A row without one, or whose id an earlier row has, gets a
    number beyond ``OWN_KEYS`` instead, so that it comes after all others.
    """
    own = F.lit(OWN_KEYS) + F.col("row")
    taken = rows.groupBy("doc_id").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1 and doc_id is not null")
    again = saved(rows.select("doc_id", "row").join(taken, "doc_id").where("row != first").select("row", own.alias("own"), "doc_id"), "passages")
    keyed = rows.join(again.select("row", "own"), "row", "left")
    key = F.when(F.col("doc_id").isNull(), own).otherwise(F.coalesce("own", "doc_id"))
    return keyed.select(key.alias("doc_id"), "text"), again.select("own", "doc_id")


def repeated_passages(docs: DataFrame, min_passage: int = MIN_PASSAGE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that other documents hold too: ``doc_id, start, end, first_doc_id, kept, key``.

    ``start`` and ``end`` are bytes of the UTF-8 text. ``first_doc_id`` is the
    smallest id among the documents that share the passage; ``kept`` is true
    there, so that removing the other rows' passages leaves one of each.
    Passages with different first documents may adjoin; the
    least length holds for all that adjoin together. Every row is a document of
    its own: ``key`` tells rows apart that share an id or have none, and these
    come after all others when the first document is chosen.
    """
    rows = numbered(texts(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long")), None, "passages")
    keyed, ids = own_keys(rows)
    chunks = cut_chunks(keyed)
    # Combined before the shuffle: a chunk in very many documents costs one row per task.
    shared = (
        chunks.groupBy("digest", "digest_more")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
        .where("first_doc_id < last_doc_id")
        .drop("last_doc_id")
    )
    found = chunks.join(shared, ["digest", "digest_more"]).withColumn("end", F.col("start") + F.col("length"))
    in_text = Window.partitionBy("doc_id").orderBy("start", "end")
    so_far = in_text.rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start") > F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    parted = F.col("apart") | (F.col("first_doc_id") != F.lag("first_doc_id").over(in_text))
    parts = (
        found.withColumn("apart", apart)
        .withColumn("parted", parted)
        .withColumns({"run": F.count_if("apart").over(so_far), "part": F.count_if("parted").over(so_far)})
        .groupBy("doc_id", "run", "part")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
        .withColumn("own", F.col("first_doc_id") == F.col("doc_id"))
    )
    # Common phrases part a passage too. They go with what stands around them, but what occurs here first is always kept.
    run, in_run = Window.partitionBy("doc_id", "run"), Window.partitionBy("doc_id", "run").orderBy("part")
    stretch = Window.partitionBy("doc_id", "run", "stretch")
    length = F.col("end") - F.col("start")
    first = (
        F.when(F.col("own") | (F.col("any_own") & (F.col("stretch_length") < min_passage)), F.col("doc_id"))
        .when(length < min_passage, F.col("longest"))
        .otherwise(F.col("first_doc_id"))
    )
    passages = (
        parts.withColumns({"run_length": F.max("end").over(run) - F.min("start").over(run), "any_own": F.max("own").over(run)})
        .where(F.col("run_length") >= min_passage)
        .withColumn("turned", F.coalesce(F.col("own") != F.lag("own").over(in_run), F.lit(False)))
        .withColumn("stretch", F.count_if("turned").over(in_run))
        .withColumns({"stretch_length": F.max("end").over(stretch) - F.min("start").over(stretch), "longest": F.max_by("first_doc_id", length).over(stretch)})
        .withColumn("first_doc_id", first)
        .withColumn("parted", F.coalesce(F.col("first_doc_id") != F.lag("first_doc_id").over(in_run), F.lit(False)))
        .withColumn("passage", F.count_if("parted").over(in_run))
        .groupBy("doc_id", "run", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
        .select(F.col("doc_id").alias("key"), "start", "end", F.col("first_doc_id").alias("first_key"))
    )
    for key, name in (("key", "doc_id"), ("first_key", "first_doc_id")):
        real = ids.select(F.col("own").alias(key), F.col("doc_id").alias(name))
        passages = passages.join(real, key, "left").withColumn(name, F.when(F.col(key) < OWN_KEYS, F.col(key)).otherwise(F.col(name)))
    return passages.select("doc_id", "start", "end", "first_doc_id", (F.col("key") == F.col("first_key")).alias("kept"), "key")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages that stored documents share."""
    return repeated_passages(documents(spark, tables_dir))
