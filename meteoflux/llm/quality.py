"""Quality rules: does a text read more like trusted text or like the raw corpus?

Words and their parts are counted as hashed single and paired tokens, once over
the whole corpus and once over trusted documents. A document's ratio is the mean
over its tokens of the log-likelihood ratio between the two multinomials, so
long and short texts compare. Documents below a fixed threshold are rejected,
as are those that fail simple rules about length and repetition.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.tables import documents, kept, slices, texts
from meteoflux.sources.tables import read_table

BUCKETS = 1 << 17
#: Documents whose mean log ratio is below this are rejected.
THRESHOLD = -0.25
#: The trusted multinomial is learnt from at most so many documents.
TRUSTED_DOCUMENTS = 20_000
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
CACHE_ENTRIES = 500_000

_PARTS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff]+")
_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"


class Hasher:
    """Hashed tokens of texts; the hashes of each distinct word are kept while the cache holds them."""

    def __init__(self):
        self._known: dict[bytes, bytes] = {}

    def buckets(self, words: list[list[bytes]]) -> list[np.ndarray]:
        """The buckets of the single and paired tokens of each text, given by its words."""
        wanted = set().union(*words)
        new = wanted.difference(self._known)
        if len(self._known) + len(new) > CACHE_ENTRIES:
            self._known.clear()
            new = wanted
        crc = zlib.crc32
        for word in new:
            self._known[word] = b"".join([crc(part).to_bytes(4, "little") for part in _PARTS.findall(word)])
        out = []
        for text in words:
            one = np.frombuffer(b"".join(map(self._known.__getitem__, text)), "<u4")
            two = (one[:-1] * np.uint32(2654435761) + one[1:]) * np.uint32(2246822519)
            out.append(np.concatenate([one, two >> np.uint32(7)]) % np.uint32(BUCKETS))
        return out


def token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``bucket`` and ``n``, how often it occurs in the texts of a task."""
    hasher, total = kept(Hasher), np.zeros(BUCKETS, np.int64)
    for _, values in slices(batches):
        for buckets in hasher.buckets([v.encode().split() for v in values]):
            total += np.bincount(buckets, minlength=BUCKETS) if len(buckets) > BUCKETS // 8 else 0
            if len(buckets) <= BUCKETS // 8:
                np.add.at(total, buckets, 1)
    used = np.nonzero(total)[0]
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], names=["bucket", "n"])


def count_tokens(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``; the result has a fixed size."""
    rows = docs.select("text").mapInArrow(token_counts, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy(int)] = rows["n"]
    return counts


def log_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """The log-likelihood ratio of each bucket.

    Trusted counts are compared with those expected from the raw share, with one
    added to both, so that a bucket with little evidence stays near zero.
    """
    expected = raw * (trusted.sum() / max(1.0, raw.sum()))
    return np.log((trusted + 1) / (expected + 1)).astype(np.float32)


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """How many words lie in windows of ``size`` words that occur twice or more in the text."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter([number.setdefault(w, len(number)) for w in words], np.int64, len(words))
    window = ids[:n]
    for k in range(1, size):
        window = window * len(number) + ids[k : n + k]
        if k < size - 1 and len(number) ** (k + 2) > 1 << 62 or k == size - 1:
            window = np.unique(window, return_inverse=True)[1]
    again = np.bincount(window)[window] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[size:] -= again
    return int((np.cumsum(edges) > 0).sum())


def score_quality(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, ``log_ratio`` and the verdict ``kept`` for every document.

    A text without words has a ratio of 0 and fails the rules.
    """
    rows = texts(docs, id_col, text_col)
    table = docs.sparkSession.sparkContext.broadcast(ratios)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(batches):
        hasher, ratios = kept(Hasher), table.value
        for batch, values in slices(batches):
            words = [v.encode().split() for v in values]  # splits bytes at ASCII white space only
            counts = []
            for text, own in zip(values, words):
                lines = [x for x in text.split("\n") if x.strip(_SPACES)]
                counts.append((
                    len(own), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
                    len(lines) - len(set(lines)), repeated_words(own),
                ))
            ratio = [float(ratios[b].mean()) if len(b) else 0.0 for b in hasher.buckets(words)]
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array(ratio, pa.float64())], names=["doc_id", *names, "log_ratio"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"doc_id {kind}, {', '.join(f'{n} long' for n in names)}, log_ratio double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("log_ratio") >= threshold))


def fit_ratios(docs: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Log ratios between the documents named in ``trusted_ids`` (a sample of bounded size) and all of ``docs``."""
    ids = trusted_ids.select(F.col("doc_id").alias("id")).where("id is not null").distinct()
    ids = ids.orderBy(F.xxhash64("id", F.lit(6)), "id").limit(TRUSTED_DOCUMENTS)
    trusted = docs.join(F.broadcast(ids), docs["doc_id"] == ids["id"], "left_semi")
    return log_ratios(count_tokens(trusted), count_tokens(docs))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the verdict for every stored document; trusted are those labelled as of good quality."""
    docs = texts(documents(spark, tables_dir))
    return score_quality(docs, fit_ratios(docs, read_table(spark, tables_dir, "labels").where("quality = 1")))
