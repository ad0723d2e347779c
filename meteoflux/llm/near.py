"""Near-duplicate documents by consistent weighted sampling.

A document is its set of five-word shingles, each weighted by how often it
occurs there times the mean inverse document frequency of its words. Improved
consistent weighted sampling draws shingles so that two documents draw the same
one with a probability equal to their weighted Jaccard similarity. Documents
that agree in a band of draws are compared, and those with a similarity of at
least 0.8 are linked. Linked documents form a group.

Identical texts are put together first. Documents that agree in a band aren't
compared all with all: in each turn one of them is compared with those not yet
connected with it, until a turn connects nothing more. The first turn takes the
text that shares most with others, which is mostly the original of its copies.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.components import connected_components
from meteoflux.llm.tables import documents, kept, numbered, saved, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 3
#: Pairs that agree in a smaller share of draws are not compared word by word; a pair of the
#: least similarity wanted falls below this once in tens of thousands.
AGREEMENT = 0.55
FREQUENCY_BUCKETS = 1 << 18
_SLOTS = 1 << 15
CACHE_ENTRIES = 500_000


class Words(dict):
    """64-bit hashes of words; those of distinct words are kept while the cache holds them."""

    def __missing__(self, word: str) -> int:
        raw = word.encode()
        value = self[word] = zlib.crc32(raw) << 32 | zlib.crc32(raw, 0x9E3779B9)
        return value

    def hashes(self, words: list[str]) -> np.ndarray:
        """The hash of each word of a text."""
        if len(self) > CACHE_ENTRIES:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents each bucket of words occurs, over all of ``docs``; the result has a fixed size.

    The last value is the number of documents.
    """

    def count(batches):
        words, total = kept(Words), np.zeros(FREQUENCY_BUCKETS + 1, np.int64)
        for _, values in slices(batches):
            for own in (words.hashes(v.split()) for v in values):
                total[np.unique(own % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)] += 1
            total[-1] += len(values)
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(FREQUENCY_BUCKETS + 1)
    counts[rows["bucket"].to_numpy(int)] = rows["n"]
    return counts


def word_weights(frequencies: np.ndarray) -> np.ndarray:
    """The inverse document frequency of each bucket, from 1 (in every document) to 2 (in one).

    The narrow range lets rare words count more without letting a single edit,
    which always makes rare shingles, outweigh a text in common.
    """
    n = max(2.0, frequencies[-1])
    return (2 - np.log(np.maximum(frequencies[:-1], 1)) / np.log(n)).astype(np.float32)


def shingles(words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, given by its words' hashes, and their weights.

    A text of fewer words is one shingle; an empty one has none.
    """
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return np.empty(0, np.uint64), np.empty(0, np.float32)
    n = len(words) - size + 1
    value, weight = np.full(n, size, np.uint64), np.zeros(n, np.float32)
    own = weights[(words % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)]
    for k in range(size):
        value = (value ^ words[k : n + k]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(31)
        weight += own[k : n + k]
    value, first, times = np.unique(value, return_index=True, return_counts=True)
    return value, weight[first] / size * times


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts' shingles; two empty texts are alike."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][in_a], b[1][in_b]).sum())
    total = float(a[1].sum() + b[1].sum()) - shared
    return shared / total if total else 1.0


class Sampler:
    """Improved consistent weighted sampling.

    The random numbers of a shingle and draw come from tables of ``_SLOTS``
    rows; the shingle's own hash, not its row, is what is drawn.
    """

    def __init__(self, draws: int = BANDS * ROWS):
        random = np.random.default_rng(10)
        rate = random.gamma(2, 1, (_SLOTS, draws)).astype(np.float32)
        log_c = np.log(random.gamma(2, 1, (_SLOTS, draws))).astype(np.float32)
        shift = random.random((_SLOTS, draws)).astype(np.float32)
        self._rate, self._shift = rate, shift
        self._start = log_c - rate * (1 - shift)  # the key of level 0
        self._draws = np.arange(draws)

    def draw(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """A 64-bit value for each draw: the shingle drawn and its weight's level."""
        best = np.full(len(self._draws), np.inf, np.float32)
        out = np.zeros(len(self._draws), np.uint64)
        for start in range(0, len(values), 512):  # as many as a processor's cache holds
            value, log = values[start : start + 512], np.log(weights[start : start + 512])[:, None]
            slot = (value >> np.uint64(49)).astype(np.int64)
            rate = self._rate.take(slot, 0)
            level = log / rate
            level += self._shift.take(slot, 0)
            np.floor(level, out=level)
            rate *= level
            key = self._start.take(slot, 0)
            key -= rate
            least = key.argmin(0)
            lower = key[least, self._draws] < best
            best = np.where(lower, key[least, self._draws], best)
            drawn = (value[least] ^ (level[least, self._draws].astype(np.int64).view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))) * np.uint64(0x9E3779B97F4A7C15)
            out = np.where(lower, drawn, out)
        return out


def signatures(rows: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``row``, ``bands`` (a hash per band) and ``draws`` (the lower 16 bits of each) of every text."""
    table = rows.sparkSession.sparkContext.broadcast(word_weights(frequencies))

    def sign(batches):
        words, sampler, weights = kept(Words), Sampler(), table.value
        for batch, values in slices(batches):
            hashed = [words.hashes(v.split()) for v in values]  # one after the other, cached words stay at hand
            drawn = np.array([sampler.draw(*shingles(own, weights)) for own in hashed])
            bands = np.zeros((len(values), BANDS), np.uint64)
            for k in range(ROWS):
                bands = (bands ^ drawn[:, k::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
                bands ^= bands >> np.uint64(32)
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
                    pa.array([d.tobytes() for d in (drawn >> np.uint64(48)).astype(np.uint16)], pa.binary()),
                ],
                names=["row", "bands", "draws"],
            )

    return rows.select("row", "text").mapInArrow(sign, "row long, bands array<long>, draws binary")


def bucket_members(signed: DataFrame) -> DataFrame:
    """``bucket, row, component, company`` for every bucket that holds several texts.

    There is one for each value of a band, and one for each pair of values of
    neighbouring bands, which only closely similar texts share. Each text starts
    as its own component. ``company`` is the number of texts in all of its
    buckets: edited copies keep most draws of their original, so the original
    has the most.
    """
    following = F.concat(F.slice("bands", 2, BANDS - 1), F.slice("bands", 1, 1))
    alone = F.transform("bands", lambda band, i: F.xxhash64(i, band))
    paired = F.transform(F.arrays_zip(F.col("bands").alias("x"), following.alias("y")), lambda z, i: F.xxhash64(i, z["x"], z["y"]))
    buckets = signed.select("row", F.explode(F.concat(alone, paired)).alias("bucket"))
    several = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(buckets.join(several, "bucket"), "near-duplicates")
    company = saved(shared.groupBy("row").agg(F.sum("n").alias("company")), "near-duplicates")
    return saved(shared.drop("n").join(company, "row").withColumn("component", F.col("row")), "near-duplicates")


def candidate_pairs(members: DataFrame, draws: DataFrame, turn: int) -> DataFrame:
    """``one`` and ``row`` with their components: in each bucket, one text with all that aren't connected with it yet.

    In the first turn that is the text with the most company, later any,
    another one from turn to turn and from bucket to bucket. ``draws`` are those of each ``row``.
    """
    order = F.xxhash64("row", "bucket", F.lit(turn)) if turn else -F.col("company")
    chosen = members.groupBy("bucket").agg(
        F.min(F.struct(order.alias("order"), "row", "component")).alias("one"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    pairs = members.join(chosen.where("low < high").select("bucket", "one"), "bucket").where(F.col("component") != F.col("one.component"))

    def agreeing(batches):
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, BANDS * ROWS) for c in ("draws", "one_draws"))
            yield batch.select(["one", "row", "one_component", "component"]).filter(pa.array((one == two).mean(1) >= AGREEMENT))

    # Similar texts meet in many buckets, so their draws are looked up once a pair.
    pairs = pairs.select(F.col("one.row").alias("one"), "row", F.col("one.component").alias("one_component"), "component").distinct()
    sides = pairs.join(draws.select(F.col("row").alias("one"), F.col("draws").alias("one_draws")), "one").join(draws, "row")
    return sides.mapInArrow(agreeing, "one long, row long, one_component long, component long")


def all_links(texts_by_row: DataFrame, signed: DataFrame, frequencies: np.ndarray, least: float) -> tuple[DataFrame, DataFrame]:
    """Links between similar texts (``a, b``), and the components that they form (``node, component``).

    Turns go on until one with texts chosen at random finds no link between components.
    """
    members = bucket_members(signed)
    # Most texts share no bucket; the others are taken out once instead of in every turn. Stored numbers have a
    # known size, so that Spark sends them to the texts while they are few.
    components = saved(members.select("row", "component").distinct(), "near-duplicates")
    texts_by_row = saved(texts_by_row.join(components.select("row"), "row", "left_semi"), "near-duplicates")
    draws = saved(signed.select("row", "draws").join(components.select("row"), "row", "left_semi"), "near-duplicates")
    links = None
    for turn in itertools.count():
        new = saved(similar_pairs(texts_by_row, candidate_pairs(members, draws, turn), frequencies, least), "near-duplicates")
        links = new if links is None else links.unionByName(new)
        if not new.isEmpty():
            joined = connected_components(new.select(F.col("one_component").alias("a"), F.col("component").alias("b")))
            wholes = joined.select(F.col("node").alias("component"), F.col("component").alias("whole"))
            components = saved(_merged(components, wholes), "near-duplicates")
            members = saved(_unconnected(_merged(members, wholes)), "near-duplicates")
        elif turn:
            pairs = links.select(F.least("one", "row").alias("a"), F.greatest("one", "row").alias("b")).distinct()
            return pairs, components.withColumnRenamed("row", "node")


def _merged(rows: DataFrame, wholes: DataFrame) -> DataFrame:
    """``rows`` with each ``component`` replaced by the ``whole`` that it has become part of."""
    return rows.join(wholes, "component", "left").withColumn("component", F.coalesce("whole", "component")).drop("whole")


def _unconnected(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several components; the others have no more pairs to compare."""
    ends = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(ends.where("low < high").select("bucket"), "bucket", "left_semi")


def similar_pairs(texts_by_row: DataFrame, pairs: DataFrame, frequencies: np.ndarray, least: float) -> DataFrame:
    """Those of ``pairs`` (texts ``one`` and ``row``) whose weighted Jaccard similarity is at least ``least``."""
    table = texts_by_row.sparkSession.sparkContext.broadcast(word_weights(frequencies))

    def compare(batches):
        words, weights = kept(Words), table.value

        for batch, values in slices(batches):
            # A text is often compared with many.
            ones = batch.column("one_text").to_pylist()
            known = {text: shingles(words.hashes(text.split()), weights) for text in {*ones, *values}}
            alike = [similarity(known[one], known[other]) >= least for one, other in zip(ones, values)]
            yield batch.drop_columns(["one_text", "text"]).filter(pa.array(alike, pa.bool_()))

    # The text that occurs in many pairs comes first, so that the comparisons are dealt by the other.
    first = pairs.join(texts_by_row.select(F.col("row").alias("one"), F.col("text").alias("one_text")), "one")
    return first.join(texts_by_row, "row").select(*pairs.columns, "one_text", "text").mapInArrow(compare, pairs.schema)


def near_duplicates(
    docs: DataFrame, least: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None
) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size, n_links, kept``.

    Documents of a class are connected by links of at least the given
    similarity. ``class_id`` is its smallest id (a null id comes last), and that
    document is kept. ``n_links`` counts the links found between a document's
    text and other texts. Identical texts always share a class. ``row_col`` may
    name a column that numbers the rows of a stored table, which then isn't stored again.
    """
    given = [F.col(row_col).alias("row")] if row_col else []
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *given)
    rows = numbered(rows, "row" if row_col else None, "near-duplicates").withColumn("digest", F.unhex(F.md5(F.encode("text", "UTF-8"))))
    copies = rows.groupBy("digest").agg(F.min("row").alias("text_row"))
    named = saved(rows.select("row", "doc_id", "digest").join(copies, "digest").drop("digest"), "near-duplicates")
    repeated = saved(named.where("row != text_row").select("row"), "near-duplicates")
    distinct = rows.join(repeated, "row", "left_anti").select("row", "text")
    frequencies = word_frequencies(rows)
    signed = saved(signatures(distinct, frequencies), "near-duplicates")
    links, components = all_links(distinct, signed, frequencies, least)
    counts = links.select(F.explode(F.array("a", "b")).alias("text_row")).groupBy("text_row").agg(F.count("*").alias("n_links"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    members = (
        named.join(components.withColumnRenamed("node", "text_row"), "text_row", "left")
        .join(counts, "text_row", "left")
        .select("doc_id", "row", F.coalesce("component", "text_row").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    classes = members.groupBy("component").agg(F.min(order).alias("first"), F.count("*").alias("class_size"))
    return members.join(classes, "component").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", "n_links", (F.col("row") == F.col("first.row")).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each stored document belongs to."""
    return near_duplicates(documents(spark, tables_dir))
