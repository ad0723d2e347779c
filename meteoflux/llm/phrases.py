"""Mining collocations: phrases whose words occur together more often than their parts suggest.

A phrase of up to four words is a beginning of a suffix, the text from one word
on. Suffixes are routed by their leading words, so that a task holds all that
begin alike, and sorted there by a multikey three-way quicksort: pointers to
suffixes are parted by one word at a time into less, equal and greater, and the
equal ones by their next word. The size of an equal part is the count of a
phrase. Parts that are too small for a frequent phrase are abandoned.

Most pairs of words are rare, and no frequent phrase holds a rare pair. So pairs
are counted first, the frequent ones are noted in a filter of fixed size, and
suffixes end where the filter doesn't know the next pair.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflux.llm.tables import documents, saved, slices

MOST_WORDS = 4
LEAST_COUNT = 30
MOST_PHRASES = 2000
#: A phrase is dropped where a longer one makes up so many hundredths of its occurrences.
SHARE_IN_LONGER = 80
#: The filter of frequent pairs has this many cells of 64 bits, 16 MB, whatever the corpus.
FILTER_CELLS = 1 << 21
#: Distinct suffixes that a task sorts at a time; those with the same leading words stay together.
SUFFIXES_AT_ONCE = 1_000_000

# A to Z become small, tabs spaces, and all that ends a piece a full stop.
_CHARACTERS = bytes(
    byte + 32 if 65 <= byte <= 90 else 32 if byte == 9 else 46 if byte in b".,;:!?\n\x0b\x0c\r" else byte for byte in range(256)
)


def numbered_words(values: list[str]) -> tuple[np.ndarray, list[bytes]]:
    """The words of some texts as numbers in order of occurrence, 0 between pieces, and the words by number."""
    found = "\n".join(values).encode().translate(_CHARACTERS).replace(b".", b" . ").split()
    names = [b".", *set(found).difference([b"."])]
    number = {word: i for i, word in enumerate(names)}
    # Pieces after the last word keep suffixes within the array.
    return np.array([*map(number.__getitem__, found), *[0] * MOST_WORDS], np.int64), names


def equal_parts(words: np.ndarray, weights: np.ndarray, least: int):
    """Multikey three-way quicksort of suffixes, given as rows of word numbers that 0 fills up.

    Yields arrays for the parts whose suffixes share their first words: how many
    words, a suffix of each part, and the part's weight, if that is at least
    ``least``. All parts of a round are handled at once; smaller ones are abandoned.
    """
    pointers = np.arange(len(words))
    sizes, depth = np.array([len(words)] if len(words) else [], np.int64), np.zeros(min(1, len(words)), np.int64)
    while len(sizes):
        part = np.repeat(np.arange(len(sizes)), sizes)
        word = words[pointers, depth[part]]
        pivot = word[np.cumsum(sizes) - sizes + sizes // 2]
        order = np.sign(word - pivot[part])
        parts = []
        for side in (-1, 0, 1):
            inside = order == side
            own, members = part[inside], pointers[inside]
            keep = np.bincount(own, weights[members], len(sizes)) >= least
            if side == 0:
                keep &= pivot > 0  # suffixes that end here have no more words
                first = np.searchsorted(own, np.nonzero(keep)[0])
                yield depth[keep] + 1, members[first], np.bincount(own, weights[members], len(sizes))[keep].astype(np.int64)
                keep &= depth + 1 < words.shape[1]
            parts.append((members[keep[own]], np.bincount(own, minlength=len(sizes))[keep], depth[keep] + (side == 0)))
        pointers, sizes, depth = (np.concatenate(x) for x in zip(*parts))


def _by_language(batches):
    """The texts of each slice of the documents by language."""
    for batch, values in slices(batches):
        groups: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), values):
            groups.setdefault(lang, []).append(text)
        yield from groups.items()


def _counts(lang: str, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrases.cast(pa.string()), pa.array(n, pa.int64())], names=["lang", "phrase", "n"])


def count_short(docs: DataFrame) -> DataFrame:
    """``lang, phrase, n`` of all single words and pairs, and of the empty phrase, which stands before every word."""

    def count(batches):
        for lang, values in _by_language(batches):
            ids, names = numbered_words(values)
            pairs, n = np.unique(ids[:-1] * len(names) + ids[1:], return_counts=True)
            first, second = np.divmod(pairs, len(names))
            whole = (first > 0) & (second > 0)
            words, single = pa.array(names, pa.binary()), np.bincount(ids, minlength=len(names))[1:]
            joined = pc.binary_join_element_wise(words.take(pa.array(first[whole])), words.take(pa.array(second[whole])), b" ")
            yield _counts(lang, pa.concat_arrays([pa.array([b""]), words[1:], joined]), np.concatenate([[single.sum()], single, n[whole]]))

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _filter_bits(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """The two bits of the filter for each pair of words, given by their checksums."""
    mixed = (first << np.uint64(32) | second) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return [(mixed >> np.uint64(shift)).astype(np.int64) % (FILTER_CELLS * 64) for shift in (1, 33)]


def _checksums(lang: str, words: list[bytes]) -> np.ndarray:
    start = zlib.crc32(lang.encode())
    return np.fromiter((zlib.crc32(word, start) for word in words), np.uint64, len(words))


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A filter that knows all of ``pairs`` (``lang`` and ``phrase``), and by chance few others."""

    def mark(batches):
        for batch in batches:
            if not len(batch):
                continue
            sums = [_checksums(lang, phrase.encode().split(b" ")) for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())]
            bits = np.concatenate(_filter_bits(*np.array(sums).T))
            yield pa.RecordBatch.from_arrays([pa.array(bits >> 6), pa.array((np.uint64(1) << (bits & 63).astype(np.uint64)).view(np.int64))], names=["cell", "bits"])

    cells = pairs.select("lang", "phrase").mapInArrow(mark, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toPandas()
    known = np.zeros(FILTER_CELLS, np.int64)
    known[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return known.view(np.uint64)


def count_suffixes(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``lang, phrase, n`` of the suffixes of three or four words whose pairs the filter knows."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches):
        for lang, values in _by_language(batches):
            ids, names = numbered_words(values)
            sums = _checksums(lang, names)[ids]
            follows = (ids[:-1] > 0) & (ids[1:] > 0)
            for bits in _filter_bits(sums[:-1], sums[1:]):
                follows &= (sent.value[bits >> 6] >> (bits & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            start = np.nonzero(follows[:-2] & follows[1:-1])[0]
            columns = [ids[start], ids[start + 1], ids[start + 2], np.where(follows[start + 2], ids[start + 3], 0)]
            order = np.lexsort(columns[::-1])
            columns = [c[order] for c in columns]
            new = np.nonzero(np.any([np.diff(c, prepend=-1) != 0 for c in columns], axis=0))[0]
            words = pa.array([None, *names[1:]], pa.binary())
            joined = pc.binary_join_element_wise(*[words.take(pa.array(c[new])) for c in columns], b" ", null_handling="skip")
            yield _counts(lang, joined, np.diff(new, append=len(start)))

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def often_begun(rows: pa.Table, least: int) -> pa.Table:
    """Those of ``rows`` (``lead`` and ``n``) whose leading words begin ``least`` or more suffixes."""
    lead = rows.column("lead").combine_chunks().dictionary_encode().indices.to_numpy()
    return rows.filter(pa.array((np.bincount(lead, rows.column("n").to_numpy()) >= least)[lead]))


def count_long(suffixes: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, n`` of the phrases of three or more words that begin ``least`` or more of ``suffixes``."""

    def sort(rows: pa.Table):
        rows = often_begun(rows, least)  # most leading words are rare
        langs = np.array(rows.column("lang").to_pylist(), object)
        for lang in set(langs):
            own = rows.filter(pa.array(langs == lang))
            split = [phrase.encode().split(b" ") for phrase in own.column("phrase").to_pylist()]
            names = [b"", *set(itertools.chain.from_iterable(split))]
            number = {word: i for i, word in enumerate(names)}
            words = np.array([[number[w] for w in words] + [0] * (MOST_WORDS - len(words)) for words in split], np.int64)
            for depth, pointer, n in equal_parts(words, own.column("n").to_numpy(), least):
                long = depth > 2
                found = [b" ".join(split[p][:d]) for p, d in zip(pointer[long], depth[long])]
                yield _counts(lang, pa.array(found, pa.binary()), n[long])

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= SUFFIXES_AT_ONCE:
                rows = pa.Table.from_batches(held).combine_chunks()
                lead = rows.column("lead")
                last = pc.index(pc.equal(lead, lead[-1]), True).as_py()
                if last:  # the last leading words may go on in the next batch
                    yield from sort(rows.slice(0, last))
                    held = rows.slice(last).to_batches()
        if held:
            yield from sort(pa.Table.from_batches(held))

    # Three leading words: a common pair goes to many tasks.
    lead = F.concat_ws(" ", "lang", F.substring_index("phrase", " ", 3))
    routed = suffixes.withColumn("lead", lead).repartition("lead").sortWithinPartitions("lead")
    return routed.mapInArrow(run, "lang string, phrase string, n long")


def _part(first: Column, last: Column) -> Column:
    """The words of a phrase from one to another, counted from 1."""
    return F.array_join(F.slice("words", first, last - first + 1), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of each phrase of two or more words.

    ``counts`` has every phrase that is as frequent, so that all parts are
    there. Of all cuts of a phrase in two the one with the lowest score counts,
    then the first. Decimals keep products exact beyond 64 bits.
    """
    words = F.split("phrase", " ")
    several = counts.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    cut = F.transform(
        F.sequence(F.lit(1), F.size("words") - 1),
        lambda k: F.struct(k.alias("k"), _part(F.lit(1), k).alias("left"), _part(k + 1, F.size("words")).alias("right")),
    )
    cuts = several.select("lang", "phrase", "a", F.inline(cut))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    least = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return least.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def parts_of_longer(counts: DataFrame) -> DataFrame:
    """``lang, phrase, longest_n``: for each phrase inside longer ones, how often the most frequent of these occurs."""
    longer = counts.select("lang", "n", F.split("phrase", " ").alias("words")).where(F.size("words") > 2)
    size = F.size("words")
    inside = F.flatten(
        F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: _part(i, i + n - 1)))
    )
    return longer.select("lang", "n", F.explode(inside).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longest_n"))


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``most`` phrases of each language with the highest scores: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, at least ``least`` times, ``l`` and ``r`` its two
    parts and ``n`` all words of the language. ``score`` is two million times
    ``a`` over ``l + r``, rounded down. Equal scores are ordered by ``a``, then by
    phrase. Phrases that mostly occur inside a longer one are left out. A null
    text is empty, a null language ``und``. Repeated rows count each time.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    short = saved(count_short(rows).where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")
    known = pair_filter(short.where("phrase like '% %'"))
    counts = saved(short.where("phrase != ''").unionByName(count_long(count_suffixes(rows, known), least)), "phrases")
    scored = score_phrases(counts).join(parts_of_longer(counts), ["lang", "phrase"], "left")
    own = scored.where(F.col("longest_n").isNull() | (100 * F.col("longest_n").cast("decimal(19,0)") < SHARE_IN_LONGER * F.col("a").cast("decimal(19,0)")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    total = short.where("phrase = ''").select("lang", "n")
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of each language of the stored documents."""
    return collocations(documents(spark, tables_dir))
