"""Grouping spelling variants: words that differ by one character, and the common form of each.

Neighbours are found with permuterm rotations. ``$`` marks the end of a word, and
rotating the marked word until an edited character stands last leaves the same
text before it in both words. So words that differ by one replaced character
share such a beginning, and a word with one character more shares it with the
whole rotation of the shorter word. Rotations are sorted, and each range with
one beginning is a set of neighbours. Such a range holds at most one word for
each character that can stand there, and one shorter word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.tables import documents, saved, slices, texts

LEAST_LENGTH = 7
LEAST_COUNT = 2
#: Longer beginnings of rotations are compared by digest, since a word of n letters has 2 n of them.
LONG = 64
#: A form is at least so many times as frequent as its variant.
TIMES = 10
#: Distinct words that a task holds before it hands them on.
WORDS_AT_ONCE = 1_000_000

_LETTERS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 0xC0 else 32 for byte in range(256)
)


def count_words(docs: DataFrame, normalise: Callable[[str, str], str] | None = None) -> DataFrame:
    """``word, n``: how often each run of Latin letters of at least ``LEAST_LENGTH`` occurs; A to Z count as small.

    ``docs`` has ``doc_id`` and ``text`` without nulls in the text.
    ``normalise(doc_id, word)`` may replace a document's word before it is counted.
    """

    def count(batches):
        total: Counter = Counter()

        def words():
            out = pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], names=["word", "n"])
            total.clear()
            return out

        for batch, values in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), values):
                # Characters beyond Latin-1 become question marks, which part words as they do.
                found = text.encode("latin-1", "replace").translate(_LETTERS).split()
                for raw, n in Counter([w for w in found if len(w) >= LEAST_LENGTH]).items():
                    word = raw.decode("latin-1")
                    if normalise:
                        word = normalise(doc_id, word)
                    if len(word) >= LEAST_LENGTH:
                        total[word] += n
            if len(total) >= WORDS_AT_ONCE:
                yield words()
        yield words()

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """The rotations of each word, by what two neighbours have in common: ``beginning, word, n, role``.

    ``role`` is 0 for the whole rotation, where a character may be added, else
    the rotation's last character was left out: 1 where it repeats the one
    before it, so that leaving out either gives the same shorter word, 2 elsewhere.
    """
    length = F.length("word")

    def turned(i: Column, skip: int) -> Column:
        beginning = F.concat(F.substring("word", i + skip + 1, length), F.lit("$"), F.substring("word", F.lit(1), i))
        return F.when(length + 1 - skip > LONG, F.md5(beginning)).otherwise(beginning).alias("beginning")

    def role(i: Column) -> Column:
        repeats = (i > 0) & (F.substring("word", i, F.lit(1)) == F.substring("word", i + 1, F.lit(1)))
        return F.when(repeats, 1).otherwise(2)

    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(turned(i, 0), F.lit(0).alias("role")))
    less = F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.struct(turned(i, 1), role(i).alias("role")))
    return words.select("word", "n", F.inline(F.concat(whole, less)))


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` of each of ``words`` (distinct, with ``n``) that has a neighbour.

    Neighbours differ by exactly one added, missing or replaced character.
    ``best`` is the most frequent one as ``less`` (its negative count) and
    ``word``, of equally frequent ones the first.
    """
    member = F.struct((-F.col("n")).alias("less"), "word", "role")
    ranges = rotations(words).groupBy("beginning").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)

    def near(one: Column):
        # Two words that each lack a character here have another one in its place; role 0 is the word without any.
        return lambda other: (other["word"] != one["word"]) & (other["role"] + one["role"] != 1)

    found = F.transform("members", lambda one: F.struct(one["word"].alias("word"), F.filter("members", near(one)).alias("near")))
    parts = ranges.select(F.inline(found)).where(F.size("near") > 0)
    best = F.array_min(F.transform("near", lambda other: F.struct(other["less"], other["word"])))
    return parts.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``forms`` (stored rows of ``word`` and ``form``) from each word ends.

    Each turn doubles the steps taken. A form is at least ``TIMES`` times as
    frequent as its variant, so that few steps are possible.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(onward, "root", "left_semi").isEmpty():
            return found
        found = saved(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Each word with its common form: ``word, form, root, n, n_near, form_n``.

    ``counts`` has ``word`` and ``n``; nulls, repeated rows of a word (their
    counts are added), shorter and rarer words are taken care of here. ``form``
    is the most frequent neighbour if that is at least ``TIMES`` times as
    frequent, else null, and ``root`` the end of the chain of forms.
    """
    added = counts.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
    words = saved(added.where((F.length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_COUNT)), "spelling")
    joined = words.join(neighbours(words), "word", "left")
    form = F.when(-F.col("best.less") >= TIMES * F.col("n"), F.col("best"))
    known = saved(
        joined.withColumn("form", form).select(
            "word", F.col("form.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("form.less")).alias("form_n")
        ),
        "spelling",
    )
    ends = roots(known.where("form is not null").select("word", "form"))
    return known.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all stored documents."""
    return spelling_variants(count_words(texts(documents(spark, tables_dir))))
