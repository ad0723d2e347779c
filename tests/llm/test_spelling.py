"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from meteoflux.llm import spelling
from meteoflux.llm.tables import texts


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_hand(counts: dict[str, int]) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if differ_by_one(v, w)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_neighbours_forms_and_roots_equal_brute_force(spark):
    r = random.Random(3)
    words = {"mmmmmmmm": 5000, "mmmmmmmn": 400, "mmmmmmnn": 39, "mmmmmnnn": 3, "mmmnnnn": 2}  # a chain of forms
    while len(words) < 500:
        words["".join(r.choice("abé") for _ in range(r.randrange(6, 10)))] = r.choice([1, 2, 2, 3, 25, 300])
    long = "xy" * 60
    words |= {long: 50, long[:30] + long[31:]: 3, long[:-1] + "z": 4, long + "y": 2}
    rows = [(w, n) for w, n in words.items()] + [(None, 9)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert {tuple(r) for r in found} == by_hand(words) and len(found) == len(by_hand(words))
    assert {r.word: r.root for r in found}["mmmmmnnn"] == "mmmmmmmm"


def test_counts_follow_runs_of_letters(spark):
    rows = [(1, "Straßenbahn, STRAßENBAHN! überall×über 日本abcdefg_Abcdefg9 short"), (1, None), (None, "abcdefg"), (2, "a" * 5000 + " " + "a" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("x"))
    found = {r.word: r.n for r in spelling.count_words(texts(docs)).collect()}
    assert found == {"straßenbahn": 2, "überall×über": 1, "abcdefg": 3, "a" * 5000: 2}
    assert {r.word for r in spelling.spelling_variants(spelling.count_words(texts(docs))).collect()} == {"straßenbahn", "abcdefg", "a" * 5000}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
