"""Secrets found by patterns and by character models. All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import random
import re

import pytest
from pyspark.sql import functions as F

from meteoflux.llm import secrets


@pytest.fixture(scope="module")
def ratios(spark):
    docs = spark.createDataFrame([(i, f"the ordinary words of document number {i} and nothing else") for i in range(50)], "doc_id long, text string")
    return secrets.fit_ratios(secrets.labelled_samples(docs, wanted=2000))


def spans(spark, texts, ratios):
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratios).collect()
    return [[(s.kind, s.start, s.end) for s in r.found] for r in sorted(rows, key=lambda r: r.doc_id)]


def by_hand(text):
    """The definition of the three patterns, with Python's regular expressions."""
    kinds = [
        ("assign", re.compile(secrets.ASSIGNMENT, re.ASCII), lambda m: len(m[2]) >= 12),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
        ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 16),
    ]
    found = [(m.start(), i, kind, m.end()) for i, (kind, p, keep) in enumerate(kinds) for m in p.finditer(text) if keep(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_patterns_equal_their_definition(spark, ratios):
    r = random.Random(11)
    parts = ["token", "API_KEY", "apikey", "passwd", "Secret", "=", ":", " ", "  ", '"', "'", "é", "\U0001f600", "\n", "AKIA", "Q7", "0123456789abcdef", "f0", "x.y", "-", "_"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(40))) for _ in range(600)]
    for text, found in zip(texts, spans(spark, texts, ratios)):
        assert [s for s in found if s[0] != "random"] == by_hand(text), text


def test_models_tell_random_strings_from_identifiers(spark, ratios):
    r = random.Random(12)
    words = ["get", "user", "name", "count", "index", "value", "parser", "default", "message", "offset", "partition", "reader", "Temperature", "Station"]
    names = ["_".join(r.choice(words) for _ in range(6)) for _ in range(150)] + ["".join(r.choice(words).title() for _ in range(6)) for _ in range(150)]
    keys = [base64.b64encode(r.randbytes(24)).decode() for _ in range(300)]
    found = spans(spark, [f"see {x} there" for x in names + keys], ratios)
    assert sum(map(bool, found[:300])) <= 3
    assert sum(f[:1] == [("random", 4, 36)] for f in found[300:]) >= 290


def test_random_strings_are_sought_outside_of_the_patterns(spark, ratios):
    key = "q9XvT2mLw8KzR4bNc7YdPf3J"
    text = f"password={key} {key}"
    assert spans(spark, [text], ratios) == [[("assign", 0, 33), ("random", 34, 58)]]


def test_running_totals_of_many_numbers(spark):
    for n in (0, 1, 2, 10, 1000):
        row = spark.range(1).select(secrets.running_totals(F.lit(list(range(n))).cast("array<int>")).alias("x")).first()
        assert row.x == [i * (i + 1) // 2 for i in range(n)]


def test_odd_rows(spark, ratios):
    rows = [(1, None), (1, None), (None, ""), (2, "f" * 300_000), (3, "0123456789abcdef " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("rest", "left", "assign", "found")})
    found = {r.doc_id: r.found for r in secrets.find_secrets(docs, ratios).collect()}
    assert found[1] == found[None] == []
    assert [(s.kind, s.start, s.end) for s in found[2]] == [("hex", 0, 300_000)]
    assert [s.start for s in found[3]] == list(range(0, 340_000, 17))
    assert secrets.find_secrets(docs.limit(0), secrets.fit_ratios(secrets.labelled_samples(docs.limit(0)))).collect() == []
