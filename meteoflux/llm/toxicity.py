"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags each word as toxic or not. A word's weight is the sum of the
weights of its features (the word itself and its beginnings), and the chain has
a weight for each pair of neighbouring tags. Forward and backward passes give
each word's marginal probability, of which a document's score and its offending
offsets are made.

Labels are given per document, so words are labelled first: a feature marks
toxic words when it stands in many toxic texts and hardly any other. The field
learns from those labelled words; a logistic function of its marginals,
fitted on the same documents, gives the score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.tables import documents, held_out, slices, texts
from meteoflux.sources.tables import read_table

#: At most so many labelled documents of either kind are learnt from.
TRAINING_DOCUMENTS = 3000
#: The tags are learnt from one in so many of the training windows without a toxic word, which bounds the memory of training.
CLEAN_WINDOWS = 4
BEGINNINGS = (3, 4, 5, 6)
#: A marking feature has at least this log-likelihood ratio against standing in toxic texts by chance, and a share
#: of them so many times its share of others.
MARKING_EVIDENCE, MARKING_RATIO = 12, 30
CACHE_ENTRIES = 500_000

_EDGES = re.compile(r"^\W+|\W+$")
_WORD = re.compile(r"\S+")


def features(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings, without outer punctuation and case."""
    word = _EDGES.sub("", word.lower())
    names = [f"={word}", *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)] if word else []
    return [zlib.crc32(name.encode()) for name in names]


class ToxicityField:
    """The trained model: feature weights, tag-pair potentials and the score's logistic coefficients."""

    def __init__(self, features: np.ndarray | None = None):
        self.features = np.zeros(1, np.int64) if features is None else features  # sorted
        self.weights = np.zeros(len(self.features))
        self.bias = -4.0
        self.pairs = np.ones((2, 2))
        self.logistic = np.array([-3.0, 1.0, 1.0])

    def word_weights(self, words: list[list[int]]) -> np.ndarray:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.fromiter(chain.from_iterable(words), np.int64, int(lengths.sum()))
        at = np.minimum(np.searchsorted(self.features, flat), len(self.features) - 1)
        weights = np.where(self.features[at] == flat, self.weights[at], 0.0)
        return np.bincount(np.repeat(np.arange(len(words)), lengths), weights, len(words)) + self.bias

    def passes(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward ratios toxic : other for a batch, time first; rows end at ``lengths``."""
        factor = np.exp(np.clip(scores, -30, 30))
        (a, b), (c, d) = self.pairs
        forward, backward = np.empty_like(factor), np.ones_like(factor)
        ratio = np.full(scores.shape[1], 1.0)
        for t in range(len(scores)):
            ratio = factor[t] * ((b + ratio * d) / (a + ratio * c) if t else 1.0)
            forward[t] = ratio
        ratio = np.ones(scores.shape[1])
        for t in range(len(scores) - 2, -1, -1):
            later = factor[t + 1] * ratio
            ratio = np.where(t + 1 < lengths, (c + d * later) / (a + b * later), 1.0)
            backward[t] = ratio
        return forward, backward

    def marginals(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of each word of each sequence being toxic."""
        out: list[np.ndarray] = [np.empty(0)] * len(sequences)
        order = sorted((i for i, s in enumerate(sequences) if len(s)), key=lambda i: len(sequences[i]))
        for start in range(0, len(order), 256):  # of similar lengths, so that little is padded
            part = order[start : start + 256]
            lengths = np.array([len(sequences[i]) for i in part])
            scores = np.zeros((int(lengths[-1]), len(part)))
            for k, i in enumerate(part):
                scores[: lengths[k], k] = sequences[i]
            forward, backward = self.passes(scores, lengths)
            odds = forward * backward
            for k, i in enumerate(part):
                out[i] = (odds[: lengths[k], k] / (1 + odds[: lengths[k], k]))
        return out

    def summary(self, marginals: np.ndarray) -> tuple[float, float, float]:
        """What the score is made of: a constant, the surest word and the expected number of toxic words."""
        top, total = (float(marginals.max()), float(marginals.sum())) if len(marginals) else (0.0, 0.0)
        top = min(max(top, 1e-6), 1 - 1e-6)
        return 1.0, math.log(top / (1 - top)), math.log(total + 0.01)

    def score(self, marginals: np.ndarray) -> float:
        z = float(np.dot(self.logistic, self.summary(marginals)))
        return 1 / (1 + math.exp(-min(max(z, -50.0), 50.0)))


def label_words(words: list[list[list[int]]], toxic: list[int]) -> list[np.ndarray]:
    """A tag for each word (given by its features) of each document, from the documents' labels."""
    seen = [Counter(), Counter()]
    for document, label in zip(words, toxic):
        seen[label].update({f for w in document for f in w})
    n = [max(1, toxic.count(0)), max(1, toxic.count(1))]

    def marks(feature: int, k: int) -> bool:
        others = seen[0][feature]
        evidence = k * math.log(k / (k + others) * sum(n) / n[1]) + (others and others * math.log(others / (k + others) * sum(n) / n[0]))
        return evidence >= MARKING_EVIDENCE and k / n[1] >= MARKING_RATIO * others / n[0]

    marking = {f for f, k in seen[1].items() if marks(f, k)}
    return [np.array([label and not marking.isdisjoint(w) for w in document], float) for document, label in zip(words, toxic)]


def _least_pair(text: str) -> int:
    words = text.split()
    return min((zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])), default=zlib.crc32(text.encode()))


def train(
    rows: list[tuple[str, int]], steps: int = 60, rate: float = 0.5, decay: float = 1e-4, clean_windows: int = CLEAN_WINDOWS
) -> ToxicityField:
    """Fit the field to labelled texts by gradient steps on the tags' likelihood.

    The tags are learnt from windows of 32 words: from all that hold a toxic word,
    and of the others from one in ``clean_windows``. The score is fitted to whole texts.
    """
    # Near copies would count as independent evidence; they mostly share the least hash of a word pair.
    rows = sorted({(_least_pair(text), label): (text, label) for text, label in sorted(rows)}.values())
    known = {w: features(w) for w in set(chain.from_iterable(_WORD.findall(text) for text, _ in rows))}
    split = [[known[w] for w in _WORD.findall(text)] for text, _ in rows]
    labels = [label for _, label in rows]
    if len(set(labels)) < 2:
        return ToxicityField()
    tags = label_words(split, labels)
    # Windows of the texts, all of one length, with what a window cuts off left to others.
    width, windows, wanted = 32, [], []
    for document, tag in zip(split, tags):
        for at in range(0, len(document), width):
            if tag[at : at + width].any() or at // width % clean_windows == 0:
                windows.append(document[at : at + width])
                wanted.append(tag[at : at + width])
    lengths = np.array([len(w) for w in windows])
    place = np.arange(width)[:, None] < lengths
    tag = np.zeros((width, len(windows)))
    for k, w in enumerate(wanted):
        tag[: len(w), k] = w
    words = [f for w in windows for f in w]
    # Only features of several words can tell anything about others.
    counts = Counter(chain.from_iterable(words))
    field = ToxicityField(np.array(sorted(f for f, k in counts.items() if k > 1) or [0], np.int64))
    flat = np.fromiter(chain.from_iterable(words), np.int64)
    slot = np.minimum(np.searchsorted(field.features, flat), len(field.features) - 1)
    used = field.features[slot] == flat
    slot, word = slot[used], np.repeat(np.arange(len(words)), [len(w) for w in words])[used]
    at_word = np.nonzero(place.T)
    both = place[1:]
    observed = np.array([[((tag[:-1] == i) & (tag[1:] == j) & both).sum() for j in (0, 1)] for i in (0, 1)], float)
    pairs, squares = np.zeros((2, 2)), np.full(len(field.features), 1e-8)
    for _ in range(steps):
        scores = np.zeros((width, len(windows)))
        scores[at_word[1], at_word[0]] = np.bincount(word, field.weights[slot], len(words)) + field.bias
        forward, backward = field.passes(scores, lengths)
        odds = forward * backward
        error = (tag - odds / (1 + odds))[at_word[1], at_word[0]]
        slope = np.bincount(slot, error[word], len(field.features)) - decay * field.weights
        squares += slope**2
        field.weights += rate * slope / np.sqrt(squares)
        later = np.exp(np.clip(scores[1:], -30, 30)) * backward[1:]
        joint = np.array([[field.pairs[0, 0] + 0 * later, field.pairs[0, 1] * later], [field.pairs[1, 0] * forward[:-1], field.pairs[1, 1] * forward[:-1] * later]])
        expected = (joint / joint.sum((0, 1)) * both).sum((2, 3))
        pairs += rate * (observed - expected) / max(1.0, both.sum() / 10)
        field.pairs = np.exp(np.clip(pairs, -3, 3))
    told = np.abs(field.weights) > 0.01
    field.features, field.weights = (field.features[told], field.weights[told]) if told.any() else (field.features[:1], field.weights[:1])
    # The score: logistic regression on the marginals of whole documents.
    x = np.array([field.summary(m) for m in field.marginals([field.word_weights(d) for d in split])])
    y, w = np.array(labels, float), np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        w += np.linalg.solve(bend, x.T @ (y - p) - 0.1 * w)
    field.logistic = w
    return field


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` documents of each label, chosen by a hash of the id."""
    rows = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label")).where("id is not null")
    order = F.xxhash64("id", F.lit(5))
    chosen = rows.where("label = 0").orderBy(order, "id").limit(limit).unionByName(rows.where("label = 1").orderBy(order, "id").limit(limit))
    return docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["id"]).select("doc_id", "text", "label")


def score_toxicity(docs: DataFrame, field: ToxicityField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the offending ``spans`` of each document.

    A span is a word whose marginal is at least a half: its start and end in code
    points, and its probability. A text without words has the lowest score.
    """
    rows = texts(docs, id_col, text_col)
    model = docs.sparkSession.sparkContext.broadcast(field)

    def score(batches):
        field, weight = model.value, {}
        for batch, values in slices(batches):
            split = [text.split() for text in values]
            new = list(set().union(*split).difference(weight))
            if len(weight) + len(new) > CACHE_ENTRIES:
                weight.clear()
                new = list(set().union(*split))
            weight.update(zip(new, field.word_weights([features(w) for w in new]).tolist()))
            marginals = field.marginals([np.fromiter(map(weight.__getitem__, s), float, len(s)) for s in split])
            spans = [
                [{"start": w.start(), "end": w.end(), "probability": float(m[i])} for i, w in enumerate(_WORD.finditer(text)) if m[i] >= 0.5]
                if len(m) and m.max() >= 0.5 else []
                for text, m in zip(values, marginals)
            ]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(field.score, marginals), pa.float64()), pa.array(spans, kind)], names=["doc_id", "score", "spans"]
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, score double, spans array<struct<start: int, end: int, probability: double>>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every stored document, learnt from labelled documents outside the evaluation fold."""
    docs = texts(documents(spark, tables_dir))
    labels = read_table(spark, tables_dir, "labels")
    sample = labelled_texts(docs, labels.where(~held_out(F.col("doc_id"), 0)), "toxic", TRAINING_DOCUMENTS)
    field = train([(r.text, r.label) for r in sample.collect()])  # bounded by TRAINING_DOCUMENTS
    return score_toxicity(docs, field).select(
        "doc_id", held_out(F.col("doc_id"), 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
