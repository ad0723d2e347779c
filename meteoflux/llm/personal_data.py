"""Finding personal data: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the usual forms. A character-level bidirectional LSTM with a
conditional random field on top finds spellings that the patterns miss, such as
``anna [at] example [dot] org`` or card numbers with other separators. It is
trained here, in numpy, from labelled spans: examples of both the usual and the
unusual forms, set in windows of real text.

Texts are read as one stream cut into overlapping windows. Each character takes
its tag from the window in whose inner part it lies, and spans are read off the
whole stream, so they may cross windows. What the tagger finds counts only if
its digits or parts pass the same checks as those of the patterns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.tables import documents, slices, texts

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 2000
#: Characters of each training document, from a place that its hash gives.
TRAINING_WINDOW = 2000
WINDOW, OVERLAP, BATCH = 512, 32, 2048
HIDDEN = 8
_CLASSES = 100

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where a run of digits does, and never giving digits back, keeps these linear in the text's length.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, number of the kind, end


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether the digits or parts of a span are those of its kind."""
    numbers = re.findall(r"[0-9]+", text)
    digits = "".join(numbers)
    if kind == "ip":
        return len(numbers) == 4 and all(len(n.lstrip("0")) <= 3 and int(n.lstrip("0") or "0") <= 255 for n in numbers)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return bool(re.fullmatch(r"[\w.%+-]+\s*(?:@|[\[(]?\s*\bat\b\s*[\])]?)\s*[\w-]+(?:\s*(?:\.|[\[(]?\s*\bdot\b\s*[\])]?)\s*[\w-]+)+", text, re.I))


def pattern_spans(text: str) -> list[Span]:
    """The spans of the fixed patterns, leftmost first and without overlap within a kind."""
    spans: list[Span] = []
    at = done = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, 0, domain.end()))
        at = domain.end() if domain else at + 1
        done = at  # an address can't begin before an "@" that is no part of one
    for number, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [(m.start(), number, m.end()) for m in pattern.finditer(text) if valid(KINDS[number], m[0])]
    return sorted(spans)


def character_classes(text: str) -> np.ndarray:
    """A class for each code point: printable ASCII by itself, white space, other letters by rough range."""
    return _TABLE[np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), 0x250)]


_TABLE = np.full(0x251, 96, np.uint8)
_TABLE[0x21:0x7F] = np.arange(1, 0x5F)
_TABLE[[9, 10, 11, 12, 13, 32, 0xA0]] = 95
_TABLE[0xC0:0x250] = 97


class Tagger:
    """Bidirectional LSTM and CRF. Tag 0 is other text, tag k the k-th kind.

    Values are kept with time first and the batch last, so that each step works
    on contiguous rows. The sigmoid is taken as a scaled tanh: gates i, f and o
    have their halves folded into one tanh over all gates.
    """

    def __init__(self, random: np.random.Generator, hidden: int = HIDDEN):
        def weights(*shape):
            return (random.normal(0, 1 / np.sqrt(shape[-1]), shape)).astype(np.float32)

        tags = len(KINDS) + 1
        self.p = {"trans": np.zeros((tags, tags), np.float32), "bias": np.zeros((tags, 1), np.float32)}
        for side in "fb":
            self.p |= {f"in_{side}": weights(4 * hidden, _CLASSES), f"re_{side}": weights(4 * hidden, hidden), f"out_{side}": weights(tags, hidden)}
            self.p[f"in_{side}"][hidden : 2 * hidden] += 0.5  # remember, to begin with
        self.hidden = hidden

    def _run(self, x: np.ndarray, side: str, keep: bool = False):
        """Emissions of one direction; with ``keep`` also the states that training needs."""
        n, (steps, width) = self.hidden, x.shape
        table, turn, out = np.ascontiguousarray(self.p[f"in_{side}"]), self.p[f"re_{side}"], self.p[f"out_{side}"]
        h, c = np.zeros((n, width), np.float32), np.zeros((n, width), np.float32)
        gates, entering = np.empty((4 * n, width), np.float32), np.empty((4 * n, width), np.float32)
        emissions = np.empty((steps, len(out), width), np.float32)
        states = []
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            before = (h.copy(), c.copy()) if keep else None
            np.matmul(turn, h, out=gates)
            np.take(table, x[t], axis=1, out=entering, mode="clip")
            gates += entering
            np.tanh(gates, out=gates)
            soft = gates[: 3 * n]
            soft *= 0.5
            soft += 0.5
            c *= soft[n : 2 * n]
            c += soft[:n] * gates[3 * n :]
            np.tanh(c, out=h)
            if keep:
                states.append((t, *before, gates.copy(), h.copy()))
            h *= soft[2 * n :]
            np.matmul(out, h, out=emissions[t])
        return emissions, states

    def emissions(self, x: np.ndarray) -> np.ndarray:
        return self._run(x, "f")[0] + self._run(x, "b")[0] + self.p["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tags of each column of classes ``x``."""
        scores = self.emissions(x)
        trans = self.p["trans"]
        tags = np.zeros(x.shape, np.uint8)
        # A reading differs from "all other text" by runs of other tags. If even the best run, with the
        # best transitions into, within and out of it, gains nothing, a window needs no decoding.
        into, within, out = (float(x.max() - trans[0, 0]) for x in (trans[0, 1:], trans[1:, 1:], trans[1:, 0]))
        lead = scores[:, 1:].max(1) - scores[:, 0]
        run = lead[0].copy()
        most = run + out
        for t in range(1, len(x)):
            run += within
            np.maximum(run, into, out=run)
            run += lead[t]
            np.maximum(most, run + (out if t < len(x) - 1 else 0.0), out=most)
        open_ = np.nonzero(most > 0)[0]
        if not len(open_):
            return tags
        scores = scores[:, :, open_]
        best, back = scores[0], np.empty((len(x), len(trans), len(open_)), np.uint8)
        for t in range(1, len(x)):
            ways = best[:, None] + trans[:, :, None]
            back[t] = ways.argmax(0)
            best = ways.max(0) + scores[t]
        tag = best.argmax(0)
        for t in range(len(x) - 1, -1, -1):
            tags[t, open_] = tag
            if t:
                tag = back[t][tag, np.arange(len(open_))]
        return tags

    def slopes(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log-likelihood of ``tags``, by forward-backward and back-propagation."""
        (ef, sf), (eb, sb) = self._run(x, "f", True), self._run(x, "b", True)
        scores, trans = ef + eb + self.p["bias"], self.p["trans"]
        steps, k, width = scores.shape
        grown = np.exp(trans)
        local = np.exp(scores - scores.max(1, keepdims=True))
        ahead, behind = np.empty_like(local), np.ones_like(local)
        for t in range(steps):
            ahead[t] = local[t] * (grown.T @ ahead[t - 1] if t else 1)
            ahead[t] /= ahead[t].sum(0)
        for t in range(steps - 2, -1, -1):
            behind[t] = grown @ (local[t + 1] * behind[t + 1])
            behind[t] /= behind[t].sum(0)
        marginal = ahead * behind
        marginal /= marginal.sum(1, keepdims=True)
        wanted = (tags[:, None] == np.arange(k)[:, None]).astype(np.float32)
        error = (wanted - marginal) / width
        later = local[1:] * behind[1:]
        norm = np.einsum("tib,ij,tjb->tb", ahead[:-1], grown, later)
        expected = np.einsum("tib,tjb->ij", ahead[:-1] / norm[:, None], later) * grown
        found = {"trans": (np.einsum("tib,tjb->ij", wanted[:-1], wanted[1:]) - expected) / width, "bias": error.sum((0, 2))[:, None]}
        n = self.hidden
        for side, states in (("f", sf), ("b", sb)):
            out, turn = self.p[f"out_{side}"], self.p[f"re_{side}"]
            g_re, g_out = np.zeros_like(turn), np.zeros_like(out)
            entered = np.empty((steps, 4 * n, width), np.float32)
            dh, dc = np.zeros((n, width), np.float32), np.zeros((n, width), np.float32)
            for t, h0, c0, gates, cell in reversed(states):
                i, f, o, g = gates[:n], gates[n : 2 * n], gates[2 * n : 3 * n], gates[3 * n :]
                g_out += error[t] @ (o * cell).T
                dh = dh + out.T @ error[t]
                dc = dc + dh * o * (1 - cell**2)
                # A gate is (1 + tanh z) / 2, so its slope in z is 2 s (1 - s).
                dz = np.concatenate([2 * dc * g * i * (1 - i), 2 * dc * c0 * f * (1 - f), 2 * dh * cell * o * (1 - o), dc * i * (1 - g**2)])
                g_re += dz @ h0.T
                entered[t] = dz
                dh, dc = turn.T @ dz, dc * f
            g_in = np.array([np.bincount(x.ravel(), entered[:, row].ravel(), _CLASSES) for row in range(4 * n)], np.float32)
            found |= {f"in_{side}": g_in, f"re_{side}": g_re, f"out_{side}": g_out}
        return found


def examples(lines: list[str], count: int, random: np.random.Generator, width: int = 80) -> Iterator[tuple[str, np.ndarray]]:
    """Windows of real text with a made-up item set in, and the tag of each character.

    A good part of the items are ordinary numbers and codes that are no personal data.
    """
    def digits(n: int) -> str:
        return "".join(map(str, random.integers(0, 10, n)))

    def pick(*choices: str) -> str:
        return choices[random.integers(len(choices))]

    def word() -> str:
        line = lines[random.integers(len(lines))].split()
        return re.sub(r"\W", "", line[random.integers(len(line))]) if line else ""

    def item() -> tuple[int, str]:
        kind = int(random.integers(0, 8))
        if kind == 1 or kind == 5:
            at, dot = [("@", "."), ("@", "."), (" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" (at) ", ".")][random.integers(6)]
            user = (word() or "anna").lower() + pick("", "." + digits(2), digits(1))
            return 1, f"{user}{at}{pick('mail', 'post', word().lower() or 'web')}{pick('', digits(1))}{dot}{pick('example' + dot + 'com', 'org', 'net', 'de')}"
        if kind == 2:
            return 2, pick(".", ".", "[.]", " . ").join(str(n) for n in random.integers(1, 256, 4))
        if kind == 3 or kind == 6:
            body = digits(15)
            number = next(body + d for d in "0123456789" if passes_luhn(body + d))
            return 3, pick("", "", " ", "-", ".", "/", "  ").join(number[i : i + 4] for i in range(0, 16, 4))
        if kind == 4:
            country = pick("+", "00") + str(random.integers(1, 99))
            return 4, country + pick(" ", "") + pick(f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)} {digits(7)}", f"{digits(3)}/{digits(6)}")
        other = pick(digits(int(random.integers(1, 11))), f"{digits(2)}.{digits(2)}.20{digits(2)}", f"{digits(1)},{digits(3)}.{digits(2)}", f'"{random.bytes(16).hex()}"', f"v{digits(1)}.{digits(1)}.{digits(2)}", "at the dot", "")
        return 0, other

    for _ in range(count):
        tag, text = item()
        line = lines[random.integers(len(lines))] or " "
        start = int(random.integers(0, max(1, len(line) - width)))
        left = int(random.integers(0, max(1, width - len(text))))
        before = line[start : start + left].rjust(left)[:left]
        if left:
            before = before[:-1] + " "
        window = (before + text + pick(" ", ". ", ", ", "\n") + line[start + left :]).ljust(width)[:width]
        tags = np.zeros(width, np.int64)
        tags[left : left + len(text)] = tag
        if tag == 0 or left + len(text) <= width:
            for first, kind, end in pattern_spans(window[:left]) + [(s + left + len(text), k, e + left + len(text)) for s, k, e in pattern_spans(window[left + len(text) :])]:
                tags[first:end] = kind + 1
            yield window, tags


def train(lines: list[str], steps: int = 400, batch: int = 128, seed: int = 7) -> Tagger:
    """Fit a tagger by Adam on examples set in the given texts."""
    random = np.random.default_rng(seed)
    tagger = Tagger(random)
    first = {k: np.zeros_like(v) for k, v in tagger.p.items()}
    second = {k: np.zeros_like(v) for k, v in tagger.p.items()}
    lines = [x for x in lines if x.strip()] or [" "]
    for step in range(1, steps + 1):
        windows, tags = zip(*examples(lines, batch, random))
        slope = tagger.slopes(np.array([character_classes(w) for w in windows]).T, np.array(tags).T)
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in slope.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            tagger.p[k] += (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return tagger


def tagged_spans(values: list[str], tagger: Tagger) -> list[list[Span]]:
    """The spans that the tagger finds in each text."""
    lengths = np.fromiter(map(len, values), np.int64, len(values)) + 1
    stream = character_classes("\n".join(values) + "\n")
    inner = WINDOW - 2 * OVERLAP
    count = -(-len(stream) // inner)
    padded = np.full(count * inner + 2 * OVERLAP, 95, np.uint8)
    padded[OVERLAP : OVERLAP + len(stream)] = stream
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::inner]
    parts = [tagger.decode(np.ascontiguousarray(windows[i : i + BATCH].T))[OVERLAP:-OVERLAP].T.ravel() for i in range(0, count, BATCH)]
    tags = np.concatenate(parts)[: len(stream)]
    ends = np.cumsum(lengths)
    tags[ends - 1] = 0  # no span crosses from one text into the next
    edge = np.nonzero(np.diff(tags, prepend=0, append=0))[0]
    out: list[list[Span]] = [[] for _ in values]
    for start, end in zip(edge, edge[1:]):
        if tags[start]:
            own = int(np.searchsorted(ends, start, "right"))
            begin = int(ends[own] - lengths[own])
            out[own].append((int(start) - begin, int(tags[start]) - 1, int(end) - begin))
    return out


def all_spans(text: str, base: list[Span], tagged: list[Span]) -> list[Span]:
    """The patterns' spans and the tagger's valid ones that touch none of them."""
    added = []
    # Patterns of different kinds may overlap; the furthest end so far tells whether a place is taken.
    starts, ends = [s for s, _, _ in base], [*accumulate((e for _, _, e in base), max)]

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or ends[before - 1] <= start

    for start, kind, end in tagged:
        piece = text[start:end]
        start, end = start + len(piece) - len(piece.lstrip(" \n.,;:")), end - len(piece) + len(piece.rstrip(" \n.,;:"))
        if start < end and free(start, end) and valid(KINDS[kind], text[start:end]):
            # A run cut short, such as a part of a longer number, is not an item.
            if not (text[start - 1 : start].isalnum() and text[start].isalnum()) and not (text[end : end + 1].isalnum() and text[end - 1].isalnum()):
                added.append((start, kind, end))
    return sorted(base + added)


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``spans`` of each document, by start.

    A span has its kind, its start and end in code points, and whether a fixed
    pattern (``by_pattern``) or the tagger found it.
    """
    rows = texts(docs, id_col, text_col)
    model = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def find(batches):
        for batch, values in slices(batches):
            found = [
                [{"kind": KINDS[k], "start": s, "end": e, "by_pattern": (s, k, e) in base} for s, k, e in every]
                for base, every in ((set(base), every) for base, every in _spans(values, model.value))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "spans"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {id_type}, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")


def redact(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``text`` of each document with every span replaced by its kind, such as ``<EMAIL>``.

    Spans that overlap are replaced together, under the kind of the first.
    """
    rows = texts(docs, id_col, text_col)
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def clean(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for start, kind, end in spans:
            if start >= at:
                parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def replace(batches):
        for batch, values in slices(batches):
            cleaned = [clean(text, every) for text, (_, every) in zip(values, _spans(values, model.value))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(cleaned, pa.string())], names=["doc_id", "text"])

    return rows.mapInArrow(replace, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")


def _spans(values: list[str], tagger: Tagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """The patterns' spans and all spans of each text."""
    for text, tagged in zip(values, tagged_spans(values, tagger)):
        base = pattern_spans(text)
        yield base, all_spans(text, base, tagged) if tagged else base


def fit_tagger(docs: DataFrame) -> Tagger:
    """A tagger trained in a window of each of at most ``TRAINING_DOCUMENTS`` texts, those whose hashes are least."""
    rows = texts(docs).withColumn("hash", F.xxhash64("doc_id", "text"))
    # First only hashes are compared, then the chosen windows are fetched.
    highest = rows.select("hash").orderBy("hash").limit(TRAINING_DOCUMENTS).agg(F.max("hash")).first()[0]
    places = F.greatest(F.length("text") - TRAINING_WINDOW, F.lit(0)) + 1
    window = F.substring("text", (F.pmod("hash", places) + 1).cast("int"), F.lit(TRAINING_WINDOW))
    chosen = rows.where(F.col("hash") <= F.lit(highest)).select("hash", window.alias("text")).limit(TRAINING_DOCUMENTS)
    return train([r.text for r in sorted(chosen.collect())])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of personal data and all its spans for every stored document."""
    docs = documents(spark, tables_dir)
    base = F.filter("spans", lambda s: s["by_pattern"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_personal_data(docs, fit_tagger(docs)).select(
        "doc_id", *[_count(kind) for kind in KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def _count(kind: str):
    return F.size(F.filter("spans", lambda s: s["by_pattern"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
