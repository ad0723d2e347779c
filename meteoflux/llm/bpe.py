"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

A word starts as its bytes. The leaves of the tree hold the merge rank of each
adjacent pair, and inner nodes the least of their children, so the root names
the leftmost pair of the lowest rank. Merging it changes three leaves, each in
logarithmic time, until no pair can be merged.

The encoder reads a vocabulary file of the ``tokenizers`` library whose words
end in a suffix (such as ``</w>``) and gives the ids that library gives. White
space separates words and is not encoded, so a text is a sequence of chunks
whose ids depend on nothing else; each distinct chunk is encoded once per worker
process while the bounded cache holds it.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Iterable

import numpy as np
import regex
from tokenizers import Tokenizer

from meteoflux.llm.tables import kept

#: Cached chunks and words; beyond it, only the chunks in use and the words learnt first are kept.
CACHE_ENTRIES = 500_000
#: Longer words are merged one by one, shorter ones many at a time.
LONG_WORD = 64
_NONE = np.int64(1) << 60
_MARK = b"\xff" * 4

_SEPARATORS = re.compile(r"[^\S\x1c-\x1f]+")
_CONTROL_SEPARATORS = re.compile(r"[\x1c-\x1f]")
# Up to U+024F, each character is its own normal form and lowers by itself.
_BEYOND_LATIN = re.compile(r"[^\x00-ɏ]")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves and the other bytes, in
    order, for the characters from U+0100.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class PairMerger:
    """Merges the symbols of words by a ranked table of pairs."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        keys = np.array([a << 32 | b for a, b in pairs] or [-1], np.int64)
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._merged = np.array(merged or [-1], np.int64)
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((self._keys[at] == key) & (left >= 0) & (right >= 0), self._order[at], _NONE)

    def merge(self, word: list[int]) -> list[int]:
        """The merged symbols of one word of any length."""
        n = len(word)
        if n < 2:
            return word
        size = 1 << (n - 1).bit_length()
        absent = (len(self._ranks), n)
        rank = self._ranks.get
        symbols, following, preceding = list(word), list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [absent] * (2 * size)
        for i in range(n - 1):
            tree[size + i] = (rank((word[i], word[i + 1]), absent[0]), i)
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, value: int) -> None:
            node = size + at
            tree[node] = (value, at)
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1][0] < absent[0]:
            best, at = tree[1]
            gone = following[at]
            after, before = following[gone], preceding[at]
            symbols[at], symbols[gone] = int(self._merged[best]), -1
            following[at] = after
            put(gone, absent[0])
            if after < n:
                preceding[after] = at
                put(at, rank((symbols[at], symbols[after]), absent[0]))
            else:
                put(at, absent[0])
            if before >= 0:
                put(before, rank((symbols[before], symbols[at]), absent[0]))
        return [s for s in symbols if s >= 0]

    def merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """The same for many short words at once: one word per row, padded with -1.

        Merged-away places become -1. Each row has its own tree; one step does
        one merge in every row that still has one.
        """
        rows, width = symbols.shape
        size = 1 << max(1, (width - 1).bit_length())
        symbols = np.concatenate([symbols, np.full((rows, 1), -1, np.int64)], axis=1)
        following = np.tile(np.minimum(np.arange(1, width + 2), width), (rows, 1))
        preceding = np.tile(np.arange(-1, width), (rows, 1))
        tree = np.full((rows, 2 * size), _NONE, np.int64)
        ranks = self._rank(symbols[:, :-2], symbols[:, 1:-1])
        tree[:, size : size + width - 1] = np.where(ranks < _NONE, ranks * size + np.arange(width - 1), _NONE)
        for node in range(size - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        row = np.arange(rows)
        while True:
            root = tree[row, 1]
            row, root = row[root < _NONE], root[root < _NONE]
            if not len(row):
                return symbols[:, :-1]
            best, at = root // size, root % size
            gone = following[row, at]
            after, before = following[row, gone], preceding[row, at]
            new = self._merged[best]
            symbols[row, at], symbols[row, gone] = new, -1
            following[row, at], preceding[row, after] = after, at
            right = self._rank(new, symbols[row, after])
            left = self._rank(np.where(before >= 0, symbols[row, before], -1), new)
            before = np.where(before >= 0, before, gone)  # the first word place has no pair to its left
            tree[row, size + at] = np.where(right < _NONE, right * size + at, _NONE)
            tree[row, size + before] = np.where(left < _NONE, left * size + before, _NONE)
            tree[row, size + gone] = _NONE
            rows3, node = np.concatenate([row, row, row]), np.concatenate([at, before, gone]) + size
            while node[0] > 1:
                node = node >> 1
                tree[rows3, node] = np.minimum(tree[rows3, 2 * node], tree[rows3, 2 * node + 1])


class TextEncoder:
    """Encodes texts with a vocabulary file; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._library = Tokenizer.from_file(path)  # its normaliser and splitter serve texts beyond Latin letters
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._merger = PairMerger([(vocab[a], vocab[b]) for a, b in pairs], [vocab[a + b] for a, b in pairs])
        letters = _byte_letters()
        self._byte_of = {letter: b for b, letter in enumerate(letters)}
        self._inner = np.array([vocab[x] for x in letters], np.int64)
        self._last = np.array([vocab[x + suffix] for x in letters], np.int64)
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self._tokens = {i: t for t, i in {**vocab, **added}.items()}
        self._added = added
        self._added_pattern = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        splitter = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._splitter = regex.compile(splitter + r"|\n")
        self._words: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}

    @staticmethod
    def chunks(text: str) -> list[str]:
        """The parts of ``text`` between white space."""
        if _CONTROL_SEPARATORS.search(text):  # Python alone takes these for white space
            return [x for x in _SEPARATORS.split(text) if x]
        return text.split()

    def _beyond_latin(self, chunk: str) -> bytes:
        """The ids of a chunk whose normal form or letters only the library's own steps know."""
        normal = self._library.normalizer.normalize_str(chunk)
        words = [bytes(self._byte_of[c] for c in w).decode() for w, _ in self._library.pre_tokenizer.pre_tokenize_str(normal)]
        self._learn_words({w for w in words if w not in self._words})
        return b"".join([self._words[w] for w in words])

    def _with_added(self, chunk: str) -> bytes:
        """The ids of a chunk in which added tokens may be written out."""
        ids, at = [], 0
        for found in self._added_pattern.finditer(chunk):
            ids += [self._beyond_latin(chunk[at : found.start()]), self._added[found[0]].to_bytes(4, "little")]
            at = found.end()
        return b"".join([*ids, self._beyond_latin(chunk[at:])])

    def _learn_words(self, words: Iterable[str]) -> None:
        by_width: dict[int, list[str]] = {}
        for word in words:
            raw = word.encode()
            if len(raw) > LONG_WORD:
                symbols = [*self._inner[list(raw[:-1])].tolist(), int(self._last[raw[-1]])]
                self._words[word] = np.array(self._merger.merge(symbols), "<u4").tobytes()
            else:
                by_width.setdefault(max(2, (len(raw) - 2).bit_length()), []).append(word)
        for bits, group in by_width.items():
            width = (1 << bits) + 1
            for start in range(0, len(group), 4096):
                part = group[start : start + 4096]
                raw = [word.encode() for word in part]
                lengths = np.fromiter(map(len, raw), np.int64)
                letters = np.frombuffer(b"".join([x.ljust(width, b"\0") for x in raw]), np.uint8).reshape(-1, width)
                place = np.arange(width)
                symbols = np.where(place < lengths[:, None] - 1, self._inner[letters], self._last[letters])
                symbols = self._merger.merge_rows(np.where(place < lengths[:, None], symbols, -1))
                kept = symbols >= 0
                ids, begin = symbols[kept].astype("<u4").tobytes(), 0
                for word, end in zip(part, (np.cumsum(kept.sum(1)) * 4).tolist()):
                    self._words[word] = ids[begin:end]
                    begin = end

    def _learn(self, chunks: set[str]) -> None:
        if len(self._words) > CACHE_ENTRIES:  # frequent words are met early
            self._words = dict(itertools.islice(self._words.items(), CACHE_ENTRIES // 2))
        plain = []
        for chunk in chunks:
            if "<|" in chunk:
                self._chunks[chunk] = self._with_added(chunk)
            elif not chunk.isascii() and _BEYOND_LATIN.search(chunk):
                self._chunks[chunk] = self._beyond_latin(chunk)
            else:
                plain.append(chunk)
        # One pass over all plain chunks, one per line; the mark can't occur in ids, whose upper bytes are 0.
        words = self._splitter.findall("\n".join(plain).lower())
        self._learn_words(set(words).difference(self._words, "\n"))
        self._words["\n"] = _MARK
        self._chunks.update(zip(plain, b"".join([self._words[w] for w in words]).split(_MARK)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text; chunks that are new are learnt together."""
        parts = [self.chunks(text) for text in texts]
        wanted = set().union(*parts)
        missing = wanted.difference(self._chunks)
        if len(self._chunks) + len(missing) > CACHE_ENTRIES:
            first = itertools.islice(self._chunks.items(), CACHE_ENTRIES // 2)
            self._chunks = dict(first) | {c: self._chunks[c] for c in wanted.difference(missing)}
        self._learn(missing)
        known = self._chunks.__getitem__
        return [b"".join(map(known, part)) for part in parts]

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` joined by single spaces, as a vocabulary without a decoder reads."""
        tokens = self._tokens
        return " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def text_encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, which later tasks of a worker process take over with what it has learnt."""
    return kept(_encoder, path, os.stat(path).st_mtime_ns)


def _encoder(path: str, changed: int) -> TextEncoder:
    return TextEncoder(path)
