"""What the text operators find, against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tracemalloc
import weakref
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteoflux.llm import bpe, components, exact, licenses, near, packing, personal_data, quality, substrings, tables, toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(n: int, seed: int, words: int = 400) -> str:
    """Made-up text of ``n`` words from a list of made-up words."""
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(words)}{'abcde'[r.randrange(5)]}" for _ in range(n))


def letters(n: int, seed: int) -> str:
    """Made-up text of ``n`` words without digits."""
    r = random.Random(seed)
    parts = ["ta", "ren", "so", "lin", "dem", "or", "vi", "pas", "the", "of"]
    return " ".join("".join(r.choice(parts) for _ in range(r.randrange(1, 4))) + r.choice(["", "", "", ",", "."]) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_texts_leave_a_batch_slice_by_slice():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 1_000_000] * 41})
    tracemalloc.start()
    try:
        found = [len(values) for _, values in tables.slices(iter([batch]))]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [4] * 10 + [1]
    assert most < 20_000_000


# Encoding


def test_encoding_equals_the_library():
    library, encoder = Tokenizer.from_file(TOKENIZER), bpe.TextEncoder(TOKENIZER)
    r = random.Random(2)
    texts = ["".join(r.choice("aeiou theS'rdl 12́Éßİ½_<>|\x1d\xa0日Σ.,!") for _ in range(r.randrange(60))) for _ in range(800)]
    texts += ["<|endoftext|>a<|startoftext|> <|endof", "l" * 500, "don't I'LL", "a​b", ""]
    for text, ids in zip(texts, encoder.encode(texts)):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted
        assert encoder.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_later_tasks_take_over_the_encoder_and_its_bounded_cache(monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 100)
    library, encoder = Tokenizer.from_file(TOKENIZER), bpe.text_encoder(TOKENIZER)
    for seed in range(6):
        text = prose(60, seed)
        assert np.frombuffer(bpe.text_encoder(TOKENIZER).encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert bpe.text_encoder(TOKENIZER) is encoder
    assert len(encoder._chunks) <= 110


def test_a_worker_keeps_the_memory_of_one_operator_at_a_time():
    encoder = weakref.ref(bpe.text_encoder(TOKENIZER))
    assert encoder() is not None
    docs = pa.RecordBatch.from_pydict({"text": ["a few words"]})
    list(quality.token_counts(iter([docs])))
    assert encoder() is None


def test_merging_one_word_equals_merging_rows():
    pairs = [(0, 1), (1, 0), (3, 2), (3, 3), (0, 0)]
    merger = bpe.PairMerger(pairs, [3, 4, 5, 6, 7])
    words = np.random.default_rng(1).integers(0, 3, (300, 9))

    def plain(word):  # the definition: again and again the leftmost pair of the lowest rank
        word = list(word)
        while True:
            ranks = [(pairs.index(p), i) for i, p in enumerate(zip(word, word[1:])) if p in pairs]
            if not ranks:
                return word
            rank, i = min(ranks)
            word[i : i + 2] = [3 + rank]

    for word, merged in zip(words.tolist(), merger.merge_rows(words.copy()).tolist()):
        assert merger.merge(word) == [s for s in merged if s >= 0] == plain(word)


# Packing


def test_packing_places_every_piece_once_without_gaps(spark):
    texts = [prose(n, n) for n in (3, 900, 40, 700, 0, 350, 2000, 5, 600)]
    rows = packing.pack_documents(frame(spark, texts), TOKENIZER, capacity=1000).collect()
    library = Tokenizer.from_file(TOKENIZER)
    for doc, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        ids = b"".join(r.ids for r in own)
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == [1000 * r.piece for r in own] and all(r.length == 1000 for r in own[:-1])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1000


def test_evolution_reaches_perfect_packings_that_best_fit_misses():
    saved = 0
    for seed in range(10):
        r = np.random.default_rng(seed)
        full = 12 + 28 * (seed % 2)
        cuts = [np.diff([0, *sorted(r.choice(np.arange(1, 100), 2, replace=False)), 100]) for _ in range(full)]
        lengths = [int(x) for part in cuts for x in part]
        first = len(packing.Packing(lengths, 100).place(list(range(len(lengths)))).bins)
        found = packing.evolve(lengths, 100, [], seed=seed)
        assert full <= len(found.bins) <= first
        assert sorted(p for b in found.bins for p in b) == list(range(len(lengths)))
        assert all(sum(lengths[p] for p in b) <= 100 for b in found.bins)
        saved += first > full == len(found.bins)
    assert saved >= 8


# Duplicates


def test_exact_duplicates_keep_the_smallest_id_even_when_hashes_collide(spark):
    rows = [(5, "a b"), (3, "a \t b"), (9, "a b "), (2, "c"), (2, "c"), (None, "c"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for digest in (exact.content_hash, lambda text: F.lit(b"same")):
        found = exact.deduplicate(docs, digest=digest).collect()
        assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in found) == [
            (0, 2, 3, False), (2, 2, 3, False), (2, 2, 3, True), (3, 3, 2, True), (5, 3, 2, False), (7, 7, 2, True), (8, 7, 2, False), (9, 9, 1, True),
        ]
        assert {r.doc_id: r.text_sha256 for r in found}[5] == hashlib.sha256(b"a b").hexdigest()


def test_copies_that_only_resemble_their_original_share_its_class(spark):
    """Each copy has its own edits, so two copies are less alike than the similarity wanted."""
    original = prose(400, 70).split()
    copies = []
    for k in range(60):
        edited = list(original)
        for place in range(k % 50, 400, 57):
            edited[place] = f"edit{k}x{place}"
        copies.append(" ".join(edited))
    found = near.near_duplicates(frame(spark, [*copies, " ".join(original), prose(400, 71)])).collect()
    assert {x.doc_id: x.class_id for x in found} == {**dict.fromkeys(range(61), 0), 61: 61}
    assert [x.doc_id for x in sorted(found) if x.kept] == [0, 61]


def test_word_hashes_stay_bounded_from_text_to_text(monkeypatch):
    monkeypatch.setattr(near, "CACHE_ENTRIES", 100)
    words = near.Words()
    for start in range(0, 3000, 60):
        text = [f"w{i}" for i in range(start, start + 60)]
        assert words.hashes(text).tolist() == near.Words().hashes(text).tolist()
        assert len(words) <= 160


def test_connected_buckets_are_left_out_of_later_turns(spark, monkeypatch):
    sizes, pairs = [], near.candidate_pairs

    def counted(members, *args):
        sizes.append(members.count())
        return pairs(members, *args)

    monkeypatch.setattr(near, "candidate_pairs", counted)
    original = prose(300, 72)
    found = near.near_duplicates(frame(spark, [original, original + " end", "begin " + original, prose(300, 73)])).collect()
    assert sorted(r.class_size for r in found) == [1, 3, 3, 3]
    assert sizes[0] > 0 and sizes[-1] == 0


def test_stored_steps_are_compressed_well(spark):
    path = tables.saved(frame(spark, [prose(300, 74)]).coalesce(1), "test").inputFiles()[0]
    assert pq.ParquetFile(path.removeprefix("file://")).metadata.row_group(0).column(0).compression == "ZSTD"


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(3)
    texts = []
    for seed in range(30):
        words = prose(200, seed, 5000).split()
        texts.append(" ".join(words))
        for edits in (1, 2, 3, 20):
            copy = list(words)
            for _ in range(edits):
                copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    found = {x.doc_id: x for x in near.near_duplicates(frame(spark, texts)).collect()}
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    for a, b in itertools.combinations(range(len(texts)), 2):
        alike = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if alike >= 0.84:  # clear of the threshold: the similarity is weighted
            assert found[a].class_id == found[b].class_id
        if a // 5 != b // 5:
            assert found[a].class_id != found[b].class_id
    assert sum(x.kept for x in found.values()) == len({x.class_id for x in found.values()})


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(200, 201)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    groups = [range(61), range(100, 150), range(200, 202)]
    assert sorted(found) == sorted(itertools.chain(*groups))
    assert [len({found[n] for n in g}) for g in groups] == [1, 1, 1] and len(set(found.values())) == 3


def test_shared_passages_are_found_wherever_they_stand(spark):
    passage = prose(70, 999, 9000)
    texts = [f"{prose(50 + 13 * i, i, 9000)} {passage} {prose(30, 100 + i, 9000)}" for i in range(6)] + [prose(300, 50 + i, 9000) for i in range(6)]
    found = substrings.repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id for r in found} == set(range(6))
    for r in found:
        assert texts[r.doc_id].encode()[r.start : r.end].decode() in passage
        assert r.first_doc_id == 0 and r.kept == (r.doc_id == 0)


def test_every_shared_passage_keeps_one_copy_where_passages_adjoin(spark):
    first, second = prose(80, 990, 9000), prose(80, 991, 9000)
    held = {1: first, 5: f"{first} {second}", 7: f"{first} {second}", 9: second}
    texts = {i: f"{prose(40, i, 9000)} {passage} {prose(40, 100 + i, 9000)}".encode() for i, passage in held.items()}
    docs = spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], "doc_id long, text string")
    left = {i: bytearray(t) for i, t in texts.items()}
    for r in substrings.repeated_passages(docs).where("not kept").collect():
        left[r.doc_id][r.start : r.end] = b"\0" * (r.end - r.start)
    for passage in (first, second):
        middle = passage[200:300].encode()
        assert sum(middle in bytes(t) for t in left.values()) == 1


def test_a_phrase_known_from_elsewhere_leaves_no_hole_in_the_kept_passage(spark):
    passage = prose(100, 992, 9000)
    texts = [f"{prose(40, 1, 9000)} {passage[250:340]} {prose(40, 2, 9000)}", *(f"{prose(40, i, 9000)} {passage} {prose(40, 100 + i, 9000)}" for i in (3, 4))]
    found = sorted(substrings.repeated_passages(frame(spark, texts)).collect())
    assert [(r.doc_id, r.first_doc_id, r.kept) for r in found] == [(1, 1, True), (2, 1, False)]


def test_rows_that_share_an_id_or_have_none_are_documents_of_their_own(spark):
    one, two = prose(80, 71, 9000), prose(80, 72, 9000)
    rows = [(None, one), (None, one), (5, two), (5, two), (5, prose(90, 73, 9000)), (4, f"{prose(20, 74, 9000)} {two}"), (None, None)]
    found = substrings.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.key for r in found}) == 5
    long = [r for r in found if r.end - r.start > 100]  # what only the two equal rows share may stand apart
    assert sorted((r.doc_id or 0, r.first_doc_id or 0, r.kept) for r in long) == [(0, 0, False), (0, 0, True), (4, 4, True), (5, 4, False), (5, 4, False)]
    texts = {None: one, 5: two, 4: rows[5][1]}
    for r in found:  # a passage reaches from the first boundary that its documents share to the last
        assert texts[r.doc_id].encode()[r.start : r.end].decode() in (one if r.doc_id is None else two)


def test_passages_of_fifty_one_words_are_not_missed(spark):
    n = 1000
    texts = [f"{prose(15, 10_000 + i, 9000)} {prose(51, 50_000 + i % n, 9000)} {prose(15, 20_000 + i, 9000)}" for i in range(2 * n)]
    found = {r.doc_id for r in substrings.repeated_passages(frame(spark, texts)).collect()}
    assert found == set(range(2 * n))


# Licences


def test_licences_need_their_sentences_in_order(spark):
    bsd = dict((name, s) for name, s in licenses.RULES if len(s) == 4)["BSD-2-Clause"]
    texts = [
        "Some words.\nReleased under  the MIT license.\nMore words.", "no mark here\nLicensed under CC BY-NC 4.0.\nmore",
        "Copyright (c) someone.\n" + " ".join(bsd).replace("binary forms", "binary\n  forms"), " ".join(reversed(bsd)), "The MIT License is known.", "",
    ]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert [found[i] for i in range(6)] == [["MIT"], ["CC-BY-NC-4.0"], ["BSD-2-Clause"], [], [], []]
    plan = licenses.scan_licenses(frame(spark, texts))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_every_notice_is_found_wrapped_or_in_a_comment(spark):
    def wrapped(sentences):
        words = f"Some work. {' '.join(sentences)}".split()
        return "\n".join(" ".join(words[k : k + 9]) for k in range(0, len(words), 9)) + "\n\nMore."

    notices = [r for r in licenses.RULES if not r[1][0].startswith("SPDX")]
    texts = [wrapped(sentences) for _, sentences in notices] + [f"// SPDX-License-Identifier: {name}\nint x;" for name in licenses.SPDX_IDENTIFIERS]
    texts += ["MIT", "See: MIT\nSPDX-License-Identifier: unknown"]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [[name] for name, _ in notices] + [[name] for name in licenses.SPDX_IDENTIFIERS] + [[], []]


# Learnt models


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults, two of them known by their beginning only.
    r = random.Random(5)
    insults = ["blorg", "snarf", "zuggle", *(f"krax{x}" for x in "abcdefgh")]

    def text(toxic, seed):
        words = prose(60, seed).split()
        for _ in range(3 * toxic):
            words.insert(r.randrange(len(words)), r.choice(insults))
        return " ".join(words)

    field = toxicity.train([(text(i % 2, i), i % 2) for i in range(200)])
    texts = [text(i % 2, 1000 + i) for i in range(100)]
    for row in toxicity.score_toxicity(frame(spark, texts), field).collect():
        assert (row.score >= 0.5) == bool(row.doc_id % 2)
        for span in row.spans:
            assert texts[row.doc_id][span.start : span.end] in insults


def test_marginals_equal_the_sum_over_all_taggings():
    field = toxicity.ToxicityField()
    field.pairs = np.array([[2.0, 0.5], [0.7, 1.5]])
    scores = np.array([0.3, -1.0, 2.0, 0.1])
    total, toxic = 0.0, np.zeros(4)
    for tags in itertools.product((0, 1), repeat=4):
        weight = np.exp(np.dot(tags, scores)) * np.prod([field.pairs[a, b] for a, b in zip(tags, tags[1:])])
        total += weight
        toxic += weight * np.array(tags)
    short = np.array([0.5])
    found = field.marginals([scores, short])
    assert np.allclose(found[0], toxic / total) and np.allclose(found[1], 1 / (1 + np.exp(-0.5)))


def test_repeated_words_equal_brute_force():
    r = random.Random(6)
    for size in (2, 3, 9, 6000):
        words = [str(r.randrange(size)).encode() for _ in range(120 if size < 100 else 9000)]
        words += words[10:40] if size > 8 else []
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        wanted = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        assert quality.repeated_words(words) == len(wanted)


def test_quality_tells_trusted_text_from_other(spark):
    good, junk = [prose(80, i) for i in range(40)], [" ".join(w + "$$$" for w in prose(80, 500 + i).split()) for i in range(20)]
    docs = frame(spark, good + junk + ["too short", "one two three four five six " * 9])
    ratios = quality.fit_ratios(docs, spark.range(0, 30).withColumnRenamed("id", "doc_id"))
    rows = {r.doc_id: r for r in quality.score_quality(docs, ratios).collect()}
    assert [i for i, r in sorted(rows.items()) if r.kept] == list(range(40))
    assert (rows[40].n_symbols, rows[60].n_words, rows[60].word_chars, rows[60].base_failed, rows[61].n_repeat_words) == (240, 2, 8, True, 54)


def test_patterns_of_personal_data():
    text = "x a.b@c-d.example.org. 1.2.3.4.5 x 999.1.1.1 x 4111 1111 1111 1111 x +49 (30) 123-4567 x 4111111111111112 a@b @c.d +1 2"
    found = [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b@c-d.example.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    r = random.Random(7)
    for _ in range(3000):
        text = "".join(r.choice("ab.@@- ") for _ in range(14))
        assert [(s, e) for s, k, e in personal_data.pattern_spans(text) if k == 0] == [m.span() for m in email.finditer(text)]


@pytest.fixture(scope="module")
def tagger():
    return personal_data.train([letters(300, i) for i in range(50)], steps=300)


def test_tagger_decodes_the_best_path_and_climbs_the_likelihood():
    r = np.random.default_rng(0)
    tagger = personal_data.Tagger(r)
    for name, value in tagger.p.items():
        tagger.p[name] = r.normal(0, 0.8, value.shape).astype(np.float32)
    tagger.p["bias"][0] = 2
    x = r.integers(0, 99, (4, 60)).astype(np.uint8)
    paths = list(itertools.product(range(5), repeat=4))

    def score(path, b):
        return float(sum(tagger.emissions(x)[t, path[t], b] for t in range(4)) + sum(tagger.p["trans"][i, j] for i, j in zip(path, path[1:])))

    scores, trans, found = tagger.emissions(x), tagger.p["trans"], tagger.decode(x)
    values = np.array([sum(scores[t, p[t]] for t in range(4)) + sum(trans[i, j] for i, j in zip(p, p[1:])) for p in paths])
    assert [paths[i] for i in values.argmax(0)] == [tuple(found[:, b]) for b in range(60)]
    few, tags = x[:, :2], r.integers(0, 5, (4, 2))

    def likelihood():
        scores, trans = tagger.emissions(few), tagger.p["trans"]
        all_paths = np.array([sum(scores[t, p[t]] for t in range(4)) + sum(trans[i, j] for i, j in zip(p, p[1:])) for p in paths])
        own = [all_paths[paths.index(tuple(tags[:, b])), b] for b in range(2)]
        return float(np.mean(own - np.log(np.exp(all_paths).sum(0))))

    for name, slope in tagger.slopes(few, tags).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value, step = tagger.p[name][at], 0.01
        tagger.p[name][at] = value + step
        up = likelihood()
        tagger.p[name][at] = value - step
        down = likelihood()
        tagger.p[name][at] = value
        assert (up - down) / (2 * step) == pytest.approx(float(slope[at]), abs=0.01)


def test_tagger_on_held_out_windows(tagger):
    # The examples are made up: invented addresses and numbers in invented text.
    windows, tags = zip(*personal_data.examples([letters(300, 900 + i) for i in range(20)], 400, np.random.default_rng(8)))
    found = tagger.decode(np.array([personal_data.character_classes(w) for w in windows]).T).T
    assert (found == np.array(tags)).mean() > 0.97


def test_unusual_spellings_are_found_and_replaced(spark, tagger):
    # Made-up addresses and numbers.
    texts = [letters(400, 1) + " anna [at] mail1 [dot] org " + letters(20, 2), letters(3, 3) + " anna@mail.example.com " + letters(4, 4), letters(2000, 5)]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(frame(spark, texts), tagger).collect()}
    assert [texts[0][s.start : s.end] for s in found[0]] == ["anna [at] mail1 [dot] org"] and not found[0][0].by_pattern
    assert [(s.kind, s.by_pattern) for s in found[1]] == [("email", True)] and not found[2]
    clean = {r.doc_id: r.text for r in personal_data.redact(frame(spark, texts), tagger).collect()}
    assert clean[1] == texts[1].replace("anna@mail.example.com", "<EMAIL>") and clean[2] == texts[2]


def test_personal_data_in_very_long_numbers_and_lists():
    text = "0" * 5000 + "1.2.3.4 " + " ".join(f"a{i}@b.org" for i in range(20_000))
    base = personal_data.pattern_spans(text)
    assert base[0] == (0, 1, 5007) and len(base) == 20_001
    tagged = [(s, 3, e) for s, _, e in base]
    assert personal_data.all_spans(text, base, tagged) == base
