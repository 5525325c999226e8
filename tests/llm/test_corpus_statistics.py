"""Piece encoding, collocations and source divergence against the library or plain versions, on made-up texts with odd rows."""

import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece

from bankwatch.llm import collocations, piece_tokens, source_divergence

ODD = [None, "", " \n\t ", "one", "One one  ONE\none.one,one", "x" * 30000, "ü ß é日本", "a b c", "▁ <s> <0x41>\x00", "   lead", "aa aa aa aa aa aa aa aa aa aa aa aa"]
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def texts(n=300):
    rng = random.Random(3)
    common = "Of the New time york IS a day, in Été. over there! one two".split(" ")
    return ODD * 2 + [" ".join(rng.choices(common, range(len(common), 0, -1), k=rng.randrange(1, 90))) for _ in range(n)] + ["new york new"] * 12


def table(spark):
    rng = random.Random(5)
    rows = [(i, t, rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "b", "ü", None]), "clash", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, count string, place int")


@pytest.fixture(scope="module")
def vocabulary():
    return piece_tokens.PieceVocabulary(piece_tokens.default_model())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_tokens.default_model())


def test_pieces_equal_the_library(vocabulary, library):
    rng = random.Random(1)
    pieces = list(vocabulary.ids)
    parts = ["a", "th", "e", " ", "  ", " " * 15, "▁", "1", "\n", "é", "日", "😀", "ing", "\x00", "<s>", "<0x41>"]
    samples = ["".join(rng.choices(source, k=rng.randrange(14))) for source in (pieces, parts) for _ in range(3000)]
    samples += [" " * n + tail for n in range(70) for tail in ("", "f", "\n")] + [t or "" for t in ODD]
    assert [vocabulary.encode(s) for s in samples] == library.encode(samples)


def test_any_ids_decode_as_the_library_does(vocabulary, library):
    rng = random.Random(2)
    kinds = [range(32000), range(260), range(3), [259, 28705]]
    for _ in range(5000):
        ids = [rng.choice(rng.choice(kinds)) for _ in range(rng.randrange(7))]
        assert vocabulary.decode(ids) == library.decode(ids)


def test_encoded_tables_decode_to_their_texts(spark):
    docs, model = table(spark), piece_tokens.default_model()
    encoded = piece_tokens.encode_texts(docs, model)
    decoded = {r.doc_id: r.text for r in piece_tokens.decode_ids(encoded, model).collect()}
    assert decoded == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts())}
    counts = {r.doc_id: r.n_tokens for r in piece_tokens.round_trips(docs, model).collect()}
    assert counts == {r.doc_id: len(r.ids) for r in encoded.collect()}


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(collocations, "RANGE_CHARS", 9000)
    docs = table(spark)
    counts = defaultdict(Counter)
    for row in docs.collect():
        for piece in re.split("[.,;:!?\n-\r]", (row.text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]", piece) if w]
            for k in (1, 2, 3):
                counts["und" if row.lang is None else row.lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    expected = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        covered = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        rows = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        expected |= {(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:40], 1)}
    found = collocations.find_collocations(docs, top=40).collect()
    assert len(found) == len(expected) > 60 and {tuple(r) for r in found} == expected


def test_scores_stay_exact_beyond_64_bits(spark):
    numbers = [(987654321987, 987654321988, 999999999999), (10, 10, 10), (3, 7, 11)]
    rows = spark.createDataFrame(numbers, "a bigint, l bigint, r bigint").select("a", "l", "r", collocations._score("a", "l", "r").alias("s"))
    assert all(r.s == 1_000_000 * r.a * r.a // (r.l * r.r) for r in rows.collect())


def test_source_audit_equals_a_plain_count(spark, monkeypatch):
    for name, value in (("BLOCK_BYTES", 3000), ("SHARD_CHARS", 9000), ("SHARES", 7)):
        monkeypatch.setattr(source_divergence, name, value)
    docs = table(spark)
    counts, in_documents = defaultdict(Counter), defaultdict(Counter)
    for row in docs.collect():
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (row.text or "").translate(LOWER))
        counts[row.lang or "", row.source or ""].update(terms)
        in_documents[row.lang or ""].update(set(terms))
    expected = set()
    for lang, found in in_documents.items():
        kept = [t for t, n in found.items() if n >= 8]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, c in sources.items():
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s)
            own = sorted((q[t] - p[s][t], t) for t in kept if c[t] and p[s][t] > q[t])[:5]
            for part, rows in (("pair", pairs), ("term", own)):
                expected |= {(lang, s, part, item, -value, i) for i, (value, item) in enumerate(rows, 1)}
    found = source_divergence.audit_sources(docs, least=8, top=5).collect()
    assert len(found) == len(expected) > 60 and {tuple(r) for r in found} == expected


def test_tables_without_texts(spark):
    empty = table(spark).limit(0)
    assert collocations.find_collocations(empty).count() == source_divergence.audit_sources(empty).count() == 0
    assert piece_tokens.round_trips(empty, piece_tokens.default_model()).count() == 0
    silent = spark.createDataFrame([(1, None, "en", "a"), (2, "", "en", "b"), (3, "5", None, None)], "doc_id int, text string, lang string, source string")
    assert collocations.find_collocations(silent).count() == 0
    assert {tuple(r) for r in source_divergence.audit_sources(silent).collect()} == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
