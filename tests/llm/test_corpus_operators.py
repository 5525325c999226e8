"""Corpus operators against brute-force versions, on made-up texts with odd rows among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankwatch.llm import (
    benchmark_leaks,
    language_id,
    language_model,
    license_templates,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    token_rollups,
    url_filter,
)
from bankwatch.llm.components import connected_components

WORDS = [f"{a}{b}" for a in ("ta", "re", "mi", "so", "lu", "ke", "no") for b in ("den", "ra", "li", "", "st", "mos", "p")]
ODD = [None, "", " \n\t ", "one", "One one  ONE\none", "x" * 30000, "ü ß é", "a b c"]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    """Documents with ids in order, and columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", "clash", 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, node string, length int")


def by_id(df):
    return {r[0]: r for r in df.collect()}


def edited(text, seed, share):
    rng = random.Random(seed)
    return " ".join(w if rng.random() > share else "z" + w for w in text.split())


def test_near_duplicates_equal_brute_force(spark):
    bases = [prose(s, 120) for s in range(6)]
    texts = ODD + ODD + [edited(b, 10 * i + k, k / 120) for i, b in enumerate(bases) for k in range(12)] + [bases[0].upper()] * 5
    sets = []
    for t in texts:
        w = [x for x in re.split("[ \t-\r]+", (t or "").lower()) if x]
        sets.append({tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    got = by_id(near_duplicates.near_duplicate_groups(table(spark, texts), 3, 85))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (100, 101), (7, 7), (None, 3)], "a bigint, b bigint")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_counts_of_shared_members_equal_set_operations():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, 30)).astype(np.uint64) for _ in range(70)]
    expected = [[len(np.intersect1d(a, b)) if i != j else 0 for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    got = near_duplicates.common_counts(sets)
    np.fill_diagonal(got, 0)
    assert (got == np.array(expected)).all()


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    vocabulary = packing.default_vocabulary()
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = ODD + [prose(s, 40 * s) for s in range(30)] + ["It's 3.5%! <|endoftext|> a<|endoftext|>b <|ENDOFTEXT|> ΟΔΟΣ, İx... éa."]
    rows = packing.pack_pieces(packing.tokenized_pieces(table(spark, texts), vocabulary, 256), 256).collect()
    filled = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 256
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [
            (s, len(ids[s:s + 256]), zlib.crc32(ids[s:s + 256].tobytes())) for s in range(0, len(ids), 256)]
    assert len(filled) <= 1.05 * sum(r.length for r in rows) / 256 + 1


def test_language_model_base_scores_and_normalization(spark):
    texts = ODD + [prose(s, 50) for s in range(40)]
    rows = by_id(language_model.score_texts(table(spark, texts), F.col("doc_id") % 5 != 1))
    tokens = [[w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    pairs = Counter(p for i, t in enumerate(tokens) if i % 5 != 1 for p in zip([None, *t], t))

    def free(w):
        return (counts[w] + 0.5) / (total + 0.5 * (kinds + 1))

    def after(v, w):
        return (pairs[v, w] + language_model.BACKOFF * free(w)) / (counts[v] + language_model.BACKOFF)

    assert len(rows) == len(texts)
    for i, t in enumerate(tokens):
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 1, len(t), sum(counts[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(sum(log10(free(w)) for w in t))
        assert r.score == pytest.approx(sum(log10(after(v, w)) for v, w in zip([None, *t], t)))
    assert sum(after(None, w) for w in counts) + after(None, "never seen") == pytest.approx(1)


def test_texts_of_many_tasks_are_dealt_to_all_places():
    text = np.array([language_model.END])
    rows = [row for task in range(400) for row in language_model._block_rows(task << 24, 8, [1], [True], [text])]
    places = Counter(place for place, _, part, *_ in rows if part == 0)
    assert len(places) == 8 and max(places.values()) < 100


def test_personal_data_patterns_and_model(spark):
    text = "Mail a.b@x.example.com or call +1 (555) 010-9999. Card 4111 1111 1111 1111, host 10.0.0.300 10.0.0.30. ü password=3da3a2ce706927ddf6 end"
    rows = by_id(personal_data.find_personal_data(table(spark, [text, *ODD, "@" * 500 + "1" * 5000])))
    found = {(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in rows[0].spans.split(","))}
    base = [("email", "a.b@x.example.com"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.30")]
    assert found >= {*base, ("secret", "password=3da3a2ce706927ddf6")}
    places = [(k, text.rindex(v), text.rindex(v) + len(v)) for k, v in base[:3]] + [("ip", text.rindex("10."), text.rindex("10.") + 9)]
    digest = ",".join(f"{k}:{a}:{b}" for k, a, b in places)
    assert rows[0].base_sha256 == hashlib.sha256(digest.encode()).hexdigest()
    assert all(rows[i].spans == "" for i in range(1, len(ODD) + 1))
    long = "a." * 60 + "password=3da3a2ce706927ddf6"  # made-up secret behind a long start
    addresses = by_id(personal_data.find_personal_data(table(spark, ["0" * 5000 + "1.2.3.4", "1.2.3." + "9" * 5000, long])))
    assert [addresses[i].n_ip for i in range(3)] == [1, 0, 0] and "secret" in addresses[2].spans
    assert [r.text for r in personal_data.redact(spark.createDataFrame([("a@b.org",)], "text string")).collect()] == ["[EMAIL]"]
    cleaned = by_id(personal_data.redact(table(spark, [text, None])))
    assert cleaned[0].text.startswith("Mail [EMAIL] or call [PHONE]. Card [CARD]") and cleaned[1].text == ""


def test_sequence_model_on_held_out_examples():
    model = personal_data.train_model()
    examples = personal_data.labelled_examples(seed=99)
    right = [(got == labels).all() for got, (_, labels) in zip(model.decode([w for w, _ in examples]), examples)]
    assert np.mean(right) > 0.95


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = {"https://www.Example.org/en/12?x": ("www.example.org", "/en/12", "example.org/en/1", "block"),
            "http://a.org/en/1": ("a.org", "/en/1", "org/", "allow"), "http://a.com/de/x#y": ("a.com", "/de/x", "com/de/", "block"),
            "http://org": ("org", "", None, None), "nothing": ("", "", None, None), None: ("", "", None, None), "http://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    for row, (host, path, rule, verdict) in zip(sorted(url_filter.filter_urls(pages).collect()), urls.values()):
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ((verdict,) if verdict else ("allow", "block"))


def test_character_model_separates_held_out_urls(spark):
    good = [f"http://{w}-library.net/reading/{i}" for i, w in enumerate(WORDS)]
    bad = [f"http://{w}-casino.net/winbig/{i}" for i, w in enumerate(WORDS)]
    pages = spark.createDataFrame(list(enumerate(good + bad)), "page_id int, url string")
    rules = [("allow", f"{w}-library.net/") for w in WORDS[::2]] + [("block", f"{w}-casino.net/") for w in WORDS[::2]]
    rows = url_filter.filter_urls(pages, rules).where("rule IS NULL").collect()
    assert len(rows) > 40 and np.mean([(r.verdict == "allow") == (r.page_id < len(good)) for r in rows]) > 0.9


def test_decision_list_keeps_good_texts(spark):
    texts = [prose(s, 60) if s % 3 else edited(prose(s, 60), s, 0.9).replace(" ", "### ") for s in range(300)] + ODD
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(5, None)], "doc_id bigint, quality int")
    rows = by_id(quality_rules.rate_texts(docs, quality_rules.learn_from_labels(docs, labels)))
    assert np.mean([rows[i].kept == (i % 3 > 0) for i in range(1, 300, 2)]) > 0.95
    assert not any(rows[i].kept for i in range(300, len(texts)))


def test_quality_counts_equal_a_plain_count():
    for text in [prose(1, 30), "a b c d e f g h i a b c d e f g h x", "w " * 40, "x\nx\n\n \nx y\n", ""]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        held = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if held[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert quality_rules.text_counts(text)[:5] == (len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(repeated))


def test_licence_templates(spark):
    mit = license_templates.TEMPLATES[0][1].replace("[", "").replace("]", "")
    texts = [f"intro {mit} outro", mit.replace("free of charge", "for a fee"), "Released under the MIT License. x Apache License, Version 2.0",
             "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.", *ODD]
    rows = by_id(license_templates.find_licences(table(spark, texts)))
    assert [rows[i].labels for i in range(4)] == ["mit", "", "apache-2,mit", "apache-2"]
    assert (rows[2].n_base, rows[2].first_word, rows[2].last_word, rows[2].base_labels) == (2, 1, 6, "apache-2,mit")
    assert 0.9 < rows[0].score < 1 and rows[3].score == 1 and all(rows[i].labels == "" for i in range(4, len(texts)))


def test_leaks_with_changed_values_are_found_and_mixed_up_ones_are_not(spark):
    item = "Yesterday morning young Maria bought 12 apples and gave Peter 5 km of rope before Maria ate 12 apples at home"
    texts = [f"{prose(1, 30)}. {item}. {prose(2, 30)}", item.replace("Maria", "Julia").replace("12", "40"), item.replace("ate 12", "ate 13"),
             prose(3, 200), *ODD]
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id int, text string")
    rows = {(r.doc_id, r.item_id): r.changed for r in benchmark_leaks.find_leaks(table(spark, texts), benchmark).collect()}
    assert rows == {(0, 7): 0, (1, 7): 2}


def test_copies_of_items_with_little_wording_are_found(spark):
    items = ["What is the capital of France?", "Compute 12 + 7 - 3 + 45 - 6 + 18", "Why?", "no no no",
             "Please add up all of these numbers for me now: " + ", ".join(str(n) for n in range(100, 140))]
    texts = [f"{prose(i, 30)}, {item} {prose(i + 9, 30)}" for i, item in enumerate(items)]
    near = ["What is the capital of Spain? France", "Compute 12 + 7 - 3 + 45 - 6 + 19", "no no", items[4].replace("100", "99").replace("now", "soon")]
    benchmark = spark.createDataFrame([*enumerate(items), (0, "Another text of the item"), (5, "?"), (6, None)], "item_id int, text string")
    rows = {(r.doc_id, r.item_id): (r.share, r.changed) for r in benchmark_leaks.find_leaks(table(spark, texts + near + ODD), benchmark).collect()}
    assert rows == {(i, i): (1.0, 0) for i in range(len(items))}


def test_token_totals_follow_changes_and_count_a_batch_once(spark, scratch):
    columns = "operation string, source string, lang string, tokenizer string, n_tokens bigint, n_tokens_before bigint"
    first = spark.createDataFrame([("insert", "s", "en", "v1", 10, None), ("insert", "s", "en", "v1", 5, None), ("insert", None, "en", "v1", 3, None)], columns)
    second = spark.createDataFrame([("revise", "s", "en", "v1", 7, 10), ("delete", "s", "en", "v1", 5, None), ("other", "s", "en", "v1", 99, None)], columns)
    ledger = os.path.join(scratch, "ledger")
    assert token_rollups.totals(spark, ledger).count() == 0
    assert [token_rollups.commit_batch(ledger, b, c) for b, c in (("1", first), ("2", second), ("2", second))] == [True, True, False]
    assert {tuple(r) for r in token_rollups.totals(spark, ledger).collect()} == {("s", "en", "v1", 1, 7), (None, "en", "v1", 1, 3)}


def test_languages_on_held_out_texts(spark):
    parts = {"en": ["the", "and", "with", "thing", "ing"], "de": ["der", "und", "schön", "keit", "ich"]}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(parts[lang]) + rng.choice(parts[lang]) for _ in range(30)), lang) for i in range(120) for lang in [("en", "de")[i % 2]]]
    model = language_id.train_model(spark.createDataFrame(rows[:60], "doc_id bigint, text string, lang string"))
    docs = table(spark, [t for _, t, _ in rows[60:]] + ODD)
    got = by_id(language_id.identify(docs, model, host=F.col("source")))
    assert all(got[i].language == rows[60 + i][2] and got[i].kept for i in range(60))
    assert len(got) == 60 + len(ODD) and not got[60].kept


def test_texts_in_rare_languages_are_named_and_kept(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 40)
    parts = {"en": ["the", "and", "with", "thing"], "el": ["και", "την", "στο", "μεν"], "ka": ["და", "რომ", "იყო", "ეს"]}
    rng = random.Random(5)
    langs = ["en"] * 6000 + ["el"] * 12 + ["ka"] * 3
    rows = [(i, " ".join(rng.choice(parts[lang]) + rng.choice(parts[lang]) for _ in range(30)), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train_model(docs)
    assert model.languages == ["el", "en"]
    few = docs.where("doc_id >= 5990")
    for known in (model, language_id.train_model(few.where("lang = 'ka'"))):
        got = by_id(language_id.identify(few, known, declared=F.col("lang")))
        assert all(got[i].language == langs[i] and got[i].kept for i in range(5990, len(langs)))


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, [])
    model = language_id.train_model(docs)
    for result in (near_duplicates.near_duplicate_groups(docs), packing.pack_pieces(packing.tokenized_pieces(docs, packing.default_vocabulary())),
                   language_model.score_texts(docs, F.lit(True)), personal_data.redact(docs), language_id.identify(docs, model),
                   license_templates.find_licences(docs), quality_rules.rate_texts(docs, []),
                   url_filter.filter_urls(docs.selectExpr("doc_id AS page_id", "text AS url"))):
        assert result.count() == 0


def test_queries_of_urls_are_judged_and_empty_ones_allowed(spark):
    urls = [f"http://{k}.{side}/go?to={w}{i}" for i, w in enumerate(WORDS) for side, k in (("org", "a"), ("com/de", "b")) for w in [("library" if side == "org" else "casino") + w]]
    urls += [f"http://a.net/go?to=library{w}" for w in WORDS] + [f"http://a.net/go?to=casino{w}" for w in WORDS] + [None, "", "http://"]
    rows = by_id(url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")))
    n, first = len(WORDS), 2 * len(WORDS)
    assert np.mean([rows[first + i].verdict == ("allow" if i < n else "block") for i in range(2 * n)]) > 0.9
    assert all(rows[i].verdict == "allow" for i in range(len(urls) - 3, len(urls)))


def test_leaks_count_each_place_once(spark):
    item = " ".join(f"word{chr(97 + i // 5)}{chr(97 + i % 5)}" for i in range(25))
    third = " ".join(item.split()[:13])
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    docs = spark.createDataFrame([(1, third), (1, third), (2, item), (2, item), (3, third), (3, " ".join(item.split()[12:]))], "doc_id bigint, text string")
    assert {(r.doc_id, r.share) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()} == {(2, 1.0)}
