"""The stages of the corpus pipeline on made-up documents with repeated ids and rows."""

import random

import pytest

import corpus_pipeline

ITEM = "Yesterday morning young Maria bought 12 apples and gave Peter 5 km of rope before Maria ate 12 apples at home"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(("the", "and", "with", "thing", "ing")) + rng.choice(("the", "and", "er", "ow", "ly")) for _ in range(n))


@pytest.fixture
def folder(spark, scratch):
    texts = {1: [prose(1), prose(2)], 2: [prose(2), prose(2)], 3: [f"{prose(3)}. {ITEM}", prose(4)], 4: ["12 34", prose(5)], 5: [None, prose(6) + " a.b@example.org"]}
    rows = [(i, t, "en", "s", len(t or "")) for i, pair in texts.items() for t in pair] + [(9 + s, prose(s), "en", "s", 1) for s in range(10, 40)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_remove_rows_and_not_ids(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema = docs.schema
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder))
        assert docs.schema.simpleString() == schema.simpleString()
        left.append(sorted((r.doc_id, r.text) for r in docs.collect() if r.doc_id < 9))
    language, unique, clean, redacted = left
    assert sorted(t for _, t in language) == sorted([prose(1), *[prose(2)] * 3, f"{prose(3)}. {ITEM}", prose(4), prose(5), prose(6) + " a.b@example.org"])
    assert [t for _, t in unique].count(prose(2)) == 1 and len(unique) == len(language) - 2
    assert sorted(t for _, t in clean) == sorted(t for _, t in unique if ITEM not in t)
    assert (5, prose(6) + " [EMAIL]") in redacted and len(redacted) == len(clean)


def test_the_whole_run_packs_what_the_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert len(packed) == 35 and sum(r.offset == 0 for r in packed) < 5
