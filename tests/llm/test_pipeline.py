"""Stages of the corpus pipeline, each by itself and all together."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

# All texts, people and addresses are made up for the tests.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, score double, lang_pred string"
LETTERS = {"aa": "abcd", "bb": "efgh", "cc": "ijkl", "dd": "mnop"}


def words(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "own", 0.1, "own") for i, t, lang, source in rows], SCHEMA)


def corpus():
    rng = random.Random(6)
    return [(i, words(rng, LETTERS[lang], 60), lang if i % 7 else None, "ab"[i % 3 > 0])
            for i, lang in enumerate(list(LETTERS) * 30)]


def test_language_stage_keeps_a_corpus_of_one_language(spark):
    rows = [(i, f"plain words number {'abcdefghij'[i]}", "en" if i % 2 else None, None) for i in range(10)]
    docs = table(spark, [*rows, (10, None, "en", None), (11, "12 34 !", "en", None)])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(10))


def test_language_stage_drops_mixtures_and_fills_labels(spark):
    mixed = " ".join(words(random.Random(n), LETTERS[k], 1) for n in range(40) for k in LETTERS)
    docs = table(spark, [*corpus(), (900, mixed, "aa", "a")])
    got = {r.doc_id: r for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert sorted(got) == list(range(120))
    assert all(got[i].lang == list(LETTERS)[i % 4] for i in got)
    assert {(r.score, r.lang_pred, r.spans) for r in got.values()} == {(0.1, "own", "own")}


def test_near_copies_stage_keeps_rows_without_id(spark):
    long = words(random.Random(1), "abcdefgh", 80)
    docs = table(spark, [(1, long, "x", "a"), (2, long + " end", "x", "a"), (None, long, "x", "a"), (None, None, None, None),
                         (3, "another text", "x", "a"), (3, "another text", "x", "a"), (4, None, "x", "a")])
    kept = corpus_pipeline.drop_similar(spark, docs, "").collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 1, 3, 4]


def test_personal_data_stage_leaves_no_data_behind(spark):
    docs = table(spark, [(1, "write to jo@made-up.example today", "en", "a"), (2, None, "en", "a"), (3, "nothing here", "en", "a")])
    got = {r.doc_id: r for r in corpus_pipeline.mask_private(spark, docs, "").collect()}
    assert "[EMAIL]" in got[1].text and "jo@made-up.example" not in str(got)
    assert got[1].n_chars == len(got[1].text) and got[1].spans == "own" and got[2].text is None and got[3].text == "nothing here"


@pytest.mark.parametrize("rows", [corpus(), []])
def test_whole_run(spark, scratch, rows):
    table(spark, rows).withColumn("text", F.concat("text", F.lit(" call +49 30 1234567"))).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    ends = {}
    for r in pieces:
        ends.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert bool(pieces) == bool(rows) and {r.doc_id for r in pieces} <= {r[0] for r in rows}
    for places in ends.values():
        places.sort()
        assert all(at == sum(n for _, n in places[:i]) for i, (at, _) in enumerate(places)) and sum(n for _, n in places) <= 1024
