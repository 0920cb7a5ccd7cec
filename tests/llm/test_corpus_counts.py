"""Passage removal and n-gram scores against plain counting in Python."""

import math
import re
from collections import Counter

import pytest
from headway.llm import corpus_counts
from headway.llm.ngram_scores import score_documents
from headway.llm.repeated_passages import remove_repeated_passages

# Made-up texts: a shared passage, a repeat inside one text, copies and odd rows.
SHARED = "one two three four five six seven"
TEXTS = [
    f"start {SHARED} end", f"other\t{SHARED}  tail", "a b c d a b c d x", "unique words only here today",
    "copy me please now", "copy me please now", "", None, "  \n ", "short", f"{SHARED} {SHARED}", "Ünï çode wörds ünï çode wörds",
]


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@pytest.fixture(params=[8 << 20, 64])
def docs(request, spark, monkeypatch):
    """One block of text, then many."""
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", request.param)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string")


def test_removes_words_of_every_repeated_window(docs):
    window = 4
    counts = Counter(tuple(w[i:i + window]) for w in map(words_of, TEXTS) for i in range(len(w) - window + 1))
    got = {r.doc_id: r for r in remove_repeated_passages(docs, window).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        w = words_of(text)
        gone = {k for s in range(len(w) - window + 1) if counts[tuple(w[s:s + window])] > 1 for k in range(s, s + window)}
        assert got[i].kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert {k for r in got[i].removed for k in range(r.start, r.end)} == gone


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_by_counts_of_other_documents(docs, order):
    texts = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in words_of(t)] for t in TEXTS]
    grams = [Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in texts]
    everything = sum(grams, Counter())
    n_all = sum(map(len, texts))
    got = {r.doc_id: r for r in score_documents(docs, order).collect()}
    assert len(got) == len(TEXTS)
    for i, w in enumerate(texts):
        others = lambda g: everything[g] - grams[i][g]

        def value(gram):
            if len(gram) == 1:
                return max(others(gram), 0.5) / max(n_all - len(w), 1)
            if others(gram):
                return others(gram) / others(gram[:-1])
            return 0.4 * value(gram[1:])

        expected = sum(math.log10(min(value(tuple(w[max(0, k - order + 1):k + 1])), 1)) for k in range(len(w)))
        assert got[i].log10_score == pytest.approx(expected)
        assert (got[i].mean_log10 is None) == (not w)


def test_common_pairs_in_an_unusual_order_stand_out(spark):
    # Made-up texts: others have both pairs of the last one, but not its three words in a row.
    texts = ["a b c", "a b c", "x b d", "x b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.seen_share for r in score_documents(docs).collect()}
    assert got[0] == 1 and got[3] < 1


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(none).count() == 0
    assert score_documents(none).count() == 0
