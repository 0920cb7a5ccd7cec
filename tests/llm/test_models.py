"""Nearest vectors and language identification."""

import numpy as np
from headway.llm import language, pivots
from headway.llm.recurrent import ByteLabeller
from pyspark.sql import functions as F


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = [list(map(float, v)) for v in rng.standard_normal((600, 16))]
    vectors[3] = vectors[7] = vectors[5]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = pivots.nearest(rows, F.col("vec_id") % 5 == 0, pivots=64, length=16).collect()
    all_vectors, hits, asked = np.array(vectors), 0, range(0, 600, 5)
    for q in asked:
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        distance = np.sqrt(((all_vectors - all_vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(600), distance))[:10]
        hits += len({r.vec_id for r in own} & set(best.tolist()))
        assert np.allclose([r.score for r in own], [distance[r.vec_id] for r in own])
    assert hits >= 0.9 * 10 * len(asked)
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 5][:2] == [3, 7]
    assert pivots.nearest(rows.limit(0), F.lit(True)).count() == 0


def test_gradients_match_differences():
    net = ByteLabeller(3, hidden=4)
    net.weights = {k: w.astype(np.float64) for k, w in net.weights.items()}
    letters, labels = np.array([[5, 6, 7, 5], [1, 2, 6, 9]], np.uint8), np.array([0, 2])
    loss = lambda: -net.log_probabilities(letters)[np.arange(2), :, labels].mean()
    found = net.gradients(letters, labels)
    for name, at in (("out", (1, 2)), ("in_f", (5, 3)), ("in_b", (6, 9)), ("own_f", (2, 1)), ("own_b", (1, 10))):
        kept = net.weights[name][at]
        net.weights[name][at] = kept + 1e-4
        more = loss()
        net.weights[name][at] = kept - 1e-4
        slope = (more - loss()) / 2e-4
        net.weights[name][at] = kept
        assert abs(slope - found[name][at]) < 1e-4


def test_held_out_languages(spark):
    rng = np.random.default_rng(6)
    parts = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ein"]}  # two made-up languages
    text = lambda lang: " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    rows += [(200, None, "aa"), (201, "12 34 !", "bb"), (202, "", None), (203, "ungein" * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs, F.col("doc_id") % 3 != 0)
    got = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert sum(got[i].lang_pred == got[i].lang for i in range(0, 120, 3)) >= 38
    assert [got[i].lang_pred for i in (200, 201, 202, 203)] == ["und", "und", "und", "bb"]
    assert language.predict(docs, language.fit(docs.limit(0), F.lit(True))).where("lang_pred = 'und'").count() == len(rows)
