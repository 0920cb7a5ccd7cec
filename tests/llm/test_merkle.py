"""The hash tree over a table against one built level by level in plain Python."""

import hashlib
import random

import pytest
from headway.llm import merkle
from pyspark.sql import functions as F


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, i):
    found = []
    for level in tree[:-1]:
        found += [level[i ^ 1]] if i ^ 1 < len(level) else []
        i //= 2
    return found


@pytest.mark.parametrize("block_levels", [2, 10])
def test_against_a_tree_by_hand(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "LEVELS", block_levels)
    rng = random.Random(1)
    # Made-up rows: groups of 1 to 35 leaves, one of them null.
    rows = [(i, rng.choice([None, "a", "é"]) if i < 40 else "z", "kept", 1) for i in range(75)]
    rows += [(100 + i, f"l{i}", "kept", None) for i in range(9)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, `index` string, root long")
    table = table.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("lang")))
    proved = merkle.add_proofs(table)
    assert proved.columns == ["doc_id", "lang", "index", "leaf", "subroot", "root", "proof"]
    got = {r.doc_id: r for r in proved.select("*", merkle.proof_digest(F.col("proof")).alias("digest"),
                                              merkle.fold(F.col("leaf"), F.col("proof")).alias("folded"),
                                              merkle.fold(F.sha2("leaf", 256), F.col("proof")).alias("wrong")).collect()}
    assert len(got) == len(rows)
    groups = {}
    for doc_id, lang, *_ in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(lang, []).append(doc_id)
    langs = sorted(groups, key=lambda v: (v is not None, (v or "").encode()))
    trees = [levels([sha(field(i), field(lang)) for i in groups[lang]]) for lang in langs]
    top = levels([tree[-1][0] for tree in trees])
    for g, lang in enumerate(langs):
        for i, doc_id in enumerate(groups[lang]):
            row = got[doc_id]
            assert (row.subroot, row.root) == (trees[g][-1][0], top[-1][0])
            assert row.digest == sha(*siblings(trees[g], i), *siblings(top, g))
            assert row.folded == row.root != row.wrong and row["index"] == "kept"


def test_log_positions(spark):
    for size in (1, 2, 3, 6, 8, 13):
        height = (size - 1).bit_length()
        log = merkle.build_log([f"{i}" for i in range(size)], height)
        tree = levels([f"{i}" for i in range(size)])
        assert len(log) == sum(map(len, tree))
        nodes = [(level, i, size, node) for level, nodes in enumerate(tree) for i, node in enumerate(nodes)]
        at = merkle.log_position(F.col("level"), F.col("i"), F.col("size"))
        found = spark.createDataFrame(nodes, "level int, i long, size int, node string").select(at.alias("at"), "node")
        assert all(log[r["at"]] == r.node for r in found.collect())


def test_repeated_null_and_no_rows(spark):
    table = spark.createDataFrame([(None, None), (1, None), (1, None)], "doc_id long, lang string")
    proved = merkle.add_proofs(table.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"))))
    assert proved.where(merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 3
    assert merkle.add_proofs(table.limit(0).withColumn("leaf", F.lit("x"))).count() == 0
