"""How often each hashed feature of a text occurs in the whole corpus.

A corpus has about as many n-grams or word windows as words, so a row for
each would cost far more than the texts. Here documents are dealt into
blocks of bounded size. A block sends each of its distinct features once,
with its count, in one message per bucket of the hash range that it has
features in, so there are never more messages than features; a bucket adds up
what all blocks sent and answers each block in the same order; and the block,
joined with the answers, works on its texts. A feature that is in every
document reaches its bucket once per block, so no bucket is hot, and copies
of a text are spread over the blocks like any other document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20  # of text in a block, on average
_SENT = "block int, step int, bucket int, size int, features array<binary>, counts array<binary>"
_ANSWER = "block int, step int, bucket int, size int, totals array<binary>"

#: From the texts of a block to one hash per occurrence of a feature and how often it counts.
Features = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray | None]]
#: From a block, its features and their totals to the hashes to count in a second step.
Later = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def packed(values: np.ndarray) -> list[bytes]:
    """64-bit integers as compressed byte planes, lowest first; planes of zeros at the top are left out."""
    planes = np.ascontiguousarray(values.astype(np.uint64, copy=False)).view(np.uint8).reshape(-1, 8).T
    used = 8 - int(np.argmax(np.append(planes.any(1)[::-1], True)))
    return [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes[:used]]


def unpacked(planes: list[bytes], size: int) -> np.ndarray:
    values = np.zeros((size, 8), dtype=np.uint8)
    for i, plane in enumerate(planes):
        values[:, i] = np.frombuffer(pa.decompress(plane, size, "zstd"), np.uint8)
    return values.view(np.uint64).ravel()


def distinct_features(hashes: np.ndarray, weights: np.ndarray | None = None):
    """Sorted distinct hashes, their counts, and where each occurrence went."""
    found, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    if weights is not None:
        counts = np.bincount(at, weights, len(found)).astype(np.int64)
    return found, at, counts


def _messages(block: int, step: int, buckets: int, found: np.ndarray, counts: np.ndarray) -> pa.Table:
    # Buckets are equal ranges of the upper half of the hash, so they are runs of `found`.
    of = ((found >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    filled, first = np.unique(of, return_index=True)
    runs = list(zip(first, np.append(first[1:], len(found))))
    return pa.table({
        "block": pa.array(np.full(len(runs), block, np.int32)), "step": pa.array(np.full(len(runs), step, np.int32)),
        "bucket": pa.array(filled.astype(np.int32)), "size": pa.array([b - a for a, b in runs], pa.int32()),
        # Sorted hashes lie close together, so their differences have fewer bytes.
        "features": pa.array([packed(np.diff(found[a:b], prepend=np.uint64(0))) for a, b in runs], pa.list_(pa.binary())),
        "counts": pa.array([packed(counts[a:b]) for a, b in runs], pa.list_(pa.binary()))})


def _add_up(table: pa.Table) -> pa.Table:
    sizes = table["size"].to_pylist()
    read = lambda name: [unpacked(planes.as_py(), n) for planes, n in zip(table[name], sizes)]
    _, at = np.unique(np.concatenate([np.cumsum(x, dtype=np.uint64) for x in read("features")]), return_inverse=True)
    totals = np.bincount(at, np.concatenate(read("counts"))).astype(np.int64)[at]
    answers = [packed(x) for x in np.split(totals, np.cumsum(sizes)[:-1])]
    return table.select(["block", "step", "bucket", "size"]).append_column("totals", pa.array(answers, pa.list_(pa.binary())))


def _totals(answers: pa.Table, step: int) -> np.ndarray:
    own = sorted((r for r in answers.to_pylist() if r["step"] == step), key=lambda r: r["bucket"])
    return np.concatenate([np.zeros(0, np.int64), *(unpacked(r["totals"], r["size"]).view(np.int64) for r in own)])


def with_corpus_counts(docs: DataFrame, features: Features, finish: Callable, schema: str, later: Later | None = None,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply `finish(table, at, totals)` to every block.

    `table` has the block's `doc_id` and `text`; `at` has, for every
    occurrence that `features` returned, its index in `totals`, which say how
    often each feature occurs in the corpus. With `later`, features that are
    worth counting only if others are frequent follow in a second step, and
    `finish` gets another `at` and `totals` for them. Returns the tables that
    `finish` made, whose columns `schema` describes. Null texts read as empty.
    """
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    size = read.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    spread = F.xxhash64("doc_id", F.substring("text", 1, 64))  # rows may repeat an id
    dealt = read.withColumn("block", F.pmod(spread, F.lit(blocks)).cast("int"))

    def send(table: pa.Table) -> pa.Table:
        found, _, counts = distinct_features(*features(table["text"]))
        return _messages(table["block"][0].as_py(), 0, blocks, found, counts)

    def send_later(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, at, _ = distinct_features(*features(table["text"]))
        found, _, counts = distinct_features(later(table, at, _totals(answers, 0)))
        return _messages(table["block"][0].as_py(), 1, blocks, found, counts)

    def complete(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, at, _ = distinct_features(*features(table["text"]))
        counted = [at, _totals(answers, 0)]
        if later:
            counted += [distinct_features(later(table, *counted))[1], _totals(answers, 1)]
        return finish(table, *counted)

    by_block = dealt.groupBy("block")
    answers = by_block.applyInArrow(send, _SENT).groupBy("bucket").applyInArrow(_add_up, _ANSWER)
    if later:
        more = by_block.cogroup(answers.groupBy("block")).applyInArrow(send_later, _SENT)
        answers = answers.unionByName(more.groupBy("bucket").applyInArrow(_add_up, _ANSWER))
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(complete, schema)
