"""Pack tokenized documents into sequences of fixed length by best fit.

Documents are range-sorted by length, which gives each one a rank among those
of its length. Longest first, each length then finds the smallest gap that
holds it, fills as many of those gaps as it has documents, leaves smaller
gaps behind and repeats until all are placed. Lengths and gaps are integers up
to the sequence length, so a sweep handles all documents of one length at
once and its state has no more rows than a sequence has tokens. What it
decides are runs: these ranks of this length go to those sequences. Tasks look
the documents up in the runs by rank, so no two claim one gap.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.running_totals import total_before
from headway.llm.tokens import token_bytes
from headway.llm.words import bounded_batches

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def tokenize_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2,
                    with_ids: bool = False) -> DataFrame:
    """Token ids of every document and `end_id`, cut to pieces of at most `capacity` ids.

    Only longer documents are cut; all pieces but the first are full. Returns
    doc_id, piece (from 0), start (ids before it), length, ids_crc32 (of the
    ids as little-endian 32-bit integers) and, on request, ids. Null and
    empty texts have only `end_id`. `vocabulary` is the content of a
    `tokenizers` JSON file.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encode = token_bytes(vocabulary).of_text
        for batch in bounded_batches(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                if n <= capacity:
                    bounds = [0, n]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[4 * a:4 * b]
                    row = (doc_id, piece, a, b - a, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<i4")) if with_ids else row)
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            if with_ids:
                names, kinds = [*names, "ids"], [*kinds, pa.list_(pa.int32())]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, _PIECES + (", ids array<int>" if with_ids else ""))


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place `counts[length]` documents of each length, longest first, each in the tightest gap.

    Returns rows (length, rank, sequence, per_sequence, offset): from this
    rank on, documents of this length go to sequences from `sequence` on, so
    many to each, at this offset.
    """
    gaps: dict[int, list[list[int]]] = defaultdict(list)  # gap -> runs [first sequence, how many]
    opened, runs = 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = next((g for g in range(length, capacity) if gaps.get(g)), capacity)
            fit = gap // length
            need = -(-left // fit)
            if gap == capacity:
                first, many = opened, need
                opened += need
            else:
                first, many = gaps[gap].pop()
                if many > need:
                    gaps[gap].append([first + need, many - need])
                    many = need
            runs.append((length, rank, first, fit, capacity - gap))
            placed = min(left, many * fit)
            full, rest = divmod(placed, fit)
            if full and gap % length:
                gaps[gap - fit * length].append([first, full])
            if rest:
                gaps[gap - rest * length].append([first + full, 1])
            rank, left = rank + placed, left - placed
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to `pieces`, which have doc_id, piece and a length up to `capacity`.

    Pieces in a sequence lie end to end from offset 0 and never exceed it.
    """
    ranked = total_before(pieces.withColumn("_one", F.lit(1)), "length", ["doc_id", "piece"], "_one", "_rank").drop("_one")
    ranked = ranked.checkpoint()
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}  # capacity rows at most
    runs = best_fit_runs(counts, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]

    def place(batches):
        # Runs lie by length, then rank; a common scale makes one sorted key of both.
        scale = np.int64(1) << 50
        keys = runs[:, 0] * scale + runs[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            run = runs[np.searchsorted(keys, length * scale + rank, "right") - 1]
            nth = rank - run[:, 1]
            names = [n for n in batch.schema.names if n != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(run[:, 2] + nth // run[:, 3]),
                 pa.array(run[:, 4] + nth % run[:, 3] * length)], [*names, "sequence_id", "offset"])

    schema = ranked.drop("_rank").withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize and pack whole documents: a row per piece with its place; see the two steps."""
    pieces = tokenize_pieces(docs, vocabulary, capacity, end_id)
    return pack(pieces, capacity)
