"""The trie of conversation beginnings: what conversations share, and what sharing saves.

A node stands for a beginning of conversations, known by a number that sums
a hash of each turn at its place. Nodes that follow each other with the same
conversations form a chain. Subtree totals go from chains to their parents by
time-forward processing: chains are sorted deepest first, and a priority queue
keeps what they send until its receiver comes up. This happens first within
shards, the subtrees of at most `limit` conversations, which bounds each
queue; the shards' roots then send their sums to the few chains above them.
"""

from __future__ import annotations

import hashlib
import heapq
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.joins import join_measured
from headway.llm.running_totals import total_before
from headway.session import ensure_checkpoint_dir

SHARD_CONVERSATIONS = 100
_ROWS_OUT = 10_000
_PATH = "decimal(38,0)"
_SENT = "leaves bigint, saved bigint, children bigint"
_CHAIN = f"path {_PATH}, above {_PATH}, top bigint, bottom bigint, conv_id bigint, n_convs bigint"
_CHAIN_NAMES = ["path", "above", "top", "bottom", "conv_id", "n_convs"]


def _turn_code(*values: str) -> Column:
    """96 bits from two hashes, as a number of 29 digits, of which a billion can be summed."""
    half = [F.xxhash64(F.lit(seed), *values).bitwiseAND(F.lit((1 << 48) - 1)).cast("decimal(15,0)") for seed in (1, 2)]
    return (half[0] * F.lit(1 << 48).cast("decimal(15,0)") + half[1]).cast("decimal(29,0)")


def _beginnings(turns: DataFrame) -> DataFrame:
    """A row per turn: conv_id, depth, path (of the beginning that ends with it), above and size of its text.

    Long conversations are spread over tasks; texts are not shuffled.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    narrow = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(7), text, role).alias("b"),
        F.octet_length(text).cast("bigint").alias("size"), F.lit(1).cast("bigint").alias("one"))
    placed = total_before(narrow, "conv_id", ["turn", "a"], "one", "place").select(
        "conv_id", "place", "size", _turn_code("place", "a", "b").alias("code"))
    return total_before(placed, "conv_id", ["place"], "code", "above").select(
        "conv_id", (F.col("place") + 1).alias("depth"), (F.col("above") + F.col("code")).cast(_PATH).alias("path"),
        F.col("above").cast(_PATH).alias("above"), "size")


def digest_lists(rows: DataFrame) -> DataFrame:
    """SHA-256 of each path's conv_ids in ascending order, as decimals between commas.

    A digest has to read its list from the start, so a list goes through one
    task, which holds no more than a batch of it.
    """
    def digest(batches):
        at, state = None, None
        for batch in batches:
            done = []
            for path, members in groupby(zip(*(batch[c].to_pylist() for c in ("path", "conv_id"))), lambda r: r[0]):
                if path != at:
                    if state:
                        done.append((at, state.hexdigest()))
                    at, state, comma = path, hashlib.sha256(), ""
                state.update((comma + ",".join(str(c) for _, c in members)).encode())
                comma = ","
            yield _batch(done, ["path", "ends_sha256"], [pa.decimal128(38), pa.string()])
        if state:
            yield _batch([(at, state.hexdigest())], ["path", "ends_sha256"], [pa.decimal128(38), pa.string()])

    return (rows.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
            .mapInArrow(digest, f"path {_PATH}, ends_sha256 string"))


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def settle(chains: list[tuple]) -> list[tuple]:
    """Subtree totals of one tree's chains.

    Chains are (path, above, top, bottom, conv_id, n_convs, leaves, saved,
    children), deepest `bottom` first, then by path. The last three are what
    a chain has received from outside and what it saves itself. Returns
    them with these totals and the conversation of the parent chain, null
    for the root.
    """
    queue, done, holder = [], [], {}
    for path, above, top, bottom, conv_id, n_convs, leaves, saved, children in chains:
        while queue and queue[0][:2] == (-bottom, path):
            _, _, more_leaves, more_saved = heapq.heappop(queue)
            leaves, saved, children = leaves + more_leaves, saved + more_saved, children + 1
        leaves = leaves or 1
        holder[path] = conv_id
        done.append((path, above, top, bottom, conv_id, n_convs, leaves, saved, children))
        heapq.heappush(queue, (1 - top, above, leaves, saved))
    return [(*chain, holder.get(chain[1])) for chain in done]


def _settle_shards(chains: DataFrame) -> DataFrame:
    """Apply `settle` to each tree, told by its `shard`."""
    names = [*_CHAIN_NAMES, "leaves", "saved", "children"]
    kinds = [pa.decimal128(38)] * 2 + [pa.int64()] * 8

    def run(batches):
        at, tree, out = None, [], []
        for batch in batches:
            for shard, rows in groupby(zip(*(batch[c].to_pylist() for c in ["shard", *names])), lambda r: r[0]):
                if shard != at:
                    out += settle(tree)
                    at, tree = shard, []
                tree += (r[1:] for r in rows)
                if len(out) >= _ROWS_OUT:
                    yield _batch(out, [*names, "parent"], kinds)
                    out = []
        yield _batch(out + settle(tree), [*names, "parent"], kinds)

    return (chains.select("shard", *names).sortWithinPartitions("shard", F.desc("bottom"), "path")
            .mapInArrow(run, f"{_CHAIN}, {_SENT}, parent bigint").checkpoint())


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    `turns` has conv_id, turn, role and text; turns come in the order of
    `turn`, null first, ties by a hash of their content. Null roles and texts
    read as empty, repeated rows are turns of their own, rows without a
    conv_id and further columns are left out. `conversations` lists every
    conv_id, also those without turns (default: those in `turns`).

    Returns conv_id (the smallest of the conversations that begin so), depth
    (turns), parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (of
    the subtree: bytes of last texts, times the conversations after the
    first) and ends_sha256 (see digest_lists, over the conversations that end
    here). conv_id and depth identify a node. No conversations, no rows.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    steps = _beginnings(turns).checkpoint()
    last = steps.groupBy("conv_id").agg(F.max_by("path", "depth").alias("path"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint")).where("conv_id IS NOT NULL").distinct()
        last = ids.join(last, "conv_id", "left")
    ends = last.select("conv_id", F.coalesce("path", F.lit(0).cast(_PATH)).alias("path")).checkpoint()

    root = ends.agg(F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast(_PATH).alias("path"), F.lit(None).cast(_PATH).alias("above"),
                    F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.lit(0).cast("bigint").alias("size"))
    nodes = steps.groupBy("depth", "path").agg(
        F.min("above").alias("above"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"))
    nodes = (nodes.unionByName(root).where("n_convs > 0")
             .withColumn("own", (F.col("n_convs") - 1) * F.col("size")).checkpoint())

    everyone = ends.count()
    limit = max(SHARD_CONVERSATIONS, isqrt(steps.count()))
    large = (F.col("n_convs") > limit) | (F.col("n_convs") == everyone)
    # At most the turns of all conversations by `limit`, and one chain from the root.
    above_shards = nodes.where(large)
    shards = (join_measured(steps, above_shards.select("path", F.lit(True).alias("large")), "path", "left")
              .where("large IS NULL").groupBy("conv_id").agg(F.min_by("path", "depth").alias("shard")))

    # The same least conversation and the same number of them: the same conversations.
    chains = nodes.groupBy("conv_id", "n_convs").agg(
        F.max_by("path", "depth").alias("path"), F.min_by("above", "depth").alias("above"), F.min("depth").alias("top"),
        F.max("depth").alias("bottom"), F.sum("own").alias("saved"))
    nothing = F.lit(0).cast("bigint")
    small = _settle_shards(chains.where(~large).join(shards, "conv_id")
                           .withColumns({"leaves": nothing, "children": nothing}).repartition("shard"))
    sent = small.where("parent IS NULL").groupBy(F.col("above").alias("path")).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("sent"), F.count("*").alias("children"))
    top = _settle_shards(chains.where(large).join(sent, "path", "left").select(
        F.lit(0).alias("shard"), *_CHAIN_NAMES, F.coalesce("leaves", nothing).alias("leaves"),
        (F.col("saved") + F.coalesce("sent", nothing)).alias("saved"), F.coalesce("children", nothing).alias("children")).repartition(1))
    small = join_measured(small, top.select(F.col("path").alias("above"), F.col("conv_id").alias("over")), "above", "left").withColumn(
        "parent", F.coalesce("parent", "over"))
    totals = small.select(*top.columns).unionByName(top).select(
        F.struct("conv_id", "n_convs").alias("chain"), "top", "bottom", "leaves", "saved", "children", "parent")

    # A chain's total holds for its top; nodes below it lack what those before them save.
    in_chains = total_before(nodes.withColumn("chain", F.struct("conv_id", "n_convs")), "chain", ["depth"], "own", "before")
    depth = F.col("depth")
    return (in_chains.join(totals, "chain").join(digest_lists(ends), "path", "left").select(
        "conv_id", "depth", F.when(depth > F.col("top"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs", F.when(depth < F.col("bottom"), F.lit(1).cast("bigint")).otherwise(F.col("children")).alias("n_children"),
        F.col("leaves").alias("n_leaves"), (F.col("saved") - F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
