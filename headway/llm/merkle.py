"""A hash tree over a data set, kept as an append log, with a proof for every row.

Builders take aligned blocks of 2^LEVELS leaves and write each node as soon as
it is complete: a leaf, then every ancestor that it completes. In that
postorder, a node's position follows from its level and index alone, so
siblings are read from the log by position, without links or searches. The
last node of each block is a leaf of the next tier of blocks, up to the root.
Every tier has a 2^LEVELS-th of the rows of the one below, and no task holds
more than one block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.joins import join_measured
from headway.llm.running_totals import total_before
from headway.session import ensure_checkpoint_dir

LEVELS = 10  # of a block, above its leaves
_BROADCAST_PATHS = 20_000  # a path takes about 2 kB


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of several values: each as its length in bytes, a colon and its text, or `-` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that `leaf` and its siblings give."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def build_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree in the order in which they are completed.

    Two nodes make one of the next level; an odd last one makes one alone.
    The tree rises to `height` levels above its leaves.
    """
    log, waiting, last = [], [""] * height, len(leaves) - 1
    for i, node in enumerate(leaves):
        log.append(node)
        for level in range(height):
            if not waiting[level] and i < last:
                waiting[level] = node
                break
            node = hashlib.sha256((waiting[level] + node).encode()).hexdigest()
            waiting[level] = ""
            log.append(node)
    return log


def log_position(level: Column, index: Column, leaves: Column) -> Column:
    """Where the log of a tree with `leaves` leaves holds a node, counted from 0.

    With its last leaf m, counted from 0, come m leaves before it and the
    nodes that these completed, 2 * m less the ones in m's binary form in all.
    """
    last = F.least(F.call_function("shiftleft", index + 1, level), leaves) - 1
    return 2 * last - F.bit_count(last) + level


def _log_blocks(nodes: DataFrame) -> DataFrame:
    """Logs of blocks of nodes, which have tree, index, digest and row (any struct)."""
    levels = LEVELS

    def build(key, table):
        table = table.sort_by("index").combine_chunks()
        block, size = key[1].as_py(), table.num_rows
        # A first block that isn't full is the whole tree and ends at its root.
        height = levels if block or size == 1 << levels else (size - 1).bit_length()
        log = build_log(table["digest"].to_pylist(), height)
        rows = table["row"].combine_chunks()
        rows = rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows
        return pa.table({"tree": [key[0].as_py()], "block": pa.array([block], pa.int64()), "height": pa.array([height], pa.int32()),
                         "rows": pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), rows), "log": [log]})

    schema = T.StructType([
        T.StructField("tree", T.StringType()), T.StructField("block", T.LongType()), T.StructField("height", T.IntegerType()),
        T.StructField("rows", T.ArrayType(nodes.schema["row"].dataType)), T.StructField("log", T.ArrayType(T.StringType()))])
    return (nodes.withColumn("block", F.call_function("shiftright", "index", F.lit(LEVELS)))
            .groupBy("tree", "block").applyInArrow(build, schema).checkpoint())


def _above(blocks: DataFrame) -> DataFrame:
    """The last nodes of blocks as leaves of the next tier."""
    return blocks.select("tree", F.col("block").alias("index"), F.element_at("log", -1).alias("digest"),
                         F.struct("tree", "block", F.lit(None).cast("string").alias("subroot")).alias("row"))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Logs of blocks, of blocks of blocks and so on, until every tree has one block."""
    tiers = [_log_blocks(nodes)]
    while not tiers[-1].where("block > 0").isEmpty():
        tiers.append(_log_blocks(_above(tiers[-1])))
    return tiers


def _siblings() -> Column:
    """For each row of a block, its siblings within the block, from the leaf up."""
    size = F.size("rows")

    def sibling(level: Column, i: Column) -> Column:
        own = F.call_function("shiftright", i, level)
        other = own.bitwiseXOR(F.lit(1))
        node = F.when(F.call_function("shiftleft", other, level) < size, F.get("log", log_position(level, other, size)))
        return F.struct(F.coalesce(F.when(other < own, node), F.lit("")).alias("left"),
                        F.coalesce(F.when(other > own, node), F.lit("")).alias("right"))

    levels = F.slice(F.sequence(F.lit(0), F.lit(LEVELS)), F.lit(1), F.col("height"))
    return F.transform("rows", lambda row, i: F.struct(row.alias("row"), F.transform(levels, lambda level: sibling(level, i)).alias("proof")))


def add_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add subroot, root and proof to rows with a digest `leaf`, which must not be null.

    Each value of `group`, null included, has a tree over its leaves in the
    order of `order`, null first, ties by digest; the trees' roots (`subroot`)
    in the order of their groups, null first, are the leaves of the tree that
    ends in `root`. `proof` lists siblings from the leaf up as (left, right),
    either or both of them empty; `fold` computes the root from it. Columns of
    these three names are replaced. Rows should be narrow: they are shuffled
    and kept in the checkpoint folder. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    one = F.lit(1).cast("bigint").alias("one")
    # Groups as text that sorts null before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    keys = [F.col(c).alias(f"by_{i}") for i, c in enumerate(order)]
    leaves = rows.select(tree, *keys, F.col(leaf).alias("digest"), F.struct(*kept).alias("row"), one)
    tiers = _tiers(total_before(leaves, "tree", [*(f"by_{i}" for i in range(len(order))), "digest"], "one", "index"))

    subroots = tiers[-1].select(F.lit("").alias("all"), "tree", F.element_at("log", -1).alias("digest"), one)
    ranked = total_before(subroots, "all", ["tree"], "one", "index").select(
        F.col("all").alias("tree"), "index", "digest",
        F.struct("tree", F.lit(0).cast("bigint").alias("block"), F.col("digest").alias("subroot")).alias("row"))
    tiers += _tiers(ranked)

    paths = tiers[-1].select("tree", "block", F.lit(None).cast("string").alias("subroot"),
                             F.element_at("log", -1).alias("root"), F.expr("slice(array(struct('' AS left, '' AS right)), 1, 0)").alias("up"))
    for tier in reversed(tiers):
        found = join_measured(tier, paths, ["tree", "block"], most_rows=_BROADCAST_PATHS).select(
            "subroot", "root", "up", F.explode(_siblings()).alias("at"))
        proof = F.concat("at.proof", "up")
        if tier is tiers[0]:
            return found.select("at.row.*", "subroot", "root", proof.alias("proof"))
        paths = found.select("at.row.tree", "at.row.block", F.coalesce("at.row.subroot", "subroot").alias("subroot"),
                             "root", proof.alias("up"))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's siblings end to end."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)
