"""Documents linked by the Jaccard similarity of their word shingles.

Equal sets are joined first. Sets that agree in a band of minimum hashes,
and whose sizes allow the similarity, become neighbours, and the components
of that loose graph are searched exactly. The search builds a signature tree:
its leaves are documents with a bitmap of their shingles, and a node above
combines the bitmaps below it with OR and keeps their range of sizes. Walked
from the root against itself, a pair of nodes ends as soon as no two
documents under it could share enough; documents that remain are compared
shingle by shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.components import connected_components
from headway.llm.joins import join_measured
from headway.llm.words import bounded_batches, hash_words, mix, run_hashes
from headway.session import ensure_checkpoint_dir

WORDS = 5
BANDS, BAND_ROWS = 32, 3  # a pair at similarity 0.75 agrees in no band with probability 2.5e-8
_MULTIPLIERS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BITS, _FANOUT = 1024, 8
CELL = 1_000  # documents of a loose component that one task takes from each side


def shingle_sets(texts: pa.ChunkedArray) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of five words; a shorter text is one run."""
    words = hash_words(texts, fold_case=True)
    hashes, starts = run_hashes(words, WORDS)
    bounds = np.searchsorted(starts, words.first)
    sets = []
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        first, end = words.first[i], words.first[i + 1]
        if first < end < first + WORDS:
            at = np.arange(1, end - first + 1, dtype=np.uint64)
            sets.append(mix((words.hashes[first:end] * (at * at + np.uint64(1))).sum(keepdims=True)))
        else:
            sets.append(np.unique(hashes[a:b]))
    return sets


def _signatures(batches):
    for batch in bounded_batches(batches):
        sets = shingle_sets(pa.chunked_array([batch["text"]]))
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        filled = np.flatnonzero(sizes)
        everything = np.concatenate([np.zeros(0, np.uint64), *sets])
        at = (np.cumsum(sizes) - sizes)[filled]
        keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
        whole = np.zeros(len(sets), dtype=np.uint64)
        if len(filled):
            whole[filled] = np.add.reduceat(mix(everything), at)
            for band in range(BANDS):
                for m in _MULTIPLIERS[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
                    keys[filled, band] = mix(keys[filled, band] + np.minimum.reduceat(everything * m, at) + m)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes), pa.array(whole.view(np.int64)),
             pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_hash", "keys"])


def _send_sets(batches):
    for batch in bounded_batches(batches):
        sets = [s.view(np.int64) for s in shingle_sets(pa.chunked_array([batch["text"]]))]
        yield pa.RecordBatch.from_arrays([batch["loose"], batch["cell"], batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))],
                                         ["loose", "cell", "doc_id", "shingles"])


class SignatureTree:
    """Levels of nodes over sets of hashes, from the documents (level 0) to one root."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), _BITS), dtype=bool)
        for row, s in zip(bits, sets):
            row[(s & np.uint64(_BITS - 1)).astype(np.intp)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        # A document may have more shingles than bits, by so many at most under a node.
        self.levels = [(maps, sizes, sizes, sizes - bits.sum(1))]
        while len(maps) > 1:
            at = np.arange(0, len(maps), _FANOUT)
            maps, low, high, excess = self.levels[-1]
            maps = np.bitwise_or.reduceat(maps, at, axis=0)
            self.levels.append((maps, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(excess, at)))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether any two documents under each pair of nodes could be similar enough."""
        maps, low, high, excess = self.levels[level]
        kept = np.empty(len(a), dtype=bool)
        for at in range(0, len(a), 1 << 16):
            x, y = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
            common = np.bitwise_count(maps[x] & maps[y]).sum(1, dtype=np.int64) + np.minimum(excess[x], excess[y])
            most = np.minimum(common, np.minimum(high[x], high[y]))
            kept[at:at + (1 << 16)] = most * (100 + percent) >= percent * (low[x] + low[y])
        return kept

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of documents (a < b) that bitmaps and sizes don't rule out."""
        a = b = np.zeros(1, dtype=np.int64)
        for level in range(len(self.levels) - 2, -1, -1):
            n = len(self.levels[level][0])
            child = np.arange(_FANOUT)
            x = (a[:, None, None] * _FANOUT + child[None, :, None] + 0 * child).ravel()
            y = (b[:, None, None] * _FANOUT + child[None, None, :] + 0 * child[:, None]).ravel()
            inside = (x < n) & (y < n) & ((x < y) if level == 0 else (x <= y))
            a, b = x[inside], y[inside]
            kept = self._possible(level, a, b, percent)
            a, b = a[kept], b[kept]
        return (a, b) if len(self.levels) > 1 else (a[:0], b[:0])


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest index that it reaches by links of `percent` similarity or more."""
    order = np.argsort([len(s) for s in sets], kind="stable")  # sizes near each other share nodes
    a, b = SignatureTree([sets[i] for i in order]).pairs(percent)
    a, b = order[a], order[b]
    group = np.arange(len(sets))
    # Compare one open pair of each set at a time; pairs within a group are settled.
    while len(a):
        _, now = np.unique(a, return_index=True)
        for i, j in zip(a[now], b[now]):
            if group[i] != group[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    low, high = sorted((group[i], group[j]))
                    group[group == high] = low
        left = group[a] != group[b]
        left[now] = False
        a, b = a[left], b[left]
    return group


def similar_documents(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a shingle similarity of `percent` or more.

    Returns one row per input row: doc_id, n_shingles (distinct, of five
    words, A-Z lower-cased) and component_id, the smallest doc_id that links
    reach. Null texts and texts without words have no shingles and no links;
    one to four words are one shingle.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    read = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    signed = read.mapInArrow(_signatures, "doc_id bigint, n_shingles bigint, set_hash bigint, keys array<bigint>").checkpoint()
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    equal = ["n_shingles", "set_hash"]
    classes = filled.groupBy(*equal).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("members"))
    copies = classes.where("members > 1").select(*equal, "first_id")
    named = join_measured(signed, copies, equal, "left").withColumn("first_id", F.coalesce("first_id", "doc_id"))

    # Loose neighbours: in the order of size, each set joins the group's smallest
    # one, or the one before it, if their sizes allow the similarity.
    bands = (named.where("n_shingles > 0 and first_id = doc_id")
             .select("doc_id", F.col("n_shingles").alias("n"), F.explode("keys").alias("key")))
    order = Window.partitionBy("key").orderBy("n", "doc_id")
    around = bands.select("doc_id", "n", F.first(F.struct("doc_id", "n")).over(order).alias("hub"),
                          F.lag(F.struct("doc_id", "n")).over(order).alias("last"))
    near = lambda other: F.when(other["n"] * 100 >= F.col("n") * percent, other["doc_id"])
    loose = connected_components(around.where("last is not null").select(
        F.col("doc_id").alias("a"), F.coalesce(near(F.col("hub")), near(F.col("last"))).alias("b")).where("b is not null").distinct())

    # Large components are searched in pairs of cells, each by a task of its own.
    cells = loose.groupBy("component").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells"))
    own = F.pmod(F.xxhash64("node"), F.col("cells")).cast("int")
    placed = (loose.join(cells, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("loose"), F.explode(
        F.transform(F.sequence(F.lit(0), F.col("cells") - 1), lambda other: F.struct(
            F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))).alias("cell"))
        .select("doc_id", "loose", F.concat_ws("-", "cell.i", "cell.j").alias("cell")))
    texts = join_measured(read, placed, "doc_id").select("loose", "cell", "doc_id", "text")

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        lists = table["shingles"].combine_chunks()
        sets = np.split(lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())[:-1])
        ids, group = table["doc_id"].to_numpy(), linked_groups(sets, percent)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})

    links = (texts.mapInArrow(_send_sets, "loose bigint, cell string, doc_id bigint, shingles array<bigint>")
             .groupBy("loose", "cell").applyInArrow(search, "a bigint, b bigint"))
    groups = connected_components(links).select(F.col("node").alias("first_id"), "component")
    return join_measured(named.drop("keys"), groups, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """`docs` with the lowest doc_id of each group of similar documents only; same columns.

    Rows without an id stay. Of rows that share an id and are kept, one remains.
    """
    ids = (similar_documents(docs, percent).where("component_id = doc_id").groupBy("doc_id").count()).checkpoint()
    kept = join_measured(docs, ids.select("doc_id"), "doc_id", "left_semi", most_rows=2_000_000)
    if not ids.where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))
