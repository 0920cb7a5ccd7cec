"""Mix the sources of a corpus by weight, to an exact number of words each.

Documents get a hash-random key and are range-sorted by it within their
source. Running totals of words then say where each source reaches its
budget; a budget above the source's size repeats the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.joins import join_measured
from headway.llm.running_totals import total_before

WEIGHTS = (3.0, 1.0, 2.0)
_WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Words of a text: runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most_epochs: float = 2.0) -> DataFrame:
    """Words to take from each source: columns source, source_no, source_size, target.

    `sizes` has a row per document with source and size. Sources in code
    point order, null last, weigh `weights` in turn and share `share` times
    all words. No target exceeds `most_epochs` times its source's size; what
    is above goes to the other sources by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))).cast("int"))
    cap = F.col("source_size") * F.lit(float(most_epochs))
    weighed = (ranked
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
               .withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight")))
    # Sources fill up in the order of full_at. With the first k full, each other
    # one gets `level` words per unit of weight; the right k is the first whose
    # level doesn't fill the next source.
    order = Window.orderBy("full_at", "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = weighed.withColumn("level", level)
    right = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))).over(whole)
    return levels.select("source", "source_no", "source_size", F.least(
        F.col("cap"), F.col("weight") * F.coalesce(right["level"], F.lit(float("inf")))).alias("target"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
             most_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target (words wanted of its source) and taken. Every source's `taken` sums
    to its target, rounded down: whole passes over the source, then documents
    in random order, the last of them in part. Null texts have size 0; null
    is a source of its own. The same rows give the same mix, in any order.
    """
    sizes = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    targets = source_targets(sizes, weights, share, most_epochs)
    same = F.col("source").eqNullSafe(F.col("_source"))
    planned = join_measured(sizes, targets.withColumnRenamed("source", "_source"), same).drop("_source")
    keyed = planned.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "size"))
    ordered = total_before(keyed, "source_no", ["_key", "doc_id", "size"], "size", "_before")
    passes = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.floor("target") - passes * F.col("source_size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return ordered.select("doc_id", "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of `docs`, all columns, each as often as the plan takes it.

    A document taken in part comes last with its first words only. Documents
    without words are left out.
    """
    plan = plan_mix(docs, **options)
    # Rows may share an id; those of one id are told apart by source and size.
    nth = F.row_number().over(Window.partitionBy("_id").orderBy("_source", "_size"))
    plan = (plan.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
                        F.col("size").alias("_size"), F.col("taken").alias("_taken"))
            .select(F.col("_id").alias("_plan_id"), nth.alias("_plan_nth"), "_size", "_taken"))
    numbered = (docs.withColumns({"_id": F.col("doc_id"), "_source": F.col("source"), "_size": count_words(F.col("text"))})
                .withColumn("_nth", nth).drop("_source", "_size"))
    joined = numbered.join(plan, F.col("_id").eqNullSafe(F.col("_plan_id")) & (F.col("_nth") == F.col("_plan_nth")))
    size, taken = F.col("_size"), F.col("_taken")
    parts = F.transform(F.sequence(F.lit(0), F.ceil(taken / size).cast("int") - 1),
                        lambda i: F.least(size, taken - i * size))
    # Possessive quantifiers keep the match linear and free of recursion.
    first_words = F.expr(
        r"regexp_extract(text, concat('^(?:[\\x20\\x09-\\x0D]*+[^\\x20\\x09-\\x0D]++){', _words, '}+'), 0)")
    drawn = joined.where(taken > 0).withColumn("_words", F.explode(parts))
    text = F.when(F.col("_words") < size, first_words).otherwise(F.col("text"))
    changes = {"text": text}
    if "n_chars" in docs.columns:
        changes["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return drawn.withColumns(changes).select(*docs.columns)
