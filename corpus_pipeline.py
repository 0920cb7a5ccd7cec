"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before kept and the
folder of source tables, and returns documents again; the last one returns
the packed pieces. Every stage's result is written before the next one reads
it, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import language, mixing, packing, sanitise, signature_tree
from headway.llm.queries import read_vocabulary
from headway.session import new_run_folder

#: Probability below which the likeliest language of a text is no language of it.
LEAST_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language is unclear and fill in missing labels.

    A text goes if it is null or holds no letter, or if no language is likelier
    than all others together, as in garbled text or an even mix. The model
    learns from the labelled documents among `docs`. Labels that are there
    stay, and so do repeated rows and columns of any name.
    """
    model = language.fit(docs, F.lit(True))
    if not model.languages:  # nothing is labelled, so only unreadable texts can go
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = language.predict(docs.select("text", F.struct("*").alias("row")), model)
    clear = told.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    return clear.select(*(F.coalesce(F.col("row.lang"), F.col("lang_pred")).alias(c) if c == "lang" else F.col("row")[c].alias(c)
                          for c in docs.columns))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the lowest id.

    Documents without an id, a text or a word stay; of rows with one id, one stays."""
    return signature_tree.keep_one_of_each(docs)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the words that give it away; every row stays, null texts stay null."""
    return sanitise.mask_private(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources have their share of words; null is a source too."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into training sequences; null and empty texts take one token."""
    return packing.pack_documents(docs, read_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_similar),
    ("personal data", mask_private),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
