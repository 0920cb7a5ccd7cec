"""Tell the language of documents with a recurrent network over their bytes.

The network reads every word of a text in both directions and labels each
byte; the labels of all bytes, pooled, give the document's probabilities. It
starts anew at each word, so a word that occurs again has the same labels and
is read once per portion of text.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.recurrent import ByteLabeller
from headway.llm.words import bounded_batches, hash_spans, text_bytes, text_slices, word_spans, worker_cache

UNKNOWN = "und"
LONGEST = 20  # bytes read at a time; longer words are read in parts


class SeenWords:
    """What the network said of words it has read before, by their hash."""

    def __init__(self, labels: int, most: int = 1_000_000):
        self._most, self._labels = most, labels
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._values = np.zeros(0, np.uint64), np.zeros((0, self._labels), np.float32)

    def look_up(self, hashes: np.ndarray, read) -> np.ndarray:
        """Values for sorted, distinct hashes; `read(indices)` gives those of new words."""
        at = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        inside = at < len(self._hashes)
        known[inside] = self._hashes[at[inside]] == hashes[inside]
        values = np.empty((len(hashes), self._labels), np.float32)
        values[known] = self._values[at[known]]
        new = np.flatnonzero(~known)
        values[new] = read(new)
        if len(self._hashes) + len(new) > self._most:
            self._forget()
            at, new = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        self._hashes = np.insert(self._hashes, at[new], hashes[new])
        self._values = np.insert(self._values, at[new], values[new], axis=0)
        return values


@dataclass
class LanguageModel:
    languages: list[str]
    network: ByteLabeller | None
    name: str = ""

    def seen(self) -> SeenWords:
        return worker_cache(self.name, lambda: SeenWords(len(self.languages)))


def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of texts, with longer words in parts."""
    starts, ends = word_spans(data, bounds)
    parts = -(-(ends - starts) // LONGEST)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(starts, parts) + nth * LONGEST
    return first, np.minimum(first + LONGEST, np.repeat(ends, parts))


def _by_length(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    for length in np.unique(lengths):
        chosen = np.flatnonzero(lengths == length)
        yield int(length), chosen, data[starts[chosen][:, None] + np.arange(length)]


def fit(docs: DataFrame, learn_from: Column, per_language: int = 200, words_per_language: int = 25_000,
        seed: int = 11) -> LanguageModel:
    """Train on the text and lang of rows for which `learn_from` holds and lang is not null.

    Of each language, `per_language` documents are drawn by a hash of their
    id, and `words_per_language` of their words at most: the sample has this
    bound at any size of the table. Without such rows the model knows no
    language.
    """
    known = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Spark keeps no more than these rows of each language on either side of the shuffle.
    key = F.xxhash64(F.lit(seed), "doc_id")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    smallest = known.select("lang", key.alias("key")).withColumn("nth", nth).where(F.col("nth") <= per_language)
    limits = {r["lang"]: r["most"] for r in smallest.groupBy("lang").agg(F.max("key").alias("most")).collect()}
    if not limits:
        return LanguageModel([], None)
    most = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    rows = known.where(key <= most[F.col("lang")]).select("doc_id", "lang", "text").collect()
    rows.sort(key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"], r["text"]))
    languages, rng, found = sorted(limits), np.random.default_rng(seed), {}
    for label, language in enumerate(languages):
        data, offsets = text_bytes(pa.array([r["text"] for r in rows if r["lang"] == language], pa.string()))
        starts, ends = _pieces(data, offsets)
        chosen = rng.permutation(len(starts))[:words_per_language]
        for length, own, letters in _by_length(data, starts[chosen], (ends - starts)[chosen]):
            found.setdefault(length, []).append((letters, np.full(len(own), label)))
    words = {n: tuple(map(np.concatenate, zip(*parts))) for n, parts in found.items()}
    return LanguageModel(languages, ByteLabeller(len(languages)).fit(words), uuid.uuid4().hex)


def _text_scores(model: LanguageModel, column: pa.Array) -> np.ndarray:
    """Mean log probability of each language over all bytes of each text."""
    data, offsets = text_bytes(column)
    scores = np.zeros((len(offsets) - 1, len(model.languages)))
    for at, end in text_slices(offsets):
        part, bounds = data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        starts, ends = _pieces(part, bounds)
        if not len(starts):
            continue
        found, first, where = np.unique(hash_spans(part, starts, ends), return_index=True, return_inverse=True)

        def read(new: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(new), len(model.languages)), np.float32)
            for _, chosen, letters in _by_length(part, starts[first[new]], (ends - starts)[first[new]]):
                for some in np.array_split(np.arange(len(chosen)), -(-len(chosen) // 2048)):
                    sums[chosen[some]] = model.network.log_probabilities(letters[some]).sum(1)
            return sums

        values = model.seen().look_up(found, read)
        sums = np.zeros((len(starts) + 1, values.shape[1]), np.float64)
        np.cumsum(values[where], axis=0, out=sums[1:])
        of_text = np.searchsorted(starts, bounds)
        read = np.concatenate([[0], np.cumsum(ends - starts)])[of_text]
        scores[at:end] = np.diff(sums[of_text], axis=0) / np.maximum(np.diff(read), 1)[:, None]
    return scores


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of `docs` with lang_pred and score (0 to 1) added, or replaced if it has them.

    Only the text counts. Texts that are null or hold no letter are `und`
    with score 0, as is every text if the model knows no language.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def label(batches):
        for batch in bounded_batches(batches):
            means = _text_scores(model, batch["text"])
            best = means.argmax(1)
            score = 1 / np.exp(means - means.max(1, keepdims=True)).sum(1)
            readable = batch["_readable"].to_numpy(zero_copy_only=False)
            names = [n for n in batch.schema.names if n != "_readable"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(np.where(readable, np.array(model.languages, object)[best], UNKNOWN), pa.string()),
                 pa.array(np.where(readable, score, 0.0))], [*names, "lang_pred", "score"])

    if model.network is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("_readable", readable).mapInArrow(label, schema)
